"""Running totals and moving averages. Windows run over each group's weekly aggregates, never raw sales rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, row_number, when

from tillbook.functions.labels import SERIES_COLUMNS, SERIES_LABELS, SERIES_WEEK_COLUMNS
from tillbook.functions.numbers import cast_decimals_to_double
from tillbook.functions.weeks import monday_sequence
from tillbook.operators.calendar import first_and_last_week
from tillbook.operators.measures import NET_SALES
from tillbook.operators.periods import fill_periods, fill_year
from tillbook.operators.star import Star


def compute_year_to_date(star: Star) -> DataFrame:
    """Compute year-to-date totals for every series and week, accumulated in report week number order."""
    weekly = fill_year(
        star.totals(star.dated_sales(), SERIES_WEEK_COLUMNS),
        SERIES_COLUMNS,
        "week",
        star.days,
    )
    ytd_window = Window.partitionBy(*SERIES_COLUMNS).orderBy("week")
    return weekly.withColumns(
        {
            "ytd_sales": F.sum("net_sales").over(ytd_window),
            "ytd_units": F.sum("sales_units").over(ytd_window),
        }
    )


def compute_moving_averages(star: Star, spans: Sequence[int] = (4, 13)) -> DataFrame:
    """Compute weekly net sales, the week-over-week change and a trailing ``average_<span>`` for each span.

    Weeks start on Monday. An average is null until the calendar covers its full span.
    """
    series_window = Window.partitionBy(*SERIES_LABELS).orderBy("week_start")

    def moving_average(span: int) -> Column:
        rolling_sum = F.sum("net_sales").over(
            series_window.rowsBetween(1 - span, Window.currentRow)
        )
        return when(
            row_number().over(series_window) >= span, rolling_sum.cast("double") / span
        )

    weekly = star.totals(
        star.dated_sales(), [*SERIES_LABELS, "week_start"], [NET_SALES]
    )
    return fill_periods(
        weekly,
        SERIES_LABELS,
        "week_start",
        monday_sequence(*first_and_last_week(star.days)),
    ).select(
        "*",
        (col("net_sales") - lag("net_sales").over(series_window)).alias(
            "weekly_change"
        ),
        *(moving_average(span).alias(f"average_{span}") for span in spans),
    )


def weekly_year_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report year-to-date net sales and units per series and report week."""
    return cast_decimals_to_double(
        compute_year_to_date(Star.from_folder(spark, data_dir))
    )


def weekly_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 4- and 13-week moving averages per product group and channel, across year boundaries."""
    return cast_decimals_to_double(
        compute_moving_averages(Star.from_folder(spark, data_dir))
    )
