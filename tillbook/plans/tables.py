"""Tabular report outputs: the dated calendar, enriched sales, and weekly totals in long or wide format.

These tables use raw labels, as the encoded report does.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc_nulls_last, col, inline, lit, struct

from tillbook.functions.labels import (
    HIERARCHY,
    SERIES_COLUMNS,
    SERIES_WEEK_COLUMNS,
    STORE_LABELS,
    UNIQUE_KEY_LABELS,
    clean_label,
    raw_label,
    series_key,
    unique_key,
)
from tillbook.functions.numbers import cast_decimals_to_double
from tillbook.functions.weeks import ROW_IDS, encoded_row
from tillbook.operators.calendar import with_dates
from tillbook.operators.documents import week_maps
from tillbook.operators.joins import broadcast_if_small, lookup
from tillbook.operators.measures import NET_SALES, SALE_ROWS, SALES_UNITS, Measure
from tillbook.operators.periods import fill_year, pivot_weeks
from tillbook.operators.sizing import small_task_session
from tillbook.operators.star import Star
from tillbook.sources.scratch import bind_to_session, save_table
from tillbook.sources.tables import CALENDAR, SALES

# Use plain sums so that a week with no parseable values is null, distinct from a true zero.
_WEEKLY_SUMS = (
    Measure("weekly_sales", "amount", F.sum),
    Measure("weekly_units", "units", F.sum),
)
# Each task writes one file per year partition, so smaller tasks would produce many small files.
_WRITING_TASK_BYTES = 24 * 1024 * 1024


def with_series_key(df: DataFrame) -> DataFrame:
    """Add the series ``key`` as the first column."""
    return df.select(series_key().alias("key"), "*")


def aggregate_weekly_sales(star: Star) -> DataFrame:
    """Sum net sales and units per series and week with sales. Undated sales have a null year and week."""
    return with_series_key(
        star.totals(star.all_sales(), SERIES_WEEK_COLUMNS, _WEEKLY_SUMS, raw_label)
    )


def pivot_weekly_sales(star: Star, measure: Measure) -> DataFrame:
    """Pivot the measure into zero-filled columns W1 to W53, with one row per dated series."""
    weekly = star.totals(star.dated_sales(), SERIES_WEEK_COLUMNS, [measure], raw_label)
    return with_series_key(pivot_weeks(weekly, SERIES_COLUMNS, measure.name))


def enrich_sales(star: Star) -> DataFrame:
    """Return every typed sale with its date, its labels and the keys of both report layouts."""

    def with_clean_labels(dimension: DataFrame) -> DataFrame:
        label_cols = [name for name in UNIQUE_KEY_LABELS if name in dimension.columns]
        return dimension.withColumns(
            {f"clean_{name}": clean_label(col(name)) for name in label_cols}
        )

    products = with_clean_labels(star.product_labels(raw_label))
    stores = broadcast_if_small(with_clean_labels(star.store_labels(raw_label)))
    sales = star.with_day(lookup(star.typed_sales(), products, "productid"))
    return sales.join(stores, "storeid", "left").select(
        *(
            "saleid",
            "storeid",
            "productid",
            "amount",
            "units",
            "sale_date",
            "year",
            "week",
        ),
        *HIERARCHY,
        *STORE_LABELS,
        series_key().alias("key"),
        unique_key(col("year"), *(f"clean_{name}" for name in UNIQUE_KEY_LABELS)).alias(
            "uniqueKey"
        ),
    )


def calendar_with_dates(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Rebuild the date, month and week of every calendar row and write them in date order."""
    calendar = with_dates(CALENDAR.read(spark, data_dir), strict)
    dates = calendar.select("datekey", "calendar_date", "year", "month", "week")
    return save_table(dates.orderBy(asc_nulls_last("calendar_date"), "datekey"), output)


def enriched_sales(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Write the typed and labelled sales, partitioned by year, for drilling down from a report."""
    session = small_task_session(SALES.read(spark, data_dir), _WRITING_TASK_BYTES)
    sales = enrich_sales(Star.from_folder(session, data_dir, strict))
    return cast_decimals_to_double(
        bind_to_session(save_table(sales, output, partition_by=["year"]), spark)
    )


def weekly_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write net sales and units per series and week, sorted by key and week."""
    weekly = aggregate_weekly_sales(Star.from_folder(spark, data_dir))
    return cast_decimals_to_double(save_table(weekly.orderBy("key", "week"), output))


def distinct_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report index: every series with at least one sale, and its key."""
    star = Star.from_folder(spark, data_dir)
    series = star.totals(star.all_sales(), SERIES_COLUMNS, [SALE_ROWS], raw_label)
    return with_series_key(series.select(*SERIES_COLUMNS))


def fill_missing_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every week of every dated series, with 0 for weeks without sales."""
    star = Star.from_folder(spark, data_dir)
    return cast_decimals_to_double(
        fill_year(
            aggregate_weekly_sales(star), ["key", *SERIES_COLUMNS], "week", star.days
        )
    )


def pivot_net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each series' net sales into one column per week."""
    return cast_decimals_to_double(
        pivot_weekly_sales(Star.from_folder(spark, data_dir), NET_SALES)
    )


def pivot_sales_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each series' units into one column per week."""
    return pivot_weekly_sales(Star.from_folder(spark, data_dir), SALES_UNITS)


def encoded_measure_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one JSON record per dated series and measure, for consumers that read one measure at a time."""
    star = Star.from_folder(spark, data_dir)
    weekly = star.totals(star.dated_sales(), SERIES_WEEK_COLUMNS, style=raw_label)
    records = [
        struct(
            lit(row_id).alias("row_id"), encoded_row(name, col(name)).alias("record")
        )
        for name, row_id in ROW_IDS.items()
    ]
    series = week_maps(weekly, SERIES_COLUMNS, star.days)
    return with_series_key(series.select(*SERIES_COLUMNS, inline(array(*records))))
