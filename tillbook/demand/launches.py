"""Product lifecycle curves and forecasts for newly launched products.

A product's launch is its first sale. Its ``age`` counts Monday-start weeks since the launch week (age 0).
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    date_add,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    product,
    sequence,
    struct,
    when,
    year,
)

from tillbook.demand.history import (
    FIRST_SALE,
    LAST_SALE,
    get_full_week_bounds,
    aggregate_product_demand,
    with_category,
)
from tillbook.demand.profiles import compute_seasonal_factors, with_seasonal_factors
from tillbook.functions.numbers import safe_divide, total
from tillbook.functions.weeks import week_start, weeks_between
from tillbook.operators.calendar import first_and_last_week
from tillbook.operators.joins import broadcast_if_small, join_null_safe
from tillbook.operators.periods import fill_periods, observed_periods
from tillbook.operators.star import Star
from tillbook.sources.scratch import save_table

# A product is considered withdrawn after this many weeks without a sale. Likewise, a first sale within
# this many weeks of the start of the history is not a launch, as the product probably predates the data.
_QUIET_WEEKS = 13
# Prior weight, in products, used to shrink each category's curve towards the overall curve.
_PRIOR_PRODUCTS = 200
# Pseudo-count, in units, that shrinks a product's pace (actual / expected units) towards 1.
_PRIOR_UNITS = 2


def average_units_by_age(star: Star) -> DataFrame:
    """Compute average units per product at each age, over all products old enough to have reached it."""
    weekly = with_category(
        star, aggregate_product_demand(star, ["week_start"], [FIRST_SALE])
    )
    _, last_week = first_and_last_week(star.days)
    launch_week = week_start(col("launch"))
    weekly_with_age = weekly.withColumn(
        "launch", F.min("first_sale").over(Window.partitionBy("productid"))
    ).withColumns(
        {
            "launch_year": year("launch"),
            "age": weeks_between(launch_week, col("week_start")),
        }
    )
    cohort_keys = ["category", "launch_year"]
    age_totals = _sum_by_age(
        weekly_with_age,
        cohort_keys,
        selling_products=(col("age"), lit(1)),
        sales_units=(col("age"), col("sales_units")),
        last_observed=(
            when(col("age") == 0, weeks_between(launch_week, last_week)),
            lit(1),
        ),
    )
    return age_totals.withColumn(
        "products", _reverse_cumsum_by_age("last_observed", cohort_keys)
    ).select(
        *(*cohort_keys, "age", "products", "selling_products", "sales_units"),
        (col("sales_units") / col("products")).alias("units_per_product"),
    )


def forecast_launches(
    star: Star, as_of: date | None = None, lookback_weeks: int = 13, horizon: int = 26
) -> DataFrame:
    """Forecast ``horizon`` weeks for each product launched in the last ``lookback_weeks`` full weeks.

    Only weeks that end by ``as_of`` (default: the latest sale) are used. The forecast is the category's
    lifecycle curve times the product's pace (actual / expected units to date) times the seasonal factor.
    The curve counts withdrawn products as zero, so the forecast already accounts for withdrawal.
    ``remaining_weeks`` and ``on_sale_chance`` come from the category's Kaplan-Meier survival curve.
    """
    totals = save_table(
        with_category(
            star,
            aggregate_product_demand(star, ["week_start"], [FIRST_SALE, LAST_SALE]),
        )
    )
    first_week, last_week = get_full_week_bounds(totals, as_of)
    weekly = totals.filter(col("week_start") <= last_week)
    factors = compute_seasonal_factors(weekly)
    launch_history = (
        with_seasonal_factors(_with_ages(weekly, last_week), factors)
        .filter(weeks_between(first_week, col("launch_week")) >= _QUIET_WEEKS)
        .withColumn("adjusted_units", col("sales_units") / col("season"))
    )
    curves = broadcast_if_small(
        save_table(_compute_lifecycle_curves(launch_history, lookback_weeks + horizon))
    )

    # Exclude the launch week from the pace estimate, since every product sells in it by definition.
    new_products = (
        launch_history.filter(col("current_age") < lookback_weeks)
        .groupBy("productid", "category", "launch_week", "current_age")
        .agg(
            F.sum("sales_units").alias("units_so_far"),
            total(when(col("age") > 0, col("adjusted_units"))).alias("after_launch"),
        )
    )
    forecast_ages = join_null_safe(
        new_products.withColumnRenamed("current_age", "age"),
        curves,
        ["category", "age"],
    ).select(
        *("productid", "category", "launch_week", "units_so_far", "remaining_weeks"),
        (col("age") + 1).alias("weeks_observed"),
        col("survival").alias("survival_so_far"),
        (
            (col("after_launch") + _PRIOR_UNITS)
            / (col("usual_after_launch") + _PRIOR_UNITS)
        ).alias("pace"),
        explode(sequence(col("age") + 1, col("age") + horizon)).alias("age"),
    )
    forecast_rows = forecast_ages.withColumn(
        "week_start", date_add("launch_week", col("age") * 7)
    )
    return with_seasonal_factors(
        join_null_safe(
            forecast_rows, curves.drop("remaining_weeks"), ["category", "age"]
        ),
        factors,
    ).select(
        *("productid", "category", "launch_week", "weeks_observed", "units_so_far"),
        F.round("remaining_weeks", 1).alias("remaining_weeks"),
        "week_start",
        F.round(col("survival") / col("survival_so_far"), 4).alias("on_sale_chance"),
        F.round(col("pace") * col("usual_units") * col("season"), 4).alias(
            "forecast_units"
        ),
    )


def _with_ages(weekly: DataFrame, last_week: Column) -> DataFrame:
    """Add the launch week and the product's age in each row's week, at its latest sale and at ``last_week``."""
    product_window = Window.partitionBy("productid")
    launch_week = F.min("week_start").over(product_window)
    return weekly.withColumns(
        {
            "launch_week": launch_week,
            "age": weeks_between(launch_week, col("week_start")),
            "final_age": weeks_between(
                launch_week, F.max("week_start").over(product_window)
            ),
            "current_age": weeks_between(launch_week, last_week),
        }
    )


def _compute_lifecycle_curves(launch_history: DataFrame, fill_to_age: int) -> DataFrame:
    """Compute expected units, their post-launch running total, survival and remaining weeks per category and age."""
    is_launch_week = col("age") == 0
    censoring_age = col("current_age") - _QUIET_WEEKS
    is_withdrawn = col("final_age") <= censoring_age
    age_totals = _sum_by_age(
        launch_history,
        ["category"],
        fill_to_age,
        units=(col("age"), col("adjusted_units")),
        last_observed=(when(is_launch_week, col("current_age")), lit(1)),
        last_at_risk=(when(is_launch_week, least("final_age", censoring_age)), lit(1)),
        withdrawals=(when(is_launch_week & is_withdrawn, col("final_age")), lit(1)),
    )

    def smoothed_rate(numerator_col: str, denominator_col: str) -> Column:
        age_window = Window.partitionBy("age")
        overall_rate = F.sum(numerator_col).over(age_window) / (
            F.sum(denominator_col).over(age_window) + 1
        )
        return (col(numerator_col) + overall_rate * _PRIOR_PRODUCTS) / (
            col(denominator_col) + _PRIOR_PRODUCTS
        )

    category_window = Window.partitionBy("category").orderBy("age")
    survival = product(1 - col("hazard")).over(
        category_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    post_launch_units = F.sum(
        when(col("age") > 0, col("usual_units")).otherwise(0)
    ).over(category_window)
    return (
        age_totals.withColumn(
            "observed", _reverse_cumsum_by_age("last_observed", ["category"])
        )
        .withColumn("at_risk", _reverse_cumsum_by_age("last_at_risk", ["category"]))
        .withColumns(
            {
                "usual_units": smoothed_rate("units", "observed"),
                "hazard": smoothed_rate("withdrawals", "at_risk"),
            }
        )
        .withColumns(
            {
                "survival": coalesce(survival, lit(1.0)),
                "usual_after_launch": post_launch_units,
            }
        )
        .withColumn(
            "remaining_weeks",
            safe_divide(
                _reverse_cumsum_by_age("survival", ["category"]), col("survival")
            )
            - 1,
        )
        .select(
            "category",
            "age",
            "usual_units",
            "usual_after_launch",
            "survival",
            "remaining_weeks",
        )
    )


def _sum_by_age(
    df: DataFrame,
    keys: list[str],
    fill_to_age: int = 0,
    **metrics: tuple[Column, Column]
) -> DataFrame:
    """Sum each ``(age, value)`` metric by ``keys`` and age, zero-filled from 0. Skip null and negative ages."""
    metric_structs = [
        struct(lit(name).alias("tally"), age.alias("age"), value.alias("value"))
        for name, (age, value) in metrics.items()
    ]
    age_totals = (
        df.select(*keys, inline(array(*metric_structs)))
        .filter(col("age") >= 0)
        .groupBy(*keys, "age")
        .agg(
            *(
                total(when(col("tally") == name, col("value"))).alias(name)
                for name in metrics
            )
        )
    )
    max_age = greatest(array_max(observed_periods()), lit(fill_to_age))
    return fill_periods(age_totals, keys, "age", sequence(lit(0), max_age))


def _reverse_cumsum_by_age(column: str, keys: list[str]) -> Column:
    return F.sum(column).over(Window.partitionBy(*keys).orderBy(desc("age")))


def launch_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report average units per product by weeks since first sale, per category and launch year."""
    return average_units_by_age(Star.from_folder(spark, data_dir))


def new_product_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast remaining lifetime and the next 26 weeks of units for products launched in the last 13 weeks."""
    return forecast_launches(Star.from_folder(spark, data_dir))
