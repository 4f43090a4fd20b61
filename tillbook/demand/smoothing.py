"""Estimate baseline product demand by removing promotion peaks or smoothing over weeks without sales.

Both methods are sequential within a product. Spark aggregates sales by week, then folds each
product's series, bounded by the calendar length, as an array without leaving the JVM.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
)

from tillbook.demand.history import aggregate_product_demand
from tillbook.functions.weeks import weeks_between
from tillbook.operators.star import Star

_INTEGER_DECIMAL_TYPE = "decimal(38,0)"


def remove_peaks(
    weekly: DataFrame, z_threshold: Fraction = Fraction(5, 2)
) -> DataFrame:
    """Compute each product's mean weekly units after iterative sigma clipping of high outliers.

    Peaks are removed largest first, so one pass in descending order of units covers all iterations.
    Each week is tested against the moments from the start of the current iteration; if it is not a
    peak, the next iteration starts with it. The test uses exact integer arithmetic, so a week
    exactly at the threshold is retained.
    """

    def make_moments(count: Column, total: Column, sum_squares: Column) -> Column:
        fields = {"weeks": count, "units": total, "squares": sum_squares}
        return struct(
            *(
                value.cast(_INTEGER_DECIMAL_TYPE).alias(name)
                for name, value in fields.items()
            )
        )

    def is_peak(week_units: Column, moments: Column) -> Column:
        excess = moments.weeks * week_units - moments.units
        scaled_variance = (
            moments.weeks * moments.squares - moments.units * moments.units
        )
        return (excess > 0) & (
            excess * excess * z_threshold.denominator**2
            > scaled_variance * z_threshold.numerator**2
        )

    def update_state(state: Column, x: Column) -> Column:
        retained = state.kept
        trimmed = state.withField(
            "kept",
            make_moments(
                retained.weeks - 1, retained.units - x, retained.squares - x * x
            ),
        )
        return (
            when(state.settled, state)
            .when((state.repeats > 0) & is_peak(x, state.basis), trimmed)
            .when(
                is_peak(x, retained),
                trimmed.withField("basis", retained).withField(
                    "repeats", state.repeats + 1
                ),
            )
            .otherwise(state.withField("settled", lit(True)))
        )

    units = col("sales_units").cast("decimal(19,0)")
    products = weekly.groupBy("productid").agg(
        sort_array(collect_list("sales_units"), asc=False).alias("descending"),
        make_moments(F.count("*"), F.sum("sales_units"), F.sum(units * units)).alias(
            "whole"
        ),
    )
    overall = col("whole")
    initial_state = struct(
        overall.alias("kept"),
        overall.alias("basis"),
        lit(0).alias("repeats"),
        lit(False).alias("settled"),
    )
    final_state = aggregate(
        "descending",
        initial_state,
        lambda state, x: update_state(state, x.cast("decimal(19,0)")),
    )

    baseline = col("walk.kept")
    uplift = (overall.units * baseline.weeks - baseline.units * overall.weeks).cast(
        "double"
    ) / baseline.weeks.cast("double")
    return products.withColumn("walk", final_state).select(
        "productid",
        overall.weeks.cast("int").alias("weeks"),
        (overall.weeks - baseline.weeks).cast("int").alias("peak_weeks"),
        col("walk.repeats").alias("rounds"),
        (baseline.units.cast("double") / baseline.weeks.cast("double")).alias(
            "baseline_units"
        ),
        uplift.alias("uplift_units"),
    )


def fit_croston(weekly: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Apply Croston's method: exponentially smooth demand sizes and inter-demand intervals separately."""

    def make_state(week_start: Column, size: Column, interval: Column) -> Column:
        return struct(
            week_start.alias("last_week_start"),
            size.alias("demand_size"),
            interval.alias("demand_interval"),
        )

    def update_state(state: Column, week: Column) -> Column:
        interval = weeks_between(state.last_week_start, week.week_start)
        return make_state(
            week.week_start,
            state.demand_size * (1 - alpha) + week.sales_units * alpha,
            state.demand_interval * (1 - alpha) + interval * alpha,
        )

    first_week = col("weeks")[0]
    initial_state = make_state(
        first_week.week_start, first_week.sales_units.cast("double"), lit(1.0)
    )
    return (
        weekly.groupBy("productid", "channel")
        .agg(
            sort_array(collect_list(struct("week_start", "sales_units"))).alias("weeks")
        )
        .withColumn(
            "final",
            aggregate(
                F.slice("weeks", 2, F.size("weeks")), initial_state, update_state
            ),
        )
        .select(
            "productid", "channel", F.size("weeks").alias("selling_weeks"), "final.*"
        )
        .withColumn("weekly_rate", col("demand_size") / col("demand_interval"))
    )


def baseline_weekly_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate each product's baseline weekly demand from its promotion peaks."""
    return remove_peaks(
        aggregate_product_demand(Star.from_folder(spark, data_dir), ["week_start"])
    )


def intermittent_demand_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the weekly rate of intermittent demand for each product and channel."""
    return fit_croston(
        aggregate_product_demand(
            Star.from_folder(spark, data_dir), ["channel", "week_start"]
        )
    )
