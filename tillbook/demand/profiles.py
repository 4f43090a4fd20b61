"""Smoothed seasonal factors from weekly unit totals, shared by the forecasting models.

A week's factor is the ratio of its units to a centred one-year moving average. Sharp peaks, such as the
weeks before Christmas, are estimated from sales pooled across categories. Each category adds a smoothed
adjustment, which shrinks towards 1 where data is sparse, and any sharp peaks specific to that category.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    log,
    pmod,
    sequence,
    sort_array,
    weekofyear,
    when,
)

from tillbook.functions.weeks import monday_sequence
from tillbook.operators.joins import broadcast_if_small, join_null_safe
from tillbook.operators.periods import fill_periods, observed_periods
from tillbook.sources.scratch import save_table

WEEKS_PER_YEAR = 52
# Pseudo-count added to actual and expected units to shrink every factor towards 1.
_PRIOR_UNITS = 30
_SMOOTHING_WEEKS = 6
# Observations above the robust fit are downweighted, reaching zero weight at this multiple of the fit.
_ZERO_WEIGHT_RATIO = 30
# A category's profile is left unsmoothed if smoothing would distort any week by more than this factor.
_SHARP_RATIO = 2


def seasonal_phase(week_start: Column) -> Column:
    """Return the zero-based week of the year, from 0 to 51. Week 53 is treated as week 52."""
    return least(weekofyear(week_start), lit(WEEKS_PER_YEAR)) - 1


def with_robust_units(filled_weekly: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``units``: weekly ``sales_units`` with high outliers progressively shrunk towards a robust fit.

    A single mistyped quantity could otherwise dominate the level or seasonality. The fit is the larger
    of two medians: the same week across years, each normalized by its surrounding year, and a rolling
    three-week median. Recurring or sustained peaks are therefore preserved regardless of magnitude.
    """
    series_window = Window.partitionBy(*keys).orderBy("week_start")
    phase_window = Window.partitionBy(*keys, seasonal_phase(col("week_start")))
    centred_year_window = series_window.rowsBetween(
        -WEEKS_PER_YEAR // 2, WEEKS_PER_YEAR // 2
    )
    shifted_units = col("height")

    def lower_median(values: Column, window: WindowSpec) -> Column:
        """Return the lower median, or null for fewer than two values, since a lone value may be an outlier."""
        count = F.count(values).over(window)
        sorted_values = sort_array(collect_list(values).over(window))
        return when(count > 1, get(sorted_values, ((count - 1) / 2).cast("int")))

    seasonal_fit = col("usual") * coalesce(
        lower_median(shifted_units / col("usual"), phase_window), lit(1)
    )
    robust_fit = least(
        shifted_units,
        greatest(
            seasonal_fit, lower_median(shifted_units, series_window.rowsBetween(-1, 1))
        ),
    )
    scaled_residual = least(
        log(shifted_units / col("fit")) / math.log(_ZERO_WEIGHT_RATIO), lit(1)
    )
    return (
        filled_weekly.withColumn(
            "height", greatest("sales_units", lit(0)) + _PRIOR_UNITS
        )
        .withColumn("usual", lower_median(shifted_units, centred_year_window))
        .withColumn("fit", robust_fit)
        .withColumn(
            "units",
            col("fit")
            + (1 - scaled_residual**2) ** 2 * (shifted_units - col("fit"))
            - _PRIOR_UNITS,
        )
        .drop("height", "usual", "fit")
    )


def compute_seasonal_factors(weekly: DataFrame) -> DataFrame:
    """Compute ``market_factor`` and the combined ``season`` factor for every ``category`` and ``phase``.

    ``weekly`` must have ``category``, ``week_start`` and ``sales_units``, at category-week grain or finer.
    """
    phase_totals = _compute_actual_and_expected_units(weekly)
    phase_window = Window.partitionBy("phase")
    market_factor = _smoothed_factor(
        F.sum("units").over(phase_window), F.sum("expected").over(phase_window)
    )
    offset = col("offset")
    kernel_weight = 1 - F.abs(offset) / (_SMOOTHING_WEEKS + 1)
    category_factor = _smoothed_factor(
        F.sum(kernel_weight * col("units")),
        F.sum(kernel_weight * col("expected") * col("market_factor")),
    )

    def centre_value(name: str) -> Column:
        return F.max(when(offset == 0, col(name))).alias(name)

    factors = (
        phase_totals.withColumn("market_factor", market_factor)
        .withColumn(
            "offset", explode(sequence(lit(-_SMOOTHING_WEEKS), lit(_SMOOTHING_WEEKS)))
        )
        .groupBy("category", pmod(col("phase") + offset, WEEKS_PER_YEAR).alias("phase"))
        .agg(
            category_factor.alias("wave"),
            *map(centre_value, ("market_factor", "units", "expected"))
        )
        .withColumn("smooth", col("market_factor") * col("wave"))
        .withColumn(
            "rest", _smoothed_factor(col("units"), col("expected") * col("smooth"))
        )
        .withColumn(
            "sharp",
            F.max(F.abs(log("rest"))).over(Window.partitionBy("category"))
            > math.log(_SHARP_RATIO),
        )
        .select(
            "category",
            "phase",
            "market_factor",
            expr("smooth * if(sharp, rest, 1) AS season"),
        )
    )
    return broadcast_if_small(save_table(factors))


def with_seasonal_factors(weekly: DataFrame, factors: DataFrame) -> DataFrame:
    """Add the seasonal factors for each row's ``category`` and ``week_start``."""
    return join_null_safe(
        weekly.withColumn("phase", seasonal_phase(col("week_start"))),
        factors,
        ["category", "phase"],
    )


def _compute_actual_and_expected_units(weekly: DataFrame) -> DataFrame:
    """Compute outlier-adjusted ``units`` and the non-seasonal ``expected`` baseline per category and phase."""
    totals = weekly.groupBy("category", "week_start").agg(
        F.sum("sales_units").alias("sales_units")
    )
    week_range = monday_sequence(
        array_min(observed_periods()), array_max(observed_periods())
    )
    half_year = WEEKS_PER_YEAR // 2
    centred_year_window = (
        Window.partitionBy("category")
        .orderBy("week_start")
        .rowsBetween(-half_year, half_year)
    )
    phase_totals = (
        with_robust_units(
            fill_periods(totals, ["category"], "week_start", week_range), ["category"]
        )
        .withColumn("expected", avg("units").over(centred_year_window))
        .groupBy("category", seasonal_phase(col("week_start")).alias("phase"))
        .agg(F.sum("units").alias("units"), F.sum("expected").alias("expected"))
    )
    return fill_periods(
        phase_totals, ["category"], "phase", sequence(lit(0), lit(WEEKS_PER_YEAR - 1))
    )


def _smoothed_factor(units: Column, expected: Column) -> Column:
    return (units + _PRIOR_UNITS) / (expected + _PRIOR_UNITS)
