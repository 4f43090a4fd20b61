"""Time series transformations on aggregates: gap filling, weekly pivots and prior-period values.

The inputs have one row per group and period, so group size is bounded by the calendar length.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    explode,
    inline,
    lit,
    map_from_entries,
    map_keys,
    struct,
    transform,
    try_element_at,
    when,
)

from tillbook.functions.numbers import total
from tillbook.functions.weeks import MAX_WEEK, WEEK_PREFIX, week_label
from tillbook.operators.calendar import periods_of_year
from tillbook.operators.joins import broadcast_if_small
from tillbook.sources.scratch import shuffle_partitions

WEEK_COLUMNS = [f"{WEEK_PREFIX}{week}" for week in range(1, MAX_WEEK + 1)]


def collect_periods(
    totals: DataFrame, keys: Sequence[str], period_col: str
) -> DataFrame:
    """Return one row per group with ``by_period``, a map from each non-null period to its measures."""
    entry = struct(period_col, struct(*_measure_columns(totals, keys, period_col)))
    entries = collect_list(when(F.col(period_col).isNotNull(), entry))
    return totals.groupBy(*keys).agg(map_from_entries(entries).alias("by_period"))


def get_period_value(period: Column, measure_col: str) -> Column:
    """Look up a measure for one period in the ``by_period`` map, defaulting to 0."""
    return coalesce(try_element_at("by_period", period)[measure_col], lit(0))


def observed_periods() -> Column:
    """Return the periods in a group's ``by_period`` map, for building per-group period ranges."""
    return map_keys("by_period")


def fill_periods(
    totals: DataFrame, keys: Sequence[str], period_col: str, periods: Column
) -> DataFrame:
    """Return one row per group and element of the ``periods`` array, filling gaps with 0."""
    collected = collect_periods(_repartition_by_keys(totals, keys), keys, period_col)
    return _explode_periods(
        collected, keys, period_col, periods, _measure_columns(totals, keys, period_col)
    )


def fill_year(
    totals: DataFrame, keys: Sequence[str], period_col: str, days: DataFrame
) -> DataFrame:
    """Return one row per group and calendar week or month of its ``year``, filling gaps with 0."""
    calendar = broadcast_if_small(periods_of_year(days, period_col))
    collected = collect_periods(
        _repartition_by_keys(totals, keys), keys, period_col
    ).join(calendar, "year")
    return _explode_periods(
        collected,
        keys,
        period_col,
        F.col("periods"),
        _measure_columns(totals, keys, period_col),
    )


def pivot_weeks(weekly: DataFrame, keys: Sequence[str], measure_col: str) -> DataFrame:
    """Pivot a measure into columns W1 to W53, with one row per group and 0 for missing weeks."""
    labelled = weekly.withColumn("week", week_label(F.col("week")))
    return (
        labelled.groupBy(*keys)
        .pivot("week", WEEK_COLUMNS)
        .sum(measure_col)
        .fillna(0, WEEK_COLUMNS)
    )


def with_prior_period(
    totals: DataFrame, keys: Sequence[str], period_col: str, next_period: Column
) -> DataFrame:
    """Add ``prior_<measure>`` for each measure, where ``next_period`` computes the following period.

    A group has a row if it has totals in either period, with 0 for the missing one. Each row is
    exploded into both periods, which scans the input once where a self-join would scan it twice.
    """
    measure_cols = _measure_columns(totals, keys, period_col)
    is_prior = F.col("is_prior")
    return (
        totals.withColumn("is_prior", explode(lit([False, True])))
        .withColumn(
            period_col, when(is_prior, next_period).otherwise(F.col(period_col))
        )
        .groupBy(*keys, period_col)
        .agg(
            *(total(when(~is_prior, F.col(name))).alias(name) for name in measure_cols),
            *(
                total(when(is_prior, F.col(name))).alias(f"prior_{name}")
                for name in measure_cols
            ),
        )
    )


def _measure_columns(
    totals: DataFrame, keys: Sequence[str], period_col: str
) -> list[str]:
    return [name for name in totals.columns if name not in (*keys, period_col)]


def _repartition_by_keys(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pin the partition count. Spark would size partitions by the sparse input, not the exploded output."""
    return totals.repartition(shuffle_partitions(totals.sparkSession), *keys)


def _explode_periods(
    collected: DataFrame,
    keys: Sequence[str],
    period_col: str,
    periods: Column,
    measure_cols: Sequence[str],
) -> DataFrame:
    def build_row(period: Column) -> Column:
        return struct(
            period.alias(period_col),
            *(get_period_value(period, col).alias(col) for col in measure_cols),
        )

    return collected.select(*keys, inline(transform(periods, build_row)))
