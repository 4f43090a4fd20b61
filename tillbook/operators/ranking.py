"""Exact running totals and medians over groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, struct

from tillbook.sources.scratch import save_table

MAX_GROUP_ROWS_PER_TASK = 250_000


def running_totals(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    figures: Sequence[str],
) -> DataFrame:
    """Add the inclusive ``running_<name>`` and the group's ``total_<name>`` for each column in ``figures``.

    If every group is small, a plain window is used. Otherwise the rows are range-partitioned, and
    each partition's cumulative sum is offset by the group's total over the preceding partitions.
    The input is scanned more than once, so pass a materialized table.
    """
    if (
        rows.groupBy(*group)
        .count()
        .filter(col("count") > MAX_GROUP_ROWS_PER_TASK)
        .isEmpty()
    ):
        return _with_window_totals(rows, group, order, figures)

    # Materialize the partitions: range boundaries are sampled and could change on recomputation.
    partition_key = struct(*group, spark_partition_id().alias("block"))
    partitioned = save_table(
        rows.repartitionByRange(*group, *order).withColumn("cell", partition_key)
    )
    partition_sums = partitioned.groupBy("cell").agg(
        *(F.sum(name).alias(name) for name in figures)
    )
    cumulative_sums = _with_window_totals(
        partition_sums, [f"cell.{key}" for key in group], ["cell.block"], figures
    )
    offsets = cumulative_sums.select(
        "cell",
        *(
            (col(f"running_{name}") - col(name)).alias(f"before_{name}")
            for name in figures
        ),
        *(f"total_{name}" for name in figures),
    )
    window = (
        Window.partitionBy("cell")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_cols = {
        f"running_{name}": col(f"before_{name}") + F.sum(name).over(window)
        for name in figures
    }
    temp_cols = ["cell", *(f"before_{name}" for name in figures)]
    return partitioned.join(offsets, "cell").withColumns(running_cols).drop(*temp_cols)


def middle_values(
    value_counts: DataFrame,
    group: Sequence[str],
    value: str,
    also_total: Sequence[str] = (),
) -> DataFrame:
    """Return each group's median row, or its lower and upper median rows if they differ.

    ``value_counts`` has one row per group and value, with the value's frequency in ``occurrences``.
    The columns named in ``also_total`` get their group's sum as ``total_<name>``.
    """
    ranked = running_totals(
        value_counts, group, [col(value)], ["occurrences", *also_total]
    )
    running_count = col("running_occurrences")
    group_size = col("total_occurrences")
    return ranked.filter(
        (running_count * 2 >= group_size)
        & ((running_count - col("occurrences")) * 2 <= group_size)
    )


def _with_window_totals(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    figures: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*group).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.select(
        "*",
        *(
            F.sum(name).over(running_window).alias(f"running_{name}")
            for name in figures
        ),
        *(F.sum(name).over(full_window).alias(f"total_{name}") for name in figures),
    )
