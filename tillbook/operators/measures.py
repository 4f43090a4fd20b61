"""Measures that support partial aggregation.

A measure uses the same function to aggregate sales rows and to merge partial results. This lets a
job pre-aggregate before a large join, or merge an incremental load into stored totals.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillbook.functions.numbers import total


class Measure(NamedTuple):
    """An output column name, its SQL expression per sales row, and its aggregate function."""

    name: str
    per_sale: str
    combine: Callable[[str], Column] = total


NET_SALES = Measure("net_sales", "amount")
SALES_UNITS = Measure("sales_units", "units")
SALE_ROWS = Measure("sale_rows", "1")
UNREADABLE_ROWS = Measure("unreadable_rows", "int(amount IS NULL OR units IS NULL)")
FIRST_RECEIVED = Measure("first_received_at", "received_at", F.min)
LAST_RECEIVED = Measure("last_received_at", "received_at", F.max)
SALES_AND_UNITS = (NET_SALES, SALES_UNITS)


def with_measures(sales: DataFrame, measures: Sequence[Measure]) -> DataFrame:
    """Add a column with the row-level value of each measure."""
    return sales.withColumns(
        {measure.name: expr(measure.per_sale) for measure in measures}
    )


def combine(
    partials: DataFrame, keys: Sequence[str], measures: Sequence[Measure]
) -> DataFrame:
    """Aggregate existing measure columns by ``keys``."""
    return partials.groupBy(*keys).agg(
        *(m.combine(m.name).alias(m.name) for m in measures)
    )


def summarize(
    sales: DataFrame, keys: Sequence[str], measures: Sequence[Measure]
) -> DataFrame:
    """Compute the measures and aggregate them by ``keys``, which must be columns of ``sales``."""
    return combine(with_measures(sales, measures), keys, measures)
