"""Expressions for weeks starting on Monday, and for the weekly measure rows in report documents."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_sub,
    datediff,
    expr,
    lit,
    sequence,
    struct,
    to_json,
    weekday,
    when,
)

MAX_WEEK = 53

# Document labels: the week number prefix, and each measure's rowId in row order.
WEEK_PREFIX = "W"
ROW_IDS = {"net_sales": "Net Sales", "sales_units": "Sales Units"}


def week_start(date: Column) -> Column:
    """Return the Monday on or before the date."""
    return date_sub(date, weekday(date))


def weeks_between(start: Column, end: Column) -> Column:
    """Return the number of whole weeks between two Mondays."""
    return (datediff(end, start) / 7).cast("int")


def monday_sequence(start: Column, end: Column) -> Column:
    """Return an array of Mondays from ``start`` to ``end`` inclusive, or null if the range is empty."""
    return when(start <= end, sequence(start, end, expr("INTERVAL 7 DAYS")))


def week_label(week: Column) -> Column:
    """Format week 7 as ``W7``. Labels use the week number, so missing weeks do not shift later labels."""
    return concat(lit(WEEK_PREFIX), week.cast("string"))


def to_compact_json(value: Column) -> Column:
    """Serialise a value to compact JSON, keeping null fields."""
    return to_json(value, {"ignoreNullFields": "false"})


def measure_row(measure: str, data_row: Column) -> Column:
    """Build a struct of a measure's row ID and its weekly values."""
    return struct(lit(ROW_IDS[measure]).alias("rowId"), data_row.alias("dataRow"))


def encoded_row(measure: str, week_map: Column) -> Column:
    """Serialise a measure row to JSON, with ``dataRow`` as a nested JSON string."""
    return to_compact_json(measure_row(measure, to_compact_json(week_map)))
