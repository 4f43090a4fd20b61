"""Product and store labels, and the report keys built from them.

A *series* is one combination of division, gender, category, channel and year. Keys can collide
across series, so jobs group by the label columns and never by the key alone.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lpad,
    nullif,
    trim,
    upper,
)

HIERARCHY = ("division", "gender", "category")
STORE_LABELS = ("channel", "country")
SERIES_LABELS = (*HIERARCHY, "channel")
SERIES_COLUMNS = (*SERIES_LABELS, "year")
SERIES_WEEK_COLUMNS = (*SERIES_COLUMNS, "week")

# Components of a report key such as RY20_ONLINE_SHOES_UNKNOWN_HIKING.
YEAR_PREFIX = "RY"
UNIQUE_KEY_LABELS = ("channel", *HIERARCHY)
KEY_SEPARATOR = "_"
NULL_PLACEHOLDER = "UNKNOWN"

LabelStyle = Callable[[Column], Column]


def raw_label(text: Column) -> Column:
    """Return the label as stored, converting an empty string to null."""
    return nullif(text, lit(""))


def clean_label(text: Column) -> Column:
    """Trim and uppercase the label, returning null if the result is empty."""
    return upper(raw_label(trim(text)))


def year_label(year: Column) -> Column:
    """Format a year as a label, e.g. ``RY20`` for 2020. Returns null for a null year."""
    return concat(lit(YEAR_PREFIX), lpad((year % 100).cast("string"), 2, "0"))


def unique_key(year: Column, *labels: Column | str) -> Column:
    """Build a nested document's key from the year label and ``labels``, replacing nulls with UNKNOWN."""
    parts = [
        coalesce(part, lit(NULL_PLACEHOLDER)) for part in (year_label(year), *labels)
    ]
    return concat_ws(KEY_SEPARATOR, *parts)


def series_key() -> Column:
    """Build an encoded document's key from the series columns in order, skipping nulls."""
    return concat_ws(KEY_SEPARATOR, *SERIES_LABELS, col("year").cast("string"))
