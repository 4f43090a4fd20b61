"""Convert weekly totals to report documents, and documents back to weekly rows.

A document holds one series' net sales and units for every week of its year. There are two
layouts. *Nested* documents have normalized labels and nested JSON objects. *Encoded* documents have
raw labels and serialize their weekly rows as JSON strings.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    create_map,
    element_at,
    explode,
    format_string,
    from_json,
    get,
    lit,
    map_from_arrays,
    map_values,
    map_zip_with,
    raise_error,
    struct,
    substr,
    transform,
    when,
)

from tillbook.functions.labels import (
    SERIES_COLUMNS,
    SERIES_LABELS,
    UNIQUE_KEY_LABELS,
    YEAR_PREFIX,
    series_key,
    unique_key,
    year_label,
)
from tillbook.functions.numbers import MONEY_TOTAL_TYPE
from tillbook.functions.weeks import (
    ROW_IDS,
    WEEK_PREFIX,
    encoded_row,
    measure_row,
    week_label,
)
from tillbook.operators.calendar import periods_of_year
from tillbook.operators.joins import broadcast_if_small
from tillbook.operators.periods import WEEK_COLUMNS, get_period_value, collect_periods
from tillbook.sources.documents import WEEK_MAP

_FAILFAST_OPTIONS = {"mode": "FAILFAST"}


class Breakdown(NamedTuple):
    """The grain of a nested document within a year: its label columns and their order in the key."""

    labels: tuple[str, ...]
    key_order: tuple[str, ...]

    @property
    def weekly_keys(self) -> tuple[str, ...]:
        return (*self.labels, "year", "week")


BY_SERIES = Breakdown(SERIES_LABELS, UNIQUE_KEY_LABELS)
BY_COUNTRY = Breakdown(("country", *SERIES_LABELS), ("country", *UNIQUE_KEY_LABELS))
BY_PRODUCT = Breakdown(("productid", "channel"), ("channel", "productid"))


def week_maps(
    weekly_totals: DataFrame, keys: Sequence[str], days: DataFrame
) -> DataFrame:
    """Return one row per series, with ``net_sales`` and ``sales_units`` as maps such as ``{W1: 37.30}``.

    Each map lists all weeks of the series' year in order, with 0 for weeks without sales. It is
    null for a series without a year.
    """

    def build_zero_filled_map(measure: str) -> Column:
        values = transform("periods", lambda week: get_period_value(week, measure))
        return map_from_arrays("week_labels", values).alias(measure)

    measures_df = weekly_totals.select(
        *keys, "week", *(col(name).cast(MONEY_TOTAL_TYPE) for name in ROW_IDS)
    )
    series = collect_periods(measures_df, keys, "week").join(
        _year_weeks(days), "year", "left"
    )
    return series.select(*keys, *map(build_zero_filled_map, ROW_IDS))


def nested_documents(
    weekly_totals: DataFrame, days: DataFrame, breakdown: Breakdown = BY_SERIES
) -> DataFrame:
    """Build one nested document per series in ``weekly_totals``.

    The totals are repartitioned by key, matching the partitioning used on write. This avoids
    shuffling the documents, which are many times larger than the totals.
    """
    keyed = weekly_totals.withColumn(
        "uniqueKey", unique_key(col("year"), *breakdown.key_order)
    )
    series = week_maps(
        keyed.repartition("uniqueKey"), ["uniqueKey", *breakdown.labels, "year"], days
    )
    return series.select(
        "uniqueKey",
        *breakdown.labels,
        year_label(col("year")).alias("year"),
        array(*(measure_row(name, col(name)) for name in ROW_IDS)).alias("dataRows"),
    )


def encoded_documents(weekly_totals: DataFrame, days: DataFrame) -> DataFrame:
    """Build one encoded document per series in ``weekly_totals``."""
    keyed = weekly_totals.withColumn("key", series_key())
    return week_maps(keyed.repartition("key"), ["key", *SERIES_COLUMNS], days).select(
        "key",
        *SERIES_LABELS,
        col("year").cast("string").alias("datecalendaryear"),
        array(*(encoded_row(name, col(name)) for name in ROW_IDS)).alias("dataRows"),
    )


def with_row_per_measure(documents: DataFrame) -> DataFrame:
    """Split the ``dataRows`` of encoded documents into ``net_sales_row`` and ``sales_units_row``."""
    measure_cols = {f"{name}_row": get("dataRows", i) for i, name in enumerate(ROW_IDS)}
    return documents.withColumns(measure_cols).drop("dataRows")


def encode_wide_rows(wide_df: DataFrame, measure: str, days: DataFrame) -> DataFrame:
    """Replace columns W1 to W53 with ``record``, an encoded row of the weeks that exist in that year."""
    week_array = array(*WEEK_COLUMNS).cast(f"array<{MONEY_TOTAL_TYPE}>")
    values = transform("periods", lambda week: element_at("all_weeks", week))
    other_cols = [name for name in wide_df.columns if name not in WEEK_COLUMNS]
    return (
        wide_df.select(*other_cols, week_array.alias("all_weeks"))
        .join(_year_weeks(days), "year", "left")
        .select(
            *other_cols,
            encoded_row(measure, map_from_arrays("week_labels", values)).alias(
                "record"
            ),
        )
    )


def data_row(data_rows: Column, measure: str) -> Column:
    """Return the ``dataRow`` with the measure's row id, regardless of its position in the array."""
    return get(F.filter(data_rows, lambda row: row["rowId"] == ROW_IDS[measure]), 0)[
        "dataRow"
    ]


def document_total(measure: str) -> Column:
    """Sum a nested document's weekly values for ``measure``, or return null if the measure is missing."""
    values = map_values(data_row(col("dataRows"), measure))
    zero = lit(0).cast(MONEY_TOTAL_TYPE)
    return aggregate(values, zero, lambda acc, x: (acc + x).cast(MONEY_TOTAL_TYPE))


def nested_weekly_rows(documents: DataFrame, century: int = 2000) -> DataFrame:
    """Explode nested documents into one row per week entry. Year labels are relative to ``century``."""
    year = _parse_number_after_prefix(YEAR_PREFIX, col("year")) + century
    return _explode_weekly_rows(
        documents, year, *(data_row(col("dataRows"), name) for name in ROW_IDS)
    )


def encoded_weekly_rows(documents: DataFrame) -> DataFrame:
    """Explode encoded documents into one row per week entry. Malformed embedded JSON fails the job."""
    row_schema = "rowId string, dataRow string"
    parsed_rows = transform(
        "dataRows", lambda text: from_json(text, row_schema, _FAILFAST_OPTIONS)
    )
    measure_maps = (
        from_json(data_row(col("rows"), name), WEEK_MAP, _FAILFAST_OPTIONS)
        for name in ROW_IDS
    )
    year = _parse_number_after_prefix("", col("datecalendaryear"))
    return _explode_weekly_rows(
        documents.withColumn("rows", parsed_rows), year, *measure_maps
    )


def _explode_weekly_rows(
    documents: DataFrame, year: Column, sales_map: Column, units_map: Column
) -> DataFrame:
    empty_map = create_map().cast(WEEK_MAP)
    entries = map_zip_with(
        coalesce(sales_map, empty_map),
        coalesce(units_map, empty_map),
        lambda _, sales, units: struct(sales.alias("sales"), units.alias("units")),
    )
    exploded = documents.withColumn("year", year).select(
        *SERIES_COLUMNS, explode(entries).alias("label", "entry")
    )
    return exploded.select(
        *SERIES_COLUMNS,
        _parse_number_after_prefix(WEEK_PREFIX, col("label")).alias("week"),
        col("entry.sales").alias("net_sales"),
        col("entry.units").cast("bigint").alias("sales_units"),
    )


def _parse_number_after_prefix(prefix: str, label: Column) -> Column:
    number = when(
        label.startswith(prefix), substr(label, lit(len(prefix) + 1)).try_cast("int")
    )
    error = raise_error(format_string("unreadable label '%s' in a document", label))
    return when(label.isNotNull(), coalesce(number, error))


def _year_weeks(days: DataFrame) -> DataFrame:
    weeks = periods_of_year(days, "week")
    return broadcast_if_small(
        weeks.withColumn("week_labels", transform("periods", week_label))
    )
