"""Intermediate stages of the report pipeline, for tracing a value back to its source.

Each job stops after one pipeline step and returns that step's result over all sales.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tillbook.functions.labels import (
    HIERARCHY,
    SERIES_COLUMNS,
    SERIES_WEEK_COLUMNS,
    STORE_LABELS,
    UNIQUE_KEY_LABELS,
    raw_label,
    unique_key,
    year_label,
)
from tillbook.functions.numbers import cast_decimals_to_double
from tillbook.functions.weeks import ROW_IDS, to_compact_json, measure_row
from tillbook.operators.documents import (
    encode_wide_rows,
    week_maps,
    with_row_per_measure,
)
from tillbook.operators.joins import lookup
from tillbook.operators.measures import NET_SALES, SALE_ROWS, SALES_UNITS, summarize
from tillbook.operators.periods import fill_year
from tillbook.operators.star import Star
from tillbook.plans.report import encoded_report, nested_report
from tillbook.plans.tables import (
    distinct_series,
    aggregate_weekly_sales,
    pivot_weekly_sales,
    with_series_key,
)
from tillbook.sources.tables import SALE_COLUMNS

_CONTROL_TOTALS = (SALE_ROWS, NET_SALES, SALES_UNITS)


def typed_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's raw measures alongside their parsed values."""
    sales = Star.from_folder(spark, data_dir).typed_sales()
    return cast_decimals_to_double(
        sales.select("saleid", "netsales", "amount", "salesunits", "units")
    )


def report_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the three foreign keys and two measures that the report uses."""
    sales = Star.from_folder(spark, data_dir).typed_sales()
    measure_cols = col("amount").alias("net_sales"), col("units").alias("sales_units")
    return cast_decimals_to_double(
        sales.select("dateid", "productid", "storeid", *measure_cols)
    )


def identified_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales with non-null date, product and store ids, whether or not those match a dimension row."""
    sales = Star.from_folder(spark, data_dir).sales
    return sales.dropna(subset=["dateid", "productid", "storeid"]).select(*SALE_COLUMNS)


def sales_with_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with its date, year and week from the date dimension."""
    return (
        Star.from_folder(spark, data_dir)
        .all_sales()
        .select("saleid", "dateid", "sale_date", "year", "week")
    )


def sales_with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with its hierarchy from the product dimension."""
    star = Star.from_folder(spark, data_dir)
    return lookup(star.sales, star.product_labels(raw_label), "productid").select(
        "saleid", "productid", *HIERARCHY
    )


def sales_with_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with its channel and country from the store dimension."""
    star = Star.from_folder(spark, data_dir)
    return star.with_store(star.sales, style=raw_label).select(
        "saleid", "storeid", *STORE_LABELS
    )


def control_totals_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all sales by year and the month inferred when rebuilding the calendar."""
    return _control_totals(Star.from_folder(spark, data_dir), "year", "month")


def control_totals_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all sales by their rebuilt date."""
    return _control_totals(Star.from_folder(spark, data_dir), "sale_date")


def control_totals_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all sales by calendar year and ISO week."""
    return _control_totals(Star.from_folder(spark, data_dir), "year", "week")


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every calendar date in order with its sales count, to expose days without sales."""
    star = Star.from_folder(spark, data_dir)
    daily_counts = star.days.join(
        summarize(star.sales, ["dateid"], [SALE_ROWS]), "dateid", "left"
    )
    return (
        daily_counts.select("sale_date", "dateid", "sale_rows")
        .fillna(0)
        .orderBy("sale_date", "dateid")
    )


def encoded_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encoded report's key for each series, with its sales count."""
    star = Star.from_folder(spark, data_dir)
    return with_series_key(
        star.totals(star.all_sales(), SERIES_COLUMNS, [SALE_ROWS], raw_label)
    )


def nested_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nested report's key and year label for each series, with its sales count."""
    star = Star.from_folder(spark, data_dir)
    year = col("year")
    key_cols = unique_key(year, *UNIQUE_KEY_LABELS).alias("uniqueKey"), year_label(
        year
    ).alias("year_label")
    return star.totals(star.all_sales(), SERIES_COLUMNS, [SALE_ROWS]).select(
        *key_cols, "*"
    )


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct keys of the encoded report."""
    return distinct_series(spark, data_dir).select("key").distinct()


def sorted_weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly totals sorted by key and week, without writing them."""
    return cast_decimals_to_double(
        aggregate_weekly_sales(Star.from_folder(spark, data_dir))
    ).orderBy("key", "week")


def zeroed_weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly totals with 0 instead of null for weeks with no parseable values."""
    weekly = aggregate_weekly_sales(Star.from_folder(spark, data_dir))
    return cast_decimals_to_double(weekly.fillna(0, ["weekly_sales", "weekly_units"]))


def week_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per dated series and week of its year, with the sales count."""
    star = Star.from_folder(spark, data_dir)
    weekly = star.totals(
        star.dated_sales(), SERIES_WEEK_COLUMNS, [SALE_ROWS], raw_label
    )
    return with_series_key(fill_year(weekly, SERIES_COLUMNS, "week", star.days))


def weekly_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each series' sales counts into the zero-filled week columns of the wide tables."""
    return pivot_weekly_sales(Star.from_folder(spark, data_dir), SALE_ROWS)


def encoded_net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each row of the wide net sales table as a labelled JSON record."""
    star = Star.from_folder(spark, data_dir)
    return encode_wide_rows(
        pivot_weekly_sales(star, NET_SALES), NET_SALES.name, star.days
    )


def series_week_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dated series' two week-to-value maps as JSON strings."""
    return _week_maps(Star.from_folder(spark, data_dir)).withColumns(
        {name: to_compact_json(col(name)) for name in ROW_IDS}
    )


def series_measure_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dated series' two week-to-value maps with their row ids, as JSON strings."""
    return _week_maps(Star.from_folder(spark, data_dir)).withColumns(
        {name: to_compact_json(measure_row(name, col(name))) for name in ROW_IDS}
    )


def nested_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nested documents, with ``dataRows`` as a JSON string, without publishing them."""
    return nested_report(Star.from_folder(spark, data_dir)).withColumn(
        "dataRows", to_compact_json(col("dataRows"))
    )


def encoded_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series with both of its encoded rows, without publishing them."""
    return with_row_per_measure(encoded_report(Star.from_folder(spark, data_dir)))


def encoded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each encoded document serialized as the JSON line that would be published."""
    documents = encoded_report(Star.from_folder(spark, data_dir))
    return documents.select(
        "key", to_compact_json(struct(*documents.columns)).alias("line")
    )


def _control_totals(star: Star, *keys: str) -> DataFrame:
    return cast_decimals_to_double(summarize(star.all_sales(), keys, _CONTROL_TOTALS))


def _week_maps(star: Star) -> DataFrame:
    return week_maps(
        star.totals(star.dated_sales(), SERIES_WEEK_COLUMNS), SERIES_COLUMNS, star.days
    )
