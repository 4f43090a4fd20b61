"""The consumption report: one zero-filled document of weekly net sales and units per series.

The ``publish_*`` functions take any :class:`Star` and write files. The jobs below them do the same
for a data directory and return what was written. Sales are scanned once, and only partial weekly
aggregates are shuffled.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, count, lit, map_keys

from tillbook.functions.labels import SERIES_WEEK_COLUMNS, raw_label
from tillbook.functions.numbers import cast_decimals_to_double, total
from tillbook.operators.documents import (
    BY_COUNTRY,
    BY_PRODUCT,
    Breakdown,
    data_row,
    document_total,
    encoded_documents,
    encoded_weekly_rows,
    nested_documents,
    nested_weekly_rows,
)
from tillbook.operators.star import Star
from tillbook.sources.documents import (
    ENCODED,
    NESTED,
    nested_layout,
    read_documents,
    read_extracts,
    replace_documents,
    write_document_folders,
    write_documents,
    write_extracts,
)
from tillbook.sources.scratch import scratch_path


def nested_report(star: Star) -> DataFrame:
    """Build the nested documents. Undated sales get documents without a year or weekly values."""
    return nested_documents(
        star.totals(star.all_sales(), SERIES_WEEK_COLUMNS), star.days
    )


def encoded_report(star: Star) -> DataFrame:
    """Build the encoded documents from raw labels, so spelling variants form separate series."""
    return encoded_documents(
        star.totals(star.all_sales(), SERIES_WEEK_COLUMNS, style=raw_label), star.days
    )


def dated_report(star: Star, breakdown: Breakdown) -> DataFrame:
    """Build nested documents from the dated sales for the given breakdown."""
    return nested_documents(
        star.totals(star.dated_sales(), breakdown.weekly_keys), star.days, breakdown
    )


def publish_report(star: Star, output: str) -> None:
    """Write the nested report to a directory that must not exist yet."""
    write_documents(nested_report(star), output, NESTED.key)


def publish_encoded_report(star: Star, output: str) -> None:
    """Write the encoded report to a directory that must not exist yet."""
    write_documents(encoded_report(star), output, ENCODED.key)


def publish_extracts(star: Star, output: str) -> None:
    """Write the nested report with one directory per key, so that a consumer can fetch one series."""
    write_extracts(nested_report(star), output, NESTED.key)


def publish_year(star: Star, output: str, year: int) -> None:
    """Write or overwrite the nested documents in ``output/<year>``, leaving other years unchanged."""
    # Filtering on literal date ids lets predicate pushdown skip files and row groups that contain none of them.
    date_ids = [
        day.dateid
        for day in star.days.filter(col("year") == year).select("dateid").collect()
    ]
    filtered_star = replace(star, sales=star.sales.filter(col("dateid").isin(date_ids)))
    replace_documents(nested_report(filtered_star), output, str(year), NESTED.key)


def describe_extracts(spark: SparkSession, path: str) -> DataFrame:
    """Read the written extracts and return counts and totals per key."""
    summary = (
        read_extracts(spark, path, NESTED)
        .groupBy(NESTED.key)
        .agg(
            count("*").alias("documents"),
            total(array_size(map_keys(data_row(col("dataRows"), "net_sales")))).alias(
                "week_values"
            ),
            total(document_total("net_sales")).alias("net_sales"),
            total(document_total("sales_units")).cast("bigint").alias("sales_units"),
        )
    )
    return cast_decimals_to_double(summary)


def published_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the nested report and return its documents."""
    output = output or scratch_path(spark)
    publish_report(Star.from_folder(spark, data_dir), output)
    return read_documents(spark, output, NESTED.verbatim())


def published_extracts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish one extract per key and return a summary of each."""
    output = output or scratch_path(spark)
    publish_extracts(Star.from_folder(spark, data_dir), output)
    return describe_extracts(spark, output)


def consumption_report_one_year(
    spark: SparkSession, data_dir: str, output: str | None = None, year: int = 2020
) -> DataFrame:
    """Publish or republish one year of the nested report and return that year's documents."""
    output = output or scratch_path(spark)
    publish_year(Star.from_folder(spark, data_dir), output, year)
    return read_documents(spark, f"{output}/{year}", NESTED.verbatim())


def consumption_report_by_country(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each country's weekly documents to a separate directory for that country's team."""
    output = output or scratch_path(spark)
    documents = dated_report(Star.from_folder(spark, data_dir), BY_COUNTRY)
    write_document_folders(documents, output, folder_by="country")
    return read_documents(spark, output, nested_layout(BY_COUNTRY.labels).verbatim())


def consumption_report_by_product(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a weekly document per product, channel and year, for replenishment."""
    output = output or scratch_path(spark)
    write_documents(
        dated_report(Star.from_folder(spark, data_dir), BY_PRODUCT), output, NESTED.key
    )
    return read_documents(spark, output, nested_layout(BY_PRODUCT.labels).verbatim())


def read_weekly_rows(
    spark: SparkSession, nested_path: str, encoded_path: str
) -> DataFrame:
    """Read published documents of both layouts into one long-format table with a ``layout`` column."""
    nested = nested_weekly_rows(read_documents(spark, nested_path, NESTED))
    encoded = encoded_weekly_rows(read_documents(spark, encoded_path, ENCODED))
    return nested.select(lit("nested").alias("layout"), "*").unionByName(
        encoded.select(lit("encoded").alias("layout"), "*")
    )


def documents_to_weekly_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the report in both layouts and read the files back as weekly rows."""
    output = output or scratch_path(spark)
    star = Star.from_folder(spark, data_dir)
    publish_report(star, f"{output}/nested")
    publish_encoded_report(star, f"{output}/encoded")
    return cast_decimals_to_double(
        read_weekly_rows(spark, f"{output}/nested", f"{output}/encoded")
    )
