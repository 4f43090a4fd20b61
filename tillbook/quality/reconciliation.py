"""Reconciliation of published document totals against the source sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, expr

from tillbook.functions.labels import year_label
from tillbook.functions.numbers import cast_decimals_to_double, total
from tillbook.operators.documents import document_total
from tillbook.operators.measures import SALE_ROWS, UNREADABLE_ROWS, Measure, summarize
from tillbook.operators.star import Star
from tillbook.plans.report import publish_report
from tillbook.sources.documents import NESTED, read_documents
from tillbook.sources.scratch import save_table, scratch_path

_SOURCE_MEASURES = (
    SALE_ROWS,
    UNREADABLE_ROWS,
    Measure("source_sales", "amount"),
    Measure("source_units", "units"),
)


class ReconciliationError(RuntimeError):
    """Raised when a year's document totals do not match its source sales."""


def reconcile(star: Star, documents: DataFrame) -> DataFrame:
    """Compare nested document totals with the source sales by year, and raise on any mismatch.

    The source totals use only sales and calendar, so an error in the product or store table, such
    as a duplicate key, shows up as a mismatch. Undated sales are listed but cannot be reconciled,
    because their documents contain no weekly values.
    """
    source = summarize(star.all_sales(), ["year"], _SOURCE_MEASURES)
    reported = documents.groupBy(col("year").alias("label")).agg(
        count("*").alias("documents"),
        total(document_total("net_sales")).alias("reported_sales"),
        total(document_total("sales_units")).cast("bigint").alias("reported_units"),
    )
    source_label = year_label(col("year"))
    yearly_totals = save_table(
        source.join(reported, source_label.eqNullSafe(col("label")), "full")
        .fillna(0, source.columns[1:] + reported.columns[1:])
        .withColumn("label", coalesce("label", source_label))
        .withColumn(
            "balanced",
            expr("source_sales = reported_sales AND source_units = reported_units"),
        )
    )
    unbalanced = (
        yearly_totals.filter(col("label").isNotNull() & ~col("balanced"))
        .select("label")
        .collect()
    )
    if unbalanced:
        labels = ", ".join(sorted(row.label for row in unbalanced))
        raise ReconciliationError(
            f"the documents of {labels} do not add up to the sales"
        )
    return yearly_totals.drop("label")


def report_reconciliation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the nested report and reconcile each year's written totals against the source sales."""
    output = output or scratch_path(spark)
    star = Star.from_folder(spark, data_dir)
    publish_report(star, output)
    return cast_decimals_to_double(
        reconcile(star, read_documents(spark, output, NESTED))
    )
