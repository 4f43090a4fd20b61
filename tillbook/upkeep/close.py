"""Sales close: consolidate all received data into final sales and publish the report."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from tillbook.functions.labels import SERIES_WEEK_COLUMNS
from tillbook.functions.numbers import cast_decimals_to_double
from tillbook.operators.changes import get_latest_amendments, apply_product_revisions
from tillbook.operators.documents import nested_documents
from tillbook.operators.joins import with_membership
from tillbook.operators.measures import Measure
from tillbook.operators.star import Star
from tillbook.quality.reconciliation import reconcile
from tillbook.sources.documents import NESTED, read_documents, write_documents
from tillbook.sources.files import Files
from tillbook.sources.scratch import save_table, scratch_path
from tillbook.sources.tables import AMENDMENTS, REVISIONS, SALE_COLUMNS, SALES_FILES
from tillbook.upkeep.deliveries import (
    RECEIPT_COLUMNS,
    check_headers,
    mark_current,
    split_lines,
)

_IS_FINAL = "status = 'final'"
_AUDIT_MEASURES = (
    Measure("received_sales", "amount * cast(copies AS decimal(18))"),
    Measure("deduplicated_sales", "if(copies > 0, amount, NULL)"),
    Measure("net_sales", f"if({_IS_FINAL}, amount, NULL)"),
    Measure("sales_units", f"if({_IS_FINAL}, units, NULL)"),
    Measure("sale_rows", f"int({_IS_FINAL})"),
)


def close_sales(
    star: Star,
    files: DataFrame,
    amendments: DataFrame,
    revisions: DataFrame,
    output: str,
) -> DataFrame:
    """Union sales with delivered files, deduplicate, apply amendments and revisions, and publish the report.

    Writes the ``rejected_files``, ``quarantine`` and ``sales`` tables to ``output``, which must not exist yet.
    The report in ``documents`` is built from and reconciled against the ``status=final`` partition of ``sales``.
    Returns the received, deduplicated and final totals for each series and week.
    """
    Files(star.spark, output).require_absent(output)
    combined_sales = star.sales.select(*SALE_COLUMNS).unionByName(
        _load_delivered_sales(files, output)
    )
    ledger = save_table(
        _deduplicate_and_amend(combined_sales, amendments),
        f"{output}/sales",
        partition_by=["status"],
    )
    products = save_table(
        apply_product_revisions(star.products, revisions).select(
            "productid", "current.*"
        )
    )
    star = replace(star, sales=ledger, products=products)
    weekly_totals = save_table(
        star.totals(star.all_sales(), SERIES_WEEK_COLUMNS, _AUDIT_MEASURES)
    )

    write_documents(
        nested_documents(weekly_totals.filter("sale_rows > 0"), star.days),
        f"{output}/documents",
        NESTED.key,
    )
    reconcile(
        replace(star, sales=ledger.filter(_IS_FINAL)),
        read_documents(star.spark, f"{output}/documents", NESTED),
    )
    return weekly_totals


def _load_delivered_sales(files: DataFrame, output: str) -> DataFrame:
    receipts = save_table(check_headers(files).select(*RECEIPT_COLUMNS))
    save_table(
        receipts.filter("NOT accepted").drop("accepted"), f"{output}/rejected_files"
    )
    # Few files are excluded, so an anti join on their IDs usually avoids shuffling the CSV text.
    excluded_ids = save_table(
        mark_current(receipts).filter("NOT is_current").select("file_id")
    )
    lines = save_table(
        split_lines(check_headers(files.join(excluded_ids, "file_id", "left_anti")))
    )
    save_table(
        lines.filter("NOT good").select("file_id", "file_name", "line_number", "line"),
        f"{output}/quarantine",
    )
    return lines.filter("good").select(*SALE_COLUMNS)


def _deduplicate_and_amend(sales: DataFrame, amendments: DataFrame) -> DataFrame:
    """Return distinct sales with the number of ``copies`` received (0 for amendments) and a final/replaced status."""
    latest_amendments = save_table(get_latest_amendments(amendments))
    status = when(col("amended"), "replaced").otherwise("final").alias("status")
    flagged = with_membership(sales, latest_amendments, "saleid", "amended")
    deduplicated = flagged.groupBy(*SALE_COLUMNS, status).agg(
        count("*").alias("copies")
    )
    amended_sales = latest_amendments.filter("NOT voided").select(
        *SALE_COLUMNS, lit("final").alias("status"), lit(0).alias("copies")
    )
    return deduplicated.unionByName(amended_sales)


def consolidated_sales_close(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the report of deduplicated, amended sales and return the weekly audit totals."""
    inputs = (
        table.read(spark, data_dir) for table in (SALES_FILES, AMENDMENTS, REVISIONS)
    )
    return cast_decimals_to_double(
        close_sales(
            Star.from_folder(spark, data_dir), *inputs, output or scratch_path(spark)
        )
    )
