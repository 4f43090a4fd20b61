"""Validate and ingest the sales CSV files delivered by stores.

A file is *accepted* if its header is well-formed and names each sales column exactly once. Among
accepted files with the same name, the latest is *current* and supersedes the others. A line is *good* if
it is well-formed and has the same number of fields as the header.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    count_if,
    element_at,
    lit,
    lower,
    nullif,
    posexplode_outer,
    size,
    struct,
    when,
)

from tillbook.functions import csv_lines
from tillbook.functions.numbers import cast_decimals_to_double, total
from tillbook.operators.changes import get_latest_records
from tillbook.operators.star import with_amount_and_units
from tillbook.sources.scratch import save_table, scratch_path, scratch_scope
from tillbook.sources.tables import SALE_COLUMNS, SALES_FILES
from tillbook.upkeep.stored import StoredTable, id_range_partition_expr

_SALES_SCHEMA = (
    "file_id bigint, line_number int, saleid string, amount decimal(18,2), units int, "
    "storeid string, dateid string, productid string"
)
_QUARANTINE_SCHEMA = "file_id bigint, file_name string, line_number int, line string"
_RECEIPT_SCHEMA = "file_id bigint, file_name string, received_at timestamp_ntz, accepted boolean, missing_columns string"
RECEIPT_COLUMNS = ("file_id", "file_name", "received_at", "accepted", "missing_columns")


def check_headers(files: DataFrame) -> DataFrame:
    """Add the lower-cased ``header`` names, ``accepted`` and ``missing_columns`` to each file."""
    required_columns = lit(sorted(SALE_COLUMNS))
    header_columns = csv_lines.fields(col("header"))
    missing_columns = array_except(required_columns, "header")
    match_count = size(
        F.filter("header", lambda name: array_contains(required_columns, name))
    )
    return (
        files.withColumn("header", lower(csv_lines.header_line(col("csv_text"))))
        .withColumn("header", coalesce(header_columns, array()))
        .withColumn(
            "accepted",
            (size(missing_columns) == 0) & (match_count == len(SALE_COLUMNS)),
        )
        .withColumn("missing_columns", array_join(missing_columns, ","))
    )


def split_lines(checked_files: DataFrame) -> DataFrame:
    """Explode files into one row per line, with receipt columns and parsed values if ``good``, else the raw ``line``.

    Empty lines and the data lines of rejected files are dropped. Line 1 is kept with a null ``good``,
    so that every file has at least one row.
    """

    def get_field(name: str) -> Column:
        return nullif(
            when(col("good"), element_at("fields", col("places")[name])), lit("")
        )

    column_positions = struct(
        *(
            array_position("header", name).cast("int").alias(name)
            for name in SALE_COLUMNS
        )
    )
    lines = csv_lines.lines(when(col("accepted"), col("csv_text")).otherwise(""))
    column_count = size("header").alias("width")
    numbered_lines = (
        checked_files.select(
            *RECEIPT_COLUMNS,
            column_positions.alias("places"),
            column_count,
            lines.alias("lines"),
        )
        .select("*", posexplode_outer("lines").alias("index", "line"))
        .drop("lines")
        .filter((col("index") == 0) | (col("line") != ""))
        .withColumns(
            {"line_number": col("index") + 1, "fields": csv_lines.fields(col("line"))}
        )
        .withColumn(
            "good",
            when(col("index") > 0, array_size("fields").eqNullSafe(col("width"))),
        )
    )
    values = (get_field(name).alias(name) for name in SALE_COLUMNS)
    bad_line = when(~col("good"), col("line")).alias("line")
    return with_amount_and_units(
        numbered_lines.select(
            *RECEIPT_COLUMNS, "line_number", bad_line, "good", *values
        )
    )


def mark_current(receipts: DataFrame) -> DataFrame:
    """Add ``is_current``, which is true for the latest accepted file of each name."""
    accepted = receipts.filter("accepted").select("file_name", "received_at", "file_id")
    current = get_latest_records(accepted, ["file_name"], ["received_at", "file_id"])
    current_flags = current.select("file_id", lit(True).alias("is_current"))
    return receipts.join(current_flags, "file_id", "left").fillna(False, "is_current")


def file_manifest(files: DataFrame) -> DataFrame:
    """Return each file's status, missing columns, line counts and control total."""
    metrics = {
        "good_lines": count_if("good"),
        "bad_lines": count_if(~col("good")),
        "net_sales": total("amount"),
    }
    lines_by_file = split_lines(check_headers(files)).groupBy(*RECEIPT_COLUMNS)
    receipts = save_table(
        lines_by_file.agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    status = (
        when(col("is_current"), "current")
        .when(col("accepted"), "superseded")
        .otherwise("rejected")
    )
    return mark_current(receipts).select(
        "file_id", "file_name", status.alias("status"), "missing_columns", *metrics
    )


class DeliveryTables:
    """Ingestion tables: ``sales`` for loaded rows, ``quarantine`` for bad lines and ``receipts`` for processed files."""

    def __init__(
        self, spark: SparkSession, folder: str, files_per_partition: int = 256
    ):
        partition_expr = id_range_partition_expr("file_id", files_per_partition)
        self.sales = StoredTable(
            spark, f"{folder}/sales", _SALES_SCHEMA, partition_expr
        )
        self.quarantine = StoredTable(
            spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA, partition_expr
        )
        self.receipts = StoredTable(spark, f"{folder}/receipts", _RECEIPT_SCHEMA)

    @scratch_scope()
    def load(self, files: DataFrame) -> None:
        """Load the files that have no receipt yet, replacing those that they supersede.

        New lines are appended. Existing rows are rewritten only in partitions (ranges of ``files_per_partition``
        IDs) that contain a superseded file. Receipts are written last, so after a failure the files still
        count as new, and a retry replaces any rows that the failed attempt wrote for them.
        """
        processed = self.receipts.read()
        min_id, max_id = (
            files.join(processed, "file_id", "left_anti")
            .agg(F.min("file_id"), F.max("file_id"))
            .first()
        )
        if min_id is None:
            return
        # IDs roughly follow arrival order, so this range filter lets scans skip the CSV text of older files.
        in_id_range = col("file_id").between(min_id, max_id)
        new_files = files.filter(in_id_range).join(
            processed.filter(in_id_range), "file_id", "left_anti"
        )
        new_receipts = save_table(check_headers(new_files).select(*processed.columns))

        prior_receipts = processed.join(
            new_receipts.select("file_name").distinct(), "file_name", "left_semi"
        )
        file_versions = new_receipts.withColumn("is_new", lit(True)).unionByName(
            prior_receipts.withColumn("is_new", lit(False))
        )
        flagged = save_table(mark_current(file_versions))
        ids_to_delete = flagged.filter("is_new OR NOT is_current").select("file_id")
        files_to_load = files.filter(in_id_range).join(
            flagged.filter("is_new AND is_current"), "file_id", "left_semi"
        )

        lines = save_table(split_lines(check_headers(files_to_load)))
        _replace_file_rows(self.sales, ids_to_delete, lines.filter("good"))
        _replace_file_rows(self.quarantine, ids_to_delete, lines.filter(~col("good")))
        self.receipts.append(new_receipts)


def _replace_file_rows(
    table: StoredTable, ids_to_delete: DataFrame, lines: DataFrame
) -> None:
    partitions = table.partitions_of(ids_to_delete)

    def delete_and_insert(existing: DataFrame) -> DataFrame:
        merged = existing.join(ids_to_delete, "file_id", "left_anti").unionByName(
            lines.select(*existing.columns)
        )
        return table.gather(merged, partitions)

    table.rewrite(
        table.read(partitions).join(ids_to_delete, "file_id", "left_semi"),
        delete_and_insert,
    )


def sales_files_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load newly delivered files into a typed sales table and return that table."""
    tables = DeliveryTables(spark, output or scratch_path(spark))
    tables.load(SALES_FILES.read(spark, data_dir))
    return cast_decimals_to_double(tables.sales.read())


def sales_files_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a manifest with each delivered file's status, line counts and control total."""
    return cast_decimals_to_double(file_manifest(SALES_FILES.read(spark, data_dir)))
