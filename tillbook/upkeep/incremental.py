"""Incrementally load sales into a stored weekly totals table without reprocessing earlier loads."""

import re
from dataclasses import replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, timestamp_diff

from tillbook.functions.labels import SERIES_WEEK_COLUMNS
from tillbook.functions.numbers import MONEY_TOTAL_TYPE, cast_decimals_to_double
from tillbook.operators.measures import LAST_RECEIVED, SALE_ROWS, Measure
from tillbook.operators.star import Star
from tillbook.sources.scratch import save_table, scratch_path, scratch_scope
from tillbook.sources.tables import SALES
from tillbook.upkeep.stored import Load, StoredTable

SERIES_WEEK_SCHEMA = "division string, gender string, category string, channel string, year int, week int"
WEEKLY_SCHEMA = f"{SERIES_WEEK_SCHEMA}, weekly_sales {MONEY_TOTAL_TYPE}, weekly_units bigint, sale_rows bigint"
WEEKLY_MEASURES = (
    Measure("weekly_sales", "amount"),
    Measure("weekly_units", "units"),
    SALE_ROWS,
)

_SCHEMA = f"{WEEKLY_SCHEMA}, last_received_at timestamp_ntz"
_MEASURES = (*WEEKLY_MEASURES, LAST_RECEIVED)
# A backlog is the set of new files found by one catch_up call. Its load numbers start at backlog ID * _MAX_LOADS.
_BACKLOG = "backlog"
_MAX_LOADS = 1000


class ChangedFileError(RuntimeError):
    """Raised when a previously merged sales file has changed size or is missing."""


class WeeklyTable:
    """Totals per series and week of all the loads merged so far."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(spark, path, _SCHEMA, "year")
        self._files = StoredTable(
            spark, f"{path}/files", "file string, bytes bigint, backlog bigint"
        )
        self._loads = StoredTable(
            spark, f"{path}/loads", f"{_SCHEMA}, load bigint", "load"
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def merge(self, star: Star, load: Load) -> None:
        """Add ``star.sales`` to the weekly totals by sale date. Replaying a load is a no-op."""
        self._table.accumulate(
            star.totals(star.all_sales(), SERIES_WEEK_COLUMNS, _MEASURES),
            SERIES_WEEK_COLUMNS,
            _MEASURES,
            load,
        )

    @scratch_scope()
    def catch_up(
        self, star: Star, sales_path: str, loads: int = 1, archived: bool = False
    ) -> None:
        """Merge new Parquet files under ``sales_path``, regardless of when their sales were received.

        New files are recorded, aggregated in one pass into ``loads`` equal arrival-time intervals,
        and then merged one load at a time. After a failure, the next call resumes from the interrupted
        step. Merged files are never reread; ``ChangedFileError`` is raised if one has changed size.
        It is also raised if one is missing, since its sales may have been rewritten into a new file,
        unless ``archived`` indicates that merged files are expected to be moved elsewhere.
        """
        if not 1 <= loads <= _MAX_LOADS:
            raise ValueError(f"loads must be between 1 and {_MAX_LOADS}")
        self._finish_backlog(star, loads)
        new_files = self._new_files(star.spark, sales_path, archived)
        if not new_files.isEmpty():
            backlog_id = (self._files.last_applied(_BACKLOG) or 0) + 1
            self._files.append(
                new_files.withColumn("backlog", lit(backlog_id)),
                Load(_BACKLOG, backlog_id),
            )
            self._finish_backlog(star, loads)

    def _new_files(
        self, spark: SparkSession, sales_path: str, archived: bool
    ) -> DataFrame:
        listing = spark.read.format("binaryFile").load(sales_path)
        source_files = listing.select(
            col("_metadata.file_path").alias("file"), col("length").alias("bytes")
        )
        merged_files = self._files.read().select(
            "file", col("bytes").alias("merged_bytes")
        )
        joined = source_files.join(merged_files, "file", "left" if archived else "full")
        file_diff = save_table(joined.filter("bytes IS DISTINCT FROM merged_bytes"))
        if changed := file_diff.filter("merged_bytes IS NOT NULL").first():
            raise ChangedFileError(
                f"{changed.file} has changed or gone since it was merged"
            )
        return file_diff

    def _finish_backlog(self, star: Star, loads: int) -> None:
        backlog_id = self._files.last_applied(_BACKLOG)
        if backlog_id != self._loads.last_applied(_BACKLOG):
            files = self._files.read().filter(col("backlog") == backlog_id).collect()
            escaped_paths = [
                re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", unquote(row.file)) for row in files
            ]
            sales = star.spark.read.schema(SALES.schema).parquet(*escaped_paths)
            totals = _totals_by_load(
                replace(star, sales=sales), backlog_id * _MAX_LOADS, loads
            )
            self._loads.rewrite(
                self._loads.read(), lambda _: totals, Load(_BACKLOG, backlog_id)
            )
        for load_number in sorted(
            int(name.removeprefix("part=")) for name in self._loads.last_written()
        ):
            totals = self._loads.read({f"part={load_number}"}).drop("load")
            self._table.accumulate(
                totals, SERIES_WEEK_COLUMNS, _MEASURES, Load(_BACKLOG, load_number)
            )


def _totals_by_load(star: Star, first_load: int, loads: int) -> DataFrame:
    received_ts = timestamp_diff(
        "SECOND", lit("1970-01-01").cast("timestamp_ntz"), "received_at"
    )
    min_ts, max_ts = (
        ts or 0 for ts in star.sales.agg(F.min(received_ts), F.max(received_ts)).first()
    )
    load_offset = coalesce(
        floor((received_ts - min_ts) * loads / (max_ts - min_ts + 1)), lit(0)
    )
    return star.totals(
        star.all_sales().withColumn("load", first_load + load_offset),
        [*SERIES_WEEK_COLUMNS, "load"],
        _MEASURES,
    )


def weekly_totals_incremental(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    loads: int = 3,
    archived: bool = False,
) -> DataFrame:
    """Merge unprocessed sales files into the stored weekly table, one load at a time, and return it."""
    table = WeeklyTable(spark, output or scratch_path(spark))
    table.catch_up(
        Star.from_folder(spark, data_dir), SALES.path(data_dir), loads, archived
    )
    return cast_decimals_to_double(table.read())
