"""Streaming jobs that incrementally update weekly aggregates and report documents."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add

from tillbook.functions.labels import SERIES_COLUMNS, SERIES_WEEK_COLUMNS
from tillbook.functions.numbers import (
    AMOUNT_TYPE,
    MONEY_TOTAL_TYPE,
    cast_decimals_to_double,
)
from tillbook.functions.weeks import to_compact_json
from tillbook.operators.documents import nested_documents
from tillbook.operators.measures import (
    LAST_RECEIVED,
    SALES_AND_UNITS,
    Measure,
    summarize,
)
from tillbook.operators.star import Star
from tillbook.sources.documents import NESTED
from tillbook.sources.scratch import scratch_path
from tillbook.sources.tables import SALES
from tillbook.streaming.feed import Feed, read_table_stream
from tillbook.upkeep.incremental import (
    SERIES_WEEK_SCHEMA,
    WEEKLY_MEASURES,
    WEEKLY_SCHEMA,
)
from tillbook.upkeep.stored import Load, StoredTable, hash_partition_expr

_CLOSE_MEASURES = (
    Measure("on_time_rows", "int(NOT late)"),
    Measure("on_time_sales", "if(late, NULL, amount)"),
    Measure("late_rows", "int(late)"),
    Measure("late_sales", "if(late, amount, NULL)"),
    LAST_RECEIVED,
)


class WeeklyTotalsFeed(Feed):
    """Aggregates sales by series and week of the sale date. ``star`` supplies the dimension tables."""

    def __init__(self, star: Star, folder: str):
        super().__init__(folder)
        self._star = star
        self.totals = StoredTable(star.spark, f"{folder}/totals", WEEKLY_SCHEMA, "year")

    def take(self, batch: DataFrame, load: Load) -> None:
        star = replace(self._star, sales=batch)
        weekly_totals = star.totals(
            star.all_sales(), SERIES_WEEK_COLUMNS, WEEKLY_MEASURES
        )
        self.totals.accumulate(
            weekly_totals, SERIES_WEEK_COLUMNS, WEEKLY_MEASURES, load
        )

    def read(self) -> DataFrame:
        return self.totals.read()


class DocumentsFeed(Feed):
    """Maintains one nested JSON document per series, rebuilt only when a micro-batch updates the series.

    Totals and documents are hash-partitioned by series into ``buckets`` partitions, so a micro-batch
    reads and rewrites only the partitions that contain its series.
    """

    def __init__(self, star: Star, folder: str, buckets: int = 64):
        super().__init__(folder)
        self._star = star
        schema = f"{SERIES_WEEK_SCHEMA}, net_sales {MONEY_TOTAL_TYPE}, sales_units bigint, last_batch bigint"
        self.totals = StoredTable(
            star.spark,
            f"{folder}/totals",
            schema,
            hash_partition_expr(SERIES_COLUMNS, buckets),
        )
        partition_expr = hash_partition_expr([NESTED.key], buckets)
        self.documents = StoredTable(
            star.spark, f"{folder}/documents", NESTED.schema, partition_expr, "json"
        )

    def take(self, batch: DataFrame, load: Load) -> None:
        star = replace(self._star, sales=batch)
        measures = (*SALES_AND_UNITS, Measure("last_batch", str(load.number), F.max))
        self.totals.accumulate(
            star.totals(star.all_sales(), SERIES_WEEK_COLUMNS, measures),
            SERIES_WEEK_COLUMNS,
            measures,
            load,
        )
        updated_series_totals = (
            self.totals.read(self.totals.last_written())
            .withColumn(
                "last_batch",
                F.max("last_batch").over(Window.partitionBy(*SERIES_COLUMNS)),
            )
            .filter(col("last_batch") == load.number)
        )
        self.documents.upsert(
            nested_documents(updated_series_totals, star.days), SERIES_COLUMNS, load
        )

    def read(self) -> DataFrame:
        return self.documents.read()


class WeekCloseFeed(Feed):
    """Aggregates on-time and late sales by channel and week, with a deadline ``deadline_days`` after the week starts.

    Weeks start on Monday. Sales received at or after the deadline are late and are also appended to ``adjustments``.
    """

    def __init__(self, star: Star, folder: str, deadline_days: int = 8):
        super().__init__(folder)
        self._star = star
        self._deadline_days = deadline_days
        figures_schema = (
            f"channel string, week_start date, on_time_rows bigint, on_time_sales {MONEY_TOTAL_TYPE}, "
            f"late_rows bigint, late_sales {MONEY_TOTAL_TYPE}, last_received_at timestamp_ntz"
        )
        adjustments_schema = f"{SALES.schema}, channel string, week_start date, amount {AMOUNT_TYPE}, units int"
        self.figures = StoredTable(star.spark, f"{folder}/figures", figures_schema)
        self.adjustments = StoredTable(
            star.spark, f"{folder}/adjustments", adjustments_schema, "year(week_start)"
        )

    def take(self, batch: DataFrame, load: Load) -> None:
        star = replace(self._star, sales=batch)
        deadline = date_add("week_start", self._deadline_days).cast("timestamp_ntz")
        sales = star.with_store(star.dated_sales()).withColumn(
            "late", col("received_at") >= deadline
        )
        group_keys = ["channel", "week_start"]
        self.adjustments.append(sales.filter("late"), load)
        self.figures.accumulate(
            summarize(sales, group_keys, _CLOSE_MEASURES),
            group_keys,
            _CLOSE_MEASURES,
            load,
        )

    def read(self) -> DataFrame:
        return self.figures.read()


def stream_weekly_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the stored weekly totals with all available sales and return them."""
    feed = WeeklyTotalsFeed(
        Star.from_folder(spark, data_dir), output or scratch_path(spark)
    )
    return cast_decimals_to_double(
        feed.catch_up(read_table_stream(spark, data_dir, SALES))
    )


def stream_consumption_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the published documents affected by new sales and return all current documents."""
    feed = DocumentsFeed(
        Star.from_folder(spark, data_dir), output or scratch_path(spark)
    )
    documents = feed.catch_up(read_table_stream(spark, data_dir, SALES))
    return documents.withColumn("dataRows", to_compact_json(col("dataRows")))


def stream_week_close(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return weekly totals split into on-time and late-arriving sales at the reporting deadline."""
    feed = WeekCloseFeed(
        Star.from_folder(spark, data_dir), output or scratch_path(spark)
    )
    return cast_decimals_to_double(
        feed.catch_up(read_table_stream(spark, data_dir, SALES))
    )
