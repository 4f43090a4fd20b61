"""Streaming sales ingestion: deduplication and per-store monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, explode, sequence

from tillbook.functions.numbers import MONEY_TOTAL_TYPE, cast_decimals_to_double
from tillbook.operators.joins import join_null_safe
from tillbook.operators.measures import NET_SALES, SALE_ROWS, UNREADABLE_ROWS, summarize
from tillbook.operators.star import with_amount_and_units
from tillbook.sources.scratch import save_table, scratch_path
from tillbook.sources.tables import SALE_COLUMNS, SALES
from tillbook.streaming.feed import Feed, read_table_stream
from tillbook.upkeep.stored import (
    SALE_IDS_PER_PARTITION,
    Load,
    StoredTable,
    id_range_partition_expr,
)

_FEED_MEASURES = (SALE_ROWS, UNREADABLE_ROWS, NET_SALES)


class LandingFeed(Feed):
    """Appends deduplicated sales. Two rows are duplicates if all six of their string columns are equal.

    Duplicates share a ``saleid``, so however late they arrive, a batch is checked only against the
    partitions it touches, each covering a range of ``ids_per_partition`` transaction numbers.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        ids_per_partition: int = SALE_IDS_PER_PARTITION,
    ):
        super().__init__(folder)
        self.sales = StoredTable(
            spark,
            f"{folder}/sales",
            SALES.schema,
            id_range_partition_expr("saleid", ids_per_partition),
        )

    def take(self, batch: DataFrame, load: Load) -> None:
        deduplicated = batch.groupBy(*SALE_COLUMNS).agg(
            F.min("received_at").alias("received_at")
        )
        partitions = self.sales.partitions_of(batch)
        new_sales = join_null_safe(
            deduplicated, self._namesakes(batch, partitions), SALE_COLUMNS, "left_anti"
        )
        self.sales.append(self.sales.gather(new_sales, partitions), load)

    def read(self) -> DataFrame:
        return self.sales.read()

    def _namesakes(self, batch: DataFrame, partitions: set[str]) -> DataFrame:
        """Return stored sales whose ``saleid`` is in the batch. Matches are rare, so the id column is scanned first."""
        if not self.sales.exists():
            return self.sales.read()
        # Materialize each id list so that the broadcast decision is based on its actual size.
        batch_sale_ids = save_table(batch.select("saleid").distinct())
        matched_ids = save_table(
            join_null_safe(
                self.sales.read(partitions).select("saleid"),
                batch_sale_ids,
                ["saleid"],
                "left_semi",
            )
        )
        return join_null_safe(
            self.sales.read(self.sales.partitions_of(matched_ids)),
            matched_ids,
            ["saleid"],
            "left_semi",
        )


class TrailingFeed(Feed):
    """Aggregates received sales by store id over sliding windows of ``days`` days, one starting every midnight.

    Each batch is pre-aggregated by arrival date, so only daily totals are exploded into windows.
    """

    def __init__(self, spark: SparkSession, folder: str, days: int = 7):
        super().__init__(folder)
        self._days = days
        schema = f"storeid string, window_start date, sale_rows bigint, unreadable_rows bigint, net_sales {MONEY_TOTAL_TYPE}"
        self.windows = StoredTable(
            spark, f"{folder}/windows", schema, "year(window_start)"
        )

    def take(self, batch: DataFrame, load: Load) -> None:
        sales = with_amount_and_units(batch).withColumn(
            "day", col("received_at").cast("date")
        )
        window_starts = sequence(date_sub("day", self._days - 1), "day")
        partial_totals = summarize(
            sales, ["storeid", "day"], _FEED_MEASURES
        ).withColumn("window_start", explode(window_starts))
        self.windows.accumulate(
            partial_totals.drop("day"),
            ["storeid", "window_start"],
            _FEED_MEASURES,
            load,
        )

    def read(self) -> DataFrame:
        return self.windows.read()


def stream_deduplicated_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the available sales, dropping duplicates resent by stores, and return the stored sales."""
    return LandingFeed(spark, output or scratch_path(spark)).catch_up(
        read_table_stream(spark, data_dir, SALES)
    )


def stream_trailing_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update and return each store's sliding seven-day totals of received rows, unparseable rows and net sales."""
    feed = TrailingFeed(spark, output or scratch_path(spark))
    return cast_decimals_to_double(
        feed.catch_up(read_table_stream(spark, data_dir, SALES))
    )
