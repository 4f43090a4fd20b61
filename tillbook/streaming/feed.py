"""Shared streaming components: a file source and a base class for exactly-once batch processing.

Sales can arrive months late and none may be dropped, so no job sets a watermark. Since state never
expires, the jobs keep it in tables that other consumers can query rather than in Spark's state
store. Spark replays an unfinished batch with the same batch id, and each table skips the batch
ids that it has already committed.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillbook.sources.files import Files
from tillbook.sources.scratch import scratch_scope, shuffle_partitions
from tillbook.sources.tables import Table
from tillbook.upkeep.stored import Load, StoredTable

_BATCH_BYTES_PER_TASK = 128 * 1024 * 1024
# By default Spark would skip a file that is moved in with a timestamp over a week old.
_MAX_FILE_AGE = "36500d"


def read_table_stream(
    spark: SparkSession, data_dir: str, table: Table, batch_bytes: int | None = None
) -> DataFrame:
    """Stream a table's Parquet files as they appear, with its declared schema.

    A backlog is processed in batches of about ``batch_bytes``, which by default scales with the shuffle partition count.
    """
    path = table.path(data_dir)
    if Files(spark, path).is_file(path):
        # The file source requires a folder or a glob, so express a single file as a glob.
        folder, _, name = path.rpartition("/")
        path = f"{folder}/{{{name}}}"
    batch_bytes = batch_bytes or shuffle_partitions(spark) * _BATCH_BYTES_PER_TASK
    reader = spark.readStream.schema(table.schema).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=_MAX_FILE_AGE
    )
    return reader.parquet(path)


class Feed(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under ``folder``."""

    def __init__(self, folder: str):
        self.folder = folder

    @abstractmethod
    def take(self, batch: DataFrame, load: Load) -> None:
        """Process one micro-batch. Must be idempotent, even when replayed after a failure at any point."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def start(
        self,
        stream: DataFrame,
        interval: str | None = None,
        keep_versions: int | None = None,
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. ``"5 minutes"``) or, if omitted, with ``availableNow``.

        With ``keep_versions``, each batch ends by deleting data written by this run that is no longer
        needed to retain that many versions of each table.
        """

        @scratch_scope()
        def process_batch(batch: DataFrame, batch_id: int) -> None:
            self.take(batch, Load("stream", batch_id))
            for table in vars(self).values():
                if keep_versions and isinstance(table, StoredTable):
                    table.discard_replaced(keep_versions)

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            stream.writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(stream).awaitTermination()
        return self.read()
