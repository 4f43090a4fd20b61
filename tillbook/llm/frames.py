"""DataFrame helpers shared by the corpus operators."""

import io
import uuid
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tillbook.operators.joins import estimated_bytes
from tillbook.sources.files import Files
from tillbook.sources.scratch import (
    bind_to_session,
    save_table,
    scratch_path,
    clone_session,
    shuffle_partitions,
)

_PACKAGE_DIR = Path(__file__).parents[1]
_HASH_BUCKETS = 1 << 53
_ROW_GROUP_BYTES = 128 << 20
_LEAST_TASK_BYTES = 1 << 20
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}
_contexts_with_package = WeakSet()


class AliasedFrame:
    """Renames input columns to internal aliases so they cannot collide with an operator's columns.

    ``aliases`` maps each internal alias to an input column. All other columns are aliased by position.
    """

    def __init__(self, df: DataFrame, **aliases: str):
        pending_aliases = {name.lower(): alias for alias, name in aliases.items()}
        self._names = {
            pending_aliases.pop(name.lower(), f"carried_{i}"): name
            for i, name in enumerate(df.columns)
        }
        if pending_aliases:
            raise ValueError(
                f"the input lacks the column(s) {', '.join(pending_aliases)}"
            )
        self.rows = df.toDF(*self._names)

    def restore(self, df: DataFrame, *result_cols: str) -> DataFrame:
        """Restore the names of the input columns left in ``df`` and append ``result_cols``, replacing same-named columns."""
        available_cols = set(df.columns)
        renames = {
            alias: name
            for alias, name in self._names.items()
            if alias in available_cols and name.lower() not in result_cols
        }
        return df.select(
            *(col(alias).alias(name) for alias, name in renames.items()), *result_cols
        )


def deterministic_uniform(*cols: Column | str) -> Column:
    """Hash the columns to a pseudorandom number in [0, 1) that is stable across task retries."""
    return pmod(xxhash64(*cols), lit(_HASH_BUCKETS)) / _HASH_BUCKETS


def repartition_if_single_file(df: DataFrame, key: str) -> DataFrame:
    """Repartition a single-file table of about one row group, which would otherwise be processed by one task.

    Processing text costs far more than shuffling it. Any other table is returned unchanged, without a shuffle.
    """
    size_bytes = estimated_bytes(df)
    num_partitions = min(
        size_bytes // _LEAST_TASK_BYTES, shuffle_partitions(df.sparkSession)
    )
    if (
        num_partitions > 1
        and size_bytes <= _ROW_GROUP_BYTES
        and len(df.inputFiles()) == 1
    ):
        return df.repartition(num_partitions, key)
    return df


def with_small_batch_session(df: DataFrame) -> DataFrame:
    """Bind ``df`` to a cloned session with smaller batch sizes, to limit executor memory use on large texts."""
    return bind_to_session(df, clone_session(df.sparkSession, _SMALL_BATCH_CONF))


def save_in_small_batches(df: DataFrame, path: str | None = None) -> DataFrame:
    """Run ``save_table`` in a small-batch session and return the table bound to the caller's session."""
    return bind_to_session(
        save_table(with_small_batch_session(df), path), df.sparkSession
    )


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors so they can import it without access to its source directory."""
    context = spark.sparkContext
    if context in _contexts_with_package or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    # Replacement executors fetch the archive again, so it must outlive any scratch scope.
    path = f"{scratch_path(spark, scoped=False)}/{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip"
    Files(spark, path).write_bytes(path, buffer.getvalue())
    context.addPyFile(path)
    _contexts_with_package.add(context)
