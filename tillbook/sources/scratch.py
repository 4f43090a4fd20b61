"""Working space in the shared folder named by ``spark.checkpoint.dir``.

Intermediate results are written there rather than kept on executors, so they outlive any of them.
"""

import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from posixpath import dirname

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.files import Files

# Concurrent writers let a task skip sorting by partition columns. Beyond this limit it sorts the remaining rows.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "32"}

_innermost_scope: ContextVar[ExitStack | None] = ContextVar(
    "scratch_scope", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local mode may fall back to the system temp folder."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, used to size work. Unlike the core count, it is known at startup."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone the session with config ``overrides``, without affecting the caller's other threads."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in {**spark.conf.getAll, **overrides}.items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    return session


def bind_to_session(rows: DataFrame, session: SparkSession) -> DataFrame:
    """Return the DataFrame bound to another session in the same application."""
    view_name = f"tillbook_{uuid.uuid4().hex}"
    rows.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def scratch_path(spark: SparkSession, scoped: bool = True) -> str:
    """Return a temporary path that does not exist yet.

    Data written there is deleted when the application exits or, if ``scoped``, when the enclosing ``scratch_scope`` does.
    """
    folder = f"{shared_folder(spark)}/tillbook-{uuid.uuid4().hex}"
    fs = Files(spark, folder)
    scope = _innermost_scope.get()
    fs.make_temporary_folder(folder)
    if scoped and scope is not None:
        scope.callback(fs.remove_temporary_folder, folder)
    return f"{folder}/data"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch space that this thread allocated within the block or decorated function.

    Intended for repeated work, such as streaming micro-batches. Results must be written elsewhere.
    """
    with ExitStack() as scope:
        scope.callback(_innermost_scope.reset, _innermost_scope.set(scope))
        yield


def save_table(
    rows: DataFrame, path: str | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it back.

    The path defaults to scratch space, which is useful for truncating the lineage of a reused result.
    Rows are written to the ``partition_by`` partitions unsorted, so tasks need not buffer them first.
    """
    spark = rows.sparkSession
    path = path or scratch_path(spark)
    Files(spark, path).require_absent(path)
    source = (
        bind_to_session(rows, clone_session(spark, _UNSORTED_WRITE_CONF))
        if partition_by
        else rows
    )
    source.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def save_and_clean_shuffles(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Like ``save_table``, but delete the query's shuffle files immediately to free disk space.

    Spark otherwise keeps shuffle files until their dependencies are garbage collected.
    """
    spark = rows.sparkSession
    path = path or scratch_path(spark)
    cleanup_session = clone_session(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
    bind_to_session(rows, cleanup_session).write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame in scratch space until the block exits. Derived results must be saved inside the block."""
    path = scratch_path(rows.sparkSession, scoped=False)
    try:
        yield save_and_clean_shuffles(rows, path)
    finally:
        Files(rows.sparkSession, path).remove_temporary_folder(dirname(path))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame until the block exits. Lineage is kept so lost partitions can be recomputed."""
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()
