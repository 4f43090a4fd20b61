"""Read and write report documents as JSON Lines files."""

import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, col, concat, left, lit, regexp_replace, sha2

from tillbook.functions.labels import SERIES_LABELS
from tillbook.functions.numbers import MONEY_TOTAL_TYPE
from tillbook.sources.files import Files
from tillbook.sources.scratch import bind_to_session, clone_session, shuffle_partitions

WEEK_MAP = f"map<string, {MONEY_TOTAL_TYPE}>"
_READABLE_NAME_LENGTH = 100
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# An extract is only a few KB. With Spark's default 4 MB file open cost, task overhead exceeds read time.
_SMALL_FILE_CONF = {"spark.sql.files.openCostInBytes": "256k"}


class Layout(NamedTuple):
    """A document schema: its key field, its other string fields, and the type of ``dataRows``."""

    key: str
    attributes: tuple[str, ...]
    data_rows: str

    @property
    def schema(self) -> str:
        string_fields = ", ".join(
            f"{name} string" for name in (self.key, *self.attributes)
        )
        return f"{string_fields}, dataRows {self.data_rows}"

    def verbatim(self) -> "Layout":
        """Return a copy of this layout that reads ``dataRows`` as a raw JSON string."""
        return self._replace(data_rows="string")


def nested_layout(labels: tuple[str, ...]) -> Layout:
    """Return the layout for nested documents grouped by the given labels and year."""
    return Layout(
        "uniqueKey",
        (*labels, "year"),
        f"array<struct<rowId: string, dataRow: {WEEK_MAP}>>",
    )


NESTED = nested_layout(SERIES_LABELS)
ENCODED = Layout("key", (*SERIES_LABELS, "datecalendaryear"), "array<string>")


def read_documents(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Recursively read all documents under a folder. Missing fields are null; a malformed document fails the job."""
    # Cap listing parallelism, since by default Spark starts one listing task per subfolder.
    listing_session = clone_session(
        spark, {_LISTING_TASKS: str(shuffle_partitions(spark))}
    )
    return bind_to_session(
        listing_session.read.json(
            path, schema=layout.schema, mode="FAILFAST", recursiveFileLookup=True
        ),
        spark,
    )


def read_extracts(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Like ``read_documents``, but pack many small files into each task, for folders with one file per key."""
    return bind_to_session(
        read_documents(clone_session(spark, _SMALL_FILE_CONF), path, layout), spark
    )


def write_documents(documents: DataFrame, path: str, key: str) -> None:
    """Write to a new folder, with all documents for a key in the same file."""
    Files(documents.sparkSession, path).require_absent(path)
    _json_writer(documents.repartition(key)).save(path)


def write_document_folders(documents: DataFrame, path: str, folder_by: str) -> None:
    """Write to a new folder with one ``extract=<name>`` subfolder per value of ``folder_by``.

    The documents are not repartitioned, so a large subfolder is written by many tasks.
    """
    Files(documents.sparkSession, path).require_absent(path)
    _json_writer(
        documents.withColumn("extract", folder_name(col(folder_by)))
    ).partitionBy("extract").save(path)


def write_extracts(documents: DataFrame, path: str, key: str) -> None:
    """Write to a new folder with one single-file subfolder per key."""
    # Set the partition count explicitly: opening files dominates the cost, but Spark sizes tasks by bytes.
    num_partitions = shuffle_partitions(documents.sparkSession)
    write_document_folders(
        documents.repartition(num_partitions, folder_name(col(key))), path, key
    )


def replace_documents(documents: DataFrame, path: str, folder: str, key: str) -> None:
    """Overwrite ``path/folder`` with these documents, leaving sibling folders unchanged.

    The new folder is fully staged before it is renamed into place, so a failure never exposes partial
    output. The previous version is archived under ``_earlier``, which Spark's readers skip.
    """
    fs = Files(documents.sparkSession, path)
    version = f"{folder}-{uuid.uuid4().hex}"
    staging_path = f"{path}/_staged/{version}"
    target_path = f"{path}/{folder}"
    write_documents(documents, staging_path, key)
    if fs.exists(target_path):
        fs.rename(target_path, f"{path}/_earlier/{version}")
    fs.rename(staging_path, target_path)


def folder_name(value: Column) -> Column:
    """Build a short, portable folder name unique to the value, or ``none`` for null.

    The prefix is only for readability. The hash of the full value prevents collisions.
    """
    prefix = left(
        regexp_replace(value, "[^A-Za-z0-9_]+", "-"), lit(_READABLE_NAME_LENGTH)
    )
    digest = left(sha2(value, 256), lit(32))
    return coalesce(concat(prefix, lit("-"), digest), lit("none"))


def _json_writer(documents: DataFrame) -> DataFrameWriter:
    return documents.write.format("json").options(
        ignoreNullFields=False, maxRecordsPerFile=0
    )
