"""Partition sizing for jobs that hold about as many rows in memory as they read.

Spark sizes partitions by compressed bytes, but sales data is about 20x larger in a sort or a hash table.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.joins import estimated_bytes
from tillbook.sources.scratch import clone_session, shuffle_partitions

_SCAN_BYTES = 16 * 1024 * 1024
_SHUFFLE_BYTES = 8 * 1024 * 1024
# Adaptive query execution coalesces small partitions but rarely splits large ones, so start small.
_STORED_BYTES_PER_PARTITION = 4 * 1024 * 1024


def small_task_session(
    df: DataFrame, shuffle_bytes: int = _SHUFFLE_BYTES
) -> SparkSession:
    """Return a session that caps task size and scales the task count with the on-disk size of ``df``.

    Each task reads about ``shuffle_bytes`` of shuffle data. Settings that already make tasks smaller are kept.
    File splits are determined by the session that read the table, so read it again in the returned session.
    """
    spark = df.sparkSession
    parse_bytes = (
        spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    )
    limits = {
        "spark.sql.files.maxPartitionBytes": _SCAN_BYTES,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": shuffle_bytes,
    }
    size_conf = {
        name: str(min(limit, parse_bytes(spark.conf.get(name))))
        for name, limit in limits.items()
    }
    num_partitions = max(
        shuffle_partitions(spark), estimated_bytes(df) // _STORED_BYTES_PER_PARTITION
    )
    return clone_session(
        spark, {**size_conf, "spark.sql.shuffle.partitions": str(num_partitions)}
    )
