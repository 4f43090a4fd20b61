"""Join sales to dimension tables of any size, handling skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lead,
    lit,
    sequence,
    spark_partition_id,
)

from tillbook.functions.numbers import total
from tillbook.operators.measures import Measure, combine, with_measures
from tillbook.sources.scratch import cached, save_table, shuffle_partitions

SMALL_TABLE_BYTES = 32 * 1024 * 1024

# Salting splits each key into slices of at most about one eighth of an average shuffle partition.
_SLICES_PER_PARTITION = 8
_SAMPLE_FRACTION = 0.01


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame. It is very large when the size is unknown."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the estimated size is within ``SMALL_TABLE_BYTES``.

    Intended for tables that should not grow with sales volume, such as the calendar.
    """
    return broadcast(df) if estimated_bytes(df) <= SMALL_TABLE_BYTES else df


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a growing table is still within ``spark.sql.autoBroadcastJoinThreshold``."""
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(df) <= conf.autoBroadcastJoinThreshold()


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join with null-safe equality, as needed for label columns."""
    right_keys = {key: f"right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def lookup(df: DataFrame, dimension: DataFrame, *keys: str) -> DataFrame:
    """Left-join ``df`` to a dimension that is unique on ``keys``.

    Falls back to a salted shuffle join if the dimension is too large to broadcast.
    """
    if fits_broadcast(dimension):
        return df.join(broadcast(dimension), list(keys), "left")
    salted, replicated_dimension = _salt_join_inputs(df, dimension, keys)
    return salted.join(replicated_dimension, [*keys, "salt"], "left").drop("salt")


def with_membership(
    df: DataFrame, members: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether the row's key is in ``members``, whose keys must be unique."""
    flagged = lookup(df, members.select(key, lit(True).alias(flag_col)), key)
    return flagged.withColumn(flag_col, col(flag_col).isNotNull())


def filter_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose non-null key occurs more than once, using a single shuffle.

    Skewed keys are already known to be duplicated, so their rows can be salted across several tasks.
    """
    non_null = df.filter(isnotnull(key))
    salt = spark_partition_id() % col("salts")
    salted = non_null.join(_find_skewed_keys(non_null, [key]), key, "left").withColumn(
        "salt", salt
    )
    with_counts = salted.withColumn(
        "key_rows", count("*").over(Window.partitionBy(key, "salt"))
    )
    return with_counts.filter((col("key_rows") > 1) | isnotnull("salt")).select(
        *df.columns
    )


def lookup_for_totals(
    sales: DataFrame,
    dimension: DataFrame,
    key: str,
    group_cols: Sequence[str],
    measures: Sequence[Measure],
) -> DataFrame:
    """Left-join sales that will only be aggregated, returning ``group_cols``, measures and dimension columns.

    If the join needs a shuffle, sales are pre-aggregated by ``key`` and ``group_cols``. This avoids
    skew, as a best seller then contributes no more rows than any other regularly sold product.
    """
    partials = with_measures(sales, measures)
    grain = list(dict.fromkeys([key, *group_cols]))
    if fits_broadcast(dimension):
        projected = partials.select(*grain, *(measure.name for measure in measures))
        return projected.join(broadcast(dimension), key, "left")
    return combine(partials, grain, measures).join(dimension, key, "left")


def join_as_of(
    df: DataFrame, versions: DataFrame, key: str, date_col: str
) -> DataFrame:
    """Left-join each row to the latest version of its key effective on or before its date.

    ``versions`` has one row per key and ``valid_from``, where null means no lower bound. If it is
    too large to broadcast, pre-aggregate ``df`` by key and date to limit the rows per skewed key.
    """
    version_window = Window.partitionBy(key).orderBy(asc_nulls_first("valid_from"))
    periods = versions.withColumn(
        "valid_to", lead("valid_from").over(version_window)
    ).withColumnRenamed(key, "valid_for")
    has_started = isnull("valid_from") | (col("valid_from") <= col(date_col))
    condition = (
        (col(key) == col("valid_for"))
        & has_started
        & (isnull("valid_to") | (col(date_col) < col("valid_to")))
    )
    joined = df.join(
        broadcast(periods) if fits_broadcast(versions) else periods, condition, "left"
    )
    return joined.drop("valid_for", "valid_from", "valid_to")


def _salt_join_inputs(
    df: DataFrame, dimension: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add a ``salt`` to distribute skewed keys, including null keys, and replicate dimension rows per salt.

    The salt is derived from the input partition id, so it splits even identical rows and is
    reproducible on task retry.
    """
    skewed_keys = _find_skewed_keys(df, keys)
    num_salts = coalesce("salts", lit(1))

    def with_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        return (
            join_null_safe(input_df, skewed_keys, keys, "left")
            .withColumn("salt", salt)
            .drop("salts")
        )

    all_salts = explode(sequence(lit(0), num_salts - 1))
    return with_salt(df, spark_partition_id() % num_salts), with_salt(
        dimension, all_salts
    )


def _find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sample ``df`` to find keys larger than one slice, with the number of slices they need as ``salts``.

    There are fewer skewed keys than slices. Sampling affects only partitioning, never the result.
    """
    num_slices = _SLICES_PER_PARTITION * shuffle_partitions(df.sparkSession)
    with cached(
        df.select(*keys).sample(_SAMPLE_FRACTION, seed=0).groupBy(*keys).count()
    ) as key_counts:
        rows_per_slice = max(key_counts.agg(total("count")).first()[0] / num_slices, 1)
        num_salts = ceil(col("count") / rows_per_slice).cast("int")
        return broadcast_if_small(
            save_table(
                key_counts.filter(num_salts > 1).select(*keys, num_salts.alias("salts"))
            )
        )
