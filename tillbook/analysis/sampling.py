"""Deterministic stratified sampling of sales, for auditing report figures against receipts.

Random values are derived by hashing each row's content with the seed, so row order and task retries
do not affect the sample. Duplicate rows share a hash but are separate sampling units, so they are counted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    log,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from tillbook.functions.numbers import cast_decimals_to_double, parse_amount
from tillbook.operators.joins import broadcast_if_small, join_null_safe
from tillbook.operators.star import Star
from tillbook.sources.scratch import save_table

_STRATUM_KEYS = ("channel", "year", "week")
_BUCKET_KEYS = (*_STRATUM_KEYS, "bucket")
_SALE_COLUMNS = ("saleid", "storeid", "netsales")


def stratified_sample(
    star: Star, size: int = 20, seed: int = 0, buckets: int = 512
) -> DataFrame:
    """Sample ``size`` sales uniformly without replacement from each channel and week.

    Counting duplicates of every row would shuffle all sales. Instead, each stratum is hashed into
    ``buckets`` buckets, and draws are allocated using only the bucket row counts. Only rows in the
    selected buckets are then shuffled and sampled. Inclusion probabilities match single-stage sampling.
    """
    sales_df = star.with_store(star.dated_sales()).withColumn(
        "bucket", pmod(xxhash64(*_SALE_COLUMNS), buckets)
    )
    bucket_counts_df = sales_df.groupBy(*_BUCKET_KEYS).agg(count("*").alias("members"))
    with_totals_df = bucket_counts_df.withColumn(
        "stratum_rows", F.sum("members").over(Window.partitionBy(*_STRATUM_KEYS))
    )
    bucket_draws_df = broadcast_if_small(
        save_table(
            _sample_from_pools(with_totals_df, _STRATUM_KEYS, ["bucket"], size, seed)
        )
    )

    candidates_df = join_null_safe(sales_df, bucket_draws_df, _BUCKET_KEYS, "left_semi")
    sale_counts_df = candidates_df.groupBy(*_BUCKET_KEYS, *_SALE_COLUMNS).agg(
        count("*").alias("members")
    )
    sale_draws_df = _sample_from_pools(
        sale_counts_df, _BUCKET_KEYS, _SALE_COLUMNS, size, seed
    ).select(*_BUCKET_KEYS, *_SALE_COLUMNS, col("draw").alias("turn"))
    return join_null_safe(
        sale_draws_df, bucket_draws_df, [*_BUCKET_KEYS, "turn"]
    ).select(
        *_STRATUM_KEYS,
        "draw",
        "stratum_rows",
        (col("stratum_rows") / least("stratum_rows", lit(size))).alias("weight"),
        "saleid",
        "storeid",
        parse_amount(col("netsales")).alias("amount"),
    )


def _sample_from_pools(
    group_counts_df: DataFrame,
    pool_keys: Sequence[str],
    group_keys: Sequence[str],
    size: int,
    seed: int,
) -> DataFrame:
    """Sample ``size`` members from each pool, given one row per group with its count in ``members``.

    ``draw`` is a sampled member's rank within its pool, and ``turn`` is its rank within its group.
    Each member gets an exponentially distributed arrival time, and the earliest arrivals are selected.
    Within a group, interarrival times are exponential with a rate equal to the number of remaining
    members. So only the ``size`` groups with the earliest first arrivals are exploded, each into at
    most ``size`` rows.
    """

    def sample_interarrival_time(arrival_rank: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64("fingerprint", arrival_rank), 12) + 0.5
        ) / 2**52
        return -log(uniform) / (col("members") - arrival_rank + 1)

    def select_earliest_arrivals(df: DataFrame, arrival_time: Column) -> DataFrame:
        pool_rank = row_number().over(
            Window.partitionBy(*pool_keys).orderBy("wait", *group_keys)
        )
        return (
            df.withColumn("wait", arrival_time)
            .withColumn("draw", pool_rank)
            .filter(col("draw") <= size)
        )

    candidate_groups_df = select_earliest_arrivals(
        group_counts_df.withColumn(
            "fingerprint", xxhash64(lit(seed), *pool_keys, *group_keys)
        ),
        sample_interarrival_time(lit(1)),
    )
    exploded_df = candidate_groups_df.withColumn(
        "turn", explode(sequence(lit(1), least("members", lit(size)).cast("int")))
    )
    cumulative_time = F.sum(sample_interarrival_time(col("turn"))).over(
        Window.partitionBy(*pool_keys, *group_keys).orderBy("turn")
    )
    return select_earliest_arrivals(exploded_df, cumulative_time).drop(
        "fingerprint", "wait", "members"
    )


def audit_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return a deterministic sample of 20 sales per channel and week, with sampling weights."""
    return cast_decimals_to_double(
        stratified_sample(Star.from_folder(spark, data_dir), seed=seed)
    )
