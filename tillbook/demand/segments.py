"""Cluster stores into segments by their category sales mix."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    sqrt,
    struct,
    transform,
    try_element_at,
)

from tillbook.operators.measures import SALES_UNITS
from tillbook.operators.star import Star
from tillbook.sources.scratch import save_table, scratch_path

# Each category adds a feature dimension, and its name is embedded in the query plan as a literal.
MAX_CATEGORIES = 100_000
_MAX_ITERATIONS = 300
_MAX_STARTS = 20
# Partitions depend only on the data and are sorted, so seeded initialisation is reproducible on any cluster.
_MIN_FIT_PARTITIONS = 4
_SHARES_PER_PARTITION = 1_000_000


def compute_category_shares(star: Star) -> DataFrame:
    """Compute each known store's total positive units (``store_units``) and each category's ``share`` of them."""
    positive_sales = star.typed_sales().filter("units > 0")
    category_units = star.totals(
        positive_sales, ["storeid", "category"], [SALES_UNITS]
    ).filter("category IS NOT NULL")
    store_units = F.sum("sales_units").over(Window.partitionBy("storeid"))
    return star.with_store(category_units, "inner").select(
        "storeid",
        "category",
        store_units.alias("store_units"),
        (col("sales_units") / store_units).alias("share"),
    )


def assign_segments(shares: DataFrame, num_segments: int = 5) -> DataFrame:
    """Assign each store a ``segment`` using k-means.

    No segment is empty. Fewer segments are returned if there are too few distinct profiles.
    """
    categories = sorted(
        row.category
        for row in shares.select("category").distinct().take(MAX_CATEGORIES + 1)
    )
    if len(categories) > MAX_CATEGORIES:
        raise ValueError(
            f"a mix of over {MAX_CATEGORIES} categories is too fine to segment stores by"
        )
    share_map = map_from_entries(collect_list(struct("category", "share"))).alias(
        "shares"
    )
    profile = transform(
        lit(categories).cast("array<string>"),
        lambda name: coalesce(try_element_at("shares", name), lit(0.0)),
    )
    stores = save_table(
        shares.groupBy("storeid")
        .agg(share_map)
        .select("storeid", profile.alias("profile"))
    )
    profiles = stores.select("profile").distinct()

    sample_profiles = sorted(row.profile for row in profiles.take(num_segments + 1))
    if len(sample_profiles) <= num_segments:
        position = array_position(
            lit(sample_profiles).cast("array<array<double>>"), col("profile")
        )
        return stores.select("storeid", (position - 1).cast("int").alias("segment"))

    features_df = stores.withColumn("features", array_to_vector("profile"))
    num_partitions = max(
        stores.count() * len(categories) // _SHARES_PER_PARTITION, _MIN_FIT_PARTITIONS
    )
    training_df = features_df.repartition(
        num_partitions, "storeid"
    ).sortWithinPartitions("storeid")
    kmeans = KMeans(
        k=num_segments, maxIter=_MAX_ITERATIONS, tol=1e-12, predictionCol="segment"
    )
    for seed in range(_MAX_STARTS):
        # Near-identical profiles need more initialisation steps to be sampled as initial centroids.
        model = kmeans.setSeed(seed).setInitSteps(2 + 2 * seed).fit(training_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_segments:
            return model.transform(features_df).select("storeid", "segment")
    raise RuntimeError(f"k-means left a segment empty in each of {_MAX_STARTS} starts")


def segment_stores(
    star: Star, output_dir: str | None = None, num_segments: int = 5
) -> DataFrame:
    """Return each store's segment and its Euclidean distance from the segment's centroid.

    Also writes the result to ``output_dir/stores`` and the centroids to ``output_dir/profiles``.
    """
    output_dir = output_dir or scratch_path(star.spark)
    shares = save_table(compute_category_shares(star))
    assignments = assign_segments(shares, num_segments).withColumn(
        "stores", count("*").over(Window.partitionBy("segment"))
    )
    segment_shares = shares.join(assignments, "storeid")
    centroids = save_table(
        segment_shares.groupBy("segment", "stores", "category").agg(
            (F.sum("share") / col("stores")).alias("mean_share")
        ),
        f"{output_dir}/profiles",
    )
    diff = coalesce("share", lit(0.0)) - col("mean_share")
    stores = (
        assignments.join(centroids, "segment")
        .join(shares, ["storeid", "category"], "left")
        .groupBy("storeid", "segment")
        .agg(
            F.max("store_units").alias("sales_units"),
            F.round(sqrt(F.sum(diff * diff)), 10).alias("distance"),
        )
        .select("storeid", "sales_units", "segment", "distance")
    )
    return save_table(stores, f"{output_dir}/stores")


def store_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster stores into five segments by their category sales mix."""
    return segment_stores(Star.from_folder(spark, data_dir), output)
