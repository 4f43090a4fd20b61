"""Approximate distinct counts, quantiles and heavy hitters using mergeable sketches.

Each task builds partial sketches from its own rows, and only the sketches are shuffled.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    percentile_approx,
    xxhash64,
)

from tillbook.functions.labels import SERIES_COLUMNS
from tillbook.operators.joins import lookup, lookup_for_totals
from tillbook.operators.measures import SALE_ROWS
from tillbook.operators.star import Star

# 2**14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# This many counters keep the count error below 0.05% of the total row count.
_MAX_TRACKED_PRODUCTS = 6_000


def estimate_distinct_products(star: Star) -> DataFrame:
    """Estimate weekly and year-to-date counts of distinct products sold, by division and channel."""
    sales_df = star.with_store(star.dated_sales().filter("productid IS NOT NULL"))
    group_keys = ["channel", "year", "week"]
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("productid"), _HLL_PRECISION)
    ytd_window = Window.partitionBy("division", "channel", "year").orderBy("week")
    return (
        lookup_for_totals(
            sales_df, star.product_labels(), "productid", group_keys, [SALE_ROWS]
        )
        .groupBy("division", *group_keys)
        .agg(F.sum("sale_rows").alias("sale_rows"), sketch.alias("sketch"))
        .withColumn("products", _estimate_cardinality(col("sketch")))
        .withColumn(
            "products_ytd",
            _estimate_cardinality(hll_union_agg("sketch").over(ytd_window)),
        )
        .drop("sketch")
    )


def estimate_amount_quantiles(star: Star) -> DataFrame:
    """Compute the exact min and max and the approximate p50, p90 and p99 of positive amounts per series."""
    sales_df = star.with_store(
        star.with_day(
            lookup(star.typed_sales(), star.product_labels(), "productid"), "inner"
        )
    )
    amount = col("amount").cast("double")
    quantiles = percentile_approx(amount, list(_QUANTILES.values()), _QUANTILE_ACCURACY)
    return (
        sales_df.filter("amount > 0")
        .groupBy(*SERIES_COLUMNS)
        .agg(
            count("*").alias("sale_rows"),
            F.min(amount).alias("min_amount"),
            F.max(amount).alias("max_amount"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def find_frequent_products(
    star: Star, min_share: float = 0.005, tolerance: float = 0.0005
) -> DataFrame:
    """Find products that account for at least ``min_share`` of a channel's transactions in a year.

    Estimates up to ``tolerance`` below ``min_share`` are also returned to avoid false negatives.
    """
    threshold = min_share - tolerance
    # Upper bound on the number of products that can reach the threshold, even if all are overestimated.
    max_candidates = int(1 / (threshold - tolerance)) + 1
    top_k = expr(f"approx_top_k(productid, {max_candidates}, {_MAX_TRACKED_PRODUCTS})")
    return (
        star.with_store(star.dated_sales().filter("productid IS NOT NULL"))
        .groupBy("channel", "year")
        .agg(count("*").alias("total_rows"), top_k.alias("leaders"))
        .select("*", inline("leaders").alias("productid", "estimated_rows"))
        .filter(col("estimated_rows") >= col("total_rows") * threshold)
        .select("channel", "year", "productid", "total_rows", "estimated_rows")
    )


def _estimate_cardinality(sketch: Column) -> Column:
    # A merged sketch is estimated from its registers alone, so the self-union makes the result order-independent.
    return hll_sketch_estimate(hll_union(sketch, sketch))


def approx_active_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct products sold, per week and year to date."""
    return estimate_distinct_products(Star.from_folder(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of sale amounts in each series."""
    return estimate_amount_quantiles(Star.from_folder(spark, data_dir))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products that make up 0.5% or more of a channel's transactions in a year."""
    return find_frequent_products(Star.from_folder(spark, data_dir))
