"""Price elasticity of weekly demand."""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    lit,
    log,
    unix_date,
    when,
)

from tillbook.demand.history import with_category
from tillbook.functions.numbers import safe_divide
from tillbook.operators.ranking import middle_values
from tillbook.operators.star import Star
from tillbook.sources.scratch import save_table

_MIN_PRICE_VARIATION = 1e-6


def compute_weekly_median_prices(star: Star) -> DataFrame:
    """Compute total ``units`` and the exact median unit ``price`` per product and Monday-start week."""
    group_keys = ["productid", "week_start"]
    price_counts = (
        star.dated_sales()
        .filter("productid IS NOT NULL AND amount > 0 AND units > 0")
        .groupBy(*group_keys, safe_divide(col("amount"), col("units")).alias("price"))
        .agg(count("*").alias("occurrences"), F.sum("units").alias("units"))
    )
    median_rows = middle_values(
        save_table(price_counts), group_keys, "price", also_total=["units"]
    )
    return median_rows.groupBy(*group_keys).agg(
        F.max("total_units").alias("units"), avg("price").alias("price")
    )


def fit_elasticities(star: Star) -> DataFrame:
    """Regress log units on log price per category, with a time trend and product fixed effects.

    Demeaning within each product absorbs its fixed effect, so the regression needs only five sums of
    cross products per category, regardless of the number of products.
    """
    observations = compute_weekly_median_prices(star).select(
        "productid",
        log("price").alias("x"),
        (unix_date("week_start") / 7).alias("t"),
        log("units").alias("y"),
    )
    pairs = [(a, b) for a, b in combinations_with_replacement("xty", 2) if a != "y"]
    product_sums = observations.groupBy("productid").agg(
        count("*").alias("observations"),
        *((covar_pop(a, b) * count("*")).alias(a + b) for a, b in pairs),
    )
    category_sums = (
        with_category(star, product_sums)
        .groupBy("category")
        .agg(
            count("*").alias("products"),
            F.sum("observations").alias("observations"),
            *(F.sum(a + b).alias(a + b) for a, b in pairs),
        )
    )
    price_trend = coalesce(safe_divide(col("xt"), col("tt")), lit(0.0))
    price_variation = col("xx") - price_trend * col("xt")
    slope = (col("xy") - price_trend * col("ty")) / price_variation
    elasticity = when(price_variation >= _MIN_PRICE_VARIATION, slope).alias(
        "elasticity"
    )
    return category_sums.select("category", "products", "observations", elasticity)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each category's price elasticity; it is null where price variation is insufficient."""
    return fit_elasticities(Star.from_folder(spark, data_dir))
