"""Product and store rankings by exact net sales."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    explode,
    lit,
    rank,
    row_number,
    when,
)

from tillbook.functions.labels import HIERARCHY
from tillbook.functions.numbers import cast_decimals_to_double, safe_divide
from tillbook.operators.calendar import calendar_years
from tillbook.operators.measures import NET_SALES
from tillbook.operators.ranking import running_totals
from tillbook.operators.star import Star
from tillbook.sources.scratch import save_table


def rank_weekly_top_products(star: Star, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products by net sales per channel and week, breaking ties by lowest ``productid``.

    Spark applies the ``row_number`` limit within each task first, so only each task's top rows are shuffled.
    """
    partition_keys = ["channel", "year", "week"]
    rank_window = Window.partitionBy(*partition_keys).orderBy(
        desc("net_sales"), "productid"
    )
    return (
        star.totals(
            star.dated_sales().filter("productid IS NOT NULL"),
            [*partition_keys, "productid"],
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .join(star.product_labels(), "productid", "left")
        .select(
            *partition_keys,
            "place",
            "productid",
            *HIERARCHY,
            "net_sales",
            "sales_units",
        )
    )


def assign_abc_classes(
    star: Star, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign each product a yearly ABC class from the cumulative sales share of higher-ranked products.

    Only products with positive net sales for the year are included.
    """
    yearly_df = star.totals(
        star.dated_sales().filter("productid IS NOT NULL"),
        ["year", "productid"],
        [NET_SALES],
    )
    ranked_df = running_totals(
        save_table(yearly_df.filter("net_sales > 0")).withColumn("products", lit(1)),
        group=["year"],
        order=[desc("net_sales"), asc("productid")],
        figures=["net_sales", "products"],
    )
    cumulative_sales = col("running_net_sales")
    total_sales = col("total_net_sales")
    preceding_sales = cumulative_sales - col("net_sales")
    abc_class = (
        when(preceding_sales * 100 < total_sales * a_percent, "A")
        .when(preceding_sales * 100 < total_sales * b_percent, "B")
        .otherwise("C")
    )
    return ranked_df.select(
        *("year", "productid", "net_sales"),
        col("running_products").alias("place"),
        safe_divide(cumulative_sales, total_sales).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def rank_stores(star: Star) -> DataFrame:
    """Rank every store in the store dimension by yearly net sales within its country and channel."""
    years = lit(calendar_years(star.days)).cast("array<int>")
    yearly_df = star.totals(star.dated_sales(), ["storeid", "year"], [NET_SALES])
    peer_window = Window.partitionBy("country", "channel", "year")
    prior_year_window = (
        Window.partitionBy("storeid").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        star.store_labels()
        .withColumn("year", explode(years))
        .join(yearly_df, ["storeid", "year"], "left")
        .fillna(0, "net_sales")
        .select(
            *("storeid", "year", "country", "channel", "net_sales"),
            count("*").over(peer_window).cast("int").alias("peers"),
            rank().over(peer_window.orderBy(desc("net_sales"))).alias("place"),
        )
        .withColumn("prior_place", F.max("place").over(prior_year_window))
    )


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products for each channel and week."""
    return cast_decimals_to_double(
        rank_weekly_top_products(Star.from_folder(spark, data_dir))
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each year's products as A, B or C by their cumulative share of net sales."""
    return cast_decimals_to_double(
        assign_abc_classes(Star.from_folder(spark, data_dir))
    )


def store_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's yearly rank within its peer group, along with its prior-year rank."""
    return cast_decimals_to_double(rank_stores(Star.from_folder(spark, data_dir)))
