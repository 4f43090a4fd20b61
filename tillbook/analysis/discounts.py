"""Promotions and markdowns inferred from transaction prices."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from tillbook.functions.numbers import (
    AMOUNT_TYPE,
    divide_to_cents,
    cast_decimals_to_double,
)
from tillbook.operators.measures import SALE_ROWS, SALES_UNITS
from tillbook.operators.sizing import small_task_session
from tillbook.operators.star import Star
from tillbook.sources.tables import SALES

_PRODUCT_CHANNEL_KEYS = ("productid", "channel")


def compute_weekly_modal_prices(star: Star) -> DataFrame:
    """Compute units sold and the modal unit price per product, channel and week.

    Weeks start on Monday. Ties are broken by the highest price.
    """
    gross_sales_df = star.dated_sales().filter(
        "productid IS NOT NULL AND amount > 0 AND units > 0"
    )
    with_price_df = gross_sales_df.withColumn(
        "price", divide_to_cents(col("amount"), col("units")).cast(AMOUNT_TYPE)
    )
    return (
        star.totals(
            with_price_df,
            [*_PRODUCT_CHANNEL_KEYS, "week_start", "price"],
            [SALE_ROWS, SALES_UNITS],
        )
        .groupBy(*_PRODUCT_CHANNEL_KEYS, "week_start")
        .agg(
            F.max(struct("sale_rows", "price")).price.alias("price"),
            F.sum("sales_units").alias("sales_units"),
        )
    )


def find_discounts(star: Star, max_price_percent: int = 95) -> DataFrame:
    """Find periods of consecutive selling weeks priced at most ``max_price_percent`` of the regular price.

    The regular price is the most frequent weekly price. Weeks without sales do not end a period.
    A period is classified as a promotion if the price later recovers, and as a markdown otherwise.
    """
    product_channel_window = Window.partitionBy(*_PRODUCT_CHANNEL_KEYS)
    is_discounted = col("price") * 100 <= col("regular_price") * max_price_percent
    discount_amount = col("sales_units").cast("decimal(18)") * (
        col("regular_price") - col("price")
    )
    return (
        compute_weekly_modal_prices(star)
        .withColumn("final_week", F.max("week_start").over(product_channel_window))
        .withColumn(
            "weeks_at_price",
            count("*").over(Window.partitionBy(*_PRODUCT_CHANNEL_KEYS, "price")),
        )
        .withColumn(
            "regular_price",
            F.max(struct("weeks_at_price", "price")).over(product_channel_window).price,
        )
        .withColumn(
            "run",
            count_if(~is_discounted).over(product_channel_window.orderBy("week_start")),
        )
        .filter(is_discounted)
        .groupBy(*_PRODUCT_CHANNEL_KEYS, "run")
        .agg(
            F.min("week_start").alias("first_week"),
            F.max("week_start").alias("last_week"),
            count("*").cast("int").alias("selling_weeks"),
            when(F.max("week_start") < F.max("final_week"), "promotion")
            .otherwise("markdown")
            .alias("kind"),
            F.max("regular_price").alias("regular_price"),
            F.sum("sales_units").alias("sales_units"),
            F.sum(discount_amount).alias("discount_given"),
        )
        .drop("run")
    )


def discount_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find promotion and markdown periods per product and channel, with the total discount for each.

    The result is bound to a session configured for small tasks; use its ``sparkSession`` to query it with SQL.
    """
    star = Star.from_folder(small_task_session(SALES.read(spark, data_dir)), data_dir)
    return cast_decimals_to_double(find_discounts(star))
