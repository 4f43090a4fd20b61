"""Completeness checks for missing or late-arriving sales, which the zero-filled report would show as zero sales."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, date_sub, datediff, greatest, lead, lit

from tillbook.functions.numbers import cast_decimals_to_double
from tillbook.operators.measures import NET_SALES, SALE_ROWS
from tillbook.operators.star import Star


def find_missing_days(star: Star, min_days: int = 3) -> DataFrame:
    """Find gaps of at least ``min_days`` days between sale dates for each store in the store dimension."""
    sale_dates = star.dated_sales().select("storeid", "sale_date").distinct()
    next_sale_date = lead("sale_date").over(
        Window.partitionBy("storeid").orderBy("sale_date")
    )
    gaps = sale_dates.select(
        "storeid",
        date_add("sale_date", 1).alias("first_missing"),
        date_sub(next_sale_date, 1).alias("last_missing"),
        (datediff(next_sale_date, "sale_date") - 1).alias("missing_days"),
    )
    return star.with_store(gaps.filter(col("missing_days") >= min_days), "inner").drop(
        "country"
    )


def arrival_curve(star: Star) -> DataFrame:
    """Aggregate sales by channel and arrival delay, with the cumulative share of rows received.

    The delay is in days after the Sunday of the sale's week. Day 0 covers everything received by the end of that day.
    """
    delay = datediff(col("received_at").cast("date"), date_add("week_start", 6))
    sales = star.dated_sales().withColumn("days_after_week", greatest(delay, lit(0)))
    window = Window.partitionBy("channel")
    cumulative_share = F.sum("sale_rows").over(
        window.orderBy("days_after_week")
    ) / F.sum("sale_rows").over(window)
    totals_by_delay = star.totals(
        sales, ["channel", "days_after_week"], [SALE_ROWS, NET_SALES]
    )
    return totals_by_delay.withColumn("arrived_share", cumulative_share)


def store_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps of three or more consecutive days in which an active store reported no sales."""
    return find_missing_days(Star.from_folder(spark, data_dir))


def arrival_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales completeness for each day after a week ends, for choosing a reporting cutoff."""
    return cast_decimals_to_double(arrival_curve(Star.from_folder(spark, data_dir)))
