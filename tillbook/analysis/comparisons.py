"""Year-over-year comparisons: weekly growth, like-for-like growth and the price-volume bridge."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, when

from tillbook.functions.labels import SERIES_LABELS, SERIES_WEEK_COLUMNS
from tillbook.functions.numbers import (
    divide_to_cents,
    growth_rate,
    cast_decimals_to_double,
    total,
)
from tillbook.operators.calendar import calendar_years
from tillbook.operators.measures import NET_SALES, SALE_ROWS, Measure
from tillbook.operators.periods import with_prior_period
from tillbook.operators.star import Star

_SALES_AND_UNITS = (Measure("sales", "amount"), Measure("pieces", "units"))
_DAYS_IN_52_WEEKS = 364


def compute_year_over_year(star: Star) -> DataFrame:
    """Compare each week with the same week of the prior year, for week numbers present in both years."""
    weekly_df = star.totals(star.dated_sales(), SERIES_WEEK_COLUMNS)
    with_prior_df = with_prior_period(
        weekly_df, [*SERIES_LABELS, "week"], "year", col("year") + 1
    )
    weeks_df = star.days.select("year", "week")
    comparable_weeks_df = weeks_df.intersect(
        weeks_df.withColumn("year", col("year") + 1)
    )
    return with_prior_df.join(comparable_weeks_df, ["year", "week"]).select(
        *SERIES_WEEK_COLUMNS,
        "net_sales",
        "sales_units",
        col("prior_net_sales").alias("prior_sales"),
        col("prior_sales_units").alias("prior_units"),
        growth_rate(col("net_sales"), col("prior_net_sales")).alias("growth"),
    )


def compute_like_for_like(star: Star) -> DataFrame:
    """Compute weekly growth by country and channel for stores that also had sales 52 weeks earlier."""
    weekly_df = star.totals(
        star.dated_sales(), ["storeid", "week_start"], [NET_SALES, SALE_ROWS]
    )
    with_prior_df = with_prior_period(
        weekly_df, ["storeid"], "week_start", date_add("week_start", _DAYS_IN_52_WEEKS)
    )
    return (
        star.with_store(
            with_prior_df.filter("sale_rows > 0 AND prior_sale_rows > 0"), "inner"
        )
        .groupBy("country", "channel", "week_start")
        .agg(
            count("*").alias("stores"),
            F.sum("net_sales").alias("net_sales"),
            F.sum("prior_net_sales").alias("prior_sales"),
        )
        .withColumn("growth", growth_rate(col("net_sales"), col("prior_sales")))
    )


def compute_sales_bridge(star: Star) -> DataFrame:
    """Decompose each category's year-over-year change in gross sales into four additive effects.

    For a product sold in both years, the volume effect is its change in units at the prior-year price,
    and the price effect is the remainder. Other products contribute to the new or dropped effect.
    """
    gross_sales_df = star.dated_sales().filter(
        "productid IS NOT NULL AND amount > 0 AND units > 0"
    )
    yearly_df = star.totals(gross_sales_df, ["productid", "year"], _SALES_AND_UNITS)
    years = calendar_years(star.days)
    with_prior_df = with_prior_period(
        yearly_df, ["productid"], "year", col("year") + 1
    ).filter(col("year").isin([year for year in years if year - 1 in years]))

    sales, prior_sales, units, prior_units = map(
        col, ("sales", "prior_sales", "pieces", "prior_pieces")
    )
    volume_effect = divide_to_cents(prior_sales * (units - prior_units), prior_units)
    return (
        with_prior_df.withColumn(
            "volume", when((units > 0) & (prior_units > 0), volume_effect)
        )
        .join(star.product_labels(), "productid", "left")
        .groupBy("category", "year")
        .agg(
            total(prior_sales).alias("prior_sales"),
            total(sales).alias("current_sales"),
            total("volume").alias("volume_effect"),
            total(sales - prior_sales - col("volume")).alias("price_effect"),
            total(when(prior_units == 0, sales)).alias("new_effect"),
            total(when(units == 0, -prior_sales)).alias("dropped_effect"),
        )
    )


def weekly_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekly sales by product group and channel with the same week of the prior year."""
    return cast_decimals_to_double(
        compute_year_over_year(Star.from_folder(spark, data_dir))
    )


def like_for_like_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weekly growth without the effect of store openings and closures."""
    return cast_decimals_to_double(
        compute_like_for_like(Star.from_folder(spark, data_dir))
    )


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each category's yearly sales change to volume, price, new products and dropped products."""
    return cast_decimals_to_double(
        compute_sales_bridge(Star.from_folder(spark, data_dir))
    )
