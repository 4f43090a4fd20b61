"""Detection of unit price outliers, which are likely data entry errors.

Each product has only a few distinct prices. Prices are therefore parsed and checked once per
distinct raw value, and only the rare outliers are joined back to their sales.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, signum, struct, when

from tillbook.functions.numbers import cast_decimals_to_double, safe_divide
from tillbook.operators.joins import lookup
from tillbook.operators.ranking import middle_values
from tillbook.operators.star import with_amount_and_units
from tillbook.sources.scratch import save_table
from tillbook.sources.tables import SALES

_RAW_PRICE_COLUMNS = ("netsales", "salesunits")


def distinct_prices(sales: DataFrame) -> DataFrame:
    """Return each product id's distinct same-sign pairs of amount and units, with their ``occurrences``.

    ``paid`` and ``pieces`` are the absolute amount and units, and ``price`` is their quotient.
    """
    price_counts = sales.groupBy("productid", *_RAW_PRICE_COLUMNS).agg(
        count("*").alias("occurrences")
    )
    same_sign = signum("amount") * signum("units") > 0
    # A decimal scale of 22 is enough to distinguish any two different prices of 32-bit quantities.
    price = col("paid") / col("pieces").cast("decimal(19,0)")
    return (
        with_amount_and_units(price_counts)
        # Filter on the count so that Spark cannot push the number parsing below the aggregation.
        .withColumn("occurrences", when(same_sign, col("occurrences")))
        .filter("productid IS NOT NULL AND occurrences > 0")
        .withColumns(
            {"paid": F.abs("amount"), "pieces": F.abs(col("units").cast("bigint"))}
        )
        .withColumn("price", price)
    )


def median_prices(prices: DataFrame, min_rows: int) -> DataFrame:
    """Return the lower median price of each product with at least ``min_rows`` priced sales.

    The price is returned as ``usual``, a struct of ``paid`` and ``pieces``.
    """
    return (
        middle_values(prices, ["productid"], "price")
        .filter(col("total_occurrences") >= min_rows)
        .groupBy("productid")
        .agg(min_by(struct("paid", "pieces"), "price").alias("usual"))
    )


def find_price_outliers(
    sales: DataFrame, factor: int = 8, min_rows: int = 10
) -> DataFrame:
    """Find sales priced more than ``factor`` times above or below their product's median price.

    Prices are compared by cross-multiplying, so a price exactly on the threshold is never flagged.
    """
    prices = save_table(distinct_prices(sales))
    scaled_price = col("paid") * col("usual.pieces")
    scaled_median = col("usual.paid") * col("pieces")
    outliers = (
        lookup(prices, median_prices(prices, min_rows), "productid")
        .filter(
            (scaled_price > scaled_median * factor)
            | (scaled_price * factor < scaled_median)
        )
        .select(
            *("productid", *_RAW_PRICE_COLUMNS, "amount", "units"),
            safe_divide(col("paid"), col("pieces")).alias("unit_price"),
            safe_divide(col("usual.paid"), col("usual.pieces")).alias("usual_price"),
        )
    )
    matched = lookup(
        sales, save_table(outliers), "productid", *_RAW_PRICE_COLUMNS
    ).filter("amount IS NOT NULL")
    return matched.select(
        "saleid", "productid", "amount", "units", "unit_price", "usual_price"
    )


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales priced over eight times, or under an eighth of, their product's median price."""
    return cast_decimals_to_double(find_price_outliers(SALES.read(spark, data_dir)))
