"""Weekly demand per product, used as input to the demand models. Returns are excluded."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_add, date_sub, lit

from tillbook.functions.weeks import week_start
from tillbook.operators.measures import SALES_UNITS, Measure
from tillbook.operators.star import Star

FIRST_SALE = Measure("first_sale", "sale_date", F.min)
LAST_SALE = Measure("last_sale", "sale_date", F.max)


def aggregate_product_demand(
    star: Star, keys: Sequence[str], extra_measures: Sequence[Measure] = ()
) -> DataFrame:
    """Aggregate ``sales_units`` by ``productid`` and ``keys`` over dated sales with positive units."""
    positive_sales = star.dated_sales().filter("productid IS NOT NULL AND units > 0")
    return star.totals(
        positive_sales, ["productid", *keys], [SALES_UNITS, *extra_measures]
    )


def with_category(star: Star, product_totals: DataFrame) -> DataFrame:
    """Inner join to the product dimension to add the cleaned category. Aggregate sales by product first."""
    return product_totals.join(
        star.product_labels().select("productid", "category"), "productid"
    )


def get_full_week_bounds(
    totals: DataFrame, as_of: date | None = None
) -> tuple[Column, Column]:
    """Return the Mondays of the first and last full weeks between the first sale and ``as_of``, as constants.

    ``totals`` must have the measures ``first_sale`` and ``last_sale``; ``as_of`` defaults to the latest sale.
    """
    first_sale, last_sale = totals.agg(F.min("first_sale"), F.max("last_sale")).first()
    start, end = (lit(day).cast("date") for day in (first_sale, as_of or last_sale))
    return week_start(date_add(start, 6)), week_start(date_sub(end, 6))
