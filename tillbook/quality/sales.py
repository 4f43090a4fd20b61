"""Data quality checks for sales: unparseable measures, unmatched ids and duplicates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    inline,
    lit,
    struct,
    when,
)

from tillbook.functions.numbers import cast_decimals_to_double, total
from tillbook.operators.joins import (
    broadcast_if_small,
    with_membership,
    filter_duplicate_keys,
)
from tillbook.operators.measures import (
    FIRST_RECEIVED,
    LAST_RECEIVED,
    NET_SALES,
    SALE_ROWS,
    summarize,
)
from tillbook.operators.star import Star, with_amount_and_units
from tillbook.sources.scratch import save_table
from tillbook.sources.tables import SALE_COLUMNS, SALES


def flag_invalid_sales(star: Star) -> DataFrame:
    """Return the raw sales with ``reasons``, a comma-separated list of failed checks that is empty for valid rows."""
    sales = star.with_day(
        with_membership(
            star.typed_sales(), star.products, "productid", "product_listed"
        )
    )
    failure_conditions = {
        "bad_amount": col("amount").isNull(),
        "bad_units": col("units").isNull(),
        "unknown_date": col("sale_date").isNull(),
        "unknown_product": ~col("product_listed"),
        "unknown_store": col("storeid_listed").isNull(),
    }
    reasons = concat_ws(
        ",", *(when(condition, name) for name, condition in failure_conditions.items())
    )
    return _flag_dimension_matches(sales, "storeid", star.stores, "storeid").select(
        *star.sales.columns, reasons.alias("reasons")
    )


def find_unmatched_ids(star: Star) -> DataFrame:
    """Return row counts, net sales and arrival times for each date, product or store id missing from its dimension.

    The small dimensions are checked row by row. Product ids are aggregated first and checked once
    each, which avoids joining the sales to the product table.
    """

    def build_candidate(dimension: str, id_column: str, condition: Column) -> Column:
        dimension_name = lit(dimension).alias("dimension")
        return struct(
            dimension_name,
            col(id_column).alias("unmatched_id"),
            condition.alias("applies"),
        )

    sales = _flag_dimension_matches(
        star.typed_sales(), "dateid", star.calendar, "datekey"
    )
    sales = _flag_dimension_matches(sales, "storeid", star.stores, "storeid")
    candidates = array(
        build_candidate("calendar", "dateid", col("dateid_listed").isNull()),
        build_candidate("product", "productid", lit(True)),
        build_candidate("store", "storeid", col("storeid_listed").isNull()),
    )
    candidate_rows = sales.select("amount", "received_at", inline(candidates)).filter(
        "applies"
    )
    id_totals = summarize(
        candidate_rows,
        ["dimension", "unmatched_id"],
        [SALE_ROWS, NET_SALES, FIRST_RECEIVED, LAST_RECEIVED],
    )
    products = star.products.select("productid")
    is_known_product = (col("dimension") == "product") & (
        col("unmatched_id") == col("productid")
    )
    return (
        id_totals.join(products, is_known_product, "left")
        .filter(col("productid").isNull())
        .drop("productid")
    )


def find_duplicate_sales(sales: DataFrame) -> DataFrame:
    """Return each duplicated ``saleid`` with its distinct version count and the sales and units added by exact duplicates.

    Duplicates are rare, so unique ids are filtered out before full rows are compared.
    """
    duplicates = filter_duplicate_keys(sales, "saleid")
    versions = with_amount_and_units(
        summarize(duplicates, SALE_COLUMNS, [SALE_ROWS, FIRST_RECEIVED, LAST_RECEIVED])
    )
    duplicate_count = col("sale_rows") - 1
    return versions.groupBy("saleid").agg(
        F.sum("sale_rows").alias("sale_rows"),
        count("*").alias("versions"),
        total(col("amount") * duplicate_count).alias("surplus_sales"),
        total(col("units") * duplicate_count).alias("surplus_units"),
        F.min("first_received_at").alias("first_received_at"),
        F.max("last_received_at").alias("last_received_at"),
    )


def _flag_dimension_matches(
    sales: DataFrame, id_column: str, dimension: DataFrame, key: str
) -> DataFrame:
    dimension_keys = dimension.select(
        col(key).alias(id_column), lit(True).alias(f"{id_column}_listed")
    )
    return sales.join(broadcast_if_small(dimension_keys), id_column, "left")


def sales_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the sales into a valid and a quarantined table, and return the quarantined rows.

    The tables are ``output/status=valid`` and ``output/status=quarantined``. A single partitioned
    write produces both, so every row lands in exactly one.
    """
    status = when(col("reasons") == "", "valid").otherwise("quarantined")
    flagged = flag_invalid_sales(Star.from_folder(spark, data_dir)).withColumn(
        "status", status
    )
    written = save_table(flagged, output, partition_by=["status"])
    return written.filter(col("status") == "quarantined").drop("status")


def unmatched_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ids referenced by sales but missing from the dimensions, with the affected net sales."""
    return cast_decimals_to_double(
        find_unmatched_ids(Star.from_folder(spark, data_dir))
    )


def repeated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicated sale ids and how much the duplicates inflate the report."""
    return cast_decimals_to_double(find_duplicate_sales(SALES.read(spark, data_dir)))
