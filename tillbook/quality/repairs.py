"""Suggested repairs for unmatched ids that differ from a dimension key only by padding or leading zeros."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, ltrim, nullif, trim

from tillbook.functions.numbers import cast_decimals_to_double
from tillbook.operators.star import Star
from tillbook.quality.sales import find_unmatched_ids


def suggest_repairs(star: Star) -> DataFrame:
    """Return unmatched ids that match exactly one dimension key once normalized, with that key and the affected sales."""
    dimensions = [
        ("calendar", star.calendar, "datekey"),
        ("product", star.products, "productid"),
        ("store", star.stores, "storeid"),
    ]
    dimension_keys = reduce(
        DataFrame.unionByName,
        (
            df.select(lit(name).alias("dimension"), col(key).alias("listed_id"))
            for name, df, key in dimensions
        ),
    )
    unambiguous_keys = (
        dimension_keys.groupBy(
            "dimension", _normalize_id(col("listed_id")).alias("bare_id")
        )
        .agg(F.min("listed_id").alias("listed_id"), count("*").alias("lookalikes"))
        .filter(col("lookalikes") == 1)
    )
    return (
        find_unmatched_ids(star)
        .withColumn("bare_id", _normalize_id(col("unmatched_id")))
        .join(unambiguous_keys, ["dimension", "bare_id"])
        .select("dimension", "unmatched_id", "listed_id", "sale_rows", "net_sales")
    )


def _normalize_id(identifier: Column) -> Column:
    """Strip surrounding spaces and leading zeros from an id, returning null if the result is empty."""
    return nullif(ltrim(trim(identifier), lit("0")), lit(""))


def id_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a dimension key for each padded or zero-stripped id, with the sales it would recover."""
    return cast_decimals_to_double(suggest_repairs(Star.from_folder(spark, data_dir)))
