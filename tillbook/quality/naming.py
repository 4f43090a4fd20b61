"""Checks for key collisions between series and for label variants that split one series into several."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, lit, when

from tillbook.functions.labels import (
    HIERARCHY,
    SERIES_COLUMNS,
    SERIES_LABELS,
    STORE_LABELS,
    UNIQUE_KEY_LABELS,
    clean_label,
    raw_label,
    series_key,
    unique_key,
)
from tillbook.functions.numbers import cast_decimals_to_double
from tillbook.operators.measures import NET_SALES, SALE_ROWS, Measure, combine
from tillbook.operators.star import Star, format_labels

# Members are counted from dimension rows; sales rows contribute 0.
_MEMBERS = Measure("members", "0")


def find_key_collisions(star: Star) -> DataFrame:
    """Find report keys shared by two or more series, in either layout."""
    is_nested = F.col("layout") == "nested"
    raw_series = star.totals(star.all_sales(), SERIES_COLUMNS, [SALE_ROWS], raw_label)
    by_layout = raw_series.withColumn("layout", explode(lit(["nested", "encoded"])))
    labelled = format_labels(
        by_layout,
        SERIES_LABELS,
        lambda col: when(is_nested, clean_label(col)).otherwise(col),
    )
    report_key = when(
        is_nested, unique_key(F.col("year"), *UNIQUE_KEY_LABELS)
    ).otherwise(series_key())
    return (
        combine(labelled, ["layout", *SERIES_COLUMNS], [SALE_ROWS])
        .groupBy("layout", report_key.alias("report_key"))
        .agg(count("*").alias("series_count"), F.sum("sale_rows").alias("sale_rows"))
        .filter(F.col("series_count") > 1)
    )


def find_label_variants(star: Star) -> DataFrame:
    """Find labels with multiple spellings, with each variant's product or store count and sales totals."""

    def unpivot_labels(
        df: DataFrame, label_cols: Sequence[str], measure_cols: Sequence[str]
    ) -> DataFrame:
        return df.unpivot(list(measure_cols), list(label_cols), "field", "raw_label")

    label_cols = (*HIERARCHY, *STORE_LABELS)
    totals = star.totals(
        star.typed_sales(), label_cols, [SALE_ROWS, NET_SALES], raw_label
    )
    products = unpivot_labels(star.product_labels(raw_label), HIERARCHY, [])
    stores = unpivot_labels(star.store_labels(raw_label), STORE_LABELS, [])
    members = products.unionByName(stores).withColumn("members", lit(1))
    usage = members.unionByName(
        unpivot_labels(totals, label_cols, ["sale_rows", "net_sales"]),
        allowMissingColumns=True,
    )
    normalized = usage.withColumn(
        "clean_label", clean_label(F.col("raw_label"))
    ).dropna(subset="clean_label")
    return (
        combine(
            normalized,
            ["field", "raw_label", "clean_label"],
            [_MEMBERS, SALE_ROWS, NET_SALES],
        )
        .withColumn(
            "spellings", count("*").over(Window.partitionBy("field", "clean_label"))
        )
        .filter(F.col("spellings") > 1)
        .drop("spellings")
    )


def key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report keys shared by different series, in either layout."""
    return find_key_collisions(Star.from_folder(spark, data_dir))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labels with multiple spellings and the sales totals for each variant."""
    return cast_decimals_to_double(
        find_label_variants(Star.from_folder(spark, data_dir))
    )
