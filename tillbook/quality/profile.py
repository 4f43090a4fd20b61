"""Data profiling for the four input tables, to be reviewed before a run."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    length,
    lit,
    trim,
    when,
)

from tillbook.functions.numbers import total
from tillbook.operators.sizing import small_task_session
from tillbook.operators.star import Star
from tillbook.operators.uniqueness import DuplicateKeyError
from tillbook.sources.scratch import bind_to_session, save_table
from tillbook.sources.tables import CALENDAR, PRODUCTS, SALES, STORES

_DIMENSION_KEYS = (
    f"{CALENDAR.name}.datekey",
    f"{PRODUCTS.name}.productid",
    f"{STORES.name}.storeid",
)


def profile_inputs(star: Star) -> DataFrame:
    """Compute exact null, blank, padded and distinct counts, skew and maximum length for each string column."""
    inputs = (
        (SALES, star.sales),
        (CALENDAR, star.calendar),
        (PRODUCTS, star.products),
        (STORES, star.stores),
    )
    unpivoted = reduce(
        DataFrame.unionByName,
        (_unpivot_columns(df, table.name, table.text_columns) for table, df in inputs),
    )
    value, row_count = col("value"), col("rows")
    trimmed = trim(value)
    return (
        unpivoted.groupBy("table_name", "column_name", "value")
        .agg(F.sum("rows").alias("rows"))
        .groupBy("table_name", "column_name")
        .agg(
            total(row_count).alias("row_count"),
            total(when(value.isNull(), row_count)).alias("null_count"),
            total(when(trimmed == "", row_count)).alias("blank_count"),
            total(when((trimmed != "") & (trimmed != value), row_count)).alias(
                "padded_count"
            ),
            count(value).alias("distinct_count"),
            F.max(when(value.isNotNull(), row_count).otherwise(0)).alias("top_count"),
            coalesce(F.max(length(value)), lit(0)).alias("max_length"),
        )
    )


def require_unique_keys(profile: DataFrame) -> None:
    """Raise :class:`DuplicateKeyError` if the profile shows a duplicate dimension key."""
    qualified_name = concat_ws(".", "table_name", "column_name")
    non_unique_keys = (
        profile.filter(qualified_name.isin(*_DIMENSION_KEYS) & (col("top_count") > 1))
        .select(qualified_name)
        .collect()
    )
    if non_unique_keys:
        raise DuplicateKeyError(
            f"repeated values in {', '.join(sorted(row[0] for row in non_unique_keys))}"
        )


def _unpivot_columns(
    df: DataFrame, table_name: str, columns: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per cell, adding a zero-count row per column so that empty tables are still listed."""
    unpivoted = df.unpivot([], list(columns), "column_name", "value").withColumn(
        "rows", lit(1)
    )
    placeholders = df.sparkSession.sql("SELECT 0 AS rows").withColumn(
        "column_name", explode(lit(columns))
    )
    return unpivoted.unionByName(placeholders, allowMissingColumns=True).withColumn(
        "table_name", lit(table_name)
    )


def input_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a profile of the input columns, and fail if a dimension has duplicate keys."""
    star = Star.from_folder(small_task_session(SALES.read(spark, data_dir)), data_dir)
    profile = bind_to_session(save_table(profile_inputs(star), output), spark)
    require_unique_keys(profile)
    return profile
