"""Apply revisions to the product dimension, as current state (SCD Type 1) and as history (SCD Type 2)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillbook.operators.changes import (
    REVISION_ORDER,
    hierarchy_history,
    apply_product_revisions,
)
from tillbook.operators.uniqueness import require_unique
from tillbook.sources.scratch import save_table, scratch_path
from tillbook.sources.tables import PRODUCTS, REVISIONS
from tillbook.upkeep.stored import StoredTable


class ProductTable:
    """One row per product with its current cleaned labels and its change status relative to the product master."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            f"{PRODUCTS.schema}, valid_from date, revision_id bigint, outcome string"
        )
        self._table = StoredTable(spark, path, schema)

    def read(self) -> DataFrame:
        return self._table.read().drop("valid_from")

    def upsert(self, master: DataFrame, revisions: DataFrame) -> None:
        """Merge new revisions with the stored ones, keeping the latest for each product.

        Raises and leaves the table unchanged if the result contains a duplicate ``productid``.
        """
        existing_revisions = (
            self._table.read()
            .filter(col("revision_id").isNotNull())
            .select(*REVISIONS.columns)
        )
        products = apply_product_revisions(
            master, existing_revisions.unionByName(revisions)
        )
        outcome = (
            when(col("listed").isNull(), "inserted")
            .when(col("listed") == col("current"), "unchanged")
            .otherwise("updated")
        )
        snapshot = products.select(
            "productid", "current.*", *REVISION_ORDER, outcome.alias("outcome")
        )
        self._table.replace(snapshot, check=lambda df: require_unique(df, "productid"))


def product_master_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the revisions into the stored product table and return it."""
    table = ProductTable(spark, output or scratch_path(spark))
    table.upsert(PRODUCTS.read(spark, data_dir), REVISIONS.read(spark, data_dir))
    return table.read()


def product_hierarchy_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each product's hierarchy history with validity periods and return it."""
    history = hierarchy_history(
        PRODUCTS.read(spark, data_dir), REVISIONS.read(spark, data_dir)
    )
    return save_table(history, output)
