"""Merge corrections, cancellations and missing sales into a stored sales table, in any arrival order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct

from tillbook.operators.changes import AMENDMENT_ORDER, get_latest_amendments
from tillbook.operators.joins import fits_broadcast, with_membership
from tillbook.sources.scratch import save_table, scratch_path, scratch_scope
from tillbook.sources.tables import AMENDMENTS, SALE_COLUMNS, SALES
from tillbook.upkeep.stored import (
    SALE_IDS_PER_PARTITION,
    StoredTable,
    id_range_partition_expr,
)


class SalesLedger:
    """A sales table in which a sale's latest amendment replaces all rows with its ``saleid``.

    Reads return ``opening_sales`` until the first merge, which persists them with amendments applied.
    A cancellation is kept as a tombstone, so that an older amendment cannot restore the sale.
    Sale IDs increase over time and most corrections target recent sales, so later merges rewrite
    only a few range partitions of ``ids_per_partition`` IDs each.
    """

    def __init__(
        self,
        opening_sales: DataFrame,
        path: str,
        ids_per_partition: int = SALE_IDS_PER_PARTITION,
    ):
        self._opening_sales = opening_sales.select(*SALE_COLUMNS)
        partition_expr = id_range_partition_expr("saleid", ids_per_partition)
        self._table = StoredTable(
            opening_sales.sparkSession, path, AMENDMENTS.schema, partition_expr
        )

    def read(self) -> DataFrame:
        """Return the current sales, each with the ID of the amendment it came from, if any."""
        sales = self._or_opening(self._table.read())
        return sales.filter(~col("voided").eqNullSafe(True)).select(
            *SALE_COLUMNS, "amendment_id"
        )

    @scratch_scope()
    def merge(self, amendments: DataFrame) -> None:
        """Apply amendments, skipping those already applied or older than the sale's stored amendment."""
        # Materialize the updates first so that the broadcast decision uses their actual size.
        updates = save_table(self._newer_than_stored(amendments))
        if self._table.exists() and updates.isEmpty():
            return
        rebalance = partial(
            self._table.gather, partitions=self._table.partitions_of(updates)
        )

        def apply_updates(existing: DataFrame) -> DataFrame:
            flagged = with_membership(
                self._or_opening(existing), updates, "saleid", "amended"
            )
            unchanged = flagged.filter("NOT amended").drop("amended")
            return (
                unchanged if fits_broadcast(updates) else rebalance(unchanged)
            ).unionByName(rebalance(updates))

        self._table.rewrite(updates, apply_updates)

    def _newer_than_stored(self, amendments: DataFrame) -> DataFrame:
        incoming = get_latest_amendments(amendments)
        if not self._table.exists():
            return incoming
        sort_key = struct(*AMENDMENT_ORDER)
        existing = self._table.read(self._table.partitions_of(amendments)).filter(
            "amendment_id IS NOT NULL"
        )
        joined = incoming.join(
            existing.select("saleid", sort_key.alias("stored")), "saleid", "left"
        )
        return joined.filter(isnull("stored") | (sort_key > col("stored"))).drop(
            "stored"
        )

    def _or_opening(self, existing: DataFrame) -> DataFrame:
        return (
            existing
            if self._table.exists()
            else existing.unionByName(self._opening_sales, allowMissingColumns=True)
        )


def sale_amendments_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the amendments into the stored sales table and return it."""
    ledger = SalesLedger(SALES.read(spark, data_dir), output or scratch_path(spark))
    ledger.merge(AMENDMENTS.read(spark, data_dir))
    return ledger.read()
