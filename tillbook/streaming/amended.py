"""Weekly totals maintained incrementally from streams of sales and amendments."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, max_by, struct, when

from tillbook.functions.labels import SERIES_WEEK_COLUMNS
from tillbook.functions.numbers import AMOUNT_TYPE, cast_decimals_to_double
from tillbook.operators.changes import AMENDMENT_ORDER
from tillbook.operators.joins import lookup, with_membership
from tillbook.operators.measures import Measure, summarize
from tillbook.operators.star import Star, with_amount_and_units
from tillbook.sources.scratch import save_table, scratch_path
from tillbook.sources.tables import AMENDMENTS, SALES
from tillbook.streaming.feed import Feed, read_table_stream
from tillbook.upkeep.incremental import SERIES_WEEK_SCHEMA, WEEKLY_SCHEMA
from tillbook.upkeep.stored import (
    SALE_IDS_PER_PARTITION,
    Load,
    StoredTable,
    id_range_partition_expr,
)

_CONTRIBUTION = (*SERIES_WEEK_COLUMNS, "amount", "units")
_LOG_SCHEMA = (
    f"batch bigint, saleid string, {SERIES_WEEK_SCHEMA}, amount {AMOUNT_TYPE}, units int, "
    "amendment_id bigint, issued_at timestamp_ntz, voided boolean"
)
_IS_SALE = "amendment_id IS NULL"
_IS_AMENDMENT = "amendment_id IS NOT NULL"
_SIGNED_MEASURES = (
    Measure("weekly_sales", "if(sign > 0, amount, -amount)"),
    Measure("weekly_units", "sign * bigint(units)"),
    Measure("sale_rows", "sign"),
)


class AmendedTotalsFeed(Feed):
    """Maintains weekly totals from a stream of sales and amendments, in which sales have a null ``amendment_id``.

    Each row is logged with its contribution to a weekly total. An amendment retracts exactly what was
    logged for the rows it supersedes, even if the product has since been reclassified.
    """

    def __init__(
        self, star: Star, folder: str, ids_per_partition: int = SALE_IDS_PER_PARTITION
    ):
        super().__init__(folder)
        self._star = star
        self.log = StoredTable(
            star.spark,
            f"{folder}/log",
            _LOG_SCHEMA,
            id_range_partition_expr("saleid", ids_per_partition),
        )
        self.totals = StoredTable(star.spark, f"{folder}/totals", WEEKLY_SCHEMA, "year")

    def take(self, batch: DataFrame, load: Load) -> None:
        star = self._star
        partitions = self.log.partitions_of(batch)
        enriched = self.log.gather(
            lookup(with_amount_and_units(batch), star.product_labels(), "productid"),
            partitions,
        )
        self.log.append(
            star.with_store(star.with_day(enriched)).withColumn(
                "batch", lit(load.number)
            ),
            load,
        )

        # Even on replay this batch is the log's latest change, since the next one waits until the totals are updated.
        new_rows = self.log.read_newest(partitions)
        extended_partitions = self.log.last_extended()
        amendments = new_rows.filter(_IS_AMENDMENT).filter(isnotnull("saleid"))
        if extended_partitions:
            amendments = amendments.unionByName(
                self._earlier_amendments(extended_partitions)
            )
        latest_amendments = save_table(
            _latest_amendments_before_and_after(amendments, load)
        )
        changed = latest_amendments.filter(~col("after").eqNullSafe(col("before")))
        contributions = [
            (
                1,
                with_membership(
                    new_rows.filter(_IS_SALE), latest_amendments, "saleid", "amended"
                ).filter("NOT amended"),
            ),
            (1, changed.select("after.*").filter("NOT voided")),
            (-1, changed.select("before.*").filter("NOT voided")),
        ]
        if extended_partitions:
            contributions.append(
                (-1, self._earlier_sales(latest_amendments.filter(isnull("before"))))
            )
        signed_dfs = (
            df.select(*_CONTRIBUTION, lit(sign).alias("sign"))
            for sign, df in contributions
        )
        delta = summarize(
            reduce(DataFrame.unionByName, signed_dfs),
            SERIES_WEEK_COLUMNS,
            _SIGNED_MEASURES,
        )
        self.totals.accumulate(
            delta, SERIES_WEEK_COLUMNS, _SIGNED_MEASURES, load, keep="sale_rows > 0"
        )

    def read(self) -> DataFrame:
        return self.totals.read()

    def _earlier_amendments(self, partitions: set[str]) -> DataFrame:
        """Return the amendments that earlier batches logged in these partitions for the latest batch's sale ids."""
        batch_sale_ids = save_table(
            self.log.read_newest(partitions).select("saleid").distinct()
        )
        return (
            self.log.read_older(partitions)
            .filter(_IS_AMENDMENT)
            .join(batch_sale_ids, "saleid", "left_semi")
        )

    def _earlier_sales(self, amended: DataFrame) -> DataFrame:
        """Return the sales that earlier batches logged for the sale ids in ``amended``."""
        sales = self.log.read_older(self.log.partitions_of(amended)).filter(_IS_SALE)
        return with_membership(sales, amended, "saleid", "amended").filter("amended")


def _latest_amendments_before_and_after(amendments: DataFrame, load: Load) -> DataFrame:
    """Return each amended sale's latest amendment ``before`` the load (null if none) and ``after`` it."""
    payload = struct(*_CONTRIBUTION, "voided")
    sort_key = struct(*AMENDMENT_ORDER)
    return amendments.groupBy("saleid").agg(
        max_by(payload, when(col("batch") < load.number, sort_key)).alias("before"),
        max_by(payload, sort_key).alias("after"),
    )


def stream_amended_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update and return weekly totals from the available sales and amendments, which may arrive out of order."""
    sales, amendments = (
        read_table_stream(spark, data_dir, table) for table in (SALES, AMENDMENTS)
    )
    feed = AmendedTotalsFeed(
        Star.from_folder(spark, data_dir), output or scratch_path(spark)
    )
    return cast_decimals_to_double(
        feed.catch_up(sales.unionByName(amendments, allowMissingColumns=True))
    )
