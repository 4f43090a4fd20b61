"""Restate a published report after sale amendments and product revisions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from tillbook.functions.labels import (
    HIERARCHY,
    SERIES_COLUMNS,
    SERIES_WEEK_COLUMNS,
    UNIQUE_KEY_LABELS,
    unique_key,
)
from tillbook.functions.numbers import cast_decimals_to_double
from tillbook.operators.changes import get_latest_amendments, apply_product_revisions
from tillbook.operators.documents import nested_documents
from tillbook.operators.joins import lookup_for_totals, with_membership
from tillbook.operators.measures import Measure, combine
from tillbook.operators.star import Star, with_amount_and_units
from tillbook.sources.documents import NESTED, write_documents
from tillbook.sources.scratch import save_table, scratch_path
from tillbook.sources.tables import AMENDMENTS, REVISIONS, SALE_CONTENT


def _comparison_measures(prefix: str) -> tuple[Measure, ...]:
    """Build ``<prefix>_sales``, ``<prefix>_units`` and ``<prefix>_rows`` over the rows flagged ``in_<prefix>``."""
    metrics = {"sales": "amount", "units": "units", "rows": "1"}
    return tuple(
        Measure(f"{prefix}_{metric}", f"if(in_{prefix}, {expr}, NULL)")
        for metric, expr in metrics.items()
    )


_OLD = _comparison_measures("old")
_NEW = _comparison_measures("new")


def compare_weeks(star: Star, amendments: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return old and new sales, units and row counts per series and week in either version, excluding undated sales.

    Both versions are computed in one pass over the sales: rows are flagged with the versions they
    belong to, aggregated by old and new hierarchy together, and only then split by version.
    """
    latest_amendments = get_latest_amendments(amendments)
    original_sales = with_membership(
        star.sales, latest_amendments, "saleid", "amended"
    ).select(
        *SALE_CONTENT, lit(True).alias("in_old"), (~col("amended")).alias("in_new")
    )
    amended_sales = latest_amendments.filter(~col("voided")).select(
        *SALE_CONTENT, lit(False).alias("in_old"), lit(True).alias("in_new")
    )
    sales = star.with_store(
        star.with_day(
            with_amount_and_units(original_sales.unionByName(amended_sales)), "inner"
        )
    )

    products = save_table(
        apply_product_revisions(star.products, revisions).select(
            "productid", "listed", "current"
        )
    )
    week_keys = ["channel", "year", "week"]
    partial_totals = lookup_for_totals(
        sales, products, "productid", week_keys, _OLD + _NEW
    )
    paired_totals = combine(
        partial_totals, ["listed", "current", *week_keys], _OLD + _NEW
    )

    def build_version_struct(
        hierarchy_column: str, measures: tuple[Measure, ...]
    ) -> Column:
        labels = (col(hierarchy_column)[name].alias(name) for name in HIERARCHY)
        metrics = (
            when(lit(m in measures), col(m.name)).alias(m.name) for m in _OLD + _NEW
        )
        return struct(*labels, *metrics)

    version_totals = paired_totals.select(
        *week_keys,
        inline(
            array(
                build_version_struct("listed", _OLD),
                build_version_struct("current", _NEW),
            )
        ),
    )
    return combine(version_totals, SERIES_WEEK_COLUMNS, _OLD + _NEW)


def restate(
    star: Star, amendments: DataFrame, revisions: DataFrame, output: str
) -> DataFrame:
    """Publish a restatement and return the weeks whose totals changed.

    Writes a document for every changed or new series to ``output/documents``, and lists the
    series that no longer have any sales in the ``output/withdrawn`` table.
    """
    weekly_totals = save_table(compare_weeks(star, amendments, revisions))
    is_changed = (col("old_sales") != col("new_sales")) | (
        col("old_units") != col("new_units")
    )
    series_window = Window.partitionBy(*SERIES_COLUMNS)
    flagged = weekly_totals.withColumns(
        {
            "changed": F.max(is_changed).over(series_window),
            "existed": F.sum("old_rows").over(series_window) > 0,
            "remains": F.sum("new_rows").over(series_window) > 0,
        }
    )
    restated_totals = flagged.filter("remains AND (changed OR NOT existed)").select(
        *SERIES_WEEK_COLUMNS,
        col("new_sales").alias("net_sales"),
        col("new_units").alias("sales_units"),
    )
    write_documents(
        nested_documents(restated_totals, star.days), f"{output}/documents", NESTED.key
    )
    document_key = unique_key(col("year"), *UNIQUE_KEY_LABELS).alias(NESTED.key)
    save_table(
        flagged.filter("NOT remains").select(document_key, *SERIES_COLUMNS).distinct(),
        f"{output}/withdrawn",
    )
    return weekly_totals.filter(is_changed).select(
        *SERIES_WEEK_COLUMNS, "old_sales", "new_sales", "old_units", "new_units"
    )


def report_restatement(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Republish the documents that amendments and revisions affect, and return the changed weeks."""
    changes = (table.read(spark, data_dir) for table in (AMENDMENTS, REVISIONS))
    return cast_decimals_to_double(
        restate(
            Star.from_folder(spark, data_dir), *changes, output or scratch_path(spark)
        )
    )
