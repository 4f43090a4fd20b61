"""Resolve sale amendments and product revisions to their effective versions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    lag,
    lead,
    max_by,
    row_number,
    struct,
)

from tillbook.functions.labels import HIERARCHY
from tillbook.operators.star import format_labels

AMENDMENT_ORDER = ("issued_at", "amendment_id")
REVISION_ORDER = ("valid_from", "revision_id")


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key, as ordered by the ``order_by`` columns.

    Partial aggregation reduces each key within a task before the shuffle, so key skew is not a problem.
    """
    values = struct(*(name for name in df.columns if name not in keys))
    latest = max_by(values, struct(*order_by)).alias("last")
    return df.groupBy(*keys).agg(latest).select(*keys, "last.*")


def get_latest_amendments(amendments: DataFrame) -> DataFrame:
    """Return the latest amendment for each ``saleid``."""
    return get_latest_records(amendments, ["saleid"], AMENDMENT_ORDER)


def apply_product_revisions(products: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return one row per product in either input, with its hierarchy before and after revision.

    ``listed`` and ``current`` are structs of normalized labels; ``listed`` is null for a product that
    appears only in ``revisions``. ``valid_from`` and ``revision_id`` come from its latest revision.
    """
    hierarchy = struct(*HIERARCHY)
    listed = format_labels(products, HIERARCHY).select(
        "productid", hierarchy.alias("listed")
    )
    revised = format_labels(revisions, HIERARCHY).select(
        "productid", *REVISION_ORDER, hierarchy.alias("revised")
    )
    return listed.join(
        get_latest_records(revised, ["productid"], REVISION_ORDER), "productid", "full"
    ).select(
        "productid",
        "listed",
        coalesce("revised", "listed").alias("current"),
        *REVISION_ORDER,
    )


def hierarchy_versions(products: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return normalized hierarchy labels per product and ``valid_from``.

    The versions are the master record, with a null ``valid_from``, and each day's latest revision.
    """
    latest_per_day = get_latest_records(
        revisions, ["productid", "valid_from"], ["revision_id"]
    ).drop("revision_id")
    return format_labels(
        products.unionByName(latest_per_day, allowMissingColumns=True), HIERARCHY
    )


def hierarchy_history(products: DataFrame, revisions: DataFrame) -> DataFrame:
    """Build a versioned SCD Type 2 history of each product's hierarchy, skipping no-op revisions."""
    version_window = Window.partitionBy("productid").orderBy(
        asc_nulls_first("valid_from")
    )
    hierarchy = struct(*HIERARCHY)
    return (
        hierarchy_versions(products, revisions)
        .withColumn(
            "changes", ~hierarchy.eqNullSafe(lag(hierarchy).over(version_window))
        )
        .filter("changes")
        .select(
            "productid",
            row_number().over(version_window).alias("version"),
            *HIERARCHY,
            "valid_from",
            lead("valid_from").over(version_window).alias("valid_to"),
        )
    )
