"""Test data quality failure modes and boundary cases that full-result comparisons do not cover."""

import pytest

from tests.builders import (
    PRODUCT_ROWS,
    STORE_ROWS,
    make_df,
    make_star,
    make_sale,
    write_tables,
)
from tests.compare import assert_same_rows, collect_rows
from tillbook.operators.uniqueness import DuplicateKeyError
from tillbook.plans.report import nested_report
from tillbook.quality import input_profile, report_reconciliation, sales_quarantine
from tillbook.quality.prices import find_price_outliers
from tillbook.quality.reconciliation import ReconciliationError, reconcile
from tillbook.sources.tables import SALES


def test_every_sale_is_either_valid_or_quarantined(spark, awkward_dir, tmp_path):
    sales_quarantine(spark, awkward_dir, str(tmp_path / "out"))
    valid, quarantined = (
        collect_rows(
            spark.read.parquet(str(tmp_path / "out" / f"status={status}")).select(
                *SALES.columns
            )
        )
        for status in ("valid", "quarantined")
    )
    assert valid and quarantined
    assert_same_rows(valid + quarantined, collect_rows(SALES.read(spark, awkward_dir)))


def test_input_profile_fails_on_duplicate_key(spark, tmp_path):
    with pytest.raises(DuplicateKeyError, match="store_master.storeid"):
        input_profile(spark, write_tables(tmp_path, store_master=STORE_ROWS * 2))


def test_reconciliation_fails_on_duplicate_product(spark, tmp_path):
    with pytest.raises(ReconciliationError, match="RY18"):
        report_reconciliation(
            spark,
            write_tables(
                tmp_path, pos_sales=[make_sale()], product_master=PRODUCT_ROWS * 2
            ),
        )


def test_reconciliation_fails_on_missing_or_extra_documents(spark):
    one_sale = make_star(spark, [make_sale()])
    no_sales = make_star(spark, [])
    for source, reported in [(one_sale, no_sales), (no_sales, one_sale)]:
        with pytest.raises(ReconciliationError, match="RY18"):
            reconcile(source, nested_report(reported))


def test_price_at_threshold_is_not_an_outlier(spark):
    baseline = [make_sale("usual", "0.80", "3")] * 10
    at_threshold = [make_sale("high", "19.20", "9"), make_sale("low", "-0.70", "-21")]
    beyond_threshold = [
        make_sale("too high", "19.21", "9"),
        make_sale("too low", "-0.69", "-21"),
    ]
    excluded = [
        make_sale("mixed signs", "-99.00", "1"),
        make_sale("rare", "999.00", product="002"),
        *[make_sale(product="002")] * 8,
    ]
    outliers_df = find_price_outliers(
        make_df(spark, SALES, baseline + at_threshold + beyond_threshold + excluded)
    )
    assert sorted(row.saleid for row in outliers_df.collect()) == [
        "too high",
        "too low",
    ]
