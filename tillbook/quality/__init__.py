"""Data quality checks for the report's inputs and outputs."""

from tillbook.quality.coverage import arrival_completeness, store_missing_days
from tillbook.quality.naming import key_collisions, label_variants
from tillbook.quality.prices import unit_price_outliers
from tillbook.quality.profile import input_profile
from tillbook.quality.reconciliation import report_reconciliation
from tillbook.quality.repairs import id_repairs
from tillbook.quality.sales import repeated_sales, sales_quarantine, unmatched_ids

__all__ = [
    "arrival_completeness",
    "id_repairs",
    "input_profile",
    "key_collisions",
    "label_variants",
    "repeated_sales",
    "report_reconciliation",
    "sales_quarantine",
    "store_missing_days",
    "unit_price_outliers",
    "unmatched_ids",
]
