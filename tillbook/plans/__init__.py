"""End-to-end consumption report jobs: documents, tables and intermediate stages."""

from tillbook.plans.report import (
    consumption_report_by_country,
    consumption_report_by_product,
    consumption_report_one_year,
    documents_to_weekly_rows,
    published_extracts,
    published_report,
)
from tillbook.plans.stages import (
    control_totals_by_date,
    control_totals_by_month,
    control_totals_by_week,
    distinct_keys,
    encoded_keys,
    encoded_lines,
    encoded_net_sales,
    encoded_preview,
    identified_sales,
    nested_keys,
    nested_preview,
    report_columns,
    sales_with_dates,
    sales_with_products,
    sales_with_stores,
    series_measure_rows,
    series_week_maps,
    sorted_weekly_totals,
    trading_calendar,
    typed_measures,
    week_spine,
    weekly_row_counts,
    zeroed_weekly_totals,
)
from tillbook.plans.tables import (
    calendar_with_dates,
    distinct_series,
    encoded_measure_rows,
    enriched_sales,
    fill_missing_weeks,
    pivot_net_sales,
    pivot_sales_units,
    weekly_totals,
)

__all__ = [
    "calendar_with_dates",
    "consumption_report_by_country",
    "consumption_report_by_product",
    "consumption_report_one_year",
    "control_totals_by_date",
    "control_totals_by_month",
    "control_totals_by_week",
    "distinct_keys",
    "distinct_series",
    "documents_to_weekly_rows",
    "encoded_keys",
    "encoded_lines",
    "encoded_measure_rows",
    "encoded_net_sales",
    "encoded_preview",
    "enriched_sales",
    "fill_missing_weeks",
    "identified_sales",
    "nested_keys",
    "nested_preview",
    "pivot_net_sales",
    "pivot_sales_units",
    "published_extracts",
    "published_report",
    "report_columns",
    "sales_with_dates",
    "sales_with_products",
    "sales_with_stores",
    "series_measure_rows",
    "series_week_maps",
    "sorted_weekly_totals",
    "trading_calendar",
    "typed_measures",
    "week_spine",
    "weekly_row_counts",
    "weekly_totals",
    "zeroed_weekly_totals",
]
