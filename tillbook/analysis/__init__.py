"""Sales analytics: totals, trends, comparisons, rankings and approximate aggregates."""

from tillbook.analysis.comparisons import (
    like_for_like_growth,
    price_volume_bridge,
    weekly_year_over_year,
)
from tillbook.analysis.discounts import discount_periods
from tillbook.analysis.estimates import (
    approx_active_products,
    approx_amount_quantiles,
    approx_best_sellers,
)
from tillbook.analysis.rankings import product_abc_classes, store_ranking, top_products
from tillbook.analysis.sampling import audit_sample
from tillbook.analysis.totals import (
    channel_mix,
    hierarchy_rollup,
    monthly_totals,
    season_week_totals,
    weekly_returns_and_prices,
    weekly_totals_as_sold,
)
from tillbook.analysis.trends import weekly_moving_averages, weekly_year_to_date

__all__ = [
    "approx_active_products",
    "approx_amount_quantiles",
    "approx_best_sellers",
    "audit_sample",
    "channel_mix",
    "discount_periods",
    "hierarchy_rollup",
    "like_for_like_growth",
    "monthly_totals",
    "price_volume_bridge",
    "product_abc_classes",
    "season_week_totals",
    "store_ranking",
    "top_products",
    "weekly_moving_averages",
    "weekly_returns_and_prices",
    "weekly_totals_as_sold",
    "weekly_year_over_year",
    "weekly_year_to_date",
]
