"""Demand models: baselines, seasonality, launches, forecasting, price elasticity and segmentation."""

from tillbook.demand.elasticity import price_elasticity
from tillbook.demand.forecast import weekly_units_forecast, weekly_units_outlook
from tillbook.demand.imputation import division_imputation
from tillbook.demand.launches import launch_curves, new_product_forecast
from tillbook.demand.seasonality import seasonal_indices
from tillbook.demand.segments import store_segments
from tillbook.demand.shifts import demand_shift_points
from tillbook.demand.smoothing import baseline_weekly_units, intermittent_demand_rate

__all__ = [
    "baseline_weekly_units",
    "demand_shift_points",
    "division_imputation",
    "intermittent_demand_rate",
    "launch_curves",
    "new_product_forecast",
    "price_elasticity",
    "seasonal_indices",
    "store_segments",
    "weekly_units_forecast",
    "weekly_units_outlook",
]
