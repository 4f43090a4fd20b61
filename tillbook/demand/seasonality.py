"""Seasonal indices adjusted for products entering and leaving the assortment."""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from tillbook.demand.history import (
    FIRST_SALE,
    LAST_SALE,
    aggregate_product_demand,
    with_category,
)
from tillbook.functions.weeks import MAX_WEEK
from tillbook.operators.measures import SALES_UNITS, combine
from tillbook.operators.star import Star
from tillbook.sources.scratch import save_table

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fit_seasonal_indices(star: Star, iterations: int = 10) -> DataFrame:
    """Fit units = product rate x week index x days on sale, and normalize each category's mean index to 1.

    Products with the same first and last sale dates affect the fit only through their summed units, so
    they are pre-aggregated into cohorts. A category's size is then bounded by the number of date pairs,
    regardless of its product count, so it is fitted in one task instead of two shuffles per iteration.
    """
    weekly = save_table(
        with_category(
            star, aggregate_product_demand(star, ["week"], [FIRST_SALE, LAST_SALE])
        )
    )
    products = combine(
        weekly, ["category", "productid"], [FIRST_SALE, LAST_SALE, SALES_UNITS]
    )
    cohorts = combine(products, ["category", "first_sale", "last_sale"], [SALES_UNITS])
    week_totals = combine(
        weekly, ["category", "week"], [SALES_UNITS]
    ).withColumnRenamed("category", "of_category")
    calendar = sorted(
        tuple(day) for day in star.days.select("sale_date", "week").distinct().collect()
    )

    def fit_category(
        cohorts_pdf: pd.DataFrame, week_totals_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        days_on_sale = _count_days_on_sale(cohorts_pdf, calendar)
        active_weeks = np.flatnonzero(days_on_sale.any(axis=0))
        week_units = (
            week_totals_pdf.set_index("week")
            .sales_units.reindex(active_weeks, fill_value=0)
            .to_numpy()
        )
        index = _fit_by_alternating_updates(
            days_on_sale[:, active_weeks],
            cohorts_pdf.sales_units.to_numpy(),
            week_units,
            iterations,
        )
        fitted = {
            "week": active_weeks,
            "sales_units": week_units,
            "seasonal_index": index / index.mean(),
        }
        return pd.DataFrame(fitted).assign(category=cohorts_pdf.category.iloc[0])

    schema = "category string, week int, sales_units bigint, seasonal_index double"
    return (
        cohorts.groupBy("category")
        .cogroup(week_totals.groupBy("of_category"))
        .applyInPandas(fit_category, schema)
    )


def _count_days_on_sale(cohorts_pdf: pd.DataFrame, calendar: list[tuple]) -> np.ndarray:
    """Count each cohort's calendar days from first to last sale (inclusive), by week number."""
    dates, weeks = zip(*calendar)
    date_to_index = {date: i for i, date in enumerate(dates)}
    prefix_sums = np.zeros((len(dates) + 1, MAX_WEEK + 1), dtype=np.uint16)
    prefix_sums[1:] = np.eye(MAX_WEEK + 1, dtype=np.uint16)[list(weeks)].cumsum(axis=0)
    return (
        prefix_sums[cohorts_pdf.last_sale.map(date_to_index) + 1]
        - prefix_sums[cohorts_pdf.first_sale.map(date_to_index)]
    )


def _fit_by_alternating_updates(
    days_on_sale: np.ndarray,
    cohort_units: np.ndarray,
    week_units: np.ndarray,
    iterations: int,
) -> np.ndarray:
    index = np.ones(len(week_units))
    for _ in range(iterations):
        rate = cohort_units / np.einsum("lw,w->l", days_on_sale, index)
        index = week_units / np.einsum("lw,l->w", days_on_sale, rate)
    return index


def seasonal_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's seasonal profile by week number, adjusted for assortment changes."""
    return fit_seasonal_indices(Star.from_folder(spark, data_dir))
