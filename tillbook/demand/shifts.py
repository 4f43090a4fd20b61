"""Detect level shifts in a product group's weekly demand, controlling for seasonality, trend and promotions.

Spark aggregates sales and estimates the seasonality shared by all groups. Each group's series, bounded
by the calendar length, is then fitted by robust Poisson regression with that seasonality as an offset,
plus its own trend and annual harmonic. Change points are added greedily while they are significant.
Weeks before a group's launch and after its withdrawal are tested first and excluded from the regression.
"""

import sys
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.demand.history import FIRST_SALE, LAST_SALE, get_full_week_bounds
from tillbook.demand.profiles import compute_seasonal_factors, with_seasonal_factors
from tillbook.functions.labels import SERIES_LABELS
from tillbook.functions.weeks import monday_sequence
from tillbook.operators.measures import SALES_UNITS
from tillbook.operators.periods import fill_periods
from tillbook.operators.star import Star
from tillbook.sources.scratch import save_table

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WEEKS_PER_SOLAR_YEAR = 365.25 / 7
# Clip residuals at this many standard deviations so promotions do not dominate the fit.
_PEAK_DEVIATIONS = 2.5
# Floor on the residual scale: a sale often has several units, so units are overdispersed relative to Poisson.
_MIN_DEVIATION = 1.5
# A small ridge penalty keeps the coefficients finite when a segment has no sales.
_RIDGE = 0.1
_LENIENCE = 0.7
_MAX_ITERATIONS = 30
_TOLERANCE = 0.005
# One side of a shift is inactive if its mean units are below this fraction of the other side's.
_IDLE_SHARE = 0.05
_SHIFT_SCHEMA = "week_start date, level_before double, level_after double, score double, kind string"


class ShiftRule(NamedTuple):
    """Thresholds for reporting a shift: minimum weeks on each side, level ratio and z-score."""

    min_weeks: int = 13
    min_ratio: float = 1.25
    min_score: float = 4.5


class _Fit(NamedTuple):
    design: np.ndarray
    coefficients: np.ndarray
    expected: np.ndarray
    residuals: np.ndarray
    covariance: np.ndarray
    dispersion: float


def find_shifts(
    star: Star, keys: Sequence[str] = SERIES_LABELS, rule: ShiftRule = ShiftRule()
) -> DataFrame:
    """Return one row per group and first week at a new level. ``keys`` must include ``category``.

    The two levels are seasonally adjusted weekly units at the shift, and ``score`` is the size of
    the shift in standard errors. Every group with sales is tested. ``kind`` distinguishes a
    ``level change`` from the ``start`` or ``stop`` of sales, which indicates an assortment change.
    """
    positive_sales = star.dated_sales().where("units > 0")
    totals = save_table(
        star.totals(
            positive_sales, [*keys, "week_start"], [SALES_UNITS, FIRST_SALE, LAST_SALE]
        )
    )
    bounds = get_full_week_bounds(totals)
    weekly = totals.where(col("week_start").between(*bounds)).drop(
        "first_sale", "last_sale"
    )
    series = with_seasonal_factors(
        fill_periods(weekly, keys, "week_start", monday_sequence(*bounds)),
        compute_seasonal_factors(weekly),
    )

    def detect_group_shifts(group_key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("week_start")
        shifts = detect_level_shifts(
            pdf.sales_units.to_numpy(float), pdf.market_factor.to_numpy(), rule
        )
        return pd.DataFrame(
            [
                (*group_key, pdf.week_start.iloc[week], *fields)
                for week, *fields in shifts
            ]
        )

    schema = ", ".join([*(f"{key} string" for key in keys), _SHIFT_SCHEMA])
    return series.groupBy(*keys).applyInPandas(detect_group_shifts, schema)


def detect_level_shifts(
    units: np.ndarray, seasonality: np.ndarray, rule: ShiftRule = ShiftRule()
) -> list[tuple]:
    """Return shifts as (week index, level before, level after, score, kind). The series must have sales."""
    sale_weeks = np.flatnonzero(units)
    start, end, adjusted = sale_weeks[0], sale_weeks[-1] + 1, units / seasonality
    start_score, stop_score = (
        _score_inactivity(gap, sale_weeks, rule) for gap in (start, len(units) - end)
    )
    start, end = start if start_score else 0, end if stop_score else len(units)
    shifts = [
        (start + week, *fields)
        for week, *fields in _detect_change_points(
            units[start:end], seasonality[start:end], rule
        )
    ]
    if start_score:
        shifts.insert(
            0,
            (
                start,
                0.0,
                adjusted[start:end][: rule.min_weeks].mean().round(3),
                start_score,
                "start",
            ),
        )
    if stop_score:
        shifts.append(
            (
                end,
                adjusted[start:end][-rule.min_weeks :].mean().round(3),
                0.0,
                stop_score,
                "stop",
            )
        )
    return shifts


def _score_inactivity(
    inactive_weeks: int, sale_weeks: np.ndarray, rule: ShiftRule
) -> float | None:
    """Return the z-score of a leading or trailing run of weeks without sales, or None if it fails the rule.

    Only weeks in excess of the longest gap between sales, such as a summer break, count as evidence.
    """

    def log_likelihood(num_weeks: int) -> float:
        return sum(
            count * np.log(count / num_weeks)
            for count in (len(sale_weeks), num_weeks - len(sale_weeks))
            if count
        )

    active_weeks = max(sale_weeks[-1] + 1 - sale_weeks[0], rule.min_weeks)
    excess_weeks = max(inactive_weeks - (np.diff(sale_weeks).max(initial=1) - 1), 0)
    score = np.sqrt(
        2 * (log_likelihood(active_weeks) - log_likelihood(active_weeks + excess_weeks))
    )
    return (
        score.round(3)
        if inactive_weeks >= rule.min_weeks and score >= rule.min_score
        else None
    )


def _detect_change_points(
    units: np.ndarray, seasonality: np.ndarray, rule: ShiftRule
) -> list[tuple]:
    # Steps can mask each other, so search with a relaxed threshold, then prune the weakest until all meet the rule.
    steps: list[int] = []
    while (
        candidate := _find_best_step(
            _fit_step_model(units, seasonality, steps), steps, rule
        )
    )[1] >= rule.min_score * _LENIENCE:
        steps.append(candidate[0])
    for _ in range(len(steps)):
        other_steps = steps[1:]
        steps = [
            *other_steps,
            _find_best_step(
                _fit_step_model(units, seasonality, other_steps), other_steps, rule
            )[0],
        ]
    steps.sort()

    while steps:
        fit = _fit_step_model(units, seasonality, steps)
        log_ratios = fit.coefficients[-len(steps) :]
        scores = np.array(
            [
                _conditional_step_score(units, seasonality, steps, step, fit.dispersion)
                for step in steps
            ]
        )
        strength = np.minimum(
            scores / rule.min_score, np.abs(log_ratios) / np.log(rule.min_ratio)
        )
        if strength.min() >= 1:
            levels_after = np.exp(
                fit.design[steps, :2] @ fit.coefficients[:2] + log_ratios.cumsum()
            )
            return list(
                zip(
                    steps,
                    *np.round(
                        [levels_after / np.exp(log_ratios), levels_after, scores], 3
                    ),
                    _classify_shifts(units, steps),
                )
            )
        del steps[strength.argmin()]
    return []


def _classify_shifts(units: np.ndarray, steps: list[int]) -> list[str]:
    means = [segment.mean() for segment in np.split(units, steps)]
    return [
        (
            "start"
            if before < _IDLE_SHARE * after
            else "stop" if after < _IDLE_SHARE * before else "level change"
        )
        for before, after in pairwise(means)
    ]


def _fit_step_model(
    units: np.ndarray, seasonality: np.ndarray, steps: list[int]
) -> _Fit:
    """Fit the intercept, trend, annual harmonic and given steps by Fisher scoring on clipped residuals."""
    week = np.arange(len(units))
    angle = 2 * np.pi * week / _WEEKS_PER_SOLAR_YEAR
    design = np.column_stack(
        [
            np.ones(len(week)),
            week / len(week),
            np.sin(angle),
            np.cos(angle),
            *(week >= step for step in steps),
        ]
    )
    penalty = np.diag([0.0] + [_RIDGE] * (design.shape[1] - 1))
    coefficients = np.zeros(design.shape[1])
    coefficients[0] = np.log(units.mean())
    for _ in range(_MAX_ITERATIONS):
        expected = seasonality * np.exp(design @ coefficients)
        std_dev = np.sqrt(expected + 0.5)
        std_residuals = (units - expected) / std_dev
        clip_limit = _PEAK_DEVIATIONS * max(
            _MIN_DEVIATION, np.abs(std_residuals).mean() * np.sqrt(np.pi / 2)
        )
        std_residuals = std_residuals.clip(-clip_limit, clip_limit)
        covariance = np.linalg.inv(design.T * expected @ design + penalty)
        update = covariance @ (
            design.T @ (std_residuals * std_dev) - penalty @ coefficients
        )
        max_update = np.abs(update).max()
        coefficients += update / max(1.0, max_update)
        if max_update < _TOLERANCE:
            break
    base_dispersion = max(
        1.0, std_residuals @ std_residuals / (expected / std_dev**2).sum()
    )
    # Inflate the dispersion, since autocorrelated residuals carry less evidence than independent ones.
    autocorrelation = np.clip(
        std_residuals[1:]
        @ std_residuals[:-1]
        / max(std_residuals @ std_residuals, 1e-9),
        0,
        0.5,
    )
    dispersion = base_dispersion * (1 + autocorrelation) / (1 - autocorrelation)
    return _Fit(
        design, coefficients, expected, std_residuals * std_dev, covariance, dispersion
    )


def _step_scores(fit: _Fit) -> np.ndarray:
    """Compute the z-score of adding a step to the fitted model at each week."""

    def reverse_cumsum(values: np.ndarray) -> np.ndarray:
        return values[::-1].cumsum(axis=0)[::-1]

    cross_info = reverse_cumsum(fit.design * fit.expected[:, None])
    variance = reverse_cumsum(fit.expected) - (
        cross_info @ fit.covariance * cross_info
    ).sum(axis=1)
    return np.abs(reverse_cumsum(fit.residuals)) / np.sqrt(
        np.maximum(variance, 1.0) * fit.dispersion
    )


def _find_best_step(fit: _Fit, steps: list[int], rule: ShiftRule) -> tuple[int, float]:
    """Return the week and score of the best new step at least ``min_weeks`` from other steps and both ends."""
    scores = _step_scores(fit)
    boundaries = np.array([0, len(scores), *steps])
    scores[
        np.abs(np.arange(len(scores))[:, None] - boundaries).min(axis=1)
        < rule.min_weeks
    ] = -1
    return int(scores.argmax()), scores.max()


def _conditional_step_score(
    units: np.ndarray,
    seasonality: np.ndarray,
    steps: list[int],
    step: int,
    dispersion: float,
) -> float:
    reduced_fit = _fit_step_model(
        units, seasonality, [other for other in steps if other != step]
    )
    return _step_scores(reduced_fit._replace(dispersion=dispersion))[step]


def demand_shift_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weeks with a sustained level shift in demand, per product group and channel."""
    return find_shifts(Star.from_folder(spark, data_dir))
