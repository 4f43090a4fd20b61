"""Forecasts of weekly units per category and channel, modelled as a recent level times a seasonal factor."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    date_add,
    date_sub,
    explode,
    greatest,
    least,
    lit,
)

from tillbook.demand.history import LAST_SALE
from tillbook.demand.profiles import (
    WEEKS_PER_YEAR,
    compute_seasonal_factors,
    with_robust_units,
    with_seasonal_factors,
)
from tillbook.functions.weeks import monday_sequence, week_start, weeks_between
from tillbook.operators.calendar import last_full_weeks
from tillbook.operators.joins import join_null_safe
from tillbook.operators.measures import SALES_UNITS
from tillbook.operators.periods import fill_periods, observed_periods
from tillbook.operators.star import Star
from tillbook.sources.scratch import save_table

_CATEGORY_CHANNEL_KEYS = ("category", "channel")


def forecast_units(
    weekly: DataFrame, forecast_weeks: Sequence[date], half_life_weeks: float = 8
) -> DataFrame:
    """Compute ``forecast_units`` for the given Mondays, using only ``weekly`` rows before the earliest one.

    The level of each category and channel is an exponentially weighted, seasonally adjusted mean of
    its last year of units. ``naive_units``, the unweighted mean of that year, is the baseline forecast.
    """
    origin = lit(min(forecast_weeks, default=None)).cast("date")
    history = weekly.filter(col("week_start") < origin)
    factors = compute_seasonal_factors(history)
    lookback_start = date_sub(origin, 7 * WEEKS_PER_YEAR)
    history_weeks = monday_sequence(
        least(array_min(observed_periods()), lookback_start), date_sub(origin, 7)
    )
    robust_history = with_robust_units(
        fill_periods(history, _CATEGORY_CHANNEL_KEYS, "week_start", history_weeks),
        _CATEGORY_CHANNEL_KEYS,
    )
    weight = F.pow(0.5, weeks_between(col("week_start"), origin) / half_life_weeks)
    levels = (
        with_seasonal_factors(
            robust_history.filter(col("week_start") >= lookback_start), factors
        )
        .groupBy(*_CATEGORY_CHANNEL_KEYS)
        .agg(
            (F.sum("sales_units") / WEEKS_PER_YEAR).alias("naive_units"),
            (F.sum(weight * col("units")) / F.sum(weight * col("season"))).alias(
                "level"
            ),
        )
    )
    # Round for reproducibility: the low-order bits of floating-point sums depend on row order.
    forecast = F.round(greatest(col("level") * col("season"), lit(0.0)), 3).alias(
        "forecast_units"
    )
    forecast_rows = levels.withColumn(
        "week_start", explode(lit(list(forecast_weeks)).cast("array<date>"))
    )
    return with_seasonal_factors(forecast_rows, factors).select(
        *_CATEGORY_CHANNEL_KEYS, "week_start", "naive_units", forecast
    )


def backtest(star: Star, horizon: int = 13) -> DataFrame:
    """Hold out the calendar's last ``horizon`` full weeks and return their forecasts alongside actuals."""
    weekly = save_table(
        star.totals(
            star.dated_sales(), [*_CATEGORY_CHANNEL_KEYS, "week_start"], [SALES_UNITS]
        )
    )
    forecasts = forecast_units(weekly, last_full_weeks(star.days, horizon))
    return join_null_safe(
        forecasts, weekly, [*_CATEGORY_CHANNEL_KEYS, "week_start"], "left"
    ).select(
        *_CATEGORY_CHANNEL_KEYS,
        "week_start",
        coalesce("sales_units", lit(0)).alias("actual_units"),
        "naive_units",
        "forecast_units"
    )


def forecast_future_weeks(star: Star, horizon: int = 13) -> DataFrame:
    """Forecast the ``horizon`` weeks after the last complete week as of the latest sale."""
    weekly = save_table(
        star.totals(
            star.dated_sales(),
            [*_CATEGORY_CHANNEL_KEYS, "week_start"],
            [SALES_UNITS, LAST_SALE],
        )
    )
    origin = weekly.agg(week_start(date_add(F.max("last_sale"), 1))).first()[0]
    forecast_weeks = (
        [origin + timedelta(weeks=step) for step in range(horizon)] if origin else []
    )
    return forecast_units(weekly.drop("last_sale"), forecast_weeks).drop("naive_units")


def weekly_units_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a 13-week forecast of units per category and channel on the latest weeks."""
    return backtest(Star.from_folder(spark, data_dir))


def weekly_units_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next 13 weeks of units per category and channel from the full history."""
    return forecast_future_weeks(Star.from_folder(spark, data_dir))
