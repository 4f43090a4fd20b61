"""Derive dates, weeks and seasons from a calendar that has only a key, a day of the month and a year.

The calendar has one row per day, so these DataFrames stay small regardless of sales volume.
"""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    format_string,
    lag,
    lit,
    raise_error,
    row_number,
    size,
    sort_array,
    try_make_timestamp_ntz,
    weekofyear,
    when,
    year,
)

from tillbook.functions.numbers import parse_integer
from tillbook.functions.weeks import week_start


def infer_month(calendar: DataFrame) -> DataFrame:
    """Add numeric ``position``, ``year`` and ``day`` columns and infer ``month`` from them.

    Keys increase with the date, so the month is the running count of first-of-month rows within the
    year. A row with a non-integer key gets no inferred month and is not counted. A calendar that
    does not start in January can supply a ``month`` column, whose numeric values take precedence.
    """
    parsed = calendar.withColumns(
        {
            "position": parse_integer(col("datekey"), "decimal(38,0)"),
            "year": parse_integer(col("datecalendaryear")),
            "day": parse_integer(col("datecalendarday")),
        }
    )
    has_position = col("position").isNotNull()
    year_to_date = Window.partitionBy("year").orderBy("position", "datekey")
    month_start_count = count_if(has_position & (col("day") == 1)).over(year_to_date)
    month = when(has_position, month_start_count.cast("int"))
    if "month" in calendar.columns:
        month = coalesce(parse_integer(col("month").cast("string")), month)
    return parsed.withColumn("month", month)


def with_dates(calendar: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``calendar_date`` and its ``year``, ``month`` and ISO ``week``, all null for an invalid date.

    The ISO week is paired with the calendar year so that weekly totals add up to the yearly total:
    31 December 2019 is in week 1 of 2019. With ``strict``, an invalid date fails the job.
    """
    midnight = [lit(0)] * 3
    timestamp = try_make_timestamp_ntz(col("year"), col("month"), col("day"), *midnight)
    date = when(col("year").between(1, 9999), timestamp.cast("date"))
    if strict:
        message = format_string("impossible date in calendar row %s", "datekey")
        date = coalesce(date, raise_error(message))
    date_parts = {
        "year": year("calendar_date"),
        "month": F.month("calendar_date"),
        "week": weekofyear("calendar_date"),
    }
    return (
        infer_month(calendar)
        .withColumn("calendar_date", date)
        .withColumns(date_parts)
        .drop("day")
    )


def sale_days(calendar: DataFrame, strict: bool = False) -> DataFrame:
    """Return the calendar rows with a valid date, with columns renamed for joining to sales on ``dateid``."""
    return (
        with_dates(calendar, strict)
        .filter(col("calendar_date").isNotNull())
        .select(
            col("datekey").alias("dateid"),
            col("calendar_date").alias("sale_date"),
            "year",
            "month",
            "week",
            week_start(col("calendar_date")).alias("week_start"),
        )
    )


def season_days(calendar: DataFrame) -> DataFrame:
    """Return ``season_start`` and ``season_week`` for each ``dateid`` with a valid date.

    A new season starts whenever the season week number decreases. Seasons cross year boundaries, so
    the window is unpartitioned.
    """
    date_window = Window.orderBy("calendar_date", "position", "datekey")
    season_week = parse_integer(col("weeknumberofseason"))
    is_season_start = (row_number().over(date_window) == 1) | (
        season_week < lag(season_week).over(date_window)
    )
    return (
        with_dates(calendar)
        .filter(col("calendar_date").isNotNull())
        .withColumn("start", when(is_season_start, col("calendar_date")))
        .select(
            col("datekey").alias("dateid"),
            F.max("start").over(date_window).alias("season_start"),
            season_week.alias("season_week"),
        )
    )


def periods_of_year(days: DataFrame, period_col: str) -> DataFrame:
    """Return one row per ``year`` with ``periods``, an ascending array of its weeks or months."""
    return days.groupBy("year").agg(
        sort_array(collect_set(period_col)).alias("periods")
    )


def calendar_years(days: DataFrame) -> list[int]:
    """Return the calendar's distinct years in ascending order."""
    return sorted(row.year for row in days.select("year").distinct().collect())


def first_and_last_week(days: DataFrame) -> tuple[Column, Column]:
    """Return the calendar's first and last ``week_start`` as literals, null if it has no dates."""
    first, last = days.agg(F.min("week_start"), F.max("week_start")).first()
    return lit(first).cast("date"), lit(last).cast("date")


def last_full_weeks(days: DataFrame, num_weeks: int) -> list[datetime.date]:
    """Return the Mondays of the latest ``num_weeks`` weeks that have all seven dates, in ascending order."""
    weeks = days.groupBy("week_start").agg(
        size(collect_set("sale_date")).alias("dates")
    )
    latest_weeks = (
        weeks.filter(col("dates") == 7).orderBy(desc("week_start")).take(num_weeks)
    )
    return sorted(week.week_start for week in latest_weeks)
