"""Test calendar date reconstruction and operators with a separate code path for large or skewed data."""

import random
import statistics
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id, when

from tests.builders import calendar_rows, date_id, make_df
from tests.compare import assert_same_rows, collect_rows
from tillbook.operators import ranking
from tillbook.operators.calendar import season_days, with_dates
from tillbook.operators.joins import (
    join_as_of,
    fits_broadcast,
    lookup,
    filter_duplicate_keys,
)
from tillbook.sources.scratch import clone_session
from tillbook.sources.tables import CALENDAR


def collect_rebuilt_calendar(spark, rows, strict=False):
    calendar_df = with_dates(make_df(spark, CALENDAR, rows), strict)
    return {
        row.datekey: (row.calendar_date, row.year, row.week)
        for row in calendar_df.collect()
    }


def test_rebuilds_dates_from_unordered_multi_year_calendar(spark):
    rows = [
        (key, day.zfill(2), year, week)
        for key, day, year, week in calendar_rows(2018, 2021)
    ]
    random.Random(1).shuffle(rows)
    days = collect_rebuilt_calendar(spark, rows, strict=True)
    assert all(
        date_id(day) == key and week == day.isocalendar().week
        for key, (day, _, week) in days.items()
    )
    assert days[date_id(date(2019, 12, 31))][1:] == (2019, 1)
    assert days[date_id(date(2021, 1, 1))][1:] == (2021, 53)


def test_invalid_calendar_rows_are_kept_with_null_dates(spark):
    rows = [
        ("8", "31"),
        ("9", "1"),
        ("x", "1"),
        ("10", "1"),
        ("11", "30"),
        ("12", "?"),
        ("13", "1"),
    ]
    days = collect_rebuilt_calendar(
        spark, [(key, day, "2018", "1") for key, day in rows]
    )
    valid_dates = {
        key: values[0] for key, values in days.items() if values != (None, None, None)
    }
    assert len(days) == len(rows)
    assert valid_dates == {
        "9": date(2018, 1, 1),
        "10": date(2018, 2, 1),
        "13": date(2018, 3, 1),
    }


def test_strict_calendar_error_identifies_invalid_row(spark):
    with pytest.raises(Exception, match="impossible date in calendar row 2"):
        collect_rebuilt_calendar(
            spark, [("1", "1", "2018", "1"), ("2", "32", "2018", "1")], strict=True
        )


def test_new_season_starts_only_when_week_number_decreases(spark):
    week_numbers = ["12", "13", "1", "2", "?", "1", "3", "2"]
    rows = [
        (str(day), str(day), "2018", week) for day, week in enumerate(week_numbers, 1)
    ]
    seasons = season_days(make_df(spark, CALENDAR, rows)).orderBy("dateid").collect()
    assert [row.season_start.day for row in seasons] == [1, 1, 3, 3, 3, 3, 3, 8]


def test_finds_duplicate_keys_across_partitions_and_distributes_hot_key(spark):
    session = clone_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    key = when(col("id") % 3 == 0, -1).when(col("id") % 3 == 1, col("id") % 90_000)
    df = session.range(0, 120_000, numPartitions=8).withColumn("key", key)
    duplicates = collect_rows(
        filter_duplicate_keys(df, "key").select("id", "key", spark_partition_id())
    )
    expected = [
        n for n in range(120_000) if n % 3 == 0 or (n % 3 == 1 and n % 90_000 < 30_000)
    ]
    assert sorted(n for n, _, _ in duplicates) == expected
    assert (
        max(
            Counter(
                partition_id for _, key, partition_id in duplicates if key == -1
            ).values()
        )
        <= 20_000
    )


@pytest.mark.usefixtures("no_broadcast")
def test_lookup_distributes_hot_and_null_keys_and_matches_left_join(spark):
    key = (
        when(col("id") % 3 == 0, 7)
        .when(col("id") % 3 == 1, col("id") % 1000)
        .cast("string")
    )
    fact_df = spark.range(0, 120_000, numPartitions=8).withColumn("key", key)
    dimension_df = spark.range(900).select(
        col("id").cast("string").alias("key"), (col("id") * 2).alias("value")
    )
    assert not fits_broadcast(dimension_df)

    joined_df = lookup(fact_df, dimension_df, "key")
    assert Counter(collect_rows(joined_df)) == Counter(
        collect_rows(fact_df.join(dimension_df, "key", "left"))
    )
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rows_per_partition = Counter(
            collect_rows(joined_df.select(spark_partition_id()))
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert max(rows_per_partition.values()) < 120_000 / 3


def test_as_of_join_applies_version_from_effective_date_including_nulls(spark):
    versions = [
        ("a", None, "first"),
        ("a", date(2020, 1, 5), None),
        ("b", date(2020, 1, 5), "late"),
    ]
    rows = [(key, date(2020, 1, day)) for key in ("a", "b", None) for day in (4, 5)]
    joined_df = join_as_of(
        spark.createDataFrame(rows, "key string, day date"),
        spark.createDataFrame(versions, "key string, valid_from date, label string"),
        "key",
        "day",
    )
    labels = ["first", None, None, "late", None, None]
    assert_same_rows(
        collect_rows(joined_df), [(*row, label) for row, label in zip(rows, labels)]
    )


@pytest.fixture(params=["whole groups", "blocks"])
def either_ranking_path(request, spark, monkeypatch):
    if request.param == "blocks":
        monkeypatch.setattr(ranking, "MAX_GROUP_ROWS_PER_TASK", 5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.usefixtures("either_ranking_path")
def test_running_totals_and_medians_match_brute_force(spark):
    rng = random.Random(3)
    groups = {
        name: rng.sample(range(1000), size)
        for name, size in [("big", 400), (None, 50), ("one", 1), ("two", 2)]
    }
    rows = [
        (name, value, rng.randint(1, 3))
        for name, values in groups.items()
        for value in values
    ]
    counts_df = spark.createDataFrame(rows, "name string, value int, occurrences int")

    def expand_values(name):
        return [
            value for group, value, count in rows if group == name for _ in range(count)
        ]

    ranked_df = ranking.running_totals(
        counts_df, ["name"], [desc("value")], ["occurrences"]
    )
    assert_same_rows(
        collect_rows(
            ranked_df.select(
                "name", "value", "running_occurrences", "total_occurrences"
            )
        ),
        [
            (
                name,
                value,
                sum(v >= value for v in expand_values(name)),
                len(expand_values(name)),
            )
            for name, value, _ in rows
        ],
    )
    median_bounds_df = (
        ranking.middle_values(counts_df, ["name"], "value")
        .groupBy("name")
        .agg(F.min("value"), F.max("value"))
    )
    assert_same_rows(
        collect_rows(median_bounds_df),
        [
            (
                name,
                statistics.median_low(expand_values(name)),
                statistics.median_high(expand_values(name)),
            )
            for name in groups
        ],
    )
