"""Tests for demand models against brute-force references, synthetic patterns and holdout weeks."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from tests.builders import calendar_rows, make_star, make_sale
from tests.compare import assert_same_rows, collect_rows, run_sql
from tillbook import Star, demand
from tillbook.demand.forecast import backtest, forecast_future_weeks
from tillbook.demand.imputation import predict_divisions
from tillbook.demand.launches import forecast_launches
from tillbook.demand.segments import segment_stores
from tillbook.demand.shifts import find_shifts, detect_level_shifts
from tillbook.demand.smoothing import remove_peaks

FIRST_MONDAY = date(2018, 1, 1)


def weekly_sales(weekly_units, **fields):
    """Build sales rows from 2018 on, splitting each week's units between Monday and Sunday and skipping zeros."""
    daily_units = (
        (7 * week + day, (count + day // 6) // 2)
        for week, count in enumerate(weekly_units)
        for day in (0, 6)
    )
    return [
        make_sale(units=str(int(count)), day=str(offset + 1), **fields)
        for offset, count in daily_units
        if count
    ]


def test_seasonal_indices_match_brute_force(spark, awkward_dir):
    calendar = run_sql(awkward_dir, "SELECT DISTINCT sale_date, week FROM days")
    categories = run_sql(
        awkward_dir,
        """SELECT category, list(productid), list(sale_date), list(week), list(units)
           FROM sales JOIN products USING (productid) WHERE units > 0 AND year IS NOT NULL GROUP BY category""",
    )
    expected = []
    for category, *columns in categories:
        sale_dates, product_units, week_units = defaultdict(list), Counter(), Counter()
        for product, day, week, units in zip(*columns):
            sale_dates[product].append(day)
            product_units[product] += units
            week_units[week] += units
        active_ranges = {p: (min(dates), max(dates)) for p, dates in sale_dates.items()}
        active_days = {
            p: Counter(w for day, w in calendar if first <= day <= last)
            for p, (first, last) in active_ranges.items()
        }
        index = dict.fromkeys(set().union(*active_days.values()), 1.0)
        for _ in range(10):
            rate = {
                p: product_units[p]
                / sum(n * index[w] for w, n in active_days[p].items())
                for p in active_days
            }
            index = {
                w: week_units[w] / sum(active_days[p][w] * rate[p] for p in active_days)
                for w in index
            }
        expected += [
            (category, w, week_units[w], index[w] * len(index) / sum(index.values()))
            for w in index
        ]
    assert_same_rows(
        collect_rows(demand.seasonal_indices(spark, awkward_dir)), expected
    )


def test_remove_peaks_keeps_weeks_exactly_at_threshold(spark):
    # With 25 weeks of 2 units, four weeks of 9 units are exactly 2.5 standard deviations above the mean.
    products = {
        "limit": [9] * 4 + [2] * 25,
        "over": [9] * 4 + [2] * 26,
        "nested": [5000, 90] + [2] * 20,
        "one": [4],
    }
    rows = [
        (name, units)
        for name, weekly_units in products.items()
        for units in weekly_units
    ]
    assert_same_rows(
        collect_rows(
            remove_peaks(
                spark.createDataFrame(rows, "productid string, sales_units bigint")
            )
        ),
        [
            ("limit", 29, 0, 0, 86 / 29, 0.0),
            ("over", 30, 4, 1, 2.0, 28.0),
            ("nested", 22, 2, 2, 2.0, 5086.0),
            ("one", 1, 0, 0, 4.0, 0.0),
        ],
    )


@pytest.mark.parametrize(
    ("folder", "allowed"), [("small_dir", 1.2), ("large_dir", 0.7)]
)
def test_forecast_error_is_bounded_relative_to_yearly_mean_baseline(
    spark, request, folder, allowed
):
    rows = demand.weekly_units_forecast(
        spark, request.getfixturevalue(folder)
    ).collect()
    error = sum(abs(row.forecast_units - row.actual_units) for row in rows)
    naive_error = sum(abs(row.naive_units - row.actual_units) for row in rows)
    assert error < allowed * naive_error


def test_forecast_covers_every_series_with_history_on_edge_case_data(
    spark, awkward_dir
):
    expected = run_sql(
        awkward_dir,
        """WITH held AS (SELECT week_start AS monday FROM days GROUP BY ALL
                         HAVING count(DISTINCT sale_date) = 7 ORDER BY monday DESC LIMIT 13)
           SELECT category, channel, monday, coalesce(sum(units) FILTER (week_start = monday), 0),
                  coalesce(sum(units) FILTER (week_start BETWEEN origin - 364 AND origin - 1), 0) / 52
           FROM dated_facts, held, (SELECT min(monday) AS origin FROM held)
           GROUP BY category, channel, monday HAVING bool_or(week_start < origin)""",
    )
    rows = collect_rows(demand.weekly_units_forecast(spark, awkward_dir))
    assert_same_rows([row[:5] for row in rows], expected)
    assert all(math.isfinite(row[5]) and row[5] >= 0 for row in rows)


def test_backtest_predicts_yearly_peak_without_holdout_leakage(spark):
    history = [300 if week % 52 == 48 else 100 for week in range(143)]

    def run_backtest(holdout_units):
        star = make_star(
            spark, weekly_sales(history + holdout_units), calendar_rows(2018, 2020)
        )
        return [
            row.forecast_units for row in backtest(star).orderBy("week_start").collect()
        ]

    forecasts = run_backtest([])
    assert forecasts == run_backtest([9999] * 13)
    assert forecasts == pytest.approx(
        [300 if week % 52 == 48 else 100 for week in range(143, 156)], rel=0.15
    )


@pytest.mark.parametrize("other_units", [0, 5000])
def test_backtest_predicts_recurring_30x_peak_with_or_without_another_flat_series(
    spark, other_units
):
    iso_weeks = (
        (FIRST_MONDAY + timedelta(weeks=week)).isocalendar().week for week in range(208)
    )
    pattern = [3000 if 47 <= iso_week <= 50 else 100 for iso_week in iso_weeks]
    sales = weekly_sales(pattern) + weekly_sales([other_units] * 208, product="003")
    rows = (
        backtest(make_star(spark, sales, calendar_rows(2018, 2021)))
        .where("category = 'RUN'")
        .collect()
    )
    assert [row.forecast_units for row in rows] == pytest.approx(
        [row.actual_units for row in rows], rel=0.25
    )
    assert max(row.actual_units for row in rows) == 3000


def test_forecast_is_robust_to_quantity_outliers(spark):
    outliers = [
        make_sale(units="2147483647", day="150"),
        make_sale(units="2147483647", day="700"),
    ]
    star = make_star(
        spark, weekly_sales([100] * 156) + outliers, calendar_rows(2018, 2020)
    )
    forecasts = [row.forecast_units for row in backtest(star).collect()]
    assert np.median(forecasts) == pytest.approx(100, rel=0.2) and max(forecasts) < 1000


def test_future_forecast_starts_at_incomplete_week_and_repeats_yearly_peak(spark):
    pattern = [300 if week % 52 == 48 else 100 for week in range(156)]
    edge_case_rows = [
        make_sale(day=str(143 * 7 + 1)),
        make_sale(day=None, units="9999"),
        make_sale(units="x"),
    ]
    star = make_star(
        spark, weekly_sales(pattern[:143]) + edge_case_rows, calendar_rows(2018, 2020)
    )
    rows = forecast_future_weeks(star).orderBy("week_start").collect()
    assert rows[0].week_start == FIRST_MONDAY + timedelta(weeks=143)
    assert [row.forecast_units for row in rows] == pytest.approx(
        pattern[143:], rel=0.15
    )


def test_launch_forecast_outperforms_product_mean_baseline(spark, large_dir):
    as_of = date(2021, 6, 27)
    holdout_rows = run_sql(
        large_dir,
        f"""SELECT productid, coalesce(sum(units) FILTER (sale_date <= DATE '{as_of}' + 26 * 7), 0),
                   (max(sale_date) - DATE '{as_of}') / 7
            FROM sales WHERE units > 0 AND sale_date > DATE '{as_of}' GROUP BY productid""",
    )
    actuals = defaultdict(
        lambda: (0, 0), {product: rest for product, *rest in holdout_rows}
    )
    forecast = forecast_launches(Star.from_folder(spark, large_dir), as_of).toPandas()
    by_product = forecast.groupby("productid")
    actual_units, actual_remaining_weeks = np.array(
        [actuals[product] for product in by_product.groups], dtype=float
    ).T
    baseline_units = (
        26 * by_product.units_so_far.max() / by_product.weeks_observed.max()
    )

    assert set(by_product.size()) == {
        26
    } and forecast.week_start.min() == as_of + timedelta(days=1)
    assert (
        abs(by_product.forecast_units.sum() - actual_units).mean()
        < 0.6 * abs(baseline_units - actual_units).mean()
    )
    assert by_product.forecast_units.sum().mean() == pytest.approx(
        actual_units.mean(), rel=0.15
    )
    assert by_product.remaining_weeks.max().mean() == pytest.approx(
        actual_remaining_weeks.mean(), rel=0.25
    )


def test_launch_and_shift_models_return_finite_values_on_edge_case_data(
    spark, awkward_dir
):
    launches = forecast_launches(
        Star.from_folder(spark, awkward_dir), date(2019, 8, 4)
    ).toPandas()
    values = launches[
        ["remaining_weeks", "on_sale_chance", "forecast_units"]
    ].to_numpy()
    assert len(values) and np.isfinite(values).all() and (values >= 0).all()
    shifts_df = demand.demand_shift_points(spark, awkward_dir).select(
        "level_before", "level_after", "score"
    )
    assert np.isfinite(shifts_df.toPandas().to_numpy()).all()


def make_noisy_demand(rng, shift_week=0, shift_factor=1.0):
    """Simulate four years of about 100 units a week with seasonality, trend and promotions in about 5% of weeks."""
    week = np.arange(208)
    baseline = 100 * np.exp(
        0.5 * np.sin(2 * np.pi * week / 52.18 + rng.uniform(0, 6)) + 0.15 * week / 52
    )
    return rng.poisson(
        baseline
        * np.where(rng.random(208) < 0.05, 2.5, 1)
        * np.where(week >= shift_week, shift_factor, 1)
    )


def test_shift_detection_ignores_seasonality_trend_and_promotions():
    rng = np.random.default_rng(1)
    assert not any(
        detect_level_shifts(make_noisy_demand(rng).astype(float), np.ones(208))
        for _ in range(100)
    )


def test_shift_detection_distinguishes_start_and_stop_from_level_change():
    units = (
        np.random.default_rng(3)
        .poisson(np.repeat([0, 100, 200, 0], [40, 60, 60, 48]))
        .astype(float)
    )
    shifts = detect_level_shifts(units, np.ones(208))
    assert [(week, kind) for week, *_, kind in shifts] == [
        (40, "start"),
        (100, "level change"),
        (160, "stop"),
    ]


def test_shift_detection_uses_score_for_sparse_series():
    [(week, *_, kind)] = detect_level_shifts(
        np.repeat([0.0, 80, 0, 80], [195, 6, 1, 6]), np.ones(208)
    )
    assert (week, kind) == (195, "start")
    assert not any(
        detect_level_shifts(np.eye(n_weeks)[n_weeks // 2], np.ones(n_weeks))
        for n_weeks in (1, 5, 208)
    )


def test_off_season_at_series_boundary_is_not_a_start_or_stop():
    units = np.tile(np.repeat([0.0, 50, 0], [16, 20, 16]), 4)
    assert not {16, 192} & {
        week for week, *_ in detect_level_shifts(units, np.ones(208))
    }


def test_detects_injected_level_shifts(spark):
    rng = np.random.default_rng(2)
    injected_shifts = {
        "UP": (80, 1.6),
        None: (130, 0.5),
        **{f"STEADY {n}": (0, 1.0) for n in range(6)},
    }
    products = [
        (str(n), "D", "G", category) for n, category in enumerate(injected_shifts)
    ]
    demand_series = [
        make_noisy_demand(rng, *shift) for shift in injected_shifts.values()
    ]
    sales = [
        row
        for n, units in enumerate(demand_series)
        for row in weekly_sales(units, product=str(n))
    ]
    detected_shifts = find_shifts(
        make_star(
            spark, sales + [make_sale(units="x")], calendar_rows(2018, 2021), products
        )
    ).collect()
    assert Counter(row.category for row in detected_shifts) == {"UP": 1, None: 1}
    for row in detected_shifts:
        shift_week, shift_factor = injected_shifts[row.category]
        assert abs((row.week_start - FIRST_MONDAY).days / 7 - shift_week) <= 2
        assert row.kind == "level change"
        assert row.level_after / row.level_before == pytest.approx(
            shift_factor, rel=0.12
        )


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_stores_are_assigned_to_nearest_segment_centroid(
    spark, request, tmp_path, folder
):
    data_dir = request.getfixturevalue(folder)
    category_sales = run_sql(
        data_dir,
        """SELECT storeid, category, sum(units) FROM facts SEMI JOIN stores USING (storeid)
           WHERE units > 0 AND category IS NOT NULL GROUP BY ALL""",
    )
    stores, categories = (
        sorted({row[column] for row in category_sales}) for column in (0, 1)
    )
    units = np.zeros((len(stores), len(categories)))
    for store, category, count in category_sales:
        units[stores.index(store), categories.index(category)] = count
    profiles = units / units.sum(axis=1, keepdims=True)

    rows = sorted(collect_rows(demand.store_segments(spark, data_dir, str(tmp_path))))
    ids, totals, segments, distances = map(np.array, zip(*rows))
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(5)]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert (
        list(ids) == stores
        and (totals == units.sum(axis=1)).all()
        and set(segments) == set(range(5))
    )
    assert distances == pytest.approx(
        centroid_distances[range(len(stores)), segments], abs=1e-9
    )
    assert distances == pytest.approx(centroid_distances.min(axis=1), abs=1e-9)
    for row in spark.read.parquet(str(tmp_path / "profiles")).collect():
        assert row.mean_share == pytest.approx(
            centroids[row.segment, categories.index(row.category)]
        )
    assert sorted(collect_rows(demand.store_segments(spark, data_dir))) == rows


def test_segment_count_does_not_exceed_distinct_profile_count(spark):
    sales = [
        make_sale(store="10"),
        make_sale(store="11", units="7"),
        make_sale(store="20", product="003"),
        make_sale(store="99"),
    ]
    rows = sorted(collect_rows(segment_stores(make_star(spark, sales))))
    assert rows == [("10", 1, 1, 0.0), ("11", 7, 1, 0.0), ("20", 1, 0, 0.0)]


def test_nearly_identical_profiles_produce_no_empty_segments(spark):
    stores = [(str(n), "Store", None) for n in range(6)]
    sales = [make_sale(store=str(n), units=str(10**n)) for n in range(6)]
    sales += [make_sale(store=str(n), product="003") for n in range(6)]
    assert {
        row.segment
        for row in segment_stores(make_star(spark, sales, stores=stores)).collect()
    } == set(range(5))


def test_division_imputation_outperforms_majority_class_baseline(spark, medium_dir):
    rows = demand.division_imputation(spark, medium_dir).collect()
    expected = run_sql(
        medium_dir,
        """SELECT productid, count(*), division FROM facts
           WHERE productid IS NOT NULL AND amount > 0 AND units > 0 GROUP BY ALL""",
    )
    assert_same_rows([row[:3] for row in rows], expected)
    label_counts = Counter(row.listed_division for row in rows if row.listed_division)
    n_correct = sum(row.listed_division == row.predicted_division for row in rows)
    assert {row.predicted_division for row in rows} <= set(label_counts)
    assert n_correct > max(label_counts.values()) + 0.35 * label_counts.total()


def test_division_prediction_has_no_label_leakage(spark):
    rng = random.Random(4)
    products = [(str(n), ["CHEAP", "DEAR"][n % 2], None, None) for n in range(40)]
    sales = [
        make_sale(amount=f"{rng.uniform(8, 12) * 10 ** (n % 2):.2f}", product=str(n))
        for n in range(40)
    ]
    sales += [
        make_sale(amount="9000.00", product="odd one"),
        make_sale(amount="x", product="unpriced"),
        make_sale(product="unlisted"),
    ]
    for listed_division in ("CHEAP", "ITS OWN", None):
        star = make_star(
            spark, sales, products=[*products, ("odd one", listed_division, None, None)]
        )
        predicted = {
            row.productid: row.predicted_division
            for row in predict_divisions(star).collect()
        }
        assert (predicted["odd one"], predicted["unlisted"], len(predicted)) == (
            "DEAR",
            "CHEAP",
            42,
        )
