"""Validate sketch-based estimates and samples against exact results."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from dataclasses import replace
from functools import partial

import pytest

from tests.builders import make_star, make_sale
from tests.compare import assert_same_rows, collect_rows, run_sql
from tillbook import analysis
from tillbook.analysis.estimates import (
    estimate_distinct_products,
    estimate_amount_quantiles,
    find_frequent_products,
)
from tillbook.analysis.sampling import stratified_sample

IGNORED_SALES = [make_sale(day=None), make_sale(amount=None, product=None)]


def is_near(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def assert_quantiles_within_tolerance(row, amounts):
    assert (row.sale_rows, row.min_amount, row.max_amount) == (
        len(amounts),
        amounts[0],
        amounts[-1],
    )
    for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
        min_rank = bisect_left(amounts, estimate) + 1
        max_rank = bisect_right(amounts, estimate)
        tolerance = 0.005 * len(amounts) + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= quantile * len(amounts) <= max_rank + tolerance
        )


@pytest.mark.usefixtures("no_broadcast")
def test_estimates_are_within_tolerance_on_edge_cases(spark, awkward_dir):
    weeks = run_sql(
        awkward_dir,
        """SELECT division, channel, year, week, count(*), count(DISTINCT productid),
                  list_unique(flatten(list(list(productid)) OVER (PARTITION BY division, channel, year ORDER BY week)))
           FROM dated_facts WHERE productid IS NOT NULL GROUP BY division, channel, year, week""",
    )
    estimates = {
        row[:5]: row[5:]
        for row in collect_rows(analysis.approx_active_products(spark, awkward_dir))
    }
    assert len(estimates) == len(weeks)
    assert all(all(map(is_near, estimates[row[:5]], row[5:])) for row in weeks)

    series = run_sql(
        awkward_dir,
        """SELECT division, gender, category, channel, year, list(amount::DOUBLE ORDER BY amount)
           FROM dated_facts WHERE amount > 0 GROUP BY ALL""",
    )
    quantiles = {
        row[:5]: row
        for row in analysis.approx_amount_quantiles(spark, awkward_dir).collect()
    }
    assert len(quantiles) == len(series)
    for *key, amounts in series:
        assert_quantiles_within_tolerance(quantiles[tuple(key)], amounts)

    counts = run_sql(
        awkward_dir,
        """SELECT channel, year, productid, sum(count(*)) OVER (PARTITION BY channel, year), count(*)
           FROM dated_facts WHERE productid IS NOT NULL GROUP BY channel, year, productid""",
    )
    reported = set(collect_rows(analysis.approx_best_sellers(spark, awkward_dir)))
    required, allowed = (
        {row for row in counts if row[4] >= share * row[3]} for share in (0.005, 0.004)
    )
    assert required <= reported <= allowed


def test_estimates_distinct_products_beyond_sketch_capacity(spark):
    sales = [make_sale(product=str(n)) for n in range(40_000)] + IGNORED_SALES
    sales += [make_sale(day="8", product=str(n)) for n in range(38_000, 43_000)]

    def collect_estimates(rows):
        return collect_rows(
            estimate_distinct_products(make_star(spark, rows))
            .orderBy("week")
            .select("products", "products_ytd")
        )

    week1, week2 = collect_estimates(sales)
    assert all(map(is_near, (*week1, *week2), (40_000, 40_000, 5_000, 43_000)))
    assert collect_estimates(sales[::-7] + sales) == [week1, week2]


def test_estimates_quantiles_beyond_sketch_capacity(spark):
    rng = random.Random(2)
    amounts = [round(rng.lognormvariate(4, 1), 2) for _ in range(50_000)]
    star = make_star(
        spark,
        [make_sale(amount=str(amount)) for amount in [*amounts, 0, -5]] + IGNORED_SALES,
    )
    assert_quantiles_within_tolerance(
        estimate_amount_quantiles(star).first(), sorted(amounts)
    )


def test_finds_frequent_products_beyond_sketch_capacity(spark):
    counts = {"third": 33_000, "on the line": 500, "": 700, "below": 399}
    products = [
        *Counter(counts).elements(),
        *map(str, range(100_000 - sum(counts.values()))),
    ]
    random.Random(3).shuffle(products)
    actual = find_frequent_products(
        make_star(
            spark, [make_sale(product=product) for product in products] + IGNORED_SALES
        )
    ).collect()
    assert {row.productid for row in actual} == {"third", "on the line", ""}
    assert all(
        row.total_rows == 100_000
        and abs(row.estimated_rows - counts[row.productid]) <= 100
        for row in actual
    )


def test_audit_sample_draws_rows_from_each_stratum(spark, awkward_dir):
    population = Counter(
        run_sql(
            awkward_dir,
            "SELECT channel, year, week, saleid, storeid, amount::DOUBLE FROM dated_facts",
        )
    )
    sizes = Counter(row[:3] for row in population.elements())
    sample = collect_rows(analysis.audit_sample(spark, awkward_dir))
    assert Counter(row[:3] + row[6:] for row in sample) <= population
    assert_same_rows(
        [row[:6] for row in sample],
        [
            (*key, draw + 1, size, size / min(size, 20))
            for key, size in sizes.items()
            for draw in range(min(size, 20))
        ],
    )


@pytest.mark.parametrize("buckets", [3, 512])
def test_sampling_is_unbiased_for_duplicates_and_order_independent(spark, buckets):
    def make_weekly_sales(day):
        return (
            [make_sale("copy", day=day)] * 100
            + [make_sale("pair", day=day)] * 2
            + [make_sale(str(n), day=day) for n in range(198)]
        )

    star = make_star(
        spark,
        [row for week in range(52) for row in make_weekly_sales(str(week * 7 + 1))],
    )
    draw_sample = partial(stratified_sample, buckets=buckets)
    sample = collect_rows(draw_sample(star))
    duplicates_per_week = Counter(row[2] for row in sample if row[6] == "copy")
    expected = 52 * 20 / 3
    assert abs(duplicates_per_week.total() - expected) < 3 * math.sqrt(expected)
    assert len(duplicates_per_week) > 48 and max(duplicates_per_week.values()) < 15
    assert_same_rows(
        collect_rows(draw_sample(replace(star, sales=star.sales.repartition(5)))),
        sample,
    )
    assert set(collect_rows(draw_sample(star, seed=1))) != set(sample)
