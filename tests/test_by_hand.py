"""Tests for jobs against hand-computed results, mainly for boundary conditions. All rows are synthetic.

Day 1 is Monday 1 January 2018. Stores 10 and 11 are digital and store 20 is physical; 10 and 20 are
in the north. Products 001 and 002 are in the category RUN, 003 is in TRAIL.
"""

from datetime import date, datetime, timedelta

import pytest

from tests.builders import (
    BASE_TIMESTAMP,
    PRODUCT_ROWS,
    STORE_ROWS,
    calendar_rows,
    date_id,
    make_sale,
    write_tables,
)
from tests.compare import assert_same_rows, collect_rows
from tillbook import analysis, demand, plans, quality, upkeep

TWO_YEAR_CALENDAR = calendar_rows(2018, 2019)
NEXT_DAY_TIMESTAMP = BASE_TIMESTAMP + timedelta(days=1)


def monday_of_week(week: int) -> date:
    return date(2018, 1, 1) + timedelta(weeks=week - 1)


def make_sale_in_week(week: int, amount="10.00", units="1", **fields) -> tuple:
    return make_sale(
        amount=amount, units=units, day=date_id(monday_of_week(week)), **fields
    )


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_job(job, sales, **tables):
        return job(
            spark,
            write_tables(tmp_path_factory.mktemp("tables"), pos_sales=sales, **tables),
        )

    return run_job


def assert_selected_rows(df, columns: str, *expected_rows: tuple) -> None:
    assert_same_rows(collect_rows(df.select(*columns.split())), list(expected_rows))


def test_abc_class_changes_after_exactly_80_and_95_percent(run):
    amounts = {
        "a": "60",
        "b": "20",
        "c": "15",
        "d": "2.5",
        "e": "2.5",
        "refunded": "-7",
        "zero": "0",
        None: "9",
    }
    classes_df = run(
        analysis.product_abc_classes,
        [
            make_sale(amount=amount, product=product_id)
            for product_id, amount in amounts.items()
        ],
    )
    assert_selected_rows(
        classes_df,
        "productid place cumulative_share abc_class",
        *[
            ("a", 1, 0.6, "A"),
            ("b", 2, 0.8, "A"),
            ("c", 3, 0.95, "B"),
            ("d", 4, 0.975, "C"),
            ("e", 5, 1.0, "C"),
        ],
    )


def test_volume_effect_rounds_half_cents_away_from_zero(run):
    sales = [
        make_sale_in_week(2, "10.01", "2"),
        make_sale_in_week(54, "18", "3"),
        make_sale_in_week(54, "7", product="002"),
    ]
    sales += [
        make_sale_in_week(2, "10.01", "2", product="003"),
        make_sale_in_week(54, "5", product="003"),
        make_sale_in_week(2, "4", product="004"),
    ]
    assert_selected_rows(
        run(analysis.price_volume_bridge, sales, calendar_days=TWO_YEAR_CALENDAR),
        "category year prior_sales current_sales volume_effect price_effect new_effect dropped_effect",
        ("RUN", 2019, 10.01, 25.0, 5.01, 2.98, 7.0, 0.0),
        ("TRAIL", 2019, 10.01, 5.0, -5.01, 0.0, 0.0, 0.0),
        ("COURT", 2019, 4.0, 0.0, 0.0, 0.0, 0.0, -4.0),
    )


def test_year_over_year_compares_week_53_only_if_present_in_both_years(run):
    amounts = {date(2020, 12, 30): "10", date(2021, 1, 2): "15", date(2019, 3, 6): "-4"}
    sales = [
        make_sale(amount=amount, day=date_id(day)) for day, amount in amounts.items()
    ]
    assert_selected_rows(
        run(
            analysis.weekly_year_over_year,
            sales,
            calendar_days=calendar_rows(2019, 2021),
        ),
        "year week net_sales prior_sales growth",
        *[(2021, 53, 15.0, 10.0, 0.5), (2020, 10, 0.0, -4.0, None)],
    )


def test_tied_stores_have_same_rank(run):
    stores = [
        ("a", "Shop", None),
        ("b", " shop", None),
        ("c", "SHOP", ""),
        ("alone", None, None),
    ]
    sales = [
        make_sale_in_week(2, store="a"),
        make_sale_in_week(2, store="b"),
        make_sale_in_week(60, store="c"),
        make_sale_in_week(60, "-1", store="a"),
    ]
    assert_selected_rows(
        run(
            analysis.store_ranking,
            sales,
            calendar_days=TWO_YEAR_CALENDAR,
            store_master=stores,
        ),
        "storeid year peers place prior_place",
        *[
            ("a", 2018, 3, 1, None),
            ("b", 2018, 3, 1, None),
            ("c", 2018, 3, 3, None),
            ("alone", 2018, 1, 1, None),
        ],
        *[
            ("a", 2019, 3, 3, 1),
            ("b", 2019, 3, 2, 1),
            ("c", 2019, 3, 1, 3),
            ("alone", 2019, 1, 1, 1),
        ],
    )


def test_top_products_breaks_ties_lexicographically_and_limits_to_ten(run):
    sales = [
        *(make_sale(product=str(n)) for n in range(1, 12)),
        make_sale(amount="0.01", product="9"),
        make_sale(product=None),
    ]
    assert_selected_rows(
        run(analysis.top_products, sales),
        "place productid",
        *enumerate("9 1 10 11 2 3 4 5 6 7".split(), 1),
    )


def test_monthly_totals_split_weeks_at_month_boundary(run):
    monthly_df = run(
        analysis.monthly_totals,
        [
            make_sale(day="30"),
            make_sale(day="30"),
            make_sale(amount="x", day="31"),
            make_sale(day="32"),
        ],
    )
    empty_months = [(month, 0.0, 0, 0) for month in range(3, 13)]
    assert_selected_rows(
        monthly_df,
        "month net_sales sales_units selling_days",
        (1, 20.0, 3, 2),
        (2, 10.0, 1, 1),
        *empty_months,
    )


def test_new_season_starts_when_week_number_decreases(run):
    calendar = [
        (str(day), str(day), "2018", week)
        for day, week in enumerate(["13", "13", "1", "13"], 1)
    ]
    assert_selected_rows(
        run(
            analysis.season_week_totals,
            [make_sale(day=day) for day in "1234"],
            calendar_days=calendar,
        ),
        "season_start season_week net_sales",
        *[
            (date(2018, 1, 1), 13, 20.0),
            (date(2018, 1, 3), 1, 10.0),
            (date(2018, 1, 3), 13, 10.0),
        ],
    )


def test_rollup_counts_distinct_products_across_channels(run):
    sales = [
        make_sale(),
        make_sale(store="20"),
        make_sale(store=None),
        make_sale(product="003"),
        make_sale(product=None),
    ]
    assert_selected_rows(
        run(analysis.hierarchy_rollup, sales).filter(
            "depth = 0 OR depth = 1 AND all_channels"
        ),
        "depth all_channels division channel net_sales products",
        *[
            (0, False, None, "DIGITAL", 30.0, 2),
            (0, False, None, "STORE", 10.0, 1),
            (0, False, None, None, 10.0, 1),
        ],
        *[
            (1, True, "TOPS", None, 30.0, 1),
            (1, True, "SHOES", None, 10.0, 1),
            (1, True, None, None, 10.0, 0),
        ],
        (0, True, None, None, 50.0, 2),
    )


def test_latest_revision_per_day_is_effective_from_that_day(run):
    revisions = [
        (1, "001", "TOPS", "KIDS", "OVERRULED", date(2018, 1, 3)),
        (2, "001", "TOPS", "KIDS", "walk", date(2018, 1, 3)),
        (3, "001", "tops", "KIDS", "WALK ", date(2018, 1, 5)),
        (4, "new", "BAGS", None, "GYM", date(2018, 1, 3)),
    ]
    sales = [
        make_sale(day=day, product=product)
        for day in "236"
        for product in ("001", "new")
    ]
    as_sold_df = run(analysis.weekly_totals_as_sold, sales, product_revisions=revisions)
    assert_selected_rows(
        as_sold_df,
        "category sales_units",
        ("RUN", 1),
        ("WALK", 2),
        (None, 1),
        ("GYM", 2),
    )
    assert_selected_rows(
        run(
            upkeep.product_hierarchy_history,
            [],
            product_master=PRODUCT_ROWS[:1],
            product_revisions=revisions,
        ),
        "productid version category valid_from valid_to",
        ("001", 1, "RUN", None, date(2018, 1, 3)),
        ("001", 2, "WALK", date(2018, 1, 3), None),
        ("new", 1, "GYM", date(2018, 1, 3), None),
    )


def test_channel_share_can_exceed_one_with_returns(run):
    sales = [
        make_sale_in_week(1, "30"),
        make_sale_in_week(1, "-10", store="20"),
        make_sale_in_week(1, "0", store="11"),
    ]
    assert_selected_rows(
        run(analysis.channel_mix, sales),
        "country channel country_sales sales_share",
        *[
            ("NORTH", "DIGITAL", 20.0, 1.5),
            ("NORTH", "STORE", 20.0, -0.5),
            ("SOUTH", "DIGITAL", 0.0, None),
        ],
    )


def test_returns_are_identified_by_negative_units(run):
    sales = [
        make_sale_in_week(1, "50", "3"),
        make_sale_in_week(1, "-2", "1"),
        make_sale_in_week(1, "-9", "-1"),
        make_sale_in_week(2, "5", "-2"),
    ]
    assert_selected_rows(
        run(
            analysis.weekly_returns_and_prices,
            [*sales, make_sale_in_week(3, "5", "0"), make_sale_in_week(4, "x", "2")],
        ),
        "week sold_units gross_sales returned_units refunds return_rate average_price",
        *[(1, 4, 48.0, 1, 9.0, 0.25, 12.0), (2, 0, 0.0, 2, -5.0, None, None)],
    )


def test_january_1_in_week_53_sorts_last_in_its_year(run):
    sales = [
        make_sale(amount="5", units="2", day=date_id(date(2021, 1, 1))),
        make_sale(day=date_id(date(2021, 1, 11))),
    ]
    jobs = (
        analysis.weekly_year_to_date,
        plans.fill_missing_weeks,
        plans.pivot_net_sales,
        plans.pivot_sales_units,
    )
    ytd_df, filled_df, sales_pivot_df, units_pivot_df = (
        run(job, sales, calendar_days=calendar_rows(2021, 2021)) for job in jobs
    )
    assert_selected_rows(
        ytd_df,
        "week ytd_sales ytd_units",
        (1, 0.0, 0),
        *((n, 10.0, 1) for n in range(2, 53)),
        (53, 15.0, 3),
    )
    assert_selected_rows(
        filled_df,
        "week weekly_sales",
        (1, 0.0),
        (2, 10.0),
        *((n, 0.0) for n in range(3, 53)),
        (53, 5.0),
    )
    assert_selected_rows(
        sales_pivot_df,
        "key W1 W2 W52 W53",
        ("TOPS_KIDS_RUN_Digital_2021", 0.0, 10.0, 0.0, 5.0),
    )
    assert_selected_rows(units_pivot_df, "W1 W2 W52 W53", (0, 1, 0, 2))


def test_moving_average_requires_full_window_and_includes_empty_weeks(run):
    averages_df = run(
        analysis.weekly_moving_averages,
        [make_sale_in_week(1, "20"), make_sale_in_week(3, "6")],
    )
    assert_selected_rows(
        averages_df.filter(
            averages_df.week_start.isin(
                [monday_of_week(week) for week in (1, 3, 4, 5, 13)]
            )
        ),
        "weekly_change average_4 average_13",
        *[
            (None, None, None),
            (6.0, None, None),
            (-6.0, 6.5, None),
            (0.0, 1.5, None),
            (0.0, 0.0, 2.0),
        ],
    )


def test_like_for_like_includes_only_stores_also_active_52_weeks_earlier(run):
    stores = [
        (name, "Shop", "North") for name in ("old", "unreadable", "opened", "closed")
    ]
    sales = [
        make_sale_in_week(2, store="old"),
        make_sale_in_week(2, "x", store="unreadable"),
        make_sale_in_week(2, store="closed"),
    ]
    sales += [
        make_sale_in_week(54, "6", store=name)
        for name in ("old", "unreadable", "opened")
    ]
    growth_df = run(
        analysis.like_for_like_growth,
        sales,
        calendar_days=TWO_YEAR_CALENDAR,
        store_master=stores,
    )
    assert_selected_rows(
        growth_df,
        "week_start stores net_sales prior_sales growth",
        (monday_of_week(54), 2, 12.0, 10.0, 0.2),
    )


def test_discount_period_starts_at_exactly_five_percent_and_spans_empty_weeks(run):
    prices = {1: "20", 2: "19", 5: "15", 6: "19.01", 7: "20", 9: "15"}
    sales = [make_sale_in_week(week, price) for week, price in prices.items()]
    sales += [
        make_sale_in_week(7, "3"),
        make_sale_in_week(9, "29.99", "2"),
        make_sale_in_week(9, "40"),
        make_sale_in_week(10, "-20", "-1"),
    ]
    assert_selected_rows(
        run(analysis.discount_periods, sales),
        "first_week last_week selling_weeks kind regular_price sales_units discount_given",
        *[
            (monday_of_week(2), monday_of_week(5), 2, "promotion", 20.0, 2, 6.0),
            (monday_of_week(9), monday_of_week(9), 1, "markdown", 20.0, 4, 20.0),
        ],
    )


def test_launch_curves_count_products_at_every_age_within_calendar_range(run):
    sales = [
        make_sale_in_week(51, units="4"),
        make_sale_in_week(53),
        make_sale_in_week(52, units="2", product="002"),
        make_sale_in_week(1, units="-1"),
    ]
    assert_selected_rows(
        run(demand.launch_curves, sales),
        "age products selling_products sales_units units_per_product",
        *[(0, 2, 2, 6, 3.0), (1, 2, 0, 0, 0.0), (2, 1, 1, 1, 1.0)],
    )


def test_demand_size_and_interval_are_smoothed_separately(run):
    rates_df = run(
        demand.intermittent_demand_rate,
        [
            make_sale_in_week(1, units="10"),
            make_sale_in_week(4, units="20"),
            make_sale_in_week(5),
        ],
    )
    assert_selected_rows(
        rates_df,
        "selling_weeks demand_size demand_interval weekly_rate",
        (3, 10.0, 1.18, 10 / 1.18),
    )


def test_price_elasticity_is_minus_two_for_inverse_square_demand(run):
    sales = [
        make_sale_in_week(1, "16", "16"),
        make_sale_in_week(2, "4", "1"),
        make_sale_in_week(3, "8", "4"),
        make_sale_in_week(4, "16", "16"),
    ]
    sales += [
        make_sale_in_week(week, str(5 * week), str(week), product="003")
        for week in (1, 2, 3)
    ]
    elasticity_df = run(demand.price_elasticity, sales)
    assert_selected_rows(
        elasticity_df,
        "category observations elasticity",
        ("RUN", 4, -2.0),
        ("TRAIL", 3, None),
    )


def test_rejected_file_does_not_supersede_earlier_files(run):
    header = "saleId,netSales,salesUnits,storeId,dateId,productId"
    files = [
        (1, "a", BASE_TIMESTAMP, f"{header}\n1,1.50,1,,,\n"),
        (
            2,
            "a",
            BASE_TIMESTAMP,
            f'\ufeff{header}\r\n1,"2.50",1,,,\r\n\r\n1,x,1,,,\r\n1,12,50,1,,,\r\n"',
        ),
        (3, "a", NEXT_DAY_TIMESTAMP, "saleId,productId,storeId\n1,2,3"),
        (4, "b", BASE_TIMESTAMP, header),
    ]
    assert_selected_rows(
        run(upkeep.sales_files_manifest, [], sales_files=files),
        "file_id status missing_columns good_lines bad_lines net_sales",
        *[(1, "superseded", "", 1, 0, 1.5), (2, "current", "", 2, 2, 2.5)],
        *[
            (3, "rejected", "dateid,netsales,salesunits", 0, 0, 0.0),
            (4, "current", "", 0, 0, 0.0),
        ],
    )


def test_unmatched_id_is_repaired_only_if_match_is_unambiguous(run):
    sales = [
        make_sale(product="1", store=" 10"),
        make_sale(product="1", received=NEXT_DAY_TIMESTAMP),
        make_sale(product="2", day=None),
    ]
    products = [*PRODUCT_ROWS, ("02", None, None, None)]
    assert_selected_rows(
        run(quality.unmatched_ids, sales, product_master=products),
        "dimension unmatched_id sale_rows last_received_at",
        *[("product", "1", 2, NEXT_DAY_TIMESTAMP), ("product", "2", 1, BASE_TIMESTAMP)],
        *[("store", " 10", 1, BASE_TIMESTAMP), ("calendar", None, 1, BASE_TIMESTAMP)],
    )
    repairs_df = run(quality.id_repairs, sales, product_master=products)
    assert_selected_rows(
        repairs_df,
        "unmatched_id listed_id net_sales",
        ("1", "001", 20.0),
        (" 10", "10", 10.0),
    )


def test_only_exact_duplicates_count_as_surplus(run):
    sales = [
        make_sale(store=None),
        make_sale(store=None, received=NEXT_DAY_TIMESTAMP),
        make_sale(store=None),
        make_sale(amount="10.0"),
        make_sale("2"),
    ]
    columns = "saleid sale_rows versions surplus_sales surplus_units last_received_at"
    assert_selected_rows(
        run(quality.repeated_sales, sales),
        columns,
        ("1", 4, 2, 20.0, 2, NEXT_DAY_TIMESTAMP),
    )


def test_detects_key_collisions_from_underscores_and_null_labels(run):
    products = [
        ("1", "A_B", "C", "D"),
        ("2", "A", "B_C", "D"),
        ("3", "E", None, "F"),
        ("4", "E", "unknown", "F"),
    ]
    assert_selected_rows(
        run(
            quality.key_collisions,
            [make_sale(product=product) for product in "11234"],
            product_master=products,
        ),
        "layout report_key series_count sale_rows",
        ("nested", "RY18_DIGITAL_A_B_C_D", 2, 3),
        ("nested", "RY18_DIGITAL_E_UNKNOWN_F", 2, 2),
        ("encoded", "A_B_C_D_Digital_2018", 2, 3),
    )


def test_label_variants_include_labels_without_sales(run):
    variants_df = run(
        quality.label_variants,
        [make_sale(), make_sale(day=None)],
        store_master=[*STORE_ROWS, ("30", "digital ", "")],
    )
    assert_selected_rows(
        variants_df,
        "field raw_label clean_label members sale_rows net_sales",
        *[
            ("channel", "Digital", "DIGITAL", 2, 2, 20.0),
            ("channel", "digital ", "DIGITAL", 1, 0, 0.0),
        ],
    )


def test_gap_requires_three_consecutive_days_without_sales(run):
    sales = [
        make_sale(day=day, store=store)
        for day in ("360", "363", "367")
        for store in ("10", "unlisted")
    ]
    gaps_df = run(quality.store_missing_days, sales, calendar_days=TWO_YEAR_CALENDAR)
    assert_selected_rows(
        gaps_df,
        "storeid first_missing last_missing missing_days",
        ("10", date(2018, 12, 30), date(2019, 1, 1), 3),
    )


def test_arrivals_count_as_late_from_start_of_next_week(run):
    timestamps = [
        BASE_TIMESTAMP,
        datetime(2018, 1, 7, 23, 59, 59),
        datetime(2018, 1, 8),
        datetime(2018, 1, 17),
    ]
    completeness_df = run(
        quality.arrival_completeness,
        [make_sale(received=timestamp) for timestamp in timestamps],
    )
    assert_selected_rows(
        completeness_df,
        "days_after_week sale_rows arrived_share",
        (0, 2, 0.5),
        (1, 1, 0.75),
        (10, 1, 1.0),
    )
