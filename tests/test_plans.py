"""Test the physical plan properties that determine how jobs scale to large inputs."""

import re

import pytest

from tests.builders import calendar_rows, append_rows, write_tables
from tillbook import Star, analysis, quality
from tillbook.plans.report import nested_report
from tillbook.plans.tables import distinct_series, fill_missing_weeks
from tillbook.sources.scratch import clone_session
from tillbook.sources.tables import SALES


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_shuffle_keys(plan):
    return [
        re.findall(r"(\w+)#\d+", keys)
        for keys in re.findall(r"Arguments: hashpartitioning\((.*), \d+\)", plan)
    ]


@pytest.mark.parametrize(
    "job",
    [
        lambda spark, data_dir: nested_report(Star.from_folder(spark, data_dir)),
        fill_missing_weeks,
        analysis.hierarchy_rollup,
        analysis.like_for_like_growth,
        analysis.price_volume_bridge,
        analysis.weekly_totals_as_sold,
        analysis.weekly_year_over_year,
        quality.key_collisions,
        quality.label_variants,
        quality.unmatched_ids,
    ],
)
def test_sales_are_scanned_once_without_python_udfs_or_cross_joins(
    spark, tmp_path, plan_of, job
):
    # Corrupt the file so that any eager scan during plan construction fails; it would not appear in the plan.
    append_rows(
        write_tables(tmp_path, calendar_days=calendar_rows(2018, 2019)), SALES, []
    ).write_bytes(b"ruined")
    plan = plan_of(job(spark, str(tmp_path)))
    assert plan.count("pos_sales.parquet") == 1
    assert not re.search(
        "Python|Pandas|CartesianProduct|NestedLoop|SinglePartition", plan
    )


def test_unused_columns_are_pruned(spark, small_dir, plan_of):
    assert "struct<storeid:string,dateid:string,productid:string>" in plan_of(
        distinct_series(spark, small_dir)
    )


def test_report_shuffles_only_aggregates_and_reuses_partitioning_for_write(
    spark, small_dir, plan_of
):
    keys = get_shuffle_keys(
        plan_of(
            nested_report(Star.from_folder(spark, small_dir)).repartition("uniqueKey")
        )
    )
    non_calendar_keys = [key for key in keys if key != ["year"]]
    assert non_calendar_keys == [
        ["division", "gender", "category", "channel", "year", "week"],
        ["uniqueKey"],
    ]


@pytest.mark.usefixtures("no_broadcast")
def test_sales_are_aggregated_before_product_shuffle_join(spark, small_dir, plan_of):
    plan = plan_of(nested_report(Star.from_folder(spark, small_dir)))
    keys = get_shuffle_keys(plan)
    assert keys.index(["productid", "channel", "year", "week"]) < keys.index(
        ["productid"]
    )
    assert ["storeid"] not in keys and ["dateid"] not in keys


def test_top_products_applies_window_limit_before_shuffle(spark, small_dir, plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial", plan_of(analysis.top_products(spark, small_dir))
    )


@pytest.mark.parametrize("threshold", ["-1", "10m"])
@pytest.mark.parametrize(
    "job",
    [
        analysis.hierarchy_rollup,
        analysis.weekly_totals_as_sold,
        analysis.discount_periods,
    ],
)
def test_sales_are_not_expanded_sorted_or_shuffled_before_aggregation(
    spark, small_dir, job, threshold
):
    def trace_sales_operators(plan):
        children = [plan.children().apply(i) for i in range(plan.children().size())]
        if not children:
            return [plan.nodeName()] if "netsales" in plan.schema().fieldNames() else []
        return next(
            (
                [*operators, plan.nodeName()]
                for operators in map(trace_sales_operators, children)
                if operators
            ),
            [],
        )

    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold})
    operators = trace_sales_operators(
        job(session, small_dir)._jdf.queryExecution().sparkPlan()
    )
    assert set(operators[1 : operators.index("HashAggregate")]) <= {
        "Filter",
        "Project",
        "BroadcastHashJoin",
    }
