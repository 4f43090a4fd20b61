"""Test that jobs that buffer their input in memory partition it by size, even with few cores."""

import random
import uuid

import pyarrow as pa
import pytest

from tests.builders import append_rows, make_sale, write_tables
from tillbook import analysis, plans, quality
from tillbook.operators.sizing import small_task_session
from tillbook.sources.scratch import save_table, clone_session, shuffle_partitions
from tillbook.sources.tables import SALES

FILES, PRODUCTS_PER_FILE = 10, 100


@pytest.fixture(scope="module")
def bulky_dir(tmp_path_factory):
    """Write 40 MB of sales. Each product sells at full price in one week and at half price in the next."""
    data_dir = write_tables(tmp_path_factory.mktemp("bulky"))
    rng = random.Random(0)
    for _ in range(FILES):
        # Use long, random synthetic IDs so that a few rows produce large files even after compression.
        products = [rng.randbytes(20_000).hex() for _ in range(PRODUCTS_PER_FILE)]
        weekly_prices = [("1", "10.00"), ("8", "5.00")]
        append_rows(
            data_dir,
            SALES,
            [
                make_sale(amount=price, day=day, product=key)
                for key in products
                for day, price in weekly_prices
            ],
        )
    return data_dir


@pytest.fixture
def one_core(spark):
    """Return a session that plans for a single core and does not broadcast the product table."""
    settings = {
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    return clone_session(spark, settings)


def run_and_count_tasks(job, session, data_dir):
    """Run the job and return its rows and the number of completed tasks per stage."""
    sc = session.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        rows = job(session, data_dir).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return rows, [
        stage.numCompletedTasks
        for stage in map(tracker.getStageInfo, stage_ids)
        if stage
    ]


def test_small_task_session_preserves_finer_partition_settings(spark, bulky_dir):
    base_session = clone_session(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1k",
            "spark.sql.shuffle.partitions": "500",
        },
    )
    session = small_task_session(SALES.read(base_session, bulky_dir))
    assert (
        session.conf.get("spark.sql.files.maxPartitionBytes"),
        shuffle_partitions(session),
    ) == ("1024", 500)


def test_input_profile_partitions_scan_and_value_counts(one_core, bulky_dir):
    original_settings = one_core.conf.getAll
    rows, task_counts = run_and_count_tasks(quality.input_profile, one_core, bulky_dir)
    product_profile = next(
        row
        for row in rows
        if (row.table_name, row.column_name) == ("pos_sales", "productid")
    )
    assert (product_profile.distinct_count, product_profile.top_count) == (
        FILES * PRODUCTS_PER_FILE,
        2,
    )
    assert sum(count >= 4 for count in task_counts) == 2
    assert one_core.conf.getAll == original_settings


def test_enriched_sales_are_joined_and_written_by_multiple_tasks(
    one_core, bulky_dir, tmp_path
):
    sales_df = plans.enriched_sales(one_core, bulky_dir, str(tmp_path / "sales"))
    assert sales_df.count() == 2 * FILES * PRODUCTS_PER_FILE
    assert len(list((tmp_path / "sales" / "year=2018").glob("*.parquet"))) > 1
    assert sales_df.sparkSession is one_core


def test_partitioned_write_starts_before_input_is_fully_consumed(spark, tmp_path):
    output_dir = tmp_path / "table"

    def append_partition_dir_count(batches):
        for batch in batches:
            yield batch.append_column(
                "folders", pa.repeat(len(list(output_dir.rglob("part=*"))), len(batch))
            )

    df = spark.range(2_000_000, numPartitions=1).selectExpr("id", "id % 3 AS part")
    instrumented_df = df.mapInArrow(
        append_partition_dir_count, "id bigint, part bigint, folders bigint"
    )
    saved_df = save_table(instrumented_df, str(output_dir), partition_by=["part"])
    assert tuple(
        saved_df.selectExpr("count_if(part = id % 3)", "max(folders)").first()
    ) == (2_000_000, 3)


def test_discount_periods_partitions_scan_price_week_and_period_stages(
    one_core, bulky_dir
):
    rows, task_counts = run_and_count_tasks(
        analysis.discount_periods, one_core, bulky_dir
    )
    assert [(row.kind, row.discount_given) for row in rows] == [
        ("markdown", 5.0)
    ] * FILES * PRODUCTS_PER_FILE
    assert sum(count >= 4 for count in task_counts) == 4
