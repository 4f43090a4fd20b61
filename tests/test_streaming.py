"""Streaming results must match batch results regardless of ordering, batching and failures."""

import os
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import udf
from tests.builders import (
    PRODUCT_ROWS,
    make_amendment,
    append_rows,
    make_df,
    make_sparse_sales_history,
    make_star,
    make_sale,
    write_tables,
)
from tests.compare import collect_rows
from tests.stops import stop_at_commit
from tests.traffic import traffic_in
from tillbook.sources.tables import AMENDMENTS, SALES
from tillbook.streaming.amended import AmendedTotalsFeed
from tillbook.streaming.arrivals import LandingFeed, TrailingFeed
from tillbook.streaming.feed import read_table_stream
from tillbook.streaming.weekly import DocumentsFeed, WeekCloseFeed
from tillbook.upkeep.stored import Load

YEARS_AGO = 1_000_000_000


def test_running_stream_ingests_new_files_in_micro_batches(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", pos_sales=[make_sale("1"), make_sale("1")]
    )
    append_rows(data_dir, SALES, [make_sale("x", None)])
    feed = LandingFeed(spark, str(tmp_path / "out"), ids_per_partition=2)
    query = feed.start(
        read_table_stream(spark, data_dir, SALES, batch_bytes=1),
        interval="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        append_rows(
            data_dir,
            SALES,
            [
                make_sale("1"),
                make_sale("x", None),
                make_sale("1", "10.0"),
                make_sale("5"),
            ],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    landed_rows = sorted(collect_rows(feed.read().select("saleid", "netsales")))
    assert landed_rows == [("1", "10.0"), ("1", "10.00"), ("5", "10.00"), ("x", None)]
    assert feed.sales.last_applied("stream") == 2


def test_replayed_batch_leaves_documents_unchanged(spark, tmp_path):
    feed = DocumentsFeed(make_star(spark, []), str(tmp_path))
    feed.take(
        make_df(spark, SALES, [make_sale(), make_sale(day=None)]), Load("stream", 0)
    )
    initial_folders = set(feed.documents.folders())
    for _ in range(2):
        feed.take(make_df(spark, SALES, [make_sale(day="8")]), Load("stream", 1))
    weekly_values = feed.read().filter("year = 'RY18'").first().dataRows[0].dataRow
    assert (weekly_values["W1"], weekly_values["W2"], feed.read().count()) == (
        10,
        10,
        2,
    )
    assert len(initial_folders & set(feed.documents.folders())) == 1


def test_sales_at_or_after_deadline_are_recorded_once_as_adjustments(spark, tmp_path):
    deadline = datetime(2018, 1, 9)
    sales = [
        make_sale("in time", received=deadline - timedelta(microseconds=1)),
        make_sale("late", received=deadline),
    ]
    batch_df = make_df(
        spark, SALES, [*sales, make_sale("undated", day=None, received=deadline)]
    )
    feed = WeekCloseFeed(make_star(spark, []), str(tmp_path))
    with stop_at_commit(2):
        feed.take(batch_df, Load("stream", 0))
    feed.take(batch_df, Load("stream", 0))
    assert collect_rows(feed.adjustments.read().select("saleid")) == [("late",)]
    assert collect_rows(feed.read().select("on_time_rows", "late_rows")) == [(1, 1)]


def test_amendment_retracts_previously_aggregated_values(spark, tmp_path):
    def process_batch(batch_id, products, sales, amendments):
        feed = AmendedTotalsFeed(
            make_star(spark, [], products=products), str(tmp_path), ids_per_partition=2
        )
        batch_df = make_df(spark, SALES, sales).unionByName(
            make_df(spark, AMENDMENTS, amendments), allowMissingColumns=True
        )
        feed.take(batch_df, Load("stream", batch_id))
        return set(
            collect_rows(
                feed.read().select("category", "week", "weekly_sales", "sale_rows")
            )
        )

    early_amendment = make_amendment(1, "5", "3.00", day="15")
    assert process_batch(
        0, [], [make_sale("1"), make_sale("1")], [early_amendment]
    ) == {(None, 1, 20, 2), (None, 3, 3, 1)}
    # The product is now in the dimension table, and sale 5 arrives after its amendment.
    second_batch = [make_sale("5")], [make_amendment(2, "1", "4.00", day="8")]
    assert (
        process_batch(1, PRODUCT_ROWS, *second_batch)
        == process_batch(1, PRODUCT_ROWS, *second_batch)
        == {("RUN", 2, 4, 1), (None, 3, 3, 1)}
    )
    assert (
        process_batch(
            2,
            PRODUCT_ROWS,
            [],
            [make_amendment(3, "1", voided=True), make_amendment(4, "5", voided=True)],
        )
        == set()
    )


def test_single_sale_rewrites_only_its_document_bucket(spark, tmp_path):
    products = [
        (str(product_id), "D", "G", f"C{product_id}") for product_id in range(200)
    ]
    feed = DocumentsFeed(make_star(spark, [], products=products), str(tmp_path))
    feed.take(
        make_df(spark, SALES, [make_sale(product=product[0]) for product in products]),
        Load("stream", 0),
    )
    initial_folders = set(feed.documents.folders())
    with traffic_in(tmp_path) as io_stats:
        feed.take(make_df(spark, SALES, [make_sale(product="7")]), Load("stream", 1))
    assert (
        len(initial_folders) > 50
        and len(initial_folders - set(feed.documents.folders())) == 1
    )
    assert io_stats.read == 2 * io_stats.written < 20
    assert [
        row.category
        for row in feed.read().collect()
        if row.dataRows[0].dataRow["W1"] != 10
    ] == ["C7"]


@pytest.mark.usefixtures("no_broadcast")
def test_small_batch_is_deduplicated_against_only_its_id_range(spark, tmp_path):
    feed = LandingFeed(spark, str(tmp_path))
    feed.take(make_sparse_sales_history(spark), Load("stream", 0))
    with traffic_in(tmp_path) as io_stats:
        feed.take(
            make_df(spark, SALES, [make_sale("9990000"), make_sale("9990001")]),
            Load("stream", 1),
        )
    assert (io_stats.read, io_stats.written) == (100, 1)


def test_single_amendment_reads_only_its_log_partition(spark, tmp_path):
    def make_batch(sales_df, *amendments):
        return sales_df.unionByName(
            make_df(spark, AMENDMENTS, amendments), allowMissingColumns=True
        )

    feed = AmendedTotalsFeed(make_star(spark, []), str(tmp_path))
    feed.take(
        make_batch(
            make_sparse_sales_history(spark), make_amendment(1, "0", voided=True)
        ),
        Load("stream", 0),
    )
    with traffic_in(tmp_path / "log") as io_stats:
        feed.take(
            make_batch(
                make_df(spark, SALES, []), make_amendment(2, "9990000", "11.00")
            ),
            Load("stream", 1),
        )
    assert (io_stats.read, io_stats.written) == (101, 1)
    assert collect_rows(feed.read().select("weekly_sales", "sale_rows")) == [
        (9991, 999)
    ]


def with_amendments(sales_df, *amendments):
    return sales_df.unionByName(
        make_df(sales_df.sparkSession, AMENDMENTS, amendments), allowMissingColumns=True
    )


def test_batch_is_not_rescanned_after_it_is_logged(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def count_row(_):
        rows_read.add(1)
        return True

    feed = AmendedTotalsFeed(make_star(spark, []), str(tmp_path))
    batch_df = with_amendments(
        make_df(spark, SALES, [make_sale("1"), make_sale("2")]),
        make_amendment(1, "1", "4.00"),
    )
    for batch_id in range(2):
        rows_read.value = 0
        feed.take(
            batch_df.filter(count_row.asNondeterministic()("saleid")),
            Load("stream", batch_id),
        )
        # One scan finds the batch's ID ranges and another writes it to the log.
        assert rows_read.value == 2 * batch_df.count()
    assert collect_rows(feed.read().select("weekly_sales", "sale_rows")) == [(24, 3)]


def test_looks_up_only_ids_in_ranges_with_history(spark, tmp_path, scratch_folder):
    feed = AmendedTotalsFeed(make_star(spark, []), str(tmp_path))
    feed.take(
        with_amendments(make_df(spark, SALES, []), make_amendment(1, "0", voided=True)),
        Load("stream", 0),
    )
    with traffic_in(scratch_folder) as scratch_io:
        feed.take(
            with_amendments(
                make_sparse_sales_history(spark), make_amendment(2, "9990000", "11.00")
            ),
            Load("stream", 1),
        )
    # The 100 IDs in the first range, plus the two amended sales.
    assert scratch_io.written == 102
    assert collect_rows(feed.read().select("weekly_sales", "sale_rows")) == [
        (9991, 999)
    ]


@pytest.mark.parametrize("broadcast", [True, False])
def test_aggregates_edge_case_batches_across_failures_and_compaction(
    spark, tmp_path, request, monkeypatch, broadcast
):
    if not broadcast:
        request.getfixturevalue("no_broadcast")
    monkeypatch.setattr("tillbook.upkeep.stored.MAX_FOLDERS_PER_PARTITION", 2)

    def process_batch(batch_id, sales, *amendments):
        feed = AmendedTotalsFeed(
            make_star(spark, []), str(tmp_path), ids_per_partition=2
        )
        feed.take(
            with_amendments(make_df(spark, SALES, sales), *amendments),
            Load("stream", batch_id),
        )
        return collect_rows(feed.read().select("weekly_sales", "sale_rows"))

    # Sales with a null ID are counted; amendments with a null ID are ignored.
    first_batch = (
        [make_sale(None), make_sale("1"), make_sale("1"), make_sale("x")],
        make_amendment(1, None, "7.00"),
        *[make_amendment(2, "5", "3.00")] * 2,
    )
    assert process_batch(0, *first_batch) == process_batch(1, []) == [(43, 5)]
    assert process_batch(
        2,
        [make_sale(None), make_sale("0"), make_sale("5")],
        make_amendment(3, None, voided=True),
    ) == [(63, 7)]
    last_batch = (
        [make_sale("9")],
        make_amendment(4, "1", "1.00"),
        make_amendment(5, "x", voided=True),
        make_amendment(6, "5", "2.00"),
    )
    # The log is compacted and appended to before the totals are committed.
    with stop_at_commit(3):
        process_batch(3, *last_batch)
    assert process_batch(3, *last_batch) == process_batch(0, *first_batch) == [(43, 6)]


def test_stream_can_delete_superseded_versions(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", pos_sales=[make_sale("1")])
    for sale_id in "23":
        append_rows(data_dir, SALES, [make_sale(sale_id)])
    feed = TrailingFeed(spark, str(tmp_path / "out"), days=1)
    feed.start(
        read_table_stream(spark, data_dir, SALES, batch_bytes=1), keep_versions=1
    ).awaitTermination()
    assert feed.windows.unused_folders() == [] and feed.read().first().sale_rows == 3
