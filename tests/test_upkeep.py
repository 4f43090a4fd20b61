"""Tests for stored tables, and for batch job idempotency and failure recovery."""

from datetime import date, timedelta
from types import SimpleNamespace

import pytest

from tests.builders import (
    BASE_TIMESTAMP,
    PRODUCT_ROWS,
    make_amendment,
    append_rows,
    make_df,
    read_json_documents,
    make_sparse_sales_history,
    make_star,
    make_sale,
)
from tests.compare import assert_same_rows, collect_rows
from tests.stops import stop_at_commit
from tests.traffic import traffic_in
from tillbook.cli import main
from tillbook.operators.uniqueness import DuplicateKeyError
from tillbook.quality.reconciliation import ReconciliationError
from tillbook.sources.documents import NESTED, read_documents
from tillbook.sources.scratch import (
    save_and_clean_shuffles,
    scratch_path,
    clone_session,
    shared_folder,
)
from tillbook.sources.tables import AMENDMENTS, PRODUCTS, REVISIONS, SALES, SALES_FILES
from tillbook.upkeep.amendments import SalesLedger
from tillbook.upkeep.close import close_sales
from tillbook.upkeep.deliveries import DeliveryTables
from tillbook.upkeep.incremental import ChangedFileError, WeeklyTable
from tillbook.upkeep.products import ProductTable
from tillbook.upkeep.restatement import restate
from tillbook.upkeep.stored import Load, StoredTable, id_range_partition_expr

HEADER = "saleId,netSales,salesUnits,storeId,dateId,productId\n"


def test_scratch_path_is_under_shared_folder(spark):
    assert scratch_path(spark).startswith(shared_folder(spark))


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
    assert (
        shared_folder(
            SimpleNamespace(
                sparkContext=spark_context, conf={"spark.checkpoint.dir": "/shared"}
            )
        )
        == "/shared"
    )


def test_config_overrides_are_isolated_to_cloned_session(spark):
    original_session = spark.newSession()
    original_session.conf.set("spark.sql.shuffle.partitions", "3")
    original_conf = original_session.conf.getAll
    cloned_session = clone_session(
        original_session, {"spark.sql.session.timeZone": "Asia/Tokyo"}
    )
    saved_df = save_and_clean_shuffles(
        original_session.range(10).selectExpr("id % 2 AS odd").groupBy("odd").count()
    )
    assert cloned_session.conf.getAll == {
        **original_conf,
        "spark.sql.session.timeZone": "Asia/Tokyo",
    }
    assert (
        original_session.conf.getAll == original_conf
        and saved_df.sparkSession is original_session
        and sorted(collect_rows(saved_df)) == [(0, 5), (1, 5)]
    )


def test_discards_only_replaced_folders_from_same_run(spark, tmp_path, capsys):
    previous_run_table, table = (
        StoredTable(spark, str(tmp_path), "id bigint", "id") for _ in range(2)
    )
    previous_run_table.append(spark.range(1))
    [previous_run_folder] = previous_run_table.folders()
    for row_count in (2, 1, 1):
        table.upsert(spark.range(row_count), ["id"])
    table.discard_replaced(keep_versions=2)
    assert len(table.unused_folders()) == 2
    table.discard_replaced(keep_versions=1)
    main(["unused-folders", str(tmp_path)])
    assert capsys.readouterr().out.split() == [previous_run_folder] and sorted(
        collect_rows(table.read())
    ) == [(0,), (1,)]


def test_non_numeric_ids_are_distributed_across_partitions(spark, tmp_path):
    table = StoredTable(
        spark, str(tmp_path), "id string", id_range_partition_expr("id", 1000)
    )
    assert (
        len(
            table.partitions_of(
                spark.range(100).selectExpr("concat('till-', id) AS id")
            )
        )
        > 80
    )


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    schema = "year int, name string, value int"
    table = StoredTable(spark, str(tmp_path), schema, "year")
    table.append(
        spark.createDataFrame([(2020, "a", 1), (None, None, 2), (None, "b", 3)], schema)
    )
    initial_folders = set(table.folders())
    table.upsert(spark.createDataFrame([(None, None, 9)], schema), ["year", "name"])

    assert [folder[-9:] for folder in initial_folders & set(table.folders())] == [
        "part=2020"
    ]
    assert set(table.unused_folders()) == initial_folders - set(table.folders())
    assert_same_rows(
        collect_rows(table.read()), [(2020, "a", 1), (None, None, 9), (None, "b", 3)]
    )


def test_compaction_preserves_applied_load_history(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tillbook.upkeep.stored.MAX_FOLDERS_PER_PARTITION", 3)
    table = StoredTable(spark, str(tmp_path), "id bigint")
    for batch_id in [0, 1, 2, 3, 1]:
        table.append(spark.range(batch_id, batch_id + 1), Load("feed", batch_id))
    assert len(table.folders()) == 2
    assert sorted(collect_rows(table.read())) == [(0,), (1,), (2,), (3,)]


def test_gather_produces_one_file_per_partition(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id bigint", "id % 20")
    df = spark.range(0, 400, numPartitions=8)
    table.append(table.gather(df, table.partitions_of(df)))
    assert len(list(tmp_path.rglob("*.parquet"))) == 20
    assert table.read({"part=3"}).count() == 20


def test_concurrent_writer_cannot_overwrite_committed_version(spark, tmp_path):
    first_writer, second_writer = (
        StoredTable(spark, str(tmp_path), "id bigint") for _ in range(2)
    )
    with pytest.raises(FileExistsError):
        second_writer.replace(
            spark.range(5), check=lambda _: first_writer.append(spark.range(1))
        )
    assert collect_rows(second_writer.read()) == [(0,)]


def test_merge_is_idempotent_and_assigns_late_sales_to_sale_week(spark, tmp_path):
    table = WeeklyTable(spark, str(tmp_path))
    late_timestamp = BASE_TIMESTAMP + timedelta(days=90)
    april_star = make_star(
        spark,
        [
            make_sale(amount="2.50", received=late_timestamp),
            make_sale(day="90", received=late_timestamp),
        ],
    )
    table.merge(make_star(spark, [make_sale()]), Load("january"))
    with stop_at_commit(1):
        table.merge(april_star, Load("april"))
    for load_name in ("april", "april", "january"):
        table.merge(april_star, Load(load_name))
    weekly_df = table.read().select(
        "week", "weekly_sales", "sale_rows", "last_received_at"
    )
    assert_same_rows(
        collect_rows(weekly_df),
        [(1, 12.5, 2, late_timestamp), (13, 10, 1, late_timestamp)],
    )


def test_catch_up_resumes_after_last_merged_load(spark, tmp_path):
    sales = [
        make_sale(received=BASE_TIMESTAMP + timedelta(hours=hour)) for hour in range(10)
    ]
    table = WeeklyTable(spark, str(tmp_path / "out"))
    star = make_star(spark, [])
    sales_path = SALES.path(str(tmp_path))
    append_rows(tmp_path, SALES, sales[:7])
    with stop_at_commit(4):
        table.catch_up(star, sales_path, loads=3)
    assert table.read().first().sale_rows == 3
    append_rows(tmp_path, SALES, sales[7:])
    for _ in range(2):
        table.catch_up(star, sales_path)
        assert table.read().first().sale_rows == 10


@pytest.mark.parametrize("commit", [1, 2, 3])
def test_late_arriving_sale_is_counted_once_regardless_of_timestamp(
    spark, tmp_path, commit
):
    table = WeeklyTable(spark, str(tmp_path / "out"))
    star = make_star(spark, [])
    sales_path = SALES.path(str(tmp_path))
    append_rows(tmp_path, SALES, [make_sale("1")])
    table.catch_up(star, sales_path)
    late_file = append_rows(
        tmp_path,
        SALES,
        [
            make_sale("2"),
            make_sale("3", received=BASE_TIMESTAMP - timedelta(days=9)),
            make_sale("4", received=None),
        ],
    )
    late_file.rename(late_file.with_name("sent [again] 5%.parquet"))
    with stop_at_commit(commit):
        table.catch_up(star, sales_path, loads=2)
    table.catch_up(star, sales_path)
    assert table.read().first().sale_rows == 4


def test_catch_up_does_not_reread_merged_files(spark, tmp_path):
    table = WeeklyTable(spark, str(tmp_path / "out"))
    star = make_star(spark, [])
    sales_path = SALES.path(str(tmp_path))
    for _ in range(3):
        merged_file = append_rows(tmp_path, SALES, [make_sale()])
        table.catch_up(star, sales_path)
        # Corrupt the file so that any attempt to reread it fails.
        merged_file.write_bytes(bytes(merged_file.stat().st_size))
    assert table.read().first().sale_rows == 3
    merged_file.write_bytes(b"shorter")
    with pytest.raises(ChangedFileError, match=merged_file.name):
        table.catch_up(star, sales_path)


def test_missing_merged_file_raises_unless_archived(spark, tmp_path):
    table = WeeklyTable(spark, str(tmp_path / "out"))
    star = make_star(spark, [])
    sales_path = SALES.path(str(tmp_path))
    merged_file = append_rows(tmp_path, SALES, [make_sale("1")])
    table.catch_up(star, sales_path)
    merged_file.rename(tmp_path / "archive.parquet")
    append_rows(tmp_path, SALES, [make_sale("2")])
    with pytest.raises(ChangedFileError, match=merged_file.name):
        table.catch_up(star, sales_path)
    table.catch_up(star, sales_path, archived=True)
    assert table.read().first().sale_rows == 2


def test_merge_skips_replayed_amendments_and_rewrites_only_affected_partition(
    spark, tmp_path
):
    ledger = SalesLedger(make_sparse_sales_history(spark), str(tmp_path))
    first_batch = [
        make_amendment(1, "10000", minute=5),
        make_amendment(2, "5000000", minute=5),
    ]
    ledger.merge(make_df(spark, AMENDMENTS, first_batch))
    with traffic_in(tmp_path) as replay_io:
        ledger.merge(
            make_df(
                spark, AMENDMENTS, [*first_batch, make_amendment(3, "10000", minute=4)]
            )
        )
    with traffic_in(tmp_path) as update_io:
        ledger.merge(
            make_df(spark, AMENDMENTS, [first_batch[0], make_amendment(4, "9000000")])
        )
    assert (
        replay_io.written,
        update_io.read,
        update_io.written,
        ledger.read().count(),
    ) == (0, 200, 100, 1000)


def test_new_file_is_appended_and_redelivered_file_rewrites_only_its_partition(
    spark, tmp_path
):
    def load_files(*files):
        tables.load(
            make_df(
                spark,
                SALES_FILES,
                [
                    (*file, BASE_TIMESTAMP, HEADER + "1,1.00,1,10,1,001")
                    for file in files
                ],
            )
        )

    tables = DeliveryTables(spark, str(tmp_path))
    load_files(*((file_id, f"file {file_id}") for file_id in range(1000)))
    initial_folders = set(tables.sales.folders())
    with traffic_in(tmp_path / "sales") as append_io:
        load_files((1000, "new"))
    assert append_io.written == 1 and initial_folders < set(tables.sales.folders())
    with traffic_in(tmp_path / "sales") as redelivery_io:
        load_files((1001, "file 7"))
    assert redelivery_io.written == 256 and tables.sales.read().count() == 1001


def test_merge_handles_replayed_and_out_of_order_amendments(spark, tmp_path):
    sales_df = make_df(
        spark,
        SALES,
        [
            make_sale("1"),
            make_sale("1"),
            make_sale("2"),
            make_sale("2"),
            make_sale("3"),
        ],
    )
    ledger = SalesLedger(sales_df, str(tmp_path), ids_per_partition=2)

    def merge_and_collect(*amendments):
        ledger.merge(make_df(spark, AMENDMENTS, amendments))
        return sorted(collect_rows(ledger.read().select("saleid", "netsales")))

    unchanged_rows = [("2", "10.00"), ("2", "10.00")]
    first_batch = (
        make_amendment(1, "1", voided=True, minute=5),
        make_amendment(2, "3", None),
        make_amendment(3, "missed", "4.00"),
    )
    with stop_at_commit(1):
        merge_and_collect(*first_batch)
    assert ledger.read().count() == 5
    assert (
        merge_and_collect(*first_batch)
        == merge_and_collect(*first_batch)
        == [*unchanged_rows, ("3", None), ("missed", "4.00")]
    )
    assert (
        merge_and_collect(make_amendment(9, "1", "1.00", minute=4))[:2]
        == unchanged_rows
    )
    assert merge_and_collect(make_amendment(4, "1", "7.00", minute=5))[:3] == [
        ("1", "7.00"),
        *unchanged_rows,
    ]


def test_product_upsert_is_idempotent_and_rejects_duplicate_keys(spark, tmp_path):
    table = ProductTable(spark, str(tmp_path))

    def upsert_and_collect(products, *revisions):
        table.upsert(
            make_df(spark, PRODUCTS, products), make_df(spark, REVISIONS, revisions)
        )
        return sorted(
            collect_rows(table.read().select("productid", "category", "outcome"))
        )

    revision_date = date(2018, 6, 1)
    revisions = [
        (1, "001", "TOPS", "KIDS", None, revision_date),
        (2, "002", "tops ", "Kids", "RUN", revision_date),
    ]
    revisions.append((3, "009", None, None, None, revision_date))
    expected = [
        ("001", None, "updated"),
        ("002", "RUN", "unchanged"),
        ("009", None, "inserted"),
    ]
    assert (
        upsert_and_collect(PRODUCT_ROWS[:2], *revisions)
        == upsert_and_collect(PRODUCT_ROWS[:2], *revisions)
        == expected
    )
    assert (
        upsert_and_collect(
            PRODUCT_ROWS[:2], (4, "001", "OLD", "OLD", "OLD", date(2018, 1, 1))
        )
        == expected
    )
    with pytest.raises(DuplicateKeyError, match="001"):
        upsert_and_collect(PRODUCT_ROWS[:1] * 2)
    assert table.read().count() == 3


@pytest.mark.parametrize("commit", [2, 3])
def test_redelivered_file_replaces_its_rows_even_after_failure(spark, tmp_path, commit):
    def make_file_row(file_id, name, hour, content):
        return file_id, name, BASE_TIMESTAMP + timedelta(hours=hour), content

    valid_line = "1,1.00,1,10,1,001\n"
    first_batch = [
        make_file_row(1, "a", 1, HEADER + valid_line + "cut"),
        make_file_row(2, "b", 1, HEADER + valid_line),
        make_file_row(3, "c", 1, HEADER + valid_line),
    ]
    second_batch = [
        make_file_row(4, "a", 2, HEADER + "\n1,2\n" + valid_line),
        make_file_row(5, "b", 2, "saleId\n1"),
        make_file_row(6, "c", 0, HEADER + valid_line),
    ]
    tables = DeliveryTables(spark, str(tmp_path), files_per_partition=3)
    tables.load(make_df(spark, SALES_FILES, first_batch))
    with stop_at_commit(commit):
        tables.load(make_df(spark, SALES_FILES, second_batch))
    for _ in range(2):
        tables.load(make_df(spark, SALES_FILES, first_batch + second_batch))

    assert sorted(
        collect_rows(tables.sales.read().select("file_id", "line_number"))
    ) == [(2, 2), (3, 2), (4, 4)]
    assert collect_rows(tables.quarantine.read()) == [(4, "a", 3, "1,2")]
    assert tables.receipts.read().count() == 6
    rejected_df = (
        tables.receipts.read()
        .filter("NOT accepted")
        .select("file_id", "missing_columns")
    )
    assert collect_rows(rejected_df) == [
        (5, "dateid,netsales,productid,salesunits,storeid")
    ]


def test_restatement_republishes_only_changed_documents(spark, tmp_path):
    sales = [
        make_sale("1"),
        make_sale("2", day="50"),
        make_sale("3", product="003"),
        make_sale("4", product="004"),
        make_sale("5", product="9"),
    ]
    amendments = [
        make_amendment(1, "1", "11.00"),
        make_amendment(2, "3", voided=True),
        make_amendment(3, "4", product="004"),
    ]
    revisions = [(1, "9", "BAGS", "ALL", "GYM", date(2030, 1, 1))]
    changes_df = restate(
        make_star(spark, sales),
        make_df(spark, AMENDMENTS, amendments),
        make_df(spark, REVISIONS, revisions),
        str(tmp_path),
    )
    documents = {
        row.category: row
        for row in read_documents(spark, str(tmp_path / "documents"), NESTED).collect()
    }
    assert changes_df.count() == 4
    assert set(documents) == {"RUN", "GYM"}
    weekly_values = documents["RUN"].dataRows[0].dataRow
    assert {week: value for week, value in weekly_values.items() if value} == {
        "W1": 11,
        "W8": 10,
    }
    withdrawn_keys = {
        row.uniqueKey
        for row in spark.read.parquet(str(tmp_path / "withdrawn")).collect()
    }
    assert withdrawn_keys == {
        "RY18_DIGITAL_SHOES_MENS_TRAIL",
        "RY18_DIGITAL_UNKNOWN_UNKNOWN_UNKNOWN",
    }


def test_close_reconciles_weekly_totals_from_received_to_final_sales(spark, tmp_path):
    def run_close(output_dir, **dimensions):
        star = make_star(
            spark,
            [
                make_sale("1"),
                make_sale("1"),
                make_sale("2", "20.00"),
                make_sale("3", day="8"),
            ],
            **dimensions,
        )
        files = [
            (
                1,
                "a",
                BASE_TIMESTAMP,
                HEADER + "1,10.00,1,10,1,001\n4,3.00,2,10,1,001\ncut",
            ),
            (2, "a", BASE_TIMESTAMP, "saleId\n5"),
        ]
        amendments = [
            make_amendment(1, "2", "25.00"),
            make_amendment(2, "3", voided=True),
        ]
        revisions = [(1, "001", "TOPS", "KIDS", "walk", date(2030, 1, 1))]
        inputs = zip(
            (SALES_FILES, AMENDMENTS, REVISIONS), (files, amendments, revisions)
        )
        return close_sales(
            star,
            *(make_df(spark, table, rows) for table, rows in inputs),
            str(tmp_path / output_dir),
        )

    def read_output(table, *columns):
        return sorted(
            collect_rows(
                spark.read.parquet(str(tmp_path / "out" / table)).select(*columns)
            )
        )

    assert sorted(row[5:] for row in collect_rows(run_close("out"))) == [
        (1, 53, 33, 38, 4, 3),
        (2, 10, 10, 0, 0, 0),
    ]
    assert read_output("sales/status=final", "saleid", "netsales") == [
        ("1", "10.00"),
        ("2", "25.00"),
        ("4", "3.00"),
    ]
    assert read_output("quarantine", "file_id", "line_number", "line") == [
        (1, 4, "cut")
    ]
    assert read_output("rejected_files", "missing_columns") == [
        ("dateid,netsales,productid,salesunits,storeid",)
    ]
    [document] = read_json_documents(tmp_path / "out" / "documents")
    assert (document["category"], sum(document["dataRows"][0]["dataRow"].values())) == (
        "WALK",
        38,
    )
    with pytest.raises(FileExistsError):
        run_close("out")
    with pytest.raises(ReconciliationError):
        run_close("doubled", stores=[("10", "Digital", None)] * 2)
