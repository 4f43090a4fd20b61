"""The report from CSV files to JSON files, through the command line."""

import gzip
import json
from datetime import date
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    PRODUCT_ROWS,
    STORE_ROWS,
    calendar_rows,
    date_id,
    read_json_documents,
    read_json_files,
    make_star,
    make_sale,
)
from tests.compare import collect_rows
from tillbook.cli import main
from tillbook.plans.report import (
    consumption_report_by_country,
    describe_extracts,
    nested_report,
    publish_year,
    published_extracts,
    published_report,
    read_weekly_rows,
)
from tillbook.plans.tables import calendar_with_dates, enriched_sales, weekly_totals
from tillbook.sources.csv_files import MissingColumnsError
from tillbook.sources.files import Files
from tillbook.sources.scratch import clone_session
from tillbook.sources.tables import SALES

SALES_CSV = """\
saleId,netSales,salesUnits,storeId,dateId,productId
1,10.10,1,10,1,001
2,20.20,2,11,7,002
3,5.00,1,10,8,001
4,7.00,3,10,365,001
5,40.00,4,20,100,003
6,-15.00,-1,20,101,003
7,n/a,2,20,200,003
8,9.00,1,10,1,999
9,3.00,1,99,1,001
10,2.00,1,10,999,001
"""

# Per series: its nested key, its encoded key, and its non-zero weeks of net sales and of units.
EXPECTED = [
    (
        "RY18_DIGITAL_TOPS_KIDS_RUN",
        "TOPS_KIDS_RUN_Digital_2018",
        [{"W1": 37.3, "W2": 5}, {"W1": 6, "W2": 1}],
    ),
    (
        "RY18_STORE_SHOES_MENS_TRAIL",
        "SHOES_MENS_ TRAIL_Store_2018",
        [{"W15": 25}, {"W15": 3, "W29": 2}],
    ),
    ("RY18_DIGITAL_UNKNOWN_UNKNOWN_UNKNOWN", "Digital_2018", [{"W1": 9}, {"W1": 1}]),
    ("RY18_UNKNOWN_TOPS_KIDS_RUN", "TOPS_KIDS_RUN_2018", [{"W1": 3}, {"W1": 1}]),
    ("UNKNOWN_DIGITAL_TOPS_KIDS_RUN", "TOPS_KIDS_RUN_Digital", [None, None]),
]


@pytest.fixture
def paths(spark, tmp_path):
    """The five paths of a run. Headers differ in case and order, and two files use CRLF."""
    texts = {
        "calendar": "datekey,datecalendarday,datecalendaryear,weeknumberofseason\r\n"
        + "".join(",".join(row) + "\r\n" for row in calendar_rows()),
        "product": "CATEGORY,Gender,division,productId\r\n"
        + "".join(",".join(row[::-1]) + "\r\n" for row in PRODUCT_ROWS),
        "sales": SALES_CSV,
        "store": "storeid,channel,country,a.note\n"
        + "".join(",".join(row) + ",-\n" for row in STORE_ROWS),
    }
    for name, text in texts.items():
        (tmp_path / f"{name}.csv").write_text(text, encoding="utf-8-sig", newline="")
    return [*(str(tmp_path / f"{name}.csv") for name in texts), str(tmp_path / "out")]


def data_rows(weeks):
    def filled(values):
        return values and {
            f"W{week}": values.get(f"W{week}", 0) for week in range(1, 53)
        }

    return [
        {"rowId": row_id, "dataRow": filled(values)}
        for row_id, values in zip(["Net Sales", "Sales Units"], weeks)
    ]


@pytest.mark.parametrize("options", [[], ["--multiline"]])
def test_nested_report(paths, tmp_path, options):
    main(["report", *paths, *options])
    documents = {
        document["uniqueKey"]: document
        for document in read_json_documents(tmp_path / "out")
    }
    assert {key: document["dataRows"] for key, document in documents.items()} == {
        key: data_rows(weeks) for key, _, weeks in EXPECTED
    }
    trail = documents["RY18_STORE_SHOES_MENS_TRAIL"]
    assert list(trail.values())[1:6] == ["SHOES", "MENS", "TRAIL", "STORE", "RY18"]
    assert list(trail["dataRows"][0]["dataRow"]) == [
        f"W{week}" for week in range(1, 53)
    ]


def test_encoded_report(paths, tmp_path):
    def decode(text):
        row = json.loads(text)
        return {**row, "dataRow": row["dataRow"] and json.loads(row["dataRow"])}

    main(["encoded-report", *paths])
    documents = read_json_documents(tmp_path / "out")
    assert {
        document["key"]: [*map(decode, document["dataRows"])] for document in documents
    } == {key: data_rows(weeks) for _, key, weeks in EXPECTED}
    assert {document["datecalendaryear"] for document in documents} == {"2018", None}


@pytest.mark.parametrize(
    ("command", "options", "folders"), [("extracts", [], 5), ("year", ["2018"], 1)]
)
def test_commands_that_write_subfolders(paths, tmp_path, command, options, folders):
    main([command, *paths, *options])
    assert len({path.parent for path in read_json_files(tmp_path / "out")}) == folders


def test_wrong_arguments_print_the_usage_and_fail(paths, capsys):
    with pytest.raises(SystemExit) as stop:
        main(["report", *paths[:4]])
    assert stop.value.code == 2
    assert "usage:" in capsys.readouterr().err


def test_any_job_runs_from_the_command_line(spark, small_dir, tmp_path, capsys):
    main(["jobs"])
    assert "channel_mix" in capsys.readouterr().out
    for job, options in [("channel_mix", []), ("calendar_with_dates", ["--strict"])]:
        main(["run", job, small_dir, str(tmp_path / job), *options])
        assert spark.read.parquet(str(tmp_path / job)).count() > 0
    main(
        [
            "run",
            "report_reconciliation",
            small_dir,
            str(tmp_path / "report"),
            "--result",
            str(tmp_path / "proof"),
        ]
    )
    assert "balanced" in spark.read.parquet(str(tmp_path / "proof")).columns


@pytest.mark.parametrize(
    ("job", "error"),
    [("calendar_with_dates", "impossible"), ("enriched_sales", "unreadable")],
)
def test_table_jobs_have_a_strict_option(
    spark, small_dir, awkward_dir, tmp_path, job, error
):
    data_dir = awkward_dir if job == "calendar_with_dates" else small_dir
    with pytest.raises(Exception, match=error):
        main(["run", job, data_dir, str(tmp_path / "out"), "--strict"])


def test_an_existing_output_is_refused(paths, tmp_path):
    (tmp_path / "out").mkdir()
    for command in ("report", "encoded-report", "extracts"):
        with pytest.raises(FileExistsError):
            main([command, *paths])


def test_a_missing_column_is_named(paths, tmp_path):
    (tmp_path / "sales.csv").write_text("saleId,netSales,storeId,dateId,productId\n")
    with pytest.raises(MissingColumnsError, match="salesunits"):
        main(["report", *paths])


def test_a_header_without_sales_gives_no_documents(paths, tmp_path):
    (tmp_path / "sales.csv").write_text(SALES_CSV.splitlines()[0])
    main(["report", *paths])
    assert read_json_documents(tmp_path / "out") == []


def test_strict_run_names_the_unreadable_sale_and_writes_nothing(paths, tmp_path):
    with pytest.raises(Exception, match="unreadable netsales 'n/a' in sale 7"):
        main(["report", *paths, "--strict"])
    assert not (tmp_path / "out").exists()


def test_each_csv_file_is_read_by_its_own_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'saleId,netSales,salesUnits,storeId,dateId,productId\n1, 2 ,3,,"","0,""1"\n'
    )
    other_order = (
        b"productid,note,DATEID,storeid,salesunits,netsales,saleid\n06,-,5,4,3,2,1\n"
    )
    (tmp_path / "b [2] 5%.csv.gz").write_bytes(gzip.compress(other_order))
    (tmp_path / "empty.csv").touch()
    rows = set(collect_rows(SALES.read_csv(spark, str(tmp_path))))
    assert rows == {
        ("1", " 2 ", "3", None, "", '0,"1'),
        ("1", "2", "3", "4", "5", "06"),
    }


@pytest.mark.parametrize("small_bytes", [0, 1000])
def test_many_files_in_many_column_orders_need_one_scan(
    spark, tmp_path, monkeypatch, small_bytes
):
    monkeypatch.setattr("tillbook.sources.csv_files.SMALL_FILE_BYTES", small_bytes)
    for number, order in enumerate(list(permutations(SALES.text_columns))[::18]):
        (tmp_path / f"{number}.csv").write_text(
            f"\n{','.join(order).upper()}\n{','.join(order)}\n"
        )
    sales = SALES.read_csv(spark, str(tmp_path), strict=True)
    assert collect_rows(sales) == [tuple(SALES.text_columns)] * 40
    assert sales._jdf.queryExecution().sparkPlan().toString().count("FileScan csv") == 1


@pytest.mark.parametrize("lines", [100_000, 1_000_000])
def test_headers_are_found_without_reading_the_rest_of_the_files(
    spark, tmp_path, lines
):
    def bytes_read():
        file_systems = (
            spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )
        return sum(one.getBytesRead() for one in file_systems)

    text = f"{SALES_CSV.splitlines()[0]}\n" + "1,10.10,1,10,1,001\n" * lines
    for name in "ab":
        (tmp_path / f"{name}.csv").write_text(text)
    before = bytes_read()
    sales = SALES.read_csv(spark, str(tmp_path))
    assert 0 < bytes_read() - before < 500_000
    assert sales.count() == 2 * lines


@pytest.mark.parametrize("small_bytes", [0, 1000])
def test_odd_files_are_read_alike_whatever_their_size(
    spark, tmp_path, monkeypatch, small_bytes
):
    monkeypatch.setattr("tillbook.sources.csv_files.SMALL_FILE_BYTES", small_bytes)
    header = ",".join(SALES.text_columns)
    backwards = ",".join(reversed(SALES.text_columns))
    texts = {
        "empty": "",
        "blank": "\n  \n",
        "no rows": header,
        "repeats": f"\n  \n{header}\n1,2,3,4,5,6\n1,2,3,4,5,6\n",
        "nulls": f"\ufeff{backwards}\r\n,,,,2,\r\n",
    }
    for name, text in texts.items():
        (tmp_path / f"{name}.csv").write_bytes(text.encode())
    rows = collect_rows(SALES.read_csv(spark, str(tmp_path)).orderBy("saleid"))
    assert rows == [
        (None, "2", None, None, None, None),
        tuple("123456"),
        tuple("123456"),
    ]

    (tmp_path / "wrong.csv").write_text(header.replace("dateid", "day"))
    with pytest.raises(
        MissingColumnsError, match=r"wrong.csv lacks the column\(s\) dateid"
    ):
        SALES.read_csv(spark, str(tmp_path))
    (tmp_path / "wrong.csv").write_text(f"{header},DateId")
    with pytest.raises(
        Exception, match="wrong.csv has more than one column named dateid"
    ):
        SALES.read_csv(spark, str(tmp_path))


@pytest.mark.parametrize("options", [[], ["--multiline"]])
@pytest.mark.parametrize(
    ("line", "fields"), [("1,12,50,2,10,5,001", 7), ("1,12,2,10,5", 5)]
)
def test_a_ragged_line_stops_a_strict_run_and_is_else_kept_and_listed(
    spark, paths, tmp_path, line, fields, options
):
    (tmp_path / "sales.csv").write_text(
        f'{SALES_CSV.splitlines()[0]}\n"a,""b",1.00,1,10,1,\n{line}\n'
    )
    with pytest.raises(Exception, match=f"sales.csv has {fields} fields instead of 6"):
        main(["report", *paths, *options, "--strict"])
    main(["report", *paths, *options, "--ragged", str(tmp_path / "ragged")])
    [listed] = spark.read.parquet(str(tmp_path / "ragged" / "*")).collect()
    assert listed.file.endswith("sales.csv") and listed.fields == fields
    assert (
        sum(
            sum(one["dataRows"][0]["dataRow"].values())
            for one in read_json_documents(tmp_path / "out")
        )
        == 13
    )


def test_a_calendar_may_bring_its_own_months(paths, tmp_path):
    header = "datekey,datecalendarday,datecalendaryear,weeknumberofseason,Month"
    (tmp_path / "calendar.csv").write_text(f"{header}\n100,10,2018,1,04\n")
    main(["year", *paths, "2018"])
    [document] = read_json_documents(tmp_path / "out")
    assert document["dataRows"][0]["dataRow"] == {"W15": 40}


def test_a_week_missing_from_the_calendar_shifts_no_label(spark):
    calendar = [row for row in calendar_rows() if not 15 <= int(row[0]) <= 21]
    weeks = (
        nested_report(make_star(spark, [make_sale(day="22")], calendar))
        .first()
        .dataRows[0]
        .dataRow
    )
    assert "W3" not in weeks and weeks["W4"] == 10 and len(weeks) == 51


def test_documents_of_one_key_share_a_file_and_extracts_hold_one_key(
    spark, awkward_dir, tmp_path
):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        published_report(spark, awkward_dir, str(tmp_path / "report"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    published_extracts(spark, awkward_dir, str(tmp_path / "extracts"))

    def keys_by_file(name):
        return {
            path: {doc["uniqueKey"] for doc in docs}
            for path, docs in read_json_files(tmp_path / name).items()
        }

    report = keys_by_file("report")
    extracts = keys_by_file("extracts")
    all_keys = set().union(*report.values())
    assert len(report) > 1 and len(all_keys) < len(
        read_json_documents(tmp_path / "report")
    )
    assert sum(map(len, report.values())) == len(all_keys)
    assert (
        len({path.parent for path in extracts})
        == sum(map(len, extracts.values()))
        == len(all_keys)
    )


def write_extract(folder, *documents):
    folder.mkdir()
    lines = (
        json.dumps({"uniqueKey": key, "dataRows": data_rows(weeks)}) + "\n"
        for key, weeks in documents
    )
    (folder / "part-0.json").write_text("".join(lines))


def test_extracts_are_read_many_to_a_task_and_in_more_tasks_as_keys_grow(
    spark, tmp_path
):
    one_core = clone_session(spark, {"spark.sql.files.minPartitionNum": "1"})

    def tasks_after_adding(keys):
        for key in map(str, keys):
            write_extract(tmp_path / f"extract={key}", (key, [{"W1": 1}, {"W1": 1}]))
        scan = (
            describe_extracts(one_core, str(tmp_path))
            ._jdf.queryExecution()
            .sparkPlan()
            .collectLeaves()
            .head()
        )
        return scan.inputRDD().getNumPartitions()

    assert tasks_after_adding(range(300)) < tasks_after_adding(range(300, 900)) <= 3
    assert (
        describe_extracts(one_core, str(tmp_path))
        .filter("documents = 1 AND net_sales = 1")
        .count()
        == 900
    )


def test_odd_extracts_are_described(spark, tmp_path):
    assert collect_rows(describe_extracts(spark, str(tmp_path))) == []
    write_extract(tmp_path / "extract=empty")
    write_extract(tmp_path / "extract=none", (None, [None, None]))
    write_extract(
        tmp_path / "extract=shared", *[("shared", [{"W2": 1.25}, {"W2": 3}])] * 2
    )
    described = describe_extracts(spark, str(tmp_path))
    assert collect_rows(described.orderBy("uniqueKey")) == [
        (None, 1, 0, 0, 0),
        ("shared", 2, 104, 2.5, 6),
    ]
    assert described.sparkSession is spark


def test_each_country_gets_one_folder(spark, awkward_dir, tmp_path):
    consumption_report_by_country(spark, awkward_dir, str(tmp_path / "out"))
    pairs = {
        (path.parent, doc["country"])
        for path, docs in read_json_files(tmp_path / "out").items()
        for doc in docs
    }
    folders, countries = map(set, zip(*pairs))
    assert len(pairs) == len(folders) == len(countries) and None in countries


def test_a_year_is_replaced_whole_and_others_are_left_alone(
    spark, tmp_path, monkeypatch
):
    def publish(year, product):
        sales = [
            make_sale(day=date_id(date(sold, 6, 1)), product=product)
            for sold in (2018, 2019)
        ]
        publish_year(
            make_star(spark, sales, calendar_rows(2018, 2019)), str(tmp_path), year
        )

    publish(2018, "001")
    publish(2019, "001")
    other_year = read_json_files(tmp_path / "2019")

    rename = Files.rename

    def stop_before_publishing(files, source, target):
        if "_staged" in source:
            raise OSError("stopped")
        rename(files, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Files, "rename", stop_before_publishing)
        publish(2018, "003")
    publish(2018, "003")

    assert [doc["uniqueKey"] for doc in read_json_documents(tmp_path / "2018")] == [
        "RY18_DIGITAL_SHOES_MENS_TRAIL"
    ]
    assert read_json_files(tmp_path / "2019") == other_year
    assert spark.read.json(str(tmp_path), recursiveFileLookup=True).count() == 2


def round_trip_extracts(spark, tmp_path, nested="", encoded=""):
    (tmp_path / "nested.json").write_text(nested)
    (tmp_path / "encoded.json").write_text(encoded)
    return collect_rows(
        read_weekly_rows(
            spark, str(tmp_path / "nested.json"), str(tmp_path / "encoded.json")
        )
    )


def test_omitted_fields_are_read_as_null(spark, tmp_path):
    nested = '{"channel":"WEB","year":"RY20","dataRows":[{"rowId":"Sales Units","dataRow":{"W7":3.00}}]}'
    rows = round_trip_extracts(spark, tmp_path, nested, encoded='{"key":""}')
    assert rows == [("nested", None, None, None, "WEB", 2020, 7, None, 3)]


# Documents that were broken on purpose for this test.
@pytest.mark.parametrize(
    "files",
    [
        {"nested": '{"year":"RY20","dataRows":[{"rowId":"Net'},
        {
            "nested": '{"year":"RY20","dataRows":[{"rowId":"Net Sales","dataRow":{"first":1}}]}'
        },
        {"encoded": '{"datecalendaryear":"2020","dataRows":["not json"]}'},
        {
            "encoded": json.dumps(
                {"dataRows": [json.dumps({"rowId": "Net Sales", "dataRow": '{"W1":'})]}
            )
        },
    ],
)
def test_a_broken_document_stops_the_reader(spark, tmp_path, files):
    with pytest.raises(
        Exception, match="MALFORMED_RECORD|FAILED_READ_FILE|unreadable label"
    ):
        round_trip_extracts(spark, tmp_path, **files)


def test_tables_are_written_in_order_and_by_year(spark, small_dir, tmp_path):
    def in_file_order(name, *columns):
        paths = sorted((tmp_path / name).glob("*.parquet"))
        return [
            row
            for path in paths
            for row in collect_rows(
                spark.read.parquet(str(path)).select(*columns).fillna(0)
            )
        ]

    for job in (calendar_with_dates, weekly_totals, enriched_sales):
        job(spark, small_dir, str(tmp_path / job.__name__))
    dates = in_file_order("calendar_with_dates", "calendar_date")
    weeks = in_file_order("weekly_totals", "key", "week")
    assert dates and dates == sorted(dates) and weeks and weeks == sorted(weeks)
    one_year = spark.read.parquet(str(tmp_path / "enriched_sales" / "year=2020"))
    assert collect_rows(one_year.select(F.year("sale_date")).distinct()) == [(2020,)]
