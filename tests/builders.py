"""Builders for small test input tables. All rows are synthetic."""

import json
import uuid
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.compare import INPUT_TABLES
from tillbook import Star
from tillbook.sources.tables import CALENDAR, PRODUCTS, SALES, STORES, Table

BASE_TIMESTAMP = datetime(2018, 1, 1, 12)

PRODUCT_ROWS = [
    ("001", "TOPS", "KIDS", "RUN"),
    ("002", "TOPS", "KIDS", "RUN"),
    ("003", "SHOES", "MENS", " TRAIL"),
    ("004", "SHOES", "WOMENS", "COURT"),
]
STORE_ROWS = [
    ("10", "Digital", "NORTH"),
    ("11", "Digital", "SOUTH"),
    ("20", "Store", "NORTH"),
]

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def date_id(day: date) -> str:
    """Return the calendar key for a date, starting at 1 on 1 January 2018."""
    return str((day - date(2017, 12, 31)).days)


def calendar_rows(first_year: int = 2018, last_year: int = 2018) -> list[tuple]:
    start = date(first_year, 1, 1)
    days = (
        start + timedelta(n) for n in range((date(last_year + 1, 1, 1) - start).days)
    )
    return [
        (date_id(day), str(day.day), str(day.year), str(day.toordinal() // 7 % 13 + 1))
        for day in days
    ]


def make_sale(
    saleid="1",
    amount="10.00",
    units="1",
    store="10",
    day="1",
    product="001",
    received=BASE_TIMESTAMP,
) -> tuple:
    return saleid, amount, units, store, day, product, received


def make_sparse_sales_history(spark: SparkSession) -> DataFrame:
    """Build 1,000 sales with IDs 10,000 apart, spanning the key range of ten million sales."""
    return make_df(
        spark,
        SALES,
        [make_sale(str(saleid)) for saleid in range(0, 10_000_000, 10_000)],
    )


def make_amendment(
    amendment_id: int,
    saleid: str,
    amount="10.00",
    day="1",
    product="001",
    voided=False,
    minute=0,
) -> tuple:
    return (
        amendment_id,
        saleid,
        amount,
        "1",
        "10",
        day,
        product,
        voided,
        BASE_TIMESTAMP + timedelta(minutes=minute),
    )


def make_arrow_table(table: Table, rows: Sequence[tuple]) -> pa.Table:
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in table.columns.items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(table.columns, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, table: Table, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def make_star(
    spark, sales, calendar=None, products=PRODUCT_ROWS, stores=STORE_ROWS, strict=False
) -> Star:
    table_rows = zip(
        (SALES, CALENDAR, PRODUCTS, STORES),
        (sales, calendar or calendar_rows(), products, stores),
    )
    return Star(
        *(make_df(spark, table, rows) for table, rows in table_rows), strict=strict
    )


def append_rows(data_dir: Path | str, table: Table, rows: Sequence[tuple]) -> Path:
    """Append rows to a table in ``data_dir`` as a new Parquet file."""
    path = Path(table.path(str(data_dir))) / f"{uuid.uuid4().hex}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), path.with_name(".incoming"))
    return path.with_name(".incoming").rename(path)


def write_tables(data_dir: Path, **rows: Sequence[tuple]) -> str:
    """Write all input tables. Omitted dimensions get small defaults; other omitted tables are empty."""
    rows = {
        CALENDAR.name: calendar_rows(),
        PRODUCTS.name: PRODUCT_ROWS,
        STORES.name: STORE_ROWS,
        **rows,
    }
    for table in INPUT_TABLES:
        append_rows(data_dir, table, rows.get(table.name, []))
    return str(data_dir)


def read_json_files(directory: Path) -> dict[Path, list[dict]]:
    """Read each JSON Lines file under ``directory`` without Spark and return the documents by path."""
    return {
        path: [json.loads(line) for line in path.read_bytes().splitlines()]
        for path in directory.rglob("*.json")
    }


def read_json_documents(directory: Path) -> list[dict]:
    return [
        document
        for documents in read_json_files(directory).values()
        for document in documents
    ]
