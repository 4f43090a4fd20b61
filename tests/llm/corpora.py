"""Builders for small test corpora. All texts, URLs and labels are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
_OTHER_SCHEMAS = {
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "pages": pa.schema({"page_id": pa.int64(), "url": pa.string()}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
    "conversations": pa.schema(
        {
            "conv_id": pa.int64(),
            "turn": pa.int64(),
            "role": pa.string(),
            "text": pa.string(),
        }
    ),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "One",
    "two  WORDS ",
    "É é İ ß ǅ",
    "no\u00a0break\u2003wide\x85next\x1cfield",
    "nul\0inside \\ and \u2581 mark",
    "😀 漢字かな e\u0301 \u0301x",
    "12 345 --- !!!",
    "<|endoftext|> a<|startoftext|>b </s> <unk> <0x41>",
    "line\nline\n\n\n \n \nline\r\nline",
    "ha " * 120,
]

# Intermediate column names used by the operators, plus some names that need quoting.
CONFLICTING_COLUMNS = [
    *(
        "words",
        "lines",
        "windows",
        "count",
        "salt",
        "salts",
        "row_key",
        "component",
        "fingerprint",
        "parent",
    ),
    *(
        "starts",
        "ends",
        "text_digest",
        "guess",
        "encoding",
        "token",
        "regex",
        "carried_0",
        "right_host",
        "a.b",
        "c`d",
    ),
]


def reference_split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(
    seed: object, num_words: int, alphabet: str = "abcdefghiklmnoprstu"
) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def make_document_table(rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from ``(doc_id, text)`` rows with optional ``lang`` and ``source`` fields."""
    records = (
        {"lang": "en", "source": "site", **dict(zip(DOCUMENT_SCHEMA.names, row))}
        for row in rows
    )
    return pa.Table.from_pylist(
        [{**row, "n_chars": len(row["text"] or "")} for row in records], DOCUMENT_SCHEMA
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_document_table(rows))


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns that may cause name collisions, each with its own name as its value."""
    return df.select(
        "*", *(lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns))
    )


def assert_columns_preserved(rows: list[dict], *extra_columns: str) -> None:
    assert rows and all(
        row[name] == name
        for row in rows
        for name in (*CONFLICTING_COLUMNS, *extra_columns)
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def write_corpus(
    data_dir: Path, docs: Iterable[Sequence] = (), **other_tables: Iterable[Sequence]
) -> str:
    pq.write_table(make_document_table(docs), data_dir / "documents.parquet")
    for name, schema in _OTHER_SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in other_tables.get(name, ())]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)
