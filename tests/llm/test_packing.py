"""Test sequence packing against direct tokenizer output, and best-fit packing against a list-based reference."""

import math
import random
import struct
import zlib
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, repeat
from tokenizers import Tokenizer

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    collect_dicts,
    with_conflicting_columns,
)
from tillbook.llm import jobs
from tillbook.llm.packing import Piece, pack_best_fit, pack_documents
from tillbook.llm.token_ids import Encoder


def reference_pieces(rows, tokenizer_file, size):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        yield from (
            (doc_id, start // size, start, ids[start : start + size])
            for start in range(0, len(ids), size)
        )


@pytest.mark.parametrize("limit", [1, 3, 50])
def test_bitset_best_fit_matches_list_based_reference(limit):
    lengths = random.Random(limit).choices(range(1, 101), k=500)
    open_loads, closed_loads = [], []
    for length in lengths:
        load = max((load for load in open_loads if load + length <= 100), default=0)
        if load:
            open_loads.remove(load)
        if load + length == 100:
            closed_loads.append(100)
            continue
        if len(open_loads) == limit:
            closed_loads.append(open_loads.pop(open_loads.index(max(open_loads))))
        open_loads.append(load + length)
    bins = list(
        pack_best_fit(
            (Piece(n, 0, 0, length, b"") for n, length in enumerate(lengths)),
            100,
            limit,
        )
    )
    assert [
        sum(piece.length for piece in pieces) for pieces in bins
    ] == closed_loads + sorted(open_loads, reverse=True)
    assert sorted(piece.doc_id for pieces in bins for piece in pieces) == list(
        range(500)
    )


def test_job_packs_each_token_once_with_near_optimal_sequence_count(spark, medium_dir):
    rows = collect_rows(jobs.DOCUMENTS.read(spark, medium_dir).select("doc_id", "text"))
    pieces = reference_pieces(
        rows, jobs.resolve_tokenizer_path(jobs.PACKING_TOKENIZER), 2048
    )
    expected = [
        (*piece_key, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for *piece_key, ids in pieces
    ]
    actual = jobs.packed_pieces(spark, medium_dir).orderBy("offset").collect()
    assert_same_rows([tuple(row[:5]) for row in actual], expected)
    sequence_lengths = defaultdict(int)
    for row in actual:
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= 2048 and len(
        sequence_lengths
    ) <= 1.005 * math.ceil(sum(sequence_lengths.values()) / 2048)


@pytest.mark.parametrize("tokenizer", [jobs.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip_through_written_sequences(
    spark, tmp_path, tokenizer
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join("a" * count) for count in (62, 63, 64)),
        random_text("long", 20_000),
        "x" * 3000,
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "One"), (3, "another")]
    tokenizer_path = jobs.resolve_tokenizer_path(tokenizer)
    docs = with_conflicting_columns(documents(spark, rows), "ids", "pieces")
    pack_documents(
        docs,
        tokenizer_path,
        sequence_length=64,
        open_bins=4,
        output=str(tmp_path / "out"),
    )
    actual = [
        (
            piece["doc_id"],
            piece["piece"],
            piece["start"],
            row["ids"][piece["offset"] :][: piece["length"]],
        )
        for row in collect_dicts(spark.read.parquet(str(tmp_path / "out")))
        for piece in row["pieces"]
    ]
    assert_same_rows(actual, list(reference_pieces(rows, tokenizer_path, 64)))


@pytest.mark.parametrize(("words", "tasks"), [(1, 1), (5000, 4)])
def test_few_documents_share_one_partition_only_when_short(
    spark, monkeypatch, words, tasks
):
    monkeypatch.setattr("tillbook.llm.packing._LEAST_TASK_BYTES", 10_000)
    docs = (
        spark.range(4, numPartitions=4)
        .toDF("doc_id")
        .withColumn("text", repeat(lit("a "), words))
    )
    assert (
        len(
            pack_documents(
                docs, jobs.resolve_tokenizer_path(jobs.PACKING_TOKENIZER)
            ).inputFiles()
        )
        == tasks
    )


def test_token_ids_stay_correct_across_word_cache_evictions(monkeypatch):
    monkeypatch.setattr("tillbook.llm.token_ids._REMEMBERED_BYTES", 300_000)
    tokenizer = Tokenizer.from_file(jobs.resolve_tokenizer_path(jobs.PACKING_TOKENIZER))
    encoder = Encoder(tokenizer.to_str())
    for batch_index in range(30):
        texts = [
            random_text(batch_index % 3, 20),
            "",
            random_text(-batch_index, batch_index * 3),
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == [
            tokenizer.encode(text).ids for text in texts
        ]
