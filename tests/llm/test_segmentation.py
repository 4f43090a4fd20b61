"""Test n-best segmentation against exhaustive enumeration, and round trips with a real vocabulary."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array_prepend, col, explode_outer, md5, transform
from sentencepiece import SentencePieceProcessor

from tests.compare import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    random_text,
    collect_dicts,
    with_conflicting_columns,
)
from tillbook.llm import jobs
from tillbook.llm.lattice import Vocabulary
from tillbook.llm.segmentation import (
    apply_edits,
    decode,
    encode,
    load_vocabulary,
    segment,
)

# A synthetic vocabulary with many tied scores. Its token IDs start after the 256 byte tokens.
SCORES = {
    " ": -2,
    "  ": -3,
    " a": -2,
    "a": -1,
    "b": -1.5,
    "aa": -2,
    "ab": -2.25,
    "aba": -3,
    " ab": -4,
    "bé": -5,
}
SCORES["b a"] = -3.5
TOY_VOCABULARY = Vocabulary(
    [*(bytes([byte]) for byte in range(256)), *map(str.encode, SCORES)],
    [*[-9] * 256, *SCORES.values()],
    range(256),
)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(jobs.resolve_tokenizer_path(jobs.PIECE_MODEL))


def enumerate_segmentations(text):
    if not text:
        return {(): 0}
    prefixes = [
        ((token_id,), SCORES[piece], len(piece))
        for token_id, piece in enumerate(SCORES, 256)
        if text.startswith(piece)
    ]
    if text[0] not in SCORES:
        prefixes.append((tuple(text[0].encode()), -9 * len(text[0].encode()), 1))
    return {
        ids + suffix_ids: score + suffix_score
        for ids, score, length in prefixes
        for suffix_ids, suffix_score in enumerate_segmentations(text[length:]).items()
    }


def reference_apply_edits(ids, edits):
    ids = list(ids)
    for edit in reversed(edits):
        ids[edit["start"] : edit["start"] + edit["length"]] = edit["ids"]
    return tuple(ids)


@settings(deadline=None, max_examples=200, database=None)
@given(
    st.lists(st.text("aab é", max_size=14), min_size=1, max_size=4), st.integers(1, 12)
)
def test_n_best_matches_exhaustive_enumeration(texts, n_best):
    for text, result in zip(
        texts, segment(pa.array(texts), TOY_VOCABULARY, n_best).to_pylist()
    ):
        scores_by_path = enumerate_segmentations(text and f" {text}")
        alternatives = [
            (reference_apply_edits(result["ids"], alt["edits"]), alt["score"])
            for alt in result["alternatives"]
        ]
        paths = [(tuple(result["ids"]), result["score"]), *alternatives]
        assert [score for _, score in paths] == sorted(
            scores_by_path.values(), reverse=True
        )[:n_best]
        assert (
            len(dict(paths)) == len(paths)
            and dict(paths).items() <= scores_by_path.items()
        )


def test_edge_case_rows_round_trip_for_all_alternatives(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        "One",
        "  indented\n\tcode  ",
        "a" * 5000,
        "漢字" * 200_000,
        random_text("long", 400_000),
    ]
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "ids"
    )
    encoded_df = encode(docs.withColumn("sent", md5("text")), vocabulary, n_best=3)
    alternative_ids = transform(
        "alternatives", lambda alt: apply_edits(col("ids"), alt.edits)
    )
    paths_df = encoded_df.drop("text").withColumn(
        "ids", explode_outer(array_prepend(alternative_ids, col("ids")))
    )
    decoded_rows = collect_dicts(
        decode(paths_df, vocabulary).withColumns(
            {"text": md5("text"), "ids": F.hash("ids")}
        )
    )
    assert all(row["text"] == row["sent"] and row["round_trip"] for row in decoded_rows)
    assert len({row["ids"] for row in decoded_rows}) > 2 * len(texts)
    assert [row["score"] for row in decoded_rows[:2]] == [None, 0]
    assert_columns_preserved(decoded_rows)


def test_decode_handles_unknown_ids_and_invalid_utf8(spark, vocabulary):
    lead_byte_id, letter_id = (
        int(vocabulary.byte_ids[byte]) for byte in (0xC3, ord("x"))
    )
    rows = [([1, None, -4, 10**6, letter_id, 2],), ([lead_byte_id],), ([],), (None,)]
    decoded_df = decode(spark.createDataFrame(rows, "ids array<int>"), vocabulary)
    assert [row.text for row in decoded_df.collect()] == ["x", "\ufffd", "", None]


def test_sentencepiece_decodes_ids_and_never_scores_higher(
    spark, small_dir, vocabulary
):
    model = SentencePieceProcessor(
        model_file=jobs.resolve_tokenizer_path(jobs.PIECE_MODEL)
    )
    texts = dict(
        collect_rows(jobs.DOCUMENTS.read(spark, small_dir).select("doc_id", "text"))
    )
    segmentations = collect_dicts(jobs.piece_segmentations(spark, small_dir))
    assert len(segmentations) == len(texts)
    for row in segmentations:
        assert row["round_trip"] and model.decode(row["ids"]) == texts[row["doc_id"]]
        assert (
            vocabulary.scores[row["ids"]].sum()
            >= vocabulary.scores[model.encode(texts[row["doc_id"]])].sum()
        )
