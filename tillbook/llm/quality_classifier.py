"""Document quality classifier using gradient-boosted trees on full-text statistics."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from tillbook.llm.batches import (
    flatten_to_bytes,
    make_chunked_udf,
    lengths_to_parent_indices,
)
from tillbook.llm.boosting import BoostingParams, Forest, fit_forest
from tillbook.llm.frames import AliasedFrame, deterministic_uniform, distribute_package
from tillbook.llm.words import WordBatch
from tillbook.operators.joins import broadcast_if_small
from tillbook.sources.scratch import save_table

# The fraction of a text's bytes in each class is a feature. All remaining bytes form one extra class.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" ",
    b"\n",
    b".",
    b",;:",
    b"!?",
    b"#*$%&|<>",
)
_SHORT_WORD_BYTES = 3
_LONG_WORD_BYTES = 16
_NGRAM_SIZES = (2, 3, 8)
_NGRAM_HASH_BITS = 40
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 50_000,
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Train on at most ``max_training_rows`` labelled documents, sampled by a hash of their id.

    ``labels`` has ``doc_id`` and ``label`` columns, with 1 for good and 0 for bad. Other label values,
    null ids and labels with no matching document are ignored. Multiple labels for an id are averaged,
    and duplicate rows count once. Only the sample's statistics are collected to the driver. With no
    labels, the model scores every document 0.5.
    """
    distribute_package(documents.sparkSession)
    mean_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    matched_labels = save_table(
        mean_labels.join(documents.select("doc_id").distinct(), "doc_id")
    )
    # Downsample first so that the input to the final top-k merge does not grow with the number of tasks.
    downsampled = matched_labels.filter(
        deterministic_uniform("doc_id")
        < 1.1 * max_training_rows / max(matched_labels.count(), 1)
    )
    sampled_labels = save_table(
        downsampled.orderBy(deterministic_uniform("doc_id")).limit(max_training_rows)
    )

    features_udf = make_chunked_udf(
        lambda texts: pa.array(list(extract_text_features(texts))), "array<double>"
    )
    labelled = documents.select("doc_id", "text").join(
        broadcast_if_small(sampled_labels), "doc_id"
    )
    features_df = labelled.select(
        "doc_id", "label", features_udf("text").alias("figures")
    )
    sample = (
        features_df.groupBy("doc_id", "label")
        .agg(F.min("figures").alias("figures"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        pc.list_flatten(sample["figures"])
        .to_numpy()
        .reshape(len(sample), -1 if len(sample) else 0)
    )
    return fit_forest(features, sample["label"].to_numpy(), params)


def score_quality(documents: DataFrame, model: Forest) -> DataFrame:
    """Add ``score`` (the probability that the document is good) and ``predicted`` (1 if score >= 0.5, else 0).

    The score depends only on ``text``, so identical texts get identical scores. Null text is treated as empty.
    """
    distribute_package(documents.sparkSession)
    aliased = AliasedFrame(documents, text="text")
    score_udf = make_chunked_udf(
        lambda texts: pa.array(model.probabilities(extract_text_features(texts))),
        "double",
    )
    # Mark the UDF nondeterministic so that filtering on the score does not make Spark evaluate it twice.
    scored = aliased.rows.withColumn("score", score_udf.asNondeterministic()("text"))
    return aliased.restore(
        scored.withColumn("predicted", (col("score") >= 0.5).cast("int")),
        "score",
        "predicted",
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text: its length and its byte, word, repeated n-gram and line statistics."""
    words = WordBatch(texts)
    return np.column_stack(
        [
            *_extract_byte_features(texts),
            *_extract_word_features(words),
            *_extract_line_features(texts, words),
        ]
    )


def _extract_byte_features(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = flatten_to_bytes(texts)
    sizes = np.diff(offsets)
    histogram = np.bincount(
        lengths_to_parent_indices(sizes) * 256 + data, minlength=256 * len(texts)
    ).reshape(-1, 256)
    class_counts = [
        histogram[:, list(byte_class)].sum(axis=1) for byte_class in _BYTE_CLASSES
    ]
    return [
        sizes,
        *(
            _safe_ratio(count, sizes)
            for count in (*class_counts, sizes - sum(class_counts))
        ),
    ]


def _extract_word_features(words: WordBatch) -> list[np.ndarray]:
    n_texts = len(words.counts)
    text_indices = lengths_to_parent_indices(words.counts)
    word_ids = words.symbols().astype(np.uint64)
    bigram_starts = words.starts(2)
    totals = [
        np.bincount(text_indices, words.sizes, n_texts),
        np.bincount(text_indices, words.sizes <= _SHORT_WORD_BYTES, n_texts),
        np.bincount(text_indices, words.sizes >= _LONG_WORD_BYTES, n_texts),
        np.bincount(
            text_indices[bigram_starts],
            word_ids[bigram_starts] == word_ids[bigram_starts + 1],
            n_texts,
        ),
        *_count_repeats(text_indices, word_ids, n_texts),
    ]
    for ngram_size in _NGRAM_SIZES:
        starts = words.starts(ngram_size)
        ngram_hashes = np.zeros(len(starts), np.uint64)
        for offset in range(ngram_size):
            ngram_hashes = (ngram_hashes + word_ids[starts + offset]) * _HASH_MULTIPLIER
        totals.append(
            _count_repeats(
                text_indices[starts], ngram_hashes >> (64 - _NGRAM_HASH_BITS), n_texts
            )[0]
        )
    return [words.counts, *(_safe_ratio(total, words.counts) for total in totals)]


def _extract_line_features(texts: pa.Array, words: WordBatch) -> list[np.ndarray]:
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    non_empty = pc.binary_length(lines.flatten()).to_numpy() > 0
    text_indices = lengths_to_parent_indices(lines.value_lengths().to_numpy())[
        non_empty
    ]
    line_ids = lines.flatten().dictionary_encode().indices.to_numpy()[non_empty]
    n_lines = np.bincount(text_indices, minlength=len(texts))
    return [
        _safe_ratio(words.counts, n_lines),
        _safe_ratio(_count_repeats(text_indices, line_ids, len(texts))[0], n_lines),
    ]


def _count_repeats(
    text_indices: np.ndarray, items: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the number of items that duplicate an earlier one and the highest item frequency."""
    keys, counts = np.unique(
        text_indices << _NGRAM_HASH_BITS | items.astype(np.int64), return_counts=True
    )
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_counts, keys >> _NGRAM_HASH_BITS, counts)
    return np.bincount(keys >> _NGRAM_HASH_BITS, counts - 1, n_texts), max_counts


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
