"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Spark computes document frequencies over all labelled documents and vectorizes a bounded sample.
Weights are fitted with follow-the-regularised-leader (FTRL) under L1 and L2 penalties, and
probabilities are calibrated by temperature scaling on a held-out part of the sample.
"""

import sys
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    create_map,
    explode,
    isnotnull,
    lit,
    struct,
    substring,
    when,
)

from tillbook.llm.batches import make_chunked_udf, lengths_to_offsets, split_batches
from tillbook.llm.frames import AliasedFrame, deterministic_uniform, distribute_package
from tillbook.llm.softmax import (
    Ftrl,
    Vectors,
    fit_temperature,
    fit_weights,
    log_softmax,
)
from tillbook.sources.scratch import save_table

UNDETERMINED = "und"
MAX_LANGUAGES = 500
_MAX_NGRAM_LENGTH = 3
_FEATURE_BITS = 18
_NUM_FEATURES = 1 << _FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CALIBRATION_FRACTION = 0.2
# Training texts are augmented with excerpts of these character lengths so the model also handles short texts.
_EXCERPT_LENGTHS = (8, 16, 40)


class LanguageModel(NamedTuple):
    """``weights`` has one row per language. Feature ``f`` maps to column ``columns[f]``; unused features share column 0."""

    languages: list[str]
    idf: np.ndarray
    columns: np.ndarray
    weights: np.ndarray
    temperature: float

    def logits(self, texts: pa.Array) -> np.ndarray:
        vectors = tf_idf(texts, self.idf)
        return (
            vectors._replace(features=self.columns[vectors.features]).times(
                self.weights
            )
            / self.temperature
        )

    def predict(self, texts: pa.Array) -> pa.Array:
        probabilities = np.exp(log_softmax(self.logits(texts)))
        predictions = pa.array(self.languages).take(probabilities.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [predictions, probabilities.max(axis=1)], ["lang_pred", "score"]
        )


def fit_language_model(
    documents: DataFrame, max_training_rows: int = 10_000, settings: Ftrl = Ftrl()
) -> LanguageModel | None:
    """Fit a model on documents with a non-null ``lang`` and a letter in ``text``. Return None if there are none.

    Document frequencies are computed over all such documents. Weights are fitted on at most
    ``max_training_rows`` distinct full texts: half are allocated equally across languages, half in proportion
    to document count. The model has at most 2**18 weights for each of at most ``MAX_LANGUAGES`` languages.
    """
    distribute_package(documents.sparkSession)
    labelled = documents.select("text", "lang").filter(
        isnotnull("lang") & _has_letter()
    )
    lang_counts = dict(
        labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"the documents have more than {MAX_LANGUAGES} languages")
    sample = (
        _sample_training_texts(labelled, lang_counts, max_training_rows)
        if lang_counts
        else None
    )
    if sample is None or sample.isEmpty():
        return None
    idf = _compute_idf(labelled, sum(lang_counts.values()))
    weights = fit_weights(
        _vectorize_examples(sample.filter("NOT aside"), idf),
        len(lang_counts),
        _NUM_FEATURES,
        settings,
    )
    is_used = weights.any(axis=0)
    columns = (np.cumsum(is_used) * is_used).astype(np.int32)
    model = LanguageModel(
        sorted(lang_counts),
        idf,
        columns,
        np.pad(weights[:, is_used], ((0, 0), (1, 0))),
        temperature=1.0,
    )
    return _calibrate_model(model, sample.filter("aside"))


def identify_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full ``text``, and its probability as ``score``.

    Ties are broken by lexicographic order of language. Texts that are null or contain no letters
    get ``und`` and a score of 0, as do all texts when ``model`` is None.
    """
    distribute_package(documents.sparkSession)
    aliased = AliasedFrame(documents, text="text")
    prediction = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    if model is not None:
        predict_udf = make_chunked_udf(model.predict, "lang_pred string, score double")
        prediction = when(_has_letter(), predict_udf("text")).otherwise(prediction)
    return aliased.restore(
        aliased.rows.withColumn("guess", prediction).select("*", "guess.*"),
        "lang_pred",
        "score",
    )


def count_ngrams(texts: pa.Array) -> Vectors:
    """Count hashed n-grams per text in a chunk, folding case and collapsing runs of non-letters into one separator."""
    padded = [
        f" {text.decode(errors='replace')} "
        for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ]
    offsets = lengths_to_offsets([len(text) for text in padded])
    code_points = _case_folding_table()[
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    ]
    keep_mask = (code_points | np.roll(code_points, 1)) > 0
    keep_mask[offsets[:-1]] = True
    text_prefixes = np.arange(len(texts) + 1, dtype=np.uint32) << _FEATURE_BITS
    code_points = code_points[keep_mask] + 1
    key_prefixes = np.repeat(text_prefixes[:-1], np.diff(offsets))[keep_mask]

    keys = []
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for shift in range(_MAX_NGRAM_LENGTH):
        hashes = (
            hashes[:-1] ^ hashes[:-1] >> 15 ^ code_points[shift:]
        ) * _HASH_MULTIPLIER
        within_text = key_prefixes[shift:] == key_prefixes[: len(hashes)]
        keys.append(
            (key_prefixes[shift:] | hashes >> (32 - _FEATURE_BITS))[within_text]
        )
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return Vectors(
        np.searchsorted(unique_keys, text_prefixes),
        (unique_keys % _NUM_FEATURES).astype(np.int32),
        counts.astype(np.float32),
    )


def tf_idf(texts: pa.Array, idf: np.ndarray) -> Vectors:
    """Return L2-normalised TF-IDF vectors with sublinear (logarithmic) term frequencies."""
    counts = count_ngrams(texts)
    values = (1 + np.log(counts.values)) * idf[counts.features]
    norms = np.sqrt(np.add.reduceat(np.square(values), counts.offsets[:-1]))
    return counts._replace(values=values / np.repeat(norms, np.diff(counts.offsets)))


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


@cache
def _case_folding_table() -> np.ndarray:
    """Map letters and combining marks to their lowercase code point, and all other characters to zero."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (
            ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else 0
            for c in characters
        ),
        np.uint32,
    )


def _compute_idf(labelled: DataFrame, num_documents: int) -> np.ndarray:
    partial_counts = labelled.select("text").mapInArrow(
        _count_document_frequencies, "feature bigint, documents bigint"
    )
    counts = (
        partial_counts.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    frequencies = np.bincount(
        counts["feature"].to_numpy(), counts["documents"].to_numpy(), _NUM_FEATURES
    )
    return (1 + np.log((1 + num_documents) / (1 + frequencies))).astype(np.float32)


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_NUM_FEATURES, np.int64)
    for batch in split_batches(batches):
        counts += np.bincount(
            count_ngrams(batch["text"]).features, minlength=_NUM_FEATURES
        )
    yield pa.record_batch(
        {"feature": np.flatnonzero(counts), "documents": counts[counts > 0]}
    )


def _sample_training_texts(
    labelled: DataFrame, lang_counts: dict[str, int], limit: int
) -> DataFrame:
    """Sample distinct texts in hash order. Only languages with enough documents get calibration rows (``aside``)."""
    lang_count = create_map(
        *(lit(item) for entry in lang_counts.items() for item in entry)
    )[col("lang")]
    sample_key = deterministic_uniform("text", "lang") / (
        limit / 2 / sum(lang_counts.values())
        + limit / 2 / len(lang_counts) / lang_count
    )
    is_calibration = (
        deterministic_uniform("text", lit("calibration")) < _CALIBRATION_FRACTION
    ) & (lang_count * _CALIBRATION_FRACTION >= 2)
    label = array_position(lit(sorted(lang_counts)), col("lang")) - 1
    # Oversample by 2x to allow for duplicates. Only the sample keys are shuffled to a single task, never the texts.
    oversampled = save_table(
        labelled.filter(sample_key < 2)
        .distinct()
        .withColumns({"turn": sample_key, "label": label, "aside": is_calibration})
    )
    cutoff = (
        oversampled.select("turn")
        .orderBy("turn")
        .limit(limit)
        .agg(F.max("turn"))
        .first()[0]
    )
    return oversampled.filter(col("turn") <= cutoff).select("text", "label", "aside")


def _vectorize_examples(sample: DataFrame, idf: np.ndarray) -> DataFrame:
    """Compute TF-IDF vectors for the sampled texts and their excerpts."""

    def vectorize(texts: pa.Array) -> pa.Array:
        offsets, *flat_arrays = tf_idf(texts, idf)
        list_arrays = [
            pa.ListArray.from_arrays(offsets, array) for array in flat_arrays
        ]
        return pa.StructArray.from_arrays(list_arrays, ["features", "values"])

    excerpts = [
        substring(
            "text",
            (deterministic_uniform("text", lit(length)) * F.length("text")).cast("int")
            + 1,
            length,
        )
        for length in _EXCERPT_LENGTHS
    ]
    vector = make_chunked_udf(vectorize, "features array<int>, values array<float>")(
        "text"
    )
    texts = sample.select(
        "label", explode(F.array("text", *excerpts)).alias("text")
    ).filter(_has_letter())
    return texts.withColumn("vector", vector).select(
        "label", deterministic_uniform("label", "text").alias("turn"), "vector.*"
    )


def _calibrate_model(model: LanguageModel, calibration_set: DataFrame) -> LanguageModel:
    logits_udf = make_chunked_udf(
        lambda texts: pa.array(list(model.logits(texts))), "array<double>"
    )
    scored = calibration_set.select(
        "label", logits_udf("text").alias("logits")
    ).toArrow()
    logit_matrix = (
        pc.list_flatten(scored["logits"]).to_numpy().reshape(-1, len(model.languages))
    )
    return model._replace(
        temperature=fit_temperature(logit_matrix, scored["label"].to_numpy())
    )
