"""N-best encoding and decoding of text with a SentencePiece vocabulary.

Text is pre-tokenized into *words* at boundaries that no piece can span, such as before a space. A
text's lattice is the concatenation of its word lattices, so each distinct word in a batch needs only
one forward pass. The n best paths can differ from the best path only in the n - 1 words where
deviating costs least, so the backward search is restricted to those words.
"""

from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    coalesce,
    concat,
    flatten,
    make_valid_utf8,
    size,
    transform,
    zip_with,
)
from sentencepiece import SentencePieceProcessor

from tillbook.llm.batches import (
    split_at_offsets,
    flatten_to_bytes,
    make_chunked_udf,
    lengths_to_offsets,
    concat_ranges,
)
from tillbook.llm.frames import AliasedFrame, distribute_package
from tillbook.llm.lattice import SCORE_UNIT, Lattice, Vocabulary

# SentencePiece represents a space with this character.
_SPACE_MARK = "\u2581"
_EDIT_SCHEMA = "struct<start int, length int, ids array<int>>"
_ALTERNATIVE_SCHEMA = f"struct<score double, edits array<{_EDIT_SCHEMA}>>"
_ENCODING_SCHEMA = f"ids array<int>, score double, alternatives array<{_ALTERNATIVE_SCHEMA}>, round_trip boolean"
_EDIT_TYPE = pa.struct(
    {"start": pa.int32(), "length": pa.int32(), "ids": pa.list_(pa.int32())}
)
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "edits": pa.list_(_EDIT_TYPE)})
)


def load_vocabulary(model_file: str) -> Vocabulary:
    """Load the pieces and scores of a SentencePiece model, which must have byte fallback.

    Unigram model scores are log-probabilities. BPE model scores are integers that only rank the
    pieces, so they are converted to Zipf log-probabilities by rank. The best path is then a valid
    segmentation, but may differ from the one produced by applying the BPE merges.
    """
    model = SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    is_special = [
        model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in ids
    ]
    pieces = [
        (
            b""
            if is_special[i]
            else model.id_to_piece(i).replace(_SPACE_MARK, " ").encode()
        )
        for i in ids
    ]
    if not all(map(model.is_byte, byte_ids)):
        raise ValueError(f"{model_file} lacks byte fallback")
    for byte, i in enumerate(byte_ids):
        pieces[i] = bytes([byte])

    scores = np.array([model.get_score(i) for i in ids])
    scores[byte_ids] = scores[is_special] = scores.min() - 1
    if np.array_equal(scores, scores.round()):
        weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
        scores = np.log(weights / weights.sum())
    return Vocabulary(pieces, scores, byte_ids)


def encode(documents: DataFrame, vocabulary: Vocabulary, n_best: int = 1) -> DataFrame:
    """Add the most likely token ``ids`` for the full ``text``, their log-probability ``score``, and ``alternatives``.

    ``alternatives`` holds up to ``n_best - 1`` next-best segmentations, best first, with ties broken
    deterministically. Each has a ``score`` and the ``edits`` that ``apply_edits`` expands into its ids.
    A space is prepended to the text; no other normalization is applied. The ids are decoded
    immediately, and ``round_trip`` records whether the result matches the text. Empty text has no ids
    and a score of 0. Null text has null ids, score and alternatives, and decodes to null.
    """
    if n_best < 1:
        raise ValueError("n_best must be positive")
    distribute_package(documents.sparkSession)
    aliased = AliasedFrame(documents, text="text")
    encode_udf = make_chunked_udf(
        partial(segment, vocabulary=vocabulary, n_best=n_best), _ENCODING_SCHEMA
    )
    encoded = aliased.rows.withColumn(
        "encoding", encode_udf(make_valid_utf8("text"))
    ).select("*", "encoding.*")
    return aliased.restore(encoded, "ids", "score", "alternatives", "round_trip")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``text`` column decoded from ``ids``. A null array decodes to null.

    Null, unknown and control ids are skipped. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    distribute_package(encoded.sparkSession)
    aliased = AliasedFrame(encoded, ids="ids")
    text = make_valid_utf8(
        make_chunked_udf(partial(spell, vocabulary=vocabulary), "binary")("ids").cast(
            "string"
        )
    )
    return aliased.restore(aliased.rows.withColumn("text", text), "text")


def apply_edits(ids: Column, edits: Column) -> Column:
    """Reconstruct an alternative's ids. Each edit replaces ``length`` ids from ``start`` (0-based) with its own."""
    span_starts = array_prepend(
        transform(edits, lambda edit: edit.start + edit.length), 0
    )
    span_ends = array_append(edits.start, size(ids))
    unchanged = zip_with(
        span_starts, span_ends, lambda start, end: F.slice(ids, start + 1, end - start)
    )
    return flatten(
        zip_with(
            unchanged, edits.ids, lambda old, new: concat(old, coalesce(new, array()))
        )
    )


def segment(texts: pa.Array, vocabulary: Vocabulary, n_best: int) -> pa.Array:
    """Encode a batch of texts, returning one encoding struct per text."""
    words, text_offsets = _pretokenize(texts, vocabulary)
    dict_encoded = words.dictionary_encode()
    lattice = Lattice(dict_encoded.dictionary, vocabulary)
    word_ids = dict_encoded.indices.to_numpy()
    lengths = np.diff(lattice.offsets)[word_ids]
    id_offsets = lengths_to_offsets(lengths)
    flat_ids = lattice.ids[concat_ranges(lattice.offsets[word_ids], lengths)]
    null_mask = texts.is_null()
    ids = pa.ListArray.from_arrays(id_offsets[text_offsets], flat_ids, mask=null_mask)
    scores = np.diff(lengths_to_offsets(lattice.scores[word_ids])[text_offsets])
    alternatives = [
        _build_alternatives(
            lattice,
            word_ids[start:end],
            id_offsets[start:end] - id_offsets[start],
            score,
            n_best - 1,
        )
        for start, end, score in zip(
            text_offsets[:-1], text_offsets[1:], scores.tolist()
        )
    ]
    fields = {
        "ids": ids,
        "score": pc.if_else(null_mask, None, scores * SCORE_UNIT),
        "alternatives": pa.array(alternatives, _ALTERNATIVES_TYPE, mask=null_mask),
        "round_trip": pc.equal(
            spell(ids, vocabulary), texts.cast(pa.binary())
        ).fill_null(True),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def spell(rows: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Decode each list of ids to bytes, stripping the leading space added during encoding."""
    pieces = vocabulary.bytes_of(rows.flatten().fill_null(-1).to_numpy())
    offsets = lengths_to_offsets(rows.value_lengths().fill_null(0).to_numpy())
    texts = pc.binary_join(
        pa.ListArray.from_arrays(offsets, pieces, mask=rows.is_null()), b""
    )
    return pc.if_else(
        pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, b""), texts
    )


def _pretokenize(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, returning a flat word array and each text's offset into it."""
    non_empty = pc.binary_length(texts).fill_null(0).to_numpy() > 0
    data, offsets = flatten_to_bytes(texts.filter(non_empty), before=b" ")
    is_word_start = np.append(vocabulary.word_starts(data), True)
    is_word_start[offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    return (
        split_at_offsets(data, word_offsets),
        np.searchsorted(word_offsets, offsets)[lengths_to_offsets(non_empty)],
    )


def _build_alternatives(
    lattice: Lattice, word_ids: np.ndarray, starts: np.ndarray, score: int, limit: int
) -> list[tuple]:
    if not limit or not len(word_ids):
        return []
    positions = np.sort(np.argsort(lattice.regrets[word_ids], kind="stable")[:limit])
    candidates, starts = word_ids[positions].tolist(), starts[positions].tolist()
    (best_score, best_path), *alternatives = islice(
        lattice.best_paths(candidates), limit + 1
    )
    return [
        (
            (score - best_score + path_score) * SCORE_UNIT,
            [
                (start, len(old), new)
                for start, old, new in zip(starts, best_path, path)
                if new != old
            ],
        )
        for path_score, path in alternatives
    ]
