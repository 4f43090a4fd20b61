"""Split text into words on ASCII whitespace. A null text has no words."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all
from xxhash import xxh64_intdigest

from tillbook.llm.batches import (
    split_at_offsets,
    flatten_to_bytes,
    lengths_to_offsets,
    concat_ranges,
)

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
HASH_SEED = 42

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def split_words(text: Column | str) -> Column:
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD), 0)


class WordBatch:
    """The words of a batch of texts within a task, indexed consecutively across the batch.

    Text ``i`` has ``counts[i]`` words, starting at index ``firsts[i]``. ``sizes`` holds word lengths in bytes.
    """

    def __init__(self, texts: pa.Array):
        raw_bytes, text_offsets = flatten_to_bytes(texts, after=b" ")
        is_space = _IS_SPACE[raw_bytes]
        word_bounds = np.flatnonzero(np.diff(is_space, prepend=True))
        starts, ends = word_bounds[::2], word_bounds[1::2]
        text_bounds = np.searchsorted(starts, text_offsets)
        self.firsts = text_bounds[:-1]
        self.counts = np.diff(text_bounds)
        self.sizes = ends - starts

        is_space[ends] = False
        normalized = raw_bytes[~is_space]
        self._offsets = lengths_to_offsets(self.sizes + 1)
        normalized[self._offsets[1:] - 1] = ord(" ")
        self._spaced = normalized.tobytes()

    def starts(self, length: int) -> np.ndarray:
        """Return the start index of every n-gram of ``length`` words that lies within a single text."""
        return concat_ranges(self.firsts, np.maximum(self.counts - length + 1, 0))

    def hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return the XXH64 hash of each n-gram, with its words joined by single spaces."""
        normalized = self._spaced
        spans = zip(
            memoryview(self._offsets[starts]),
            memoryview(self._offsets[starts + lengths] - 1),
        )
        digests = (
            xxh64_intdigest(normalized[start:end], HASH_SEED) for start, end in spans
        )
        return np.fromiter(digests, np.uint64, len(starts))

    def symbols(self) -> np.ndarray:
        """Dictionary-encode the words, so that two words share an id if and only if they are equal."""
        return (
            split_at_offsets(self._spaced, self._offsets)
            .dictionary_encode()
            .indices.to_numpy()
        )
