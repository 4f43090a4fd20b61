"""Encode texts as token ids within a task, caching ids per word if the tokenizer encodes words independently."""

from collections import deque
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

_CACHE_SCHEMA = pa.schema({"word": pa.large_binary(), "ids": pa.list_(pa.int32())})
_REMEMBERED_BYTES = 56 << 20
# Fixed overhead charged per cached batch, so the size limit also bounds the number of batches.
_BATCH_BYTES = 64 << 10
# Synthetic text that checks whether a tokenizer encodes words regardless of context and discards whitespace.
_PROBE_TEXT = " It's  New York,\tcafé 12 34 .\n\n- of the\vend\f\r\n"


class Encoder:
    """A tokenizer with a FIFO cache of token ids per word, limited to a fixed number of bytes."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered = deque()
        probes = pa.array(
            [
                _PROBE_TEXT,
                *(
                    token.content
                    for token in self._tokenizer.get_added_tokens_decoder().values()
                ),
            ]
        )
        self._wordwise = self._by_word(probes) == self._one_by_one(probes)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token ids without adding special tokens. A null text gives an empty list."""
        return (self._by_word if self._wordwise else self._one_by_one)(
            texts.fill_null("")
        )

    def _one_by_one(self, texts: pa.Array) -> pa.ListArray:
        decoded = (
            text.decode(errors="replace")
            for text in texts.cast(pa.large_binary()).to_numpy(False)
        )
        encoded = (
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in decoded
        )
        return pa.array(map(tuple, encoded), pa.list_(pa.int32()))

    def _by_word(self, texts: pa.Array) -> pa.ListArray:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().cast(pa.large_binary()).dictionary_encode()
        ids = self._recall(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(word_lists.offsets), ids.values
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for distinct words, caching misses and evicting the oldest batches when full."""
        cache = pa.Table.from_batches(self._remembered, _CACHE_SCHEMA)
        positions = pc.index_in(cache["word"], value_set=words)
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_entries = pa.record_batch(
            [words.take(miss_indices), self._one_by_one(words.take(miss_indices))],
            _CACHE_SCHEMA,
        )
        self._remembered.append(new_entries)
        while (
            sum(batch.nbytes + _BATCH_BYTES for batch in self._remembered)
            > _REMEMBERED_BYTES
        ):
            self._remembered.popleft()
        ids = pa.concat_arrays(
            [*cache["ids"].filter(positions.is_valid()).chunks, new_entries["ids"]]
        )
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """Return one encoder per Python worker, so that later tasks reuse its word cache."""
    return Encoder(definition)
