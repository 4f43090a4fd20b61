"""Helpers for processing Arrow batches in bounded-size chunks within a task."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

CHUNK_BYTES = 1 << 20
# Per-row overhead added to the text size, so chunks of empty strings are also bounded.
_ROW_BYTES = 256


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Given list lengths, return the parent list index of each flattened element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def flatten_to_bytes(
    texts: pa.Array, before: bytes = b"", after: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each text in ``before`` and ``after``, and return the concatenated bytes and their offsets.

    Nulls are treated as empty strings.
    """
    before, after, empty = (
        pa.scalar(value, pa.large_binary()) for value in (before, after, b"")
    )
    joined = pc.binary_join_element_wise(
        before, texts.cast(pa.large_binary()).fill_null(empty), after, empty
    )
    offsets = lengths_to_offsets(pc.binary_length(joined).to_numpy())
    return np.frombuffer(joined.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


def split_at_offsets(
    data: np.ndarray | bytes | pa.Buffer, offsets: np.ndarray
) -> pa.Array:
    """Return a zero-copy binary array of the slices of ``data`` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_chunk_slices(values: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of about ``size`` text bytes or list items. Rows are never split."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    starts = lengths_to_offsets(
        length_func(values).fill_null(0).to_numpy() + _ROW_BYTES
    )[:-1]
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(starts // size)) + 1).tolist(),
        len(values),
    ]
    return (slice(start, end) for start, end in pairwise(boundaries))


def split_batches(
    batches: Iterable[pa.RecordBatch], text_column: str = "text"
) -> Iterator[pa.RecordBatch]:
    return (
        batch[chunk]
        for batch in batches
        for chunk in iter_chunk_slices(batch[text_column])
    )


def make_chunked_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, size: int = CHUNK_BYTES
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to its input one chunk at a time."""

    def apply(values: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(values[chunk]) for chunk in iter_chunk_slices(values, size)]
        )
        pa.default_memory_pool().release_unused()
        return results

    return arrow_udf(apply, return_type)


def group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start offset of each run of equal keys, then the final end offset. Comparison is null-safe."""
    codes = [
        batch[key].dictionary_encode(null_encoding="encode").indices.to_numpy()
        for key in keys
    ]
    boundaries = np.flatnonzero(np.diff(codes, axis=1).any(axis=0)) + 1
    return np.concatenate([[0], boundaries, [batch.num_rows]])


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], min_rows: int = 1
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``keys`` so that no group spans batches. The caller must bound the group size."""
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= min_rows:
            combined = pa.concat_batches(pending)
            last_group_start = group_offsets(combined, keys)[-2]
            pending = [combined.slice(last_group_start)]
            if last_group_start:
                yield combined.slice(0, last_group_start)
    if sum(map(len, pending)):
        yield pa.concat_batches(pending)
