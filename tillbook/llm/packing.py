"""Pack tokenized documents into training sequences using bounded-space online best-fit bin packing.

Each task tokenizes and packs its own partition as a stream, so no shuffle is needed.
"""

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, octet_length

from tillbook.llm.batches import lengths_to_offsets, lengths_to_parent_indices
from tillbook.llm.frames import save_in_small_batches, distribute_package
from tillbook.llm.token_ids import Encoder, shared_encoder
from tillbook.sources.scratch import shuffle_partitions

_PLACEMENT_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, offset bigint"
)
_PLACEMENT_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "offset": pa.int64(),
    }
)
_SEQUENCES_PER_BATCH = 512
# Every task leaves a partially filled sequence, so partitions are coalesced to this many documents or bytes per task.
_MIN_DOCUMENTS_PER_TASK = 1000
_LEAST_TASK_BYTES = 8 << 20


class Piece(NamedTuple):
    """The token ids of a document, or of one chunk of a long document, as 32-bit integers."""

    doc_id: int | None
    number: int
    start: int
    length: int
    ids: bytes


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    sequence_length: int = 2048,
    end_id: int = 0,
    open_bins: int = 4096,
    output: str | None = None,
) -> DataFrame:
    """Write sequences of at most ``sequence_length`` token ids as a Parquet table, and return it.

    Each row has a ``sequence_id``, its ``ids`` and its ``pieces``. Each piece records its ``doc_id``, its index
    (``piece``) and ``start`` within the document, its ``length`` and its ``offset`` in the sequence.
    A document is encoded as its token ids followed by ``end_id``, so null or empty text yields only ``end_id``.
    Only documents longer than a sequence are split. Duplicate rows and rows with a null id are packed
    like any other. If ``output`` is not set, the table is written to scratch space.
    """
    if min(sequence_length, open_bins) < 1:
        raise ValueError("sequence_length and open_bins must be positive")
    distribute_package(documents.sparkSession)
    pack = partial(
        _pack_partition,
        definition=Path(tokenizer_file).read_text("utf-8"),
        size=sequence_length,
        end_id=end_id,
        bins=open_bins,
    )
    texts = documents.select(col("doc_id").cast("long"), "text")
    sequences = texts.coalesce(_estimate_task_count(texts)).mapInArrow(
        pack, f"ids array<int>, pieces array<struct<{_PLACEMENT_SCHEMA}>>"
    )
    return save_in_small_batches(
        sequences.select(monotonically_increasing_id().alias("sequence_id"), "*"),
        output,
    )


def list_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per packed piece, with the CRC-32 of its token ids (little-endian) as stored in the sequence."""
    distribute_package(sequences.sparkSession)
    return save_in_small_batches(
        sequences.mapInArrow(
            _listed, f"{_PLACEMENT_SCHEMA}, sequence_id bigint, ids_crc32 bigint"
        )
    )


class OpenBins:
    """Open bins indexed by free space. Bit ``n`` of a bitmask is set if any bin has exactly ``n`` free slots."""

    def __init__(self):
        self._by_space = defaultdict(list)
        self._spaces = 0
        self.count = 0

    def put(self, free_space: int, pieces: list[Piece]) -> None:
        self._by_space[free_space].append(pieces)
        self._spaces |= 1 << free_space
        self.count += 1

    def take_fullest(self, min_space: int = 0) -> tuple[int, list[Piece]] | None:
        """Remove and return the fullest bin with at least ``min_space`` free slots, or None if there is none."""
        candidate_mask = self._spaces >> min_space
        if not candidate_mask:
            return None
        free_space = min_space + (candidate_mask & -candidate_mask).bit_length() - 1
        pieces = self._by_space[free_space].pop()
        if not self._by_space[free_space]:
            self._spaces ^= 1 << free_space
        self.count -= 1
        return free_space, pieces


def pack_best_fit(
    pieces: Iterable[Piece], size: int, max_open_bins: int
) -> Iterator[list[Piece]]:
    """Put each piece in the fullest open bin it fits. Close the fullest bin if a new one would exceed ``max_open_bins``."""
    bins = OpenBins()
    for piece in pieces:
        free_space, bin_pieces = bins.take_fullest(piece.length) or (size, [])
        bin_pieces.append(piece)
        if piece.length == free_space:
            yield bin_pieces
            continue
        if bins.count == max_open_bins:
            yield bins.take_fullest()[1]
        bins.put(free_space - piece.length, bin_pieces)
    while bins.count:
        yield bins.take_fullest()[1]


def _estimate_task_count(texts: DataFrame) -> int:
    """Estimate the task count from the row count, scanning text lengths only if that gives too little parallelism."""
    num_tasks = max(texts.count() // _MIN_DOCUMENTS_PER_TASK, 1)
    if num_tasks >= shuffle_partitions(texts.sparkSession):
        return num_tasks
    return max(
        num_tasks,
        (texts.agg(F.sum(octet_length("text"))).first()[0] or 0) // _LEAST_TASK_BYTES,
    )


def _pack_partition(
    batches: Iterable[pa.RecordBatch],
    definition: str,
    size: int,
    end_id: int,
    bins: int,
) -> Iterator[pa.RecordBatch]:
    pieces = _tokenize_into_pieces(batches, shared_encoder(definition), size, end_id)
    # Sort each lookahead window of ``bins`` pieces longest first, so small pieces fill the gaps left by large ones.
    longest_first = (
        item
        for chunk in _iter_chunks(pieces, bins)
        for item in sorted(chunk, key=lambda piece: -piece.length)
    )
    for sequences in _iter_chunks(
        pack_best_fit(longest_first, size, bins), _SEQUENCES_PER_BATCH
    ):
        ids = np.frombuffer(
            b"".join(piece.ids for sequence in sequences for piece in sequence),
            np.int32,
        )
        offsets = lengths_to_offsets(
            [sum(piece.length for piece in sequence) for sequence in sequences]
        )
        placements = pa.array(
            [list(_iter_placements(sequence)) for sequence in sequences],
            pa.list_(_PLACEMENT_TYPE),
        )
        yield pa.record_batch(
            {"ids": pa.ListArray.from_arrays(offsets, ids), "pieces": placements}
        )
    # Python workers are reused, so release the freed memory that Arrow's pool would otherwise withhold from later jobs.
    pa.default_memory_pool().release_unused()


def _tokenize_into_pieces(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, size: int, end_id: int
) -> Iterator[Piece]:
    for batch in batches:
        encoded_texts = encoder.encode(batch["text"])
        pa.default_memory_pool().release_unused()
        for doc_id, encoded in zip(batch["doc_id"].to_pylist(), encoded_texts):
            ids = np.append(encoded.values, np.int32(end_id))
            for piece_index, start in enumerate(range(0, len(ids), size)):
                piece_ids = ids[start : start + size]
                yield Piece(
                    doc_id, piece_index, start, len(piece_ids), piece_ids.tobytes()
                )


def _iter_placements(sequence: list[Piece]) -> Iterator[tuple]:
    offset = 0
    for piece in sequence:
        yield piece.doc_id, piece.number, piece.start, piece.length, offset
        offset += piece.length


def _iter_chunks(items: Iterator, size: int) -> Iterator[list]:
    while chunk := list(islice(items, size)):
        yield chunk


def _listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        placements = pa.RecordBatch.from_struct_array(batch["pieces"].flatten())
        sequence_indices = lengths_to_parent_indices(
            batch["pieces"].value_lengths().to_numpy()
        )
        ids = batch["ids"].values.to_numpy().astype("<i4", copy=False)
        starts = (
            batch["ids"].offsets.to_numpy()[sequence_indices]
            + placements["offset"].to_numpy()
        )
        checksums = [
            zlib.crc32(ids[start : start + length])
            for start, length in zip(starts, placements["length"].to_numpy())
        ]
        with_sequence_id = placements.append_column(
            "sequence_id", batch["sequence_id"].take(sequence_indices)
        )
        yield with_sequence_id.append_column(
            "ids_crc32", pa.array(checksums, pa.int64())
        )
