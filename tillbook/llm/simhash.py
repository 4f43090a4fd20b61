"""Near-duplicate detection using SimHash fingerprints and bit-sliced comparison.

By the pigeonhole principle, two fingerprints within Hamming distance ``radius`` match in at least two
of ``radius + 2`` bands, so they share a bucket keyed on those bands. Oversized buckets are split the
same way on their remaining bits, without losing any matches. Within a bucket, each fingerprint is
compared with 64 others per machine word. Fingerprints are deduplicated before comparison, so exact
duplicates count once.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from tillbook.llm.batches import (
    group_offsets,
    make_chunked_udf,
    lengths_to_parent_indices,
    concat_ranges,
    rebatch_by_group,
)
from tillbook.llm.components import EDGE_SCHEMA, connected_components, build_star_edges
from tillbook.llm.frames import AliasedFrame, save_in_small_batches, distribute_package
from tillbook.llm.words import WordBatch
from tillbook.operators.joins import lookup
from tillbook.sources.scratch import save_table

FINGERPRINT_BITS = 64
_ALL_LANES_MASK = np.uint64(2**FINGERPRINT_BITS - 1)
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)
_PLANES_BETWEEN_CHECKS = 8
_BLOCKS_PER_BATCH = 1 << 15
_ROW_KEY = ["row_id", "row_digest"]


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    bucket_size: int = 2048,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a signed 64-bit integer) and ``component_id`` for each input row.

    Fingerprints match when their Hamming distance is at most ``radius``, and ``component_id`` is the
    smallest doc_id in the document's connected component. Shingles come from the full text, with A-Z
    lowercased; a text with fewer than ``shingle_words`` words is a single shingle. A fingerprint bit
    is set if it is set in more than half of the shingles' XXH64 hashes. Null texts and texts with no
    words have fingerprint zero and are matched normally. Duplicate rows get identical results. Rows
    with a null id are matched too, but never supply the ``component_id``, which is null if all ids in
    the component are null. ``bucket_size`` limits the work per bucket and does not affect the result.
    """
    members = _assign_components(documents, shingle_words, radius, bucket_size)
    component_ids = save_table(
        members.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    )
    return lookup(members, component_ids, "component").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    bucket_size: int = 2048,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by ``near_duplicate_groups``.

    The row with the smallest doc_id is kept, with nulls ordered last.
    """
    members = _assign_components(documents, shingle_words, radius, bucket_size)
    min_key = F.min(struct(isnull("doc_id"), *_ROW_KEY))
    keys_to_keep = (
        members.groupBy("component")
        .agg(*(min_key[name].alias(name) for name in _ROW_KEY))
        .select(*_ROW_KEY)
    )
    aliased = AliasedFrame(documents, doc_id="doc_id", text="text")
    keyed_df = aliased.rows.select("*", *_row_key())
    # dropDuplicates sorts all texts twice, while the hash join needs no sort. Check the keys for duplicates first.
    if not members.groupBy(*_ROW_KEY).count().filter(col("count") > 1).isEmpty():
        keyed_df = keyed_df.dropDuplicates(_ROW_KEY)
    return aliased.restore(keyed_df.join(keys_to_keep.hint("shuffle_hash"), _ROW_KEY))


def fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute the SimHash of each text."""
    words = WordBatch(pc.ascii_lower(texts))
    lengths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    hashes = words.hashes(
        concat_ranges(words.firsts, shingle_counts), np.repeat(lengths, shingle_counts)
    )
    bin_offsets = lengths_to_parent_indices(shingle_counts) * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(np.packbits(majority, bitorder="little").view("<i8"))


def find_close_pairs(
    simhashes: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs ``i < j`` whose fingerprints are within Hamming distance ``radius``.

    All matching pairs with ``j < ends[i]`` are included; some beyond that bound may be too.
    """
    positions = np.arange(len(simhashes))
    first_blocks = (positions + 1) // FINGERPRINT_BITS
    block_counts = np.where(
        positions + 1 < ends, (ends - 1) // FINGERPRINT_BITS - first_blocks + 1, 0
    )
    probes = lengths_to_parent_indices(block_counts)
    blocks = concat_ranges(first_blocks, block_counts)
    planes = _bit_planes(simhashes)
    for start in range(0, len(probes), _BLOCKS_PER_BATCH):
        probe = probes[start : start + _BLOCKS_PER_BATCH]
        block = blocks[start : start + _BLOCKS_PER_BATCH]
        candidate_lanes = _ALL_LANES_MASK << np.maximum(
            probe + 1 - block * FINGERPRINT_BITS, 0
        ).astype(np.uint64)
        matches, lanes = _lanes_within_radius(
            planes, simhashes[probe], block, candidate_lanes, radius
        )
        hit, lane = np.nonzero(_unpack_bits(lanes))
        left = probe[matches[hit]]
        right = block[matches[hit]] * FINGERPRINT_BITS + lane
        yield left[right < len(simhashes)], right[right < len(simhashes)]


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, FINGERPRINT_BITS)


def _bit_planes(simhashes: np.ndarray) -> np.ndarray:
    """Transpose to bit planes: word ``[p, b]`` holds bit ``p`` of the 64 fingerprints in block ``b``, one per lane."""
    padded = np.pad(simhashes, (0, -len(simhashes) % FINGERPRINT_BITS))
    return (
        np.packbits(_unpack_bits(padded).T.ravel(), bitorder="little")
        .view("<u8")
        .reshape(FINGERPRINT_BITS, -1)
    )


def _lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the given lanes of its block, returning matching probe indices and their lane masks.

    Each lane has a vertical counter, biased to overflow when the distance exceeds ``radius``. A carry-save
    adder accumulates two planes at a time. A block is pruned once all its lanes have overflowed.
    """
    width = max(radius.bit_length(), 1)
    bias = (1 << width) - 1 - radius
    counter = [
        np.full(len(probes), _ALL_LANES_MASK if bias >> bit & 1 else 0, np.uint64)
        for bit in range(width)
    ]
    active = np.arange(len(probes))
    for first_plane in range(0, FINGERPRINT_BITS, _PLANES_BETWEEN_CHECKS):
        probe, block = probes[active], blocks[active]
        for plane in range(first_plane, first_plane + _PLANES_BETWEEN_CHECKS, 2):
            diff_a, diff_b = (
                planes[bit][block] ^ (-(probe >> bit & 1)).view(np.uint64)
                for bit in (plane, plane + 1)
            )
            partial_sum = diff_a ^ diff_b
            counter[0], carry = counter[0] ^ partial_sum, (diff_a & diff_b) | (
                counter[0] & partial_sum
            )
            for bit in range(1, width):
                counter[bit], carry = counter[bit] ^ carry, counter[bit] & carry
            lanes = lanes & ~carry
        remaining = np.flatnonzero(lanes)
        active, lanes, counter = (
            active[remaining],
            lanes[remaining],
            [digit[remaining] for digit in counter],
        )
    return active, lanes


def _row_key() -> list[Column]:
    """Build a composite key that distinguishes rows even when an id is null or shared by several texts."""
    doc_id = col("doc_id").cast("long")
    return [
        coalesce(doc_id, lit(0)).alias("row_id"),
        xxhash64(doc_id, "text").alias("row_digest"),
    ]


def _assign_components(
    documents: DataFrame, shingle_words: int, radius: int, bucket_size: int
) -> DataFrame:
    """Return each row's id, key, fingerprint and ``component`` (the smallest fingerprint connected to it)."""
    if shingle_words < 1 or radius < 0 or bucket_size < 2**radius:
        raise ValueError(
            "need shingle_words >= 1, radius >= 0 and bucket_size >= 2 ** radius"
        )
    distribute_package(documents.sparkSession)
    simhash_udf = make_chunked_udf(
        partial(fingerprints, shingle_words=shingle_words), "bigint"
    )
    fingerprints_df = save_in_small_batches(
        documents.select(
            "doc_id", *_row_key(), simhash_udf("text").alias("fingerprint")
        )
    )
    buckets = assign_buckets(
        save_table(fingerprints_df.select("fingerprint").distinct()),
        radius,
        bucket_size,
    )
    sorted_buckets = buckets.repartition("mask", "key").sortWithinPartitions(
        "mask", "key", "fingerprint"
    )
    parents = connected_components(
        sorted_buckets.mapInArrow(partial(_find_edges, radius=radius), EDGE_SCHEMA)
    )
    joined = lookup(
        fingerprints_df, parents.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    return save_table(
        joined.withColumn("component", coalesce("parent", "fingerprint")).drop("parent")
    )


def assign_buckets(fingerprints_df: DataFrame, radius: int, size: int) -> DataFrame:
    """Replicate fingerprints into buckets of at most ``size`` rows, so that any two within ``radius`` share a bucket.

    Each bucket holds the fingerprints for which ``fingerprint & mask == key``.
    """

    def explode_buckets(df: DataFrame, masks: Column) -> DataFrame:
        exploded = df.select("fingerprint", explode(masks).alias("mask"))
        return exploded.withColumn("key", col("fingerprint").bitwiseAND(col("mask")))

    completed = []
    pending = explode_buckets(fingerprints_df, _refine_masks(0, radius, agreeing=2))
    while True:
        oversized = save_table(
            pending.groupBy("mask", "key").count().filter(col("count") > size)
        )
        # Safe to collect: the number of masks is bounded by the radius and split depth, regardless of data size.
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        if not masks:
            return reduce(DataFrame.unionByName, [*completed, pending])
        with_counts = lookup(pending, oversized, "mask", "key")
        completed.append(with_counts.filter(isnull("count")).drop("count"))
        refined_masks = coalesce(
            *(
                when(col("mask") == mask, _refine_masks(mask, radius, agreeing=1))
                for mask in masks
            )
        )
        pending = save_table(
            explode_buckets(
                with_counts.filter(isnotnull("count")), refined_masks
            ).distinct()
        )


def _refine_masks(mask: int, radius: int, agreeing: int) -> Column:
    """Return ``mask`` extended with each combination of ``agreeing`` bands.

    The bits outside ``mask`` are split into ``radius + agreeing`` bands.
    """
    free_bits = [1 << bit for bit in range(FINGERPRINT_BITS) if not mask >> bit & 1]
    bands = [
        sum(free_bits[band :: radius + agreeing]) for band in range(radius + agreeing)
    ]
    unsigned = np.array(
        [
            (mask | sum(subset)) % 2**FINGERPRINT_BITS
            for subset in combinations(bands, agreeing)
        ],
        np.uint64,
    )
    return lit(unsigned.view(np.int64))


def _find_edges(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, ["mask", "key"]):
        simhashes = batch["fingerprint"].to_numpy()
        offsets = group_offsets(batch, ["mask", "key"])
        for left, right in find_close_pairs(
            simhashes, np.repeat(offsets[1:], np.diff(offsets)), radius
        ):
            yield build_star_edges(simhashes[left], simhashes[right])
