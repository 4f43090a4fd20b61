"""Exact maximum inner product search with pivot-table pruning.

For any pivot p, the distance from a query q to a candidate x is at least |d(q, p) - d(x, p)|. The
maximum over all pivots gives an upper bound on the score, because 2 q.x = |q|^2 + |x|^2 - d(q, x)^2.
Candidates are scored in descending order of that bound until none can enter the current top k.

Queries and candidates are both split into blocks, and a task processes one pair of blocks (a tile) at a time.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from tillbook.llm.batches import lengths_to_parent_indices, concat_ranges
from tillbook.llm.frames import distribute_package
from tillbook.sources.scratch import save_table, shuffle_partitions

_INT64_INFO = np.iinfo(np.int64)
# Relative tolerance added to the floating-point bounds so that rounding cannot make them too tight.
_EPSILON = 1e-9
_INITIAL_CANDIDATES = 64


def quantise_vector(vector: Column, scale: int = 256) -> Column:
    """Map each component x to floor(scale * x). Return null if the vector is null or has a null or non-finite component."""
    values = vector.cast("array<double>")
    all_finite = forall(values, lambda x: F.abs(x) < math.inf)
    return when(all_finite, transform(values, lambda x: floor(x * scale)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    pivots: int = 32,
    block_values: int = 1 << 21,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs have a ``vec_id`` and an integer ``vector``. A query never matches its own id, and
    ties go to the smaller id. Rows with a null id, vector or component are dropped, and identical
    rows are deduplicated. Queries that share an id share one ranking. Shorter vectors are
    zero-padded. Scores are exact, but clamped to the int64 range. A block holds up to roughly
    ``block_values`` values; the larger it is, the fewer copies of each vector are shuffled.
    """
    if min(k, pivots, block_values) < 1:
        raise ValueError("k, pivots and block_values must be positive")
    distribute_package(queries.sparkSession)
    num_partitions = shuffle_partitions(queries.sparkSession)
    queries, num_query_blocks = _assign_blocks(
        queries, "query_block", block_values, pivots
    )
    min_blocks = math.ceil(num_partitions / num_query_blocks)
    candidates, num_candidate_blocks = _assign_blocks(
        candidates, "candidate_block", block_values, pivots, min_blocks
    )
    tile_id = col("query_block") * num_candidate_blocks + col("candidate_block")

    def replicate_to_tiles(
        df: DataFrame, other_block_col: str, num_blocks: int
    ) -> DataFrame:
        replicated = df.withColumn(
            other_block_col, explode(sequence(lit(0), lit(num_blocks - 1).cast("long")))
        )
        # Assign tiles round-robin to a fixed number of partitions. Spark would size them by bytes, not by pair count.
        return replicated.select(
            tile_id.cast("int").alias("tile"), "vec_id", "vector"
        ).repartitionById(num_partitions, "tile")

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_tile(query_block, candidate_block, k, pivots)

    matches = (
        replicate_to_tiles(queries, "candidate_block", num_candidate_blocks)
        .groupBy("tile")
        .cogroup(
            replicate_to_tiles(candidates, "query_block", num_query_blocks).groupBy(
                "tile"
            )
        )
        .applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


class PivotTable:
    """A block of vectors with precomputed distances to pivots, selected from the block by farthest-first traversal."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: int):
        self._ids, self._vectors = ids, vectors
        points = vectors.astype(np.float64)
        self._squares = np.square(points).sum(axis=1)
        self._longest = math.sqrt(self._squares.max())
        pivot_indices = []
        distances = []
        min_distances = np.full(len(points), np.inf)
        for _ in range(min(pivots, len(points))):
            pivot_indices.append(min_distances.argmax())
            distances.append(np.linalg.norm(points - points[pivot_indices[-1]], axis=1))
            min_distances = np.minimum(min_distances, distances[-1])
        self._pivots = points[pivot_indices]
        self._distances = np.array(distances)
        self.evaluated = 0

    def upper_bounds(self, query: np.ndarray) -> np.ndarray:
        """Return an upper bound on each vector's inner product with ``query``."""
        point = query.astype(np.float64)
        diffs = self._distances - np.linalg.norm(self._pivots - point, axis=1)[:, None]
        distance_lower_bound = np.abs(diffs, out=diffs).max(axis=0)
        squared_norm = point @ point
        return (
            squared_norm + self._squares - np.square(distance_lower_bound)
        ) / 2 + _EPSILON * (squared_norm + self._longest**2)

    def search(
        self, query: np.ndarray, k: int, without: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` vectors, excluding those whose id is ``without``."""
        bounds = np.maximum(self.upper_bounds(query), _INT64_INFO.min)
        pending = np.argsort(-bounds)
        pending = pending[self._ids[pending] != without]
        ids = scores = np.empty(0, np.int64)
        batch_size = max(_INITIAL_CANDIDATES, k)
        while len(pending):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            ids = np.append(ids, self._ids[batch])
            scores = np.append(scores, self._scores(batch, query))
            top_k_with_ties = np.flatnonzero(scores >= np.sort(scores)[-k:][0])
            top_k = top_k_with_ties[
                np.lexsort((ids[top_k_with_ties], ~scores[top_k_with_ties]))[:k]
            ]
            ids, scores = ids[top_k], scores[top_k]
            pending = pending[bounds[pending] >= scores[-1]]
        return ids, scores

    def _scores(self, indices: np.ndarray, query: np.ndarray) -> np.ndarray:
        self.evaluated += len(indices)
        if self._longest * np.linalg.norm(query) < _INT64_INFO.max / 2:
            return self._vectors[indices] @ query
        exact_scores = self._vectors[indices].astype(object) @ query.astype(object)
        return np.clip(exact_scores, _INT64_INFO.min, _INT64_INFO.max).astype(np.int64)


def _assign_blocks(
    df: DataFrame, block_col: str, block_values: int, pivots: int, min_blocks: int = 1
) -> tuple[DataFrame, int]:
    """Return the valid, deduplicated rows with a hash-assigned block id, and the number of blocks."""
    is_valid = isnotnull("vec_id") & forall(
        "vector", lambda component: component.isNotNull()
    )
    typed = df.filter(is_valid).select(
        col("vec_id").cast("long"), col("vector").cast("array<bigint>")
    )
    deduped = save_table(typed.distinct())
    num_rows, max_dim = deduped.agg(count("*"), F.max(size("vector"))).first()
    num_blocks = max(
        math.ceil(num_rows * ((max_dim or 0) + pivots) / block_values), min_blocks
    )
    return (
        deduped.withColumn(
            block_col, pmod(xxhash64("vec_id", "vector"), lit(num_blocks))
        ),
        num_blocks,
    )


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, pivots: int
) -> pa.Table:
    matches = [np.empty((3, 0), np.int64)]
    if len(queries) and len(candidates):
        vectors = _to_matrix(
            pa.concat_arrays([*queries["vector"].chunks, *candidates["vector"].chunks])
        )
        pivot_table = PivotTable(
            candidates["vec_id"].to_numpy(), vectors[len(queries) :], pivots
        )
        for query_id, query in zip(queries["vec_id"].to_numpy(), vectors):
            ids, scores = pivot_table.search(query, k, without=query_id)
            matches.append(np.array([np.full_like(ids, query_id), ids, scores]))
    return pa.table(list(np.hstack(matches)), names=["query_id", "vec_id", "score"])


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    matrix[
        lengths_to_parent_indices(lengths),
        concat_ranges(np.zeros_like(lengths), lengths),
    ] = vectors.flatten().to_numpy()
    return matrix
