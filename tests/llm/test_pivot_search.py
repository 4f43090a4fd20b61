"""Test pivot search against brute-force scoring of all pairs."""

import numpy as np
import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import with_conflicting_columns
from tillbook.llm.pivot_search import PivotTable, quantise_vector, top_inner_products


def assert_matches_brute_force(spark, queries, candidates, k, **options):
    def get_distinct_valid_rows(rows):
        return {
            (vec_id, tuple(vector))
            for vec_id, vector in rows
            if None not in (vec_id, vector) and None not in vector
        }

    def make_vectors_df(rows):
        vectors_df = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
        return with_conflicting_columns(vectors_df, "tile", "score")

    def clamped_inner_product(left, right):
        return max(min(sum(x * y for x, y in zip(left, right)), 2**63 - 1), -(2**63))

    expected = []
    for query_id, query in get_distinct_valid_rows(queries):
        ranked = sorted(
            (-clamped_inner_product(query, vector), vec_id)
            for vec_id, vector in get_distinct_valid_rows(candidates)
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    assert_same_rows(
        collect_rows(
            top_inner_products(
                make_vectors_df(queries), make_vectors_df(candidates), k, **options
            )
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("spread", "k", "block_values"), [(2, 5, 10**6), (1000, 5, 1000), (20, 100, 14_000)]
)
def test_matches_brute_force_with_blocks_ties_and_varying_norms(
    spark, spread, k, block_values
):
    rows = list(
        enumerate(
            np.random.default_rng(k).integers(-spread, spread, (900, 3)).tolist(), -50
        )
    )
    assert_matches_brute_force(spark, rows[::15], rows, k, block_values=block_values)


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    rows = [
        (1, None),
        (None, [1]),
        (2, [1, None]),
        (3, []),
        (4, [1]),
        (4, [1]),
        (5, [1, 2, 3]),
        (6, [1] * 5000),
    ]
    rows += [(7, [2**40, 1]), (8, [2**40, 2]), (9, [-(2**63)]), (10, [2**22 + 1, 1])]
    assert_matches_brute_force(spark, rows, rows, 20)
    assert_matches_brute_force(spark, rows, [], 5)
    assert_matches_brute_force(spark, rows[3:4], rows[3:4], 5)


def test_upper_bounds_hold_and_prune_most_candidates_for_clustered_vectors():
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(0, 100, (40, 32)).repeat(100, axis=0) + rng.normal(0, 5, (4000, 32))
    ).astype(np.int64)
    table = PivotTable(np.arange(4000), vectors, pivots=32)
    for query in vectors[::200]:
        assert (table.upper_bounds(query) >= vectors @ query).all()
        assert (
            table.search(query, 5, without=-1)[1].tolist()
            == sorted(vectors @ query, reverse=True)[:5]
        )
    assert table.evaluated < 0.1 * 20 * 4000


def test_quantisation_floors_components_and_clamps_on_overflow(spark):
    vectors_df = spark.createDataFrame(
        [([0.5, -0.001, 3e38],), ([float("nan")],), ([None],)], "vector array<float>"
    )
    assert collect_rows(vectors_df.select(quantise_vector(vectors_df.vector))) == [
        ([128, -1, 2**63 - 1],),
        (None,),
        (None,),
    ]
