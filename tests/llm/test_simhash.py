"""Tests for SimHash grouping and connected components against brute-force references."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    random_text,
    collect_dicts,
    with_conflicting_columns,
)
from tillbook.llm import jobs
from tillbook.llm.components import EDGE_SCHEMA, connected_components
from tillbook.llm.simhash import (
    find_close_pairs,
    assign_buckets,
    drop_near_duplicates,
    near_duplicate_groups,
)


def reference_fingerprint(text, size=3):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + size] for start in range(max(len(words) - size, 0) + 1)]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_groups(rows, radius=2):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = {fp: {fp} for fp in fingerprints}
    for left, right in combinations(groups, 2):
        if (left ^ right).bit_count() <= radius and groups[left] is not groups[right]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    docs_with_id = [
        (doc_id, fp)
        for (doc_id, _), fp in zip(rows, fingerprints)
        if doc_id is not None
    ]
    return [
        (
            doc_id,
            fp,
            min(
                (
                    member_id
                    for member_id, member_fp in docs_with_id
                    if member_fp in groups[fp]
                ),
                default=None,
            ),
        )
        for (doc_id, _), fp in zip(rows, fingerprints)
    ]


def make_clustered_fingerprints(count):
    rng = random.Random(1)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample([*range(0, 64, 5), 63], rng.randint(0, 4)))
        for _ in range(count)
    )
    return sorted({rng.choice(centres) ^ mask for mask in flip_masks})


@pytest.mark.parametrize("radius", range(6))
def test_find_close_pairs_matches_brute_force(radius):
    fingerprints = make_clustered_fingerprints(300)
    batches = find_close_pairs(
        np.array(fingerprints, np.uint64).view(np.int64),
        np.full(len(fingerprints), len(fingerprints)),
        radius,
    )
    actual = [
        (fingerprints[i], fingerprints[j])
        for left, right in batches
        for i, j in zip(left, right)
    ]
    assert sorted(actual) == [
        pair
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= radius
    ]


def test_splits_oversized_buckets_without_losing_close_pairs(spark):
    fingerprints = np.array(make_clustered_fingerprints(600), np.uint64).view(np.int64)
    assignments = assign_buckets(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints})),
        radius=2,
        size=12,
    ).collect()
    buckets = {fp: set() for fp in fingerprints.tolist()}
    for row in assignments:
        buckets[row.fingerprint].add((row.mask, row.key))
    close_pairs = [
        pair
        for pair in combinations(buckets, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= 2
    ]
    assert (
        max(Counter((row.mask, row.key) for row in assignments).values())
        <= 12
        < len({row.mask for row in assignments})
    )
    assert close_pairs and all(
        buckets[left] & buckets[right] for left, right in close_pairs
    )


def test_connected_components_resolves_long_chain_and_large_star_across_partitions(
    spark,
):
    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    chain = random.Random(2).sample(range(-200, 200), 400)
    edges = [
        *((max(pair), min(pair)) for pair in zip(chain, chain[1:])),
        *((2000, leaf) for leaf in range(1000, 1300)),
    ]
    actual = collect_rows(
        connected_components(no_coalesce_session.createDataFrame(edges, EDGE_SCHEMA))
    )
    expected = [
        *((node, -200) for node in range(-199, 200)),
        *((node, 1000) for node in (*range(1001, 1300), 2000)),
    ]
    assert sorted(actual) == expected


def test_near_duplicates_job_matches_brute_force(spark, medium_dir):
    rows = collect_rows(jobs.DOCUMENTS.read(spark, medium_dir).select("doc_id", "text"))
    expected = [
        (doc_id, f"{fp:016x}", group_id)
        for doc_id, fp, group_id in reference_groups(rows)
    ]
    assert_same_rows(collect_rows(jobs.near_duplicates(spark, medium_dir)), expected)


@pytest.mark.usefixtures("no_broadcast")
def test_edge_cases_and_transitive_near_duplicates_match_brute_force(spark):
    words = random_text("drift", 700).split()
    overlapping_texts = [" ".join(words[start : start + 500]) for start in range(150)]
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *overlapping_texts, random_text("long", 250_000)], -5
        ),
        (None, "one"),
        (None, "alone"),
    ]
    rows += [*rows[:4], (0, "other")]
    actual = collect_rows(
        near_duplicate_groups(
            with_conflicting_columns(documents(spark, rows)), bucket_size=16
        )
    )
    expected = reference_groups(rows)
    assert_same_rows(
        [(doc_id, fp % 2**64, group_id) for doc_id, fp, group_id in actual], expected
    )
    assert (
        max(Counter(group_id for _, group_id in {row[1:] for row in expected}).values())
        > 10
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = random_text(1, 80)
    rows = [
        (None, text),
        (7, text.upper()),
        (3, text),
        (3, text),
        (3, "other"),
        (None, "x"),
        (None, "x"),
        (9, None),
    ]
    deduplicated = collect_dicts(
        drop_near_duplicates(
            with_conflicting_columns(documents(spark, [*rows, (10, " ")]))
        )
    )
    assert_same_rows(
        [(row["doc_id"], row["text"]) for row in deduplicated],
        [(3, text), (3, "other"), (None, "x"), (9, None)],
    )
    assert_columns_preserved(deduplicated)


@pytest.mark.usefixtures("no_broadcast")
def test_drop_near_duplicates_shuffles_texts_once_without_sorting(
    spark, small_dir, capsys
):
    drop_near_duplicates(jobs.DOCUMENTS.read(spark, small_dir)).explain()
    plan = capsys.readouterr().out
    # Expect one shuffle for the texts and two for the keys of the retained rows.
    assert plan.count("Exchange hashpartitioning") == 3
    assert "ShuffledHashJoin" in plan and "Sort [row_id" not in plan
