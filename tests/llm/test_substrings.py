"""Tests for substring deduplication against brute-force and hand-computed results."""

import random

import pyarrow as pa
import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    reference_split_words,
    random_text,
    collect_dicts,
    with_conflicting_columns,
)
from tillbook.llm.substrings import (
    SuffixTree,
    partition_by_prefix,
    remove_duplicate_substrings,
)


def assert_matches_brute_force(spark, rows, min_words, **options):
    def enumerate_ngrams(words):
        return enumerate(
            " ".join(words[start : start + min_words])
            for start in range(len(words) - min_words + 1)
        )

    min_doc_ids, expected = {}, []
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_ids.update(
            (ngram, doc_id)
            for _, ngram in enumerate_ngrams(reference_split_words(text))
        )
    for doc_id, text in rows:
        words = reference_split_words(text)
        starts = [
            start
            for start, ngram in enumerate_ngrams(words)
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(min_words)
        }
        expected.append(
            (
                doc_id,
                [word for i, word in enumerate(words) if i not in removed_indices],
                len(removed_indices),
            )
        )
    actual = collect_rows(
        remove_duplicate_substrings(
            documents(spark, rows), min_words, **options
        ).select("doc_id", "text", "n_removed")
    )
    assert_same_rows(
        [
            (doc_id, reference_split_words(text), n_removed)
            for doc_id, text, n_removed in actual
        ],
        expected,
    )
    assert any(
        remaining_words and n_removed for _, remaining_words, n_removed in expected
    )


def test_suffix_tree_groups_leaves_by_shared_prefix():
    tree = SuffixTree(pa.array(["a b c", "x b c", "a b d", "a", "a b c"]))
    assert [len(set(tree.nodes(depth))) for depth in range(5)] == [1, 2, 3, 4, 5]
    assert tree.nodes(3)[0] == tree.nodes(3)[4] != tree.nodes(3)[2]
    assert (
        len(set(SuffixTree(pa.array(["a b c", "x b c"]), backwards=True).nodes(2))) == 1
    )


@pytest.mark.parametrize(
    ("stem_words", "group_size"), [(1, 50_000), (5, 8), (14, 50_000)]
)
def test_two_word_vocabulary_matches_brute_force(spark, stem_words, group_size):
    rng = random.Random(stem_words)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randint(0, 90))))
        for doc_id in rng.sample(range(-99, 99), 60)
    ]
    assert_matches_brute_force(
        spark, rows, 14, stem_words=stem_words, group_size=group_size
    )


@pytest.mark.usefixtures("no_broadcast")
def test_edge_cases_long_text_and_frequent_substring_match_brute_force(spark):
    common = random_text("common", 55)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(
            f"{random_text(n % 40, 30)} {common}\n{random_text(-n, 30)}"
            for n in range(120)
        ),
    ]
    rows = [
        *enumerate([*texts, f"{random_text('long', 200_000)} {common}"]),
        (None, common),
        (-1, texts[-1]),
        (-1, common),
    ]
    assert_matches_brute_force(spark, rows + rows[20:40], 50, group_size=20)


def test_removes_only_cross_document_duplicates_of_at_least_50_words(spark):
    at_threshold = random_text(1, 50)
    below_threshold = random_text(2, 49)
    repeated_in_doc = random_text(3, 60)
    rows = [
        (1, f"{at_threshold} | {below_threshold}"),
        (2, f"Head\n\n{at_threshold}  tail,\tend\n"),
        (3, f" x {below_threshold} {repeated_in_doc} {repeated_in_doc}"),
        (4, None),
    ]
    actual = collect_dicts(
        remove_duplicate_substrings(
            with_conflicting_columns(documents(spark, rows), "Removed")
        ).orderBy("doc_id")
    )
    assert [row["text"] for row in actual] == [
        rows[0][1],
        "Head\n\ntail,\tend\n",
        rows[2][1],
        None,
    ]
    assert [row["removed"] for row in actual] == [[], [{"start": 1, "end": 51}], [], []]
    assert "Removed" not in actual[0]
    assert_columns_preserved(actual)


def test_extends_prefixes_only_for_oversized_groups(spark):
    suffixes = [
        "rare a b c",
        *(f"the {n} b c" for n in range(3)),
        *(f"of the same {n}" for n in range(3)),
    ]
    suffixes_df = spark.createDataFrame(
        [(suffix,) for suffix in (*suffixes, *["a b c d e"] * 3)], "suffix string"
    )
    within_limit_df, oversized_df = partition_by_prefix(
        suffixes_df, stem_words=4, group_size=2
    )
    assert {row.prefix for row in within_limit_df.collect()} == {
        "rare",
        "the 0",
        "the 1",
        "the 2",
        *suffixes[4:],
    }
    assert [row.prefix for row in oversized_df.collect()] == ["a b c d"] * 3
