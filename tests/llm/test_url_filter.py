"""Tests for URL filtering against hand-computed results and brute-force rule matching. All URLs are synthetic."""

import random
import re

import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    assert_columns_preserved,
    collect_dicts,
    with_conflicting_columns,
)
from tillbook.llm.url_filter import index_rules, classify_urls


def run_url_filter(spark, urls, rules, **options):
    pages_df = with_conflicting_columns(
        spark.createDataFrame([(url,) for url in urls], "url string"), "HOST"
    )
    return classify_urls(
        pages_df, spark.createDataFrame(rules, "rule string, verdict string"), **options
    )


def rule_matches(rule, host, path):
    def wildcard_to_regex(pattern):
        return ".*".join(map(re.escape, pattern.split("*")))

    rule_host, slash, rule_path = rule.partition("/")
    return re.fullmatch(
        rf"(.*\.)?{wildcard_to_regex(rule_host.lower())}", host
    ) and re.match(wildcard_to_regex(slash + rule_path), path)


@pytest.mark.usefixtures("no_broadcast")
def test_token_index_lookup_matches_brute_force(spark):
    rng = random.Random(0)

    def random_string(parts, max_parts):
        return "".join(rng.choices(parts, k=rng.randint(1, max_parts)))

    host_parts = ["a", "b", "ab", ".", ".", "-"]
    path_parts = ["a", "B", "1", "/", "/", ".", "+", "(", "\\"]
    targets = [
        (
            random_string(host_parts, 6),
            rng.choice(["", "/" + random_string(path_parts, 6)]),
        )
        for _ in range(600)
    ]
    patterns = [
        random_string([*host_parts, "*", "A"], 4)
        + rng.choice(["", "/" + random_string([*path_parts, "*"], 3)])
        for _ in range(300)
    ]
    rules = [(pattern, rng.choice(["allow", "block"])) for pattern in patterns]
    ranked_rules = sorted(
        rules, key=lambda rule: (-len(rule[0]), rule[1] == "allow", rule[0])
    )
    expected = [
        (
            *target,
            *next(
                (rule for rule in ranked_rules if rule_matches(rule[0], *target)),
                (None, "allow"),
            ),
        )
        for target in targets
    ]
    result_df = run_url_filter(
        spark, [f"http://{host}{path}?q" for host, path in targets], rules
    )
    assert_same_rows(
        collect_rows(result_df.select("host", "path", "rule", "verdict")), expected
    )
    assert len({row[2] for row in expected}) > 50


def test_handles_ties_duplicates_nulls_and_long_urls(spark):
    rules = [
        ("a.test/x", "allow"),
        ("a.test/x", "block"),
        ("*/login", "allow"),
        (None, "allow"),
        ("b.test", None),
    ] * 2
    urls = ["http://w.A.test/xy"] * 2 + [
        None,
        "b.test/login",
        "ftp://b.test/login" + "/a" * 100_000,
    ]
    actual = collect_dicts(run_url_filter(spark, urls, rules, default="block"))
    assert_same_rows(
        [(row["host"], row["rule"], row["verdict"]) for row in actual],
        [
            *[("w.a.test", "a.test/x", "block")] * 2,
            *[("", None, "block")] * 2,
            ("b.test", "*/login", "allow"),
        ],
    )
    assert_columns_preserved(actual)


def test_indexes_rules_by_rarest_complete_token(spark):
    patterns = ["shop.test/en/", "test/en/cart", "te*/e"]
    rules_df = spark.createDataFrame(
        [(pattern, "block") for pattern in patterns], "rule string, verdict string"
    )
    postings_df = spark.createDataFrame(
        [(token,) for token in ["test"] * 3 + ["/en"] * 2 + ["shop"]], "token string"
    )
    token_by_rule = dict(
        collect_rows(index_rules(rules_df, postings_df).select("rule", "token"))
    )
    assert token_by_rule == dict(zip(patterns, ["shop", "/en", ""]))


def test_raises_on_unknown_verdict(spark):
    with pytest.raises(Exception, match="unknown verdict: deny"):
        run_url_filter(spark, [], [("a.test", "deny")])
