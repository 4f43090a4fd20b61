"""URL allow and block rules, indexed by their rarest literal token. Uses only Spark SQL functions.

A rule is a host, optionally followed by a path prefix: ``example.org/es/``. It matches that host
and its subdomains. ``*`` matches any characters within the host or within the path, so
``*/login`` matches that path on any host and ``ads*.example.org`` matches ``ads7.example.org``.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_union,
    coalesce,
    col,
    concat,
    count,
    explode,
    explode_outer,
    length,
    lit,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from tillbook.llm.frames import AliasedFrame
from tillbook.operators.joins import lookup
from tillbook.sources.scratch import save_table

VERDICTS = ("allow", "block")
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_TOKEN = "[A-Za-z0-9]+"
# A token next to a wildcard, or at the end of a path prefix, may match only part of a URL token.
_WHOLE_TOKEN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?!\*)"
# Fallback token added to every URL so that it joins to rules that have no whole token.
_ANY_TOKEN = ""


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, the longest matching ``rule`` and its ``verdict`` (``default`` if none matches).

    ``rules`` has the columns ``rule`` and ``verdict``, and may be of any size. Ties on length are
    broken by preferring block to allow, then by lexicographic order. Duplicate rules count once,
    rules with a null field are ignored, and an unknown verdict fails the job.

    The host follows the first ``://``, with A-Z lowercased; the path runs up to ``?`` or ``#``. A
    null URL, or one without ``://``, has an empty host and path. Every row of ``pages`` is returned.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    aliased = AliasedFrame(pages, url=url)
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    df = aliased.rows.withColumns({"host": _ascii_lower(host), "path": path})
    distinct_urls = save_table(df.select("host", "path").distinct())
    tokens = array_append(_extract_tokens(col("host"), col("path"), _TOKEN), _ANY_TOKEN)
    postings = distinct_urls.withColumn("token", explode(tokens))

    candidates = lookup(postings, index_rules(rules, postings), "token")
    precedence = struct(-length("rule"), col("verdict") == "allow", "rule", "verdict")
    best_matches = (
        candidates.filter(regexp_like(concat("host", "path"), col("regex")))
        .groupBy("host", "path")
        .agg(F.min(precedence).alias("winner"))
        .select("host", "path", "winner.rule", "winner.verdict")
    )
    classified = lookup(df, save_table(best_matches), "host", "path").fillna(
        {"verdict": default}
    )
    return aliased.restore(classified, "host", "path", "rule", "verdict")


def index_rules(rules: DataFrame, postings: DataFrame) -> DataFrame:
    """Compile each rule to a ``regex`` and index it by its least frequent ``token`` in ``postings``."""
    compiled = save_table(_compile_rules(rules))
    rule_tokens = compiled.select(
        "rule", "verdict", "regex", explode_outer("tokens").alias("token")
    )
    rule_counts = save_table(
        rule_tokens.groupBy("token").agg(count("*").alias("rules"))
    )
    url_counts = (
        lookup(postings.select("token"), rule_counts, "token")
        .dropna()
        .groupBy("token")
        .agg(count("*").alias("urls"))
    )
    token_counts = save_table(
        rule_counts.join(url_counts, "token", "left").fillna({"urls": 0})
    )
    rarest = coalesce(F.min(struct("urls", "rules", "token")).token, lit(_ANY_TOKEN))
    return save_table(
        lookup(rule_tokens, token_counts, "token")
        .groupBy("rule", "verdict", "regex")
        .agg(rarest.alias("token"))
    )


def _compile_rules(rules: DataFrame) -> DataFrame:
    host = _ascii_lower(substring_index("rule", "/", 1))
    path = regexp_extract("rule", "(?s)/.*", 0)
    regex = concat(
        lit(r"(?s)\A(?:[^/]*\.)?"),
        _wildcard_to_regex(host, "[^/]*"),
        lit(r"(?=/|\z)"),
        _wildcard_to_regex(path, ".*"),
    )
    verdict_error = raise_error(concat(lit("unknown verdict: "), "verdict"))
    return (
        rules.select("rule", "verdict")
        .dropna()
        .select(
            "rule",
            when(col("verdict").isin(*VERDICTS), col("verdict"))
            .otherwise(verdict_error)
            .alias("verdict"),
            regex.alias("regex"),
            _extract_tokens(host, concat(path, lit("*")), _WHOLE_TOKEN).alias("tokens"),
        )
    )


def _wildcard_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    escaped = regexp_replace(pattern, r"[\\.^$|?+()\[\]{}]", r"\\$0")
    return replace(escaped, lit("*"), lit(wildcard_regex))


def _extract_tokens(host: Column, path: Column, token_regex: str) -> Column:
    """Extract the distinct tokens of a host and a path, prefixing path tokens with a slash."""
    path_tokens = transform(
        regexp_extract_all(path, lit(token_regex), 0),
        lambda token: concat(lit("/"), token),
    )
    return array_union(regexp_extract_all(host, lit(token_regex), 0), path_tokens)


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
