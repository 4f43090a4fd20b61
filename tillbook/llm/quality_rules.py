"""Rule-based quality checks for documents and their source hosts, using only Spark SQL functions."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    flatten,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    var_samp,
    xxhash64,
)

from tillbook.llm.frames import AliasedFrame
from tillbook.llm.words import WORD, split_words
from tillbook.operators.joins import lookup
from tillbook.sources.scratch import save_table

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_WORDS = 3
_START_BITS = 32
# Lower and upper bounds on the prior's strength, as a pseudo-count of documents per host.
_PRIOR_STRENGTH = (2.0, 1000.0)


class QualityRules(NamedTuple):
    """Thresholds for failing a document and blocking a host."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_host_failure_rate: float = 0.5
    host_standard_deviations: float = 2.0


class BetaPrior(NamedTuple):
    """Beta prior given by the expected failure rate of an unseen host and a pseudo-count of documents."""

    mean: float
    strength: float


def apply_quality_rules(
    documents: DataFrame,
    host: str = "source",
    rules: QualityRules = QualityRules(),
    keep_text: bool = True,
) -> DataFrame:
    """Add ``STATISTIC_COLUMNS``, ``base_failed``, ``host_failure_rate``, ``host_blocked`` and ``kept`` to every row.

    A document fails if it is too short or too repetitive. Each host's failure rate is shrunk towards
    a beta prior fitted across all hosts. A host is blocked if that rate exceeds the threshold and its
    lower credible bound exceeds the prior mean. No documents from a blocked host are kept.

    Null text is treated as empty and therefore fails. Documents with a null host skip the host check.
    Duplicate rows are counted separately. Statistics are computed once and written to shared storage
    along with the text; pass ``keep_text=False`` to avoid writing the text if only verdicts are needed.
    """
    aliased = AliasedFrame(documents, text="text", host=host)
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    checked_df = _with_statistics(aliased.rows).withColumn(
        "base_failed", (col("n_words") < rules.min_words) | is_repetitive
    )
    checked_df = save_table(checked_df if keep_text else checked_df.drop("text"))
    verdicts = save_table(
        compute_host_verdicts(checked_df, rules).select(
            "host", "host_failure_rate", "host_blocked"
        )
    )
    result_df = lookup(checked_df, verdicts, "host").fillna({"host_blocked": False})
    result_df = result_df.withColumn(
        "kept", ~(col("base_failed") | col("host_blocked"))
    )
    return aliased.restore(
        result_df,
        *STATISTIC_COLUMNS,
        "base_failed",
        "host_failure_rate",
        "host_blocked",
        "kept"
    )


def compute_host_verdicts(
    checked_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate ``base_failed`` by ``host`` into counts, a posterior mean failure rate and a blocked flag."""
    counts = count("*").alias("documents"), count_if("base_failed").alias("failures")
    host_counts = save_table(
        checked_df.filter(isnotnull("host")).groupBy("host").agg(*counts)
    )
    prior = fit_prior(host_counts)
    posterior_strength = col("documents") + prior.strength
    rate = (col("failures") + prior.mean * prior.strength) / posterior_strength
    lower_bound = rate - rules.host_standard_deviations * sqrt(
        rate * (1 - rate) / (posterior_strength + 1)
    )
    is_blocked = (rate > rules.max_host_failure_rate) & (lower_bound > prior.mean)
    return host_counts.withColumns(
        {"host_failure_rate": rate, "host_blocked": is_blocked}
    )


def fit_prior(host_counts: DataFrame) -> BetaPrior:
    """Fit a beta prior to host failure rates by the method of moments, correcting for sampling variance.

    Hosts are weighted equally so that a very large host does not dominate the prior.
    """
    rate = col("failures") / col("documents")
    mean, variance, mean_inverse_size = host_counts.agg(
        avg(rate), var_samp(rate), avg(1 / col("documents"))
    ).first()
    min_strength, max_strength = _PRIOR_STRENGTH
    if variance is None or mean in (0, 1) or mean_inverse_size == 1:
        return BetaPrior(mean or 0.0, min_strength)
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
        1 - mean_inverse_size
    )
    return BetaPrior(
        mean, max(1 / max(correlation, 1 / (max_strength + 1)) - 1, min_strength)
    )


def _with_statistics(df: DataFrame) -> DataFrame:
    """Add ``STATISTIC_COLUMNS`` using per-row expressions, which avoids a shuffle."""
    text = coalesce("text", lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    tokenized = (
        df.withColumns({"words": split_words(text), "lines": lines})
        .withColumn("marks", _sorted_window_hashes())
        .withColumn("windows", _sorted_duplicate_candidates())
    )
    statistics = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_words_in_repeated_windows(),
    }
    return tokenized.select(
        *df.columns,
        *(expr.cast("long").alias(name) for name, expr in statistics.items())
    )


def _sorted_window_hashes() -> Column:
    """Return a sorted array of longs, each packing a window's hash (high bits) and start index (low bits).

    Integers sort much faster than strings.
    """

    def pack_window(_: Column, start: Column) -> Column:
        return shiftleft(xxhash64(*_window_words(start)), _START_BITS).bitwiseOR(start)

    first_words = F.slice(
        "words", 1, greatest(size("words") - _WINDOW_WORDS + 1, lit(0))
    )
    return sort_array(transform(first_words, pack_window))


def _sorted_duplicate_candidates() -> Column:
    """Return sorted (``phrase``, ``start``) structs for windows that share a hash. Only these can be duplicates."""

    def unpack_window(packed: Column) -> Column:
        start = packed.bitwiseAND(2**_START_BITS - 1).cast("int")
        return struct(
            concat_ws(" ", *_window_words(start)).alias("phrase"), start.alias("start")
        )

    return sort_array(
        transform(
            _find_adjacent_duplicates(
                "marks", lambda packed: shiftright(packed, _START_BITS)
            ),
            unpack_window,
        )
    )


def _count_words_in_repeated_windows() -> Column:
    repeated = _find_adjacent_duplicates("windows", lambda window: window.phrase)
    word_indices = transform(
        repeated,
        lambda window: sequence(window.start, window.start + _WINDOW_WORDS - 1),
    )
    return size(array_distinct(flatten(word_indices)))


def _window_words(start: Column) -> list[Column]:
    return [get("words", start + offset) for offset in range(_WINDOW_WORDS)]


def _find_adjacent_duplicates(
    array_col: str, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array that have the same key as an adjacent element."""

    def is_duplicate(item: Column, index: Column) -> Column:
        return (key(item) == key(get(array_col, index - 1))) | (
            key(item) == key(get(array_col, index + 1))
        )

    return F.filter(array_col, is_duplicate)
