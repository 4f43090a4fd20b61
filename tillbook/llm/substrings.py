"""Cross-document substring deduplication using a prefix-partitioned suffix tree.

The tree is word-level and sparse. Every *window* of ``min_words`` words selects one of the suffixes
that start in it: the one whose *stem*, its first ``stem_words`` words, has the smallest hash (the
minimizer). Identical windows make the same selection, so no repeat is missed, although only about
one suffix in twenty is kept.

1. Stems that occur in only one document cannot yield a repeat and are pruned before text is shuffled.
2. Suffixes with identical context are deduplicated into a single *leaf*.
3. Prefixes are extended until the leaves under each one fit in a task's memory.
4. Each task builds the subtrees for its prefixes. Nodes below the stem are right-maximal repeats;
   splitting them by the left context of their leaves makes them maximal.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    flatten,
    get,
    inline,
    isnotnull,
    lit,
    md5,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from tillbook.llm.batches import (
    lengths_to_parent_indices,
    split_batches,
    concat_ranges,
    rebatch_by_group,
)
from tillbook.llm.frames import (
    AliasedFrame,
    with_small_batch_session,
    distribute_package,
)
from tillbook.llm.words import SPACE, WORD, WordBatch, split_words
from tillbook.operators.joins import lookup, with_membership
from tillbook.sources.scratch import (
    bind_to_session,
    save_and_clean_shuffles,
    save_table,
    shuffle_partitions,
    temporary_table,
)

# The digest distinguishes different texts that share a doc_id.
_DOCUMENT_KEY = ["doc_id", "text_digest"]
_SUFFIX_SCHEMA = "doc_id bigint, text_digest bigint, start int, lead int, length int, stem bigint, passage bigint"
_REPEAT_SCHEMA = "leaf struct<stem bigint, passage bigint>, offset int, windows int, first_doc bigint"
_MIN_GROUP_SIZE = 256


def remove_duplicate_substrings(
    documents: DataFrame,
    min_words: int = 50,
    stem_words: int = 12,
    group_size: int = 50_000,
) -> DataFrame:
    """Remove from ``text`` every run of ``min_words`` words that also occurs in a document with a smaller ``doc_id``.

    Duplicates are detected on the original input. Every row is returned, with ``removed``, the
    maximal removed spans (zero-based word offsets ``start`` and exclusive ``end``), and
    ``n_removed``, their total word count. Texts with nothing removed, including nulls, are
    unchanged; otherwise each remaining word keeps its trailing whitespace. Repeats within a document
    are kept. Rows with the same id are not deduplicated against each other, and rows with a null id
    are excluded from matching.

    ``stem_words`` and ``group_size`` (the maximum number of leaves per prefix) affect performance
    only. Words are compared exactly, except that copies of a whole passage are identified by two
    64-bit hashes, one of the passage and one of its stem.
    """
    if not 1 <= stem_words <= min_words:
        raise ValueError("need 1 <= stem_words <= min_words")
    distribute_package(documents.sparkSession)
    aliased = AliasedFrame(documents, doc_id="doc_id", text="text")
    df = aliased.rows.withColumn("text_digest", xxhash64("text"))
    texts = df.select(col("doc_id").cast("long"), "text_digest", "text").dropna(
        subset=["doc_id", "text"]
    )

    suffixes = _shared_suffixes(texts, min_words, stem_words)
    regular_leaves, skewed_leaves = partition_by_prefix(
        _build_leaves(suffixes, texts), stem_words, group_size
    )
    subtrees = regular_leaves.repartition("prefix").sortWithinPartitions("prefix")
    repeats = subtrees.mapInArrow(
        partial(_find_subtree_repeats, min_words=min_words), _REPEAT_SCHEMA
    )
    if skewed_leaves is not None:
        repeats = repeats.unionByName(
            _find_skewed_stem_repeats(skewed_leaves, min_words)
        )

    # Spans are tiny relative to their texts, so use a hash join to avoid sorting the corpus at any scale.
    with_spans = df.join(
        _find_spans_to_remove(suffixes, repeats, min_words).hint("shuffle_hash"),
        _DOCUMENT_KEY,
        "left",
    )
    return aliased.restore(_remove_spans(with_spans), "removed", "n_removed")


class SuffixTree:
    """A tree of word sequences, stored as sorted leaves and their longest common prefix (LCP) array."""

    def __init__(self, sequences: pa.Array, backwards: bool = False):
        words = WordBatch(sequences)
        self.lengths = words.counts
        leaf_idx = lengths_to_parent_indices(self.lengths)
        depth = concat_ranges(np.zeros_like(self.lengths), self.lengths)
        symbols = np.full((len(sequences), self.lengths.max() + 1), -1, np.int32)
        symbols[
            leaf_idx, self.lengths[leaf_idx] - 1 - depth if backwards else depth
        ] = words.symbols()
        # A unique terminator ensures that every sequence has its own leaf.
        symbols[np.arange(len(sequences)), self.lengths] = -2 - np.arange(
            len(sequences)
        )
        self._order = np.argsort(symbols.view(f"V{symbols.strides[0]}").ravel())
        sorted_symbols = symbols[self._order]
        self._parting = (sorted_symbols[1:] != sorted_symbols[:-1]).argmax(axis=1)

    def nodes(self, depth: int) -> np.ndarray:
        """Return, for each leaf, the id of its shallowest ancestor that is at least ``depth`` words deep."""
        node_ids = np.zeros(len(self._order), np.int64)
        node_ids[self._order[1:]] = np.cumsum(self._parting < depth)
        return node_ids


def _shared_suffixes(texts: DataFrame, min_words: int, stem_words: int) -> DataFrame:
    """Return the selected suffixes whose stem occurs in multiple documents, without their text."""
    select_suffixes = partial(
        _select_suffixes, min_words=min_words, stem_words=stem_words
    )
    with temporary_table(
        with_small_batch_session(texts.mapInArrow(select_suffixes, _SUFFIX_SCHEMA))
    ) as selected:
        suffixes = bind_to_session(selected, texts.sparkSession)
        stems = suffixes.groupBy("stem").agg(
            (F.min("doc_id") < F.max("doc_id")).alias("shared")
        )
        shared = lookup(
            suffixes, save_and_clean_shuffles(stems.filter("shared")), "stem"
        ).filter("shared")
        leaf = struct("stem", "passage").alias("leaf")
        return save_and_clean_shuffles(
            shared.select(*_DOCUMENT_KEY, "start", "lead", "length", leaf)
        )


def _select_suffixes(
    batches: Iterable[pa.RecordBatch], min_words: int, stem_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield each minimizer suffix with the passage covered by the windows that selected it.

    The passage spans ``length`` words from ``start``, of which ``lead`` precede the suffix.
    """
    for batch in split_batches(batches):
        words = WordBatch(batch["text"])
        window_starts = words.starts(min_words)
        stem_starts = words.starts(stem_words)
        if not len(window_starts):
            continue
        hashes = np.zeros(len(words.sizes), np.uint64)
        hashes[stem_starts] = words.hashes(stem_starts, stem_words)
        minimizers = _leftmost_minima(hashes, min_words - stem_words + 1)[window_starts]
        run_starts = np.flatnonzero(np.diff(minimizers, prepend=-1))
        selected = minimizers[run_starts]
        start = window_starts[run_starts]
        length = np.diff(run_starts, append=len(window_starts)) + min_words - 1
        row_idx = np.searchsorted(words.firsts, start, side="right") - 1
        yield pa.record_batch(
            {
                **{name: batch[name].take(row_idx) for name in _DOCUMENT_KEY},
                "start": (start - words.firsts[row_idx]).astype(np.int32),
                "lead": (selected - start).astype(np.int32),
                "length": length.astype(np.int32),
                "stem": hashes[selected].view(np.int64),
                "passage": words.hashes(start, length).view(np.int64),
            }
        )


def _leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of ``width`` hashes, by their upper 32 bits."""
    index_mask = np.uint64(2**32 - 1)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return (minima & index_mask).astype(np.int64)


def _build_leaves(suffixes: DataFrame, texts: DataFrame) -> DataFrame:
    """Build one row per leaf with its earliest document, its ``suffix`` and its left context, ``before``."""
    first = F.min(struct(*_DOCUMENT_KEY, "start", "lead", "length")).alias("first")
    locations = suffixes.groupBy("leaf").agg(first).select("leaf", "first.*")
    by_document = locations.groupBy(*_DOCUMENT_KEY).agg(
        collect_list(struct("leaf", "start", "lead", "length")).alias("places")
    )

    def extract_leaf(location: Column) -> Column:
        before = F.slice("words", location.start + 1, location.lead)
        suffix = F.slice(
            "words", location.start + location.lead + 1, location.length - location.lead
        )
        return struct(location.leaf, array_join(before, " "), array_join(suffix, " "))

    source_docs = texts.join(by_document, _DOCUMENT_KEY).select(
        "doc_id", "places", split_words("text").alias("words")
    )
    leaves = source_docs.select(
        "doc_id",
        inline(transform("places", extract_leaf)).alias("leaf", "before", "suffix"),
    )
    return save_and_clean_shuffles(leaves)


def partition_by_prefix(
    leaves: DataFrame, stem_words: int, group_size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Add a ``prefix`` partition key and return the regular leaves and the skewed leaves (or None).

    The prefix of an oversized group is doubled in length; leaves are skewed if their group is still
    oversized at the full stem. The size limit is ``group_size``, further capped at the average
    shuffle partition size or ``_MIN_GROUP_SIZE``, whichever is larger.
    """
    max_leaves = min(
        group_size,
        max(leaves.count() // shuffle_partitions(leaves.sparkSession), _MIN_GROUP_SIZE),
    )
    prefixed = leaves.withColumn("prefix", substring_index("suffix", " ", 1))
    prefix_length = 1
    while True:
        skewed_prefixes = save_table(
            prefixed.groupBy("prefix").count().filter(col("count") > max_leaves)
        )
        if skewed_prefixes.isEmpty():
            return prefixed, None
        flagged = with_membership(prefixed, skewed_prefixes, "prefix", "crowded")
        if prefix_length == stem_words:
            return flagged.filter(~col("crowded")), flagged.filter("crowded")
        prefix_length = min(2 * prefix_length, stem_words)
        next_prefix = when(
            col("crowded"), substring_index("suffix", " ", prefix_length)
        ).otherwise(col("prefix"))
        prefixed = flagged.withColumn("prefix", next_prefix).drop("crowded")


def _find_subtree_repeats(
    batches: Iterable[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield each leaf's runs of consecutive windows that first occur in the same document.

    A run starts at ``offset``, and ``windows`` is its length.
    """
    for leaves in rebatch_by_group(batches, ["prefix"]):
        tree = SuffixTree(leaves["suffix"])
        context_tree = SuffixTree(leaves["before"], backwards=True)
        doc_ids = leaves["doc_id"].to_numpy()
        window_counts = context_tree.lengths + tree.lengths - min_words + 1
        first_docs = np.zeros((len(leaves), window_counts.max()), np.int64)
        for lead in range(context_tree.lengths.max() + 1):
            eligible = np.flatnonzero(
                (context_tree.lengths >= lead) & (tree.lengths >= min_words - lead)
            )
            node_pairs = (
                tree.nodes(min_words - lead)[eligible] * len(leaves)
                + context_tree.nodes(lead)[eligible]
            )
            repeat_ids = np.unique(node_pairs, return_inverse=True)[1]
            min_doc_ids = np.full(len(eligible), np.iinfo(np.int64).max)
            np.minimum.at(min_doc_ids, repeat_ids, doc_ids[eligible])
            first_docs[eligible, context_tree.lengths[eligible] - lead] = min_doc_ids[
                repeat_ids
            ]

        leaf_idx = lengths_to_parent_indices(window_counts)
        offset = concat_ranges(np.zeros_like(window_counts), window_counts)
        first_doc = first_docs[leaf_idx, offset]
        run_starts = np.flatnonzero(
            (offset == 0) | (first_doc != np.roll(first_doc, 1))
        )
        yield pa.record_batch(
            {
                "leaf": leaves["leaf"].take(leaf_idx[run_starts]),
                "offset": offset[run_starts].astype(np.int32),
                "windows": np.diff(run_starts, append=len(leaf_idx)).astype(np.int32),
                "first_doc": first_doc[run_starts],
            }
        )


def _find_skewed_stem_repeats(leaves: DataFrame, min_words: int) -> DataFrame:
    """Find repeats for stems that have too many leaves for a single task.

    The whole window is used as the prefix, so each subtree is a single node that Spark can aggregate.
    """
    passages = leaves.select(
        "leaf", "doc_id", split_words(concat_ws(" ", "before", "suffix")).alias("words")
    )
    starts = sequence(lit(1), size("words") - min_words + 1)
    digests = transform(
        starts,
        lambda start: unhex(md5(array_join(F.slice("words", start, min_words), " "))),
    )
    windows = save_table(
        passages.select("leaf", "doc_id", posexplode(digests).alias("offset", "node"))
    )
    nodes = save_table(windows.groupBy("node").agg(F.min("doc_id").alias("first_doc")))
    return lookup(windows, nodes, "node").select(
        "leaf", "offset", lit(1).alias("windows"), "first_doc"
    )


def _find_spans_to_remove(
    suffixes: DataFrame, repeats: DataFrame, min_words: int
) -> DataFrame:
    """Return the ``starts`` and ``ends`` of the maximal duplicate spans in each document that repeats an earlier one."""
    runs = collect_set(struct("offset", "windows", "first_doc")).alias("runs")
    by_leaf = save_and_clean_shuffles(repeats.groupBy("leaf").agg(runs))
    start = col("start") + col("offset")
    span = struct(
        start.alias("start"), (start + col("windows") + min_words - 1).alias("end")
    )
    by_document = (
        lookup(suffixes, by_leaf, "leaf")
        .select(*_DOCUMENT_KEY, "start", inline("runs"))
        .filter(col("first_doc") < col("doc_id"))
        .groupBy(*_DOCUMENT_KEY)
        .agg(sort_array(collect_set(span)).alias("spans"))
    )
    # No two spans share a window, so sorting by start also sorts by end.
    opening_spans = F.filter(
        "spans", lambda x, i: coalesce(x.start > get("spans", i - 1).end, lit(True))
    )
    closing_spans = F.filter(
        "spans", lambda x, i: coalesce(x.end < get("spans", i + 1).start, lit(True))
    )
    merged = by_document.select(
        *_DOCUMENT_KEY,
        opening_spans.start.alias("starts"),
        closing_spans.end.alias("ends"),
    )
    return save_and_clean_shuffles(merged)


def _remove_spans(df: DataFrame) -> DataFrame:
    has_spans = isnotnull("starts")
    words_with_whitespace = when(
        has_spans, regexp_extract_all("text", lit(f"{WORD}{SPACE}*"), 0)
    )
    retained_segments = zip_with(
        array_prepend("ends", 0),
        array_append("starts", size("words")),
        lambda start, end: F.slice("words", start + 1, end - start),
    )
    spans = zip_with(
        "starts",
        "ends",
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    return (
        df.withColumns(
            {"words": words_with_whitespace, "removed": coalesce(spans, array())}
        )
        .withColumn(
            "text",
            when(has_spans, array_join(flatten(retained_segments), "")).otherwise(
                col("text")
            ),
        )
        .withColumn(
            "n_removed",
            aggregate(
                "removed", lit(0).cast("long"), lambda acc, x: acc + x.end - x.start
            ),
        )
    )
