"""Format conversations as training text with a loss mask, using vectorised byte operations."""

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    asc_nulls_last,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    size,
    spark_partition_id,
    split,
    struct,
    substring,
    substring_index,
    transform,
)

from tillbook.llm.batches import (
    split_at_offsets,
    flatten_to_bytes,
    group_offsets,
    lengths_to_offsets,
    split_batches,
    iter_chunk_slices,
    concat_ranges,
    rebatch_by_group,
)
from tillbook.llm.frames import distribute_package
from tillbook.operators.joins import with_membership
from tillbook.sources.scratch import save_table

_FORMATTED_SCHEMA = (
    "conv_id bigint, text string, loss_spans array<struct<start int, length int>>"
)
_DIGEST_COLUMNS = {
    "conv_id": "bigint",
    "n_turns": "bigint",
    "turns_sha256": "string",
    "loss_chars": "bigint",
    "loss_sha256": "string",
    "formatted_chars": "bigint",
}


class ChatTemplate(NamedTuple):
    """Template that renders a turn as ``turn_start``, role, ``text_start``, text and ``turn_end``.

    Within roles and texts, these markers and the ``reserved`` strings of other templates are escaped
    with a backslash after their first character, and backslashes are doubled. For escaping to be
    reversible, a control string must have at least two characters and no backslash, and only its
    first character may be one that starts a control string.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "<|end|>"
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<|startoftext|>",
        "<|endoftext|>",
    )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.text_start, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        first_chars = {control[:1] for control in self.controls}
        if any(
            len(control) < 2 or "\\" in control or first_chars & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                f"the control strings {self.controls} cannot be escaped reversibly"
            )
        control_patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        char_class = re.escape("".join(["\\", *sorted(first_chars)]))
        alternatives = "|".join([r"\\", *control_patterns])
        # Most characters cannot start a match; the lookahead rejects them without trying each alternative.
        return regexp_replace(text, f"(?=[{char_class}])(?:{alternatives})", r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted_text: Column) -> Column:
        """Parse formatted text into an array of ``role`` and ``text`` structs, one per turn."""

        def parse_turn(raw_turn: Column) -> Column:
            role = substring_index(raw_turn, self.text_start, 1)
            text = substring_index(
                substring_index(raw_turn, self.text_start, -1), self.turn_end, 1
            )
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted_text, re.escape(self.turn_start)), ""),
            parse_turn,
        )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    target_role: str = "assistant",
    max_turns: int = 1024,
) -> DataFrame:
    """Format turns as training records with ``conv_id``, ``part``, ``text`` and ``loss_spans`` columns.

    The input has ``conv_id``, ``turn``, ``role`` and ``text`` columns. Loss spans (zero-based ``start``
    and ``length``, in code points) cover the texts of ``target_role``. Rows are sorted by turn (nulls
    last), then by role and text. Null roles and texts become empty strings. Duplicate rows are kept
    as separate turns, and rows with a null ``conv_id`` form one conversation.

    Each conversation produces one record with a null ``part``, unless it exceeds ``max_turns`` rows.
    Longer conversations are split across tasks, even if all their rows are identical, into records of
    at most ``max_turns`` turns, ordered by ``part``. Split boundaries can vary between runs.
    """
    if max_turns < 1:
        raise ValueError("max_turns must be positive")
    distribute_package(turns.sparkSession)
    sort_keys = ["conv_id", asc_nulls_last("turn"), "role", "text"]
    escaped_columns = [
        template.escape(col(name)).alias(name) for name in ("role", "text")
    ]
    is_target = (col("role") == target_role).alias("learned")

    def format_partitions(
        partitioned_df: DataFrame, part_turns: int | None = None
    ) -> DataFrame:
        sorted_df = partitioned_df.sortWithinPartitions(*sort_keys).select(
            "conv_id", *escaped_columns, is_target
        )
        records = sorted_df.mapInArrow(
            partial(_format_batches, template=template, part_turns=part_turns),
            _FORMATTED_SCHEMA,
        )
        part = monotonically_increasing_id() if part_turns else lit(None).cast("long")
        return records.select("conv_id", part.alias("part"), "text", "loss_spans")

    df = turns.select(
        col("conv_id").cast("long"), col("turn").cast("long"), "role", "text"
    ).fillna("")
    # Wrap the ID in a struct to get a null-safe join key.
    df = df.withColumn("conversation", struct("conv_id"))
    long_conversations = save_table(
        df.groupBy("conversation").count().filter(col("count") > max_turns)
    )
    if long_conversations.isEmpty():
        return format_partitions(df.repartition("conv_id"))
    flagged_df = with_membership(df, long_conversations, "conversation", "divided")
    # Salt with the source partition ID: it spreads out even exact duplicates and is stable across task retries.
    multipart_df = (
        flagged_df.filter("divided")
        .withColumn("origin", spark_partition_id())
        .repartitionByRange(*sort_keys, "origin")
    )
    return format_partitions(
        flagged_df.filter("NOT divided").repartition("conv_id")
    ).unionByName(format_partitions(multipart_df, max_turns))


def digest_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted records and compute each conversation's counts and SHA-256 digests.

    ``turns_sha256`` hashes each turn's role and text, each followed by a line feed. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text under the loss mask. Partial digests cannot be
    merged, so the records of a multipart conversation are streamed through a single task.
    """
    distribute_package(formatted_df.sparkSession)
    loss_texts = transform(
        "loss_spans", lambda span: substring("text", span.start + 1, span.length)
    )
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    parsed_df = formatted_df.withColumn("turns", template.parse(col("text"))).select(
        "conv_id",
        "part",
        size("turns").alias("n_turns"),
        array_join(lines, "").alias("transcript"),
        template.unescape(array_join(loss_texts, "")).alias("loss"),
        F.length("text").alias("formatted_chars"),
    )
    single_part_digests = parsed_df.filter(isnull("part")).withColumns(
        {
            "turns_sha256": sha2("transcript", 256),
            "loss_chars": F.length("loss"),
            "loss_sha256": sha2("loss", 256),
        }
    )
    multipart_df = (
        parsed_df.filter(isnotnull("part"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    multipart_digests = multipart_df.mapInArrow(
        _digest_batches, ", ".join(map(" ".join, _DIGEST_COLUMNS.items()))
    )
    return single_part_digests.select(
        *(col(name).cast(data_type) for name, data_type in _DIGEST_COLUMNS.items())
    ).unionByName(multipart_digests)


def concat_segments(
    segments: list[str | pa.Array], record_offsets: np.ndarray
) -> pa.Array:
    """Concatenate each row's literal and column segments into one buffer, split into records at the given row offsets."""
    offsets = _segment_offsets(segments, record_offsets[-1], pc.binary_length)
    buffer = pa.allocate_buffer(offsets[-1])
    output = np.frombuffer(buffer, np.uint8)
    for segment, starts in zip(segments, offsets[:-1].reshape(-1, len(segments)).T):
        if isinstance(segment, str):
            data = np.frombuffer(segment.encode(), np.uint8)
            output[starts[:, None] + np.arange(len(data))] = data
            continue
        for chunk in iter_chunk_slices(segment):
            data, chunk_offsets = flatten_to_bytes(segment[chunk])
            output[concat_ranges(starts[chunk], np.diff(chunk_offsets))] = data
    return (
        split_at_offsets(buffer, offsets[record_offsets * len(segments)])
        .cast(pa.binary())
        .view(pa.string())
    )


def _segment_offsets(
    segments: list[str | pa.Array],
    num_rows: int,
    length_func: Callable[[pa.Array], pa.Array],
) -> np.ndarray:
    """Return the start offset of every segment in row-major order, followed by the final end offset."""
    lengths = np.empty((num_rows, len(segments)), np.int64)
    for i, segment in enumerate(segments):
        lengths[:, i] = length_func(
            pa.array([segment]) if isinstance(segment, str) else segment
        ).to_numpy()
    return lengths_to_offsets(lengths)


def _format_batches(
    batches: Iterable[pa.RecordBatch], template: ChatTemplate, part_turns: int | None
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one record per conversation, or per part of at most ``part_turns`` turns if set."""
    for turns in batches if part_turns else rebatch_by_group(batches, ["conv_id"]):
        record_offsets = np.union1d(
            group_offsets(turns, ["conv_id"]),
            np.arange(0, len(turns), part_turns or len(turns)),
        )
        segments = [
            template.turn_start,
            turns["role"],
            template.text_start,
            turns["text"],
            template.turn_end,
        ]
        char_offsets = _segment_offsets(segments, len(turns), pc.utf8_length)[
            :-1
        ].reshape(len(turns), -1)
        turn_start, _, _, text_start, text_end = char_offsets.T.astype(np.int32)
        is_target = turns["learned"].to_numpy(zero_copy_only=False)
        start = text_start - np.repeat(
            turn_start[record_offsets[:-1]], np.diff(record_offsets)
        )
        length = text_end - text_start
        spans = pa.StructArray.from_arrays(
            [start[is_target], length[is_target]], ["start", "length"]
        )
        yield (
            turns.select(["conv_id"])
            .take(record_offsets[:-1])
            .append_column("text", concat_segments(segments, record_offsets))
            .append_column(
                "loss_spans",
                pa.ListArray.from_arrays(
                    lengths_to_offsets(is_target)[record_offsets], spans
                ),
            )
        )


def _digest_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records = (
        record
        for batch in split_batches(batches, "transcript")
        for record in batch.to_pylist()
    )
    for conv_id, parts in groupby(records, key=lambda record: record["conv_id"]):
        transcript_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        counts = np.zeros(3, np.int64)
        for part in parts:
            transcript_hash.update(part["transcript"].encode())
            loss_hash.update(part["loss"].encode())
            counts += part["n_turns"], len(part["loss"]), part["formatted_chars"]
        n_turns, loss_chars, formatted_chars = counts
        values = (
            n_turns,
            transcript_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )
        yield pa.record_batch(
            [pa.array([conv_id], pa.int64()), *([value] for value in values)],
            list(_DIGEST_COLUMNS),
        )
