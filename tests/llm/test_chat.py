"""Example-based and round-trip tests for chat formatting. All conversations are synthetic."""

import random
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, size, spark_partition_id

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    random_text,
    collect_dicts,
    with_conflicting_columns,
)
from tillbook.llm.chat import ChatTemplate, digest_conversations, format_conversations
from tillbook.llm.jobs import CONVERSATIONS
from tillbook.sources.scratch import clone_session


def turns(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, CONVERSATIONS.schema), "part", "chunk", "learned"
    )


def reference_digests(rows):
    for conv_id in {row[0] for row in rows}:
        conv_turns = sorted(
            (n is None, n or 0, role or "", text or "")
            for row_conv_id, n, role, text in rows
            if row_conv_id == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in conv_turns)
        loss_text = "".join(
            text for *_, role, text in conv_turns if role == "assistant"
        )
        yield conv_id, len(conv_turns), sha256(transcript.encode()).hexdigest(), len(
            loss_text
        ), sha256(loss_text.encode()).hexdigest()


def test_turns_are_delimited_escaped_and_loss_masked(spark):
    rows = [
        (1, 1, "assistant", "é<|end|>\\"),
        (1, 0, "user", "😀 </s>"),
        (1, None, None, None),
    ]
    [result] = collect_dicts(format_conversations(turns(spark, rows)))
    assert result["text"] == (
        r"<|turn|>user<|text|>😀 <\/s><|end|><|turn|>assistant<|text|>é<\|end|>\\<|end|><|turn|><|text|><|end|>"
    )
    assert [
        result["text"][span["start"] :][: span["length"]]
        for span in result["loss_spans"]
    ] == ["é<\\|end|>\\\\"]
    assert result["part"] is None


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("«who»", "«says»", "«done»\n", ("[x]", "^y", "-z"))],
)
def test_adversarial_texts_and_long_conversations_round_trip(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.controls,
        *(control[:-1] for control in template.controls),
        "\\",
        "\n",
        ">",
        "$0",
        "é",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    roles = ["user", "assistant", "assistant", None, make_adversarial_text()]
    texts = [*EDGE_CASE_TEXTS, *(make_adversarial_text() for _ in range(200))]
    conv_ids = [None, None, 0, 0, 0, 0, *range(1, 9)]
    turn_numbers = [None, *[3] * 20, *range(-5, 40)]
    rows = [
        tuple(map(rng.choice, (conv_ids, turn_numbers, roles, texts)))
        for _ in range(250)
    ]
    rows += [*rows[:20], (99, 0, "assistant", random_text("long", 250_000))]
    formatted_df = format_conversations(turns(spark, rows), template, max_turns=16)
    digests_df = digest_conversations(formatted_df, template).drop("formatted_chars")
    assert_same_rows(collect_rows(digests_df), list(reference_digests(rows)))
    formatted_rows = formatted_df.select(
        "text", size(template.parse(col("text"))).alias("turns")
    ).collect()
    assert max(row.turns for row in formatted_rows) == 16
    assert all(row.text.count(template.turn_end) == row.turns for row in formatted_rows)
    assert not any(
        control in row.text for row in formatted_rows for control in template.reserved
    )


@pytest.mark.parametrize(("conv_id", "turn", "texts"), [(None, 0, 4000), (1, None, 1)])
def test_skewed_turn_number_is_spread_across_partitions(spark, conv_id, turn, texts):
    rows = [(conv_id, turn, "assistant", f"answer {n % texts}") for n in range(4000)]
    session = clone_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    formatted_df = format_conversations(
        turns(session, rows).repartition(8), max_turns=100
    )
    turns_per_partition = Counter()
    for partition_id, text in formatted_df.select(
        spark_partition_id(), "text"
    ).collect():
        turns_per_partition[partition_id] += text.count("answer")
    assert (
        turns_per_partition.total() == len(rows)
        and max(turns_per_partition.values()) < len(rows) / 3
    )
    assert collect_rows(
        digest_conversations(formatted_df).drop("formatted_chars")
    ) == list(reference_digests(rows))


def test_digest_plan_formats_short_and_long_conversations_once_each(spark, capsys):
    rows = [(1, 0, "user", "hello"), *((2, turn, "user", "again") for turn in range(3))]
    digest_conversations(
        format_conversations(turns(spark, rows), max_turns=2)
    ).explain()
    assert capsys.readouterr().out.count("MapInArrow") == len(
        ["short", "long", "digest of the long"]
    )


def test_empty_input_returns_no_rows(spark):
    assert digest_conversations(format_conversations(turns(spark, []))).collect() == []


def test_rejects_template_that_cannot_be_escaped(spark):
    with pytest.raises(ValueError, match="reversibly"):
        format_conversations(turns(spark, []), ChatTemplate(turn_end="<<end>>"))
