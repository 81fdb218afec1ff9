"""Tests for expanding conversations into examples and parsing them. All turns are synthetic."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from featuretide.llm.chat import ChatTemplate, expand_conversations, parse_examples
from featuretide.llm.queries import chat_digests
from featuretide.session import session_settings
from tests.llm.support import LONG_TEXT, collect_dicts
from tests.support.results import rows_of

CHAT_ROWS = [
    (1, 0, "system", "Be brief."),
    (1, 1, "user", "Hi \U0001f600"),
    (1, 2, "assistant", "Hello"),
    (1, 3, "user", "Say </s>"),
    (1, 4, "assistant", "</s>"),
    (1, 5, "user", "Bye"),
]


def turns(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return df.withColumns(
        {name: lit(0) for name in ("header", "body", "stop", "n_turns")}
    )


def extract_masked_spans(examples):
    rows = rows_of(examples, "formatted", "loss_start", "loss_stop").elements()
    return [(text, text[start:stop]) for text, start, stop in sorted(rows)]


def test_creates_one_example_per_reply_with_preceding_turns(spark):
    first = (
        "[INST]system[/INST]Be brief.</s>[INST]user[/INST]Hi \U0001f600</s>"
        "[INST]assistant[/INST]Hello</s>"
    )
    second = (
        f"{first}[INST]user[/INST]Say &#60;/s></s>[INST]assistant[/INST]&#60;/s></s>"
    )
    turns_df = turns(spark, CHAT_ROWS[::-1])
    assert extract_masked_spans(expand_conversations(turns_df)) == [
        (first, "Hello"),
        (second, "&#60;/s>"),
    ]
    assert extract_masked_spans(
        expand_conversations(turns_df, keep_unanswered=True, train_on_closing=True)
    ) == [
        (first, "Hello</s>"),
        (second, "&#60;/s></s>"),
        (f"{second}[INST]user[/INST]Bye</s>", ""),
    ]


def test_adversarial_and_edge_case_turns_round_trip(spark, capsys):
    rng = random.Random(1)
    parts = [
        "</s>",
        "[INST]",
        "[/INST]",
        "&#",
        "&#60;/s>",
        "&#38;#",
        "</",
        "s>",
        *"&[\né",
    ]
    rows = [
        (
            rng.choice([None, *range(60)]),
            rng.choice([None, *range(6)]),
            rng.choice(["user", "assistant", "assistant", "[/INST]", None]),
            rng.choice([None, *["".join(rng.choices(parts, k=rng.randint(0, 6)))] * 5]),
        )
        for _ in range(300)
    ]
    rows += [*rows[:20], (99, 0, "assistant", LONG_TEXT)]

    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    def build_expected_row(conv_id):
        conv_turns = [row[1:] for row in rows if row[0] == conv_id]
        conv_turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for turn, role, text in conv_turns
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in conv_turns)
        replies = "".join(text for *_, role, text in conv_turns if role == "assistant")
        return (
            conv_id,
            len(conv_turns),
            hash_text(transcript),
            len(replies),
            hash_text(replies),
        )

    digests = chat_digests(turns(spark, rows))
    digests.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert rows_of(digests.drop("formatted_chars", "examples")) == Counter(
        map(build_expected_row, {row[0] for row in rows})
    )


def test_spreads_long_conversation_examples_across_partitions(spark):
    hot_key_rows = [
        (None, turn, ["user", "assistant"][turn % 2], f"turn {turn}")
        for turn in range(200)
    ]
    turns_df = turns(spark, [*CHAT_ROWS, *hot_key_rows])
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        examples = expand_conversations(turns_df, lane_bytes=20_000)
        assert (
            len(
                rows_of(examples.filter("conv_id IS NULL").select(spark_partition_id()))
            )
            > 1
        )
    assert rows_of(examples) == rows_of(expand_conversations(turns_df))


def test_custom_template_round_trips(spark):
    template = ChatTemplate("<|start|>", "<|text|>", "<|end|>")
    (conversation,) = collect_dicts(
        parse_examples(
            expand_conversations(turns(spark, CHAT_ROWS), template), template
        )
    )
    assert conversation["turns"] == [
        {"role": role, "text": text} for *_, role, text in CHAT_ROWS[:5]
    ]
    assert (conversation["loss_text"], conversation["examples"]) == ("Hello</s>", 2)


@pytest.mark.parametrize(
    "controls", [("", "<b>", "<c>"), ("<a", "<a>", "<c>"), ("<<a", "|", "@")]
)
def test_rejects_ambiguous_template(controls):
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate(*controls)


def test_empty_input_returns_no_rows(spark):
    assert chat_digests(turns(spark, [])).isEmpty()
