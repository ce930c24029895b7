"""Tests for chat layout normalization and template round trips. All turns are synthetic."""

import hashlib
import json
import random

import pytest
from pyspark.sql.functions import col

from specworth.llm.chat_formatting import (
    ChatTemplate,
    compute_conversation_digests,
    format_chats,
)
from specworth.llm.chat_layouts import (
    LAYOUTS,
    SingleTurn,
    normalize_turns,
    collect_turns,
)

TURNS = [("user", "Hi?"), ("assistant", "Yes.")]
MESSAGES = [{"role": role, "content": text} for role, text in TURNS]
ROW_SCHEMA = "conv_id long, turn long, role string, text string"


def test_all_layouts_normalize_to_canonical_turns(spark):
    speakers = [{"from": "human", "value": "Hi?"}, {"from": "gpt", "value": "Yes."}]
    multipart = [
        {"role": "user", "content": [{"text": "H"}, {"image": 1}, {"text": "i?"}]}
    ]
    cases = [
        ({"messages": MESSAGES}, "messages", TURNS),
        (
            {"messages": [dict(reversed(m.items())) for m in MESSAGES * 2]},
            "messages",
            TURNS * 2,
        ),
        ({"prompt": "Hi?", "messages": multipart + MESSAGES[1:]}, "messages", TURNS),
        ({"messages": [{"role": None, "content": None}]}, "messages", [("", "")]),
        (
            {"conversations": speakers, "system": "S"},
            "speakers",
            [("system", "S"), *TURNS],
        ),
        (
            {"dialog": [{"question": "Hi?", "answer": "Yes."}] * 2},
            "exchanges",
            TURNS * 2,
        ),
        ({"instruction": "Hi?", "input": "", "output": "Yes."}, "instruction", TURNS),
        (
            {"instruction": "Add.", "context": "1 1", "response": 2},
            "instruction_context",
            [("user", "Add.\n\n1 1"), ("assistant", "2")],
        ),
        ({"prompt": "Hi?", "completion": "Yes.", "system": None}, "prompt", TURNS),
        ({"ask": {"text": "Hi?"}, "reply": {"text": "Yes."}}, "own", TURNS),
        ({"ask": "Hi?", "reply": "Yes."}, None, None),
        ([1], None, None),
    ]
    records = [json.dumps(record) for record, _, _ in cases] + ["{broken", "", None]
    rows = [(n, record, "mine", "mine") for n, record in enumerate(records)]
    df = spark.createDataFrame(
        rows, "n int, record string, parsed string, layout string"
    )
    custom_layouts = {
        "own": (SingleTurn("user", "ask.text"), SingleTurn("assistant", "reply.text"))
    }

    actual = sorted(normalize_turns(df, LAYOUTS | custom_layouts).collect())

    expected = [case[1:] for case in cases] + [(None, None)] * 3
    assert [(row.layout, row.turns) for row in actual] == expected
    assert actual[0].fingerprint == actual[1].fingerprint != actual[2].fingerprint
    assert [row.fingerprint for row in actual[-3:]] == [None] * 3
    assert {row.parsed for row in actual} == {"mine"}


@pytest.mark.parametrize("markers", [(), ("<|start|>", "<|sep|>", "<|end|>")])
def test_template_round_trips_arbitrary_text(spark, markers):
    template = ChatTemplate(*markers)
    rng = random.Random(5)
    delimiters = [template.start, template.separator, template.end]
    fragments = [
        *delimiters,
        "\\",
        "\\\\",
        "<",
        "<\\/turn>",
        "\n",
        "$1",
        "### Assistant:",
        "\U0001f600",
    ]

    def generate_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    chats = [
        [
            (rng.choice(["user", "assistant", generate_text()]), generate_text())
            for _ in range(n % 5)
        ]
        for n in range(200)
    ]
    chats += [[("assistant", "long " * 100_000)], None]
    schema = "n int, turns array<struct<role: string, text: string>>"
    formatted_df = format_chats(
        spark.createDataFrame(enumerate(chats), schema), template
    )

    parsed_df = formatted_df.withColumn("back", template.parse(col("formatted")))
    *actual, null_row = sorted(parsed_df.collect())

    assert (null_row.formatted, null_row.loss_mask) == (None, None)
    for turns, row in zip(chats, actual):
        assert row.back == turns
        assert [row.formatted.count(marker) for marker in delimiters] == [
            len(turns)
        ] * 3
        assert len(row.loss_mask) == sum(role == "assistant" for role, _ in turns)
        for start, length in row.loss_mask:
            assert row.formatted[:start].endswith(f"assistant{template.separator}")
            assert row.formatted.index(template.end, start) == start + length


def test_digests_cover_every_part_of_a_long_conversation(spark):
    rows = [
        (1, n, ("user", "assistant")[n % 2], f"\\é{n}</turn>") for n in range(-5, 40)
    ]
    rows += [(2, None, "assistant", "z"), (2, 0, None, "a"), (2, 1, "assistant", None)]
    rows += [(None, 0, "user", "b"), (None, 0, "user", "a"), (None, 0, "user", "a")]
    parts = collect_turns(
        spark.createDataFrame(rows[::-1], ROW_SCHEMA), turns_per_part=4
    )

    actual = {
        row.conv_id: row[1:5]
        for row in compute_conversation_digests(format_chats(parts)).collect()
    }

    def compute_expected_digests(conv_id):
        conv_rows = (row[1:] for row in rows if row[0] == conv_id)
        turns = sorted(
            (n is None, n, role or "", text or "") for n, role, text in conv_rows
        )
        full_text = "".join(f"{role}\n{text}\n" for _, _, role, text in turns)
        loss_text = "".join(text for _, _, role, text in turns if role == "assistant")
        full_hash, loss_hash = (
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        return len(turns), full_hash, len(loss_text), loss_hash

    assert actual == {
        conv_id: compute_expected_digests(conv_id) for conv_id in (1, 2, None)
    }


def test_part_size_is_bounded_with_duplicate_or_null_turn_numbers(spark, as_if_large):
    rows = [(1, None, "user", f"{n:02}") for n in range(30)]
    rows += [(None, 0, "user", "again")] * 21 + [
        (None, 0, "user", "b"),
        (None, -9, "user", "c"),
    ]
    rows += [(3, n // 3, "assistant", f"{n:02}") for n in range(25)]
    rows += [(4, n, "user", f"{n:02}") for n in range(10)]
    parts = collect_turns(
        spark.createDataFrame(rows[::-1], ROW_SCHEMA), turns_per_part=4
    ).collect()

    assert max(len(part.turns) for part in parts) == 4
    assert len({(part.conv_id, part.part) for part in parts}) == len(parts)
    for conv_id in (1, None, 3, 4):
        actual = sorted(
            (part.part, part.turns) for part in parts if part.conv_id == conv_id
        )
        expected = sorted(
            (turn or 0, text) for key, turn, _, text in rows if key == conv_id
        )
        assert [turn.text for _, turns in actual for turn in turns] == [
            text for _, text in expected
        ]


def test_empty_input_returns_no_conversations(spark):
    records = spark.createDataFrame([], "conv_id long, part long, record string")
    assert (
        compute_conversation_digests(format_chats(normalize_turns(records))).collect()
        == []
    )
