"""Chat formatting tests. All conversations are synthetic; some imitate the template's markers."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from corpusmill.llm import chat
from corpusmill.llm.chat import (
    ChatTemplate,
    format_conversations,
    merge_conversation_parts,
)
from corpusmill.operators.joins import create_local_dataframe

ROLES = {
    "s": "system",
    "u": "user",
    "a": "assistant",
    "t": "tool",
    "x": "stranger",
    "-": None,
}


def turns(spark, rows):
    df = create_local_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return df.withColumns(
        {name: lit(1) for name in ("key", "part", "segments", "valid")}
    )


def round_trip_conversations(spark, rows, template=ChatTemplate(), **options):
    merged = merge_conversation_parts(
        format_conversations(turns(spark, rows), template, **options)
    )
    text = chat.formatted_text(col("segments"))
    trained = chat.trained_text(col("segments"), template)
    parsed = merged.withColumns(
        {"text": text, "turns": template.read_turns(text), "trained": trained}
    )
    return {row.conv_id: row for row in parsed.collect()}


def test_segments_and_loss_flags_follow_the_template(spark):
    rows = [(1, 1, "assistant", "Hi</t>"), (1, 0, "user", "Hello")]
    template = ChatTemplate("<t>", ":", "</t>", "", escape="~", train_on_turn_end=True)
    actual = round_trip_conversations(spark, rows, template)[1]
    assert actual.text == "<t>user:Hello</t><t>assistant:Hi~2;</t>"
    assert [text for text, loss in actual.segments if loss] == ["Hi~2;", "</t>"]


def test_escaping_prevents_turn_injection_via_text_or_role(spark):
    rng = random.Random(1)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "<|im_",
        "end|>",
        "␛",
        "␛1;",
        "0;",
        "2;",
        "\n",
        "\\",
        "😀",
        "$1",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(600)
    ] + ["x" * 10**6]
    rows = [
        (n % 40, n, rng.choice(["assistant", texts[n - 1][:30]]), text)
        for n, text in enumerate(texts)
    ]
    for conv_id, actual in round_trip_conversations(
        spark, rows, turns_per_part=100
    ).items():
        expected = [(role, text) for key, _, role, text in rows if key == conv_id]
        assert list(map(tuple, actual.turns)) == expected
        assert actual.trained == "".join(
            text for role, text in expected if role == "assistant"
        )
        assert (
            actual.text.count("<|im_start|>")
            == actual.text.count("<|im_end|>")
            == len(expected)
        )


@pytest.mark.parametrize("turns_per_part", [1, 3, 1024])
def test_role_sequence_validation_is_independent_of_part_size(spark, turns_per_part):
    expected = dict.fromkeys(["ua", "suaua", "uatauata"], (True, True))
    expected |= dict.fromkeys(["s", "uau"], (True, False))
    expected |= dict.fromkeys(
        ["a", "uauua", "uasua", "ux", "u-a", "ssua"], (False, False)
    )
    rows = [
        (n, turn, ROLES[role], "text")
        for n, roles in enumerate(expected)
        for turn, role in enumerate(roles)
    ]
    actual = round_trip_conversations(spark, rows[::-1], turns_per_part=turns_per_part)
    assert {
        roles: (actual[n].valid, actual[n].complete) for n, roles in enumerate(expected)
    } == expected


def test_handles_nulls_ties_duplicates_and_empty_input(spark):
    rows = [(None, None, "user", "last"), (None, 5, "user", None), (None, 5, None, "b")]
    rows += [(None, -9, "assistant", "a")] * 2
    expected = [
        ("assistant", "a"),
        ("assistant", "a"),
        ("", "b"),
        ("user", ""),
        ("user", "last"),
    ]
    assert (
        list(map(tuple, round_trip_conversations(spark, rows)[None].turns)) == expected
    )
    assert round_trip_conversations(spark, []) == {}


def test_large_conversation_is_formatted_in_bounded_parts(spark):
    conversation = spark.range(50_000).selectExpr(
        "7L conv_id",
        "id turn",
        "if(id % 2 = 0, 'user', 'assistant') role",
        "'words' text",
    )
    parts = (
        format_conversations(conversation)
        .select("part", "complete", F.size("segments"))
        .collect()
    )
    assert sorted(row.part for row in parts) == list(range(49))
    assert all(complete and size <= 4 * 1024 for _, complete, size in parts)
