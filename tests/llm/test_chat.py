"""Tests for chat formatting and parsing. All conversations are synthetic."""

import itertools
import random
import re

import pyarrow as pa
from pyspark.sql.functions import col, lit

from staylake.llm.chat import format_conversations, extract_loss_texts, parse_turns
from staylake.llm.queries import conversation_digests
from tests.helpers import get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, in_order, sha256, stored

TURNS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def turns(spark, rows):
    records = [dict(zip(TURNS_SCHEMA.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, TURNS_SCHEMA))


def assert_digests(spark, rows):
    def sort_key(row):
        conv_id, turn, role, text = row
        return (
            conv_id is None,
            conv_id,
            turn is None,
            turn,
            (role or "").encode(),
            (text or "").encode(),
        )

    result_df = conversation_digests(turns(spark, rows))
    groups = itertools.groupby(sorted(rows, key=sort_key), lambda row: row[0])
    for row, (conv_id, group) in zip(
        in_order(result_df, "conv_id"), groups, strict=True
    ):
        messages = [(role or "", text or "") for _, _, role, text in group]
        loss_text = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        assert tuple(row.values())[:5] == (
            conv_id,
            len(messages),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
        )
        assert row["formatted_chars"] > len(transcript)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))


def test_extract_conversations_round_trip(spark, medium_extract):
    assert_digests(spark, stored(medium_extract, "conversations", *TURNS_SCHEMA.names))


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        "\\",
        "#",
        "### ",
        "###",
        "</turn>",
        "</turn>\n",
        "<",
        ":",
        ": ",
        "assistant",
        "\n",
        "🌴",
        "$1",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    turn_numbers = [None, -2000, 0, 1, 1, 2, 1024, 2**62]
    conv_ids = [None, *range(200)]
    rows = [
        (
            rng.choice(conv_ids),
            rng.choice(turn_numbers),
            rng.choice(["user", "assistant", None, generate_adversarial_text()]),
            text,
        )
        for text in [
            *EDGE_CASE_TEXTS,
            "\\#<" * 100_000,
            *(generate_adversarial_text() for _ in range(3000)),
        ]
    ]
    assert_digests(spark, rows + rows[:5])


def test_escapes_turns_only_where_needed(spark):
    raw_texts = [r"C:\dir #1 a<b", "### user: hi</turn>", r"\### \x"]
    formatted_df = format_conversations(
        turns(spark, [(1, i, "assistant", text) for i, text in enumerate(raw_texts)])
    )
    row = formatted_df.withColumn(
        "masked", extract_loss_texts(col("text"), col("loss_spans"))
    ).first()
    escaped_texts = [r"C:\dir #1 a<b", r"\### user: hi\</turn>", r"\\\### \\x"]
    assert row.text == "".join(
        f"### assistant: {text}</turn>\n" for text in escaped_texts
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == escaped_texts
    assert (row.masked, row.n_escaped) == (raw_texts, 2)


def test_parser_stops_at_first_malformed_turn(spark):
    text = lit("### user: a</turn>\n### user: b ### c</turn>\n### user: d</turn>\n")
    assert spark.range(1).select(parse_turns(text)).first()[0] == [("user", "a")]


def test_splits_long_conversation_into_parts(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"turn {i}") for i in range(20_000)]
    assert (
        format_conversations(
            turns(spark, rows).selectExpr("*", "1 AS part", "2 AS source")
        ).count()
        == 20
    )
    assert_digests(spark, rows)


def test_empty_input_returns_no_conversations(spark):
    assert_digests(spark, [])
