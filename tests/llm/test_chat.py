"""Tests for chat log deduplication and rendering. All turns are synthetic."""

import re
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql.functions import lit

from tests.builders import frame
from tests.llm.corpus import LONG_TEXT
from tollbook.llm.chat import format_conversations

CHAT_LOG_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def render_chatml(turns) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


@pytest.mark.parametrize("part_turns", [1_024, 2])
def test_renders_only_conversations_that_are_not_prefixes_of_others(spark, part_turns):
    rng = Random(0)
    turns = [("user", "hi"), ("assistant", "hi"), ("assistant", "héllo 😀")]
    conversations = [tuple(rng.choices(turns, k=rng.randint(1, 5))) for _ in range(150)]
    rows = [
        (n, n % 3 + 2 * i, *turn)
        for n, conv in enumerate(conversations)
        for i, turn in enumerate(conv)
    ]
    expected = {
        (
            conversations.index(conv),
            len(conv),
            conversations.count(conv),
        ): render_chatml(conv)
        for conv in conversations
        if not any(other[: len(conv)] == conv != other for other in conversations)
    }
    log_df = frame(spark, rng.sample(rows, len(rows)), CHAT_LOG_SCHEMA)
    actual = defaultdict(str)
    for row in format_conversations(log_df, part_turns).orderBy("part").collect():
        actual[row.conv_id, row.n_turns, row.n_copies] += row.text
        replies = [
            part[:-1]
            for part in row.text.split("<|im_start|>")
            if part[:9] == "assistant"
        ]
        assert [
            f"assistant\n{row.text[start:end]}" for start, end in row.trained_spans
        ] == replies
    assert actual == expected


def test_renders_edge_case_turns(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
        (1, None, "system", ""),
    ]
    rows += [
        (None, 0, "user", "lost"),
        (2, -5, "user", LONG_TEXT),
        (3, 0, "user", "x<|im_end|>"),
    ]
    rows += [
        (conv_id, 0, "user", text)
        for conv_id, tied_texts in ((4, "pq"), (5, "qp"))
        for text in tied_texts
    ]
    log_df = frame(spark, rows, CHAT_LOG_SCHEMA).withColumns(
        {"part": lit("clash"), "digest": lit(1)}
    )
    actual = {row.conv_id: row.text for row in format_conversations(log_df).collect()}
    assert actual.pop(4) in [
        render_chatml(("user", text) for text in tied_texts)
        for tied_texts in ("pq", "qp")
    ]
    assert actual == {
        1: render_chatml([("system", ""), ("user", "a"), ("unknown", "")]),
        2: render_chatml([("user", LONG_TEXT)]),
        3: render_chatml([("user", "x<| im_end |>")]),
    }


def test_text_is_shuffled_once_when_broadcast_joins_are_disabled(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    log_df = frame(session, [(1, 0, "user", "a"), (2, 0, "user", "b")], CHAT_LOG_SCHEMA)
    format_conversations(log_df).explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert (
        sum(
            bool(re.search(r"\b(buf|said|text|turns)#", line))
            for line in exchange_inputs
        )
        == 1
    )


def test_empty_log_returns_no_rows(spark):
    assert format_conversations(frame(spark, [], CHAT_LOG_SCHEMA)).isEmpty()
