"""Tests for event log replay and conversation formatting. All chat turns are synthetic."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import with_conflicting_columns
from tests.plans import explain_plan
from tests.support import create_df, collect_sorted_rows
from tillbook.llm.chat import events_from_turns, fold_events, format_conversations
from tillbook.llm.chat_template import (
    CONTROL_STRINGS,
    Message,
    escape,
    parse,
    render,
    unescape,
)
from tillbook.llm.queries import conversation_digests

EVENT_LOG_SCHEMA = "conv_id long, turn long, message_id string, seq long, kind string, role string, text string"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_messages_round_trip_and_cannot_inject_turns():
    rng = random.Random(8)
    fragments = [
        *CONTROL_STRINGS,
        "\\",
        "<",
        "[",
        "/s>",
        "INST]",
        "<\\/s>",
        "\n",
        "😀",
        "a",
    ]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    for _ in range(3000):
        roles = rng.choices(
            ["system", "user", "assistant", random_text()], k=rng.randrange(5)
        )
        messages = [Message(role, random_text()) for role in roles]
        formatted, spans = render(messages)
        assert parse(formatted) == messages
        loss_texts = [unescape(formatted[start:end]) for start, end in spans]
        assert loss_texts == [text for role, text in messages if role == "assistant"]
        assert not any(
            marker in escape(text) for marker in CONTROL_STRINGS for _, text in messages
        )


@pytest.mark.parametrize(
    "damaged", ["", "<s>hi", "<s>[INST]hi", "<s>[INST]hi</s>", "<s>[ROLE]a[TEXT]b"]
)
def test_parse_rejects_malformed_conversation(damaged):
    with pytest.raises(ValueError):
        parse(damaged)


@pytest.mark.parametrize(
    ("history", "final"),
    [
        ("start:a delta:b delta:b", "abb"),
        ("delta:b", "b"),
        ("start:a regenerate:c delta:d", "cd"),
        ("start:a edit:e delta:late", "e"),
        ("start:a edit:e regenerate: delta:f", "f"),
        ("start:a delete: delta:b edit:c", None),
        ("start:a delete: regenerate:g", "g"),
        ("start:a typing:x", "a"),
        ("typing:x", None),
    ],
)
def test_fold_events_returns_final_message(history, final):
    events = enumerate(event.split(":") for event in history.split())
    message = fold_events(
        (seq, kind, "" if seq else "user", text) for seq, (kind, text) in events
    )
    assert message == (None if final is None else ("user", final))


def test_handles_out_of_order_and_duplicate_events(spark_as_if_large):
    events = [
        (1, 0, "m", 0, "start", "user", "Helo"),
        (1, 1, "m", 1, "start", "assistant", "Wrong"),
        (1, 0, "m", 2, "edit", None, "Hello </s>"),
        (1, 1, "m", 3, "regenerate", None, None),
        *[(1, 1, "m", seq, "delta", None, "ha") for seq in (4, 4, 10, None)],
        (1, 2, "m", 11, "start", "user", "Oops"),
        (1, 2, "m", 12, "delete", None, None),
        (2, 0, "m", 0, None, "user", "No kind"),
        (None, None, None, None, "start", None, "Nobody's"),
    ]
    random.Random(0).shuffle(events)
    events_df = with_conflicting_columns(
        create_df(spark_as_if_large, EVENT_LOG_SCHEMA, events).repartition(4), "part"
    )
    assert collect_sorted_rows(format_conversations(events_df)) == [
        (None, 0, 1, "<s>[ROLE][TEXT]Nobody's[/ROLE]", [], False),
        (1, 0, 2, "<s>[INST]Hello <\\/s>[/INST][REPLY]hahaha</s>", [(34, 40)], False),
        (2, 0, 0, "<s>", [], False),
    ]
    assert format_conversations(events_df.limit(0)).isEmpty()


def test_long_conversation_spans_partitions_and_digest_covers_all_turns(
    spark_as_if_large,
):
    turns = [
        (n, ("user", "assistant")[n % 2], f"[INST] {n} \\") for n in range(-5, 2000)
    ]
    turns += [turns[-1], (2000, "assistant", "é" * 3_000_000)]
    turns += [(2001, "user", None), (None, "tool", "x")]
    turns_df = create_df(
        spark_as_if_large, TURNS_SCHEMA, [(7, *turn) for turn in turns[::-1]]
    ).repartition(3)
    parts_df = format_conversations(events_from_turns(turns_df), part_bytes=5000)
    assert parts_df.select(F.spark_partition_id()).distinct().count() > 4

    full_text = "".join(f"{role}\n{text or ''}\n" for _, role, text in turns)
    loss_text = "".join(text for _, role, text in turns if role == "assistant")
    full_digest, loss_digest = (
        sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
    )
    digests = collect_sorted_rows(
        conversation_digests(parts_df).drop("formatted_chars")
    )
    assert digests == [(7, len(turns), full_digest, len(loss_text), loss_digest)]


def test_many_tied_turns_with_null_id_are_split_into_bounded_parts(spark_as_if_large):
    skewed_rows = [(None, None, "user", f"hello {n % 7}") for n in range(1400)]
    sparse_rows = [
        (1, 0, "user", "Hi"),
        (1, 10**12, "assistant", "Hello"),
        (1, None, "user", None),
    ]
    turns_df = create_df(
        spark_as_if_large, TURNS_SCHEMA, skewed_rows + sparse_rows
    ).repartition(3)
    parts = format_conversations(events_from_turns(turns_df), part_bytes=4000).collect()

    short_conversations = [
        (row.conv_id, row.part, row.n_turns) for row in parts if not row.is_long
    ]
    assert short_conversations == [(1, 0, 3)]
    split_parts = [row for row in parts if row.is_long]
    assert len(split_parts) > 10 and max(row.n_turns for row in split_parts) < 100
    message_texts = [
        message.text for row in split_parts for message in parse(row.formatted)
    ]
    assert sorted(message_texts) == sorted(text for *_, text in skewed_rows)


def test_splitting_keeps_message_events_together(spark):
    history = [("start", "draft"), ("regenerate", "a"), ("delta", "b"), ("delta", "c")]
    events = [
        (1, turn, "m", seq, kind, "assistant", text)
        for turn in range(30)
        for seq, (kind, text) in enumerate(history)
    ]
    parts = format_conversations(
        create_df(spark, EVENT_LOG_SCHEMA, events), part_bytes=100
    ).collect()
    assert [parse(row.formatted) for row in parts] == [[("assistant", "abc")]] * 30


def test_short_conversations_are_formatted_and_hashed_with_one_shuffle(spark):
    turns_df = create_df(
        spark, TURNS_SCHEMA, [(n // 2, n, "user", "Hi") for n in range(8)]
    )
    digests_df = conversation_digests(format_conversations(events_from_turns(turns_df)))
    assert explain_plan(digests_df).count("Exchange hashpartitioning") == 1
    assert collect_sorted_rows(digests_df.select("conv_id", "n_turns")) == [
        (n, 2) for n in range(4)
    ]
