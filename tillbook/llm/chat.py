"""Rebuild conversations from an event log and format them for training.

The log has the columns `conv_id, turn, message_id, seq, kind, role, text`. Messages are ordered by
`turn`, then `message_id`, and each message's events are applied in `seq` order:

| `kind` | Effect |
|---|---|
| `start` | Opens the message with its role and initial text |
| `delta` | Appends streamed text, unless the message was edited or deleted since it was opened |
| `edit` | Replaces the text and ends any streaming |
| `regenerate` | Discards the text and reopens the message |
| `delete` | Removes the message until it is reopened |
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.chat_template import Message, render
from tillbook.llm.documents import join_lookup, sanitize_text
from tillbook.llm.workers import map_rows
from tillbook.operators.ordering import with_running_totals
from tillbook.sources.scratch import materialize

# Per-event overhead on top of role and text size, so logs with many empty events are also split.
_EVENT_BYTES = 32


def events_from_turns(turns_df: DataFrame) -> DataFrame:
    """Convert completed turns (`conv_id, turn, role, text`) to a log of one `start` event per row.

    Every row becomes a message, including duplicates. Ties on `turn` are broken by role, then by
    a hash of the text.
    """
    message_id = F.concat_ws(
        ":", "role", F.xxhash64("text"), F.monotonically_increasing_id()
    )
    start_cols = (F.lit(0).alias("seq"), F.lit("start").alias("kind"))
    return turns_df.select(
        "conv_id", "turn", message_id.alias("message_id"), *start_cols, "role", "text"
    )


def format_conversations(
    events_df: DataFrame, part_bytes: int = 4 * 1024 * 1024
) -> DataFrame:
    """Replay the event log into final messages and render them with `chat_template`.

    Returns `conv_id`, `part`, `n_turns`, `formatted`, `loss_spans` (the ranges of assistant text in
    `formatted`) and `is_long`. A conversation normally produces one row, part 0, and is shuffled
    once. If its log exceeds `part_bytes`, it is flagged as long and split at message boundaries
    into parts of about that size, processed by different tasks. Part numbers increase but may
    have gaps.

    A null text or role is treated as empty. Null turns and sequence numbers sort last, and null
    IDs are grouped into one conversation or message. Redelivered events are deduplicated, ties on
    `seq` are broken by kind and text, and unknown event kinds are ignored. A part whose messages
    were all deleted has no turns. Other columns are dropped, and an empty log produces no rows.
    """
    if part_bytes <= 0:
        raise ValueError("a part needs a positive size")
    conv_id = F.col("conv_id").cast("long")
    role = sanitize_text("role")
    text = sanitize_text()
    log_df = events_df.select(
        conv_id,
        "turn",
        "message_id",
        "seq",
        "kind",
        role.alias("role"),
        text.alias("text"),
        F.concat_ws("", conv_id).alias("key"),
        (F.octet_length(role).cast("long") + F.octet_length(text) + _EVENT_BYTES).alias(
            "bytes"
        ),
    )
    sizes_df = log_df.groupBy("key").agg(F.sum("bytes").alias("bytes"))
    long_keys_df = materialize(
        sizes_df.filter(F.col("bytes") > part_bytes).select("key"), "long-chats"
    )
    short_log_df = join_lookup(log_df, long_keys_df, "key", "left_anti").withColumn(
        "part", F.lit(0)
    )
    formatted_df = _fold_and_render(short_log_df).withColumn("is_long", F.lit(False))
    if long_keys_df.isEmpty():
        return formatted_df
    long_log_df = _assign_parts(
        join_lookup(log_df, long_keys_df, "key", "left_semi"), part_bytes
    )
    return formatted_df.union(
        _fold_and_render(long_log_df).withColumn("is_long", F.lit(True))
    )


def fold_events(events: Iterable[tuple]) -> Message | None:
    """Replay sorted `(seq, kind, role, text)` events and return the resulting message, if any."""
    message_role, fragments, state = "", [], "unseen"
    for (_, kind, role, text), _ in groupby(events):
        if kind in ("start", "regenerate"):
            fragments, state = [text], "open"
        elif kind == "delta" and state in ("unseen", "open"):
            fragments.append(text)
            state = "open"
        elif kind == "edit" and state != "deleted":
            fragments, state = [text], "final"
        elif kind == "delete":
            state = "deleted"
        else:
            continue
        message_role = role or message_role
    return (
        Message(message_role, "".join(fragments))
        if state in ("open", "final")
        else None
    )


def _assign_parts(log_df: DataFrame, part_bytes: int) -> DataFrame:
    """Assign each event a `part` based on its message's starting byte offset in the conversation."""
    # Materialize the log: it is read twice below, and generated message IDs must match both times.
    message_key = F.struct("conv_id", "turn", "message_id")
    log_df = materialize(log_df.withColumn("message", message_key), "long-chat-events")
    sizes_df = log_df.groupBy("key", "message").agg(F.sum("bytes").alias("bytes"))
    sort_cols = [
        F.asc_nulls_last("message.turn"),
        F.asc_nulls_last("message.message_id"),
    ]
    cumulative_df = with_running_totals(
        sizes_df, sort_cols, ["key"], size=F.col("bytes")
    )
    part = F.expr(f"(running_size - bytes) div {part_bytes:d}").alias("part")
    return join_lookup(log_df, cumulative_df.select("message", part), "message")


def _fold_and_render(log_df: DataFrame) -> DataFrame:
    def render_parts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for part_key, events in groupby(rows, itemgetter(0, 1)):
            message_groups = groupby(events, itemgetter(2, 3))
            folded = (
                fold_events(event[4:] for event in group) for _, group in message_groups
            )
            messages = [message for message in folded if message]
            yield *part_key, len(messages), *render(messages)

    sort_cols = ["conv_id", "part", "turn", "message_id", "seq", "kind", "role", "text"]
    partitioned_df = log_df.select(*sort_cols).repartition("conv_id", "part")
    spans_field = "loss_spans array<struct<start: long, end: long>>"
    schema = f"conv_id long, part long, n_turns long, formatted string, {spans_field}"
    return map_rows(
        partitioned_df.sortWithinPartitions(*map(F.asc_nulls_last, sort_cols)),
        render_parts,
        schema,
    )
