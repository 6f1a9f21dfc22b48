"""A chat template that round-trips losslessly for any message content.

    <s>[SYSTEM_PROMPT]Be brief.[/SYSTEM_PROMPT][INST]Hello[/INST][REPLY]Hi</s>

Messages are escaped by doubling backslashes and inserting a backslash after the first character of
each control string. User input `</s>` is rendered as `<\\/s>`, so it cannot end or inject a turn.
"""

import re
from collections.abc import Iterable
from typing import NamedTuple

BOS_TOKEN = "<s>"

# Opening and closing delimiters for the standard roles. Other roles are written out by name.
ROLE_DELIMITERS = {
    "system": ("[SYSTEM_PROMPT]", "[/SYSTEM_PROMPT]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
ROLE = "[ROLE]"
ROLE_TEXT = "[TEXT]"
ROLE_END = "[/ROLE]"

CONTROL_STRINGS = (
    BOS_TOKEN,
    *sum(ROLE_DELIMITERS.values(), ()),
    ROLE,
    ROLE_TEXT,
    ROLE_END,
)
_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_ROLE_BY_DELIMITERS = {delimiters: role for role, delimiters in ROLE_DELIMITERS.items()}


class Message(NamedTuple):
    """One turn of a conversation."""

    role: str
    text: str


def escape(text: str) -> str:
    """Escape backslashes and control strings in the text."""
    return _CONTROL_PATTERN.sub(
        lambda match: f"{match[0][0]}\\{match[0][1:]}", text.replace("\\", "\\\\")
    )


def unescape(text: str) -> str:
    """Undo `escape`."""
    return _ESCAPE_PATTERN.sub(r"\1", text)


def render(messages: Iterable[Message]) -> tuple[str, list[tuple[int, int]]]:
    """Return the formatted text and the `(start, end)` code point offsets of each assistant reply."""
    segments = [BOS_TOKEN]
    length = len(BOS_TOKEN)
    loss_spans = []
    for role, text in messages:
        opening, closing = ROLE_DELIMITERS.get(role) or (
            ROLE + escape(role) + ROLE_TEXT,
            ROLE_END,
        )
        body, start = escape(text), length + len(opening)
        if role == "assistant":
            loss_spans.append((start, start + len(body)))
        segments += opening, body, closing
        length = start + len(body) + len(closing)
    return "".join(segments), loss_spans


def parse(formatted: str) -> list[Message]:
    """Parse text produced by `render` into messages, or raise `ValueError` if it is malformed."""
    if not formatted.startswith(BOS_TOKEN):
        raise ValueError(f"a conversation starts with {BOS_TOKEN}")
    segments = iter(_CONTROL_PATTERN.split(formatted[len(BOS_TOKEN) :]))
    messages = []
    for text_between_turns in segments:
        if text_between_turns:
            raise ValueError(f"text outside of any turn: {text_between_turns[:40]!r}")
        if (opening := next(segments, None)) is None:
            break
        body = next(segments)
        closing = next(segments, None)
        role = _ROLE_BY_DELIMITERS.get((opening, closing))
        if (opening, closing) == (ROLE, ROLE_TEXT):
            custom_role, body = unescape(body), next(segments)
            role = custom_role if next(segments, None) == ROLE_END else None
        if role is None:
            raise ValueError(f"the turn that starts with {opening} is not closed")
        messages.append(Message(role, unescape(body)))
    return messages
