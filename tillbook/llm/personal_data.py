"""Personal data (PII) detection and redaction by anchor expansion.

A single Aho-Corasick pass over a text finds the anchors: at-signs, digits, schemes and keywords.
Each anchor triggers a small parser that expands to the value's boundaries and validates it. Parsers
never rescan a range, so even a text made of anchors takes linear time. No shuffle is needed.
"""

import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.llm.documents import sanitize_text, with_struct_fields
from tillbook.llm.workers import make_arrow_udf


class Span(NamedTuple):
    """A PII match from code point offset `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


class ParseResult(NamedTuple):
    """A candidate parsed around an anchor. The parser's next candidate starts at or after `end`."""

    start: int
    end: int
    valid: bool


# Arguments: the text, the anchor's start and end, and the end of the parser's previous result.
Parser = Callable[[str, int, int, int], ParseResult | None]


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Add `spans`, an array of `Span`s sorted by start, then by kind in `KINDS` order.

    Spans of the same kind never overlap; spans of different kinds may. A candidate that fails
    validation is discarded entirely, and its substrings are not retried. A null or empty text has
    no spans. Rows are processed independently, so ids, duplicates and order do not matter.
    """

    def detect_batch(texts: pa.Array) -> list[tuple]:
        return [(find_spans(text),) for text in texts.to_pylist()]

    return_type = "struct<spans: array<struct<kind: string, start: long, end: long>>>"
    detect_udf = make_arrow_udf(documents.sparkSession, detect_batch, return_type)
    return with_struct_fields(documents, detect_udf(sanitize_text()))


def redact_personal_data(documents: DataFrame) -> DataFrame:
    """Add `redacted_text`, replacing each run of overlapping spans with a label like `[EMAIL]`."""

    def redact_batch(texts: pa.Array) -> list[str]:
        return [_redact_spans(text, find_spans(text)) for text in texts.to_pylist()]

    redact_udf = make_arrow_udf(documents.sparkSession, redact_batch, "string")
    return documents.withColumn("redacted_text", redact_udf(sanitize_text()))


def find_spans(text: str) -> list[Span]:
    """Return the PII spans in a single text."""
    spans = []
    parsed_offsets = dict.fromkeys(KINDS, 0)
    # Lowercasing bytes only affects A to Z, so offsets still match the original text.
    for last_idx, (length, kinds) in _build_anchor_automaton().iter(
        text.encode().lower().decode()
    ):
        start = last_idx + 1 - length
        for kind in kinds:
            floor = parsed_offsets[kind]
            if start >= floor and (
                result := _RULES[kind][1](text, start, last_idx + 1, floor)
            ):
                parsed_offsets[kind] = result.end
                if result.valid:
                    spans.append(Span(kind, result.start, result.end))
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def _redact_spans(text: str, spans: Iterable[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _scan_left(
    text: str, start: int, floor: int, predicate: Callable[[str], bool]
) -> int:
    while start > floor and predicate(text[start - 1]):
        start -= 1
    return start


def _extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char in string.digits]


def _make_forward_parser(
    pattern: str, validator: Callable[[str], bool] = bool
) -> Parser:
    """Build a parser that matches `pattern` at the anchor's start. Group 1 captures the value."""
    regex = re.compile(pattern, re.ASCII | re.IGNORECASE)

    def parse(text: str, start: int, _end: int, _floor: int) -> ParseResult | None:
        match = regex.match(text, start)
        return match and ParseResult(*match.span(1), validator(match[1]))

    return parse


def _make_keyword_rule(
    keywords: tuple[str, ...], value: str, validator: Callable[[str], bool] = bool
) -> tuple[tuple[str, ...], Parser]:
    """Return the anchors and parser for a value that follows one of `keywords`."""
    return keywords, _make_forward_parser(
        rf"(?<![a-z])(?:{'|'.join(map(re.escape, keywords))}){value}", validator
    )


_LOCAL_PART_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN_PATTERN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOOSE_DOMAIN_PATTERN = re.compile(
    r"[\w-]+(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]+)+", re.IGNORECASE
)
_IPV4_CANDIDATE_PATTERN = re.compile(r"[0-9]+((?:\.[0-9]+){3})?")
_IPV6_CANDIDATE_PATTERN = re.compile(r"[0-9A-Fa-f:]*")
_STREET_PREFIX_PATTERN = re.compile(
    r"\b[0-9]{1,5}[A-Za-z]?(?: [A-Z][\w'.-]{0,20}){1,3}\Z"
)
_MAX_STREET_PREFIX_CHARS = 72


def _parse_email(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    span_start = _scan_left(text, start, floor, _LOCAL_PART_CHARS.__contains__)
    domain = _DOMAIN_PATTERN.match(text, end)
    return (
        ParseResult(span_start, domain.end(), True)
        if domain and span_start < start
        else None
    )


def _parse_extended_email(
    text: str, start: int, end: int, floor: int
) -> ParseResult | None:
    """Parse an email address that has non-ASCII letters or is obfuscated to evade scrapers."""
    obfuscated = text[start] != "@"
    if obfuscated:
        start = start - text.endswith(" ", floor, start)
        end = end + text.startswith(" ", end)
    span_start = _scan_left(
        text, start, floor, lambda c: c.isalnum() or c in _LOCAL_PART_CHARS
    )
    domain = _LOOSE_DOMAIN_PATTERN.match(text, end)
    if not domain or span_start == start:
        return None
    return ParseResult(
        span_start,
        domain.end(),
        obfuscated or not text[span_start : domain.end()].isascii(),
    )


def _parse_ipv4(text: str, start: int, _end: int, _floor: int) -> ParseResult:
    match = _IPV4_CANDIDATE_PATTERN.match(text, start)
    octets = (octet.lstrip("0") or "0" for octet in match[0].split("."))
    valid = bool(match[1]) and all(
        len(octet) <= 3 and int(octet) <= 255 for octet in octets
    )
    return ParseResult(start, match.end(), valid)


def _parse_ipv6(text: str, start: int, _end: int, floor: int) -> ParseResult:
    span_start = _scan_left(text, start, floor, str.isalnum)
    end = _IPV6_CANDIDATE_PATTERN.match(text, start).end()
    value = text[span_start:end]
    # Require at least three groups to avoid matching scoped names in code, such as `Face::add`.
    plausible = (
        sum(map(bool, value.split(":"))) >= 3 and not text[end : end + 1].isalnum()
    )
    try:
        return ParseResult(
            span_start, end, plausible and bool(ipaddress.IPv6Address(value))
        )
    except ValueError:
        return ParseResult(span_start, end, False)


def _parse_street_address(
    text: str, start: int, end: int, floor: int
) -> ParseResult | None:
    if not text[start + 1].isupper() or text[end : end + 1].isalnum():
        return None
    match = _STREET_PREFIX_PATTERN.search(
        text, max(floor, start - _MAX_STREET_PREFIX_CHARS), start
    )
    return match and ParseResult(match.start(), end, True)


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 12 <= len(digits) <= 19 and (sum(digits[::-2]) + doubled_sum) % 10 == 0


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    number = "".join(str(int(char, 36)) for char in compact[4:] + compact[:4])
    return len(compact) >= 15 and int(number) % 97 == 1


def _is_secret(value: str) -> bool:
    return any(map(str.isdigit, value)) and any(map(str.isalpha, value))


_LABEL_PATTERN = r"(?: (?:number|no\.?|id))?[ :#=.]{1,3}"
_IBAN_PATTERN = r"(?-i:[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})"
# The documented formats of AWS access key ids and GitHub tokens.
_ACCESS_KEY_PATTERN = r"(?-i:(?:AKIA|ASIA)[A-Z0-9]{16}|ghp_[A-Za-z0-9]{36})"

# Maps each span kind to its lowercase anchors and its parser.
_RULES: dict[str, tuple[Iterable[str], Parser]] = {
    "email": ("@", _parse_email),
    "ip": (string.digits, _parse_ipv4),
    "card": (string.digits, _make_forward_parser(r"([0-9](?:[ -]?[0-9])+)", _is_card)),
    "phone": ("+", _make_forward_parser(r"(\+[0-9][ ().0-9-]+[0-9])", _is_phone)),
    "mailbox": (("@", "[at]", "(at)"), _parse_extended_email),
    "ipv6": (":", _parse_ipv6),
    "login": (("://",), _make_forward_parser(r"://([^\s/:@]+:[^\s/@]+)@")),
    "address": (
        (" street", " avenue", " road", " lane", " boulevard", " drive"),
        _parse_street_address,
    ),
    "tel": _make_keyword_rule(
        ("tel", "telephone", "phone", "mobile", "fax"),
        rf"{_LABEL_PATTERN}(\(?[0-9][ ().0-9-]+[0-9])",
        _is_phone,
    ),
    "iban": _make_keyword_rule(
        ("iban",), rf"{_LABEL_PATTERN}({_IBAN_PATTERN})\b", _is_iban
    ),
    "ssn": _make_keyword_rule(
        ("ssn", "social security"),
        rf"{_LABEL_PATTERN}((?!000|666|9)[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}})\b",
    ),
    "account": _make_keyword_rule(
        ("account", "acct"), rf"{_LABEL_PATTERN}([0-9](?:-?[0-9]){{5,19}})\b"
    ),
    "secret": _make_keyword_rule(
        ("password", "passwd", "secret", "token", "api_key", "api-key", "apikey"),
        r"""["']? ?[=:] ?["']?([\w+/=!@#$%^&*~-]{8,})""",
        _is_secret,
    ),
    "access_key": (
        ("akia", "asia", "ghp_"),
        _make_forward_parser(rf"\b({_ACCESS_KEY_PATTERN})\b"),
    ),
}
KINDS = tuple(_RULES)

# The kinds that are identified by format alone.
BASE_KINDS = KINDS[:4]


@cache
def _build_anchor_automaton() -> ahocorasick.Automaton:
    kinds_by_anchor = defaultdict(list)
    for kind, (anchors, _) in _RULES.items():
        for anchor in anchors:
            kinds_by_anchor[anchor].append(kind)
    automaton = ahocorasick.Automaton()
    for anchor, kinds in kinds_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), kinds))
    automaton.make_automaton()
    return automaton
