"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import random
import re
import time
from hashlib import sha256

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_input_columns_preserved,
    documents,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, sample_data_dir
from tillbook.llm.personal_data import (
    BASE_KINDS,
    find_personal_data,
    find_spans,
    redact_personal_data,
)
from tillbook.llm.queries import personal_data_spans


def reference_spans(text: str) -> list[tuple]:
    """Find spans of the base PII kinds with one full-text regex scan per kind."""

    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(value: str) -> bool:
        products = (
            digit * (1 + n % 2) for n, digit in enumerate(extract_digits(value)[::-1])
        )
        return sum(product - 9 * (product > 9) for product in products) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_anchor_expansion_matches_full_scan():
    rng, seen_kinds = random.Random(5), set()
    fragments = [
        *"@@..+-  ()aZé😀İ_\n",
        "0",
        "7",
        "25",
        "256",
        "0007",
        "4242",
        "1.2.",
        "x.io",
        "٣",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(rng.sample(fragments, 7), k=rng.randrange(40)))
        expected = reference_spans(text)
        assert [
            span for span in find_spans(text) if span.kind in BASE_KINDS
        ] == expected, text
        seen_kinds.update(span[0] for span in expected)
    assert seen_kinds == set(BASE_KINDS)


@pytest.mark.parametrize(
    ("kind", "before", "value", "after"),
    [
        ("mailbox", "Write to ", "ann [at] example [dot] org", " soon."),
        ("mailbox", "", "josé@correo.example", "."),
        ("ipv6", "from ", "2001:db8::8a2e:7334", ", twice"),
        ("login", "ftp://", "ann:letmein", "@localhost/files"),
        ("address", "She lives at ", "12b Made Up Street", ", I think."),
        ("tel", "Tel: ", "(555) 010-0199", "."),
        ("iban", "IBAN ", "GB82 WEST 1234 5698 7654 32", " please"),
        ("ssn", "my SSN is not this one, but SSN: ", "123-45-6789", ""),
        ("account", "Account no. ", "0012-345678", " is closed"),
        ("secret", 'auth_token = "', "0123abcd4567ef", '"'),
    ],
)
def test_detects_additional_kinds_by_context_and_format(kind, before, value, after):
    assert find_spans(before + value + after) == [
        (kind, len(before), len(before + value))
    ]


@pytest.mark.parametrize(
    "text",
    [
        "Meet me @ 10:30:15 at the hotel 123456789 on the High Street.",
        "See https://example.org:8080/a, version 1.2.3 or 1.2.3.400, and call Face::add.",
        "IBAN GB82 WEST 1234 5698 7654 33 and card 4242 4242 4242 4241 fail their checks.",
        "The secret: patience. On account of 12 delays, 3 Cars drive by.",
    ],
)
def test_no_false_positives_on_pii_like_text(text):
    assert find_spans(text) == []


@pytest.mark.parametrize(
    "unit", ["1", "1.", "a@", "+1", ":", "://", "token=", "tel 1", "a(at)", " Road"]
)
def test_repeated_anchors_are_scanned_in_linear_time(unit):
    start_time = time.process_time()
    find_spans(unit * 100_000)
    assert time.process_time() - start_time < 10


def test_redaction_merges_overlapping_spans_and_handles_long_texts(spark):
    filler = "😀 words " * 200_000
    rows = [
        (1, "Mail ñato.1@a.example or +1 555 010 0199."),
        (2, filler + "10.0.0.1"),
        *EDGE_CASE_ROWS,
    ]
    redacted = dict(
        collect_sorted_rows(redact_personal_data(documents(spark, rows)).drop("text"))
    )
    assert (
        redacted[1] == "Mail [MAILBOX] or [PHONE]." and redacted[2] == filler + "[IP]"
    )
    assert redacted[901] == "" and redacted[None] == "No id."


def test_handles_extra_columns_and_empty_input(spark):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS), "spans")
    assert_input_columns_preserved(find_personal_data(docs_df))
    assert collect_sorted_rows(find_personal_data(docs_df).select("spans")) == [
        ([],)
    ] * len(EDGE_CASE_ROWS)
    assert find_personal_data(docs_df.limit(0)).isEmpty()


def test_sample_data_counts_and_digests_match_full_scan(spark):
    data_dir = sample_data_dir("sf0.01")
    texts = sorted(read_parquet_rows(data_dir, "documents", "doc_id", "text"))
    result = collect_sorted_rows(personal_data_spans(spark, data_dir))
    for (doc_id, text), row in zip(texts, result, strict=True):
        spans = reference_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = (sum(span[0] == kind for span in spans) for kind in BASE_KINDS)
        assert row[:6] == (
            doc_id,
            *counts,
            sha256(",".join(serialized_spans).encode()).hexdigest(),
        )
        assert set(serialized_spans) <= set(row[6].split(","))


def test_detects_access_key_by_prefix_and_length():
    key = "AKIA" + "X7" * 8  # Fake key for testing.
    assert find_spans(f"Use {key}.") == [("access_key", 4, 24)]
    assert find_spans(f"{key}X x{key} {key.lower()} in Asia") == []
