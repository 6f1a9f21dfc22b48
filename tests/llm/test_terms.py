"""Tests for word and stem extraction against a reference implementation, on synthetic texts."""

import re

import pyarrow as pa
import pytest

from tests.llm.corpus import generate_text
from tillbook.llm.terms import Vocabulary, extract_terms

TEXTS = [
    "",
    "Idiotic IDIOT, idiot! idio idio* id",
    " \t\n",
    "Größenwahn—überall «ÉTÉ» 12345 a_b\x00c",
    "日本語のテキストです 日本語の 😀 𐐨𐐩𐐪𐐫𐐬",
    *(generate_text(n) for n in range(30)),
    "?!",
]
BATCHES = {
    "whole": pa.array(TEXTS),
    "slice": pa.array(TEXTS)[3:9],
    "large": pa.array(TEXTS, pa.large_string()),
    "wordless": pa.array(["", "?!"]),
    "empty": pa.array([], pa.string()),
}


def reference_terms(text: str) -> set[str]:
    words = re.findall(r"[^\W_]+", text.lower())
    return {
        *words,
        *(word[:n] + "*" for word in words for n in (4, 6) if len(word) > n),
    }


@pytest.mark.parametrize("texts", BATCHES.values(), ids=list(BATCHES))
def test_extracts_distinct_words_and_stems_per_text(texts):
    terms, row_indices, term_ids = extract_terms(texts)
    expected = [reference_terms(text) for text in texts.to_pylist()]
    assert sorted(terms.to_pylist()) == sorted(set().union(*expected))
    actual = [
        sorted(terms.take(term_ids[row_indices == i]).to_pylist())
        for i in range(len(texts))
    ]
    assert actual == list(map(sorted, expected))


@pytest.mark.parametrize("texts", BATCHES.values(), ids=list(BATCHES))
def test_matches_exactly_the_vocabulary_terms(texts):
    terms_per_text = [reference_terms(text) for text in texts.to_pylist()]
    all_terms = sorted(reference_terms(" ".join(TEXTS)), reverse=True)
    edge_case_terms = [
        "",
        "*",
        "id",
        "id*",
        "idio*",
        "idiot*",
        "idioti*",
        "IDIOT",
        "a b",
        "größ*",
        "日本語の*",
    ]
    for terms in ([], edge_case_terms, all_terms[::7], all_terms):
        vocabulary = Vocabulary(terms)
        assert vocabulary.sets_in(texts) == [
            text_terms & set(terms) for text_terms in terms_per_text
        ]
        expected_ids = [
            [n for n, term in enumerate(terms) if term in text_terms]
            for text_terms in terms_per_text
        ]
        assert vocabulary.numbers_in(texts).to_pylist() == expected_ids
