"""Vectorized term extraction for batches of texts, avoiding a Python object per word.

Terms are lowercased alphanumeric tokens and their prefix stems, such as `idio*`.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.words import normalize_words

STEM_MARKER = "*"
_STEM_LENGTHS = (6, 4)


class DocumentTermMatrix(NamedTuple):
    """Text `rows[i]` contains `terms[numbers[i]]`. Pairs are distinct and sorted by row."""

    terms: pa.Array
    rows: np.ndarray
    numbers: np.ndarray


def extract_terms(texts: pa.Array) -> DocumentTermMatrix:
    """Extract the distinct terms of the texts into a sparse document-term matrix."""
    words, row_ids = _words(texts)
    return _extract_words_and_stems(words, row_ids, pc.not_equal(words, ""))


class Vocabulary:
    """Distinct `terms` to match, with term IDs assigned in input order."""

    def __init__(self, terms: Iterable[str]):
        self.terms = pa.array(list(terms), pa.string())
        self._heads = pc.unique(_heads(self.terms.filter(pc.not_equal(self.terms, ""))))

    def numbers_in(self, texts: pa.Array) -> pa.ListArray:
        """Return the IDs of the vocabulary terms in each text, in ascending order."""
        words, row_ids = _words(texts)
        matrix = _extract_words_and_stems(
            words, row_ids, pc.is_in(_heads(words), self._heads)
        )
        term_ids = (
            pc.index_in(matrix.terms, self.terms)
            .fill_null(-1)
            .to_numpy()[matrix.numbers]
        )
        row_ids, term_ids = _distinct_pairs(
            matrix.rows[term_ids >= 0], term_ids[term_ids >= 0]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(row_ids, np.arange(len(texts) + 1)), term_ids
        )

    def sets_in(self, texts: pa.Array) -> list[set[str]]:
        """Return the set of vocabulary terms in each text."""
        term_ids = self.numbers_in(texts)
        matched_terms = pa.ListArray.from_arrays(
            term_ids.offsets, self.terms.take(term_ids.values)
        )
        return list(map(set, matched_terms.to_numpy(zero_copy_only=False)))


def _words(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Return all words in order with their row IDs, including empty tokens at text boundaries."""
    data, offsets = map(pa.py_buffer, normalize_words(texts, keep_punctuation=False))
    words = pc.ascii_split_whitespace(
        pa.StringArray.from_buffers(len(texts), offsets, data)
    )
    return words.flatten(), words.value_parent_indices()


def _heads(terms: pa.Array) -> pa.Array:
    """Return the byte prefix each word shares with its stems, to cheaply filter out most words."""
    return pc.binary_slice(terms.view(pa.binary()), 0, min(_STEM_LENGTHS))


def _extract_words_and_stems(
    words: pa.Array, row_ids: pa.Array, mask: pa.Array
) -> DocumentTermMatrix:
    """Extract the words selected by `mask` and their stems, stemming each distinct word once."""
    words = words.filter(mask).dictionary_encode()
    row_ids = row_ids.filter(mask).to_numpy()
    unique_words = words.dictionary
    word_ids = words.indices.to_numpy()
    terms = [unique_words]
    term_rows = [row_ids]
    term_ids = [word_ids]
    for stem_length in _STEM_LENGTHS:
        has_stem = pc.greater(pc.utf8_length(unique_words), stem_length)
        stems = pc.if_else(
            has_stem, pc.utf8_slice_codeunits(unique_words, 0, stem_length), None
        )
        stems = stems.dictionary_encode()
        stem_ids = stems.indices.fill_null(-1).to_numpy()[word_ids]
        stemmed_indices = np.flatnonzero(stem_ids >= 0)
        term_rows.append(row_ids[stemmed_indices])
        term_ids.append(stem_ids[stemmed_indices] + sum(map(len, terms)))
        terms.append(pc.binary_join_element_wise(stems.dictionary, STEM_MARKER, ""))
    pairs = _distinct_pairs(np.concatenate(term_rows), np.concatenate(term_ids))
    return DocumentTermMatrix(pa.concat_arrays(terms), *pairs)


def _distinct_pairs(
    row_ids: np.ndarray, term_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(row_ids.astype(np.int64, copy=False) << 32 | term_ids)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs >> 32, pairs.astype(np.int32)
