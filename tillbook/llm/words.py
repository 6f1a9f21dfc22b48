"""Vectorized 64-bit word hashing for batches of text, avoiding a Python object per word."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

# Byte translation tables that map whitespace, or all non-alphanumeric ASCII, to spaces.
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)


class RaggedArray(NamedTuple):
    """Flattened variable-length lists, one per text; list i spans offsets i to i + 1."""

    values: np.ndarray
    offsets: np.ndarray

    def of(self, text_index: int) -> np.ndarray:
        """Return the values for the text at `text_index`."""
        return self.values[self.offsets[text_index] : self.offsets[text_index + 1]]

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1


def normalize_words(texts: pa.Array, *, keep_punctuation: bool) -> RaggedArray:
    """Return each text as lowercase UTF-8 bytes, with space-delimited words and a trailing space.

    With `keep_punctuation`, words are split on ASCII whitespace. Otherwise, they are split on
    any character that is not a letter, mark or digit.
    """
    lowercased = pc.utf8_lower(texts.cast(pa.string()))
    if not keep_punctuation:
        lowercased = pc.replace_substring_regex(
            lowercased, r"[^\x00-\x7f\pL\pM\pN]", " "
        )
    _, offsets, data = pc.binary_join_element_wise(lowercased, "", " ").buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1)
    translation_table = (
        _WHITESPACE_TO_SPACE if keep_punctuation else _PUNCTUATION_TO_SPACE
    )
    normalized = data[: int(offsets[-1])].to_pybytes().translate(translation_table)
    return RaggedArray(np.frombuffer(normalized, np.uint8), offsets)


def hash_words(texts: pa.Array, *, keep_punctuation: bool) -> RaggedArray:
    """Hash each word produced by `normalize_words`."""
    data, text_offsets = normalize_words(texts, keep_punctuation=keep_punctuation)
    boundaries = np.flatnonzero(np.diff(data != 32, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]

    # Split each word into 8-byte chunks, hash each chunk with its index, and sum the hashes.
    word_idx, chunk_idx = repeat_indices((ends - starts + 7) >> 3)
    chunk_starts = starts[word_idx] + 8 * chunk_idx
    uint64_windows = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    chunks = (
        uint64_windows[chunk_starts]
        & _BYTE_MASKS[np.minimum(ends[word_idx] - chunk_starts, 8)]
    )
    hashes = np.add.reduceat(
        mix64(chunks + chunk_idx.view(np.uint64) * _HASH_MULTIPLIER),
        np.flatnonzero(chunk_idx == 0),
    )
    return RaggedArray(hashes, np.searchsorted(starts, text_offsets))


def hash_windows(hashes: np.ndarray, positions: Sequence[int]) -> np.ndarray:
    """Hash each sliding window using the values at the given ascending relative `positions`."""
    num_windows = max(0, len(hashes) - positions[-1])
    window_hashes = np.zeros(num_windows, np.uint64)
    for position in positions:
        window_hashes += hashes[position : position + num_windows]
        window_hashes *= _HASH_MULTIPLIER
    return window_hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def repeat_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index i repeated `counts[i]` times, and the zero-based position in each run."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]
