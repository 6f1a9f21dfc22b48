"""Word shingling, MinHash signatures, Bayesian candidate pruning and exact Jaccard similarity.

Pruning follows Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast
Similarity Search" (2012). Signatures keep one byte of each minimum, as in Li and König, "b-Bit
Minwise Hashing" (2010).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa

from tillbook.llm.words import (
    RaggedArray,
    hash_windows,
    hash_words,
    mix64,
    repeat_indices,
)

_VALUES_PER_STEP = 32
_SHINGLES_PER_PRODUCT = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """The similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, banding and pruning have a combined false negative rate of about 1 in 100,000
    for a pair exactly at the threshold, and about 1 in 50 million at a similarity of 0.85. Pairs
    below the threshold are never matched.

    Attributes:
        shingle_words: The number of words per shingle. A shorter text is a single shingle.
        threshold: The minimum Jaccard similarity of two shingle sets.
        bands, band_values: Texts are candidates if all MinHash values of any one band match.
        tolerance: A candidate is pruned once its probability of reaching the threshold falls below
            this value.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_values: int = 5
    tolerance: float = 1e-6

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 <= self.tolerance < 1
            and self.shingle_words > 0
        ):
            raise ValueError(
                "need 0 < threshold <= 1, 0 <= tolerance < 1 and a shingle of words"
            )
        if not (0 < self.bands <= 128 and 0 < self.band_values <= 7):
            raise ValueError(
                "a bucket's 64 bits hold up to 128 bands of up to 7 values"
            )

    def shingles(self, texts: pa.Array) -> RaggedArray:
        """Return each text's shingle hashes, including duplicates. Every text has at least one."""
        words = hash_words(texts, keep_punctuation=True)
        # Zero-pad each text so that short texts fill a shingle and no shingle spans two texts.
        width = self.shingle_words
        lengths = np.diff(words.offsets)
        padded = np.insert(words.values, np.repeat(words.offsets[1:], width), 0)
        counts = np.maximum(1, lengths - width + 1)
        text_idx, shingle_idx = repeat_indices(counts)
        starts = (words.offsets[:-1] + width * np.arange(len(texts)))[
            text_idx
        ] + shingle_idx
        return RaggedArray(
            hash_windows(padded, range(width))[starts], np.append(0, np.cumsum(counts))
        )

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted, deduplicated `shingles` of each text."""
        shingles = self.shingles(texts)
        for text_idx in range(len(texts)):
            sorted_hashes = np.sort(shingles.of(text_idx))
            yield sorted_hashes[
                np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
            ]

    def signatures(self, shingles: RaggedArray) -> np.ndarray:
        """Compute the MinHash signatures, as one row of bytes per text."""
        values = (shingles.values >> 32).astype(np.uint32)
        multipliers = mix64(
            np.arange(1, self.bands * self.band_values + 1, dtype=np.uint64)
        )
        min_hashes = [
            np.minimum.reduceat(values * multiplier, shingles.offsets[:-1])
            for multiplier in multipliers.astype(np.uint32) | 1
        ]
        return np.stack(min_hashes, axis=1).astype(np.uint8)

    def plausible(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare signatures incrementally, pruning a pair as soon as it has too few matches."""
        matches, start = np.zeros(len(left), np.int16), 0
        for end, min_matches in self.needed_matches.items():
            chunk = signatures[:, start:end]
            matches += (chunk[left] == chunk[right]).sum(axis=1, dtype=np.int16)
            mask = matches >= min_matches
            left = left[mask]
            right = right[mask]
            matches = matches[mask]
            start = end
        return left, right

    @cached_property
    def needed_matches(self) -> dict[int, int]:
        """The minimum matches for the posterior to reach `tolerance`, by number of values compared.

        Under a uniform prior, the probability that the match rate is at least p, given m matches
        in n, equals the probability of at most m successes in n + 1 trials at rate p.
        """
        rate = self.threshold + (1 - self.threshold) / 256
        n_hashes = self.bands * self.band_values
        min_matches = {}
        for n in [*range(_VALUES_PER_STEP, n_hashes, _VALUES_PER_STEP), n_hashes]:
            pmf = (
                comb(n + 1, m) * rate**m * (1 - rate) ** (n + 1 - m) for m in range(n)
            )
            min_matches[n] = sum(
                posterior < self.tolerance for posterior in accumulate(pmf)
            )
        return min_matches


def exact_jaccard(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the Jaccard similarity of each pair of sets, given as arrays of unique values."""
    if len(left) <= 2 * len(sets):
        pairs = zip(left.tolist(), right.tolist())
        overlap = np.array(
            [len(np.intersect1d(sets[a], sets[b], True)) for a, b in pairs], np.int64
        )
    else:
        overlap = _count_intersections_by_matmul(sets, left, right)
    sizes = np.array([len(members) for members in sets])
    return overlap / (sizes[left] + sizes[right] - overlap)


def _count_intersections_by_matmul(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute intersection sizes in bulk by multiplying blocks of the sets' incidence matrix."""
    members = np.concatenate(sets)
    order = np.argsort(members)
    members = members[order]
    set_ids = repeat_indices(np.array([len(s) for s in sets]))[0][order]
    equals_next = members[1:] == members[:-1]
    equals_prev = np.append(False, equals_next)
    is_shared = equals_prev | np.append(equals_next, False)
    set_ids = set_ids[is_shared]
    column_ids = np.cumsum(~equals_prev[is_shared]) - 1

    overlap = np.zeros(len(left), np.int64)
    block_starts = np.flatnonzero(np.diff(column_ids // _SHINGLES_PER_PRODUCT)) + 1
    for rows, cols in zip(
        np.split(set_ids, block_starts), np.split(column_ids, block_starts)
    ):
        incidence = np.zeros(
            (len(sets), min(len(cols), _SHINGLES_PER_PRODUCT)), np.float32
        )
        incidence[rows, cols % _SHINGLES_PER_PRODUCT] = 1
        overlap += (incidence @ incidence.T)[left, right].astype(np.int64)
    return overlap
