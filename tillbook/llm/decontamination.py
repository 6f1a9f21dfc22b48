"""Benchmark contamination detection, using spaced seeds to tolerate word substitutions.

A seed is the hash of a window of words, skipping the positions that a mask ignores; see Ma et al.,
"PatternHunter" (2002). Document seeds are matched against a broadcast index for small benchmarks,
and with a shuffle join for large ones. Each hit gives a candidate alignment between a benchmark
item and a training document, which is then verified word by word.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import with_pushdown_barrier
from tillbook.llm.documents import (
    join_lookup,
    pack_row,
    row_key,
    unpack_row,
    sanitize_text,
    left_join_results,
)
from tillbook.llm.words import RaggedArray, hash_windows, hash_words, repeat_indices
from tillbook.llm.workers import make_arrow_udf, map_batches, map_rows
from tillbook.sources.scratch import materialize

_BITMAP_FILTER_BITS = 22
_JOIN_BITMAP_FILTER_BITS = 27
_OVERLAP_SCHEMA = (
    "struct<item_id: long, first_word: long, n_words: long, n_matching: long>"
)


@dataclass(frozen=True)
class OverlapRule:
    """Criteria for deciding that a document overlaps a benchmark item.

    Attributes:
        window, min_matches: At least `min_matches` of `window` consecutive aligned words must
            match.
        min_item_words: Items shorter than this are ignored, as they would match by chance. Other
            items shorter than `min_matches` must match in full.
        masks: Spaced seed patterns, where 0 marks an ignored word. The two defaults are lossless:
            one of them hits despite any 3 substitutions in 16 words, and the first fits in 8 words.
    """

    window: int = 16
    min_matches: int = 13
    min_item_words: int = 8
    masks: tuple[str, ...] = ("11101101", "110100000111")

    def __post_init__(self) -> None:
        if not 0 < self.min_item_words <= self.min_matches <= self.window:
            raise ValueError("need 0 < min_item_words <= min_matches <= window")
        if not self.masks or any(
            mask.strip("01") or "1" not in mask for mask in self.masks
        ):
            raise ValueError("a mask consists of 0 and 1, and reads at least one word")


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    block_bytes: int = 16 * 1024 * 1024,
) -> DataFrame:
    """Add `contaminated` and `overlaps` columns by matching benchmark items (`item_id`, `text`).

    Words are case-insensitive runs of letters and digits. `overlaps` holds the best alignment for
    each matched item: `item_id`, `first_word` (zero-based index in the document), `n_words` and
    `n_matching`. Null or empty texts never match, and duplicate items count once. Items and
    documents with null or duplicate ids are searched normally.

    A benchmark with up to `block_bytes` of text is broadcast and searched without shuffling the
    documents; it takes seven times its text size in worker memory. A larger benchmark stays
    distributed: its seeds are joined to the document seeds, and the results are joined back.
    """
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitize_text().alias("text")
    ).distinct()
    benchmark_bytes = items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    if benchmark_bytes <= block_bytes:
        flagged = documents.withColumn(
            "overlaps", with_pushdown_barrier(_find_block_overlaps(items, rule))
        )
    else:
        overlaps_by_key = _find_overlaps_by_join(
            documents, items, rule, ceil(benchmark_bytes / block_bytes)
        )
        flagged = left_join_results(
            documents, row_key(), materialize(overlaps_by_key, "overlaps")
        )
    overlaps = F.sort_array(F.array_distinct(F.coalesce("overlaps", F.array())))
    return flagged.withColumns(
        {"overlaps": overlaps, "contaminated": F.size(overlaps) > 0}
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    block_bytes: int = 16 * 1024 * 1024,
) -> DataFrame:
    """Drop the documents flagged by `flag_contaminated` and return the rest unchanged."""
    packed = pack_row(documents, doc_id=F.col("doc_id"), text=F.col("text"))
    flagged = flag_contaminated(packed, benchmark, rule, block_bytes)
    return unpack_row(flagged.filter(~F.col("contaminated")))


def _find_block_overlaps(items: DataFrame, rule: OverlapRule) -> Column:
    """Broadcast an index of one block of items and return a column of each row's overlaps."""
    index = items.sparkSession.sparkContext.broadcast(_SeedIndex(items.toArrow(), rule))

    def find_overlaps(texts: pa.Array) -> list[list[tuple]]:
        return index.value.overlaps(texts)

    return make_arrow_udf(
        items.sparkSession, find_overlaps, f"array<{_OVERLAP_SCHEMA}>"
    )(sanitize_text())


def _find_overlaps_by_join(
    documents: DataFrame, items: DataFrame, rule: OverlapRule, n_blocks: int
) -> DataFrame:
    """Return the `overlaps` for each matching row `key`. Supports benchmarks of any size."""
    texts = documents.select(row_key().alias("key"), sanitize_text().alias("text"))
    items = materialize(
        items.withColumn("item", F.monotonically_increasing_id()), "items"
    )
    alignments = materialize(_find_alignments_by_join(texts, items, rule), "alignments")

    # Group each text's candidate items by block to limit row size to one text plus one block.
    candidates = (
        join_lookup(alignments, items, "item")
        .groupBy("key", F.pmod(F.xxhash64("item"), n_blocks))
        .agg(F.collect_list(F.struct("item_id", "text", "shifts")).alias("items"))
    )
    candidate_texts = join_lookup(
        texts, alignments.select("key").distinct(), "key", "left_semi"
    ).distinct()
    pairs = candidate_texts.join(candidates.hint("merge"), "key").select(
        "key", "text", "items"
    )

    def verify_candidates(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, text, candidate_items in rows:
            all_texts = pa.array([text, *(item["text"] for item in candidate_items)])
            words = hash_words(all_texts, keep_punctuation=False)
            for i, item in enumerate(candidate_items, 1):
                results = (
                    _verify_alignment(words.of(0), words.of(i), shift, rule)
                    for shift in item["shifts"]
                )
                if best_overlap := max(
                    filter(None, results), key=lambda overlap: overlap[-1], default=None
                ):
                    yield key, (item["item_id"], *best_overlap)

    overlaps = map_rows(
        pairs, verify_candidates, f"key string, overlap {_OVERLAP_SCHEMA}"
    )
    return overlaps.groupBy("key").agg(F.collect_set("overlap").alias("overlaps"))


def _find_alignments_by_join(
    texts: DataFrame, items: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return candidate item start offsets (`shifts`) for each `key` and `item` sharing a seed."""
    item_seeds = _extract_seeds(items, "item", rule).withColumnRenamed(
        "start", "item_start"
    )
    item_seeds = materialize(item_seeds, "item-seeds")
    text_seeds = materialize(
        _extract_seeds(texts, "key", rule, _build_bitmap_filter(item_seeds)),
        "text-seeds",
    )
    hits = join_lookup(text_seeds, item_seeds, "seed")
    shifts = hits.select(
        "key", "item", (F.col("start") - F.col("item_start")).alias("shift")
    )
    by_pair = shifts.distinct().groupBy("key", "item")
    return by_pair.agg(F.sort_array(F.collect_list("shift")).alias("shifts"))


def _extract_seeds(
    texts: DataFrame, id_column: str, rule: OverlapRule, bitmap: Broadcast | None = None
) -> DataFrame:
    """Return each `seed` with its `id_column` and `start`, optionally filtered by `bitmap`."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            words = hash_words(batch["text"], keep_punctuation=False)
            for mask_idx, mask_offsets in enumerate(map(_mask_offsets, rule.masks)):
                # The index distinguishes masks that hash the same words with different spacing.
                seeds = hash_windows(words.values, mask_offsets) + np.uint64(mask_idx)
                starts = np.arange(len(seeds))
                if bitmap is not None:
                    slots = (seeds >> (64 - _JOIN_BITMAP_FILTER_BITS)).view(np.int64)
                    starts = np.flatnonzero(
                        (bitmap.value[slots >> 6] >> (slots & 63)) & 1
                    )
                starts = _filter_starts_in_bounds(words, starts, mask_offsets[-1])
                text_idx = words.text_at(starts)
                ids = batch[id_column].take(text_idx)
                yield ids, seeds[starts].view(np.int64), starts - words.offsets[
                    text_idx
                ]

    schema = f"{id_column} {texts.schema[id_column].dataType.simpleString()}, seed long, start long"
    return map_batches(texts.select(id_column, "text"), extract, schema)


def _build_bitmap_filter(seeds: DataFrame) -> Broadcast:
    """Broadcast a fixed-size bitmap to prefilter seeds before the shuffle (no false negatives)."""
    slots = seeds.select(
        F.shiftrightunsigned("seed", 64 - _JOIN_BITMAP_FILTER_BITS).alias("slot")
    )
    bitmap_words = slots.groupBy(F.shiftright("slot", 6).alias("cell"))
    bitmap_words = bitmap_words.agg(
        F.expr("bit_or(shiftleft(1L, int(slot & 63)))").alias("bits")
    ).toArrow()
    bitmap = np.zeros(2**_JOIN_BITMAP_FILTER_BITS // 64, np.int64)
    bitmap[bitmap_words["cell"].to_numpy()] = bitmap_words["bits"].to_numpy()
    return seeds.sparkSession.sparkContext.broadcast(bitmap)


class _SeedIndex:
    """In-memory index of the word hashes and sorted seeds of benchmark items."""

    def __init__(self, items: pa.Table, rule: OverlapRule):
        self._rule = rule
        self._item_ids = items["item_id"].to_pylist()
        self._words = hash_words(items["text"].combine_chunks(), keep_punctuation=False)
        # A bitmap filter on the leading bits rejects most document seeds before the binary search.
        self._sieve = np.zeros(2**_BITMAP_FILTER_BITS, bool)
        self._tables = []
        for mask_offsets in map(_mask_offsets, rule.masks):
            seeds = hash_windows(self._words.values, mask_offsets)
            starts = _filter_starts_in_bounds(
                self._words, np.argsort(seeds), mask_offsets[-1]
            )
            self._sieve[seeds[starts] >> (64 - _BITMAP_FILTER_BITS)] = True
            self._tables.append((mask_offsets, seeds[starts], starts))

    def overlaps(self, texts: pa.Array) -> list[list[tuple]]:
        """Return each text's best overlap with every item it matches."""
        words = hash_words(texts, keep_punctuation=False)
        best_overlaps = [{} for _ in range(len(texts))]
        for text_idx, item_idx, shift in sorted(set(self._alignments(words))):
            overlap = _verify_alignment(
                words.of(text_idx), self._words.of(item_idx), shift, self._rule
            )
            if (
                overlap
                and overlap[-1] > best_overlaps[text_idx].get(item_idx, (0,))[-1]
            ):
                best_overlaps[text_idx][item_idx] = (self._item_ids[item_idx], *overlap)
        return [list(by_item.values()) for by_item in best_overlaps]

    def _alignments(self, words: RaggedArray) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, word offset of the item in the text) for each seed hit."""
        for mask_offsets, item_seeds, item_starts in self._tables:
            seeds = hash_windows(words.values, mask_offsets)
            candidate_starts = np.flatnonzero(
                self._sieve[(seeds >> (64 - _BITMAP_FILTER_BITS)).view(np.int64)]
            )
            starts = _filter_starts_in_bounds(words, candidate_starts, mask_offsets[-1])
            first_match = np.searchsorted(item_seeds, seeds[starts], side="left")
            counts = (
                np.searchsorted(item_seeds, seeds[starts], side="right") - first_match
            )
            # Expand hits in batches, since repetitive texts can hit the same seeds many times.
            split_points = np.flatnonzero(np.diff(np.cumsum(counts) >> 18)) + 1
            for batch in np.split(np.arange(len(starts)), split_points):
                hit_idx, match_offset = repeat_indices(counts[batch])
                text_pos = starts[batch][hit_idx]
                item_pos = item_starts[first_match[batch][hit_idx] + match_offset]
                text_idx = words.text_at(text_pos)
                item_idx = self._words.text_at(item_pos)
                shift = (text_pos - words.offsets[text_idx]) - (
                    item_pos - self._words.offsets[item_idx]
                )
                yield from zip(text_idx.tolist(), item_idx.tolist(), shift.tolist())


def _mask_offsets(mask: str) -> list[int]:
    return [position for position, bit in enumerate(mask.strip("0")) if bit == "1"]


def _filter_starts_in_bounds(
    words: RaggedArray, starts: np.ndarray, max_offset: int
) -> np.ndarray:
    return starts[starts + max_offset < words.offsets[words.text_at(starts) + 1]]


def _verify_alignment(
    text_words: np.ndarray, item_words: np.ndarray, shift: int, rule: OverlapRule
) -> tuple[int, int, int] | None:
    """Return (first_word, n_words, n_matching) for the overlap at this alignment, or None."""
    if len(item_words) < rule.min_item_words:
        return None
    start = max(0, shift)
    end = min(len(text_words), shift + len(item_words))
    is_match = text_words[start:end] == item_words[start - shift : end - shift]
    window = np.ones(rule.window, np.int64)
    meets_threshold = np.convolve(is_match, window) >= min(
        rule.min_matches, len(item_words)
    )
    match_indices = np.flatnonzero(
        is_match & (np.convolve(meets_threshold, window, "valid") > 0)
    )
    if not len(match_indices):
        return None
    return (
        start + int(match_indices[0]),
        int(match_indices[-1] - match_indices[0]) + 1,
        len(match_indices),
    )
