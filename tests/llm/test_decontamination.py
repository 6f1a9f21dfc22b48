"""Tests for detecting benchmark contamination with spaced seeds. All texts are synthetic."""

import random
import re
from itertools import combinations

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_input_columns_preserved,
    documents,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
    words,
)
from tests.support import create_df, collect_sorted_rows, sample_data_dir
from tillbook.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    flag_contaminated,
)
from tillbook.llm.queries import benchmark_overlaps

BENCHMARK_ITEM_WORDS = [f"word{n}" for n in range(30)]


def benchmark(spark, items):
    return create_df(spark, "item_id long, text string", items)


def has_overlap_brute_force(doc_words: list[str], item_words: list[str]) -> bool:
    """Check for an overlap by trying every alignment and every window."""
    for shift in range(-len(item_words), len(doc_words)):
        matches = [
            0 <= n < len(doc_words) and doc_words[n] == word
            for n, word in enumerate(item_words, shift)
        ]
        if any(
            sum(matches[n : n + 16]) >= min(13, len(item_words))
            for n in range(len(item_words))
        ):
            return len(item_words) >= 8
    return False


def test_seed_masks_tolerate_any_three_substitutions():
    rule = OverlapRule()
    placements = [
        {start + n for n, bit in enumerate(mask) if bit == "1"}
        for mask in rule.masks
        for start in range(rule.window - len(mask) + 1)
    ]
    for replaced_positions in combinations(
        range(rule.window), rule.window - rule.min_matches
    ):
        assert any(placement.isdisjoint(replaced_positions) for placement in placements)


@pytest.mark.parametrize(
    "block_bytes", [2**20, 500], ids=["one block", "several blocks"]
)
def test_seed_search_matches_brute_force(spark_as_if_large, block_bytes):
    rng = random.Random(2)
    items = [
        words(f"item {n}", length)
        for n, length in enumerate([5, 8, 12, 13, 16, 20, 30, 40])
    ]

    def generate_doc_words(seed: int) -> list[str]:
        passage = rng.choice(items)[rng.choice([0, 0, 5]) :][: rng.randint(10, 40)]
        substitution_rate = rng.choice([0, 0.15, 0.3])
        passage = [
            "other" if rng.random() < substitution_rate else word for word in passage
        ]
        return words(seed, rng.randrange(9)) + passage + words(-seed, rng.randrange(9))

    docs = [generate_doc_words(n) for n in range(250)]
    docs_df = documents(spark_as_if_large, enumerate(map(" ".join, docs)))
    benchmark_df = benchmark(spark_as_if_large, enumerate(map(" ".join, items)))
    flagged_df = flag_contaminated(docs_df, benchmark_df, block_bytes=block_bytes)
    expected = [
        [n for n, item in enumerate(items) if has_overlap_brute_force(doc, item)]
        for doc in docs
    ]
    assert 50 < sum(map(bool, expected)) < 200
    assert collect_sorted_rows(flagged_df.select("doc_id", "overlaps.item_id")) == list(
        enumerate(expected)
    )


def test_locates_overlap_in_long_text_ignoring_case_and_punctuation(spark):
    perturbed_text = (
        "“"
        + ",\n".join(BENCHMARK_ITEM_WORDS)
        .upper()
        .replace("WORD7", "x")
        .replace("WORD20", "y")
        + "”"
    )
    rows = [(1, f"{generate_text(1, 200_000)} {perturbed_text}")]
    rows += [
        (2, " ".join(BENCHMARK_ITEM_WORDS[:12])),
        (3, " ".join(BENCHMARK_ITEM_WORDS[12:24])),
    ]
    flagged_df = flag_contaminated(
        documents(spark, rows, 1),
        benchmark(spark, [(5, " ".join(BENCHMARK_ITEM_WORDS))]),
    )
    assert collect_sorted_rows(flagged_df.drop("text")) == [
        (1, [(5, 200_000, 30, 28)], True),
        (2, [], False),
        (3, [], False),
    ]


def test_repetitive_text_and_item_produce_single_overlap(spark):
    docs_df = documents(spark, [(1, "la " * 9000)])
    flagged_df = flag_contaminated(docs_df, benchmark(spark, [(1, "la " * 50)]))
    assert flagged_df.first().overlaps == [(1, 0, 50, 50)]


def test_handles_edge_case_rows_extra_columns_and_empty_input(spark):
    leaked_text = " ".join(BENCHMARK_ITEM_WORDS)
    benchmark_df = benchmark(
        spark,
        [(1, leaked_text), (1, leaked_text), (None, leaked_text), (2, None), (3, "")],
    )
    clean_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "contaminated", "overlaps", "item_id"
    )
    contaminated_df = documents(
        spark, [(None, leaked_text), (904, leaked_text), (904, leaked_text)]
    )
    docs_df = clean_df.union(
        with_conflicting_columns(contaminated_df, "contaminated", "overlaps", "item_id")
    )

    flagged_df = flag_contaminated(docs_df, benchmark_df)
    assert_input_columns_preserved(flagged_df)
    assert (
        flagged_df.filter("contaminated").select("overlaps.item_id").collect()
        == [([None, 1],)] * 3
    )
    assert collect_sorted_rows(
        drop_contaminated(docs_df, benchmark_df)
    ) == collect_sorted_rows(clean_df)
    assert collect_sorted_rows(
        drop_contaminated(docs_df, benchmark_df.limit(0))
    ) == collect_sorted_rows(docs_df)
    assert flag_contaminated(docs_df.limit(0), benchmark_df).isEmpty()


def test_large_benchmark_gives_same_overlaps_without_collecting_to_driver(
    spark, monkeypatch
):
    leaked_text = " ".join(BENCHMARK_ITEM_WORDS)
    items = [
        (1, leaked_text),
        (1, leaked_text),
        (None, leaked_text),
        (2, None),
        (3, ""),
        (4, "la " * 50),
    ]
    items = benchmark(spark, items + [(n, generate_text(n)) for n in range(5, 20)])
    rows = [
        (None, leaked_text),
        (7, leaked_text),
        (7, leaked_text),
        (8, "la " * 300),
        (9, f"{generate_text(9)} {leaked_text} {leaked_text}"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows + EDGE_CASE_ROWS), "item", "seed"
    )
    expected = collect_sorted_rows(flag_contaminated(docs_df, items))

    collected_columns = []
    original_to_arrow = type(docs_df).toArrow

    def to_arrow_spy(self):
        collected_columns.extend(self.columns)
        return original_to_arrow(self)

    monkeypatch.setattr(type(docs_df), "toArrow", to_arrow_spy)
    flagged_df = flag_contaminated(docs_df, items, block_bytes=2000)
    assert {"text", "seed"}.isdisjoint(collected_columns)
    assert collect_sorted_rows(flagged_df) == expected
    assert flagged_df.filter("contaminated").count() == len(rows)


def test_flags_exactly_the_sample_documents_containing_benchmark_items(spark):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    data_dir = sample_data_dir("sf0.01")
    items = [
        normalize(text) for (text,) in read_parquet_rows(data_dir, "benchmark", "text")
    ]
    texts = (
        (doc_id, normalize(text))
        for doc_id, text in read_parquet_rows(data_dir, "documents", "doc_id", "text")
    )
    expected = sorted(
        (doc_id, any(item in text for item in items)) for doc_id, text in texts
    )
    assert (
        collect_sorted_rows(
            benchmark_overlaps(spark, data_dir).select("doc_id", "contaminated")
        )
        == expected
    )
