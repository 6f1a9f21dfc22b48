"""Tests for line-level and document-level quality rules. All texts are synthetic."""

import random
import re
from collections import Counter

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_input_columns_preserved,
    documents,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
    words,
)
from tests.support import sort_rows, collect_sorted_rows, sample_data_dir
from tillbook.llm.quality_rules import QualityRules, assess_quality, filter_by_quality
from tillbook.llm.queries import quality_verdicts

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def reference_metrics(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    tokens = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols, n_dup_lines = sum(map(text.count, "#*$%&|<>")), len(lines) - len(
        set(lines)
    )
    base_failed = len(tokens) < 50 or 2 * len(repeated_positions) > len(tokens)
    return (
        doc_id,
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "ab",
        "🛒",
        "#<",
        " ",
        " ",
        "\n",
        "\r\n",
        "\v",
        "\N{NO-BREAK SPACE}",
    ]
    rows = [(n, "".join(rng.choices(fragments, k=n))) for n in range(250)]
    rows += [
        *EDGE_CASE_ROWS,
        (300, generate_text(0, 60_000) + "\n" + generate_text(0, 40_000)),
    ]
    result_df = assess_quality(documents(spark, rows)).select(
        *METRIC_COLUMNS, "base_failed"
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        reference_metrics(*row) for row in rows
    )


def test_thresholds_are_inclusive(spark):
    unique_words = [f"w{n}." for n in range(50)]
    word_lists = [
        unique_words,
        unique_words[:49],
        unique_words[:45] + unique_words[:15],
        unique_words[:44] + unique_words[:15],
    ]
    result_df = assess_quality(documents(spark, enumerate(map(" ".join, word_lists))))
    assert collect_sorted_rows(result_df.select("doc_id", "kept")) == list(
        enumerate([True, False, True, False])
    )


def test_line_rules_remove_matching_lines_and_preserve_prose(spark):
    prose_lines = [
        generate_text(1, 200),
        "",
        f"Our privacy policy says {generate_text(2, 40)}",
        "Is a < b? Yes!",
    ]
    removed_lines_by_rule = {
        "navigation": ["Home | Shop | About us.", " Skip to content »"],
        "boilerplate": ["© 2025 Made Up Ltd. All Rights Reserved."],
        "punctuation": ["cheap flights cheap hotels", "BUY!! NOW!!", "a### b$$$ c%%%."],
    }
    text = "\n".join(
        [prose_lines[0], *sum(removed_lines_by_rule.values(), []), *prose_lines[1:]]
    )
    result = assess_quality(documents(spark, [(1, text)])).first()
    assert result.kept and result.clean_text == "\n".join(prose_lines)
    assert [result[f"{rule}_lines"] for rule in removed_lines_by_rule] == [2, 1, 3]


def test_rejects_document_exceeding_max_lost_share(spark):
    docs_df = documents(
        spark, [(1, generate_text(1) + "\n" + " | ".join(words(2, 60)))]
    )
    assert collect_sorted_rows(
        assess_quality(docs_df).select("base_failed", "kept")
    ) == [(False, False)]
    docs_df = docs_df.withColumn("n_chars", docs_df.doc_id)
    lenient_df = filter_by_quality(docs_df, QualityRules(max_lost_share=0.7))
    assert collect_sorted_rows(lenient_df) == [
        (1, generate_text(1), len(generate_text(1)))
    ]


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [(1, generate_text(1)), *EDGE_CASE_ROWS]), "KEPT", "n_words"
    )
    assert_input_columns_preserved(assess_quality(docs_df))
    assert (
        filter_by_quality(docs_df).collect() == docs_df.filter("doc_id = 1").collect()
    )
    assert assess_quality(docs_df.limit(0)).isEmpty()


def test_sample_data_results_match_reference_metrics_and_quality_labels(spark):
    data_dir = sample_data_dir("sf0.01")
    result_df = quality_verdicts(spark, data_dir).cache()
    expected = (
        reference_metrics(*row)
        for row in read_parquet_rows(data_dir, "documents", "doc_id", "text")
    )
    assert collect_sorted_rows(
        result_df.select(*METRIC_COLUMNS, "base_failed")
    ) == sorted(expected)

    passed_by_id = dict(
        collect_sorted_rows(result_df.filter("n_words >= 50").select("doc_id", "kept"))
    )
    labels = read_parquet_rows(data_dir, "labels", "doc_id", "quality")
    confusion_matrix = Counter(
        (label, passed_by_id[doc_id])
        for doc_id, label in labels
        if doc_id in passed_by_id
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
