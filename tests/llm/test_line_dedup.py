"""Tests for line deduplication using a perfect hash. All texts are synthetic."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_input_columns_preserved,
    documents,
    generate_text,
    query_duckdb_rows,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted_rows, sample_data_dir
from tillbook.llm.line_dedup import (
    drop_repeated_lines,
    index_lines,
    without_repeated_lines,
)
from tillbook.llm.perfect_hash import PerfectHash
from tillbook.llm.queries import DEDUPLICATED_LINES_SQL, deduplicated_lines

RESULT_COLUMNS = ("doc_id", "n_lines", "n_dropped", "kept_text")
BROADCAST_AND_SHUFFLE = pytest.mark.parametrize(
    "max_broadcast_bytes", [2**20, -1], ids=["in place", "routed"]
)


def reference_line_dedup(rows: list[tuple], min_documents: int = 3) -> list[tuple]:
    def normalize(line: str) -> str:
        return "".join(
            char.lower() if char.isascii() else char for char in line.strip(" \t\v\f\r")
        )

    rows = [
        (doc_id, -math.inf if doc_id is None else doc_id, (text or "").split("\n"))
        for doc_id, text in rows
    ]
    docs_by_line = defaultdict(set)
    for _, rank, lines in rows:
        for line in lines:
            if len(normalize(line)) >= 20:
                docs_by_line[normalize(line)].add(rank)
    owner_by_line = {
        line: max(ids)
        for line, ids in docs_by_line.items()
        if len(ids) >= min_documents
    }
    results = []
    for doc_id, rank, lines in rows:
        kept_lines = [
            line for line in lines if owner_by_line.get(normalize(line), rank) == rank
        ]
        results.append(
            (doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines))
        )
    return sort_rows(results)


@pytest.mark.parametrize("count", [0, 1, 2, 65, 50_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.random.default_rng(count).integers(0, 2**64, (count, 2), np.uint64)
    keys[::2, 0] = 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert perfect_hash.words.nbytes * 8 <= 3.5 * count + 400
    assert all(-1 <= slot < count for slot in perfect_hash.slots(keys + 1))


@BROADCAST_AND_SHUFFLE
@pytest.mark.parametrize("min_documents", [2, 3])
def test_indexed_dedup_matches_reference(
    spark_as_if_large, max_broadcast_bytes, min_documents
):
    rng = random.Random(6)
    lines = [generate_text(n, 6) for n in range(300)] + [
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "",
        " " * 30,
    ] * 3
    transforms = [str, str.upper, " {}\r".format, "\N{NO-BREAK SPACE}{}".format]

    def random_text() -> str:
        sampled_lines = (
            rng.choice(transforms)(rng.choice(lines)) for _ in range(rng.randrange(9))
        )
        return "\n".join([*sampled_lines, "This line is in nearly every document."])

    rows = [(n - 50, random_text()) for n in range(200)] + [
        (None, random_text()),
        (3, random_text()),
        *EDGE_CASE_ROWS,
    ]
    rows += [(500, generate_text("one row, three times"))] * 3 + [
        (0, "\n".join(lines[:9] * 3000))
    ]
    docs_df = documents(spark_as_if_large, rows)
    index = index_lines(docs_df, lines_per_shard=40)
    result_df = drop_repeated_lines(docs_df, index, min_documents, max_broadcast_bytes)
    assert len(index.loads) > 3 and collect_sorted_rows(
        result_df.select(*RESULT_COLUMNS)
    ) == reference_line_dedup(rows, min_documents)


def test_document_with_largest_id_keeps_all_occurrences(spark):
    line = "Subscribe to our made-up newsletter."
    docs_df = documents(
        spark, [(1, f"{line}\nOwn.\n{line}"), (2, line), (3, f"{line}\n{line}\n")]
    )
    result_df = without_repeated_lines(docs_df)
    assert collect_sorted_rows(result_df) == [
        (1, "Own."),
        (2, ""),
        (3, f"{line}\n{line}\n"),
    ]


@BROADCAST_AND_SHUFFLE
def test_handles_extra_columns_and_empty_input(spark, max_broadcast_bytes):
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "n_dropped", "kept_text", "shard"
    )
    result_df = drop_repeated_lines(docs_df, max_broadcast_bytes=max_broadcast_bytes)
    assert_input_columns_preserved(result_df)
    assert collect_sorted_rows(
        result_df.select(*RESULT_COLUMNS)
    ) == reference_line_dedup(EDGE_CASE_ROWS)
    assert drop_repeated_lines(
        docs_df.limit(0), max_broadcast_bytes=max_broadcast_bytes
    ).isEmpty()


def test_sample_data_matches_reference_sql(spark):
    data_dir = sample_data_dir("sf0.01")
    expected = query_duckdb_rows(DEDUPLICATED_LINES_SQL, data_dir, "documents")
    assert collect_sorted_rows(deduplicated_lines(spark, data_dir)) == expected
