"""Tests for the Jaccard self-join against a brute-force reference. All texts are synthetic."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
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
from tests.support import sort_rows, collect_sorted_rows, sample_data_dir
from tillbook.llm.cores import is_in_core
from tillbook.llm.jaccard_join import BlockSize, drop_near_duplicates, jaccard_join
from tillbook.llm.minhash import SimilarityConfig, exact_jaccard
from tillbook.llm.queries import near_duplicate_classes
from tillbook.sources.scratch import materialize


def brute_force_jaccard_join(rows: list[tuple]) -> list[tuple]:
    def get_shingles(text: str | None) -> set[tuple]:
        tokens = (text or "").lower().split()
        return {tuple(tokens[n : n + 5]) for n in range(max(1, len(tokens) - 4))}

    shingle_sets = [get_shingles(text) for _, text in rows]
    clusters = [{n} for n in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        min_size, max_size = sorted([len(shingle_sets[a]), len(shingle_sets[b])])
        if 5 * min_size >= 4 * max_size and 9 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= 4 * (min_size + max_size):
            degrees[a], degrees[b], merged = (
                degrees[a] + 1,
                degrees[b] + 1,
                clusters[a] | clusters[b],
            )
            for member in merged:
                clusters[member] = merged
    cluster_ids = [
        min({rows[n][0] for n in members} - {None}, default=None)
        for members in clusters
    ]
    return sort_rows(
        zip((row[0] for row in rows), cluster_ids, map(len, clusters), degrees)
    )


def apply_random_edits(
    original: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    positions = set(rng.sample(range(len(original)), num_edits))
    return [
        str(rng.random()) if n in positions else word for n, word in enumerate(original)
    ]


@pytest.mark.parametrize("block", [BlockSize(), BlockSize(texts=12, shingles=3000)])
def test_degrees_and_clusters_match_brute_force(spark_as_if_large, block):
    rng = random.Random(9)
    dense_cluster = [
        apply_random_edits(words("crowd", 200), rng.randrange(5), rng)
        for _ in range(120)
    ]
    chain = [words("chain", 200)]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], 3, rng))
    boilerplate = [
        words("footer", 80) + words(n, rng.randint(5, 60)) for n in range(60)
    ]
    long_pair = [
        words("long", 30_000),
        apply_random_edits(words("long", 30_000), 200, rng),
    ]
    texts = [" ".join(text) for text in dense_cluster + chain + boilerplate + long_pair]
    texts += [generate_text("copied")] * 100 + [
        generate_text("copied").upper().replace(" ", "\n")
    ]
    texts += ["a b", "A  b", "a"]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (None, texts[0] + " more"),
        (1, generate_text("same id")),
    ]

    result_df = jaccard_join(documents(spark_as_if_large, rows), block=block)
    assert collect_sorted_rows(result_df) == brute_force_jaccard_join(rows)


def test_dense_cluster_is_linked_without_pairwise_comparison(spark, monkeypatch):
    materialized = {}

    def materialize_spy(df, label):
        materialized[label] = materialize(df, label)
        return materialized[label]

    monkeypatch.setattr("tillbook.llm.jaccard_join.materialize", materialize_spy)
    rng = random.Random(3)
    texts = [
        " ".join(apply_random_edits(words("form", 120), 1, rng)) for _ in range(3000)
    ]
    rows = list(enumerate(texts + texts[:10]))
    result_df = jaccard_join(documents(spark, rows), block=BlockSize(texts=50))
    assert collect_sorted_rows(result_df) == [(n, 0, 3010, 3009) for n in range(3010)]
    assert materialized["neighbours"].isEmpty() and materialized["seats"].isEmpty()


@pytest.mark.parametrize("threshold", [0.2, 0.5, 0.7])
def test_all_pairs_in_core_meet_threshold(threshold):
    subsets = (
        set(elements)
        for size in range(1, 14)
        for elements in combinations(range(13), size)
    )
    core = [
        subset
        for subset in subsets
        if is_in_core(np.array(sorted(subset)), np.arange(9), threshold)
    ]
    assert len(core) > 10
    assert min(len(a & b) / len(a | b) for a, b in combinations(core, 2)) >= threshold


def test_similarity_threshold_is_inclusive(spark):
    unique_words = [f"w{n}" for n in range(104)]
    rows = [
        (1, " ".join(unique_words)),
        (2, " ".join(unique_words[:84])),
        (3, " ".join(unique_words[-83:])),
    ]
    result_df = jaccard_join(documents(spark, rows))
    assert collect_sorted_rows(result_df) == [(1, 1, 2, 1), (2, 1, 2, 1), (3, 3, 1, 0)]


@pytest.mark.parametrize(("shared", "least", "most"), [(80, 2000, 2000), (50, 0, 5)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    shared, least, most
):
    config = SimilarityConfig()
    texts = [
        " ".join(f"{pair}.{n}" for n in range(num_shingles + 4))
        for pair in range(2000)
        for num_shingles in (100, shared)
    ]
    signatures = config.signatures(config.shingles(pa.array(texts)))
    left = np.arange(0, len(texts), 2)
    match_rates = (signatures[left] == signatures[left + 1]).mean(axis=1)
    jaccard = shared / 100
    assert match_rates.mean() == pytest.approx(jaccard, abs=0.01)
    assert match_rates.var() == pytest.approx(
        jaccard * (1 - jaccard) / signatures.shape[1], rel=0.15
    )
    assert least <= len(config.plausible(signatures, left, left + 1)[0]) <= most


def test_posterior_crosses_tolerance_at_needed_matches():
    config = SimilarityConfig()
    rates = np.linspace(0, 1, 200_001)
    for num_compared, min_matches in config.needed_matches.items():
        likelihoods = (
            rates**m * (1 - rates) ** (num_compared - m)
            for m in (min_matches - 1, min_matches)
        )
        posterior_below, posterior_at = (
            likelihood[rates >= 0.8 + 0.2 / 256].sum() / likelihood.sum()
            for likelihood in likelihoods
        )
        assert posterior_below < config.tolerance <= posterior_at


def test_batched_jaccard_matches_per_pair_results():
    rng = np.random.default_rng(0)
    shingle_sets = [
        np.unique(rng.integers(0, 9000, size))
        for size in (1, 50, 4000, 4000, 9000, 20_000)
    ]
    left, right = np.triu_indices(len(shingle_sets), 1)
    expected = [
        exact_jaccard(shingle_sets, left[[n]], right[[n]])[0] for n in range(len(left))
    ]
    assert exact_jaccard(shingle_sets, left, right).tolist() == expected


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (5, generate_text(1)),
        (2, generate_text(1) + " more"),
        (None, generate_text(1)),
        (5, generate_text(2)),
        *EDGE_CASE_ROWS,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "class_id", "first", "node"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert_input_columns_preserved(deduplicated_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df.select("doc_id")) == [
        (None,),
        (2,),
        (5,),
        (901,),
        (904,),
    ]


def test_empty_input_produces_no_clusters(spark):
    assert jaccard_join(documents(spark, [])).isEmpty()


def test_sample_data_matches_brute_force(spark):
    data_dir = sample_data_dir("sf0.01")
    expected = brute_force_jaccard_join(
        read_parquet_rows(data_dir, "documents", "doc_id", "text")
    )
    assert collect_sorted_rows(near_duplicate_classes(spark, data_dir)) == expected
