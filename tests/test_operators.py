"""Test skew-tolerant operators against brute-force results and check partition balance."""

import random
from collections import Counter
from itertools import accumulate, combinations, groupby

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, sort_rows, collect_sorted_rows, settings
from tillbook.operators.components import connected_components
from tillbook.operators.frequent import approx_most_frequent
from tillbook.operators.joins import (
    HOT_KEY_ROWS_CONF,
    HotKeys,
    as_of_join,
    is_small,
    lookup_join,
)
from tillbook.operators.ordering import (
    exact_quantiles,
    find_run_starts,
    top_n_per_group,
    with_running_totals,
)
from tillbook.operators.typos import find_one_edit_pairs
from tillbook.quality.outliers import find_order_amount_outliers
from tillbook.sources.scratch import materialize


def max_partition_share(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark_as_if_large, how):
    keys = ["hot"] * 40 + [None] * 20 + ["unknown"] * 10 + list("abcdef")
    df = create_df(
        spark_as_if_large, "key string, n int", [(key, len(key or "")) for key in keys]
    )
    lookup_rows = [("hot", 1), ("hot", 2), ("a", 3), (None, 4)]
    lookup = create_df(spark_as_if_large, "key string, v int", lookup_rows)
    df = df.repartition(5)
    assert collect_sorted_rows(
        lookup_join(df, lookup, "key", how)
    ) == collect_sorted_rows(df.join(lookup, "key", how))


@pytest.mark.parametrize("hot_key", [0, None])
def test_salted_join_distributes_hot_key_across_partitions(spark_as_if_large, hot_key):
    key = F.when(F.col("id") % 2 == 0, hot_key).otherwise(F.col("id"))
    df = spark_as_if_large.range(0, 64_000, 1, 32).select(key.alias("key"))
    lookup = df.groupBy("key").count()
    with settings(
        spark_as_if_large,
        {"spark.sql.shuffle.partitions": "32", HOT_KEY_ROWS_CONF: "1000"},
    ):
        unsalted = df.join(lookup, "key", "left")
        salted = lookup_join(df, lookup, "key", "left")
        uses_lookup = F.coalesce("count", "key", F.lit(1)) > 0
        assert max_partition_share(unsalted.filter(uses_lookup)) > 0.5
        assert max_partition_share(salted.filter(uses_lookup)) < 0.1


def test_spread_by_distributes_hot_key_from_single_partition(spark_as_if_large):
    df = spark_as_if_large.range(0, 8000, 1, 1).withColumn(
        "key", F.floor(F.col("id") / 9000)
    )
    lookup = df.groupBy("key").count()
    with settings(spark_as_if_large, {"spark.sql.shuffle.partitions": "32"}):
        joined = lookup_join(
            materialize(df, "one-file"), lookup, "key", spread_by=["id"]
        )
        assert joined.count() == 8000 and max_partition_share(joined) < 0.2


def test_hot_keys_are_cached_and_stale_keys_do_not_affect_results(spark_as_if_large):
    previous_df = create_df(spark_as_if_large, "key string", [("gone",)] * 9 + [("a",)])
    hot_keys = HotKeys(previous_df)
    assert len(hot_keys.counts("key")) == 1 and hot_keys.counts(
        "key"
    ) is hot_keys.counts("key")

    current_df = create_df(
        spark_as_if_large, "key string", [("a",)] * 9 + [("gone",)]
    ).repartition(3)
    lookup = create_df(spark_as_if_large, "key string, v int", [("a", 1), ("gone", 2)])
    joined = lookup_join(current_df, lookup, "key", hot_keys=hot_keys)
    assert collect_sorted_rows(joined) == [("a", 1)] * 9 + [("gone", 2)]


def test_lookup_join_rejects_mismatched_key_types_and_full_joins(spark):
    int_df = create_df(spark, "key int", [(7,)])
    string_df = create_df(spark, "key string", [("007",)])
    with pytest.raises(ValueError, match="same types"):
        lookup_join(string_df, int_df, "key")
    with pytest.raises(ValueError, match="full"):
        lookup_join(int_df, int_df, "key", "full")


def test_is_small_requires_known_size_within_threshold(spark, spark_as_if_large):
    assert is_small(materialize(spark.range(10), "ten"))
    assert not is_small(materialize(spark_as_if_large.range(10), "ten"))
    assert not is_small(spark.range(10**12))
    unknown_size_df = spark.createDataFrame(spark.sparkContext.emptyRDD(), "id long")
    assert not is_small(materialize(spark.range(10), "ten").union(unknown_size_df))


def test_as_of_join_includes_same_day_versions(spark):
    df = create_df(
        spark, "key string, day int", [("a", 1), ("a", 2), ("a", 5), ("b", 9)]
    )
    history = [("a", 2, 20), ("a", 4, 10), ("a", 6, 30)]
    versions = create_df(spark, "key string, day int, v int", history)
    joined = as_of_join(df, versions, "key", "day", "v")
    assert collect_sorted_rows(joined) == [
        ("a", 1, None),
        ("a", 2, 20),
        ("a", 5, 20),
        ("b", 9, None),
    ]


@pytest.mark.parametrize("count", [3, 1200])
def test_top_n_per_group_handles_small_and_large_n(spark, count):
    df = spark.range(0, 9000, 1, 3).withColumn("odd", F.col("id") % 2)
    top = top_n_per_group(df, ["odd"], [F.desc("id")], count, "place")
    assert collect_sorted_rows(top) == [
        (n, n % 2, (9001 - n) // 2) for n in range(9000 - 2 * count, 9000)
    ]


def test_running_totals_accumulate_across_range_partitions(spark_as_if_large):
    rng = random.Random(2)
    rows = sorted((rng.choice("aaaab"), n, rng.randrange(-5, 50)) for n in range(400))
    df = create_df(spark_as_if_large, "part string, n int, size int", rows)
    expected = []
    for _, group in groupby(rows, key=lambda row: row[0]):
        group = list(group)
        totals = list(accumulate(row[2] for row in group))
        expected += [(*row, total, totals[-1]) for row, total in zip(group, totals)]
    assert (
        collect_sorted_rows(
            with_running_totals(df, ["n"], ["part"], size=F.col("size"))
        )
        == expected
    )


@pytest.mark.parametrize("size", [1, 3, 10, 203])
def test_exact_quantiles_match_order_statistics(spark_as_if_large, size):
    rng = random.Random(size)
    rows = [(rng.choice([0, 0, 0, 1, 9]), rng.randrange(1000)) for _ in range(size)]
    expected = {
        name: [sorted(values)[-(-quintile * size // 5) - 1] for quintile in range(1, 5)]
        for name, values in zip(("tied", "spread"), zip(*rows))
    }
    assert (
        exact_quantiles(create_df(spark_as_if_large, "tied int, spread int", rows), 5)
        == expected
    )


@pytest.mark.parametrize("change_chance", [0, 0.01, 0.5])
def test_runs_are_merged_across_range_partitions(spark_as_if_large, change_chance):
    rng, value, rows = random.Random(3), 0, []
    for position in range(500):
        value ^= rng.random() < change_chance
        rows.append((rng.choice(["hot"] * 30 + ["a", "z"]), position * 2**33, value))
    expected = []
    for _, group in groupby(sorted(rows), key=lambda row: row[0]):
        starts = [next(run) for _, run in groupby(group, key=lambda row: row[2])]
        ends = [row[1] for row in starts[1:]] + [None]
        expected += [(*row, i + 1, ends[i]) for i, row in enumerate(starts)]
    df = create_df(spark_as_if_large, "key string, position long, value int", rows)
    assert (
        collect_sorted_rows(find_run_starts(df, "key", "position", "value")) == expected
    )


def test_connected_components_handles_long_paths_and_large_star_graphs(spark):
    rng = random.Random(4)
    nodes = rng.sample(range(10_000), 900)
    edges = list(zip(nodes[:299], nodes[1:300])) + [
        (nodes[300], leaf) for leaf in nodes[300:600]
    ]
    edges += [tuple(rng.choices(nodes[600:], k=2)) for _ in range(170)] + edges[:20]
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )
    assert (
        collect_sorted_rows(
            connected_components(create_df(spark, "a int, b int", edges), "a", "b")
        )
        == expected
    )


def is_one_edit_apart(shorter, longer):
    shorter, longer = sorted((shorter, longer), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:pos] + longer[pos + 1 :] == shorter for pos in range(len(longer))
    )


def test_finds_all_one_edit_pairs_at_any_length_and_position(spark):
    rng, alphabet = random.Random(5), "abé🛒"
    texts = {"".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(300)}
    for length in (63, 64, 65, 3000):
        base = "".join(rng.choices(alphabet, k=length))
        texts.add(base)
        for pos in {0, 1, 62, 63, 437, 438, 439, length - 1, length}:
            texts |= {base[:pos] + "x" + base[pos + skip :] for skip in (0, 1, 2)}
    rows = [(rng.choice("XXY"), text) for text in sorted(texts)]
    expected = [
        (*a, b[1])
        for a, b in combinations(rows, 2)
        if a[0] == b[0] and is_one_edit_apart(a[1], b[1])
    ]
    pairs = find_one_edit_pairs(
        create_df(spark, "part string, text string", rows), "part", "text"
    )
    assert collect_sorted_rows(pairs.select("a.part", "a.text", "b.text")) == sort_rows(
        expected
    )


def test_approx_most_frequent_undercounts_within_error_bound(spark):
    rng = random.Random(6)
    values = [str(int(rng.paretovariate(0.4))) for _ in range(60_000)]
    df = create_df(
        spark, "v string", [(value,) for value in values + [None] * 9]
    ).repartition(2)
    exact_counts, num_counters = Counter(values), 200
    top_rows = approx_most_frequent(df, F.col("v"), 10, num_counters).collect()
    assert [row.place for row in top_rows] == list(range(1, 11))
    assert {row.all_rows for row in top_rows} == {len(values)}
    assert all(
        0 <= exact_counts[row.value] - row.approx_rows <= len(values) / num_counters
        for row in top_rows
    )
    assert [row.value for row in top_rows[:5]] == [
        value for value, _ in exact_counts.most_common(5)
    ]


@pytest.mark.parametrize(("distinct", "listed"), [(5000, 10), (1, 1), (0, 0)])
def test_approx_most_frequent_returns_top_n_without_heavy_hitters(
    spark, distinct, listed
):
    result = approx_most_frequent(
        spark.range(distinct), F.col("id").cast("string"), 10, counters=20
    )
    assert [row.place for row in result.collect()] == list(range(1, listed + 1))


def test_outlier_detection_is_iterative_and_does_not_flag_values_at_threshold(spark):
    amounts = {
        "steps": [10, 11] * 30 + [14, 20, 60, 10**3, 10**6, 10**13],
        "equal": [7.77] * 50,
        "exactly three deviations": [10] * 9 + [1000],
    }
    rows = [
        ("o", "c", country, str(a), "USD")
        for country in amounts
        for a in amounts[country]
    ]
    schema = "order_id string, customer_id string, country string, amount decimal(18,4), currency string"
    outliers = find_order_amount_outliers(create_df(spark, schema, rows)).drop(
        "order_id", "customer_id"
    )
    pass_by_amount = {10**13: 1, 10**6: 2, 10**3: 3, 60: 4, 20: 5, 14: 6}
    assert collect_sorted_rows(outliers) == sorted(
        ("steps", usd, pass_no) for usd, pass_no in pass_by_amount.items()
    )
