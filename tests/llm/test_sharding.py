"""Tests for sharding by weighted hierarchical hashing."""

import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_input_columns_preserved,
    documents,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, sample_data_dir
from tillbook.llm.queries import document_shards
from tillbook.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_layout,
    plan_rebalance,
    shard_for_key,
)

NUM_KEYS = 60_000


@pytest.fixture
def keys(spark):
    return spark.range(NUM_KEYS).toDF("doc_id")


def assert_contiguous_slots(shards_and_slots):
    slots_by_shard = defaultdict(list)
    for shard, slot in shards_and_slots:
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights_in_unbalanced_tree(keys):
    shard_specs = [
        ("east", "a", 1),
        ("east", "a", 3),
        ("east", "b", 0),
        ("east", "c", 2),
    ]
    shard_specs += [("west", "a", 4)]
    layout = [Shard(10 * n, *spec) for n, spec in enumerate(shard_specs)]
    counts = dict(
        collect_sorted_rows(
            keys.groupBy(shard_for_key("doc_id", layout).alias("shard")).count()
        )
    )
    expected = {
        shard.number: NUM_KEYS * shard.weight / 10 for shard in layout if shard.weight
    }
    assert counts == pytest.approx(expected, rel=0.05)
    assert plan_rebalance(keys, layout, layout[::-1]).isEmpty()


def test_adding_shard_in_new_region_moves_only_its_share_of_rows(keys):
    moves = collect_sorted_rows(
        plan_rebalance(keys, build_uniform_layout(24), build_uniform_layout(25))
    )
    assert {target for _, target, _ in moves} == {24}
    assert sum(row_count for _, _, row_count in moves) == pytest.approx(
        NUM_KEYS / 25, rel=0.1
    )


def test_rebalance_moves_rows_only_into_subtree_with_increased_weight(keys):
    old_layout = build_uniform_layout(24)
    reweighted_layout = [
        replace(old_layout[0], weight=1.5),
        replace(old_layout[1], weight=0.5),
        *old_layout[2:],
    ]
    moves = collect_sorted_rows(plan_rebalance(keys, old_layout, reweighted_layout))
    assert {shard for move in moves for shard in move[:2]} == {0, 1, 2, 3}

    for source, target, _ in collect_sorted_rows(
        plan_rebalance(
            keys, old_layout, [replace(old_layout[0], weight=3), *old_layout[1:]]
        )
    ):
        assert target < (1 if source < 4 else 4 if source < 12 else 12)


def test_slots_are_contiguous_and_independent_of_partitioning(spark, spark_as_if_large):
    rows = [(n, "one") for n in range(300)] + [(7, "hot")] * 200 + EDGE_CASE_ROWS
    single_partition_df, multi_partition_df = (
        assign_shards(documents(session, rows, num_partitions), build_uniform_layout(5))
        for session, num_partitions in ((spark, 1), (spark_as_if_large, 7))
    )
    assert collect_sorted_rows(single_partition_df) == collect_sorted_rows(
        multi_partition_df
    ) and single_partition_df.count() == len(rows)
    assert_contiguous_slots(
        collect_sorted_rows(multi_partition_df.select("shard", "slot"))
    )
    assert (
        multi_partition_df.filter("doc_id = 7")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 1
    )


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "shard", "Slot", "copy"
    )
    assert_input_columns_preserved(assign_shards(docs_df, build_uniform_layout(3)))
    assert assign_shards(docs_df.limit(0), build_uniform_layout(3)).isEmpty()


@pytest.mark.parametrize(
    "layout", [[], [Shard(0, "r", "a", -1)], [Shard(0, "r", "a")] * 2]
)
def test_rejects_invalid_layout(spark, layout):
    with pytest.raises(ValueError):
        shard_for_key("doc_id", layout)


def test_sample_data_populates_all_shards_and_rebalances_only_to_new_shard(spark):
    data_dir = sample_data_dir("sf0.01")
    result = collect_sorted_rows(document_shards(spark, data_dir))
    doc_rows = sorted(read_parquet_rows(data_dir, "documents", "doc_id", "text"))
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "key")
        for doc_id, text in doc_rows
    ]
    assert [row[:4] for row in result] == expected
    assert_contiguous_slots(row[4:6] for row in result)
    assert set(Counter(row[4] for row in result)) == set(range(24))
    assert {new_shard for *_, shard, _, new_shard in result if new_shard != shard} == {
        24
    }
