"""Tests for stored tables with exactly-once batch writes."""

import random
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import Stopped, create_df, collect_sorted_rows, stop_at_marker
from tillbook.sources.scratch import materialize, get_checkpoint_folder
from tillbook.sources.stored import AppendTable, UpsertTable

SCHEMA = "key string, n long"


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def test_merge_skips_already_committed_batches(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"], rewrite_after=2)
    df = create_df(spark, SCHEMA, [("a", 1)])
    outcomes = [
        table.merge(batch, df, add_up) for batch in ("x", "y", "x", "z", "y", "x")
    ]
    assert outcomes == [True, True, False, True, False, False]
    assert collect_sorted_rows(table.read()) == [("a", 3)]


def test_uncommitted_batches_are_not_visible(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    df = create_df(spark, SCHEMA, [("a", 1), ("b", 2)]).repartition(2)
    with pytest.raises(PySparkException):
        table.append("fails", df.filter(F.assert_true(F.col("n") < 2).isNull()))
    with pytest.raises(Stopped), stop_at_marker(1):
        table.append("stops", df)
    assert collect_sorted_rows(table.read()) == []
    assert table.append("stops", df)
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2)]


def test_open_table_sees_newly_committed_batches(spark, tmp_path):
    writer, reader = (AppendTable(spark, str(tmp_path), SCHEMA) for _ in range(2))
    df = create_df(spark, SCHEMA, [("a", 1)])
    writer.append("first", df)
    assert reader.batches() == ["first"]
    with pytest.raises(Stopped), stop_at_marker(1, after_creating=True):
        writer.append("second", df)
    assert not writer.append("second", df) and writer.append("third", df)
    assert collect_sorted_rows(reader.read()) == [("a", 1)] * 3


def test_upserts_and_deletes_match_dict_semantics_across_compactions(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"], rewrite_after=3)
    rng, expected = random.Random(7), {}
    for batch in range(8):
        changes = {
            key: rng.choice([None, batch, batch]) for key in rng.sample("abcdefgh", 4)
        }
        table.upsert(
            str(batch),
            create_df(spark, SCHEMA, changes.items()),
            deleted=F.col("n").isNull(),
        )
        expected = {key: n for key, n in (expected | changes).items() if n is not None}
        assert dict(collect_sorted_rows(table.read())) == expected

    active_dirs = {Path(uri).parent.name for uri in table.read().inputFiles()}
    obsolete_dirs = {Path(folder).name for folder in table.obsolete_folders()}
    assert (len(active_dirs), len(obsolete_dirs)) == (
        2,
        6,
    ) and not active_dirs & obsolete_dirs


def test_small_batches_are_compacted_without_rewriting_large_batch(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path / "it's 100% odd"), SCHEMA, ["key"], rewrite_after=3
    )
    table.upsert(
        "large", spark.range(20_000).selectExpr("string(id) AS key", "id AS n")
    )
    large_files = set(table.read().inputFiles())
    for key in "01234":
        table.upsert(key, create_df(spark, SCHEMA, [(key, 0)]), deleted=F.lit(True))
    assert (
        large_files < set(table.read().inputFiles())
        and len(table.obsolete_folders()) == 4
    )
    assert table.read().agg(F.min("n"), F.count("*")).first() == (5, 19_995)


def test_key_lookup_in_large_table_prunes_buckets(spark_as_if_large, tmp_path):
    table = UpsertTable(spark_as_if_large, str(tmp_path), SCHEMA, ["key"])
    table.upsert(
        "all", spark_as_if_large.range(100).selectExpr("string(id) AS key", "id AS n")
    )
    # Corrupt all buckets except the lookup key's, so that reading any of them would fail.
    bucket_files = tmp_path.rglob("*.parquet")
    other_files = [
        path for path in bucket_files if 7 not in pd.read_parquet(path).n.values
    ]
    for path in other_files:
        path.write_text("not Parquet")
    lookup_keys_df = create_df(spark_as_if_large, "key string", [("7",)])
    assert len(other_files) == 7 and collect_sorted_rows(
        table.read(lookup_keys_df)
    ) == [("7", 7)]


def test_rejects_path_traversal_in_batch_name(spark, tmp_path):
    with pytest.raises(ValueError, match="batch name"):
        AppendTable(spark, str(tmp_path), SCHEMA).append(
            "../x", create_df(spark, SCHEMA, [("a", 1)])
        )


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = get_checkpoint_folder(spark).removeprefix("file:")
    assert all(
        checkpoint_dir in uri
        for uri in materialize(spark.range(3), "three").inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))
