"""Parquet tables that apply each named batch exactly once.

A batch is written to its own folder under `data/` and is committed only once an empty marker file
of the same name exists under `commits/`. Writes are therefore atomic and idempotent: an
interruption leaves no partially applied batch, and a replayed batch is detected by its name. A
table supports one writer at a time and any number of readers.
"""

import re
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.operators.dedup import keep_latest_per_key
from tillbook.operators.joins import is_small
from tillbook.sources import files
from tillbook.sources.buckets import BucketSpec, get_fixed_partition_count
from tillbook.sources.scratch import cached


def _validate_batch_name(batch: str) -> str:
    """Return the batch name, or raise `ValueError` if it is unsafe to use in a folder name."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", batch):
        raise ValueError(
            f"a batch name is letters and digits, also joined by '_.-': {batch!r}"
        )
    return batch


class _Commit(NamedTuple):
    """A committed batch. It supersedes all earlier commits numbered `since` or higher."""

    number: int
    since: int
    buckets: int
    batch: str

    @property
    def name(self) -> str:
        return f"{self.number:010d}.{self.since}.{self.buckets}.{self.batch}"


class _BatchedTable:
    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self.folder = folder
        self._schema = StructType.fromDDL(schema)
        self._known: list[_Commit] = []

    def batches(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        return [commit.batch for commit in self._commits()]

    def _commits(self) -> list[_Commit]:
        # Commit numbers are contiguous, so the cached list is stale only if the next one exists.
        folder = files.join(self.folder, "commits")
        if files.list_names(self.spark, folder, f"{len(self._known):010d}.*"):
            parts = (
                name.split(".", 3)
                for name in files.list_names(self.spark, folder, "[0-9]*")
            )
            self._known = [
                _Commit(*map(int, numbers), batch) for *numbers, batch in parts
            ]
        return self._known

    def _data_folder(self, commit_name: str) -> str:
        return files.join(self.folder, "data", commit_name)

    def _typed(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            *(F.col(field.name).cast(field.dataType) for field in self._schema)
        )

    def _no_rows(self) -> DataFrame:
        null_columns = (F.lit(None).alias(name) for name in self._schema.names)
        return self._typed(self.spark.range(0).select(*null_columns).limit(0))

    def _mark(self, commit: _Commit) -> None:
        files.create_marker(self.spark, files.join(self.folder, "commits", commit.name))
        self._known = [*self._known[: commit.number], commit]


class AppendTable(_BatchedTable):
    """An append-only table."""

    def append(self, batch: str, rows: DataFrame) -> bool:
        """Append the rows unless the batch is already committed; return whether they were added."""
        if batch in (batches := self.batches()):
            return False
        commit = _Commit(len(batches), len(batches), 0, _validate_batch_name(batch))
        self._typed(rows).write.parquet(
            self._data_folder(commit.name), mode="overwrite"
        )
        self._mark(commit)
        return True

    def read(self, batch: str | None = None) -> DataFrame:
        """Read one batch, or all committed batches by default."""
        commits = (
            commit for commit in self._commits() if batch in (None, commit.batch)
        )
        folders = [self._data_folder(commit.name) for commit in commits]
        if not folders:
            return self._no_rows()
        return self.spark.read.schema(self._schema).parquet(*folders)


class UpsertTable(_BatchedTable):
    """A table with one current row per key, bucketed so that only incoming batches are shuffled.

    The table is merge-on-read: a batch writes only the rows it changes, and readers take the
    latest row per key. Once there are `rewrite_after` live commits, the next batch compacts the
    most recent ones. A large older commit is compacted only when the newer ones total at least
    half its size.

    Args:
        found_by: The bucketing and lookup columns; defaults to the key. They must be a subset of
            the key, and the rows for any one value must fit in a single task.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        rewrite_after: int = 16,
        found_by: Sequence[str] = (),
    ):
        super().__init__(spark, folder, f"{schema}, _deleted boolean")
        self.key = list(key)
        self.found_by = tuple(found_by or key)
        self.columns = self._schema.names[:-1]
        self.rewrite_after = rewrite_after

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined to `matching` on the `found_by` columns.

        Null join keys never match. `matching` is repartitioned to align with the table's buckets,
        and for a large table, buckets that it does not reference are pruned.
        """
        commits = self._live_commits()
        dfs = self._parts(commits)
        if matching is not None:
            bucket_spec = self._buckets()
            if commits and not is_small(dfs[0]):
                dfs = self._parts(commits, bucket_spec.touched_by(matching))
            lookup_keys_df = bucket_spec.align(matching.select(*self.found_by)).hint(
                "shuffle_hash"
            )
            dfs = [
                df.join(lookup_keys_df, list(self.found_by), "left_semi") for df in dfs
            ]
        return self._newest(dfs).filter(~F.col("_deleted")).select(*self.columns)

    def upsert(
        self, batch: str, rows: DataFrame, deleted: Column | None = None
    ) -> bool:
        """Insert or replace rows, one per key, unless the batch is already committed.

        Rows for which `deleted` is true delete their keys instead. Returns whether this call
        applied the batch.
        """
        if batch in (batches := self.batches()):
            return False
        commits = self._live_commits()
        to_compact = (
            self._newest_of_like_size(commits)
            if len(commits) >= self.rewrite_after
            else []
        )
        changes_df = self._flagged(rows, deleted)
        if to_compact:
            changes_df = self._newest(
                [*self._parts(to_compact), self._buckets().align(changes_df)]
            )
        if to_compact == commits:
            changes_df = changes_df.filter(~F.col("_deleted"))
        self._write(
            batch, changes_df, to_compact[0].since if to_compact else len(batches)
        )
        return True

    def replace(self, batch: str, rows: DataFrame) -> None:
        """Overwrite the table with `rows`, which must have one row per key."""
        self._write(batch, self._flagged(rows), 0)

    def merge(
        self, batch: str, rows: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> bool:
        """Merge rows with distinct, non-null keys into the existing rows with the same keys.

        `combine` receives the union of the existing and new rows and must return one row per key.
        """
        if batch in self.batches():
            return False
        if not self._commits():
            return self.upsert(batch, rows)
        with cached(rows.select(*self.columns)) as new_df:
            return self.upsert(
                batch, combine(self.read(matching=new_df).unionByName(new_df))
            )

    def obsolete_folders(self) -> list[str]:
        """List the data folders that new readers no longer use, for a retention policy to purge."""
        live_commits = self._live_commits()
        names = files.list_names(self.spark, files.join(self.folder, "data"))
        older_names = [
            name for name in names if live_commits and name < live_commits[-1].name
        ]
        live_names = {commit.name for commit in live_commits}
        return [
            self._data_folder(name) for name in older_names if name not in live_names
        ]

    def _buckets(self) -> BucketSpec:
        count = (
            self._known[0].buckets
            if self._known
            else get_fixed_partition_count(self.spark)
        )
        return BucketSpec(self.found_by, count)

    def _live_commits(self) -> list[_Commit]:
        live = []
        for commit in self._commits():
            live = [
                *(earlier for earlier in live if earlier.number < commit.since),
                commit,
            ]
        return live

    def _newest_of_like_size(self, commits: list[_Commit]) -> list[_Commit]:
        sizes = [
            files.folder_size_bytes(self.spark, self._data_folder(commit.name))
            for commit in commits
        ]
        start = max(0, len(commits) - 2)
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        return commits[start:]

    def _parts(
        self, commits: Sequence[_Commit], bucket_ids: list[int] | None = None
    ) -> list[DataFrame]:
        folders = (self._data_folder(commit.name) for commit in commits)
        dfs = [
            self._buckets().read(self.spark, folder, self._schema, bucket_ids)
            for folder in folders
        ]
        return dfs or [self._no_rows()]

    def _newest(self, dfs: Sequence[DataFrame]) -> DataFrame:
        if len(dfs) == 1:
            return dfs[0]
        # The projection also works around Spark 4.1 treating a union of bare bucketed scans as
        # bucketed without aligning their buckets.
        versioned_dfs = (
            df.withColumn("_part", F.lit(version)) for version, df in enumerate(dfs)
        )
        latest_df = keep_latest_per_key(
            reduce(DataFrame.unionByName, versioned_dfs), self.key, "_part"
        )
        return latest_df.select(*self._schema.names)

    def _flagged(self, rows: DataFrame, deleted: Column | None = None) -> DataFrame:
        is_deleted = F.lit(False) if deleted is None else deleted
        return self._typed(rows.withColumn("_deleted", is_deleted))

    def _write(self, batch: str, rows: DataFrame, since: int) -> None:
        commit_number = len(self._commits())
        bucket_spec = self._buckets()
        commit = _Commit(
            commit_number, since, bucket_spec.count, _validate_batch_name(batch)
        )
        bucket_spec.write(rows, self._data_folder(commit.name))
        self._mark(commit)
