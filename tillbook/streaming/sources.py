"""Streaming Parquet file sources for the raw feeds."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup_join
from tillbook.sources import files
from tillbook.sources.feeds import Feed, require_columns
from tillbook.sources.stored import AppendTable

_MIN_ROWS_PER_TASK = 20_000


class ChangedInputError(ValueError):
    """Raised when a source table has changed other than by appending rows."""


def stream_feed(
    spark: SparkSession, source_dir: str, feed: Feed, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the feed's Parquet files as they arrive in `source_dir`."""
    reader = spark.readStream.schema(feed.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def replay_table(
    spark: SparkSession,
    table_path: str,
    feed: Feed,
    staging_dir: str,
    min_batches: int = 3,
) -> DataFrame:
    """Stream a landed table in at least `min_batches` micro-batches, e.g. for a backfill.

    A table with enough files on the first run is streamed in place. Otherwise it is copied to
    smaller files in `staging_dir`, and each later run stages the newly appended rows. In both cases
    a file manifest is kept in `staging_dir`, and a change that would lose or duplicate rows raises
    `ChangedInputError`.
    """
    df = require_columns(spark.read.parquet(table_path), feed.schema.names, table_path)
    manifest = AppendTable(
        spark, files.join(staging_dir, f"{feed.name}_files"), "file string"
    )
    staged_path = files.join(staging_dir, feed.name)
    run_ids = manifest.batches()
    file_count = files.input_file_count(df)
    in_place = (
        not files.exists(spark, staged_path)
        if run_ids
        else file_count >= max(min_batches, 2)
    )

    modified_at = F.unix_micros("_metadata.file_modification_time")
    file_version = F.concat_ws(
        " ", "_metadata.file_name", "_metadata.file_size", modified_at
    )
    df = df.select(*feed.schema.names, file_version.alias("file"))
    current_files = df.select("file").distinct()
    has_new_files, is_rewritten = True, False
    if run_ids:
        previous_files = manifest.read(run_ids[-1])
        has_new_files = not current_files.subtract(previous_files).isEmpty()
        is_rewritten = not previous_files.subtract(current_files).isEmpty()
        df = (
            df if is_rewritten else lookup_join(df, previous_files, "file", "left_anti")
        )
    if is_rewritten and in_place:
        raise ChangedInputError(
            f"a file of {table_path} has changed or gone since it was streamed"
        )

    if has_new_files or is_rewritten:
        if not in_place:
            new_df = df.to(feed.schema)
            if is_rewritten:
                staged_df = spark.read.parquet(
                    *(files.join(staged_path, run_id) for run_id in run_ids)
                )
                new_df = _get_appended_rows(new_df, staged_df, table_path)
            _write_batch_files(
                new_df, files.join(staged_path, str(len(run_ids))), min_batches
            )
        manifest.append(str(len(run_ids)), current_files)

    source_path = table_path if in_place else files.join(staged_path, "*")
    if not in_place:
        file_count = files.input_file_count(
            spark.read.schema(feed.schema).parquet(source_path)
        )
    return stream_feed(
        spark, source_path, feed, _files_per_batch(file_count, min_batches)
    )


def _get_appended_rows(
    current_df: DataFrame, staged_df: DataFrame, table_path: str
) -> DataFrame:
    if not staged_df.exceptAll(current_df).isEmpty():
        raise ChangedInputError(
            f"{table_path} has lost rows that were already streamed"
        )
    return current_df.exceptAll(staged_df)


def _write_batch_files(df: DataFrame, output_dir: str, min_batches: int) -> None:
    """Write enough files for each micro-batch to use all cores, if the row count allows."""
    rows_per_batch = math.ceil(df.count() / min_batches)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(1, min(num_cores, rows_per_batch // _MIN_ROWS_PER_TASK))
    writer = df.write.option("maxRecordsPerFile", math.ceil(rows_per_batch / num_tasks))
    writer.parquet(output_dir, mode="overwrite")


def _files_per_batch(file_count: int, min_batches: int) -> int:
    batch_size = math.ceil(file_count / min_batches)
    yields_enough_batches = batch_size * (min_batches - 1) < file_count
    return batch_size if yields_enough_batches else max(1, batch_size - 1)
