"""Approximate the most frequent values of a column in one pass, with a bounded shuffle.

Each task builds a Misra-Gries summary, and the summaries are summed by value; see Agarwal et
al., "Mergeable Summaries" (2012). Spark's `approx_top_k` is not used because it merges in one
task and omits values that are not clearly more frequent than the rest, so it can return too few.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def approx_most_frequent(
    df: DataFrame, value_col: Column, k: int, counters: int = 10_000
) -> DataFrame:
    """Return the top `k` non-null strings by frequency: `place`, `value`, `approx_rows`, `all_rows`.

    `all_rows` is the exact number of non-null values. `approx_rows` never overestimates, and
    underestimates by at most `all_rows / counters`.
    """
    if counters < k:
        raise ValueError("a summary needs at least as many counters as values to list")

    # Nested functions are serialized with the task, so executors don't need this package installed.
    def merge_summaries(tables: list[pa.Table]) -> pa.Table:
        merged = pa.concat_tables(tables).group_by("value", use_threads=False)
        merged = merged.aggregate([("rows", "sum")]).sort_by(
            [("rows_sum", "descending")]
        )
        decrement = (
            merged["rows_sum"][counters].as_py() if len(merged) > counters else 0
        )
        top = merged.slice(0, counters)
        return pa.table(
            {"value": top["value"], "rows": pc.subtract(top["rows_sum"], decrement)}
        )

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, row_count = [], 0
        for batch in batches:
            row_count += len(batch)
            buffer.append(
                pa.table({"value": batch["value"], "rows": pa.repeat(1, len(batch))})
            )
            if sum(map(len, buffer)) > 20 * counters:
                buffer = [merge_summaries(buffer)]
        if buffer:
            summary = merge_summaries(buffer)
            yield from summary.to_batches()
            # A null sentinel passes the partition's row count through the same aggregation.
            yield pa.RecordBatch.from_pylist(
                [{"value": None, "rows": row_count}], summary.schema
            )

    order_by = (F.desc("approx_rows"), F.asc_nulls_first("value"))
    rank_window = Window.orderBy(*order_by)
    return (
        df.select(value_col.alias("value"))
        .filter(F.col("value").isNotNull())
        .mapInArrow(summarize_partition, "value string, rows long")
        .groupBy("value")
        .agg(F.sum("rows").alias("approx_rows"))
        .orderBy(*order_by)
        .limit(k + 1)
        .select(
            (F.row_number().over(rank_window) - 1).alias("place"),
            "value",
            "approx_rows",
            F.max("approx_rows").over(rank_window).alias("all_rows"),
        )
        .filter(F.col("value").isNotNull())
    )
