"""Ranks, running totals and run detection over windows too large for one task.

The rows are range-partitioned into partitions of similar size. Each task processes one range, and
only one summary row per range and group is combined across ranges.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.columns import ColumnOrName
from tillbook.sources.scratch import materialize

_RANGE_COLUMN = "_range"


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `n` rows per group by the total ordering `order_by`, ranked from 1 in `rank_col`.

    Spark applies a small row-number limit within each input partition before the shuffle, so only
    those rows are shuffled and a large group never lands in one task. For a larger limit, that
    per-partition filter is applied explicitly.
    """

    def keep_top_n(input_df: DataFrame, *extra_keys: ColumnOrName) -> DataFrame:
        rank_window = Window.partitionBy(*group_by, *extra_keys).orderBy(*order_by)
        return input_df.withColumn(rank_col, F.row_number().over(rank_window)).filter(
            F.col(rank_col) <= n
        )

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = keep_top_n(df.withColumn("_piece", F.spark_partition_id()), "_piece").drop(
            "_piece"
        )
    return keep_top_n(df)


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    group_by: Sequence[str] = (),
    **measures: Column,
) -> DataFrame:
    """Add a running total of each measure per group, in the total ordering `order_by`.

    A measure named `x` adds `running_x`, the sum up to and including the row, and `overall_x`,
    the sum over the row's whole group. The `group_by` columns must be non-null.
    """
    partitioned = _partition_by_range(df, [*group_by, *order_by])
    group_window = Window.partitionBy(*group_by)
    preceding_ranges = group_window.orderBy(_RANGE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_window = (
        Window.partitionBy(*group_by, _RANGE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    range_sums, offset_cols, output_cols = [], [], []
    for name, measure in measures.items():
        range_sums.append(F.sum(measure).alias(name))
        offset_cols.append(F.sum(name).over(preceding_ranges).alias(f"_before_{name}"))
        offset_cols.append(F.sum(name).over(group_window).alias(f"overall_{name}"))
        offset = F.coalesce(f"_before_{name}", F.lit(0))
        output_cols.append(
            (offset + F.sum(measure).over(running_window)).alias(f"running_{name}")
        )
        output_cols.append(f"overall_{name}")
    offsets = (
        partitioned.groupBy(*group_by, _RANGE_COLUMN)
        .agg(*range_sums)
        .select(*group_by, _RANGE_COLUMN, *offset_cols)
    )
    return partitioned.join(offsets, [*group_by, _RANGE_COLUMN]).select(
        *df.columns, *output_cols
    )


def exact_quantiles(df: DataFrame, num_buckets: int) -> dict[str, list]:
    """Return the exact cut points that split each column into `num_buckets` equal-sized buckets.

    For n sorted values, cut point j is at position ceil(j * n / `num_buckets`). The columns must be
    non-null and of the same type. Only the cut points are collected; empty input yields none.
    """
    histogram = (
        df.unpivot([], df.columns, "column", "value").groupBy("column", "value").count()
    )
    cumulative = with_running_totals(
        histogram, ["value"], ["column"], count=F.col("count")
    )
    cuts_before = F.expr(f"(running_count - count) * {num_buckets} div overall_count")
    cuts_through = F.least(
        F.expr(f"running_count * {num_buckets} div overall_count"),
        F.lit(num_buckets - 1),
    )
    cut_counts = cumulative.select(
        "column", "value", (cuts_through - cuts_before).alias("cuts")
    )
    cut_points = {column: [] for column in df.columns}
    for column, value, num_cuts in sorted(
        cut_counts.filter(F.col("cuts") > 0).collect()
    ):
        cut_points[column] += [value] * num_cuts
    return cut_points


def find_run_starts(
    df: DataFrame, key: str, sequence_col: str, value_col: str
) -> DataFrame:
    """Return the first row of each run of equal `value_col` per key, ordered by `sequence_col`.

    Adds `run`, the 1-based run number within the key, and `next_run_at`, the sequence value at
    which the key's next run starts. Keys and values must be non-null, and sequence values unique.
    """
    local_window = Window.partitionBy(key, _RANGE_COLUMN).orderBy(sequence_col)
    run_starts = (
        _partition_by_range(df, [key, sequence_col])
        .withColumn(
            "_starts", ~F.lag(value_col).over(local_window).eqNullSafe(F.col(value_col))
        )
        .filter("_starts")
        .withColumns(
            {
                "_nth": F.row_number().over(local_window),
                "_next": F.lead(sequence_col).over(local_window),
            }
        )
    )

    # A key's first run in a range may be a continuation of its last run in the previous range.
    cross_range_window = Window.partitionBy(key).orderBy(_RANGE_COLUMN)
    preceding_ranges = cross_range_window.rowsBetween(Window.unboundedPreceding, -1)
    following_ranges = preceding_ranges.orderBy(F.desc(_RANGE_COLUMN))
    continued_runs = F.col("_continued").cast("long")
    first_new_start = F.when(F.col("_continued"), F.col("_second_at")).otherwise(
        F.col("_first_at")
    )
    range_boundaries = (
        run_starts.groupBy(key, _RANGE_COLUMN)
        .agg(
            F.count("*").alias("_runs"),
            F.min_by(value_col, sequence_col).alias("_first_value"),
            F.max_by(value_col, sequence_col).alias("_last_value"),
            F.min(sequence_col).alias("_first_at"),
            F.min("_next").alias("_second_at"),
        )
        .withColumn(
            "_continued",
            F.equal_null(F.lag("_last_value").over(cross_range_window), "_first_value"),
        )
        .select(
            key,
            _RANGE_COLUMN,
            "_continued",
            F.coalesce(
                F.sum(F.col("_runs") - continued_runs).over(preceding_ranges), F.lit(0)
            ).alias("_before"),
            F.min(first_new_start).over(following_ranges).alias("_next_beyond"),
        )
    )
    return (
        run_starts.join(range_boundaries, [key, _RANGE_COLUMN])
        .filter(F.col("_nth") > continued_runs)
        .select(
            *df.columns,
            (F.col("_before") + F.col("_nth") - continued_runs).alias("run"),
            F.coalesce("_next", "_next_beyond").alias("next_run_at"),
        )
    )


def _partition_by_range(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    # Range bounds come from a sample. Materializing the partition ids keeps them stable across
    # downstream steps and task retries.
    partitioned = df.repartitionByRange(*order_by).withColumn(
        _RANGE_COLUMN, F.spark_partition_id()
    )
    return materialize(partitioned, "ranges")
