"""Skew-resistant joins for data where a single key accounts for a large share of the rows."""

from collections.abc import Mapping, Sequence
from functools import cached_property
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.sources import files

# Session config keys and their defaults. Inputs below the byte threshold are safe to broadcast or
# process in one task. A key that roughly reaches the row threshold is split across tasks.
SMALL_INPUT_BYTES_CONF = "spark.tillbook.smallInputBytes"
HOT_KEY_ROWS_CONF = "spark.tillbook.hotKeyRows"
_DEFAULTS = {SMALL_INPUT_BYTES_CONF: 10 * 1024 * 1024, HOT_KEY_ROWS_CONF: 100_000}

_SAMPLED_ROWS_PER_HOT_KEY = 100
_MAX_HOT_KEYS = 1000
_SALT_COLUMN = "_salt"


class HotKeys:
    """The most frequent keys in a DataFrame, sampled lazily on first use and then cached.

    They only affect how a join is partitioned, never its result. Any DataFrame with a similar key
    distribution can therefore be sampled, such as the raw feed or yesterday's orders.
    """

    def __init__(self, df: DataFrame, together: Sequence[str] = ()):
        """`together` lists single-column keys to sample in one pass when any of them is requested."""
        self._table = df
        self._together = [(column,) for column in together]
        self._found: dict[tuple[str, ...], dict[int, int]] = {}

    @cached_property
    def possible(self) -> bool:
        """Whether the DataFrame may be large enough to have hot keys."""
        return not is_small(self._table)

    def counts(self, *keys: str) -> dict[int, int]:
        """Map the hash of each hot value of `keys` to its sampled row count, most frequent first."""
        if keys not in self._found:
            self._sample(self._together if keys in self._together else [keys])
        return self._found[keys]

    def _sample(self, key_sets: Sequence[tuple[str, ...]]) -> None:
        hot_key_threshold = _get_int_conf(self._table, HOT_KEY_ROWS_CONF)
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / hot_key_threshold)
        hashes = F.array(*(F.xxhash64(*keys) for keys in key_sets))
        top_keys = (
            self._table.select(*(key for keys in key_sets for key in keys))
            .sample(fraction=fraction, seed=0)
            .select(F.posexplode(hashes).alias("key_set", "key_hash"))
            .groupBy("key_set", "key_hash")
            .count()
            .filter(F.col("count") >= hot_key_threshold * fraction)
            .orderBy(F.desc("count"))
            .limit(_MAX_HOT_KEYS * len(key_sets))
            .collect()
        )
        for index, keys in enumerate(key_sets):
            self._found[keys] = {
                key_hash: count
                for set_index, key_hash, count in top_keys
                if set_index == index
            }


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    hot_keys: HotKeys | None = None,
    spread_by: Sequence[str] = (),
    bucketed: bool = False,
    prefer_broadcast: bool = False,
) -> DataFrame:
    """Return the result of `rows.join(lookup, on, how)` without sending a hot key to one task.

    `lookup` should have at most a few rows per key. It is broadcast if its inputs are small.
    Otherwise the rows of each hot key, including null, are salted and only the lookup rows of
    those keys are replicated per salt; all other keys are joined as usual. Detecting the hot keys
    of a large input triggers a Spark job.

    Adaptive query execution alone is not enough here: it splits a skewed join only if both sides
    come directly from a shuffle, and a lookup table usually comes from an aggregation. The salted
    join does meet that condition, so Spark can still split any remaining skewed partitions.

    Args:
        how: `inner`, `left`, `left_semi` or `left_anti`.
        hot_keys: Hot keys from a source that is cheaper to sample than `rows`, if available.
        spread_by: Columns of `rows` to salt by, splitting a hot key more finely than its input
            partitions.
        bucketed: Whether `lookup` is bucketed by the join key, with one row per key. Salting
            would shuffle it, so the hot keys' lookup rows are broadcast instead.
        prefer_broadcast: Broadcast a small `lookup` even if `rows` is also small. Otherwise Spark
            chooses the join strategy, and may compute the two sides in parallel.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup join cannot be of type {how!r}")
    if any(rows.schema[key].dataType != lookup.schema[key].dataType for key in keys):
        raise ValueError(f"the join keys {keys} must have the same types on both sides")

    hot_keys = hot_keys or HotKeys(rows)
    if (prefer_broadcast or hot_keys.possible) and is_small(lookup):
        return rows.join(F.broadcast(lookup), keys, how)
    hot_counts = hot_keys.counts(*keys) if hot_keys.possible else {}
    if not hot_counts:
        return rows.join(lookup, keys, how)
    if bucketed:
        is_hot = F.xxhash64(*keys).isin(*hot_counts)
        hot_rows = rows.filter(is_hot).join(
            F.broadcast(lookup.filter(is_hot)), keys, how
        )
        return rows.filter(~is_hot).join(lookup, keys, how).union(hot_rows)

    num_salts = _salts_per_key(keys, hot_counts, get_shuffle_partitions(rows))
    # The partition id also separates exact duplicates and, unlike a random number, gives a row
    # the same salt when a task is retried.
    salt_hash = sum(map(F.hash, spread_by), start=F.spark_partition_id().cast("long"))
    salted_rows = rows.withColumn(
        _SALT_COLUMN, F.pmod(salt_hash, num_salts).cast("int")
    )
    salted_lookup = lookup.withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_rows.join(salted_lookup, [*keys, _SALT_COLUMN], how).drop(
        _SALT_COLUMN
    )


def as_of_join(
    df: DataFrame, versions: DataFrame, key: str, date_col: str, value_col: str
) -> DataFrame:
    """Add to each row the maximum `value_col` among its key's versions on or before its `date_col`.

    Make `value_col` a struct whose leading fields rank the versions. The two sides are unioned
    and sorted once, which avoids pairing each row with every version. Each key is sorted in one
    task: aggregate both sides by key and date first to bound its size by the number of dates.
    """
    timeline = df.withColumn("_is_row", F.lit(True)).unionByName(
        versions.select(key, date_col, value_col), allowMissingColumns=True
    )
    as_of_window = (
        Window.partitionBy(key)
        .orderBy(date_col, F.asc_nulls_first("_is_row"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn(value_col, F.max(value_col).over(as_of_window))
        .filter("_is_row")
        .drop("_is_row")
    )


def is_small(df: DataFrame) -> bool:
    """Whether the total input size is below the small-input threshold; false if any is unknown."""
    return files.input_bytes(df) < _get_int_conf(df, SMALL_INPUT_BYTES_CONF)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _salts_per_key(
    keys: Sequence[str], hot_counts: Mapping[int, int], num_partitions: int
) -> Column:
    """Allocate about `num_partitions` salts across hot keys by row count; other keys get one.

    No salt bucket then exceeds an average partition, and replication does not grow with the data.
    """
    total_hot_rows = sum(hot_counts.values())
    salt_counts = [
        ceil(num_partitions * count / total_hot_rows) for count in hot_counts.values()
    ]
    salts_by_hash = F.map_from_arrays(
        F.lit(list(hot_counts)).cast("array<long>"), F.lit(salt_counts)
    )
    key_hash = F.xxhash64(*keys)
    # Map lookups are linear scans, so only look up keys that are known to be in the map.
    return F.when(key_hash.isin(*hot_counts), salts_by_hash[key_hash]).otherwise(1)


def _get_int_conf(df: DataFrame, conf_key: str) -> int:
    return int(df.sparkSession.conf.get(conf_key, str(_DEFAULTS[conf_key])))
