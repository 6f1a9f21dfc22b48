"""Find all string pairs at edit distance 1 without an all-pairs comparison.

A wildcard pattern is a string with a wildcard in place of one character or in one gap between
characters. Two distinct strings share a pattern if and only if they differ by one substitution,
insertion or deletion, so a self-join on patterns yields only true matches.

Each string has two patterns per character, and nearly all are unique to it. To prune these, a whole
block of positions is masked first, and patterns are generated only for blocks whose surrounding
prefix and suffix match those of another string.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup_join, get_shuffle_partitions
from tillbook.sources.scratch import materialize


def find_one_edit_pairs(df: DataFrame, group_col: str, text_col: str) -> DataFrame:
    """Return row pairs in the same group with text at edit distance 1, as structs `a` and `b`.

    `text_col` must be non-null and unique within each group. `a` holds the text that sorts first.
    """
    with_ids = df.select(
        F.monotonically_increasing_id().alias("id"), F.struct("*").alias("row")
    )
    df = materialize(with_ids, "texts")
    left, right = F.col("row"), F.col("other")

    blocks = _split_into_blocks(
        df.repartition(get_shuffle_partitions(df), "id"),
        left[group_col],
        left[text_col],
    )
    shared_keys = (
        blocks.groupBy("outside").count().filter(F.col("count") > 1).select("outside")
    )
    candidates = lookup_join(blocks, shared_keys, "outside", "left_semi")
    patterns = _hash_wildcard_patterns(materialize(candidates, "open-blocks"))

    # Strings that share a pattern differ only at the wildcard, so the alphabet size bounds the rows
    # per join key, no matter how many rows have the same group, length or prefix.
    matches = (
        patterns.join(patterns.toDF("other_id", "pattern").hint("merge"), "pattern")
        .filter(F.col("id") < F.col("other_id"))
        .select("id", "other_id")
        .distinct()
    )
    is_ordered = left[text_col] < right[text_col]
    return (
        matches.join(df, "id")
        .join(df.toDF("other_id", "other"), "other_id")
        # Patterns are hashed, so compare the actual values to rule out hash collisions.
        .filter(
            (left[group_col] == right[group_col])
            & (F.levenshtein(left[text_col], right[text_col], 1) == 1)
        )
        .select(
            F.when(is_ordered, left).otherwise(right).alias("a"),
            F.when(is_ordered, right).otherwise(left).alias("b"),
        )
    )


def _split_into_blocks(df: DataFrame, group: Column, text: Column) -> DataFrame:
    """Return one row per `id` and block, with its `size`, its substring and a hash of the rest.

    `width` is the pattern length: the string length if the wildcard replaces a character, or one
    more if it fills a gap. Short strings have three blocks. For long strings, the block size grows
    with the square root of the length, which avoids quadratic hashing time.
    """
    is_gap = F.col("is_gap")
    width = F.col("width")
    step = F.col("step")
    start, size = F.col("start"), F.col("size")
    blocking_key = F.xxhash64(
        group, width, F.left(text, start), F.right(text, width - start - size)
    )
    return (
        df.withColumn("is_gap", F.explode(F.lit([0, 1])))
        .withColumn("width", F.length(text) + is_gap)
        .filter(width > 0)
        .withColumn("step", F.ceil(F.least(width / 3, F.sqrt(width) * 8)).cast("int"))
        .withColumn("start", F.explode(F.sequence(F.lit(0), width - 1, step)))
        .withColumn("size", F.least(step, width - start))
        .withColumns(
            {"block": text.substr(start + 1, size - is_gap), "outside": blocking_key}
        )
        .select("id", "size", "block", "outside")
    )


def _hash_wildcard_patterns(blocks: DataFrame) -> DataFrame:
    """Return one hashed `pattern` per `id` and wildcard position in its blocks."""
    size, position = F.col("size"), F.col("place")
    pattern = F.xxhash64(
        "outside", F.left("block", position), F.right("block", size - position - 1)
    )
    positions = blocks.withColumn("place", F.explode(F.sequence(F.lit(0), size - 1)))
    return positions.select("id", pattern.alias("pattern"))
