"""Shard assignment using a weighted tree of regions, racks and shards.

At each level, every child is scored by hashing the row's key with the child's name and scaling by
its subtree weight, and the highest score wins. This is weighted rendezvous hashing, arranged as in
Weil et al., "CRUSH" (2006). A child's score is independent of its siblings, so when weights change,
a row only moves out of a subtree whose weight decreased or into one whose weight increased.
"""

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import ColumnOrName, as_column
from tillbook.llm.documents import ROW_COLUMN, pack_row, unpack_row
from tillbook.operators.ordering import with_running_totals

_TREE_DEPTH = 3
_TREE_TYPE = "array<array<struct<name: string, weight: double, target: int>>>"


@dataclass(frozen=True)
class Shard:
    """A shard with its location in the tree and a weight proportional to its share of rows."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def build_uniform_layout(
    num_shards: int, shards_per_rack: int = 4, racks_per_region: int = 3
) -> list[Shard]:
    """Build `num_shards` equally weighted shards, filling racks and regions in order.

    Adding a shard in a new region moves rows only to that shard. Adding one to an existing region
    also moves some rows to the region's other shards, because its total weight increases.
    """
    racks = (shard_id // shards_per_rack for shard_id in range(num_shards))
    return [
        Shard(shard_id, f"region-{rack // racks_per_region}", f"rack-{rack}")
        for shard_id, rack in enumerate(racks)
    ]


def shard_for_key(key: ColumnOrName, layout: Sequence[Shard]) -> Column:
    """Return the key's shard number, which depends only on its string value and the layout."""
    tree = F.from_json(F.lit(json.dumps(_build_shard_tree(layout))), _TREE_TYPE)
    key_hash = F.xxhash64(as_column(key).cast("string"))

    def score_child(child: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key_hash, child["name"]), 11) + 1
        ) / 2.0**53
        return F.struct(F.log(uniform) / child["weight"], child["target"].alias("to"))

    def select_child(node: Column, _level: Column) -> Column:
        return F.array_max(F.transform(F.get(tree, node), score_child))["to"]

    return F.aggregate(F.lit(list(range(_TREE_DEPTH))), F.lit(0), select_child)


def assign_shards(
    df: DataFrame, layout: Sequence[Shard], key: str = "doc_id"
) -> DataFrame:
    """Add each row's `shard` and `slot`, a contiguous zero-based index within the shard.

    Slots are ordered by key hash, giving each shard a deterministic pseudorandom order. They are
    assigned by range partition, so no task holds an entire shard. Rows with equal or null keys
    share a shard and get consecutive slots, with row content as the tiebreaker.
    """
    sharded = pack_row(
        df, shard=shard_for_key(key, layout), key=as_column(key).cast("string")
    )
    sharded = sharded.withColumns(
        {
            "shuffled": F.xxhash64("key"),
            "content": F.xxhash64(F.col(ROW_COLUMN).cast("string")),
            "copy": F.monotonically_increasing_id(),
        }
    )
    sort_columns = ["shuffled", "key", "content", "copy"]
    numbered = with_running_totals(sharded, sort_columns, ["shard"], count=F.lit(1))
    return unpack_row(
        numbered.withColumn("slot", F.col("running_count") - 1), "shard", "slot"
    )


def plan_rebalance(
    df: DataFrame,
    old_layout: Sequence[Shard],
    new_layout: Sequence[Shard],
    key: str = "doc_id",
) -> DataFrame:
    """Count the rows that a layout change would move, grouped by `old_shard` and `new_shard`."""
    assignments = df.select(
        shard_for_key(key, old_layout), shard_for_key(key, new_layout)
    ).toDF("old_shard", "new_shard")
    moves = assignments.filter(F.col("old_shard") != F.col("new_shard"))
    return moves.groupBy("old_shard", "new_shard").agg(F.count("*").alias("rows"))


def _build_shard_tree(layout: Sequence[Shard]) -> list[list[dict]]:
    """Build an adjacency list, root first. `target` is a node index, or a leaf's shard number."""
    if len({shard.number for shard in layout}) < len(layout):
        raise ValueError("shard numbers must be unique")
    weights = [shard.weight for shard in layout]
    if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )

    children = defaultdict(lambda: defaultdict(list))
    for shard in layout:
        path = (shard.region, shard.rack, shard.number)
        for depth in range(_TREE_DEPTH if shard.weight else 0):
            children[path[:depth]][path[: depth + 1]].append(shard.weight)
    node_indices = {path: index for index, path in enumerate(children)}

    def build_child(path: tuple, weights: list[float]) -> dict:
        target = node_indices.get(path, path[-1])
        return {
            "name": json.dumps(path),
            "weight": math.fsum(weights),
            "target": target,
        }

    return [
        [build_child(*entry) for entry in siblings.items()]
        for siblings in children.values()
    ]
