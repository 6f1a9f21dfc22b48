"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm
halves long chains in every iteration and never adds edges. Here each step is an aggregation and
a lookup join, so a high-degree node is distributed across tasks like any hot key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import HotKeys, lookup_join
from tillbook.sources.scratch import materialize


def connected_components(raw_edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each connected `node` to its `root`, the smallest node in its component.

    Roots themselves get no row. Edges are undirected and may include duplicates and self-loops.
    """
    edges = raw_edges.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges = materialize(edges.distinct(), "edges")
    while True:
        hot_keys = HotKeys(edges, together=["low", "high"])
        updated_edges = _small_star(_large_star(edges, hot_keys), hot_keys)
        edges = materialize(
            updated_edges.groupBy("high", "low").agg(F.bool_or("moved").alias("moved")),
            "edges",
        )
        if edges.filter("moved").isEmpty():
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _large_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = lookup_join(
        edges, min_neighbours, "low", "left", hot_keys=hot_keys, prefer_broadcast=True
    )
    return joined.select(
        "high",
        F.coalesce("smallest", "low").alias("low"),
        F.col("smallest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Reconnect each node's smaller neighbours to the smallest of them."""
    min_neighbours = _min_neighbours(edges)
    needs_update = F.col("low") != F.col("smallest")
    return lookup_join(
        edges, min_neighbours, "high", hot_keys=hot_keys, prefer_broadcast=True
    ).select(
        F.when(needs_update, F.col("low")).otherwise(F.col("high")).alias("high"),
        F.col("smallest").alias("low"),
        (F.col("moved") | needs_update).alias("moved"),
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))
