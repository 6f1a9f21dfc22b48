"""Bulk verification of highly similar texts, using one centroid comparison per text.

Take any set of c shingles as the centroid, and let text i have m_i missing and e_i extra shingles.
For two texts, the intersection has at least c - m_1 - m_2 shingles and the union at most
c + e_1 + e_2. If both satisfy m + t * e < (1 - t) * c / 2, their Jaccard similarity exceeds t. Such
texts form the *core* of their cluster: a clique that needs no pairwise comparisons.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.documents import join_lookup
from tillbook.llm.minhash import SimilarityConfig
from tillbook.llm.workers import make_arrow_udf
from tillbook.operators.ordering import top_n_per_group
from tillbook.sources.scratch import materialize

# Texts sampled per centroid. A poor centroid shrinks the core but never affects correctness.
_CENTROID_SAMPLE_SIZE = 9


def find_core_nodes(clusters: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the `node` and cluster id (`crowd`) of each `text` in its cluster's core.

    A cluster's centroid consists of the shingles found in a majority of its top texts by
    `typicality`.
    """

    def compute_centroids(samples: pa.Array) -> list[bytes]:
        centroids = []
        for sample in samples:
            sample_shingles = np.concatenate(
                list(similarity.shingle_sets(sample.values))
            )
            shingles, counts = np.unique(sample_shingles, return_counts=True)
            centroids.append(shingles[2 * counts > len(sample)].tobytes())
        return centroids

    def check_core_membership(texts: pa.Array, centroids: pa.Array) -> list[bool]:
        return [
            is_in_core(
                shingles, np.frombuffer(centroid, np.uint64), similarity.threshold
            )
            for shingles, centroid in zip(
                similarity.shingle_sets(texts), centroids.to_pylist()
            )
        ]

    spark = clusters.sparkSession
    top_texts = top_n_per_group(
        clusters,
        ["crowd"],
        [F.desc("typicality"), "node"],
        _CENTROID_SAMPLE_SIZE,
        "place",
    )
    samples = top_texts.groupBy("crowd").agg(F.collect_list("text").alias("texts"))
    centroid = make_arrow_udf(spark, compute_centroids, "binary")("texts").alias(
        "centre"
    )
    centroids = materialize(samples.select("crowd", centroid), "centres")
    in_core = make_arrow_udf(spark, check_core_membership, "boolean")("text", "centre")
    return (
        join_lookup(clusters, centroids, "crowd")
        .filter(in_core)
        .select("node", "crowd")
    )


def is_in_core(shingles: np.ndarray, centroid: np.ndarray, threshold: float) -> bool:
    """Check if a set is close enough to the centroid that any two such sets meet the threshold."""
    n_shared = len(np.intersect1d(shingles, centroid, assume_unique=True))
    n_missing = len(centroid) - n_shared
    n_extra = len(shingles) - n_shared
    return n_missing + threshold * n_extra < (1 - threshold) * len(centroid) / 2
