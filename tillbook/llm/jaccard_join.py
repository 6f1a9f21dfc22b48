"""Self-join of documents on the Jaccard similarity of their word shingles.

1. Identical texts are deduplicated into one node, so exact duplicates add no further work.
2. Nodes that share a MinHash bucket are candidates. Each is assigned to one *cell*: a bounded-size
   block of its largest bucket, which also holds most of its near duplicates.
3. In a hot bucket, the most similar texts are verified in bulk; see `cores`. They get dedicated
   cells, which need not be compared with each other.
4. A node's signature is replicated to each larger cell it shares a bucket with, once per cell
   regardless of the number of shared buckets or candidates. Bayesian pruning drops unlikely pairs.
5. The full text is shuffled only to cells with a surviving pair, for exact verification.
6. Cells emit link counts and a spanning forest, whose components are the duplicate classes.

Pairs therefore exist only within a task and are never materialized as rows. Bucket sizes are not
capped. A core takes linear work; every other text in a hot cluster is compared with the whole
cluster, with the work distributed across cells.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.columns import with_pushdown_barrier
from tillbook.llm.cores import find_core_nodes
from tillbook.llm.documents import join_lookup, pack_row, unpack_row, sanitize_text
from tillbook.llm.minhash import SimilarityConfig, exact_jaccard
from tillbook.llm.words import repeat_indices
from tillbook.llm.workers import make_arrow_udf, map_batches, map_rows, iter_rows
from tillbook.operators.components import connected_components
from tillbook.operators.joins import get_shuffle_partitions
from tillbook.sources.scratch import materialize


@dataclass(frozen=True)
class BlockSize:
    """Limits on the average number of texts and shingles per block of a large bucket."""

    texts: int = 500
    shingles: int = 500_000

    def blocks(self) -> Column:
        """Return an aggregate expression for the number of blocks a group of nodes needs."""
        n_nodes = F.count("*")
        n_blocks = F.ceil(
            F.greatest(n_nodes / self.texts, F.sum("shingles") / self.shingles)
        )
        return F.least(n_blocks, n_nodes)


def jaccard_join(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block: BlockSize = BlockSize(),
) -> DataFrame:
    """Return `doc_id`, `class_id`, `class_size` and `n_links` for every input row.

    Two rows are linked if their similarity meets the threshold. Words are lowercased and split on
    ASCII whitespace. `n_links` counts the other rows linked to a row, including exact duplicates.
    A class is a connected component, identified by its smallest non-null id.

    Null, empty and blank texts are duplicates of each other, as are repeated rows. Ids are not
    used in the comparison. Other columns are omitted to avoid joining the texts again.
    """
    sketches = _compute_sketches(documents, similarity)
    classes = _find_duplicate_classes(documents, sketches, similarity, block)
    return join_lookup(
        sketches.select("doc_id", "digest"), classes, "digest", "left"
    ).select(
        "doc_id",
        F.coalesce("first.doc_id", "doc_id").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block: BlockSize = BlockSize(),
) -> DataFrame:
    """Keep one unchanged row per `jaccard_join` class, choosing a row with the smallest id."""
    classes = _find_duplicate_classes(
        documents, _compute_sketches(documents, similarity), similarity, block
    )
    packed = pack_row(documents, doc_id=F.col("doc_id"), digest=_text_digest())
    packed = join_lookup(packed, classes.select("digest", "first"), "digest", "left")
    # Block filter pushdown through the join so both branches reuse any shuffle of the documents.
    packed = packed.withColumn(
        "is_first", with_pushdown_barrier(F.col("first") == _canonical_sort_key())
    )
    canonical_rows = packed.filter("is_first").dropDuplicates(["digest"])
    return unpack_row(packed.filter(F.isnull("is_first")).union(canonical_rows))


def _text_digest() -> Column:
    return F.unhex(F.substring(F.sha2(sanitize_text(), 256), 1, 32))


def _canonical_sort_key() -> Column:
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "digest")


def _compute_sketches(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_texts(texts: pa.Array) -> list[tuple]:
        shingles = similarity.shingles(texts)
        signatures = map(bytes, similarity.signatures(shingles))
        return list(zip(np.diff(shingles.offsets).tolist(), signatures))

    return_type = "struct<shingles: long, signature: binary>"
    sketch = make_arrow_udf(documents.sparkSession, sketch_texts, return_type)(
        sanitize_text()
    )
    sketches = documents.select(
        "doc_id", _text_digest().alias("digest"), sketch.alias("sketch")
    )
    return materialize(sketches.select("doc_id", "digest", "sketch.*"), "sketches")


def _find_duplicate_classes(
    documents: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityConfig,
    block: BlockSize,
) -> DataFrame:
    """Return `n_links`, `class_size` and the canonical row (`first`) for each linked `digest`."""
    nodes = sketches.groupBy("digest", "shingles", "signature").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )
    nodes = materialize(
        nodes.withColumn("node", F.monotonically_increasing_id()), "nodes"
    )
    candidates = materialize(_find_candidates(nodes, similarity, block), "candidates")
    texts = materialize(_get_candidate_texts(candidates, documents), "candidate-texts")
    core_nodes = materialize(
        find_core_nodes(texts.filter(F.isnotnull("crowd")), similarity), "cores"
    )
    node_cells = materialize(_assign_cells(candidates, core_nodes, block), "cells")
    assignments = materialize(
        _prune_assignments(_build_cell_assignments(node_cells), similarity, block),
        "seats",
    )
    core_links = node_cells.filter(F.col("core_links") > 0).select(
        "node", "core_links", "anchor"
    )
    links = materialize(
        _verify_pairs(texts, assignments, similarity, block).union(core_links), "links"
    )

    members = (
        nodes.join(
            links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .withColumn("n_links", F.col("copies") - 1 + F.coalesce("links", F.lit(0)))
        .filter(F.col("n_links") > 0)
        .join(connected_components(links, "node", "anchor"), "node", "left")
        .select(
            "digest",
            "doc_id",
            "copies",
            "n_links",
            F.coalesce("root", "node").alias("root"),
        )
    )
    members = materialize(members, "members")
    class_stats = members.groupBy("root").agg(
        F.min(_canonical_sort_key()).alias("first"), F.sum("copies").alias("class_size")
    )
    classes = join_lookup(members, class_stats, "root")
    return materialize(
        classes.select("digest", "n_links", "class_size", "first"), "classes"
    )


def _find_candidates(
    nodes: DataFrame, similarity: SimilarityConfig, block: BlockSize
) -> DataFrame:
    """Return nodes with shared LSH `buckets`, using the largest as the primary bucket (`home`)."""

    def bucket_id(band: Column) -> Column:
        width = similarity.band_values
        values = F.conv(
            F.hex(F.substring("signature", band * width + 1, width)), 16, 10
        )
        return F.shiftleft(band.cast("long"), 56) + values.cast("long")

    bands = nodes.withColumn("band", F.explode(F.lit(list(range(similarity.bands)))))
    bands = bands.select("node", "shingles", bucket_id(F.col("band")).alias("bucket"))
    shared_buckets = bands.groupBy("bucket").agg(
        F.count("*").alias("size"), block.blocks().alias("blocks")
    )
    shared_buckets = materialize(shared_buckets.filter(F.col("size") > 1), "buckets")
    node_buckets = (
        join_lookup(bands, shared_buckets, "bucket")
        .groupBy("node")
        .agg(
            F.collect_list("bucket").alias("buckets"),
            F.max(F.struct("size", "bucket", "blocks")).alias("home"),
            F.sum("size").alias("typicality"),
        )
    )
    return nodes.join(node_buckets, "node")


def _assign_hot_clusters(candidates: DataFrame) -> DataFrame:
    """Name the `crowd` of each node whose home needs several blocks.

    Copies of one text are spread over several homes, as every edit costs a few buckets. The most
    typical text in those buckets is much the same, so its home names the crowd for them all.
    """
    is_hot = F.col("home.blocks") > 1
    bucket_clusters = (
        candidates.filter(is_hot)
        .withColumn("bucket", F.explode("buckets"))
        .groupBy("bucket")
        .agg(F.max_by("home.bucket", F.struct("typicality", "node")).alias("crowd"))
    )
    nodes = candidates.withColumn("bucket", F.col("home.bucket"))
    nodes = join_lookup(nodes, materialize(bucket_clusters, "crowds"), "bucket", "left")
    return nodes.withColumn("crowd", F.when(is_hot, F.col("crowd")))


def _get_candidate_texts(candidates: DataFrame, documents: DataFrame) -> DataFrame:
    """Return each candidate's `node`, `text`, `typicality` and nullable cluster id (`crowd`)."""
    # Including the id in the join key selects one row from a large group of exact duplicates.
    doc_id_key = F.concat_ws("", "doc_id").alias("holder")
    candidate_keys = _assign_hot_clusters(candidates).select(
        "digest", doc_id_key, "node", "crowd", "typicality"
    )
    texts = documents.select(
        _text_digest().alias("digest"), doc_id_key, sanitize_text().alias("text")
    )
    joined = join_lookup(
        texts, materialize(candidate_keys, "wanted-texts"), ["digest", "holder"]
    )
    return joined.drop("digest", "holder").dropDuplicates(["node"])


def _assign_cells(
    candidates: DataFrame, core_nodes: DataFrame, block: BlockSize
) -> DataFrame:
    """Assign each node a `cell`, which is one block of its group (`district`).

    Core nodes are grouped by cluster, and other nodes by primary bucket. Core nodes also get their
    link count to the rest of the core (`core_links`), and one core node as their `anchor`.
    """
    nodes = join_lookup(candidates, core_nodes, "node", "left").withColumns(
        {"home": F.coalesce("crowd", "home.bucket"), "core": F.isnotnull("crowd")}
    )
    group_stats = nodes.groupBy("home", "core").agg(
        F.count("*").alias("size"),
        block.blocks().alias("blocks"),
        F.sum("copies").alias("rows"),
        F.min("node").alias("anchor"),
    )
    group = F.struct("size", "home", "core", "blocks").alias("district")
    return join_lookup(
        nodes, materialize(group_stats, "districts"), ["home", "core"]
    ).select(
        *("node", "copies", "shingles", "signature", "buckets", "anchor"),
        F.struct(group, _node_salt("blocks").alias("block")).alias("cell"),
        F.when(F.col("core"), F.col("rows") - F.col("copies")).alias("core_links"),
    )


def _node_salt(salt_count_column: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(salt_count_column))


class _CellAssignment(NamedTuple):
    """Assignment of a node to one shard (`wave`) of a cell (`venue`).

    `visitor` is false for the cell's local nodes and true for remote nodes replicated from other
    cells. `shingle_set` is populated after pruning.
    """

    venue: int
    wave: int
    visitor: bool
    node: int
    copies: int
    shingles: int
    signature: bytes
    shingle_set: np.ndarray | None = None


def _find_neighbour_cells(node_cells: DataFrame) -> DataFrame:
    """Pair each `cell` with every larger cell (`host`) it shares a bucket with.

    Each pair includes its `common` buckets and the host's shard count (`waves`). Groups are joined
    before their cells, so pairs of cells within the same core are never generated.
    """
    cell_buckets = node_cells.select(
        F.explode("buckets").alias("bucket"), "cell.district", "cell"
    )
    cell_buckets = materialize(cell_buckets.distinct(), "cell-buckets")
    group_buckets = cell_buckets.select("bucket", "district").distinct()
    left_group = F.col("district")
    right_group = F.col("other")
    pairs = (
        group_buckets.join(group_buckets.toDF("bucket", "other"), "bucket")
        .filter(
            (left_group < right_group)
            | ((left_group == right_group) & ~left_group["core"])
        )
        .join(cell_buckets, ["bucket", "district"])
        .join(cell_buckets.toDF("bucket", "other", "host"), ["bucket", "other"])
        .filter(F.col("cell") < F.col("host"))
        .groupBy("cell", "host")
        .agg(F.collect_list("bucket").alias("common"))
    )

    def estimate_size(cell_column: str) -> Column:
        return F.col(f"{cell_column}.district.size") / F.col(
            f"{cell_column}.district.blocks"
        )

    load_ratio = F.sum(estimate_size("cell")).over(
        Window.partitionBy("host")
    ) / estimate_size("host")
    return pairs.withColumn(
        "waves", F.least(F.ceil(load_ratio), "host.district.blocks")
    )


def _build_cell_assignments(node_cells: DataFrame) -> DataFrame:
    """Assign each node to its own cell and to every larger cell it shares a bucket with.

    The remote nodes of a hot cell are salted into shards handled by different tasks, and its local
    nodes are replicated to every shard. Local nodes are compared with each other only in shard 0,
    which core cells skip.
    """
    neighbours = materialize(_find_neighbour_cells(node_cells), "neighbours")
    first_shard = F.col("host.district.core").cast("long")
    remote_nodes = (
        node_cells.join(neighbours, "cell")
        .filter(F.arrays_overlap("buckets", "common"))
        .withColumn("wave", first_shard + _node_salt("waves"))
    )
    shard_counts = neighbours.select(F.col("host").alias("cell"), "waves").distinct()
    last_shard = first_shard + F.coalesce("waves", F.lit(1)) - 1
    local_nodes = (
        node_cells.join(shard_counts, "cell", "left")
        .filter(F.isnotnull("waves") | ~F.col("cell.district.core"))
        .withColumn("host", F.col("cell"))
        .withColumn("wave", F.explode(F.sequence(first_shard, last_shard)))
    )
    return local_nodes.unionByName(remote_nodes.drop("common")).withColumns(
        {"venue": F.xxhash64("host"), "visitor": F.col("host") != F.col("cell")}
    )


def _partition_assignments(assignments: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the `_CellAssignment` columns and partition by cell and shard, local nodes first."""
    # Set the partition count explicitly, or Spark would coalesce by byte size, not pair count.
    return (
        assignments.select(*_CellAssignment._fields[:-1], *extra_columns)
        .repartition(get_shuffle_partitions(assignments), "venue", "wave")
        .sortWithinPartitions("venue", "wave", "visitor")
    )


def _prune_assignments(
    assignments: DataFrame, similarity: SimilarityConfig, block: BlockSize
) -> DataFrame:
    """Keep assignments in a pair that could meet the threshold. May return duplicates."""

    def prune_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for batch in _iter_comparison_batches(
            (_CellAssignment(*row) for row in rows), block
        ):
            for idx in np.union1d(*batch.hopeful_pairs(similarity)):
                yield batch.seats[idx][:-1]

    partitioned = _partition_assignments(assignments)
    return map_rows(partitioned, prune_partition, partitioned.schema.toDDL())


def _verify_pairs(
    texts: DataFrame,
    assignments: DataFrame,
    similarity: SimilarityConfig,
    block: BlockSize,
) -> DataFrame:
    """Verify pairs exactly, returning `node`, a partial `links` count and a connected `anchor`."""
    destinations = F.collect_set(F.struct("venue", "wave", "visitor")).alias("places")
    node_destinations = assignments.groupBy(
        "node", "copies", "shingles", "signature"
    ).agg(destinations)
    with_texts = texts.join(node_destinations, "node").select("*", F.inline("places"))

    def iter_assignments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[_CellAssignment]:
        for batch in batches:
            shingle_sets = similarity.shingle_sets(batch["text"])
            yield from (
                _CellAssignment(*row, shingles)
                for row, shingles in zip(iter_rows(batch.columns[:-1]), shingle_sets)
            )

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        buffer = []
        for comparison_batch in _iter_comparison_batches(
            iter_assignments(batches), block
        ):
            buffer.append(comparison_batch.links(similarity))
            if len(buffer) == 200:
                yield np.concatenate(buffer, axis=1)
                buffer = []
        if buffer:
            yield np.concatenate(buffer, axis=1)

    return map_batches(
        _partition_assignments(with_texts, "text"),
        verify_partition,
        "node long, links long, anchor long",
    )


class _ComparisonBatch:
    """Compares all remote-local node pairs, or all local pairs if there are no remote nodes."""

    def __init__(
        self, local_nodes: list[_CellAssignment], remote_nodes: list[_CellAssignment]
    ):
        self.seats = local_nodes + remote_nodes
        self._residents = len(local_nodes)

    def hopeful_pairs(
        self, similarity: SimilarityConfig
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate pairs that survive pruning, as indices into `seats`."""
        if self._residents < len(self.seats):
            pairs = np.mgrid[
                self._residents : len(self.seats), : self._residents
            ].reshape(2, -1)
        else:
            pairs = repeat_indices(np.arange(self._residents))
        signatures = np.frombuffer(
            b"".join(assignment.signature for assignment in self.seats), np.uint8
        )
        return similarity.plausible(signatures.reshape(len(self.seats), -1), *pairs)

    def links(self, similarity: SimilarityConfig) -> np.ndarray:
        """Return the node id, link count and anchor of each node with a verified link."""
        left, right = self.hopeful_pairs(similarity)
        shingle_sets = [assignment.shingle_set for assignment in self.seats]
        is_linked = exact_jaccard(shingle_sets, left, right) >= similarity.threshold
        src = np.append(left[is_linked], right[is_linked])
        dst = np.append(right[is_linked], left[is_linked])

        nodes, copies = np.array(
            [(assignment.node, assignment.copies) for assignment in self.seats]
        ).T
        link_counts = np.zeros(len(nodes), np.int64)
        labels = np.arange(len(nodes))
        np.add.at(link_counts, src, copies[dst])
        while (labels[src] != labels[dst]).any():
            np.minimum.at(labels, src, labels[dst])
            labels = labels[labels]
        min_node_ids = nodes.copy()
        np.minimum.at(min_node_ids, labels, nodes)
        return np.stack([nodes, link_counts, min_node_ids[labels]])[:, link_counts > 0]


def _iter_comparison_batches(
    assignments: Iterable[_CellAssignment], block: BlockSize
) -> Iterator[_ComparisonBatch]:
    """Yield each cell's local-only batch once, plus one batch per block of remote nodes."""
    for (_, shard), shard_assignments in groupby(
        assignments, attrgetter("venue", "wave")
    ):
        local_nodes = []
        for is_remote, group in groupby(shard_assignments, attrgetter("visitor")):
            if not is_remote:
                local_nodes = list(group)
                if shard == 0 and len(local_nodes) > 1:
                    yield _ComparisonBatch(local_nodes, [])
                continue
            remote_nodes, n_shingles = [], 0
            for assignment in group:
                if len(remote_nodes) >= block.texts or n_shingles >= block.shingles:
                    yield _ComparisonBatch(local_nodes, remote_nodes)
                    remote_nodes, n_shingles = [], 0
                remote_nodes.append(assignment)
                n_shingles += assignment.shingles
            yield _ComparisonBatch(local_nodes, remote_nodes)
