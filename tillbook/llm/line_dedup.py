"""Cross-document line deduplication using a sharded minimal perfect hash.

Only 16-byte line hashes are counted and shuffled, never the lines themselves. Each shard of the
distinct hashes is stored as a perfect hash with three arrays: fingerprint, document count, and the
id of the document that keeps the line. This takes about 20 bytes per repeated line. Lines that
occur once need no entry, because the fingerprint check rejects them.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tillbook.llm.documents import (
    pack_row,
    row_key,
    unpack_with_text,
    sanitize_text,
    with_struct_fields,
    left_join_results,
)
from tillbook.llm.perfect_hash import PerfectHash
from tillbook.llm.workers import make_arrow_udf, map_batches
from tillbook.operators.joins import get_shuffle_partitions
from tillbook.sources.scratch import materialize

_NULL_ID_SENTINEL = -(2**63)
_ARRAY_DTYPES = {
    "level_words": "<i8",
    "words": "<u8",
    "fingerprints": "<u8",
    "counts": "<u4",
    "keepers": "<i8",
}
_RESULT_SCHEMA = "struct<n_lines: long, n_dropped: long, kept_text: string>"


@dataclass(frozen=True)
class LineIndex:
    """An index of a corpus's repeated lines, reusable for any threshold of two or more documents.

    Attributes:
        shards: One row of serialized arrays per non-empty shard.
        loads: For each shard, the total occurrences of its lines in the corpus.
        size_bytes: The total size of all arrays.
        min_chars: The minimum length of an indexed line.
    """

    shards: DataFrame
    loads: Sequence[int]
    size_bytes: int
    min_chars: int


def index_lines(
    documents: DataFrame, min_chars: int = 20, lines_per_shard: int = 250_000
) -> LineIndex:
    """Count the documents containing each line, and index the lines that occur more than once.

    Lines are split on `\\n` and normalized before comparison by trimming ASCII whitespace and
    lowercasing A to Z. Normalized lines shorter than `min_chars` code points are ignored.
    """

    def extract_line_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            lines = _LineBatch(batch["text"], min_chars)
            yield lines.hashes, batch["doc_id"].take(lines.rows)

    texts = documents.select(
        _doc_id_sort_key().alias("doc_id"), sanitize_text().alias("text")
    )
    line_counts = (
        map_batches(texts, extract_line_hashes, "hash binary, doc_id long")
        .groupBy("hash")
        .agg(
            F.count("*").alias("load"),
            F.count_distinct("doc_id").alias("documents"),
            F.max("doc_id").alias("keeper"),
        )
    )
    repeated_lines = materialize(line_counts.filter(F.col("load") > 1), "lines")
    shard_count = max(1, ceil(repeated_lines.count() / lines_per_shard))

    def build_shard(group_key: tuple[pa.Scalar, ...], lines: pa.Table) -> pa.Table:
        row = {"shard": group_key[0].as_py(), "load": pc.sum(lines["load"]).as_py()}
        return pa.Table.from_pylist([row | _Shard.arrays_for(lines)])

    hash_prefix = F.conv(F.hex(F.substring("hash", 1, 4)), 16, 10).cast("long")
    schema = "shard long, load long, " + ", ".join(
        f"{name} binary" for name in _ARRAY_DTYPES
    )
    by_shard = repeated_lines.withColumn("shard", hash_prefix % shard_count).groupBy(
        "shard"
    )
    shards = materialize(by_shard.applyInArrow(build_shard, schema), "line-index")

    loads, size_bytes = [0] * shard_count, 0
    for shard_id, load, size in shards.select(
        "shard", "load", sum(map(F.length, _ARRAY_DTYPES))
    ).collect():
        loads[shard_id], size_bytes = load, size_bytes + size
    return LineIndex(shards, loads, size_bytes, min_chars)


def drop_repeated_lines(
    documents: DataFrame,
    index: LineIndex | None = None,
    min_documents: int = 3,
    max_broadcast_bytes: int = 64 * 1024 * 1024,
) -> DataFrame:
    """Deduplicate lines that appear in at least `min_documents` documents.

    Only the document with the largest id keeps such a line. The others lose every copy of it.

    Adds `n_lines` (before removal), `n_dropped` and `kept_text`. A null or empty text counts as one
    empty line. Rows with the same id count as one document, as do all rows with a null id, which
    sorts lowest.

    An index of up to `max_broadcast_bytes` is broadcast and probed map-side. Otherwise the line
    hashes are shuffled to their shards, and those to drop are joined back to each document. Both
    strategies give the same result.
    """
    if min_documents < 2:
        raise ValueError("a repeated line is in at least two documents")
    index = index or index_lines(documents)
    spark = documents.sparkSession
    min_chars = index.min_chars
    shard_count = len(index.loads)

    if index.size_bytes > max_broadcast_bytes:

        def drop_lines(texts: pa.Array, to_drop: pa.Array) -> list[tuple]:
            return _LineBatch(texts, min_chars).without(
                [set(h or ()) for h in to_drop.to_pylist()]
            )

        # `n_dropped` temporarily holds the hashes to drop and is then overwritten with the count.
        to_drop = _probe_shards(documents, index, min_documents).toDF(
            "key", "n_dropped"
        )
        result = make_arrow_udf(spark, drop_lines, _RESULT_SCHEMA)(
            sanitize_text(), "n_dropped"
        )
        return with_struct_fields(
            left_join_results(documents, row_key(), to_drop), result
        )

    shard_rows = index.shards.toArrow().to_pylist()
    shards = spark.sparkContext.broadcast(
        {row["shard"]: _Shard(row) for row in shard_rows}
    )

    def probe_and_drop(doc_ids: pa.Array, texts: pa.Array) -> list[tuple]:
        lines = _LineBatch(texts, min_chars)
        keys = _hashes_to_keys(lines.hashes)
        line_doc_ids = doc_ids.to_numpy()[lines.rows]
        shard_ids = _get_shard_ids(keys, shard_count)
        to_drop = [set() for _ in range(len(texts))]
        for shard_id, shard in shards.value.items():
            indices = np.flatnonzero(shard_ids == shard_id)
            for i in indices[
                shard.must_go(keys[indices], line_doc_ids[indices], min_documents)
            ]:
                to_drop[lines.rows[i]].add(lines.hashes[i])
        return lines.without(to_drop)

    result = make_arrow_udf(spark, probe_and_drop, _RESULT_SCHEMA)(
        _doc_id_sort_key(), sanitize_text()
    )
    return with_struct_fields(documents, result)


def without_repeated_lines(documents: DataFrame, min_documents: int = 3) -> DataFrame:
    """Apply `drop_repeated_lines` to the text, keeping all rows and the original columns."""
    packed = pack_row(documents, doc_id=F.col("doc_id"), text=F.col("text"))
    return unpack_with_text(
        drop_repeated_lines(packed, min_documents=min_documents), "kept_text"
    )


def _probe_shards(
    documents: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Return the line hashes to drop for each row key that has any.

    To mitigate skew, each shard is replicated in proportion to its load. No replica receives many
    more probes than an average task, even if one line appears in every document.
    """
    load_ratios = np.array(index.loads) / max(1, sum(index.loads))
    n_tasks = get_shuffle_partitions(documents)
    n_replicas = np.ceil(
        n_tasks * np.maximum(load_ratios, 1 / len(load_ratios))
    ).astype(np.int64)
    min_chars = index.min_chars

    def route_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            lines = _LineBatch(batch["text"], min_chars)
            key, doc_id, salt = batch.drop_columns("text").take(lines.rows).columns
            shard_id = _get_shard_ids(_hashes_to_keys(lines.hashes), len(n_replicas))
            replica_id = (
                salt.to_numpy() + TaskContext.get().partitionId()
            ) % n_replicas[shard_id]
            yield shard_id, replica_id, key, doc_id, lines.hashes

    def probe_replica(probes: pa.Table, shard: pa.Table) -> pa.Table:
        hits = np.zeros(len(probes), bool)
        for shard_row in shard.to_pylist():
            keys = _hashes_to_keys(probes["hash"].to_pylist())
            hits = _Shard(shard_row).must_go(
                keys, probes["doc_id"].to_numpy(), min_documents
            )
        return probes.select(["key", "hash"]).filter(hits)

    texts = documents.select(
        row_key().alias("key"),
        _doc_id_sort_key().alias("doc_id"),
        F.xxhash64(row_key()).alias("spread"),
        sanitize_text().alias("text"),
    )
    schema = "shard long, copy long, key string, doc_id long, hash binary"
    probes = map_batches(texts, route_probes, schema)
    max_replica_id = F.get(F.lit(n_replicas - 1), F.col("shard").cast("int"))
    shards = index.shards.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), max_replica_id))
    )
    cogrouped = probes.groupBy("shard", "copy").cogroup(shards.groupBy("shard", "copy"))
    hits = cogrouped.applyInArrow(probe_replica, "key string, hash binary")
    return materialize(
        hits.groupBy("key").agg(F.collect_set("hash").alias("hashes")), "doomed"
    )


class _Shard:
    """One shard's perfect hash and the arrays that it indexes."""

    def __init__(self, shard_row: Mapping[str, bytes]):
        arrays = (
            np.frombuffer(shard_row[name], dtype)
            for name, dtype in _ARRAY_DTYPES.items()
        )
        level_words, words, self._fingerprints, self._counts, self._keepers = arrays
        self._hash = PerfectHash(level_words, words)

    @staticmethod
    def arrays_for(lines: pa.Table) -> dict[str, bytes]:
        keys = _hashes_to_keys(lines["hash"].to_pylist())
        mphf = PerfectHash.build(keys)
        by_slot = np.argsort(mphf.slots(keys))
        counts = np.minimum(lines["documents"].to_numpy(), 2**32 - 1)
        entries = (
            values[by_slot]
            for values in (keys[:, 1], counts, lines["keeper"].to_numpy())
        )
        arrays = zip(_ARRAY_DTYPES.items(), (mphf.level_words, mphf.words, *entries))
        return {
            name: values.astype(dtype).tobytes() for (name, dtype), values in arrays
        }

    def must_go(
        self, keys: np.ndarray, doc_ids: np.ndarray, min_documents: int
    ) -> np.ndarray:
        """Return a mask of lines that reach `min_documents` and are kept by another document."""
        slots = self._hash.slots(keys)
        found = (slots >= 0) & (self._fingerprints[slots] == keys[:, 1])
        return (
            found
            & (self._counts[slots] >= min_documents)
            & (self._keepers[slots] != doc_ids)
        )


class _LineBatch:
    """A batch of texts, split into lines and hashed.

    Attributes:
        hashes: The distinct hashes of each text's normalized lines, concatenated in batch order.
        rows: The batch row index of each hash.
    """

    def __init__(self, texts: pa.Array, min_chars: int):
        def hash_line(line: bytes) -> bytes | None:
            # On bytes, strip() and lower() only affect ASCII whitespace and letters.
            normalized = line.strip().lower()
            long_enough = (
                len(normalized) >= 4 * min_chars
                or len(normalized.decode()) >= min_chars
            )
            return xxh3_128_digest(normalized) if long_enough else None

        self._texts = [
            [(line, hash_line(line)) for line in text.split(b"\n")]
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        distinct_hashes = [
            {digest for _, digest in lines if digest} for lines in self._texts
        ]
        self.hashes = [digest for hashes in distinct_hashes for digest in hashes]
        self.rows = np.repeat(
            np.arange(len(texts)), [len(hashes) for hashes in distinct_hashes]
        )

    def without(self, to_drop: Sequence[set[bytes]]) -> list[tuple[int, int, bytes]]:
        """Drop lines by hash and return `(n_lines, n_dropped, kept_text)` for each text."""
        results = []
        for lines, hashes in zip(self._texts, to_drop):
            kept_lines = [line for line, digest in lines if digest not in hashes]
            results.append(
                (len(lines), len(lines) - len(kept_lines), b"\n".join(kept_lines))
            )
        return results


def _hashes_to_keys(hashes: Sequence[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(hashes), ">u8").astype(np.uint64).reshape(-1, 2)


def _get_shard_ids(keys: np.ndarray, shard_count: int) -> np.ndarray:
    return (keys[:, 0] >> 32).astype(np.int64) % shard_count


def _doc_id_sort_key() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL))
