"""BPE encoding that deduplicates work on passages shared between documents.

A first pass shuffles only the digests of content-defined chunks to find chunks that occur in
multiple documents. Each shared chunk is encoded once, from one of those documents, and its token
IDs are joined back to all of them. The remaining text is then encoded and the chunk boundaries are
repaired. Documents with no shared chunks are encoded map-side, without shuffling their text.
"""

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.chunk_encoder import ID_TYPE, ChunkEncoder, chunks
from tillbook.llm.documents import join_lookup, sanitize_text
from tillbook.llm.workers import make_arrow_udf, map_batches, map_rows, iter_rows
from tillbook.operators.joins import HotKeys, lookup_join
from tillbook.sources.scratch import materialize

_MAX_FILTER_WORDS = 2**22


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer JSON file in `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def encode_documents(
    documents_df: DataFrame,
    tokenizer_path: str,
    mean_chunk_chars: int = 512,
    *,
    decode: bool = False
) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `token_ids` and `reused_chars` from shared chunks.

    Token IDs exactly match the `tokenizers` library's output without added special tokens,
    truncation or padding. Null or empty text produces no tokens. Rows with a null or duplicate
    `doc_id` each get their own result. Other columns are dropped. The tokenizer file does not need
    to exist on the executors.

    Set `decode` to add the `decode_documents` column in the same pass. This avoids a second Python
    worker per task, with its own copy of the tokenizer.
    """
    definition_bc = _broadcast_tokenizer(documents_df.sparkSession, tokenizer_path)
    # Chunks are looked up by digest, so rows that collide on `holder` only receive unused chunks.
    texts_df = documents_df.select(
        F.xxhash64("doc_id", sanitize_text()).alias("holder"),
        F.col("doc_id").cast("long"),
        sanitize_text().alias("text"),
    )

    def extract_digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_hash, _, text in rows:
            for digest in sorted(
                {digest for _, _, digest in chunks(text, mean_chunk_chars)}
            ):
                yield doc_hash, digest

    def encode_owned_chunks(rows: Iterator[tuple]) -> Iterator[tuple]:
        seen = set()
        for doc_hash, _, text, owned_digests in rows:
            if doc_hash in seen:
                continue
            seen.add(doc_hash)
            spans = {
                digest: slice(*span) for *span, digest in chunks(text, mean_chunk_chars)
            }
            for digest in owned_digests:
                yield digest, _get_encoder(definition_bc.value).encode(
                    text[spans[digest]]
                )

    def encode_batch(doc_ids: pa.Array, texts: pa.Array, chunk_maps: pa.Array) -> tuple:
        encoder = _get_encoder(definition_bc.value)
        results = [
            encoder.assemble(text, dict(chunk_map or ()), mean_chunk_chars)
            for text, chunk_map in iter_rows([texts, chunk_maps])
        ]
        token_ids = _to_list_array([ids for ids, _ in results])
        columns = doc_ids, token_ids, [reused_chars for _, reused_chars in results]
        return (
            (*columns, _decode_batch(definition_bc.value, token_ids))
            if decode
            else columns
        )

    digests_df = materialize(
        map_rows(texts_df, extract_digests, "holder long, digest binary"), "chunks"
    )
    shared_df = digests_df.groupBy("digest").agg(
        F.min("holder").alias("holder"), F.count("*").alias("uses")
    )
    shared_df = materialize(
        shared_df.filter(F.col("uses") > 1).drop("uses"), "shared-chunks"
    )
    chunk_refs_df = materialize(
        join_lookup(digests_df, shared_df, "digest", "left_semi").distinct(),
        "chunk-uses",
    )
    is_reuse_candidate = _build_bloom_filter(chunk_refs_df, "holder")

    def filter_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        return (batch.filter(is_reuse_candidate(batch)).columns for batch in batches)

    def encode_non_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in (batch.filter(~is_reuse_candidate(batch)) for batch in batches):
            yield encode_batch(batch["doc_id"], batch["text"], pa.nulls(len(batch)))

    def encode_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        return (
            encode_batch(batch["doc_id"], batch["text"], batch["known"])
            for batch in batches
        )

    candidates_df = map_batches(
        texts_df, filter_candidates, "holder long not null, doc_id long, text string"
    )
    hot_keys = HotKeys(digests_df)
    is_skewed = hot_keys.possible and bool(hot_keys.counts("holder"))

    def join_candidates(lookup_df: DataFrame, how: str) -> DataFrame:
        # Both joins use all columns of `candidates_df`, so it is shuffled only once.
        # Forcing a broadcast would recompute it, adding a second Python worker to every task.
        if is_skewed:
            return lookup_join(
                candidates_df, lookup_df, "holder", how, hot_keys=hot_keys
            )
        return candidates_df.join(lookup_df, "holder", how)

    owned_df = shared_df.groupBy("holder").agg(F.collect_list("digest").alias("owned"))
    encoded_df = map_rows(
        join_candidates(owned_df, "inner"),
        encode_owned_chunks,
        "digest binary, ids binary",
    )
    if is_skewed:
        # Deduplicate: rows with a hot key are spread across tasks that each encode the same chunks.
        encoded_df = encoded_df.distinct()
    chunk_map_col = F.map_from_entries(F.collect_set(F.struct("digest", "ids"))).alias(
        "known"
    )
    chunk_maps_df = (
        join_lookup(chunk_refs_df, encoded_df, "digest")
        .groupBy("holder")
        .agg(chunk_map_col)
    )

    schema = "doc_id long, token_ids array<int>, reused_chars long"
    schema += ", decoded_text string" if decode else ""
    encoded_candidates_df = map_batches(
        join_candidates(chunk_maps_df, "left"), encode_candidates, schema
    )
    return map_batches(texts_df, encode_non_candidates, schema).union(
        encoded_candidates_df
    )


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `decoded_text` by decoding `token_ids` as `tokenizers` does, keeping special tokens.

    A null or empty array decodes to an empty string. Null or unknown token IDs are skipped.
    """
    definition_bc = _broadcast_tokenizer(encoded_df.sparkSession, tokenizer_path)

    def decode(token_ids: pa.Array) -> pa.Array | list[str]:
        return _decode_batch(definition_bc.value, token_ids)

    decode_udf = make_arrow_udf(encoded_df.sparkSession, decode, "string")
    return encoded_df.withColumn("decoded_text", decode_udf("token_ids"))


def _decode_batch(definition: str, token_ids: pa.Array) -> pa.Array | list[str]:
    tokenizer = _get_encoder(definition).tokenizer
    vocabulary = _load_vocabulary(definition)
    flat_ids = token_ids.flatten().fill_null(-1).to_numpy()
    tokens = vocabulary.take(
        pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(vocabulary)))
    )
    is_known = tokens.is_valid().to_numpy(zero_copy_only=False)
    input_offsets = np.append(0, np.cumsum(token_ids.value_lengths().fill_null(0)))
    offsets = input_offsets - np.searchsorted(np.flatnonzero(~is_known), input_offsets)
    if tokenizer.decoder is None:
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens.drop_null()), " "
        )
    known_ids = pa.ListArray.from_arrays(offsets, flat_ids[is_known])
    return tokenizer.decode_batch(known_ids.to_pylist(), skip_special_tokens=False)


def _broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    definition = Path(path).read_text("utf-8")
    _get_encoder(definition)
    return spark.sparkContext.broadcast(definition)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> ChunkEncoder:
    """Return an encoder, cached per worker so that it and its word cache are reused across tasks."""
    return ChunkEncoder(definition)


@lru_cache(maxsize=1)
def _load_vocabulary(definition: str) -> pa.Array:
    tokenizer = _get_encoder(definition).tokenizer
    return pa.array(
        map(tokenizer.id_to_token, range(max(tokenizer.get_vocab().values()) + 1))
    )


def _build_bloom_filter(
    df: DataFrame, hash_col: str
) -> Callable[[pa.RecordBatch], np.ndarray]:
    """Build a Bloom filter (at most 32 MB) over `hash_col`. False positives are possible."""
    num_words = min(df.count() + 1, _MAX_FILTER_WORDS)
    bit_index = F.pmod(F.col(hash_col), 64 * num_words)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    word_indices, masks = (
        df.groupBy(F.shiftright(bit_index, 6)).agg(F.bit_or(bit_mask)).toArrow().columns
    )
    bitset = np.zeros(num_words, np.int64)
    bitset[word_indices.to_numpy()] = masks.to_numpy()
    bitset_bc = df.sparkSession.sparkContext.broadcast(bitset)

    def might_contain(batch: pa.RecordBatch) -> np.ndarray:
        bit_indices = batch[hash_col].to_numpy() % (64 * num_words)
        return (bitset_bc.value[bit_indices >> 6] >> (bit_indices & 63) & 1).astype(
            bool
        )

    return might_contain


def _to_list_array(encodings: list[bytes]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, encodings)]) // ID_TYPE.itemsize
    return pa.ListArray.from_arrays(
        offsets, np.frombuffer(b"".join(encodings), ID_TYPE)
    )
