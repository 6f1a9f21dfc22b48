"""Predefined queries that run one operator over a full table and summarize its output.

The data directory contains the Parquet tables `documents`, `pages`, `benchmark` and `labels`.
"""

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import bpe, chat_template
from tillbook.llm.decontamination import flag_contaminated
from tillbook.llm.jaccard_join import jaccard_join
from tillbook.llm.line_dedup import drop_repeated_lines
from tillbook.llm.personal_data import BASE_KINDS, find_personal_data
from tillbook.llm.quality_rules import assess_quality
from tillbook.llm.sharding import assign_shards, build_uniform_layout, shard_for_key
from tillbook.llm.toxicity import score_toxicity, train_toxicity_model
from tillbook.llm.warc import WebArchive, target_uri
from tillbook.llm.workers import map_rows
from tillbook.plans.query import resolve_output_folder
from tillbook.sources.feeds import read_table

NUM_SHARDS = 24
TOKENIZER_FILENAME = "word_bpe_49k.json"

# DuckDB reference SQL for two of the queries, used to document and verify results without Spark.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_page,
           payload_bytes >= 100 AND page_id IS DISTINCT FROM first_page AS revisits
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       if(revisits, 'revisit', 'response') AS record_type,
       if(revisits, first_page, NULL) AS refers_to
FROM payloads
"""

DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(texts) AS line, generate_subscripts(texts, 1) AS position
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS texts FROM documents)
),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
),
frequent AS (
    SELECT key, max(doc_id) AS keeper
    FROM keyed WHERE length(key) >= 20 GROUP BY key HAVING count(DISTINCT doc_id) >= 3
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (keeper != doc_id) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position)
                       FILTER (keeper IS NULL OR keeper = doc_id), '')) AS kept_sha256
FROM keyed LEFT JOIN frequent USING (key)
GROUP BY doc_id
"""


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages, read them back through the index, and return each record's metadata."""
    pages = read_table(spark, data_dir, "pages")
    archive = WebArchive(spark, resolve_output_folder(spark, output_dir, "web_archive"))
    archive.write(pages)
    return archive.read(pages.select(target_uri().alias("url"))).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched item count and maximum word overlap."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return flag_contaminated(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "contaminated",
        F.size("overlaps").cast("long").alias("n_items"),
        F.coalesce(F.array_max("overlaps.n_matching"), F.lit(0)).alias(
            "most_matching_words"
        ),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity, holding out a third of the labels for evaluation."""
    documents = _read_documents(spark, data_dir)
    held_out = F.equal_null(F.crc32(F.col("doc_id").cast("string")) % 3, F.lit(1))
    model = train_toxicity_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = score_toxicity(documents, model.classifier)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 24 shards, and its shard after scaling to 25.

    The 24 shards fill two regions, so the 25th starts a new region and rows move only to it.
    """
    content = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    doc_stats = _read_documents(spark, data_dir).select(
        "doc_id",
        (F.length(content).cast("long") + 8).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded = assign_shards(doc_stats, build_uniform_layout(NUM_SHARDS))
    return sharded.withColumn(
        "grown_shard", shard_for_key("doc_id", build_uniform_layout(NUM_SHARDS + 1))
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.array_join(span_strings, ",")

    return find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(serialize_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and boilerplate line counts, and its cleaned text's digest."""
    kept_digest = F.sha2("kept_text", 256).alias("kept_sha256")
    cleaned = drop_repeated_lines(_read_documents(spark, data_dir))
    return cleaned.select("doc_id", "n_lines", "n_dropped", kept_digest)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, line removals and keep/drop decision."""
    return assess_quality(_read_documents(spark, data_dir)).drop("text", "clean_text")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and number of linked documents."""
    return jaccard_join(_read_documents(spark, data_dir))


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode all documents, and return token counts and digests of the results."""
    return token_round_trip(_read_documents(spark, data_dir), tokenizer_dir).drop(
        "token_ids"
    )


def token_round_trip(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token IDs, token count, and digests of the IDs and decoded text."""
    tokenizer_path = bpe.resolve_tokenizer_path(TOKENIZER_FILENAME, tokenizer_dir)
    serialized_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return bpe.encode_documents(documents, tokenizer_path, decode=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(serialized_ids, 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
        "reused_chars",
        "token_ids",
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Re-parse formatted conversations and compute digests of their turns and loss spans.

    Short conversations are hashed without a shuffle. Hashing is sequential, so the parts of a long
    conversation are streamed in order through a single task.
    """

    def compute_digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, parts in groupby(rows, itemgetter(0)):
            turns_hash, loss_hash = sha256(), sha256()
            n_turns = loss_chars = formatted_chars = 0
            for _, _, text, loss_spans in parts:
                for role, content in chat_template.parse(text):
                    turns_hash.update(f"{role}\n{content}\n".encode())
                    n_turns += 1
                for span in loss_spans:
                    content = chat_template.unescape(text[span["start"] : span["end"]])
                    loss_hash.update(content.encode())
                    loss_chars += len(content)
                formatted_chars += len(text)
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    columns = ["conv_id", "part", "formatted", "loss_spans"]
    short_convs = conversations.filter(~F.col("is_long")).select(*columns)
    long_parts = conversations.filter("is_long").select(*columns).repartition("conv_id")
    schema = (
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long"
    )
    sorted_parts = long_parts.sortWithinPartitions("conv_id", "part")
    return map_rows(short_convs, compute_digests, schema).union(
        map_rows(sorted_parts, compute_digests, schema)
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
