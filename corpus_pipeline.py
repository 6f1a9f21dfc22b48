"""Corpus pipeline: clean, deduplicate, decontaminate and tokenize raw documents.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
but the last preserve the input columns, updating `n_chars` when the text changes. See each
operator for how it handles null ids, duplicate rows and extra columns. The first stage filters
out null or empty texts, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm.decontamination import drop_contaminated
from tillbook.llm.jaccard_join import drop_near_duplicates
from tillbook.llm.line_dedup import without_repeated_lines
from tillbook.llm.quality_rules import filter_by_quality
from tillbook.llm.queries import token_round_trip
from tillbook.sources.feeds import read_table
from tillbook.sources.scratch import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that are low quality or lose too much text."""
    return filter_by_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by three or more documents from all but one. No document is dropped."""
    return without_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and the decoded text."""
    return token_round_trip(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
