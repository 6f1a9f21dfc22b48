"""Sparse logistic regression on word and stem features, supporting hard or soft labels.

Spark counts terms by label across all distinct texts and selects those associated with the
positive class. Their weights are then fitted on a bounded sample with an L1 penalty, which zeroes
out a term if other terms explain its documents. This matters in a corpus with near-duplicates,
where every rare word in a heavily duplicated positive text looks predictive.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.columns import as_column
from tillbook.llm.documents import join_lookup
from tillbook.llm.label_model import sigmoid
from tillbook.llm.terms import Vocabulary, extract_terms
from tillbook.llm.workers import make_arrow_udf, map_batches
from tillbook.operators.joins import HotKeys, lookup_join
from tillbook.sources import files
from tillbook.sources.scratch import materialize, save_table

_MAX_COUNTED_TERMS = 300_000

# Prior log odds for a text with no predictive terms. Training data can override it.
_PRIOR_BIAS = -3.0


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for fitting a classifier's weights.

    Attributes:
        max_rows: Maximum number of distinct texts, sampled by hash.
        sparsity, ridge: L1 and L2 penalties, applied to a weight and to half its square.
        max_sweeps: Maximum coordinate descent passes. Warns if the fit has not converged by then.
    """

    max_rows: int = 100_000
    sparsity: float = 0.2
    ridge: float = 0.1
    max_sweeps: int = 300


@dataclass(frozen=True)
class TermClassifier:
    """A linear classifier where a text's log odds are `bias` plus the `weights` of its terms."""

    bias: float
    weights: Mapping[str, float]

    def score(self, terms: set[str]) -> float:
        """Return the probability that a text with these terms is positive."""
        matched_terms = sorted(self.weights.keys() & terms)
        return float(
            sigmoid(self.bias + sum(self.weights[term] for term in matched_terms))
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the `term_weights` table to `folder`, storing the bias under a null term."""
        rows = [(None, self.bias), *self.weights.items()]
        table = spark.createDataFrame(rows, "term string, weight double").coalesce(1)
        save_table(table, files.join(folder, "term_weights"))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TermClassifier:
        weights = dict(spark.read.parquet(files.join(folder, "term_weights")).collect())
        return cls(weights.pop(None), weights)

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        config: TrainingConfig,
        priors: Mapping[str, float],
        target: Column | str = "target",
    ) -> TermClassifier:
        """Fit a classifier on rows with a non-null `text` and a `target` between 0 and 1.

        Weights of the terms in `priors` are regularized towards the given values instead of 0.
        Pass an expensive `target` as an expression over those two columns. As an input column,
        Spark would compute it for every row, even before a selective join.
        """
        target = as_column(target)
        hashed = examples.select(F.xxhash64("text").alias("draw"), "text", "target")
        sample_hashes = (
            hashed.select("draw").distinct().orderBy("draw").limit(config.max_rows)
        )
        hash_cutoff = sample_hashes.agg(F.max("draw")).first()[0]
        hashed = hashed.withColumn("sampled", F.col("draw") <= F.lit(hash_cutoff))

        positive_terms = _select_positive_terms(_deduplicate_texts(hashed, target))
        terms = list(dict.fromkeys([*sorted(priors), *positive_terms]))
        find_term_ids = Vocabulary(terms).numbers_in
        features = make_arrow_udf(examples.sparkSession, find_term_ids, "array<int>")(
            "text"
        )
        sample = (
            hashed.filter("sampled")
            .select("draw", features.alias("features"), target.alias("target"))
            .groupBy("draw", "features")
            .agg(F.round(F.avg("target"), 6).alias("target"))
            .toArrow()
            .sort_by("draw")
        )
        term_ids = sample["features"].combine_chunks()
        targets = sample["target"].to_numpy()
        bias, weights = _fit_coordinate_descent(
            term_ids, targets, [priors.get(term, 0.0) for term in terms], config
        )
        return cls(
            bias, {term: weight for term, weight in zip(terms, weights) if weight}
        )


def _deduplicate_texts(hashed: DataFrame, target: Column) -> DataFrame:
    """Deduplicate texts and average their targets. Only duplicated texts are aggregated."""
    duplicate_hashes = hashed.groupBy("draw").count().filter(F.col("count") > 1)
    duplicate_hashes = materialize(duplicate_hashes.select("draw"), "repeated-texts")
    duplicates = join_lookup(hashed, duplicate_hashes, "draw", "left_semi").withColumn(
        "target", target
    )
    unique_texts = join_lookup(
        hashed, duplicate_hashes, "draw", "left_anti"
    ).withColumn("target", target)
    merged = duplicates.groupBy("draw", "text", "sampled")
    merged = merged.agg(F.round(F.avg("target"), 6).alias("target"))
    return unique_texts.unionByName(merged)


def _select_positive_terms(texts: DataFrame) -> list[str]:
    """Return terms found mostly in positive texts (at least two), most significant first.

    Counts cover all texts. A term missing from the sample would keep a weight of zero, so it is
    not collected. This bounds the result by the size of the sample's vocabulary.
    """
    doc_freq = F.col("holders")
    positive_freq = F.col("positives")
    candidates = _count_document_frequencies(
        texts.filter(F.col("target") >= 0.5)
    ).groupBy("term")
    candidates = candidates.agg(F.sum(doc_freq).alias("positives")).filter(
        positive_freq >= 2
    )
    candidates = materialize(candidates, "positive-terms")

    # Terms are unique within each partial count, so skip the extra pass to detect hot keys.
    partial_counts = _count_document_frequencies(texts)
    hot_keys = HotKeys(candidates)
    positive_terms = (
        lookup_join(
            partial_counts, candidates, "term", hot_keys=hot_keys, prefer_broadcast=True
        )
        .groupBy("term", "positives")
        .agg(F.sum(doc_freq).alias("holders"), F.bool_or("sampled").alias("sampled"))
        .filter(F.col("sampled") & (2 * positive_freq >= doc_freq))
        .select(
            "term", ((2 * positive_freq - doc_freq) / F.sqrt(doc_freq)).alias("lead")
        )
        .toArrow()
    )
    return positive_terms.sort_by([("lead", "descending"), ("term", "ascending")])[
        "term"
    ].to_pylist()


def _count_document_frequencies(texts: DataFrame) -> DataFrame:
    """Return partial document counts (`holders`) per `term`, and whether it is in the sample."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        counts = []
        for batch in batches:
            terms, row_ids, term_ids = extract_terms(batch["text"])
            sampled = batch["sampled"].to_numpy(zero_copy_only=False)[row_ids]
            counts.append(_counts(terms, term_ids, None, sampled))
            if sum(map(len, counts[1:])) > _MAX_COUNTED_TERMS:
                counts = [_merge_term_counts(counts)]
                if len(counts[0]) > _MAX_COUNTED_TERMS:
                    yield counts.pop().columns
        if counts:
            yield _merge_term_counts(counts).columns

    schema = "term string, holders long, sampled boolean"
    return map_batches(texts.select("text", "sampled"), count_partition, schema)


def _counts(
    terms: pa.Array,
    term_ids: np.ndarray,
    doc_freqs: np.ndarray | None,
    sampled: np.ndarray,
) -> pa.RecordBatch:
    """Sum document frequencies by term ID. If `doc_freqs` is None, each entry counts as one."""
    doc_freqs = np.bincount(term_ids, doc_freqs).astype(np.int64)
    in_sample = np.bincount(term_ids[sampled], minlength=len(terms)) > 0
    return pa.record_batch({"term": terms, "holders": doc_freqs, "sampled": in_sample})


def _merge_term_counts(counts: list[pa.RecordBatch]) -> pa.RecordBatch:
    terms, doc_freqs, sampled = pa.Table.from_batches(counts).columns
    terms = terms.combine_chunks().dictionary_encode()
    term_ids = terms.indices.to_numpy()
    return _counts(terms.dictionary, term_ids, doc_freqs.to_numpy(), sampled.to_numpy())


def _fit_coordinate_descent(
    features: pa.ListArray,
    targets: np.ndarray,
    priors: list[float],
    config: TrainingConfig,
) -> tuple[float, list[float]]:
    """Fit the bias and non-negative weights by coordinate descent with Newton steps."""
    term_ids = features.flatten().to_numpy()
    row_ids = features.value_parent_indices().to_numpy()
    order = np.argsort(term_ids, kind="stable")
    rows_by_term = np.split(
        row_ids[order], np.searchsorted(term_ids[order], range(1, len(priors)))
    )

    def compute_newton_step(indices: np.ndarray | slice, penalty_grad: float) -> float:
        probs = sigmoid(log_odds[indices])
        grad = (probs - targets[indices]).sum() + penalty_grad
        return max(-1.0, min(1.0, float(-grad / (probs @ (1 - probs) + config.ridge))))

    bias, weights = _PRIOR_BIAS, [0.0] * len(priors)
    log_odds = np.full(len(targets), bias)
    penalty_grads_at_zero = np.where(
        priors, -config.ridge * np.array(priors), config.sparsity
    )
    for sweep in range(config.max_sweeps):
        delta = compute_newton_step(slice(None), config.ridge * (bias - _PRIOR_BIAS))
        bias, max_delta = bias + delta, abs(delta)
        log_odds += delta
        # Zero weights rarely become active, so check their gradients only periodically, in bulk.
        is_full_sweep = sweep % 5 == 0
        active = np.array(weights) > 0
        if is_full_sweep:
            errors = sigmoid(log_odds) - targets
            active |= (
                np.bincount(term_ids, errors[row_ids], len(priors))
                + penalty_grads_at_zero
                < 0
            )
        for term_id in np.flatnonzero(active).tolist():
            weight, prior = weights[term_id], priors[term_id]
            penalty_grad = config.ridge * (weight - prior) + (
                0 if prior else config.sparsity
            )
            delta = max(
                -weight, compute_newton_step(rows_by_term[term_id], penalty_grad)
            )
            weights[term_id], max_delta = weight + delta, max(max_delta, abs(delta))
            log_odds[rows_by_term[term_id]] += delta
        if is_full_sweep and max_delta < 0.02:
            break
    else:
        warnings.warn(
            f"the weights did not settle in {config.max_sweeps} sweeps", stacklevel=2
        )
    return bias, weights
