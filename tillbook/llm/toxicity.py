"""A toxicity classifier trained by weak supervision.

1. Labeling functions are lexicons and regexes. Additional lexicons are mined from any labeled
   documents, which extends the method to languages that the seed lexicons do not cover.
2. The labeling functions are applied to every document, and a `LabelModel` estimates their
   accuracies and correlations from the vote pattern counts.
3. Its posteriors become soft labels for a `TermClassifier`, with priors on the lexicon terms. The
   classifier also learns terms outside the lexicons, and is all that is needed for scoring.
"""

from __future__ import annotations

from collections.abc import Container
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.documents import join_lookup, sanitize_text, with_struct_fields
from tillbook.llm.label_model import LabelModel
from tillbook.llm.term_classifier import TermClassifier, TrainingConfig
from tillbook.llm.terms import STEM_MARKER, Vocabulary
from tillbook.llm.toxicity_voters import ENGLISH_LABELING_FUNCTIONS, LabelingFunctions
from tillbook.llm.workers import make_arrow_udf
from tillbook.sources.scratch import materialize

# Vote patterns are collected to the driver, and n labeling functions can produce 2 ** n of them.
_MAX_LABELING_FUNCTIONS = 20

# A mined term is strong if it alone multiplies the odds by about seven.
_STRONG_WEIGHT = 2.0

# Prior weight for a seed lexicon term. Training data can override it.
_SEED_TERM_WEIGHT = 4.0

# Sample weight for labeled documents, which keeps the latent class aligned with toxicity.
_LABEL_WEIGHT = 10


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier with the labeling functions and label model used to train it."""

    classifier: TermClassifier
    voters: LabelingFunctions
    label_model: LabelModel

    def voter_report(self, spark: SparkSession) -> DataFrame:
        """Return each labeling function's estimated precision, recall and parent dependency."""
        names, model = self.voters.names, self.label_model
        parents = [names[parent] if parent >= 0 else None for parent in model.parents]
        rows = list(
            zip(names, model.precisions.tolist(), model.recalls.tolist(), parents)
        )
        return spark.createDataFrame(
            rows, "voter string, precision double, recall double, depends_on string"
        )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame | None = None,
    labeling_fns: LabelingFunctions = ENGLISH_LABELING_FUNCTIONS,
    limits: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model on a corpus, with optional `labels` (`doc_id`, `toxic`) for any subset of it.

    Votes and classifier terms are counted over all documents, and mined terms over all labeled
    ones. `limits` applies only to weight fitting, and lexicon terms missing from the sample keep
    their seed or mined weight. Null, conflicting and unmatched labels are ignored. If no labels
    remain, non-lexicon terms get their weights from an additional fit over all documents.
    If the data has no toxicity signal, the model gives every text a low score.
    """
    texts = documents.select("doc_id", sanitize_text().alias("text"))
    if labels is None:
        labels = documents.select("doc_id", F.lit(0).alias("toxic")).limit(0)
    gold_labels = labels.groupBy(
        F.col("doc_id").cast(texts.schema["doc_id"].dataType).alias("doc_id")
    )
    gold_labels = gold_labels.agg(F.avg(F.col("toxic").cast("int")).alias("target"))
    gold_labels = materialize(gold_labels.filter(F.col("target").isin(0, 1)), "labels")

    priors = {
        term: _SEED_TERM_WEIGHT
        for terms, _ in labeling_fns.lexicons.values()
        for term in terms
    }
    labeled_texts = join_lookup(texts, gold_labels, "doc_id")
    supervised_model = TermClassifier.fit(labeled_texts, limits, priors)
    lexicons = _build_lexicons(supervised_model, priors)
    priors |= {
        term: supervised_model.weights[term]
        for terms, _ in lexicons.values()
        for term in terms
    }
    labeling_fns = replace(labeling_fns, lexicons={**labeling_fns.lexicons, **lexicons})
    label_model = _fit_label_model(texts, gold_labels, labeling_fns)

    def compute_posterior(batch: pa.Array) -> np.ndarray:
        return label_model.posterior(labeling_fns.vote(batch))

    # Spark evaluates the UDF for every row, so pass an empty string for labeled rows.
    unlabeled_text = F.when(F.col("target").isNull(), F.col("text")).otherwise("")
    soft_label = make_arrow_udf(documents.sparkSession, compute_posterior, "double")(
        unlabeled_text
    )
    examples = join_lookup(texts, gold_labels, "doc_id", "left")
    target = F.coalesce("target", soft_label)
    classifier = TermClassifier.fit(examples, limits, priors, target)
    if labeled_texts.isEmpty():
        # Lexicon terms produced the soft labels and, with their priors, explain them almost
        # entirely. Refit without priors to estimate the weights of the other terms.
        refit_weights = TermClassifier.fit(examples, limits, {}, target).weights
        weights = {
            term: weight
            for term, weight in classifier.weights.items()
            if term in priors
        }
        weights |= {
            term: weight for term, weight in refit_weights.items() if term not in priors
        }
        classifier = replace(classifier, weights=weights)
    return ToxicityModel(classifier, labeling_fns, label_model)


def score_toxicity(
    documents: DataFrame, classifier: TermClassifier, threshold: float = 0.7
) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 if the score is at least `threshold`, else 0).

    The score depends only on the full text, so identical texts get identical scores. Null or
    empty texts get the classifier's minimum score.
    """
    vocabulary = Vocabulary(classifier.weights)

    def score_batch(texts: pa.Array) -> list[tuple]:
        scores = map(classifier.score, vocabulary.sets_in(texts))
        return [(score, int(score >= threshold)) for score in scores]

    score_udf = make_arrow_udf(
        documents.sparkSession, score_batch, "struct<score: double, predicted: int>"
    )
    return with_struct_fields(documents, score_udf(sanitize_text()))


def _build_lexicons(
    classifier: TermClassifier, seed_terms: Container[str]
) -> dict[str, tuple]:
    """Build lexicons that fire on one strong word, one strong stem, or several weaker terms."""
    weights = {
        term: weight
        for term, weight in classifier.weights.items()
        if term not in seed_terms
    }
    strong = frozenset(
        term for term, weight in weights.items() if weight >= _STRONG_WEIGHT
    )
    stems = frozenset(term for term in strong if term.endswith(STEM_MARKER))
    moderate = frozenset(
        term for term, weight in weights.items() if weight >= _STRONG_WEIGHT / 4
    )
    return {
        "mined_word": (strong - stems, 1),
        "mined_stem": (stems, 1),
        "mined_several": (moderate, 3),
    }


def _fit_label_model(
    texts: DataFrame, gold_labels: DataFrame, labeling_fns: LabelingFunctions
) -> LabelModel:
    """Fit a label model to the labeling functions' votes on all texts."""
    if len(labeling_fns.names) > _MAX_LABELING_FUNCTIONS:
        raise ValueError(
            f"at most {_MAX_LABELING_FUNCTIONS} voters are supported, the mined ones included"
        )
    bitmasks = 1 << np.arange(len(labeling_fns.names))
    pattern_udf = make_arrow_udf(
        texts.sparkSession, lambda batch: labeling_fns.vote(batch) @ bitmasks, "long"
    )
    doc_patterns = texts.select("doc_id", pattern_udf("text").alias("pattern"))
    pattern_counts = (
        join_lookup(doc_patterns, gold_labels, "doc_id", "left")
        .groupBy("pattern", "target")
        .count()
    )
    pattern_counts = pattern_counts.toArrow().sort_by(
        [("pattern", "ascending"), ("target", "ascending")]
    )

    patterns, labels, counts = (column.to_numpy() for column in pattern_counts.columns)
    votes = (patterns[:, None] & bitmasks > 0).astype(np.int64)
    has_toxic_vote = votes[
        :, [name not in labeling_fns.faint for name in labeling_fns.names]
    ].any(axis=1)
    weights = counts * np.where(np.isnan(labels), 1, _LABEL_WEIGHT)
    return LabelModel.fit(votes, weights, has_toxic_vote, labels)
