"""Predict whether existing customers will order again in the next quarter."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.models import fitting
from tillbook.models.snapshots import (
    RECENT_COUNT_COLUMNS,
    build_customer_snapshots,
    split_past_and_current,
)
from tillbook.sources import files
from tillbook.sources.scratch import materialize

_FEATURES = ("recency_days", "tenure_days", "orders", *RECENT_COUNT_COLUMNS)


@dataclass(frozen=True)
class RepurchaseModel:
    """Logistic regression that predicts repurchase from recency, tenure and order counts."""

    classifier: LogisticRegressionModel

    @classmethod
    def fit(cls, snapshots: DataFrame, max_iterations: int = 100) -> RepurchaseModel:
        """Fit the model on rows from `build_customer_snapshots` whose next period has ended."""
        log_features = (fitting.stepped_log(name).alias(name) for name in _FEATURES)
        label = (F.col("next_orders") > 0).alias("label")
        examples = fitting.to_weighted_examples(snapshots.select(*log_features, label))
        examples = examples.withColumn("features", fitting.feature_vector(_FEATURES))
        return cls(fitting.fit_classifier(examples, len(_FEATURES), max_iterations))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> RepurchaseModel:
        reader = LogisticRegressionModel.read().session(spark)
        return cls(reader.load(files.join(model_dir, "classifier")))

    def save(self, model_dir: str) -> None:
        self.classifier.write().overwrite().save(files.join(model_dir, "classifier"))

    def score(self, snapshots: DataFrame) -> DataFrame:
        """Add `p_reorder`, the probability of an order in the period after the snapshot."""
        features = fitting.feature_vector(map(fitting.stepped_log, _FEATURES))
        features_df = snapshots.withColumn("features", features)
        return fitting.with_probability(self.classifier, features_df, "p_reorder")


def backtest_repurchase(
    orders: DataFrame, cutoff: date, model_dir: str, training_periods: int | None = 4
) -> DataFrame:
    """Return existing customers' reorder probabilities and outcomes for the quarter from `cutoff`.

    Args:
        training_periods: Number of quarterly snapshots to train on, or None for all. Four covers
            a full seasonal cycle. Each snapshot always aggregates all earlier orders.
    """
    snapshots = materialize(
        build_customer_snapshots(orders, cutoff, training_periods), "snapshots"
    )
    training, current = split_past_and_current(snapshots)
    model = RepurchaseModel.fit(training)
    model.save(model_dir)
    reordered = (F.col("next_orders") > 0).alias("reordered")
    return model.score(current).select(
        "customer_id", "recency_days", reordered, "p_reorder"
    )
