"""Predict the probability that a new order stays unpaid."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import zero_if_null
from tillbook.models.fitting import (
    fit_classifier,
    stepped_log,
    to_weighted_examples,
    with_probability,
)
from tillbook.operators.joins import lookup_join
from tillbook.sources import files
from tillbook.sources.feeds import ORDERS
from tillbook.sources.scratch import materialize, save_table

_NUM_FOLDS = 5
# Countries are free text, so use feature hashing instead of a fixed vocabulary.
_NUM_HASH_FEATURES = 128
_CATEGORICAL_FEATURES = ("country", "currency")
_NUMERIC_FEATURES = ("log_unpaid", "log_paid", "log_amount", "nothing_due")
# Pseudocount added to every customer's paid orders to avoid overconfidence on short histories.
_PRIOR_PAID_COUNT = 3


@dataclass(frozen=True)
class UnpaidOrderModel:
    """A logistic regression on customer payment history and order amount, currency and country.

    Attributes:
        records: Per-customer `past_orders` and `past_unpaid` counts from the training orders.
    """

    classifier: LogisticRegressionModel
    records: DataFrame

    @classmethod
    def fit(cls, orders: DataFrame) -> UnpaidOrderModel:
        """Fit on clean orders that have an id, a country and the boolean label `unpaid`.

        Duplicate orders count as one observation. Payment history is computed out of fold: each
        training order's features exclude its own fold. Otherwise the history would leak the
        label, and the model would overfit to it.
        """
        orders = orders.select(*ORDERS.columns, "country", "unpaid").distinct()
        orders = materialize(orders, "training-orders")
        fold = F.pmod(F.hash("order_id", "order_date"), F.lit(_NUM_FOLDS))
        counts = [
            F.count("*").alias("past_orders"),
            F.count_if("unpaid").alias("past_unpaid"),
        ]
        out_of_fold_counts = [
            F.struct(
                F.count_if(fold != holdout_fold).alias("past_orders"),
                F.count_if((fold != holdout_fold) & F.col("unpaid")).alias(
                    "past_unpaid"
                ),
            )
            for holdout_fold in range(_NUM_FOLDS)
        ]
        counts.append(F.array(*out_of_fold_counts).alias("without_fold"))
        history = materialize(
            orders.groupBy("customer_id").agg(*counts), "payment-records"
        )
        examples = to_weighted_examples(
            lookup_join(
                orders, history.select("customer_id", "without_fold"), "customer_id"
            )
            .withColumn("record", F.col("without_fold")[fold])
            .select("*", "record.*")
            .select(
                *_numeric_feature_columns(),
                *_CATEGORICAL_FEATURES,
                F.col("unpaid").alias("label"),
            )
        )
        classifier = fit_classifier(
            _with_features(examples), len(_NUMERIC_FEATURES) + _NUM_HASH_FEATURES
        )
        return cls(classifier, history.drop("without_fold"))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> UnpaidOrderModel:
        classifier = LogisticRegressionModel.load(files.join(model_dir, "classifier"))
        return cls(classifier, spark.read.parquet(files.join(model_dir, "records")))

    def save(self, model_dir: str) -> None:
        self.classifier.write().overwrite().save(files.join(model_dir, "classifier"))
        save_table(self.records, files.join(model_dir, "records"))

    def score(self, orders: DataFrame) -> DataFrame:
        """Add `p_unpaid` to clean orders that have a country, including those of new customers."""
        inputs = lookup_join(orders, self.records, "customer_id", "left").select(
            "*", *_numeric_feature_columns()
        )
        scored = with_probability(self.classifier, _with_features(inputs), "p_unpaid")
        return scored.select(*orders.columns, "p_unpaid")


def backtest_unpaid_orders(
    enriched_orders: DataFrame, cutoff: date, model_dir: str
) -> DataFrame:
    """Fit on the orders before `cutoff`, save the model, and score the orders on or after it."""
    labeled = enriched_orders.dropna(subset="order_id").withColumn(
        "unpaid", ~F.col("is_paid")
    )
    output_cols = ("order_id", "customer_id", "order_date", "unpaid")
    orders = materialize(
        labeled.select(*output_cols, "amount", "currency", "country"), "order-outcomes"
    )
    model = UnpaidOrderModel.fit(orders.filter(F.col("order_date") < cutoff))
    model.save(model_dir)
    return model.score(orders.filter(F.col("order_date") >= cutoff)).select(
        *output_cols, "p_unpaid"
    )


def _numeric_feature_columns() -> list[Column]:
    unpaid_count = zero_if_null("past_unpaid")
    feature_exprs = (
        stepped_log(unpaid_count),
        stepped_log(zero_if_null("past_orders") - unpaid_count + _PRIOR_PAID_COUNT),
        stepped_log(F.abs("amount"), step=0.5),
        F.col("amount") <= 0,
    )
    return [expr.alias(name) for name, expr in zip(_NUMERIC_FEATURES, feature_exprs)]


def _with_features(df: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=[*_CATEGORICAL_FEATURES],
        outputCol="codes",
        numFeatures=_NUM_HASH_FEATURES,
    )
    assembler = VectorAssembler(
        inputCols=[*_NUMERIC_FEATURES, "codes"], outputCol="features"
    )
    return assembler.transform(hasher.transform(df))
