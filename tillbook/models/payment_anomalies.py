"""Rank orders by how anomalous their payment attempts, amounts and currencies are.

Uses the histogram-based outlier score (HBOS) of Goldstein and Dengel (2012). Each feature is
coarsely binned, and rarer bins score higher. An order's score is the sum of its feature scores,
so it can be reported with the feature that contributes the most.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import seconds_between
from tillbook.functions.money import FIXED_RATES, Rates, sum_usd, to_usd, zero_if_null
from tillbook.operators.cleaning import FAILED, PAID, REFUNDED
from tillbook.operators.ordering import with_running_totals
from tillbook.sources import files
from tillbook.sources.scratch import materialize, save_table


def payment_behavior(
    orders: DataFrame, payments: DataFrame, rates: Rates = FIXED_RATES
) -> DataFrame:
    """Compute features for each order with payment attempts. `orders` must have unique IDs."""
    status = F.col("status")
    usd = F.col("paid_amount_usd")
    attempt_stats = payments.groupBy(
        "order_id", F.col("currency").alias("paid_in")
    ).agg(
        F.count("*").alias("attempts"),
        F.count_if(status == FAILED).alias("failed_attempts"),
        F.count_if(status == REFUNDED).alias("refunds"),
        F.count_if(F.col("paid_amount").isNull()).alias("unreadable_amounts"),
        sum_usd(F.when(status == PAID, usd)).alias("paid_usd"),
        F.max(F.abs(usd)).alias("largest_usd"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
    )
    amounts_due = orders.select(
        "order_id",
        "customer_id",
        "currency",
        to_usd("amount", "currency", rates).alias("due_usd"),
    )
    count_cols = ("attempts", "failed_attempts", "refunds", "unreadable_amounts")
    return (
        attempt_stats.join(amounts_due, "order_id")
        .groupBy("order_id", "customer_id", "due_usd")
        .agg(
            sum_usd("paid_usd").alias("paid_usd"),
            zero_if_null(F.max("largest_usd")).alias("largest_attempt_usd"),
            *(F.sum(name).alias(name) for name in count_cols),
            F.count_if(F.col("paid_in") != F.col("currency")).alias("other_currencies"),
            (seconds_between(F.min("first_at"), F.max("last_at")) / 86400).alias(
                "span_days"
            ),
        )
    )


@dataclass(frozen=True)
class AnomalyModel:
    """Histogram-based anomaly detector for payment behavior.

    Attributes:
        histograms: The `count` of orders per feature (`trait`) and `bin`. Bins are logarithmic,
            so each feature has at most a few hundred.
    """

    histograms: DataFrame

    @classmethod
    def fit(cls, behavior: DataFrame) -> AnomalyModel:
        """Fit the model on the output of `payment_behavior`."""
        bins = behavior.select(
            *(bin_col.alias(feature) for feature, bin_col in _feature_bins().items())
        )
        histograms = (
            bins.unpivot([], None, "trait", "bin").groupBy("trait", "bin").count()
        )
        return cls(materialize(histograms, "payment-histograms"))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> AnomalyModel:
        return cls(spark.read.parquet(files.join(model_dir, "histograms")))

    def save(self, model_dir: str) -> None:
        save_table(self.histograms, files.join(model_dir, "histograms"))

    def score(self, behavior: DataFrame) -> DataFrame:
        """Add `anomaly_score` and `main_reason`, the top contributing feature.

        An order in the most common bin of every feature scores 0 and has a null `main_reason`.
        """
        histograms = self.histograms.collect()
        feature_scores = {}
        for feature, bin_col in _feature_bins().items():
            counts = {
                row.bin: row["count"] for row in histograms if row.trait == feature
            } or {0: 0}
            smoothed_max = max(counts.values()) + 1
            score_by_bin = F.map_from_arrays(
                F.lit(list(counts)),
                F.lit([log(smoothed_max / (n + 1)) for n in counts.values()]),
            )
            feature_scores[feature] = F.coalesce(
                F.try_element_at(score_by_bin, bin_col), F.lit(log(smoothed_max))
            )
        scored = behavior.withColumns(
            {f"_{feature}": score for feature, score in feature_scores.items()}
        )
        total_score = sum(F.col(f"_{feature}") for feature in feature_scores)
        contributions = (
            F.struct(
                F.col(f"_{feature}").alias("surprise"), F.lit(feature).alias("trait")
            )
            for feature in feature_scores
        )
        return scored.select(
            *behavior.columns,
            total_score.alias("anomaly_score"),
            F.when(total_score > 0, F.greatest(*contributions).trait).alias(
                "main_reason"
            ),
        )


def rank_payment_anomalies(
    orders: DataFrame, payments: DataFrame, model_dir: str, rates: Rates = FIXED_RATES
) -> DataFrame:
    """Fit and save the model, and rank orders with payment attempts by descending anomaly score.

    The rank is returned in the `place` column.
    """
    behavior = materialize(
        payment_behavior(orders, payments, rates), "payment-behavior"
    )
    model = AnomalyModel.fit(behavior)
    model.save(model_dir)
    scored = model.score(behavior)
    ranked = with_running_totals(
        scored, [F.desc("anomaly_score"), "order_id"], orders=F.lit(1)
    )
    return ranked.select(F.col("running_orders").alias("place"), *scored.columns)


def _feature_bins() -> dict[str, Column]:
    def log2_bin(col_name: str) -> Column:
        return F.floor(F.log1p(col_name) / log(2) + 1e-9).cast("int")

    def signed_log(col_name: str) -> Column:
        # Spark's `asinh` is infinite for large negative values.
        return F.signum(col_name) * F.asinh(F.abs(col_name))

    imbalance = signed_log("paid_usd") - signed_log("due_usd")
    return {
        "attempts": log2_bin("attempts"),
        "failed_attempts": log2_bin("failed_attempts"),
        "refunds": log2_bin("refunds"),
        "unreadable_amounts": log2_bin("unreadable_amounts"),
        "other_currencies": log2_bin("other_currencies"),
        "largest_attempt": log2_bin("largest_attempt_usd"),
        "paid_against_due": F.rint(2 * imbalance).cast("int"),
        "time_span": log2_bin("span_days"),
    }
