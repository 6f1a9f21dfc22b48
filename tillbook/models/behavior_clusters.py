"""Customer segmentation by order count, spend and payment reliability."""

from __future__ import annotations

import warnings
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import sum_usd
from tillbook.functions.segments import spend_segment
from tillbook.models.fitting import feature_vector
from tillbook.sources import files
from tillbook.sources.scratch import materialize

_COST_TOLERANCE = 1e-12


def customer_behavior(enriched_orders: DataFrame) -> DataFrame:
    """Compute `order_count`, `revenue_usd` and `paid_share` of orders for each customer."""
    return enriched_orders.groupBy("customer_id").agg(
        F.count("*").alias("order_count"),
        sum_usd("total_paid_usd").alias("revenue_usd"),
        (F.count_if("is_paid") / F.count("*")).alias("paid_share"),
    )


@dataclass(frozen=True)
class BehaviorClusters:
    """K-means on the standardized log order count, log revenue and paid share.

    Attributes:
        stages: Pipeline of the fitted scaler followed by the k-means model.
    """

    stages: PipelineModel

    @classmethod
    def fit(
        cls,
        behavior: DataFrame,
        num_clusters: int = 4,
        seed: int = 0,
        max_attempts: int = 10,
        max_iterations: int = 200,
    ) -> BehaviorClusters:
        """Fit the model on the output of `customer_behavior`, which must not be empty.

        K-means can converge to a poor local optimum, so it is retried with a new seed if a cluster
        is empty or the cost exceeds that of the fixed spend segments it replaces. If
        `max_attempts` or `max_iterations` is exhausted, the best fit is returned with a warning.
        """
        features_df = _with_features(behavior)
        scaler = StandardScaler(
            inputCol="measures", outputCol="features", withMean=True
        )
        scaler_model = scaler.fit(features_df)
        scaled_df = scaler_model.transform(features_df)
        baseline_cost = _spend_segment_cost(scaled_df) + _COST_TOLERANCE
        # The block solver fails when there are fewer distinct points than clusters.
        kmeans = KMeans(
            k=num_clusters, predictionCol="cluster", initSteps=4, tol=2e-3, solver="row"
        )
        kmeans.setMaxIter(max_iterations)

        candidates = []
        for attempt in range(max_attempts):
            model = kmeans.setSeed(seed + attempt).fit(scaled_df)
            cost, sizes = model.summary.trainingCost, model.summary.clusterSizes
            has_empty_cluster = (
                sum(size > 0 for size in sizes) < num_clusters
                and cost > _COST_TOLERANCE
            )
            candidates.append((has_empty_cluster, cost, attempt, model))
            if not has_empty_cluster and cost <= baseline_cost:
                break
        else:
            warnings.warn(
                f"none of {max_attempts} starts gave full, tight clusters", stacklevel=2
            )
        best_model = min(candidates)[-1]
        if best_model.summary.numIter >= max_iterations:
            warnings.warn(
                f"k-means did not converge in {max_iterations} iterations", stacklevel=2
            )
        return cls(PipelineModel([scaler_model, best_model]))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> BehaviorClusters:
        return cls(
            PipelineModel.read().session(spark).load(files.join(model_dir, "clusters"))
        )

    def save(self, model_dir: str) -> None:
        self.stages.write().overwrite().save(files.join(model_dir, "clusters"))

    def score(self, behavior: DataFrame) -> DataFrame:
        """Add `cluster`, the index of the nearest centroid."""
        return self.stages.transform(_with_features(behavior)).select(
            *behavior.columns, "cluster"
        )


def cluster_customers(enriched_orders: DataFrame, model_dir: str) -> DataFrame:
    """Fit and save a four-cluster model, and return each customer's metrics and `cluster`."""
    behavior = materialize(customer_behavior(enriched_orders), "customer-behavior")
    if behavior.isEmpty():
        return behavior.withColumn("cluster", F.lit(0))
    model = BehaviorClusters.fit(behavior)
    model.save(model_dir)
    return model.score(behavior)


def _with_features(behavior: DataFrame) -> DataFrame:
    log_revenue = F.log1p(F.greatest("revenue_usd", F.lit(0)))
    features = [F.log1p("order_count"), log_revenue, F.col("paid_share")]
    return behavior.withColumn("measures", feature_vector(features))


def _spend_segment_cost(scaled_df: DataFrame) -> float:
    """Return the within-cluster sum of squares, treating each spend segment as a cluster."""
    variance = sum(F.var_pop(vector_to_array("features")[axis]) for axis in range(3))
    segments = scaled_df.groupBy(spend_segment(F.greatest("revenue_usd", F.lit(0))))
    return (
        segments.agg((F.count("*") * variance).alias("cost"))
        .agg(F.sum("cost"))
        .first()[0]
    )
