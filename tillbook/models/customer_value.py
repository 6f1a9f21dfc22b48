"""Forecast next-quarter revenue from existing customers."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import month_start
from tillbook.functions.money import sum_usd
from tillbook.models.fitting import (
    REACH,
    blend_share,
    blend_forecast,
    feature_vector,
    with_prior,
)
from tillbook.models.snapshots import (
    RECENT_COUNT_COLUMNS,
    is_before_snapshot,
    build_customer_snapshots,
    split_past_and_current,
    is_in_period_range,
)
from tillbook.sources import files
from tillbook.sources.scratch import materialize, save_table

# Pseudo-count of average-value orders added per customer, so a single outlier cannot dominate.
_PRIOR_ORDER_COUNT = 3
# Naive forecast prior for order counts: repeat the last period and ignore earlier ones.
_NAIVE_FORECAST_PRIOR = (
    ([1.0, 0.0, 0.0, 0.0], 1.0),
    ([0.0, 1.0, 0.0, 0.0], 0.0),
    ([0.0, 0.0, 1.0, 0.0], 0.0),
    ([0.0, 0.0, 0.0, 1.0], 0.0),
)
# Orders per period at which a customer's key account weight reaches 0.5.
_KEY_ACCOUNT_ORDERS = 50


def order_revenue(enriched_orders: DataFrame) -> DataFrame:
    """Sum revenue per order into the model input `usd`. Duplicate rows count as one order."""
    return enriched_orders.groupBy("customer_id", "order_date", "order_id").agg(
        sum_usd("total_paid_usd").alias("usd")
    )


@dataclass(frozen=True)
class CustomerValueModel:
    """Predicts revenue as expected order count times the customer's average capped order value.

    Order counts are far less volatile than revenue. They are modeled as linear in recent counts,
    with a separate term for key accounts, which do not churn the way occasional buyers do.

    Attributes:
        largest_ordinary_usd: Cap on the value of a single order. Without it, a mistyped amount
            or a standing order could outweigh a year of revenue.
        usual_ticket: Average capped order value across all customers.
        blend_share: Weight of the last period's actuals in the forecast; see `blend_share`.
    """

    order_counts: LinearRegressionModel
    largest_ordinary_usd: float | None
    usual_ticket: float
    blend_share: float = 0.0

    @classmethod
    def fit(
        cls,
        orders: DataFrame,
        cutoff: date,
        cap_quantile: float = 0.999,
        max_ratio: float = REACH,
    ) -> CustomerValueModel:
        """Fit the model on the output of `order_revenue`, using all periods before `cutoff`.

        Args:
            cap_quantile: Quantile of a typical month's order values at which orders are capped.
            max_ratio: See `blend_share`.
        """
        orders = orders.filter(F.col("order_date") < cutoff)
        cap_usd = _median_monthly_quantile(orders, cap_quantile)
        snapshots = materialize(
            _build_value_snapshots(orders, cutoff, None, cap_usd), "snapshots"
        )
        training, current = split_past_and_current(snapshots)
        # The variance of a count grows with its mean, so downweight high-volume customers.
        recent_orders = sum(map(F.col, RECENT_COUNT_COLUMNS))
        examples = _with_features(training).withColumns(
            {"label": F.col("next_orders"), "weight": 1 / (1 + recent_orders)}
        )
        regression = LinearRegression(
            fitIntercept=False, weightCol="weight", solver="normal"
        )
        avg_order_value = current.agg(
            F.try_divide(F.sum("ordinary_usd"), F.sum("orders"))
        ).first()[0]
        order_count_model = regression.fit(with_prior(examples, _NAIVE_FORECAST_PRIOR))
        model = cls(order_count_model, cap_usd, avg_order_value or 0.0)
        blend_weight = blend_share(
            model.score(current), "predicted_usd", "previous_usd", max_ratio
        )
        return replace(model, blend_share=blend_weight)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> CustomerValueModel:
        order_count_model = LinearRegressionModel.load(
            files.join(model_dir, "order_counts")
        )
        return cls(
            order_count_model,
            **spark.read.parquet(files.join(model_dir, "terms")).first().asDict(),
        )

    def save(self, model_dir: str) -> None:
        writer = self.order_counts.write()
        writer.overwrite().save(files.join(model_dir, "order_counts"))
        param_names = ("largest_ordinary_usd", "usual_ticket", "blend_share")
        param_cols = (
            F.lit(getattr(self, name)).cast("double").alias(name)
            for name in param_names
        )
        single_row_df = writer.sparkSession.range(0, 1, 1, 1)
        save_table(single_row_df.select(*param_cols), files.join(model_dir, "terms"))

    def snapshots(self, orders: DataFrame, snapshot_date: date) -> DataFrame:
        """Build customer snapshots for scoring from `order_revenue` as of `snapshot_date`."""
        return _build_value_snapshots(
            orders, snapshot_date, 0, self.largest_ordinary_usd
        )

    def score(self, snapshots: DataFrame, blend: bool = True) -> DataFrame:
        """Add `predicted_usd`, the expected revenue in the period after the snapshot."""
        revenue = F.col("ordinary_usd") + _PRIOR_ORDER_COUNT * self.usual_ticket
        avg_order_value = revenue / (F.col("orders") + _PRIOR_ORDER_COUNT)
        predicted = F.greatest("prediction", F.lit(0.0)) * avg_order_value
        if blend:
            predicted = blend_forecast(predicted, "previous_usd", self.blend_share)
        scored = self.order_counts.transform(_with_features(snapshots))
        return scored.select(*snapshots.columns, predicted.alias("predicted_usd"))


def backtest_customer_value(
    enriched_orders: DataFrame, cutoff: date, model_dir: str, blend: bool = True
) -> DataFrame:
    """Return previous, actual and predicted quarterly revenue for each existing customer."""
    orders = materialize(order_revenue(enriched_orders), "order-revenue")
    model = CustomerValueModel.fit(orders, cutoff)
    model.save(model_dir)
    actual = F.col("next_usd").alias("actual_usd")
    scored = model.score(model.snapshots(orders, cutoff), blend)
    return scored.select("customer_id", "previous_usd", actual, "predicted_usd")


def _build_value_snapshots(
    orders: DataFrame, cutoff: date, past_periods: int | None, cap_usd: float | None
) -> DataFrame:
    """Build snapshots with capped revenue to date and uncapped previous and next period revenue."""
    usd = F.col("usd")
    capped_usd = F.least(usd.cast("double"), F.lit(cap_usd))
    return build_customer_snapshots(
        orders,
        cutoff,
        past_periods,
        ordinary_usd=F.sum(
            F.when(is_before_snapshot(), F.greatest(capped_usd, F.lit(0.0)))
        ),
        previous_usd=sum_usd(F.when(is_in_period_range(1, 1), usd)),
        next_usd=sum_usd(F.when(is_in_period_range(0, 0), usd)),
    )


def _median_monthly_quantile(orders: DataFrame, quantile: float) -> float | None:
    """Return the median of the monthly order revenue quantiles, weighted by order count."""
    quantile_usd = F.percentile_approx(F.col("usd").cast("double"), quantile).alias(
        "usd"
    )
    monthly = orders.groupBy(month_start("order_date")).agg(
        quantile_usd, F.count("*").alias("orders")
    )
    return monthly.agg(F.percentile("usd", 0.5, F.col("orders"))).first()[0]


def _with_features(snapshots: DataFrame) -> DataFrame:
    last_count = F.col("orders_last_period")
    key_account_orders = last_count * (last_count / (last_count + _KEY_ACCOUNT_ORDERS))
    return snapshots.withColumn(
        "features", feature_vector([*RECENT_COUNT_COLUMNS, key_account_orders])
    )
