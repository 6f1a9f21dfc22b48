"""Model training and scoring. Each model is saved under its query's name."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.books import Books
from tillbook.models.behavior_clusters import cluster_customers
from tillbook.models.customer_value import backtest_customer_value
from tillbook.models.missing_country import suggest_countries
from tillbook.models.payment_anomalies import rank_payment_anomalies
from tillbook.models.repurchase import backtest_repurchase
from tillbook.models.revenue_forecast import backtest_daily_revenue
from tillbook.models.unpaid_orders import backtest_unpaid_orders
from tillbook.plans.query import resolve_output_folder, query
from tillbook.reports.revenue import daily_revenue_by_country
from tillbook.rules import STANDARD_RULES, Rules

# The first day of the held-out quarter.
CUTOFF = date(2025, 10, 1)


@query
def unpaid_order_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
    *,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Predict non-payment probability for orders from `cutoff` on, training on earlier orders."""
    enriched = Books.open(spark, data_dir, rules).enriched
    model_dir = resolve_output_folder(spark, output_dir, "unpaid_order_model")
    return backtest_unpaid_orders(enriched, cutoff, model_dir)


@query
def repurchase_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
    training_periods: int = 4,
    *,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Predict repurchase probability per existing customer for the quarter starting at `cutoff`."""
    orders = Books.open(spark, data_dir, rules).orders
    model_dir = resolve_output_folder(spark, output_dir, "repurchase_model")
    return backtest_repurchase(orders, cutoff, model_dir, training_periods)


@query
def customer_value_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
    blend: bool = True,
    *,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Forecast revenue per existing customer for the quarter starting at `cutoff`."""
    enriched = Books.open(spark, data_dir, rules).enriched
    model_dir = resolve_output_folder(spark, output_dir, "customer_value_forecast")
    return backtest_customer_value(enriched, cutoff, model_dir, blend)


@query
def daily_revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
    blend: bool = True,
    *,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Forecast daily revenue per country for the four weeks starting at `cutoff`."""
    daily_revenue = daily_revenue_by_country(
        Books.open(spark, data_dir, rules).enriched
    )
    model_dir = resolve_output_folder(spark, output_dir, "daily_revenue_forecast")
    return backtest_daily_revenue(daily_revenue, cutoff, model_dir, blend=blend)


@query
def customer_behavior_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Cluster customers into four segments by order count, spend and payment reliability."""
    model_dir = resolve_output_folder(spark, output_dir, "customer_behavior_clusters")
    return cluster_customers(Books.open(spark, data_dir, rules).enriched, model_dir)


@query
def missing_country_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Predict customers' missing countries from the formatting of their raw orders."""
    books = Books.open(spark, data_dir, rules)
    model_dir = resolve_output_folder(spark, output_dir, "missing_country_model")
    return suggest_countries(
        books.raw_customers, books.raw_orders, model_dir, date_forms=rules.date_forms
    )


@query
def payment_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Rank orders by an anomaly score based on payment attempts, amounts and currencies."""
    books = Books.open(spark, data_dir, rules)
    model_dir = resolve_output_folder(spark, output_dir, "payment_anomaly_scores")
    return rank_payment_anomalies(
        books.latest_orders, books.payments, model_dir, rules.rates
    )
