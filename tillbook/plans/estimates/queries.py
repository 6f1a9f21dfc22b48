"""Estimates based on sketches and samples."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.books import Books
from tillbook.plans.query import resolve_output_folder, query
from tillbook.quality import audit
from tillbook.reports import estimates
from tillbook.rules import STANDARD_RULES, Rules
from tillbook.sources.scratch import save_table


@query
def approx_active_customers(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Estimate distinct buyer and order counts per month and country."""
    return estimates.active_customers(
        Books.open(spark, data_dir, rules).orders_with_country
    )


@query
def approx_rolling_buyers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Save daily buyer sketches and estimate distinct buyers over the trailing week and month."""
    sketches = estimates.daily_buyer_sketches(Books.open(spark, data_dir, rules).orders)
    saved_sketches = save_table(
        sketches, resolve_output_folder(spark, output_dir, "daily_buyer_sketches")
    )
    return estimates.rolling_buyers(saved_sketches)


@query
def approx_ticket_percentiles(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Estimate the median and upper percentiles of paid order revenue per country."""
    return estimates.order_revenue_percentiles(
        Books.open(spark, data_dir, rules).enriched
    )


@query
def approx_heavy_keys(
    spark: SparkSession,
    data_dir: str,
    count: int = 20,
    *,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Find heavy hitters among customer ids in the order feed and order ids in the payment feed."""
    books = Books.open(spark, data_dir, rules)
    return estimates.find_heavy_hitters(books.raw_orders, books.raw_payments, count)


@query
def order_audit_sample(
    spark: SparkSession,
    data_dir: str,
    per_stratum: int = 25,
    seed: int = 0,
    *,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Draw a reproducible, weighted random sample of orders, stratified by country and currency."""
    orders = Books.open(spark, data_dir, rules).latest_orders
    return audit.order_audit_sample(orders, per_stratum, seed)
