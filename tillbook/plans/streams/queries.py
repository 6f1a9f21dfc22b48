"""Queries that replay the landed feeds through the streaming jobs.

Each query runs its job over the whole feed in several micro-batches and returns the final result.
Given the `output_dir` of an earlier run, it resumes that run and processes only the new rows.
A job that depends on static tables restarts from scratch in another subfolder if they change.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.books import Books
from tillbook.plans.query import resolve_output_folder, query
from tillbook.rules import STANDARD_RULES, Rules
from tillbook.sources import files
from tillbook.sources.feeds import table_location
from tillbook.streaming.customers import LatestCustomers
from tillbook.streaming.job import StreamJob
from tillbook.streaming.orders import OrderBalances, OrderIntake, UnpaidOrderAlerts
from tillbook.streaming.payments import (
    DailyRevenue,
    PaymentDedup,
    PaymentHealth,
    RetryBursts,
)
from tillbook.streaming.sources import replay_table


@query
def stream_latest_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Maintain the latest valid record per customer from the customer stream."""
    folder = resolve_output_folder(spark, output_dir, "stream_latest_customers")
    return _replay(LatestCustomers(spark, folder, rules), data_dir)


@query
def stream_order_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Validate incoming orders and route them to a clean table or a quarantine table."""
    books = Books.open(spark, data_dir, rules)
    folder = resolve_output_folder(spark, output_dir, "stream_order_intake")
    folder = files.join(folder, _fingerprint_tables(books.raw_customers))
    return _replay(OrderIntake(spark, folder, books.customers, rules), data_dir)


@query
def stream_order_balances(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Maintain each order's outstanding balance from the order and payment streams."""
    books = Books.open(spark, data_dir, rules)
    folder = resolve_output_folder(spark, output_dir, "stream_order_balances")
    folder = files.join(folder, _fingerprint_tables(books.raw_customers))
    return _replay(
        OrderBalances(spark, folder, books.customers, books.hot_keys, rules), data_dir
    )


@query
def stream_unpaid_order_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Raise an alert for each order that is not paid within three days."""
    folder = resolve_output_folder(spark, output_dir, "stream_unpaid_order_alerts")
    return _replay(UnpaidOrderAlerts(spark, folder, rules), data_dir)


@query
def stream_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Update daily revenue by country as payments arrive."""
    books = Books.open(spark, data_dir, rules)
    folder = resolve_output_folder(spark, output_dir, "stream_daily_revenue")
    folder = files.join(
        folder, _fingerprint_tables(books.raw_customers, books.raw_orders)
    )
    return _replay(
        DailyRevenue(spark, folder, books.orders_with_country, rules), data_dir
    )


@query
def stream_payment_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Deduplicate redelivered payment events so that each is emitted exactly once."""
    folder = resolve_output_folder(spark, output_dir, "stream_payment_dedup")
    return _replay(PaymentDedup(spark, folder, rules), data_dir)


@query
def stream_payment_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Monitor payment outcomes over a one-day window that slides every six hours."""
    folder = resolve_output_folder(spark, output_dir, "stream_payment_health")
    return _replay(PaymentHealth(spark, folder, rules), data_dir)


@query
def stream_retry_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Detect bursts of failed payment attempts on one order."""
    folder = resolve_output_folder(spark, output_dir, "stream_retry_bursts")
    return _replay(RetryBursts(spark, folder, rules), data_dir)


def _fingerprint_tables(*tables: DataFrame) -> str:
    """Hash the tables' contents into a folder name, independent of row order and file layout."""
    hashes = (
        table.select(F.xxhash64("*").cast("decimal(28,0)").alias("row"))
        for table in tables
    )
    checksum = reduce(DataFrame.union, hashes).agg(F.sum("row")).first()[0]
    return f"fixed-{int(checksum or 0) % 2**64:016x}"


def _replay(job: StreamJob, data_dir: str) -> DataFrame:
    staging_dir = files.join(job.folder, "staged")
    streams = [
        replay_table(job.spark, table_location(data_dir, feed.table), feed, staging_dir)
        for feed in job.feeds
    ]
    return job.run(*streams)
