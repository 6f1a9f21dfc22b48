"""Customer value and loyalty."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.books import Books
from tillbook.plans.query import resolve_output_folder, query
from tillbook.reports import customers, loyalty
from tillbook.rules import STANDARD_RULES, Rules
from tillbook.sources.scratch import save_table


@query
def customer_metrics(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return each customer's order count and average and maximum order revenue."""
    return customers.customer_metrics(Books.open(spark, data_dir, rules).enriched)


@query
def avg_ticket_over_time(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return the average order revenue per customer and order date."""
    return customers.avg_ticket_over_time(Books.open(spark, data_dir, rules).enriched)


@query
def customer_spend_segments(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Count the customers in each of four segments by total spend."""
    return customers.customer_spend_segments(
        Books.open(spark, data_dir, rules).enriched
    )


@query
def repurchase_rate(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return the share of buyers who placed more than one order."""
    return customers.repurchase_rate(Books.open(spark, data_dir, rules).orders)


@query
def customer_segment_labels(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return total spend, spend segment and repeat-buyer flag for each customer with orders."""
    books = Books.open(spark, data_dir, rules)
    return customers.customer_segment_labels(books.enriched, books.customers)


@query
def customer_rfm_scores(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return each customer's relative recency, frequency and monetary (RFM) scores from 1 to 5."""
    return customers.customer_rfm_scores(Books.open(spark, data_dir, rules).enriched)


@query
def revenue_concentration(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Rank all paying customers by revenue, with their cumulative share and tier."""
    return customers.revenue_concentration(Books.open(spark, data_dir, rules).enriched)


@query
def customer_ticket_trend(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return the trend in average order revenue for each repeat customer."""
    return customers.customer_ticket_trend(Books.open(spark, data_dir, rules).enriched)


@query
def customer_country_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Write and return each customer's country history."""
    records = Books.open(spark, data_dir, rules).customer_records
    history = customers.customer_country_history(records)
    return save_table(
        history, resolve_output_folder(spark, output_dir, "customer_country_history")
    )


@query
def cohort_retention(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return monthly retention and revenue for cohorts defined by first order month."""
    return loyalty.cohort_retention(Books.open(spark, data_dir, rules).enriched)


@query
def repurchase_intervals(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Summarize the days between each customer's consecutive order dates, by country."""
    return loyalty.repurchase_intervals(
        Books.open(spark, data_dir, rules).orders_with_country
    )


@query
def segment_migration(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return customer transitions between spend segments across consecutive calendar years."""
    return loyalty.segment_migration(Books.open(spark, data_dir, rules).enriched)


@query
def segment_share_projection(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2024, 1, 1),
    last_month: date = date(2025, 12, 1),
    *,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Project monthly spend segment shares one year ahead from historical transitions."""
    enriched = Books.open(spark, data_dir, rules).enriched
    return loyalty.segment_share_projection(enriched, first_month, last_month)
