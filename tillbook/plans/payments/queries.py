"""Payment health and receivables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.books import Books
from tillbook.operators.cleaning import normalize_text
from tillbook.plans.query import query
from tillbook.reports import payments, receivables
from tillbook.rules import STANDARD_RULES, Rules
from tillbook.sources.feeds import read_table


@query
def payment_rate(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return the share of valid orders with at least one successful payment."""
    return payments.payment_rate(Books.open(spark, data_dir, rules).enriched)


@query
def payment_status_breakdown(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Count payment attempts by status for each order date."""
    books = Books.open(spark, data_dir, rules)
    return payments.payment_status_breakdown(books.raw_payments, books.orders)


@query
def payment_failure_spikes(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Find order dates whose payment failure rate far exceeds that of the previous four weeks."""
    return payments.payment_failure_spikes(
        payment_status_breakdown(spark, data_dir, rules=rules)
    )


@query
def payment_currency_mix(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return the breakdown of payment currencies for each order currency."""
    books = Books.open(spark, data_dir, rules)
    return payments.payment_currency_mix(
        books.counted_payments, books.orders, rules.rates, hot_keys=books.hot_keys
    )


@query
def payment_retry_recovery(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Report whether and how soon a retry succeeded for each order with a failed payment."""
    attempts = normalize_text(Books.open(spark, data_dir, rules).raw_payments)
    return payments.payment_retry_recovery(attempts)


@query
def payments_at_dated_rates(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Revalue successful payments at the daily exchange rates in the `rate_quotes` table."""
    books = Books.open(spark, data_dir, rules)
    quotes = read_table(spark, data_dir, "rate_quotes")
    return payments.payments_at_dated_rates(books.payments, quotes, rules.rates)


@query
def order_payment_gap(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return the difference between the amount due and the amount paid for each order."""
    return receivables.order_payment_gap(
        Books.open(spark, data_dir, rules).enriched, rules.rates
    )


@query
def top_underpaid_orders(
    spark: SparkSession,
    data_dir: str,
    count: int = 10,
    *,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Return the orders with the largest outstanding balances."""
    gaps = receivables.order_payment_gap(
        Books.open(spark, data_dir, rules).enriched, rules.rates
    )
    return receivables.top_underpaid_orders(gaps, count)


@query
def settlement_summary(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Summarize unpaid, underpaid, settled and overpaid orders per month and country."""
    return receivables.settlement_summary(
        Books.open(spark, data_dir, rules).enriched, rules.rates
    )


@query
def receivables_aging(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2025, 12, 31),
    *,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Return receivables per country in 30-day aging buckets as of the reporting date."""
    enriched = Books.open(spark, data_dir, rules).enriched
    return receivables.receivables_aging(enriched, as_of, rules.rates)


@query
def collection_curve(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2025, 12, 31),
    *,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Return the share of each month's order value collected within 0, 7, 30 and 90 days."""
    books = Books.open(spark, data_dir, rules)
    return receivables.collection_curve(
        books.latest_orders, books.original_payments, as_of, rates=rules.rates
    )


@query
def top_debtors_by_country(
    spark: SparkSession,
    data_dir: str,
    count: int = 10,
    *,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Return the customers with the largest outstanding balances in each country."""
    books = Books.open(spark, data_dir, rules)
    gaps = receivables.order_payment_gap(books.enriched, rules.rates)
    return receivables.top_debtors_by_country(gaps, books.customers, count)


@query
def customer_credit_carry(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Carry forward each customer's overpayments as credit against later underpaid orders."""
    enriched = Books.open(spark, data_dir, rules).enriched
    return receivables.carry_forward_customer_credit(enriched, rules.rates)
