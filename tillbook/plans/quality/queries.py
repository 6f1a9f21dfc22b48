"""Feed data quality and records rejected during cleaning."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.books import Books
from tillbook.functions.dates import parse_date
from tillbook.functions.money import parse_amount
from tillbook.plans.query import resolve_output_folder, query
from tillbook.quality import (
    duplicates,
    orphans,
    outliers,
    profile,
    reconciliation,
    rejects,
)
from tillbook.rules import STANDARD_RULES, Rules
from tillbook.sources.feeds import CUSTOMERS, FEEDS, ORDERS, PAYMENTS
from tillbook.sources.scratch import save_table


@query
def raw_column_profile(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Profile missing, padded, distinct and oversized values in the raw feeds' string columns."""
    books = Books.open(spark, data_dir, rules)
    return profile.profile_columns({feed.table: books.raw(feed) for feed in FEEDS})


@query
def rejected_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Quarantine customer records dropped during cleaning, with their rejection reasons."""
    validated = rejects.validate_customers(
        Books.open(spark, data_dir, rules).raw_customers
    )
    quarantine_dir = resolve_output_folder(spark, output_dir, "rejected_customers")
    return save_table(
        rejects.get_rejected_rows(validated, "kept_line_no"), quarantine_dir
    ).drop("received_at")


@query
def rejected_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Quarantine orders dropped during cleaning, each with the first validation rule it fails."""
    rejected = rejects.get_rejected_rows(
        _validate_orders(Books.open(spark, data_dir, rules))
    )
    return save_table(
        rejected, resolve_output_folder(spark, output_dir, "rejected_orders")
    )


@query
def rejected_payments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Quarantine payment attempts excluded from paid totals, with their rejection reasons."""
    validated = rejects.validate_payments(
        Books.open(spark, data_dir, rules).raw_payments, rules
    )
    rejected = rejects.get_rejected_rows(validated)
    return save_table(
        rejected, resolve_output_folder(spark, output_dir, "rejected_payments")
    )


@query
def daily_intake_quality(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return each feed's acceptance rate and per-rule rejection rates by ingestion date."""
    books = Books.open(spark, data_dir, rules)
    return rejects.daily_intake_quality(
        {
            CUSTOMERS.name: rejects.validate_customers(books.raw_customers),
            ORDERS.name: _validate_orders(books),
            PAYMENTS.name: rejects.validate_payments(books.raw_payments, rules),
        }
    )


@query
def unreadable_value_shapes(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Count unparseable dates and amounts by format pattern, such as `9,9`."""
    books = Books.open(spark, data_dir, rules)
    orders = books.raw_orders
    payments = books.raw_payments
    date_parser = partial(parse_date, forms=rules.date_forms)
    return (
        profile.profile_unparseable_formats(
            ORDERS.table, orders, "order_date", date_parser
        )
        .union(
            profile.profile_unparseable_formats(
                ORDERS.table, orders, "amount", parse_amount
            )
        )
        .union(
            profile.profile_unparseable_formats(
                PAYMENTS.table, payments, "paid_amount", parse_amount
            )
        )
    )


@query
def ambiguous_order_dates(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Find orders whose date parses both day-first and month-first, and flag likely misparses."""
    return profile.ambiguous_order_dates(Books.open(spark, data_dir, rules).raw_orders)


@query
def order_value_by_currency(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return total order value per currency, including currencies with no exchange rate."""
    orders = Books.open(spark, data_dir, rules).raw_orders
    return profile.order_value_by_currency(orders, rules.rates)


@query
def unmatched_payments(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return paid amounts excluded from all reports because the order is unknown or rejected."""
    books = Books.open(spark, data_dir, rules)
    return reconciliation.unmatched_payments(
        books.counted_payments, _validate_orders(books)
    )


@query
def orphan_payment_matches(
    spark: SparkSession,
    data_dir: str,
    hours: int = 72,
    *,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Match each payment with a missing or unknown order id to its most likely unpaid order."""
    books = Books.open(spark, data_dir, rules)
    orphan_payments = orphans.find_orphan_payments(books.receipts, books.raw_orders)
    unpaid_orders = books.latest_orders.join(books.paid_totals, "order_id", "left_anti")
    return orphans.match_orphans(orphan_payments, unpaid_orders, timedelta(hours=hours))


@query
def duplicate_payments(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Find duplicate records of successful payments and the USD by which they inflate totals."""
    return reconciliation.duplicate_payments(
        Books.open(spark, data_dir, rules).counted_payments
    )


@query
def double_charges(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Find orders charged in full more than once, with the refund due in USD."""
    books = Books.open(spark, data_dir, rules)
    return reconciliation.find_double_charges(
        books.payments, books.latest_orders, rules.rates
    )


@query
def repeated_order_ids(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Find duplicate order ids that reports overcount: copied, re-sent, amended or colliding."""
    return reconciliation.find_duplicate_order_ids(
        Books.open(spark, data_dir, rules).orders
    )


@query
def revenue_reconciliation(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Reconcile receipts with reported revenue per payment month, itemizing the differences."""
    books = Books.open(spark, data_dir, rules)
    return reconciliation.revenue_reconciliation(
        books.payments, _validate_orders(books)
    )


@query
def unknown_customer_orders(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Find customers whose missing record or country excludes well-formed orders from reports."""
    books = Books.open(spark, data_dir, rules)
    return reconciliation.unknown_customer_orders(
        books.well_formed_orders, books.raw_customers, rules.rates
    )


@query
def order_amount_outliers(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Find order amount outliers within each country, such as amounts missing a decimal point."""
    orders = Books.open(spark, data_dir, rules).orders_with_country
    return outliers.find_order_amount_outliers(orders, rates=rules.rates)


@query
def similar_customer_names(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Find pairs of customer names at edit distance 1 within the same country."""
    return duplicates.find_similar_names(Books.open(spark, data_dir, rules).customers)


@query
def customer_identity_clusters(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Cluster likely duplicate accounts by transitively matching id and name variants."""
    return duplicates.cluster_duplicate_accounts(
        Books.open(spark, data_dir, rules).customers
    )


def _validate_orders(books: Books) -> DataFrame:
    return rejects.validate_orders(books.raw_orders, books.customers, books.rules)
