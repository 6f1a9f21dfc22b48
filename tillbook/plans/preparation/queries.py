"""Clean the feeds and join them into the order fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.books import Books
from tillbook.operators import cleaning, dedup
from tillbook.operators.enrichment import FACT_COLUMNS
from tillbook.plans.query import query
from tillbook.quality import profile
from tillbook.rules import STANDARD_RULES, Rules
from tillbook.sources.feeds import CUSTOMERS, ORDERS, PAYMENTS


@query
def trim_text(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Trim strings in customer records and convert blanks to null, without dropping any rows."""
    return cleaning.trim_text(Books.open(spark, data_dir, rules).raw_customers).select(
        "line_no", *CUSTOMERS.columns
    )


@query
def normalize_codes(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Count the raw variants of each normalized country, currency and status code."""
    books = Books.open(spark, data_dir, rules)
    return (
        profile.count_code_variants(CUSTOMERS.table, books.raw_customers, ["country"])
        .union(
            profile.count_code_variants(ORDERS.table, books.raw_orders, ["currency"])
        )
        .union(
            profile.count_code_variants(
                PAYMENTS.table, books.raw_payments, ["currency", "status"]
            )
        )
    )


@query
def normalize_dates(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return each order's raw and parsed date, with the format that matched."""
    return profile.compare_parsed_dates(
        Books.open(spark, data_dir, rules).raw_orders, rules.date_forms
    )


@query
def coerce_amounts(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return each raw order and payment amount with its parsed value (null if unparseable)."""
    books = Books.open(spark, data_dir, rules)
    return profile.compare_parsed_amounts(books.raw_orders, books.raw_payments)


@query
def convert_to_usd(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return all convertible payment attempts, of any status, with USD amounts at fixed rates."""
    return (
        Books.open(spark, data_dir, rules)
        .payments.filter(F.col("paid_amount_usd").isNotNull())
        .select(
            "payment_id",
            "order_id",
            "status",
            "currency",
            "paid_amount",
            "paid_amount_usd",
        )
    )


@query
def dedup_keep_last(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return the latest record and record count per customer id, even if the country is null."""
    records = cleaning.normalize_text(Books.open(spark, data_dir, rules).raw_customers)
    records_with_id = records.select(*CUSTOMERS.columns, "line_no").dropna(
        subset="customer_id"
    )
    return dedup.keep_latest_per_key(
        records_with_id, ["customer_id"], "line_no", records=F.count("*")
    )


@query
def orders_with_known_customer(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return all order rows, valid or not, whose customer is in the customer master."""
    books = Books.open(spark, data_dir, rules)
    orders = cleaning.normalize_text(books.raw_orders.select(*ORDERS.columns))
    return cleaning.filter_known_customer_orders(orders, books.customers)


@query
def clean_customers(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return the customer master: each customer's latest record with a non-null country."""
    return Books.open(spark, data_dir, rules).customers.select(*CUSTOMERS.columns)


@query
def clean_orders(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """The orders with a valid date, amount, currency and customer, typed and normalized."""
    return Books.open(spark, data_dir, rules).orders.select(*ORDERS.columns)


@query
def latest_order_versions(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Deduplicate re-sent and amended orders, keeping the latest valid version of each."""
    return dedup.get_latest_order_versions(Books.open(spark, data_dir, rules).orders)


@query
def paid_totals(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return the USD total of successful payments for each order id."""
    return Books.open(spark, data_dir, rules).paid_totals


@query
def enriched_orders(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return the order fact table: valid orders with customer country and USD amount paid."""
    return Books.open(spark, data_dir, rules).enriched.select(*FACT_COLUMNS)
