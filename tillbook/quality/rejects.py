"""Rows rejected during cleaning, each with the first check it fails.

The `validate_` functions return every row with its cleaned values, the original record in the
`raw` struct, and a rejection `reason` that is null if cleaning keeps the row. They reuse the
cleaning checks, so the two cannot drift apart.
"""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.checks import first_failure
from tillbook.functions.money import percent
from tillbook.operators import cleaning
from tillbook.operators.joins import HotKeys, lookup_join
from tillbook.rules import STANDARD_RULES, Rules


def validate_customers(raw_customers: DataFrame) -> DataFrame:
    """Validate customer records; `kept_line_no` identifies each id's latest valid record."""
    latest_lines = (
        cleaning.get_valid_customer_records(raw_customers)
        .groupBy("customer_id")
        .agg(F.max("line_no").alias("kept_line_no"))
    )
    records = cleaning.normalize_text(_with_raw_copy(raw_customers))
    is_latest = F.col("line_no").eqNullSafe(F.col("kept_line_no"))
    reason = first_failure({**cleaning.customer_checks(), "superseded": is_latest})
    joined = lookup_join(
        records, latest_lines, "customer_id", "left", spread_by=["line_no"]
    )
    return joined.withColumn("reason", reason)


def validate_orders(
    raw_orders: DataFrame,
    customers: DataFrame,
    rules: Rules = STANDARD_RULES,
    *,
    bucketed: bool = False,
) -> DataFrame:
    """Validate order rows against the rules and the cleaned `customers`; see `lookup_join`."""
    known_customers = customers.select("customer_id", F.lit(True).alias("_known"))
    orders = cleaning.parse_orders(_with_raw_copy(raw_orders), rules)
    hot_keys = HotKeys(cleaning.normalize_text(raw_orders.select("customer_id")))
    checks = {**cleaning.order_checks(rules), "unknown_customer": F.isnotnull("_known")}
    join = partial(
        lookup_join, hot_keys=hot_keys, spread_by=["order_date"], bucketed=bucketed
    )
    joined = join(orders, known_customers, "customer_id", "left")
    return joined.withColumn("reason", first_failure(checks)).drop("_known")


def validate_payments(
    raw_payments: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Validate payment attempts; an attempt is valid if it counts towards the paid totals."""
    payments = cleaning.parse_payments(_with_raw_copy(raw_payments), rules)
    return payments.withColumn("reason", first_failure(cleaning.payment_checks(rules)))


def get_rejected_rows(validated: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the raw values of rejected rows, with their `reason` and any `extra_columns`."""
    return validated.filter(F.col("reason").isNotNull()).select(
        "raw.*", "reason", *extra_columns
    )


def daily_intake_quality(validated_feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the share of rows accepted, and rejected by each rule, per feed and received date."""
    outcomes = [
        validated.select(
            F.lit(feed).alias("feed"),
            F.col("received_at").cast("date").alias("received_date"),
            F.coalesce("reason", F.lit("kept")).alias("outcome"),
        )
        for feed, validated in validated_feeds.items()
    ]
    return (
        reduce(DataFrame.union, outcomes)
        .groupBy("feed", "received_date", "outcome")
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "arrived",
            F.sum("row_count").over(Window.partitionBy("feed", "received_date")),
        )
        .withColumn("share_pct", percent("row_count", "arrived"))
        .drop("arrived")
    )


def _with_raw_copy(df: DataFrame) -> DataFrame:
    return df.withColumn("raw", F.struct("*"))
