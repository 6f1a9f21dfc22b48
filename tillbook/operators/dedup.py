"""Deduplicate records by key, using partial aggregation to reduce rows before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import as_column
from tillbook.functions.money import sum_usd
from tillbook.sources.feeds import ORDERS

# Sort keys for ranking order versions and payment deliveries, in order of precedence.
ORDER_VERSION_COLUMNS = (
    "received_at",
    "order_date",
    "amount",
    "currency",
    "customer_id",
)
PAYMENT_DELIVERY_COLUMNS = ("received_at", "order_id", "paid_amount_usd")


def keep_latest_per_key(
    df: DataFrame, keys: Sequence[str], sequence_col: str, **extra_aggs: Column
) -> DataFrame:
    """Keep the row with the highest `sequence_col` per key; its values must be unique within a key.

    `extra_aggs` are aggregates over all rows of the key, which add columns or replace existing ones.
    """
    latest_aggs = {
        name: F.max_by(as_column(name), sequence_col)
        for name in df.columns
        if name not in keys
    }
    latest_aggs[sequence_col] = F.max(sequence_col)
    return df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in (latest_aggs | extra_aggs).items())
    )


def get_latest_order_versions(
    orders: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Return the most recently received clean row per order id, with its number of `versions`.

    `carry` lists additional columns to keep from that row.
    """
    latest = F.max(F.struct(*ORDER_VERSION_COLUMNS, *carry))
    return (
        orders.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(latest.alias("latest"), F.count("*").alias("versions"))
        .select("order_id", "latest.*", "versions")
        .select(*ORDERS.columns, "received_at", *carry, "versions")
    )


def original_payments(counted_payments: DataFrame) -> DataFrame:
    """Return each payment id's first delivery, number of `copies` and total `delivered_usd`."""
    return (
        counted_payments.filter(F.col("payment_id").isNotNull())
        .groupBy("payment_id")
        .agg(
            F.min(F.struct(*PAYMENT_DELIVERY_COLUMNS)).alias("original"),
            F.count("*").alias("copies"),
            sum_usd("paid_amount_usd").alias("delivered_usd"),
        )
        .select("payment_id", "original.*", "copies", "delivered_usd")
    )


def deduplicate_payments(counted_payments: DataFrame) -> DataFrame:
    """Keep each payment's first delivery. Rows without an id cannot be matched and are all kept."""
    columns = ("payment_id", *PAYMENT_DELIVERY_COLUMNS)
    without_id = counted_payments.filter(F.col("payment_id").isNull())
    return (
        original_payments(counted_payments)
        .select(*columns)
        .union(without_id.select(*columns))
    )
