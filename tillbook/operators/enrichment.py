"""Enrich orders with the customer's country and payment totals.

The joins never fan out, because customers and paid totals have one row per key. For
`hot_keys`, see `lookup_join`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import as_column
from tillbook.functions.money import (
    FIXED_RATES,
    USD,
    Rates,
    round_cents,
    to_usd,
    zero_if_null,
)
from tillbook.operators.joins import HotKeys, lookup_join
from tillbook.sources.feeds import ORDERS

# The published columns of the order fact table.
FACT_COLUMNS = (*ORDERS.columns, "country", "total_paid_usd")

# Salting by order date adds no read cost, as the column is already read for validation.
_SALT_COLUMNS = ("order_date",)


def with_country(
    orders: DataFrame, customers: DataFrame, *, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add the customer's `country` to each order, dropping orders of unknown customers."""
    orders = orders.drop("country")
    countries = customers.select("customer_id", "country")
    joined = lookup_join(
        orders, countries, "customer_id", hot_keys=hot_keys, spread_by=_SALT_COLUMNS
    )
    return joined.select(*map(as_column, orders.columns), "country")


def with_payments(
    orders: DataFrame, paid_totals: DataFrame, *, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add `total_paid_usd` (0 if unpaid) and `is_paid` to each order.

    Unpaid orders are kept so that order counts stay accurate. `is_paid` distinguishes them from
    orders whose payments sum to 0.
    """
    orders = orders.drop("total_paid_usd", "is_paid")
    # The totals grow with the orders, so use a sort-merge join instead of a broadcast. That reuses
    # the aggregation's shuffle and lets orders and payments be parsed in parallel.
    totals = paid_totals.select("order_id", F.col("total_paid_usd").cast(USD)).hint(
        "merge"
    )
    joined = lookup_join(
        orders, totals, "order_id", "left", hot_keys=hot_keys, spread_by=_SALT_COLUMNS
    )
    return joined.select(
        *map(as_column, orders.columns),
        zero_if_null("total_paid_usd").alias("total_paid_usd"),
        F.col("total_paid_usd").isNotNull().alias("is_paid"),
    )


def enrich_orders(
    orders: DataFrame,
    customers: DataFrame,
    paid_totals: DataFrame,
    *,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Build the order fact table: orders of known customers, with country and payment totals."""
    hot_keys = hot_keys or HotKeys(orders, together=["order_id", "customer_id"])
    # Join customers last to leave the orders partitioned by customer, which lets the many
    # per-customer reports aggregate before their shuffle.
    orders_with_payments = with_payments(orders, paid_totals, hot_keys=hot_keys)
    return with_country(orders_with_payments, customers, hot_keys=hot_keys)


def with_balance_due(
    enriched_orders: DataFrame, rates: Rates = FIXED_RATES
) -> DataFrame:
    """Add the unrounded `amount_usd` due and the rounded outstanding balance `gap_usd`.

    A negative balance is an overpayment. `amount_usd` is 0 if the currency has no exchange rate.
    """
    amount_usd = zero_if_null(to_usd("amount", "currency", rates))
    balance_usd = round_cents(F.col("amount_usd") - F.col("total_paid_usd").cast(USD))
    return enriched_orders.withColumn("amount_usd", amount_usd).withColumn(
        "gap_usd", balance_usd
    )
