"""Month-end close: build the receivables ledger, suspense account and customer balances."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.books import Books
from tillbook.functions.dates import month_start
from tillbook.functions.money import USD, sum_usd, to_usd
from tillbook.operators.cleaning import normalize_text
from tillbook.operators.joins import HotKeys, lookup_join
from tillbook.sources import files
from tillbook.sources.scratch import materialize, save_table


def close_months(books: Books, output_dir: str) -> DataFrame:
    """Overwrite `ledger`, `suspense` and `balances` under `receivables/` and return the balances.

    The latest version of each order is billed on its order date. A successful payment is credited
    to the order's customer on the date received, even if that precedes the order date. Unmatched
    payments go to suspense. Payments are not deduplicated, refunds are ignored, and amounts are
    not rounded.
    """
    bills = books.latest_orders.select(
        "customer_id",
        F.col("order_date").alias("day"),
        "order_id",
        to_usd("amount", "currency", books.rules.rates).alias("billed_usd"),
    )
    bills = materialize(bills, "bills")
    receipts = books.receipts.select(
        F.col("received_at").cast("date").alias("day"),
        "order_id",
        "payment_id",
        F.col("paid_amount_usd").alias("paid_usd"),
    )
    hot_keys = HotKeys(normalize_text(books.raw_payments.select("order_id")))
    order_customers = bills.select("order_id", "customer_id")
    receipts = lookup_join(
        receipts, order_customers, "order_id", "left", hot_keys=hot_keys
    )
    receipts = materialize(receipts, "receipts")

    def save(df: DataFrame, table_name: str) -> DataFrame:
        return save_table(df, files.join(output_dir, "receivables", table_name))

    is_matched = F.col("customer_id").isNotNull()
    save(receipts.filter(~is_matched).drop("customer_id"), "suspense")
    entries = bills.unionByName(receipts.filter(is_matched), allowMissingColumns=True)
    return save(monthly_balances(save(entries, "ledger")), "balances")


def monthly_balances(ledger: DataFrame) -> DataFrame:
    """Compute opening balance, billed and paid totals, and closing balance per customer and month.

    Only months with ledger entries are included. A negative balance is a credit. Entries are
    aggregated first, so each window partition has at most one row per month.
    """
    net_change = F.col("billed_usd") - F.col("paid_usd")
    closing = (
        F.sum(net_change)
        .over(Window.partitionBy("customer_id").orderBy("month"))
        .cast(USD)
    )
    return (
        ledger.groupBy("customer_id", month_start("day").alias("month"))
        .agg(
            sum_usd("billed_usd").alias("billed_usd"),
            sum_usd("paid_usd").alias("paid_usd"),
        )
        .withColumn("closing_usd", closing)
        .withColumn("opening_usd", (F.col("closing_usd") - net_change).cast(USD))
        .select(
            "customer_id",
            "month",
            "opening_usd",
            "billed_usd",
            "paid_usd",
            "closing_usd",
        )
    )
