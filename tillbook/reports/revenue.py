"""Revenue by day, country, weekday and currency."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import WEEKDAYS, month_start
from tillbook.functions.money import (
    percent,
    round_cents,
    rounded_mean,
    rounded_sum,
    sum_amount,
    sum_usd,
)
from tillbook.operators.cleaning import PAID, REFUNDED
from tillbook.operators.joins import HotKeys, as_of_join, lookup_join
from tillbook.sources.scratch import materialize

SUBTOTAL_LABEL = "all"


def daily_revenue_by_country(enriched: DataFrame) -> DataFrame:
    """Aggregate order count and revenue by order date and customer country."""
    return enriched.groupBy(F.col("order_date").alias("date"), "country").agg(
        *_revenue_aggregates()
    )


def country_metrics(enriched: DataFrame) -> DataFrame:
    """Compute mean order revenue and total revenue per country."""
    return enriched.groupBy("country").agg(
        rounded_mean("total_paid_usd").alias("avg_order_revenue_usd"),
        rounded_sum("total_paid_usd").alias("total_revenue_usd"),
    )


def revenue_by_weekday(enriched: DataFrame) -> DataFrame:
    """Aggregate order count and revenue for each weekday with orders, sorted Monday to Sunday."""
    return (
        enriched.groupBy(F.weekday("order_date").alias("weekday"))
        .agg(*_revenue_aggregates())
        .orderBy("weekday")
        .withColumn("weekday", F.lit(list(WEEKDAYS))[F.col("weekday")])
    )


def revenue_by_currency(enriched: DataFrame) -> DataFrame:
    """Aggregate order count, revenue, unconverted amount and revenue share by order currency.

    Shares are computed from the rounded totals, and are all 0 unless overall revenue is positive.
    """
    grand_total = F.sum("total_revenue_usd").over(Window.partitionBy())
    share = F.when(
        F.col("overall") > 0, percent("total_revenue_usd", "overall")
    ).otherwise(0)
    return (
        enriched.groupBy("currency")
        .agg(
            *_revenue_aggregates(),
            round_cents(sum_amount("amount")).alias("total_amount_original")
        )
        .withColumn("overall", grand_total)
        .withColumn("pct_of_total_revenue", share)
        .drop("overall")
    )


def revenue_cube(enriched: DataFrame) -> DataFrame:
    """Build a cube of order count, distinct customers and revenue by month, country and currency.

    Rolled-up dimensions are labeled `all`. Each customer has one country, so customer counts are
    additive across countries, and only month and currency need subtotals at the customer grain.
    """
    month = F.substring(F.col("order_date").cast("string"), 1, len("yyyy-MM"))
    sum_exprs = (
        F.sum("total_orders").alias("total_orders"),
        sum_usd("revenue").alias("revenue"),
    )
    by_customer = enriched.groupBy(
        "customer_id", month.alias("month"), "country", "currency"
    ).agg(
        F.count("order_id").alias("total_orders"),
        sum_usd("total_paid_usd").alias("revenue"),
    )
    by_country = (
        _with_subtotals(by_customer, "month", "currency")
        .groupBy("customer_id", "month", "country", "currency")
        .agg(*sum_exprs)
        .groupBy("month", "country", "currency")
        .agg(*sum_exprs, F.count("*").alias("customer_count"))
    )
    return (
        _with_subtotals(by_country, "country")
        .groupBy("month", "country", "currency")
        .agg(
            F.sum("total_orders").alias("total_orders"),
            F.sum("customer_count").alias("customer_count"),
            rounded_sum("revenue").alias("total_revenue_usd"),
        )
    )


def net_revenue_after_refunds(
    orders: DataFrame, payments: DataFrame, *, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Compute gross, refunded and net revenue per month and country.

    `payments` must already be parsed. A refund is attributed to its order's month and is included
    even if the order has no successful payment.
    """
    status = F.col("status")
    usd = F.col("paid_amount_usd")
    payment_totals = (
        payments.filter(status.isin(PAID, REFUNDED) & usd.isNotNull())
        .groupBy("order_id")
        .agg(
            F.sum(F.when(status == PAID, usd)).alias("paid"),
            F.sum(F.when(status == REFUNDED, usd)).alias("refund"),
        )
    )
    return (
        lookup_join(orders, payment_totals, "order_id", "left", hot_keys=hot_keys)
        .groupBy(month_start("order_date").alias("month"), "country")
        .agg(
            F.count("refund").alias("refunded_orders"),
            rounded_sum("paid").alias("gross_usd"),
            rounded_sum("refund").alias("refunded_usd"),
            round_cents(sum_usd("paid") - sum_usd("refund")).alias("net_usd"),
        )
    )


def revenue_by_country_at_order_time(
    enriched: DataFrame, customer_records: DataFrame
) -> DataFrame:
    """Aggregate revenue by the customer's country at order time and their current country.

    The country at order time comes from the latest record received on or before the order date,
    falling back to the customer's earliest record if none had been received yet.
    """
    record = F.struct("line_no", "country")
    daily_records = customer_records.groupBy(
        "customer_id", F.col("received_at").cast("date").alias("order_date")
    ).agg(F.max(record).alias("newest"), F.min(record).alias("oldest"))
    daily_records = materialize(daily_records, "customer-arrivals")
    first_records = daily_records.groupBy("customer_id").agg(
        F.min("oldest").alias("oldest")
    )
    daily_orders = enriched.groupBy("customer_id", "order_date", "country").agg(
        F.count("*").alias("order_count"), sum_usd("total_paid_usd").alias("revenue")
    )
    return (
        as_of_join(daily_orders, daily_records, "customer_id", "order_date", "newest")
        .join(first_records, "customer_id")
        .groupBy(
            F.coalesce("newest.country", "oldest.country").alias("country_then"),
            F.col("country").alias("country_now"),
        )
        .agg(
            F.sum("order_count").alias("order_count"),
            rounded_sum("revenue").alias("total_revenue_usd"),
        )
    )


def _revenue_aggregates() -> tuple[Column, Column]:
    return (
        F.count("order_id").alias("total_orders"),
        rounded_sum("total_paid_usd").alias("total_revenue_usd"),
    )


def _with_subtotals(df: DataFrame, *dimensions: str) -> DataFrame:
    for dimension in dimensions:
        df = df.withColumn(
            dimension, F.explode(F.array(dimension, F.lit(SUBTOTAL_LABEL)))
        )
    return df
