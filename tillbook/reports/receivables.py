"""Accounts receivable reports, based on the gap between order amounts and payments."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import month_start
from tillbook.functions.money import (
    FIXED_RATES,
    Rates,
    percent,
    rounded_sum,
    sum_usd,
    to_usd,
)
from tillbook.operators.enrichment import with_balance_due
from tillbook.operators.ordering import top_n_per_group


def order_payment_gap(enriched: DataFrame, rates: Rates = FIXED_RATES) -> DataFrame:
    """Return each order's amount minus its total paid, in USD; positive means underpaid."""
    return with_balance_due(enriched, rates).select(
        "order_id", "customer_id", "amount_usd", "total_paid_usd", "gap_usd"
    )


def top_underpaid_orders(payment_gaps: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `order_payment_gap` rows with the largest gaps, breaking ties by ascending ids."""
    return payment_gaps.orderBy(
        F.desc("gap_usd"), F.asc_nulls_last("order_id"), "customer_id", "amount_usd"
    ).limit(top_n)


def settlement_summary(enriched: DataFrame, rates: Rates = FIXED_RATES) -> DataFrame:
    """Count and total unpaid, underpaid, settled and overpaid orders per month and country."""
    gap = F.col("gap_usd")
    state = (
        F.when(~F.col("is_paid"), "unpaid")
        .when(gap > 0, "underpaid")
        .when(gap < 0, "overpaid")
        .otherwise("settled")
    )
    return (
        with_balance_due(enriched, rates)
        .groupBy(
            month_start("order_date").alias("month"), "country", state.alias("state")
        )
        .agg(
            F.count("*").alias("order_count"),
            rounded_sum("amount_usd").alias("due_usd"),
            rounded_sum("total_paid_usd").alias("paid_usd"),
        )
    )


def receivables_aging(
    enriched: DataFrame, as_of: date, rates: Rates = FIXED_RATES
) -> DataFrame:
    """Sum outstanding amounts by country and 30-day order age band, excluding overpayments."""
    age_days = F.datediff(F.lit(as_of), "order_date")
    age_band = (
        F.when(age_days < 0, "future")
        .when(age_days <= 30, "0-30")
        .when(age_days <= 60, "31-60")
        .when(age_days <= 90, "61-90")
        .otherwise("91+")
    )
    return (
        with_balance_due(enriched, rates)
        .filter(F.col("gap_usd") > 0)
        .groupBy("country", age_band.alias("age_band"))
        .agg(
            F.count("*").alias("order_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            F.sum("gap_usd").alias("outstanding_usd"),
        )
    )


def collection_curve(
    orders: DataFrame,
    payments: DataFrame,
    as_of: date,
    horizon_days: Sequence[int] = (0, 7, 30, 90),
    rates: Rates = FIXED_RATES,
) -> DataFrame:
    """Compute the percentage of the amount due collected within each horizon, per order month.

    Horizons are in days since the order date. The curve shows how long a day's revenue takes to
    become final. A percentage is null unless its horizon has elapsed by `as_of` for the last day
    of the month; `paid_so_far_pct` is the percentage collected by `as_of`.

    `orders` must have unique ids, and `payments` must hold only those that count toward revenue.
    Payments are pre-aggregated to one row per order and day, which bounds the join fan-out.
    """
    daily_payments = (
        payments.groupBy("order_id", F.col("received_at").cast("date").alias("paid_on"))
        .agg(sum_usd("paid_amount_usd").alias("usd"))
        .filter(F.col("paid_on") <= as_of)
    )
    days_to_pay = F.datediff("paid_on", "order_date")
    usd = F.col("usd")
    horizons = {f"paid_{days}d": days for days in horizon_days}
    paid_amounts = {
        name: F.when(days_to_pay <= days, usd) for name, days in horizons.items()
    }
    paid_amounts["paid_so_far"] = usd
    shares = {name: percent(name, "due_usd") for name in paid_amounts}
    for name, days in horizons.items():
        shares[name] = F.when(
            F.datediff(F.lit(as_of), F.last_day("month")) >= days, shares[name]
        )
    return (
        orders.select(
            "order_id", "order_date", to_usd("amount", "currency", rates).alias("due")
        )
        .join(daily_payments, "order_id", "left")
        .groupBy("order_id", "order_date", "due")
        .agg(*(sum_usd(value).alias(name) for name, value in paid_amounts.items()))
        .groupBy(month_start("order_date").alias("month"))
        .agg(
            F.count("*").alias("order_count"),
            rounded_sum("due").alias("due_usd"),
            *(rounded_sum(name).alias(name) for name in paid_amounts),
        )
        .withColumns({f"{name}_pct": share for name, share in shares.items()})
        .drop(*paid_amounts)
    )


def top_debtors_by_country(
    payment_gaps: DataFrame, customers: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each country's customers with the highest positive balance, net of overpayments."""
    balances = (
        payment_gaps.groupBy("customer_id")
        .agg(
            F.sum("gap_usd").alias("balance_usd"),
            F.count_if(F.col("gap_usd") > 0).alias("open_orders"),
        )
        .filter(F.col("balance_usd") > 0)
        .join(customers.select("customer_id", "name", "country"), "customer_id")
    )
    sort_keys = [F.desc("balance_usd"), "customer_id"]
    return top_n_per_group(balances, ["country"], sort_keys, top_n, "place").select(
        "country", "place", "customer_id", "name", "balance_usd", "open_orders"
    )


def carry_forward_customer_credit(
    enriched: DataFrame, rates: Rates = FIXED_RATES
) -> DataFrame:
    """Carry each customer's overpayments forward, day by day, against later underpaid orders.

    Credit is never applied to earlier debt. Cumulative uncovered debt is therefore the peak of
    the running balance, and available credit is the drop from that peak. This closed form avoids
    iterating over each customer's order dates.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    preceding_window = customer_window.rowsBetween(Window.unboundedPreceding, -1)
    balance = F.col("balance")
    earlier_peak = F.col("earlier_peak")
    return (
        with_balance_due(enriched, rates)
        .groupBy("customer_id", "order_date")
        .agg(F.sum("gap_usd").alias("day_gap_usd"))
        .withColumn("balance", F.sum("day_gap_usd").over(customer_window))
        .withColumn(
            "earlier_peak", F.greatest(F.max(balance).over(preceding_window), F.lit(0))
        )
        .select(
            "customer_id",
            "order_date",
            "day_gap_usd",
            F.greatest(earlier_peak - balance, F.lit(0)).alias("credit_usd"),
            F.greatest(balance - earlier_peak, F.lit(0)).alias("uncovered_usd"),
        )
    )
