"""Payment health reports: success rates, failure recovery and currency mix.

Attempts are aggregated per order before any join, so an order with millions of them is cheap.
For `hot_keys`, see `lookup_join`.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import month_start, seconds_between
from tillbook.functions.money import (
    AMOUNT_SUM_TYPE,
    FIXED_RATES,
    RATE_TYPE,
    Rates,
    percent,
    get_usd_rate,
    round_cents,
    sum_amount,
    zero_if_null,
)
from tillbook.functions.text import clean_code
from tillbook.operators.cleaning import FAILED, PAID, parse_payments
from tillbook.operators.joins import HotKeys, as_of_join, lookup_join
from tillbook.rules import STANDARD_RULES, Rules
from tillbook.sources.scratch import materialize


def payment_rate(enriched: DataFrame) -> DataFrame:
    """Return one row with the percentage of orders paid in any amount, based on `is_paid`."""
    return enriched.agg(
        F.count("*").alias("total_orders"), F.count_if("is_paid").alias("paid_orders")
    ).withColumn(
        "payment_rate_pct", zero_if_null(percent("paid_orders", "total_orders"))
    )


def attempts_per_status(
    raw_payments: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Count `attempts` and sum `paid_amount_usd`, where present, per order id and status.

    Blank statuses are grouped under the empty string; rows with a null status are dropped.
    """
    return (
        parse_payments(raw_payments.filter(F.col("status").isNotNull()), rules)
        .groupBy("order_id", F.coalesce("status", F.lit("")).alias("status"))
        .agg(
            F.count("*").alias("attempts"),
            F.sum("paid_amount_usd").alias("paid_amount_usd"),
        )
    )


def payment_status_breakdown(raw_payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Count payment attempts per order date and status, regardless of amount or currency."""
    null_string = F.lit(None).cast("string")
    without_amounts = raw_payments.withColumns(
        {"paid_amount": null_string, "currency": null_string}
    )
    return attempts_by_order_date(attempts_per_status(without_amounts), orders)


def attempts_by_order_date(attempts: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate the output of `attempts_per_status` by order date and status.

    An attempt counts once per matching order row, including duplicates. The pre-aggregated counts
    are multiplied to avoid join fan-out.
    """
    return (
        orders.groupBy(F.col("order_id").cast("string").alias("order_id"), "order_date")
        .agg(F.count("*").alias("copies"))
        .join(attempts.hint("merge"), "order_id")
        .groupBy("order_date", "status")
        .agg(F.sum(F.col("copies") * F.col("attempts")).alias("count"))
    )


def payment_failure_spikes(
    status_breakdown: DataFrame, baseline_days: int = 28, threshold: float = 3.0
) -> DataFrame:
    """Flag order dates whose failure rate spikes above that of the preceding calendar days.

    The score is the binomial z-score of the day's failed attempts under that baseline rate.
    """
    attempts = F.col("attempts")
    failed = F.col("failed")
    rate = F.col("baseline_rate")
    epoch_day = F.unix_date(F.col("order_date").cast("date"))
    window = Window.orderBy(epoch_day).rangeBetween(-baseline_days, -1)
    z_score = F.try_divide(
        failed - attempts * rate, F.sqrt(attempts * rate * (1 - rate))
    )
    failures = F.when(F.col("status") == FAILED, F.col("count")).otherwise(0)
    return (
        status_breakdown.groupBy("order_date")
        .agg(F.sum("count").alias("attempts"), F.sum(failures).alias("failed"))
        .withColumn(
            "baseline_rate", F.sum(failed).over(window) / F.sum(attempts).over(window)
        )
        .withColumn("z_score", z_score)
        .withColumn("spike", (F.bround("z_score", 6) > threshold).eqNullSafe(True))
    )


def payment_currency_mix(
    successful_payments: DataFrame,
    orders: DataFrame,
    rates: Rates = FIXED_RATES,
    *,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Aggregate payment counts and amounts by order currency and payment currency."""
    payment_totals = successful_payments.groupBy(
        "order_id", F.col("currency").alias("payment_currency")
    ).agg(F.count("*").alias("payments"), sum_amount("paid_amount").alias("paid"))
    order_currencies = orders.select(
        "order_id", F.col("currency").alias("order_currency")
    )
    total = F.sum("paid").cast(AMOUNT_SUM_TYPE)
    return (
        lookup_join(order_currencies, payment_totals, "order_id", hot_keys=hot_keys)
        .groupBy("order_currency", "payment_currency")
        .agg(
            F.sum("payments").alias("payment_count"),
            round_cents(total).alias("paid_original"),
            round_cents(total * get_usd_rate("payment_currency", rates)).alias(
                "paid_usd"
            ),
        )
    )


def payment_retry_recovery(payments: DataFrame) -> DataFrame:
    """Report whether and how soon a retry succeeded for each order with a failed attempt.

    `payments` must be normalized attempts. Each metric is a min or count that depends only on the
    previous aggregate, which avoids sorting all of an order's attempts in one partition.
    """
    received_at = F.col("received_at")
    outcomes = payments.filter(F.col("status").isin(FAILED, PAID))
    outcomes = materialize(
        outcomes.select("order_id", "status", received_at).dropna(), "outcomes"
    )
    skew_join = partial(
        lookup_join, hot_keys=HotKeys(outcomes), spread_by=["received_at"]
    )
    failures = outcomes.filter(F.col("status") == FAILED)
    successes = outcomes.filter(F.col("status") == PAID)

    first_failures = failures.groupBy("order_id").agg(
        F.min(received_at).alias("first_failed_at")
    )
    recoveries = (
        skew_join(successes, first_failures, "order_id")
        .filter(received_at >= F.col("first_failed_at"))
        .groupBy("order_id")
        .agg(F.min(received_at).alias("recovered_at"))
    )
    return (
        skew_join(failures, recoveries, "order_id", "left")
        .groupBy("order_id")
        .agg(
            F.min(received_at).alias("first_failed_at"),
            F.min("recovered_at").alias("recovered_at"),
            F.count_if(received_at <= F.coalesce("recovered_at", received_at)).alias(
                "failed_attempts"
            ),
        )
        .withColumn(
            "seconds_to_recover", seconds_between("first_failed_at", "recovered_at")
        )
    )


def payments_at_dated_rates(
    payments: DataFrame, quotes: DataFrame, rates: Rates = FIXED_RATES
) -> DataFrame:
    """Sum successful payments in USD per month and currency, at daily market and fixed rates.

    The market rate is the last positive quote published for the latest quote date on or before
    the day the payment was received. Payments without one are counted as unquoted.
    """
    currency = F.col("currency")
    daily_payments = (
        payments.filter(F.col("status") == PAID)
        .dropna(subset=["paid_amount", "currency"])
        .groupBy(currency, F.col("received_at").cast("date").alias("day"))
        .agg(F.count("*").alias("payments"), sum_amount("paid_amount").alias("paid"))
    )
    daily_quotes = (
        quotes.filter(F.col("usd_per_unit") > 0)
        .groupBy(
            clean_code("currency").alias("currency"), F.col("quote_date").alias("day")
        )
        .agg(F.max(F.struct("quote_date", "quote_id", "usd_per_unit")).alias("quote"))
    )
    market_rate = (
        F.when(currency == "USD", 1)
        .otherwise(F.col("quote.usd_per_unit"))
        .cast(RATE_TYPE)
    )
    unquoted_count = F.when(market_rate.isNull(), F.col("payments")).otherwise(0)
    return (
        as_of_join(daily_payments, daily_quotes, "currency", "day", "quote")
        .groupBy(month_start("day").alias("month"), currency)
        .agg(
            F.sum("payments").alias("payment_count"),
            F.sum(unquoted_count).alias("unquoted_count"),
            round_cents(F.sum(F.col("paid") * market_rate)).alias("market_usd"),
            round_cents(F.sum(F.col("paid") * get_usd_rate(currency, rates))).alias(
                "fixed_usd"
            ),
        )
    )
