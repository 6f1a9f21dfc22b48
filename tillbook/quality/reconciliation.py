"""Reconciliation checks that explain missing or double-counted revenue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import month_start
from tillbook.functions.money import (
    FIXED_RATES,
    Rates,
    round_cents,
    rounded_sum,
    sum_usd,
    multiply_usd,
    to_usd,
    zero_if_null,
)
from tillbook.operators.cleaning import PAID, REFUNDED, normalize_text
from tillbook.operators.dedup import deduplicate_payments, original_payments


def unmatched_payments(
    valid_payments: DataFrame, validated_orders: DataFrame
) -> DataFrame:
    """Sum, per order id, the payments left out of reports due to an unknown or rejected order."""
    totals = valid_payments.groupBy("order_id").agg(
        F.count("*").alias("payment_count"),
        sum_usd("paid_amount_usd").alias("total_paid_usd"),
    )
    valid_rows = F.col("valid_rows")
    cause = F.when(valid_rows.isNull(), "unknown_order").when(
        valid_rows == 0, "rejected_order"
    )
    return (
        totals.join(_count_valid_rows_per_order(validated_orders), "order_id", "left")
        .select("order_id", cause.alias("cause"), "payment_count", "total_paid_usd")
        .filter(F.col("cause").isNotNull())
    )


def duplicate_payments(valid_payments: DataFrame) -> DataFrame:
    """Find duplicated successful payments and the USD amount by which they inflate totals."""
    excess = F.col("delivered_usd") - F.col("paid_amount_usd")
    return (
        original_payments(valid_payments)
        .filter(F.col("copies") > 1)
        .select("payment_id", "order_id", "copies", excess.alias("excess_usd"))
    )


def find_double_charges(
    payments: DataFrame, orders: DataFrame, rates: Rates = FIXED_RATES
) -> DataFrame:
    """Find orders paid in full under two or more payment ids. Order ids must be unique.

    Unlike a redelivered payment event, a double charge was actually collected and is owed back,
    net of refunds. Amounts are compared in USD to the cent, so a charge may be in any currency.
    Equal instalments are not reported, since none of them is the full amount.
    """
    status = F.col("status")
    usd = F.col("paid_amount_usd")
    charges = (
        payments.filter((status == PAID) & (usd > 0))
        .groupBy("order_id", round_cents(usd).alias("due_usd"))
        .agg(F.count_distinct("payment_id").alias("charges"))
        .filter(F.col("charges") > 1)
    )
    refunds = (
        deduplicate_payments(payments.filter((status == REFUNDED) & usd.isNotNull()))
        .groupBy("order_id")
        .agg(rounded_sum(usd).alias("refunded_usd"))
    )
    refunded = zero_if_null("refunded_usd").alias("refunded_usd")
    refund_due = F.greatest(
        multiply_usd("due_usd", F.col("charges") - 1) - refunded, F.lit(0)
    )
    output_columns = ("order_id", "customer_id", "amount", "currency", "charges")
    return (
        orders.withColumn("due_usd", round_cents(to_usd("amount", "currency", rates)))
        .join(charges, ["order_id", "due_usd"])
        .join(refunds, "order_id", "left")
        .select(*output_columns, refunded, refund_due.alias("owed_back_usd"))
    )


def find_duplicate_order_ids(orders: DataFrame) -> DataFrame:
    """Find and classify order ids with multiple valid rows, which standard reports overcount.

    The `kind` is `collision` if the rows have different customers, else `amended` if they differ
    in date, amount or currency, else `resent` if they arrived at different times, else `copied`.
    """

    def varies(column: str) -> Column:
        return F.min(column) < F.max(column)

    duplicate_kind = (
        F.when(varies("customer_id"), "collision")
        .when(varies("order_date") | varies("amount") | varies("currency"), "amended")
        .when(varies("received_at"), "resent")
        .otherwise("copied")
    )
    return (
        orders.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            duplicate_kind.alias("kind"),
            F.count("*").alias("row_count"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .filter(F.col("row_count") > 1)
    )


def revenue_reconciliation(
    payments: DataFrame, validated_orders: DataFrame
) -> DataFrame:
    """Reconcile payments received with reported revenue for each payment month.

    Payments for unknown or rejected orders are not reported; payments for a duplicated order are
    reported once per valid order row.
    """
    monthly_payments = (
        payments.filter(
            (F.col("status") == PAID) & F.col("paid_amount_usd").isNotNull()
        )
        .groupBy("order_id", month_start("received_at").alias("month"))
        .agg(sum_usd("paid_amount_usd").alias("usd"))
    )
    usd = F.col("usd")
    valid_rows = F.col("valid_rows")
    return (
        monthly_payments.join(
            _count_valid_rows_per_order(validated_orders), "order_id", "left"
        )
        .groupBy("month", "valid_rows")
        .agg(sum_usd(usd).alias("usd"))
        .groupBy("month")
        .agg(
            sum_usd(usd).alias("received_usd"),
            sum_usd(F.when(valid_rows.isNull(), usd)).alias("no_order_usd"),
            sum_usd(F.when(valid_rows == 0, usd)).alias("rejected_order_usd"),
            sum_usd(F.when(valid_rows > 1, multiply_usd(usd, valid_rows - 1))).alias(
                "repeated_order_usd"
            ),
            sum_usd(multiply_usd(usd, valid_rows)).alias("reported_usd"),
        )
    )


def unknown_customer_orders(
    well_formed_orders: DataFrame, raw_customers: DataFrame, rates: Rates = FIXED_RATES
) -> DataFrame:
    """Find customers whose missing record or country excludes well-formed orders from reports."""
    order_totals = (
        well_formed_orders.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("order_count"),
            F.max("order_date").alias("last_order_date"),
            sum_usd(to_usd("amount", "currency", rates)).alias("amount_usd"),
        )
    )
    by_customer = normalize_text(raw_customers).groupBy("customer_id")
    country_count = F.col("countries")
    cause = F.when(country_count.isNull(), "no_record").when(
        country_count == 0, "no_country"
    )
    return (
        order_totals.join(
            by_customer.agg(F.count("country").alias("countries")),
            "customer_id",
            "left",
        )
        .select(
            "customer_id",
            cause.alias("cause"),
            "order_count",
            "last_order_date",
            "amount_usd",
        )
        .filter(F.col("cause").isNotNull())
    )


def _count_valid_rows_per_order(validated_orders: DataFrame) -> DataFrame:
    valid_rows = F.count_if(F.col("reason").isNull())
    return validated_orders.groupBy("order_id").agg(valid_rows.alias("valid_rows"))
