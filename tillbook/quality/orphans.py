"""Match orphan payments (those with no known order) to their most likely unpaid orders.

To avoid a pairwise join, each side is aggregated to one row per price and timestamp. On that
timeline, the best match is the nearest preceding or following one. The timeline is partitioned
into overlapping periods, which bounds task size even if most orders have the same price.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import timestamp_ntz_literal
from tillbook.functions.money import zero_if_null
from tillbook.operators.cleaning import normalize_text
from tillbook.operators.joins import lookup_join
from tillbook.sources.scratch import materialize

_PRICE_KEY = ("currency", "amount")
_PRICE_TIME_KEY = (*_PRICE_KEY, "at")
_TOLERANCES_PER_PERIOD = 4


def find_orphan_payments(receipts: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Return, per payment id, the earliest receipt whose order id is null or not in the feed."""
    known_ids = normalize_text(raw_orders.select("order_id")).distinct()
    first_receipt = F.min(
        F.struct("received_at", "currency", "paid_amount", "paid_amount_usd")
    )
    return (
        lookup_join(
            receipts.dropna(subset="payment_id"), known_ids, "order_id", "left_anti"
        )
        .groupBy("payment_id")
        .agg(first_receipt.alias("first"))
        .select("payment_id", "first.*")
    )


def match_orphans(
    orphans: DataFrame,
    open_orders: DataFrame,
    tolerance: timedelta = timedelta(hours=72),
) -> DataFrame:
    """Return each orphan payment with its `candidates` count and any matched order and customer.

    A candidate order has the same currency and amount, and arrived at most `tolerance` before or
    after the payment. Each side ranks the other by time difference, breaking ties by smaller id.
    Only mutual best matches are kept, so no order is matched twice.
    """
    tolerance_us = tolerance // timedelta(microseconds=1)
    epoch_seconds = (
        F.col("received_at") - timestamp_ntz_literal(date(1970, 1, 1))
    ).cast("decimal(20,6)")
    epoch_us = (epoch_seconds * 1_000_000).cast("long")
    orphans = orphans.withColumns({"amount": F.col("paid_amount"), "at": epoch_us})
    orphans = materialize(orphans, "orphans")

    first_order = F.min(F.struct(F.col("order_id").alias("id"), "customer_id")).alias(
        "order"
    )
    first_payment = F.struct(F.min("payment_id").alias("id")).alias("payment")
    timeline = (
        open_orders.groupBy(*_PRICE_KEY, epoch_us.alias("at"))
        .agg(first_order, F.count("*").alias("orders"))
        .join(
            orphans.groupBy(*_PRICE_TIME_KEY).agg(first_payment),
            list(_PRICE_TIME_KEY),
            "full",
        )
    )
    mutual_match = F.when(
        F.col("choice.prefers") == F.col("payment_id"), F.col("choice")
    )
    return lookup_join(
        orphans, _find_best_matches(timeline, tolerance_us), _PRICE_TIME_KEY
    ).select(
        "payment_id",
        F.col("paid_amount_usd").alias("paid_usd"),
        "candidates",
        mutual_match["id"].alias("order_id"),
        mutual_match["customer_id"].alias("customer_id"),
    )


def _find_best_matches(timeline: DataFrame, tolerance_us: int) -> DataFrame:
    """Find the `candidates` count and nearest order (`choice`) per payment price and timestamp.

    `choice.prefers` is the id of the payment nearest to that order.
    """
    ts = F.col("at")
    period_length = _TOLERANCES_PER_PERIOD * tolerance_us + 1

    def get_period(timestamp: Column) -> Column:
        return F.call_function("div", timestamp, F.lit(period_length))

    period_window = Window.partitionBy(*_PRICE_KEY, "period")

    def find_nearest(column: str) -> Column:
        neighbors = []
        for sort_order in ts.asc(), ts.desc():
            frame = period_window.orderBy(sort_order).rowsBetween(
                Window.unboundedPreceding, 0
            )
            event = F.when(F.isnotnull(column), F.struct(ts, column))
            last_event = F.last(event, ignorenulls=True).over(frame)
            gap = F.abs(ts - last_event["at"])
            neighbor = F.struct(gap.alias("gap"), last_event[column].alias(column))
            neighbors.append(F.when(gap <= tolerance_us, neighbor))
        return F.least(*neighbors)[column]

    def count_orders_up_to(offset: int) -> Column:
        frame = period_window.orderBy(ts).rangeBetween(
            Window.unboundedPreceding, offset
        )
        return zero_if_null(F.sum("orders").over(frame))

    # Two payments competing for the same order can be up to twice the tolerance apart.
    periods = F.sequence(
        get_period(ts - 2 * tolerance_us), get_period(ts + 2 * tolerance_us)
    )
    candidate_count = count_orders_up_to(tolerance_us) - count_orders_up_to(
        -tolerance_us - 1
    )
    return (
        timeline.withColumn("period", F.explode(periods))
        .withColumns({"suitor": find_nearest("payment"), "candidates": candidate_count})
        .withColumn("order", F.col("order").withField("prefers", F.col("suitor.id")))
        .withColumn("choice", find_nearest("order"))
        .filter(F.isnotnull("payment") & (F.col("period") == get_period(ts)))
        .select(*_PRICE_TIME_KEY, "candidates", "choice")
    )
