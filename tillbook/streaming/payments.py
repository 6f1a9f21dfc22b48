"""Streaming jobs over the payment feed."""

from collections.abc import Sequence
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.money import (
    AMOUNT_TYPE,
    USD,
    round_cents,
    sum_usd,
    multiply_usd,
)
from tillbook.operators import cleaning
from tillbook.operators.cleaning import FAILED, PAID, REFUNDED
from tillbook.rules import STANDARD_RULES, Rules
from tillbook.sources.buckets import StaticBucketedTable
from tillbook.sources.feeds import PAYMENTS
from tillbook.sources.scratch import cached
from tillbook.sources.stored import AppendTable, UpsertTable
from tillbook.streaming.job import StreamJob


class PaymentDedup(StreamJob):
    """Deduplicates payment events with no time limit, emitting each when it is first seen.

    Rows are duplicates if they share a non-null payment id and all other cleaned values.
    """

    feeds = (PAYMENTS,)

    @cached_property
    def events(self) -> AppendTable:
        return self._append_table(
            "events",
            f"payment_id string, order_id string, paid_amount {AMOUNT_TYPE}, currency string, "
            "status string",
        )

    def transform(self, raw_payments: DataFrame) -> DataFrame:
        """Return the batch's rows, plus the cumulative row count (`ever`) of each event in it."""
        payments = cleaning.parse_payments(raw_payments, self.rules).select(
            *PAYMENTS.columns
        )
        # A streaming `dropDuplicates` would shuffle every duplicate of an event to one task, while
        # an aggregation combines them map-side first.
        payments_with_id = payments.filter(F.col("payment_id").isNotNull())
        event_counts = payments_with_id.groupBy(*PAYMENTS.columns).agg(
            F.count("*").alias("ever")
        )
        return payments.unionByName(event_counts, allowMissingColumns=True)

    def store(self, batch_id: str, batch_df: DataFrame) -> bool:
        has_id = F.col("payment_id").isNotNull()
        # An event is new if and only if its count in this batch equals its cumulative count.
        is_new = F.count_if(F.col("ever").isNull()) == F.max("ever")
        with cached(batch_df):
            events = (
                batch_df.filter(has_id)
                .groupBy(*PAYMENTS.columns)
                .agg(is_new.alias("is_new"))
            )
            new_events = (
                events.filter("is_new")
                .drop("is_new")
                .union(batch_df.filter(~has_id).drop("ever"))
            )
            return self.events.append(batch_id, new_events)

    def read(self) -> DataFrame:
        return self.events.read()


class PaymentHealth(StreamJob):
    """Counts payment outcomes over a 24-hour window that slides every six hours."""

    feeds = (PAYMENTS,)

    @cached_property
    def windows(self) -> UpsertTable:
        return self._keyed_table(
            "windows",
            "window_start timestamp_ntz, attempts long, paid long, failed long, refunded long, "
            f"paid_usd {USD}",
            "window_start",
        )

    def transform(self, raw_payments: DataFrame) -> DataFrame:
        status = F.col("status")
        return (
            cleaning.parse_payments(raw_payments, self.rules)
            .groupBy(F.window("received_at", "24 hours", "6 hours"))
            .agg(
                F.count("*").alias("attempts"),
                F.count_if(status == PAID).alias("paid"),
                F.count_if(status == FAILED).alias("failed"),
                F.count_if(status == REFUNDED).alias("refunded"),
                sum_usd(F.when(status == PAID, F.col("paid_amount_usd"))).alias(
                    "paid_usd"
                ),
            )
            .withColumn("window_start", F.col("window.start"))
        )

    def store(self, batch_id: str, batch_df: DataFrame) -> bool:
        return self.windows.upsert(batch_id, batch_df)

    def read(self) -> DataFrame:
        return self.windows.read()


class DailyRevenue(StreamJob):
    """Incrementally aggregates revenue by order date and country, however late payments arrive.

    Sums are stored unrounded, so micro-batch boundaries cannot affect the totals.
    """

    feeds = (PAYMENTS,)

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        orders: DataFrame,
        rules: Rules = STANDARD_RULES,
    ):
        """`orders` holds the cleaned orders with country, static for the lifetime of the job."""
        super().__init__(spark, job_dir, rules)
        # Pre-aggregate so that even a hot order id has at most one row per date and country.
        daily_orders = orders.groupBy(
            "order_id", F.col("order_date").alias("date"), "country"
        )
        self.orders = StaticBucketedTable(
            daily_orders.agg(F.count("*").alias("copies")), "order_id", "order-days"
        )
        self.report = self._keyed_table(
            "report",
            f"date date, country string, payment_count long, total_revenue_usd {USD}",
            "date",
            "country",
        )

    def transform(self, raw_payments: DataFrame) -> DataFrame:
        return cleaning.counted_payments(raw_payments, self.rules).select(
            "order_id",
            F.lit(1).alias("payment_count"),
            F.col("paid_amount_usd").alias("total_revenue_usd"),
        )

    def store(self, batch_id: str, batch_df: DataFrame) -> bool:
        def sum_payments(
            df: DataFrame, keys: Sequence[str] = self.report.key
        ) -> DataFrame:
            return df.groupBy(*keys).agg(
                F.sum("payment_count").alias("payment_count"),
                sum_usd("total_revenue_usd").alias("total_revenue_usd"),
            )

        order_totals = self.orders.buckets.align(
            sum_payments(batch_df, ["order_id"])
        ).hint("shuffle_hash")
        order_revenue = self.orders.rows.join(order_totals, "order_id").withColumns(
            {
                "payment_count": F.col("payment_count") * F.col("copies"),
                "total_revenue_usd": multiply_usd("total_revenue_usd", "copies"),
            }
        )
        return self.report.merge(batch_id, sum_payments(order_revenue), sum_payments)

    def read(self) -> DataFrame:
        return self.report.read().withColumn(
            "total_revenue_usd", round_cents("total_revenue_usd")
        )


class RetryBursts(StreamJob):
    """Detects retry bursts: per-order sessions of failed payments at most `gap` apart.

    Sessions below `min_failures` are stored too, since a late failure can extend one or merge two.
    Spark's session windows would need a watermark for that, and would drop data arriving behind it.
    """

    feeds = (PAYMENTS,)

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        rules: Rules = STANDARD_RULES,
        gap: timedelta = timedelta(minutes=30),
        min_failures: int = 3,
    ):
        super().__init__(spark, job_dir, rules)
        self.gap = gap
        self.min_failures = min_failures
        self.runs = self._keyed_table(
            "runs",
            "order_id string, started_at timestamp_ntz, ended_at timestamp_ntz, failures long",
            "order_id",
            "started_at",
            found_by=["order_id"],
        )

    def transform(self, raw_payments: DataFrame) -> DataFrame:
        is_failed_attempt = (F.col("status") == FAILED) & F.col("order_id").isNotNull()
        payments = cleaning.normalize_text(raw_payments)
        return payments.filter(is_failed_attempt).select("order_id", "received_at")

    def store(self, batch_id: str, batch_df: DataFrame) -> bool:
        # Failures in a tumbling window of length `gap` always share a session. Pre-aggregating
        # limits each order to one row per window, however many attempts it has.
        windowed_failures = (
            batch_df.groupBy(
                "order_id",
                F.window("received_at", f"{self.gap.total_seconds()} seconds"),
            )
            .agg(F.min("received_at"), F.max("received_at"), F.count("*"))
            .drop("window")
            .toDF(*self.runs.columns)
        )
        with cached(windowed_failures) as new_intervals:
            bounds = new_intervals.groupBy("order_id").agg(
                (F.min("started_at") - F.lit(self.gap)).alias("from"),
                (F.max("ended_at") + F.lit(self.gap)).alias("to"),
            )
            # Only sessions within `gap` of the order's time range in this batch can change.
            overlaps_batch = (F.col("ended_at") >= F.col("from")) & (
                F.col("started_at") <= F.col("to")
            )
            stored = (
                self.runs.read(bounds).join(bounds, "order_id").filter(overlaps_batch)
            )
            stored = stored.select(*self.runs.columns)
            intervals = stored.withColumn("is_stored", F.lit(True)).unionByName(
                new_intervals.withColumn("is_stored", F.lit(False))
            )
            return self.runs.upsert(
                batch_id, self._join_up(intervals), deleted=~F.col("opens")
            )

    def read(self) -> DataFrame:
        return self.runs.read().filter(F.col("failures") >= self.min_failures)

    def _join_up(self, intervals: DataFrame) -> DataFrame:
        """Return the merged sessions (`opens` is true) and the superseded stored rows to delete."""
        order_window = Window.partitionBy("order_id").orderBy(
            "started_at", F.desc("is_stored")
        )
        preceding_window = order_window.rowsBetween(Window.unboundedPreceding, -1)
        cutoff = F.max("ended_at").over(preceding_window) + F.lit(self.gap)
        session_window = Window.partitionBy("order_id", "run")
        return (
            intervals.withColumn(
                "opens", F.coalesce(F.col("started_at") > cutoff, F.lit(True))
            )
            .withColumn("run", F.count_if("opens").over(order_window))
            .withColumns(
                {
                    "ended_at": F.max("ended_at").over(session_window),
                    "failures": F.sum("failures").over(session_window),
                }
            )
            .filter(F.col("opens") | F.col("is_stored"))
        )
