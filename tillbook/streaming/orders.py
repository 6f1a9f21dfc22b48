"""Streaming jobs for order ingestion, order balances and unpaid order alerts."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import timestamp_ntz_literal
from tillbook.functions.money import (
    AMOUNT_TYPE,
    ROUNDED_TYPE,
    USD,
    round_cents,
    sum_usd,
    to_usd,
)
from tillbook.operators import cleaning
from tillbook.operators.dedup import ORDER_VERSION_COLUMNS
from tillbook.operators.joins import HotKeys, lookup_join
from tillbook.quality.rejects import validate_orders, get_rejected_rows
from tillbook.rules import STANDARD_RULES, Rules
from tillbook.sources.buckets import StaticBucketedTable
from tillbook.sources.feeds import ORDERS, PAYMENTS
from tillbook.sources.scratch import cached
from tillbook.streaming.job import StreamJob

# Part of the storage layout: do not change this value once a job has run.
ALERTS_PER_SALT = 100_000


class OrderIntake(StreamJob):
    """Appends valid orders to `clean` and rejected orders, in raw form, to `quarantine`."""

    feeds = (ORDERS,)

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        customers: DataFrame,
        rules: Rules = STANDARD_RULES,
    ):
        """`customers` is the cleaned customer master, static for the lifetime of the job."""
        super().__init__(spark, job_dir, rules)
        self.customers = _build_customer_lookup(customers)
        self.clean = self._append_table(
            "clean",
            f"order_id string, customer_id string, order_date date, amount {AMOUNT_TYPE}, "
            "currency string, received_at timestamp_ntz",
        )
        self.quarantine = self._append_table(
            "quarantine", f"{ORDERS.schema.toDDL()}, reason string"
        )

    def transform(self, raw_orders: DataFrame) -> DataFrame:
        return raw_orders

    def store(self, batch_id: str, batch_df: DataFrame) -> bool:
        # Join per micro-batch, since hot customer keys cannot be detected and split on a stream.
        validated = validate_orders(batch_df, self.customers, self.rules, bucketed=True)
        is_valid = F.col("reason").isNull()
        with cached(
            validated.withColumn("raw", F.when(~is_valid, F.col("raw")))
        ) as validated:
            self.clean.append(batch_id, validated.filter(is_valid))
            return self.quarantine.append(batch_id, get_rejected_rows(validated))

    def read(self) -> DataFrame:
        """Return both tables with parsed values; `outcome` is `valid` or the rejection reason."""
        valid = self.clean.read().select(
            *ORDERS.columns, F.lit("valid").alias("outcome")
        )
        rejected = cleaning.parse_orders(self.quarantine.read(), self.rules)
        return valid.union(rejected.select(*ORDERS.columns, "reason"))


class OrderBalances(StreamJob):
    """Tracks each order's amount due (from its latest valid version), amount paid and balance.

    Amendments may arrive late and payments may arrive before their order. Both streams feed one
    aggregation, so the state is one row per order and no payments are buffered for a join.
    """

    feeds = (ORDERS, PAYMENTS)

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        customers: DataFrame,
        hot_keys: HotKeys,
        rules: Rules = STANDARD_RULES,
    ):
        """Initialize the job.

        Args:
            customers: The cleaned customer master, static for the lifetime of the job.
            hot_keys: Skewed join keys from historical orders, since a stream cannot be sampled.
        """
        super().__init__(spark, job_dir, rules)
        self.customers = _build_customer_lookup(customers)
        self.hot_keys = hot_keys
        self.balances = self._keyed_table(
            "balances",
            f"order_id string, due_usd {USD}, paid_usd {USD}, balance_usd {ROUNDED_TYPE}",
            "order_id",
        )

    def transform(self, raw_orders: DataFrame, raw_payments: DataFrame) -> DataFrame:
        orders = _valid_orders_with_id(raw_orders, self.rules)
        order_versions = cleaning.filter_known_customer_orders(
            orders, self.customers, hot_keys=self.hot_keys, bucketed=True
        ).select("order_id", F.struct(*ORDER_VERSION_COLUMNS).alias("version"))
        payments = cleaning.counted_payments(raw_payments, self.rules)
        due_usd = to_usd(
            F.col("latest.amount"), F.col("latest.currency"), self.rules.rates
        )
        return (
            payments.select("order_id", "paid_amount_usd")
            .unionByName(order_versions, allowMissingColumns=True)
            .groupBy("order_id")
            .agg(
                F.max("version").alias("latest"),
                sum_usd("paid_amount_usd").alias("paid_usd"),
            )
            .withColumns(
                {
                    "due_usd": due_usd,
                    "balance_usd": round_cents(due_usd - F.col("paid_usd")),
                }
            )
        )

    def store(self, batch_id: str, batch_df: DataFrame) -> bool:
        return self.balances.upsert(batch_id, batch_df)

    def read(self) -> DataFrame:
        """Return one row per order id; due and balance are null until a valid order arrives."""
        return self.balances.read()


class UnpaidOrderAlerts(StreamJob):
    """Maintains alerts for well-formed orders with no payment received within a grace period.

    An on-time payment deletes the alert, however late it is processed. Only an order's earliest
    payment matters. The state also holds a count of order rows per id, used to salt the alerts of
    hot order ids.
    """

    feeds = (ORDERS, PAYMENTS)

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        rules: Rules = STANDARD_RULES,
        grace: timedelta = timedelta(hours=72),
    ):
        super().__init__(spark, job_dir, rules)
        self.grace = grace
        self.alerts = self._keyed_table(
            "alerts",
            "order_id string, salt long, alert_id string, customer_id string, "
            f"received_at timestamp_ntz, amount_usd {USD}",
            *("order_id", "salt", "alert_id"),
            found_by=["order_id", "salt"],
        )

    def transform(self, raw_orders: DataFrame, raw_payments: DataFrame) -> DataFrame:
        """Return new orders, plus the earliest `paid_at` and salt count of each id in the batch."""
        due_usd = to_usd("amount", "currency", self.rules.rates)
        orders = _valid_orders_with_id(raw_orders, self.rules).select(
            "order_id", "customer_id", "received_at", due_usd.alias("amount_usd")
        )
        num_salts = F.ceil(F.count("amount_usd") / ALERTS_PER_SALT)
        order_state = (
            cleaning.counted_payments(raw_payments, self.rules)
            .select("order_id", F.col("received_at").alias("paid_at"))
            .unionByName(
                orders.select("order_id", "amount_usd"), allowMissingColumns=True
            )
            .groupBy("order_id")
            .agg(F.min("paid_at").alias("paid_at"), num_salts.alias("salts"))
            .filter(F.col("salts") > 0)
        )
        return orders.unionByName(order_state, allowMissingColumns=True)

    def store(self, batch_id: str, batch_df: DataFrame) -> bool:
        num_salts = F.col("salts")
        paid_on_time = (F.col("paid_at") <= self._deadline()).eqNullSafe(True)
        # Duplicate orders each get an alert, so the key is the row's position in the batch's files.
        alert_id = F.concat_ws("-", F.lit(batch_id), F.monotonically_increasing_id())
        with cached(batch_df.withColumn("alert_id", alert_id)) as updates:
            order_state = updates.filter(num_salts.isNotNull()).select(
                "order_id", "paid_at", num_salts
            )
            orders = updates.filter(num_salts.isNull()).drop("paid_at", "salts")
            new_alerts = lookup_join(orders, order_state, "order_id").filter(
                ~paid_on_time
            )
            new_alerts = new_alerts.withColumn(
                "salt", F.pmod(F.xxhash64("alert_id"), num_salts)
            )

            # An id's salt count never decreases, so this range covers every salt it has used.
            paid = order_state.dropna().withColumn(
                "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
            )
            resolved = (
                self.alerts.read(paid)
                .join(paid, ["order_id", "salt"])
                .filter(paid_on_time)
            )
            return self.alerts.upsert(
                batch_id, new_alerts.unionByName(resolved), deleted=paid_on_time
            )

    def read(self, now: datetime | None = None) -> DataFrame:
        """Return the alerts overdue at `now`, or by default all, as if the input had ended."""
        alerts = self.alerts.read().drop("salt", "alert_id")
        return (
            alerts
            if now is None
            else alerts.filter(self._deadline() < timestamp_ntz_literal(now))
        )

    def _deadline(self) -> Column:
        return F.col("received_at") + F.lit(self.grace)


def _build_customer_lookup(customers: DataFrame) -> DataFrame:
    return StaticBucketedTable(
        customers.select("customer_id"), "customer_id", "known-customers"
    ).rows


def _valid_orders_with_id(raw_orders: DataFrame, rules: Rules) -> DataFrame:
    return cleaning.well_formed_orders(raw_orders, rules).filter(
        F.col("order_id").isNotNull()
    )
