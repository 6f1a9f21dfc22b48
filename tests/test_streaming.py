"""Tests for streaming jobs with out-of-order input and restarts. All data is synthetic."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_shop import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    stop_at_marker,
    write_table,
)
from tillbook import Books
from tillbook.plans.streams import queries
from tillbook.sources.feeds import ORDERS, PAYMENTS, table_location
from tillbook.streaming.customers import LatestCustomers
from tillbook.streaming.orders import OrderBalances, OrderIntake, UnpaidOrderAlerts
from tillbook.streaming.payments import (
    DailyRevenue,
    PaymentDedup,
    PaymentHealth,
    RetryBursts,
)
from tillbook.streaming.settings import ROCKSDB_STATE_SETTINGS
from tillbook.streaming.sources import replay_table, stream_feed

NOON = datetime(2025, 3, 8, 12)


class StreamHarness:
    """Write input files to per-feed source directories and run streaming jobs against them."""

    def __init__(self, folder):
        self.folder = folder
        self.deliveries = 0

    def deliver(self, feed, rows):
        self.deliveries += 1
        write_table(
            self.folder / feed.name / f"{self.deliveries}.parquet", feed.table, rows
        )

    def run(self, job):
        source_dirs = (str(self.folder / feed.name) for feed in job.feeds)
        return job.run(
            *(stream_feed(job.spark, *source) for source in zip(source_dirs, job.feeds))
        )


@pytest.fixture
def inbox(tmp_path):
    return StreamHarness(tmp_path / "inbox")


@pytest.mark.parametrize(
    ("job_class", "fixed_tables", "query"),
    [
        (LatestCustomers, [], queries.stream_latest_customers),
        (OrderIntake, ["customers"], queries.stream_order_intake),
        (OrderBalances, ["customers", "hot_keys"], queries.stream_order_balances),
        (UnpaidOrderAlerts, [], queries.stream_unpaid_order_alerts),
        (DailyRevenue, ["orders_with_country"], queries.stream_daily_revenue),
        (PaymentDedup, [], queries.stream_payment_dedup),
        (PaymentHealth, [], queries.stream_payment_health),
        (RetryBursts, [], queries.stream_retry_bursts),
    ],
)
def test_out_of_order_input_and_crashes_do_not_change_result(
    spark, awkward_dir, tmp_path, inbox, job_class, fixed_tables, query
):
    books = Books.open(spark, awkward_dir)
    tables = generate_edge_case_tables()
    for rows in tables.values():
        random.Random(8).shuffle(rows)

    def write_batch(batch_index):
        for feed in job_class.feeds:
            inbox.deliver(feed, tables[feed.table][batch_index::3])

    def restart_job():
        static_inputs = (getattr(books, name) for name in fixed_tables)
        return inbox.run(job_class(spark, str(tmp_path / "job"), *static_inputs))

    write_batch(0)
    restart_job()
    write_batch(1)
    # Crash twice: between the batch write and its commit marker, then between marker and checkpoint.
    for after_creating in (False, True):
        with (
            pytest.raises(StreamingQueryException, match="Stopped"),
            stop_at_marker(1, after_creating),
        ):
            restart_job()
    write_batch(2)
    assert_matches_sql(restart_job(), query, awkward_dir)


def test_late_failure_merges_two_sessions_into_one_burst(spark, tmp_path, inbox):
    def build_failed_payments(*minutes):
        return [
            ("p", "A", "1", "USD", "failed", NOON + timedelta(minutes=m))
            for m in minutes
        ]

    job = RetryBursts(spark, str(tmp_path / "job"))
    inbox.deliver(PAYMENTS, build_failed_payments(0, 60, 60, 60, 91))
    assert collect_sorted_rows(inbox.run(job)) == [
        ("A", NOON.replace(hour=13), NOON.replace(hour=13), 3)
    ]
    inbox.deliver(PAYMENTS, build_failed_payments(30))
    assert collect_sorted_rows(inbox.run(job)) == [
        ("A", NOON, NOON.replace(hour=13), 5)
    ]


def test_alert_fires_after_grace_period_and_is_retracted_by_on_time_payment(
    spark, tmp_path, inbox
):
    job = UnpaidOrderAlerts(spark, str(tmp_path / "job"))
    deadline = NOON + timedelta(hours=72)
    one_second = timedelta(seconds=1)
    inbox.deliver(
        ORDERS, [(order_id, "1", "2025-3-8", "10", "EUR", NOON) for order_id in "AABC"]
    )
    inbox.deliver(PAYMENTS, [("p", "C", "1", "USD", "PAID", NOON - timedelta(days=9))])
    inbox.run(job)
    assert job.read(now=deadline).isEmpty()
    assert [
        row[0] for row in collect_sorted_rows(job.read(now=deadline + one_second))
    ] == ["A", "A", "B"]

    paid_at = {"A": deadline, "B": deadline + one_second}
    inbox.deliver(
        PAYMENTS,
        [("q", order_id, "1", "USD", "PAID", ts) for order_id, ts in paid_at.items()],
    )
    assert collect_sorted_rows(inbox.run(job)) == [("B", "1", NOON, 11)]


def test_hot_key_alerts_are_salted_and_still_retracted(
    spark, tmp_path, inbox, monkeypatch
):
    monkeypatch.setattr("tillbook.streaming.orders.ALERTS_PER_SALT", 10)
    job = UnpaidOrderAlerts(spark, str(tmp_path / "job"))
    inbox.deliver(PAYMENTS, [])
    for count in (5, 55):
        inbox.deliver(ORDERS, [("hot", "1", "2025-3-8", "10", "EUR", NOON)] * count)
        inbox.run(job)
    counts_per_salt = [
        row["count"] for row in job.alerts.read().groupBy("salt").count().collect()
    ]
    assert sum(counts_per_salt) == 60 and max(counts_per_salt) <= 25
    inbox.deliver(PAYMENTS, [("p", "hot", "1", "USD", "PAID", NOON)])
    assert inbox.run(job).isEmpty()


@pytest.mark.parametrize("chosen", [None, "2"])
def test_state_uses_one_rocksdb_store_per_core_unless_configured(
    spark, tmp_path, inbox, chosen
):
    session = spark.newSession()
    partitions_conf = "spark.sql.shuffle.partitions"
    session.conf.unset(partitions_conf)
    if chosen:
        session.conf.set(partitions_conf, chosen)
    inbox.deliver(PAYMENTS, [("p", "A", "1", "USD", "PAID", NOON)])
    inbox.run(PaymentDedup(session, str(tmp_path / "job")))

    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "job/checkpoint/offsets/0").read_text()
    )
    state_store_dirs = list(tmp_path.glob("job/checkpoint/state/0/[0-9]*"))
    assert len(state_store_dirs) == int(chosen or spark.sparkContext.defaultParallelism)
    assert session.conf.get(partitions_conf, None) == chosen
    assert not any(session.conf.get(name, None) for name in ROCKSDB_STATE_SETTINGS)


@pytest.mark.parametrize("file_count", [1, 6, 8])
def test_replay_uses_multiple_batches_and_stages_only_when_needed(
    spark, awkward_dir, tmp_path, file_count
):
    table_path = str(tmp_path / "table")
    staging_dir = tmp_path / "staged"
    payments_df = spark.read.parquet(table_location(awkward_dir, PAYMENTS.table))
    payments_df.repartition(file_count).write.parquet(table_path)
    for _ in range(2):
        job = PaymentHealth(spark, str(tmp_path / "job"))
        result_df = job.run(replay_table(spark, table_path, PAYMENTS, str(staging_dir)))
    assert len(job.windows.batches()) == 3
    assert (staging_dir / PAYMENTS.name).exists() == (file_count == 1)
    assert_matches_sql(result_df, queries.stream_payment_health, awkward_dir)
