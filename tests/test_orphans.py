"""Tests for matching orphan payments to unpaid orders, using synthetic data."""

import random
from datetime import datetime, timedelta

from tests.support import (
    assert_matches_sql,
    expected_rows,
    collect_sorted_rows,
    write_data_dir,
)
from tillbook.plans.quality.queries import orphan_payment_matches

START = datetime(2025, 3, 1)
CUSTOMERS = [(1, "a", "A", "SE", START)]


def order(order_id, offset_hours, amount="5"):
    return (
        order_id,
        "a",
        "2025-3-1",
        amount,
        "EUR",
        START + timedelta(hours=offset_hours),
    )


def payment(payment_id, offset_hours, amount="5.00", order_id=None):
    return (
        payment_id,
        order_id,
        amount,
        "EUR",
        "PAID",
        START + timedelta(hours=offset_hours),
    )


def test_only_mutual_best_candidates_are_matched(spark, tmp_path):
    orders = [order("near", 1), order("edge", 72), order("far", 73), order("paid", 0)]
    payments = [
        payment("loses", 0),
        payment("wins", 1, order_id="typo"),
        payment("wins", 72),
    ]
    payments += [
        payment("own", 0, order_id="paid"),
        payment("known", 1, order_id="invalid"),
    ]
    data_dir = write_data_dir(
        tmp_path,
        raw_customers=CUSTOMERS,
        raw_orders=[*orders, order("invalid", 1, "n/a")],
        raw_payments=payments,
    )
    assert collect_sorted_rows(orphan_payment_matches(spark, data_dir)) == [
        ("loses", 5.5, 2, None, None),
        ("wins", 5.5, 3, "near", "a"),
    ]


def test_same_amount_across_many_time_windows_matches_brute_force(
    spark_as_if_large, tmp_path
):
    rng = random.Random(3)
    data_dir = write_data_dir(
        tmp_path,
        raw_customers=CUSTOMERS,
        raw_orders=[order(str(n), 24 * rng.randrange(700)) for n in range(250)],
        raw_payments=[payment(str(n), 24 * rng.randrange(700)) for n in range(250)],
    )
    matched = [row for row in expected_rows(orphan_payment_matches, data_dir) if row[3]]
    assert 100 < len(matched) < 200
    result = orphan_payment_matches(spark_as_if_large, data_dir)
    assert_matches_sql(result, orphan_payment_matches, data_dir)
