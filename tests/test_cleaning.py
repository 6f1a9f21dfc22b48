"""Tests for cleaning and enrichment, using synthetic records and hand-computed expected results."""

from datetime import date, datetime

import pytest

from tests.support import create_df, collect_sorted_rows
from tillbook import Books, Rules
from tillbook.operators import dedup
from tillbook.quality import rejects

CUSTOMERS_SCHEMA = "line_no long, customer_id string, name string, country string"
ORDERS_SCHEMA = "order_id string, customer_id string, order_date string, amount string, currency string"
PAYMENTS_SCHEMA = "payment_id string, order_id string, paid_amount string, currency string, status string"
MAY_6 = date(2025, 5, 6)


@pytest.fixture
def books(spark):
    customers = [
        (1, " 7 ", "First", "fr"),
        (9, "7", "Lost its country", " "),
        (5, "7", None, "\tuk"),
        (2, "007", " Two  Words\n", "NA"),
        (3, "7a", "Never had one", None),
        (4, "", "No id", "US"),
    ]
    orders = [
        ("A", "7", "06/05/2025", " 10 ", "eur"),
        ("A", "7", "06/05/2025", " 10 ", "eur"),
        (None, "007", "2025-5-6", "-2", "USD"),
        ("B", "007", "6-5-2025", "0", "GBP"),
        ("C", "7a", "2025/05/06", "1", "USD"),
        ("D", "7", "31-04-2025", "n/a", "USD"),
        ("E", "7", "2025-05-06", "n/a", "JPY"),
        ("F", None, "2025-05-06", "1", "JPY"),
    ]
    payments = [
        ("1", "A", "4", "GBP", " paid"),
        ("1", " A", "4", "gbp", "PAID"),
        ("2", "A", "4", "GBP", "REFUNDED"),
        (None, "B", "0", "USD", "PAID"),
        ("3", "Z", "1e1", "EUR", "PAID"),
        ("4", "A", "x", "USD", "PAID"),
        ("5", "A", "1", None, "PAID"),
        ("6", " ", "1", "USD", "PAID"),
    ]
    return Books.of(
        create_df(spark, CUSTOMERS_SCHEMA, customers),
        create_df(spark, ORDERS_SCHEMA, orders),
        create_df(spark, PAYMENTS_SCHEMA, payments),
    )


def test_keeps_latest_valid_customer_record_without_merging_fields(books):
    customers_df = books.customers.select("customer_id", "name", "country", "line_no")
    assert collect_sorted_rows(customers_df) == [
        ("007", "Two  Words", "NA", 2),
        ("7", None, "UK", 5),
    ]


def test_keeps_valid_orders_including_duplicates(books):
    assert collect_sorted_rows(books.orders) == [
        (None, "007", MAY_6, -2, "USD"),
        ("A", "7", MAY_6, 10, "EUR"),
        ("A", "7", MAY_6, 10, "EUR"),
        ("B", "007", MAY_6, 0, "GBP"),
    ]


def test_paid_totals_include_duplicates_and_exclude_refunds(books):
    assert collect_sorted_rows(books.paid_totals) == [("A", 10.4), ("B", 0), ("Z", 11)]


def test_enrichment_neither_adds_nor_drops_orders(books):
    enriched_df = books.enriched.select(
        "order_id", "country", "total_paid_usd", "is_paid"
    )
    assert collect_sorted_rows(enriched_df) == [
        (None, "NA", 0, False),
        ("A", "UK", 10.4, True),
        ("A", "UK", 10.4, True),
        ("B", "NA", 0, True),
    ]


def test_rejected_rows_keep_raw_values_and_first_rejection_reason(books):
    rejected_customers_df = rejects.get_rejected_rows(
        rejects.validate_customers(books.raw_customers), "kept_line_no"
    )
    assert collect_sorted_rows(
        rejected_customers_df.select("line_no", "customer_id", "reason", "kept_line_no")
    ) == [
        (1, " 7 ", "superseded", 5),
        (3, "7a", "missing_country", None),
        (4, "", "missing_id", None),
        (9, "7", "missing_country", 5),
    ]
    rejected_orders_df = rejects.get_rejected_rows(
        rejects.validate_orders(books.raw_orders, books.customers)
    )
    assert dict(
        collect_sorted_rows(rejected_orders_df.select("order_id", "reason"))
    ) == {
        "C": "unknown_customer",
        "D": "bad_date",
        "E": "bad_amount",
        "F": "bad_currency",
    }
    rejected_payments_df = rejects.get_rejected_rows(
        rejects.validate_payments(books.raw_payments)
    )
    assert dict(
        collect_sorted_rows(rejected_payments_df.select("payment_id", "reason"))
    ) == {
        "2": "not_paid",
        "4": "bad_amount",
        "5": "bad_currency",
        "6": "missing_order_id",
    }


def test_custom_rules_override_exchange_rates_and_date_formats(books):
    rules = Rules(rates={"EUR": "1.25", "GBP": 2}, date_forms=("M/d/yyyy",))
    enriched_df = Books(books.raw, rules).enriched.select(
        "order_id", "order_date", "total_paid_usd"
    )
    assert collect_sorted_rows(enriched_df) == [("A", date(2025, 6, 5), 16)] * 2


def test_accepts_typed_input_and_extra_columns(spark):
    customers_df = create_df(
        spark,
        "line_no int, customer_id int, name string, country string, `e.mail` string",
        [(1, 12, "Old", "se", "old"), (2, 12, "New", "se", " new ")],
    )
    orders_df = create_df(
        spark,
        "order_id long, customer_id long, order_date date, amount double, currency string, "
        "`qty.` int",
        [(1, 12, MAY_6, 1.5e7, "usd", 3), (2, 12, MAY_6, float("nan"), "usd", 4)],
    )
    payments_df = create_df(
        spark,
        "payment_id int, order_id int, paid_amount decimal(9,2), currency string, status string",
        [(1, 1, "2.50", "EUR", "paid")],
    )
    books = Books.of(customers_df, orders_df, payments_df)
    assert collect_sorted_rows(books.customers.select("customer_id", "`e.mail`")) == [
        ("12", "new")
    ]
    assert collect_sorted_rows(books.orders) == [("1", "12", MAY_6, 1.5e7, "USD", 3)]
    assert collect_sorted_rows(books.enriched.select("`qty.`", "total_paid_usd")) == [
        (3, 2.75)
    ]


def test_keeps_latest_order_version_without_merging_fields(spark):
    earlier = datetime(2025, 5, 6)
    later = datetime(2025, 5, 7)
    versions_df = create_df(
        spark,
        "order_id string, customer_id string, order_date date, amount int, currency string, "
        "received_at timestamp_ntz",
        [
            ("A", "3", MAY_6, 99, "USD", earlier),
            ("A", "1", MAY_6, 20, "EUR", later),
            ("A", "2", MAY_6, 10, "USD", later),
            (None, "1", MAY_6, 10, "USD", later),
        ],
    )
    assert collect_sorted_rows(dedup.get_latest_order_versions(versions_df)) == [
        ("A", "1", MAY_6, 20, "EUR", later, 3)
    ]
