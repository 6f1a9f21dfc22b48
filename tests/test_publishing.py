"""Tests for releases, restatements, the order mart and month-end close, using synthetic data."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support import (
    Stopped,
    csv_records,
    create_df,
    collect_sorted_rows,
    stop_at_marker,
    write_data_dir,
)
from tillbook import Books
from tillbook.cli import main
from tillbook.jobs.closing import close_months
from tillbook.jobs.mart import OrderMart
from tillbook.jobs.release import ReportReleases, audit_delivery
from tillbook.jobs.rule_change import latest_rates
from tillbook.sources.csv_delivery import CsvDelivery

RECEIVED_AT = datetime(2025, 2, 3)
CUSTOMERS = [(1, "a", "A", "SE", RECEIVED_AT), (2, "b", "B", "PT", RECEIVED_AT)]


def delivered(paid_amount: str, *extra_orders: str) -> dict[str, list[str]]:
    orders = ["order_id,customer_id,order_date,amount,currency", "1,a,2025-1-1,9,USD"]
    payments = [
        "payment_id,order_id,paid_amount,currency,status",
        f"P,1,{paid_amount},USD,PAID",
    ]
    return {
        "customers/1.csv": ["customer_id,name,country", "a,A,SE"],
        "orders/1.csv": [*orders, *extra_orders],
        "payments/1.csv": payments,
    }


def create_csv_delivery(spark, contents: dict[str, list[str]]) -> CsvDelivery:
    rows = [
        (path, *line)
        for path, lines in contents.items()
        for line in enumerate(lines, 1)
    ]
    return CsvDelivery(
        create_df(spark, "file_path string, line_no long, line_text string", rows)
    )


def test_interrupted_job_or_malformed_delivery_preserves_live_release(
    spark, tmp_path, capsys
):
    output_dir = str(tmp_path / "out")
    releases = ReportReleases(spark, output_dir)
    assert releases.live_revenue() is None
    releases.offer(create_csv_delivery(spark, delivered("5")))
    first_release = {
        file: file.read_bytes() for file in Path(releases.live_folder()).glob("*/*.csv")
    }

    with stop_at_marker(1), pytest.raises(Stopped):
        releases.offer(create_csv_delivery(spark, delivered("6")))
    for path, lines in delivered("7", '2,"a,2025-1-1,9,USD').items():
        (tmp_path / "in" / path).parent.mkdir(parents=True)
        (tmp_path / "in" / path).write_text("\n".join(lines))
    with pytest.raises(SystemExit):
        main(["release", str(tmp_path / "in"), output_dir])
    expected_error = (
        "the orders feed loses 1 of 2 records, the first at line 3 of orders/1.csv"
    )
    assert expected_error in capsys.readouterr().err and releases.live_revenue() == 5

    main(["release", str(tmp_path / "in"), output_dir, "--allowed-loss", "0.5"])
    assert releases.live_revenue() == 7
    assert len(first_release) == 3 and all(
        file.read_bytes() == content for file, content in first_release.items()
    )


def test_audit_counts_rejected_records_once_and_requires_an_accepted_file(spark):
    contents = delivered("5", *["2,a"] * 70, *['3,"a'] * 27)
    contents["orders/0.csv"] = ["order_id", "", "4", "5,too many"]
    del contents["payments/1.csv"]
    # Boundary case: 0.29 * 100 is slightly less than 29 in floating point.
    assert collect_sorted_rows(
        audit_delivery(create_csv_delivery(spark, contents), 0.29)
    ) == [
        ("customers", 1, 1, 0, None, None, True),
        ("orders", 1, 100, 29, "orders/0.csv", 3, True),
        ("payments", 0, 0, 0, None, None, False),
    ]


def test_latest_rates_uses_last_positive_quote_by_date_then_id(spark):
    quotes = [(9, "2025-01-01", "CHF", "1"), (1, "2025-01-02", "CHF", "2")]
    quotes += [(2, "2025-01-02", " chf", "3"), (3, "2025-01-03", "CHF", "0")]
    quotes += [(4, "2025-01-03", "EUR", None), (5, "2025-01-03", " ", "4")]
    schema = (
        "quote_id long, quote_date date, currency string, usd_per_unit decimal(12,6)"
    )
    assert latest_rates(create_df(spark, schema, quotes)) == {"CHF": 3, "USD": 1}


def test_restatement_applies_new_date_formats_and_exchange_rates(
    spark, tmp_path, capsys
):
    data_dir = write_data_dir(
        tmp_path / "in",
        raw_customers=CUSTOMERS,
        raw_orders=[
            ("1", "a", "3.2.2025", "8", "CHF", RECEIVED_AT),
            ("2", "b", "2025-2-3", "5", "EUR", RECEIVED_AT),
        ],
        raw_payments=[("P", "1", "6", "CHF", "PAID", RECEIVED_AT)],
    )
    rule_args = ["--rates", "CHF=1.25", "--date-forms", "d.M.yyyy"]
    main(["restate", data_dir, str(tmp_path / "out"), *rule_args])
    assert "|order_payment_gap|1|5.5|1|2.5|" in capsys.readouterr().out.replace(" ", "")
    assert [
        row["order_id"] for row in csv_records(tmp_path / "out/order_payment_gap")
    ] == ["1"]


def test_mart_overwrites_tables_and_is_queryable_without_source_feeds(
    spark, tmp_path, capsys
):
    order_keys = [("1", "a"), ("1", "a"), (None, "a"), ("2", "b"), ("3", "b")]
    attempts = [("1", "0", "PAID"), ("1", "n/a", "FAILED"), ("2", "0.125", "PAID")]
    data_dir = write_data_dir(
        tmp_path / "in",
        raw_customers=CUSTOMERS,
        raw_orders=[(*ids, "2025-1-1", "9", "USD", RECEIVED_AT) for ids in order_keys],
        raw_payments=[
            (None, order_id, usd, "USD", status, RECEIVED_AT)
            for order_id, usd, status in attempts
        ],
    )
    (tmp_path / "order_mart/orders").mkdir(parents=True)
    (tmp_path / "order_mart/orders/half-written.parquet").touch()
    OrderMart(spark, str(tmp_path)).publish(Books.open(spark, data_dir))
    write_data_dir(tmp_path / "in")

    mart = OrderMart(spark, str(tmp_path))
    assert collect_sorted_rows(mart.key_figures()) == [
        ("PT", 2, 1, 50.0, 1, 1, 100.0, 0, 0.12),
        ("SE", 3, 2, 66.67, 1, 0, 0.0, 2, 0.0),
        ("all", 5, 3, 60.0, 2, 1, 50.0, 2, 0.12),
    ]
    assert collect_sorted_rows(mart.read("payments").select("paid_amount_usd")) == [
        (None,),
        (0.0,),
        (0.125,),
    ]
    main(["figures", str(tmp_path)])
    assert "66.67" in capsys.readouterr().out


def test_month_end_close_carries_balances_across_gaps_and_reconciles_payments(
    spark, tmp_path
):
    amended_at = datetime(2025, 2, 4)
    payments = [("1", "4"), ("1", "4"), ("unknown", "0.001"), (None, "2")]
    data_dir = write_data_dir(
        tmp_path / "in",
        raw_customers=CUSTOMERS,
        raw_orders=[
            ("1", "b", "2025-1-1", "99", "USD", RECEIVED_AT),
            ("1", "a", "2025-6-30", "10", "EUR", amended_at),
            ("2", "a", "2052-1-1", "0", "USD", RECEIVED_AT),
        ],
        raw_payments=[
            ("P", order_id, usd, "USD", "PAID", RECEIVED_AT)
            for order_id, usd in payments
        ],
    )
    assert collect_sorted_rows(
        close_months(Books.open(spark, data_dir), str(tmp_path))
    ) == [
        ("a", date(2025, 2, 1), 0, 0, 8, -8),
        ("a", date(2025, 6, 1), -8, 11, 0, 3),
        ("a", date(2052, 1, 1), 3, 0, 0, 3),
    ]
    suspense = spark.read.parquet(str(tmp_path / "receivables/suspense"))
    assert sum(row.paid_usd for row in suspense.collect()) == Decimal("2.001")
    assert spark.read.parquet(str(tmp_path / "receivables/ledger")).count() == 4
