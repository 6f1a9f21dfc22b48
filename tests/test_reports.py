"""Tests for the standard reports, using a few orders and hand-calculated expected results."""

from datetime import date, timedelta
from math import inf

import pytest

from tests.support import create_df, collect_rows, collect_sorted_rows
from tillbook.functions.money import AMOUNT_TYPE, USD
from tillbook.functions.segments import Segment
from tillbook.reports import customers, loyalty, payments, receivables, revenue, trends

SUNDAY = date(2025, 6, 1)
MONDAY = date(2025, 6, 2)
FRIDAY = date(2025, 6, 20)


@pytest.fixture
def enriched(spark):
    return create_df(
        spark,
        f"order_id string, customer_id string, order_date date, amount {AMOUNT_TYPE}, currency string, "
        f"country string, total_paid_usd {USD}, is_paid boolean",
        [
            ("a", "1", SUNDAY, "40", "USD", "SE", "40", True),
            ("b", "1", SUNDAY, "10", "EUR", "SE", "13.005", True),
            ("c", "2", MONDAY, "300", "GBP", "PT", "130", True),
            ("c", "2", MONDAY, "300", "GBP", "PT", "130", True),
            (None, "3", MONDAY, "8", "USD", "SE", "0", False),
            ("d", "3", FRIDAY, "0", "USD", "SE", "0", True),
        ],
    )


def create_daily_revenue_df(spark, revenues, step=1):
    rows = [
        (SUNDAY + timedelta(days=step * i), str(usd)) for i, usd in enumerate(revenues)
    ]
    return create_df(spark, f"order_date date, total_paid_usd {USD}", rows[::-1])


def column(df, name):
    return [value for (value,) in collect_rows(df.select(name))]


def test_daily_revenue_counts_only_non_null_order_ids(enriched):
    assert collect_sorted_rows(revenue.daily_revenue_by_country(enriched)) == [
        (SUNDAY, "SE", 2, 53.0),
        (MONDAY, "PT", 2, 260),
        (MONDAY, "SE", 0, 0),
        (FRIDAY, "SE", 1, 0),
    ]


def test_averages_include_unpaid_orders(enriched):
    assert collect_sorted_rows(revenue.country_metrics(enriched)) == [
        ("PT", 130, 260),
        ("SE", 13.25, 53),
    ]
    assert collect_sorted_rows(customers.customer_metrics(enriched)) == [
        ("1", 2, 26.5, 40),
        ("2", 2, 130, 130),
        ("3", 1, 0, 0),
    ]
    assert collect_sorted_rows(customers.avg_ticket_over_time(enriched)) == [
        ("1", SUNDAY, 26.5),
        ("2", MONDAY, 130),
        ("3", MONDAY, 0),
        ("3", FRIDAY, 0),
    ]


def test_order_with_zero_payment_counts_as_paid(enriched):
    assert collect_sorted_rows(payments.payment_rate(enriched)) == [(6, 5, 83.33)]


def test_duplicate_and_null_order_ids_do_not_count_as_repurchases(enriched):
    assert collect_sorted_rows(customers.repurchase_rate(enriched)) == [
        (3, 2, 1, 33.33)
    ]


def test_kpis_are_zero_for_empty_input(enriched):
    assert collect_sorted_rows(payments.payment_rate(enriched.limit(0))) == [(0, 0, 0)]
    assert collect_sorted_rows(customers.repurchase_rate(enriched.limit(0))) == [
        (0, 0, 0, 0)
    ]


def test_top_underpaid_orders_are_sorted_by_gap_descending(enriched):
    top_orders_df = receivables.top_underpaid_orders(
        receivables.order_payment_gap(enriched)
    )
    assert collect_rows(top_orders_df) == [
        ("c", "2", 390, 130, 260),
        ("c", "2", 390, 130, 260),
        (None, "3", 8, 0, 8),
        ("a", "1", 40, 40, 0),
        ("d", "3", 0, 0, 0),
        ("b", "1", 11, 13.005, -2),
    ]


def test_order_value_is_zero_without_exchange_rate(enriched):
    gaps_df = receivables.order_payment_gap(
        enriched.filter("order_id = 'b'"), {"USD": 1}
    )
    assert collect_sorted_rows(gaps_df) == [("b", "1", 0, 13.005, -13)]


def test_payment_statuses_are_counted_per_matching_order_row(spark, enriched):
    attempts = [(" c", "failed "), ("c", "FAILED"), ("a", " "), ("a", None)]
    attempts += [(None, "PAID"), ("z", "PAID")]
    breakdown_df = payments.payment_status_breakdown(
        create_df(spark, "order_id string, status string", attempts), enriched
    )
    assert collect_sorted_rows(breakdown_df) == [(SUNDAY, "", 1), (MONDAY, "FAILED", 4)]


def test_all_spend_segments_are_listed_in_ascending_order(enriched):
    assert collect_rows(customers.customer_spend_segments(enriched)) == [
        ("$0 (no revenue)", 1),
        ("$0.01–50", 0),
        ("$50.01–200", 1),
        ("$200+", 1),
    ]
    custom_df = customers.customer_spend_segments(
        enriched, [Segment("small", 0), Segment("large", 1000)]
    )
    assert collect_rows(custom_df) == [("small", 2), ("large", 0)]


def test_weekdays_are_sorted_monday_first(enriched):
    expected = [("Monday", 2, 260), ("Friday", 1, 0), ("Sunday", 2, 53)]
    assert collect_rows(revenue.revenue_by_weekday(enriched)) == expected


def test_currency_shares_are_zero_unless_total_revenue_is_positive(enriched):
    assert collect_sorted_rows(revenue.revenue_by_currency(enriched)) == [
        ("EUR", 1, 13, 10, 4.15),
        ("GBP", 2, 260, 600, 83.07),
        ("USD", 2, 40, 48, 12.78),
    ]
    negative_revenue_df = enriched.withColumn(
        "total_paid_usd", -enriched.total_paid_usd
    )
    assert column(
        revenue.revenue_by_currency(negative_revenue_df), "pct_of_total_revenue"
    ) == [0, 0, 0]


def test_day_over_day_change_compares_rounded_totals_of_days_with_orders(spark):
    changes_df = trends.daily_revenue_dod(
        create_daily_revenue_df(spark, ["1.004", "1.006", -2, -1], step=9)
    )
    assert [row[1:] for row in collect_rows(changes_df)] == [
        (1, None, None),
        (1.01, 0.01, 1),
        (-2, -3.01, -298.02),
        (-1, 1, -50),
    ]


def test_percent_change_from_zero_revenue_is_null_or_infinite(spark):
    daily_df = create_daily_revenue_df(spark, [0, 0, 5, 0, -5])
    default_df = trends.daily_revenue_dod(daily_df)
    assert column(default_df, "dod_change_pct") == [None, None, None, -100, None]
    inf_mode_df = trends.daily_revenue_dod(daily_df, zero_base="inf")
    assert column(inf_mode_df, "dod_change_pct") == [None, None, inf, -100, -inf]


def test_moving_average_skips_days_without_orders(spark):
    daily_df = create_daily_revenue_df(spark, [7, 0, 14, 7, 7, 7, 7, 70], step=3)
    assert column(trends.revenue_moving_avg(daily_df), "ma_7d_usd") == [
        7,
        3.5,
        7,
        7,
        7,
        7,
        7,
        16,
    ]
    two_day_avg_df = trends.revenue_moving_avg(daily_df, 2)
    assert column(two_day_avg_df, "ma_2d_usd") == [7, 3.5, 7, 10.5, 7, 7, 7, 38.5]


def test_reports_accept_float_amounts_and_iso_date_strings(spark):
    loosely_typed_df = create_df(
        spark,
        "order_id int, customer_id int, order_date string, amount double, currency string, "
        "country string, total_paid_usd double",
        [
            (1, 1, "2025-06-02", 10.0, "EUR", "SE", 0.1),
            (2, 1, "2025-06-02", 5.5, "EUR", "SE", 0.2),
        ],
    )
    assert collect_sorted_rows(revenue.revenue_by_weekday(loosely_typed_df)) == [
        ("Monday", 2, 0.3)
    ]
    assert collect_sorted_rows(customers.customer_metrics(loosely_typed_df)) == [
        (1, 2, 0.15, 0.2)
    ]
    assert column(receivables.order_payment_gap(loosely_typed_df), "gap_usd") == [
        10.9,
        5.85,
    ]


def test_customer_credit_offsets_only_later_debts(spark):
    orders_df = create_daily_revenue_df(spark, [4, 25, 0, 0, 11]).selectExpr(
        "*", "'1' AS customer_id", "10 AS amount", "'USD' AS currency"
    )
    balances = [
        row[2:]
        for row in collect_sorted_rows(
            receivables.carry_forward_customer_credit(orders_df)
        )
    ]
    assert balances == [(6, 0, 6), (-15, 15, 0), (10, 5, 0), (10, 0, 5), (-1, 1, 0)]


def test_segment_without_outgoing_transitions_retains_its_share(spark):
    orders_df = create_df(
        spark,
        "customer_id string, order_date date, total_paid_usd int",
        [("1", "2025-05-09", 10), ("1", "2025-06-09", 500), ("2", "2025-06-30", 10)],
    )
    projection_df = loyalty.segment_share_projection(
        orders_df, date(2025, 1, 1), date(2025, 6, 1), 2
    )
    assert projection_df.count() == 18
    assert collect_sorted_rows(projection_df.filter("share > 0")) == [
        (0, "$0.01–50", 0.5),
        (0, "$200+", 0.5),
        (1, "$200+", 1),
        (2, "$200+", 1),
    ]
