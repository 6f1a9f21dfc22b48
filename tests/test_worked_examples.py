"""Query tests on small synthetic datasets, each with one edge case and hand-calculated results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.support import assert_same_rows, collect_sorted_rows, write_data_dir
from tillbook.plans.catalog import get_all_queries

QUERIES = get_all_queries()
RECEIVED_AT = datetime(2025, 6, 15, 12)
JAN, FEB, MAR, JUN = (date(2025, month, 1) for month in (1, 2, 3, 6))
CUSTOMERS = [
    (i, customer_id, customer_id.upper(), "SE", RECEIVED_AT)
    for i, customer_id in enumerate("abcde")
]
CUSTOMERS += [(9, "p", "P", "PT", RECEIVED_AT)]


def order(
    order_id, who="a", day="2025-1-1", amount="10", currency="USD", at=RECEIVED_AT
):
    return order_id, who, day, amount, currency, at


def payment(
    order_id, amount, currency="USD", status="PAID", at=RECEIVED_AT, payment_id=None
):
    return payment_id, order_id, amount, currency, status, at


def build_sales_tables(*sales):
    """Build one order and one payment for each (customer ID, order date, USD paid) tuple."""
    return {
        "raw_orders": [
            order(str(i), customer_id, day)
            for i, (customer_id, day, _) in enumerate(sales)
        ],
        "raw_payments": [
            payment(str(i), str(usd)) for i, (_, _, usd) in enumerate(sales)
        ],
    }


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, **tables):
        data_dir = write_data_dir(tmp_path, **{"raw_customers": CUSTOMERS, **tables})
        return collect_sorted_rows(QUERIES[name](spark, data_dir))

    return run_query


def test_normalize_codes_counts_variants_and_excludes_blanks(run):
    variants = ["SE", "SE", "se", " SE\t", "españa", " ", None]
    customers = [
        (i, "a", None, country, RECEIVED_AT) for i, country in enumerate(variants)
    ]
    assert run("normalize_codes", raw_customers=customers) == [
        ("raw_customers.country", "ESPAÑA", 1, 1, 1),
        ("raw_customers.country", "SE", 4, 3, 2),
    ]


def test_country_trend_treats_missing_days_as_zero(run):
    tables = build_sales_tables(
        ("a", "2025-1-1", 70), ("a", "2025-1-7", 14), ("a", "2025-1-8", 7)
    )
    assert run("country_daily_trend", **tables) == [
        ("SE", date(2025, 1, 1), 70, 70, 10),
        ("SE", date(2025, 1, 7), 14, 14, 12),
        ("SE", date(2025, 1, 8), 7, -7, 3),
    ]


def test_growth_is_null_after_missing_or_zero_month_and_ytd_resets(run):
    monthly_revenue = {
        "2024-3": 40,
        "2024-12": 0,
        "2025-1": 10,
        "2025-3": 50,
        "2025-4": 25,
    }
    tables = build_sales_tables(
        *(("a", f"{month}-9", usd) for month, usd in monthly_revenue.items())
    )
    assert [row[2:] for row in run("country_monthly_growth", **tables)] == [
        (40, None, None, 40),
        (0, None, None, 40),
        (10, None, None, 10),
        (50, None, 25, 60),
        (25, -50, None, 85),
    ]


def test_cube_totals_count_distinct_buyers_and_round_after_aggregation(run):
    cube = run(
        "revenue_cube",
        **build_sales_tables(("a", "2025-1-1", 0.004), ("a", "2025-2-1", 0.004)),
    )
    assert len(cube) == 12
    assert cube[0] == ("2025-01", "SE", "USD", 1, 1, 0)
    assert cube[-1] == ("all", "all", "all", 2, 1, 0.01)


def test_refund_is_attributed_to_order_month_even_if_order_is_unpaid(run):
    assert run(
        "net_revenue_after_refunds",
        raw_orders=[order("paid"), order("unpaid", day="2025-2-1")],
        raw_payments=[
            payment("paid", "10"),
            payment("unpaid", "10", "EUR", " refunded "),
        ],
    ) == [(JAN, "SE", 0, 10, 0, 10), (FEB, "SE", 1, 0, 11, -11)]


def test_removes_duplicates_but_keeps_all_payments_with_null_id(run):
    later = RECEIVED_AT + timedelta(seconds=1)
    assert run(
        "daily_revenue_without_repeats",
        raw_orders=[order("1"), order("1", day="2025-2-1", at=later), order(None)],
        raw_payments=[
            payment("1", "5", payment_id="p"),
            payment("1", "500", payment_id="p", at=later),
            *[payment("1", "1")] * 2,
        ],
    ) == [(FEB, "SE", 1, 7)]


def test_country_at_order_time_falls_back_to_earliest_record(run):
    records = [
        (1, "a", None, "DE", datetime(2025, 1, 20)),
        (2, "a", None, "FR", datetime(2025, 1, 10, 23, 59, 59)),
        (3, "a", None, "SE", datetime(2025, 3, 1)),
    ]
    tables = build_sales_tables(
        ("a", "2025-1-9", 1), ("a", "2025-1-10", 2), ("a", "2025-1-25", 4)
    )
    assert run("revenue_by_country_at_order_time", raw_customers=records, **tables) == [
        ("DE", "SE", 1, 1),
        ("FR", "SE", 2, 6),
    ]


def test_segment_upper_bound_is_inclusive_and_negative_spend_has_no_segment(run):
    totals = {"a": 50, "b": 50.0001, "c": -0.0099, "d": -0.01}
    tables = build_sales_tables(
        *((customer_id, "2025-1-1", usd) for customer_id, usd in totals.items()),
        ("a", "2025-3-1", 0),
    )
    labels = run("customer_segment_labels", **tables)
    assert labels[0] == ("a", "A", "SE", JAN, MAR, True, 50, "$0.01–50")
    assert [row[-1] for row in labels[1:]] == ["$50.01–200", "$0 (no revenue)", None]


def test_tied_values_get_equal_rfm_scores(run):
    totals = dict(zip("abcde", (1, 2, 2, 2, 9)))
    tables = build_sales_tables(
        *(
            (customer_id, f"2025-1-{10 - usd}", usd)
            for customer_id, usd in totals.items()
        )
    )
    scores = [row[-3:] for row in run("customer_rfm_scores", **tables)]
    assert scores == [(5, 1, 1), (2, 1, 2), (2, 1, 2), (2, 1, 2), (1, 1, 5)]


def test_abc_tier_uses_preceding_cumulative_share_and_breaks_ties_by_id(run):
    totals = {"e": 80, "a": 10, "c": 5, "b": 5, "d": 0}
    tables = build_sales_tables(
        *((customer_id, "2025-1-1", usd) for customer_id, usd in totals.items())
    )
    assert run("revenue_concentration", **tables) == [
        ("a", 10, 2, 0.9, "B"),
        ("b", 5, 3, 0.95, "B"),
        ("c", 5, 4, 1, "C"),
        ("e", 80, 1, 0.8, "A"),
    ]


def test_ticket_trend_uses_calendar_days_and_can_be_exactly_flat(run):
    tables = build_sales_tables(
        *[("a", "2025-1-1", 30), ("a", "2025-1-11", 10)],
        *[("b", "2025-1-1", 0.1), ("b", "2025-1-2", 0.7), ("b", "2025-1-3", 0.1)],
        *[("c", "2025-1-1", 5), ("c", "2025-1-1", 9)],
    )
    assert run("customer_ticket_trend", **tables) == [
        ("a", 2, -2, "down"),
        ("b", 3, 0, "flat"),
    ]


def test_cohort_starts_with_unpaid_order_and_skips_inactive_months(run):
    first_orders = ((customer_id, "2024-12-31", 0) for customer_id in "abc")
    tables = build_sales_tables(
        *first_orders, ("a", "2025-2-1", 3), ("a", "2025-2-28", 4)
    )
    assert run("cohort_retention", **tables) == [
        (date(2024, 12, 1), 0, 3, 3, 100, 0),
        (date(2024, 12, 1), 2, 3, 1, 33.33, 7),
    ]


def test_repurchase_intervals_ignore_same_day_orders_and_use_lower_median(run):
    order_days = [
        ("a", 1),
        ("a", 1),
        ("a", 2),
        ("a", 4),
        ("b", 1),
        ("b", 5),
        ("b", 15),
        ("p", 1),
    ]
    tables = build_sales_tables(
        *((customer_id, f"2025-1-{day}", 1) for customer_id, day in order_days)
    )
    assert run("repurchase_intervals", **tables) == [("SE", 2, 4, 4.25, 2, 10)]


def test_segment_migration_compares_only_consecutive_years(run):
    tables = build_sales_tables(
        ("a", "2022-1-1", 9), ("b", "2024-1-1", 201), ("c", "2025-1-1", -1)
    )
    assert run("segment_migration", **tables) == [
        (2025, "$200+", "inactive", 1),
        (2025, "inactive", "negative", 1),
    ]


def test_spike_threshold_is_exclusive_and_baseline_window_is_28_days(run):
    order_dates = {"first": "2025-1-1", "edge": "2025-1-29", "alone": "2025-2-27"}
    failures = [
        payment(order_id, "1", status="failed")
        for order_id in ("first", *["edge"] * 9, "alone")
    ]
    assert run(
        "payment_failure_spikes",
        raw_orders=[order(order_id, day=day) for order_id, day in order_dates.items()],
        raw_payments=[payment("first", "1"), *failures],
    ) == [
        (date(2025, 1, 1), 2, 1, None, None, False),
        (date(2025, 1, 29), 9, 9, 0.5, 3, False),
        (date(2025, 2, 27), 1, 1, None, None, False),
    ]


def test_currency_mix_joins_duplicate_orders_and_converts_before_rounding(run):
    assert run(
        "payment_currency_mix",
        raw_orders=[order("1", currency="eur")] * 2 + [order(None)],
        raw_payments=[payment("1", "0.062", "GBP"), payment(None, "5")],
    ) == [("EUR", "GBP", 2, 0.12, 0.16)]


def test_retry_recovery_requires_success_at_or_after_failure(run):
    before = RECEIVED_AT - timedelta(seconds=1)
    after = RECEIVED_AT + timedelta(seconds=90)
    attempts = [
        *[
            ("tie", "FAILED", RECEIVED_AT),
            ("tie", "PAID", RECEIVED_AT),
            ("tie", "FAILED", after),
        ],
        *[
            ("early", "PAID", before),
            ("early", "FAILED", RECEIVED_AT),
            ("early", "FAILED", RECEIVED_AT),
        ],
        *[
            ("slow", "FAILED", RECEIVED_AT),
            ("slow", "FAILED", after),
            ("slow", "PAID", after),
        ],
    ]
    payments = [
        payment(order_id, None, None, status, ts) for order_id, status, ts in attempts
    ]
    assert run("payment_retry_recovery", raw_payments=payments) == [
        ("early", RECEIVED_AT, None, 2, None),
        ("slow", RECEIVED_AT, after, 2, 90),
        ("tie", RECEIVED_AT, RECEIVED_AT, 1, 0),
    ]


def test_dated_rates_use_corrected_quote_and_ignore_zero_or_future_quotes(run):
    quotes = [(1, 13, "2"), (2, 13, "1.5"), (3, 14, "0"), (4, 16, "9"), (5, 12, "7")]
    assert run(
        "payments_at_dated_rates",
        rate_quotes=[
            (quote_id, JUN.replace(day=day), " eur", Decimal(rate))
            for quote_id, day, rate in quotes
        ],
        raw_payments=[
            payment("1", "10", "EUR"),
            payment("2", "100", "EUR", at=datetime(2025, 6, 11)),
            payment("3", "5", "JPY"),
        ],
    ) == [(JUN, "EUR", 2, 1, 15, 121), (JUN, "JPY", 1, 1, None, None)]


def test_settlement_uses_cent_precision_and_unpaid_means_no_payments(run):
    paid_amounts = {
        "nothing": "0",
        "half a cent short": "9.995",
        "a cent over": "10.01",
    }
    assert run(
        "settlement_summary",
        raw_orders=[*map(order, paid_amounts), order("free", amount="0")],
        raw_payments=[payment(*entry) for entry in paid_amounts.items()],
    ) == [
        (JAN, "SE", "overpaid", 1, 10, 10.01),
        (JAN, "SE", "settled", 1, 10, 10),
        (JAN, "SE", "underpaid", 1, 10, 0),
        (JAN, "SE", "unpaid", 1, 0, 0),
    ]


def test_overpayments_offset_debts_and_tied_debtors_rank_by_id(run):
    tables = build_sales_tables(
        *(
            (customer_id, "2025-1-1", usd)
            for customer_id, usd in zip("baacc", (5, 0, 15, 0, 20))
        )
    )
    assert run("top_debtors_by_country", **tables) == [
        ("SE", 1, "a", "A", 5, 1),
        ("SE", 2, "b", "B", 5, 1),
    ]


def test_column_profile_distinguishes_blank_from_padded_and_includes_empty_tables(run):
    names = [None, "", "\N{IDEOGRAPHIC SPACE}", "Bo", " Bo", "bo", "🛒🛒🛒🛒"]
    customers = [(i, "a", name, None, RECEIVED_AT) for i, name in enumerate(names)]
    profile = run("raw_column_profile", raw_customers=customers)
    assert len(profile) == 13
    assert ("raw_customers", "name", 7, 1, 2, 1, 3, 4) in profile
    assert ("raw_orders", "amount", 0, 0, 0, 0, 0, 0) in profile


def test_ingestion_quality_accounts_for_later_records(run):
    next_day = RECEIVED_AT + timedelta(days=1)
    assert run(
        "daily_intake_quality",
        raw_customers=[
            (1, "a", None, "SE", RECEIVED_AT),
            (2, "a", None, "SE", next_day),
        ],
        raw_orders=[order("1"), order("2"), order("3", "nobody", "31-2-2025", "n/a")],
    ) == [
        ("customers", RECEIVED_AT.date(), "superseded", 1, 100),
        ("customers", next_day.date(), "kept", 1, 100),
        ("orders", RECEIVED_AT.date(), "bad_date", 1, 33.33),
        ("orders", RECEIVED_AT.date(), "kept", 2, 66.67),
    ]


def test_ambiguous_date_is_not_flagged_when_both_parses_are_equally_close_to_arrival(
    run,
):
    midpoint = datetime(2025, 3, 19)
    earlier = datetime(2025, 3, 18)
    orders = [
        order("tie", day="3/4/2025", at=midpoint),
        order("closer", day=" 3/4/2025 ", at=earlier),
        order("same", day="4/4/2025"),
        order("plain", day="13/4/2025"),
    ]
    raw_and_parsed_dates = "3/4/2025", date(2025, 4, 3), date(2025, 3, 4)
    assert run("ambiguous_order_dates", raw_orders=orders) == [
        ("closer", *raw_and_parsed_dates, earlier.date(), True),
        ("tie", *raw_and_parsed_dates, midpoint.date(), False),
    ]


def test_currency_without_exchange_rate_is_listed_with_zero_usd_value(run):
    amounts = [("0.05", "eur"), ("-3", " $"), ("n/a", "EUR"), ("8", " ")]
    orders = [order(None, None, None, *amount) for amount in amounts]
    assert run("order_value_by_currency", raw_orders=orders) == [
        ("$", False, 1, -3, 0),
        ("EUR", True, 1, 0.05, 0.055),
    ]


MATCHING = {
    "raw_orders": [
        *[order("7")] * 3,
        order("7", amount="n/a"),
        order("bad", currency="JPY"),
    ],
    "raw_payments": [
        payment("7", "10", "EUR"),
        *(payment("007", usd) for usd in ("4", "-4")),
        payment("bad", "20"),
        payment(None, "300"),
    ],
}


def test_any_valid_order_row_matches_payment_and_unmatched_zero_totals_are_reported(
    run,
):
    assert run("unmatched_payments", **MATCHING) == [
        ("007", "unknown_order", 2, 0),
        ("bad", "rejected_order", 1, 20),
    ]


def test_reconciliation_counts_payment_again_for_each_valid_duplicate_order(run):
    assert run("revenue_reconciliation", **MATCHING) == [(JUN, 331, 300, 20, 22, 33)]


def test_unknown_customer_report_counts_only_well_formed_orders(run):
    orders = [
        order(None, "stateless", "2025-3-1", "0.05", "GBP"),
        order("1", "stateless", "2025-4-1", "n/a"),
        *[order("2", "A")] * 2,
        order("3", " "),
    ]
    customers = [*CUSTOMERS, (99, "stateless", None, " ", RECEIVED_AT)]
    assert_same_rows(
        run("unknown_customer_orders", raw_orders=orders, raw_customers=customers),
        [("A", "no_record", 2, JAN, 20.0), ("stateless", "no_country", 1, MAR, 0.065)],
    )
