"""Test duplicates, double charges, collection curves and unparseable values on synthetic data."""

from datetime import date, datetime, timedelta

import pytest

from tests.support import create_df, collect_sorted_rows, write_data_dir
from tillbook.functions.money import parse_amount
from tillbook.plans.payments.queries import collection_curve
from tillbook.plans.quality import queries
from tillbook.quality.duplicates import cluster_duplicate_accounts
from tillbook.quality.profile import profile_unparseable_formats


def day(offset: int) -> datetime:
    return datetime(2025, 5, 1, 12) + timedelta(days=offset)


@pytest.fixture
def shop(tmp_path):
    orders = [
        *[("copied", "1", "10", day(0))] * 2,
        *[("resent", "1", "20", day(n)) for n in (0, 1)],
        *[("amended", "1", amount, day(n)) for n, amount in enumerate(["15", "30"])],
        *[("collision", customer_id, "40", day(0)) for customer_id in "12"],
    ]
    payments = [
        *[("delivered twice", "copied", "10", day(n)) for n in (0, 50)],
        *[(f"charged twice {n}", "resent", "20", day(n)) for n in (7, 8)],
        *[(f"instalment {n}", "amended", "15", day(n)) for n in (-1, 91)],
    ]
    return write_data_dir(
        tmp_path,
        raw_customers=[(n, str(n), None, "SE", day(0)) for n in (1, 2)],
        raw_orders=[
            (*ids, "2025-5-1", amount, "EUR", received_at)
            for *ids, amount, received_at in orders
        ],
        raw_payments=[
            (*fields, "EUR", "PAID", received_at) for *fields, received_at in payments
        ],
    )


def test_duplicate_order_ids_are_classified_by_differing_fields(spark, shop):
    result = collect_sorted_rows(
        queries.repeated_order_ids(spark, shop).select("order_id", "kind")
    )
    assert result == [
        (kind, kind) for kind in ("amended", "collision", "copied", "resent")
    ]


def test_double_charges_exclude_redeliveries_and_installments(spark, shop):
    assert collect_sorted_rows(queries.double_charges(spark, shop)) == [
        ("resent", "1", 20, "EUR", 2, 0, 22)
    ]


def test_double_charges_are_detected_across_currencies_and_net_of_refunds(
    spark, tmp_path
):
    orders = {"abroad": "100", "refunded": "100", "partly": "100", "rounded": "33.33"}
    payments = [
        *[
            (f"{order_id} {n}", order_id, "110", "USD", "PAID")
            for order_id in orders
            for n in (1, 2)
        ],
        *[(f"cents {n}", "rounded", "36.66", "USD", "PAID") for n in (1, 2, 3)],
        *[("delivered twice", "partly", "30", "EUR", "REFUNDED")] * 2,
        ("too much", "refunded", "150", "USD", "REFUNDED"),
    ]
    data_dir = write_data_dir(
        tmp_path,
        raw_customers=[(1, "1", None, "SE", day(0))],
        raw_orders=[
            (order_id, "1", "2025-5-1", amount, "EUR", day(0))
            for order_id, amount in orders.items()
        ],
        raw_payments=[(*payment, day(0)) for payment in payments],
    )
    result = queries.double_charges(spark, data_dir).drop(
        "customer_id", "amount", "currency"
    )
    assert collect_sorted_rows(result) == [
        ("abroad", 2, 0, 110),
        ("partly", 2, 33, 77),
        ("refunded", 2, 150, 0),
        ("rounded", 3, 0, 73.32),
    ]


def test_collection_curve_deduplicates_payments_by_earliest_arrival(spark, shop):
    shares = (25, 45, 65, 65, 80)
    assert collect_sorted_rows(collection_curve(spark, shop)) == [
        (date(2025, 5, 1), 4, 110, *shares)
    ]


@pytest.mark.parametrize(
    ("as_of", "shares"),
    [
        (date(2025, 5, 8), (None, None, None, None, 45)),
        (date(2025, 6, 29), (25, 45, None, None, 65)),
        (date(2025, 6, 30), (25, 45, 65, None, 65)),
    ],
)
def test_collection_share_is_null_until_window_closes_for_entire_cohort(
    spark, shop, as_of, shares
):
    assert collect_sorted_rows(collection_curve(spark, shop, as_of)) == [
        (date(2025, 5, 1), 4, 110, *shares)
    ]


def test_unparseable_values_are_grouped_by_format_pattern(spark):
    values = [
        "12,50 EUR",
        " 7,5 kr ",
        "see the note",
        "n/a",
        "5",
        " ",
        None,
        "word " * 9000,
    ]
    df = create_df(spark, "amount string", [(value,) for value in values])
    assert collect_sorted_rows(
        profile_unparseable_formats("orders", df, "amount", parse_amount).drop("field")
    ) == [
        ("9,9 a", 2, "12,50 EUR"),
        ("a", 2, "see the note"),
        ("a/a", 1, "n/a"),
    ]


def test_accounts_cluster_transitively_by_id_stem_and_name_ignoring_placeholders(spark):
    linked = [
        ("9", "Ana", "SE"),
        ("8", "ANA", "SE"),
        ("008x", "Bo", "PT"),
        ("7", "bo", "PT"),
    ]
    singletons = [
        ("4", "Ana", "PT"),
        ("5", "Guest", "SE"),
        ("6", "Guest", "SE"),
        ("x", None, "SE"),
    ]
    customers = create_df(
        spark, "customer_id string, name string, country string", linked + singletons
    )
    expected = [(row[0], "008x", 4) for row in linked] + [
        (row[0], row[0], 1) for row in singletons
    ]
    assert collect_sorted_rows(cluster_duplicate_accounts(customers)) == sorted(
        expected
    )
