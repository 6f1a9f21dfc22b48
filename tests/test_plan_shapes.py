"""Tests for the physical plan properties that queries need in order to scale."""

import re
from datetime import date

import pytest

from tests.plans import (
    is_shuffled_before_any_join,
    explain_plan,
    recorded_plans,
    find_file_scans,
)
from tests.support import LARGE_INPUT_CONF, sample_data_dir, settings
from tillbook import Books
from tillbook.jobs.refresh import MonthlyFacts
from tillbook.operators.joins import SMALL_INPUT_BYTES_CONF
from tillbook.plans.catalog import get_all_queries, get_area_queries
from tillbook.streaming.orders import OrderBalances

QUERIES = get_all_queries()
REPORTS = [
    *get_area_queries("preparation"),
    *get_area_queries("revenue"),
    *get_area_queries("payments"),
]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_python_udfs_and_nested_loop_joins(spark, awkward_dir, name):
    plan = explain_plan(QUERIES[name](spark, awkward_dir))
    assert not re.search(
        "Python|InArrow|InPandas|CartesianProduct|NestedLoopJoin", plan
    )


def test_fact_table_scans_each_feed_once_with_column_pruning(spark, awkward_dir):
    plan = explain_plan(
        QUERIES["daily_revenue_by_country"](spark, awkward_dir), "formatted"
    )
    scans = [
        re.findall(r"(\w+):", schema)
        for schema in re.findall("ReadSchema: struct<(.*)>", plan)
    ]
    assert sorted(scans) == [
        ["line_no", "customer_id", "country"],
        ["order_id", "customer_id", "order_date", "amount", "currency"],
        ["order_id", "paid_amount", "currency", "status"],
    ]


def test_each_date_and_amount_is_parsed_once(spark, awkward_dir):
    plan = explain_plan(QUERIES["daily_revenue_by_country"](spark, awkward_dir))
    num_date_formats, num_amount_formats = 5, 2
    assert plan.count("RLIKE") == num_date_formats + 2 * num_amount_formats


def test_unsuccessful_payments_are_filtered_before_amount_parsing(spark, awkward_dir):
    plan = explain_plan(QUERIES["paid_totals"](spark, awkward_dir))
    assert plan.index("<=> PAID") > plan.rindex("RLIKE")


def test_large_feeds_use_salted_sort_merge_joins(spark_as_if_large, awkward_dir):
    plan = explain_plan(QUERIES["enriched_orders"](spark_as_if_large, awkward_dir))
    joins = re.findall(r"\w+Join .*", plan)
    assert len(joins) == 2
    assert all(join.startswith("SortMerge") and "_salt" in join for join in joins)


def test_top_n_limits_are_applied_before_shuffle(spark, awkward_dir):
    assert "TakeOrderedAndProject" in explain_plan(
        QUERIES["top_underpaid_orders"](spark, awkward_dir)
    )
    for name in "top_debtors_by_country", "order_audit_sample":
        assert re.search(
            "WindowGroupLimit.*Partial", explain_plan(QUERIES[name](spark, awkward_dir))
        )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        # Orders are scanned twice: once to sample both join keys and once to read the data.
        (
            "revenue_reports_job",
            {"raw_customers": 1, "raw_orders": 2, "raw_payments": 1},
        ),
        ("payment_retry_recovery", {"raw_payments": 1}),
        ("revenue_by_country_at_order_time", {"raw_customers": 2}),
    ],
)
def test_large_feeds_have_no_redundant_scans(
    spark_as_if_large, awkward_dir, name, expected
):
    with recorded_plans(spark_as_if_large) as plans:
        QUERIES[name](spark_as_if_large, awkward_dir).collect()
    assert {table: len(find_file_scans(plans, table)) for table in expected} == expected


def test_csv_folder_job_splits_each_line_once(spark_as_if_large, awkward_dir):
    with recorded_plans(spark_as_if_large) as plans:
        QUERIES["csv_folder_reports_job"](spark_as_if_large, awkward_dir)
    header_scan, hot_file_scan, record_scan = find_file_scans(plans, "csv_lines")
    has_split = [
        "split(line_text" in "".join(scan)
        for scan in (header_scan, hot_file_scan, record_scan)
    ]
    assert has_split == [False, False, True]


@pytest.mark.parametrize(
    ("name", "stored"),
    [
        ("paid_totals_merge", "stored_paid_totals/data"),
        ("customer_master_upsert", "stored_customers/data"),
        ("stream_retry_bursts", "runs/data"),
        ("stream_unpaid_order_alerts", "alerts/data"),
        ("stream_daily_revenue", "order-days"),
        ("stream_order_intake", "known-customers"),
    ],
)
def test_incremental_batches_join_stored_table_without_shuffling_it(
    spark_as_if_large, awkward_dir, name, stored
):
    with recorded_plans(spark_as_if_large) as plans:
        QUERIES[name](spark_as_if_large, awkward_dir)
    scans = find_file_scans(plans, stored)
    assert len(scans) >= 3 and not any(map(is_shuffled_before_any_join, scans))


def test_balances_join_without_shuffling_customer_master_or_hot_key_orders(
    spark_as_if_large, awkward_dir, tmp_path
):
    books = Books.open(spark_as_if_large, awkward_dir)
    job = OrderBalances(
        spark_as_if_large, str(tmp_path), books.customers, books.hot_keys
    )
    with recorded_plans(spark_as_if_large) as plans:
        job.transform(books.raw_orders, books.raw_payments).collect()
    assert not any(
        map(is_shuffled_before_any_join, find_file_scans(plans, "known-customers"))
    )
    regular_keys_shuffled, hot_keys_shuffled = map(
        is_shuffled_before_any_join, find_file_scans(plans[-1:], "raw_orders")
    )
    assert regular_keys_shuffled and not hot_keys_shuffled


def test_small_incremental_refresh_does_not_shuffle_full_feeds(spark, tmp_path):
    books = Books.open(spark, sample_data_dir("sf0.01"))
    cutoff = date(2025, 12, 31)
    facts = MonthlyFacts(spark, str(tmp_path))
    facts.build(books.received_before(cutoff))
    large_feed_conf = {**LARGE_INPUT_CONF, SMALL_INPUT_BYTES_CONF: "50000"}
    with settings(spark, large_feed_conf), recorded_plans(spark) as plans:
        assert facts.refresh(books, cutoff)
    full_scans = [
        scan
        for scan in find_file_scans(plans, "raw_")
        if "GreaterThanOrEqual" not in scan[0]
    ]
    assert len(full_scans) == 3 and not any(
        map(is_shuffled_before_any_join, full_scans)
    )
