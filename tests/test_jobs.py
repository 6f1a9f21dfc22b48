"""Tests for batch job output, failure recovery and idempotency."""

import csv
import os
from collections import defaultdict
from datetime import date, datetime
from pathlib import Path

import pytest

from tests.awkward_shop import generate_edge_case_tables
from tests.support import (
    Stopped,
    assert_matches_sql,
    csv_records,
    expected_rows,
    collect_sorted_rows,
    sample_data_dir,
    stop_at_marker,
    write_data_dir,
)
from tillbook import Books, Rules
from tillbook.functions.dates import WEEKDAYS
from tillbook.functions.segments import SPEND_SEGMENTS
from tillbook.jobs.incremental import CustomerMaster, PaidTotals
from tillbook.jobs.refresh import MonthlyFacts
from tillbook.jobs.reports import run_csv_folder_reports, run_revenue_reports
from tillbook.jobs.restatement import PublishedRevenue
from tillbook.plans.catalog import get_all_queries
from tillbook.reports.payments import payment_rate
from tillbook.sources.csv_exports import CsvOptions
from tillbook.sources.feeds import CUSTOMERS, FEEDS, PAYMENTS

QUERIES = get_all_queries()


def test_report_job_overwrites_stale_output_with_sorted_reports(
    spark_as_if_large, awkward_dir, tmp_path
):
    stale_files = [
        tmp_path / "country_metrics/old.csv",
        tmp_path / "customer_metrics/_temporary/0/x",
    ]
    for stale_file in stale_files:
        stale_file.parent.mkdir(parents=True)
        stale_file.write_text("left by an earlier run\n")

    run = run_revenue_reports(spark_as_if_large, awkward_dir, str(tmp_path))

    assert not any(stale_file.exists() for stale_file in stale_files)
    assert len(run.saved) == 11 and {path.name for path in tmp_path.iterdir()} == set(
        run.saved
    )
    for name, report in {**run.saved, **run.figures}.items():
        assert_matches_sql(report.rows, QUERIES[name], awkward_dir)

    def read_leading_columns(name, num_columns=1):
        return [
            tuple(record.values())[:num_columns]
            for record in csv_records(tmp_path / name)
        ]

    custom_order_reports = {
        "order_payment_gap",
        "revenue_by_weekday",
        "customer_spend_segments",
    }
    for name in set(run.saved) - custom_order_reports:
        assert read_leading_columns(name, 2) == sorted(
            read_leading_columns(name, 2)
        ), name
    assert read_leading_columns("revenue_by_weekday") == [(day,) for day in WEEKDAYS]
    assert read_leading_columns("customer_spend_segments") == [
        (label,) for label, _ in SPEND_SEGMENTS
    ]


@pytest.mark.parametrize(
    "name",
    [
        "rejected_customers",
        "csv_file_validation",
        "customer_csv_export",
        "customer_country_history",
        "approx_rolling_buyers",
        "enriched_orders_refresh",
    ],
)
def test_unrelated_files_in_output_dir_are_preserved(
    spark, awkward_dir, tmp_path, name
):
    (tmp_path / "notes.txt").write_text("not written by the job")
    QUERIES[name](spark, awkward_dir, str(tmp_path))
    assert (tmp_path / "notes.txt").exists() and len(os.listdir(tmp_path)) == 2


def test_report_job_results_match_for_csv_and_parquet_input(spark, tmp_path):
    tables = generate_edge_case_tables()
    # CSV exports cannot distinguish an empty status from null, so normalize empty statuses to null.
    tables[PAYMENTS.table] = [
        (*row[:4], row[4] or None, row[5]) for row in tables[PAYMENTS.table]
    ]
    tables_dir = write_data_dir(tmp_path / "tables", **tables)
    tables[CUSTOMERS.table] = [row[1:] for row in sorted(tables[CUSTOMERS.table])]
    for feed in FEEDS:
        with open(
            tmp_path / f"{feed.name}.csv", "w", newline="", encoding="utf-8"
        ) as export:
            csv.writer(export).writerows(
                [feed.columns, *(row[:-1] for row in tables[feed.table])]
            )
    rules = Rules(csv=CsvOptions(multi_line=tuple(feed.name for feed in FEEDS)))
    run = run_revenue_reports(spark, str(tmp_path), str(tmp_path / "out"), rules)
    assert_matches_sql(run.control_totals(), QUERIES["revenue_reports_job"], tables_dir)


def test_csv_folder_job_results_match_for_files_and_lines_table(
    spark, awkward_dir, tmp_path
):
    contents = defaultdict(str)
    for path, _, text in generate_edge_case_tables()["csv_lines"]:
        contents[tmp_path / "in" / path] += text + "\n"
    for path, text in contents.items():
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text, encoding="utf-8")

    run = run_csv_folder_reports(spark, str(tmp_path / "in"), str(tmp_path / "out"))

    daily_revenue_df = run.saved["daily_revenue_by_country"].rows
    assert_matches_sql(daily_revenue_df, QUERIES["csv_folder_reports_job"], awkward_dir)
    quarantine_df = spark.read.parquet(str(tmp_path / "out/quarantine"))
    malformed_count = sum(
        row[-1] for row in expected_rows(QUERIES["csv_file_validation"], awkward_dir)
    )
    assert (
        quarantine_df.filter("reason != 'refused_file'").count() == malformed_count > 0
    )


@pytest.mark.parametrize(
    ("table_class", "feed", "query"),
    [
        (CustomerMaster, CUSTOMERS, "customer_master_upsert"),
        (PaidTotals, PAYMENTS, "paid_totals_merge"),
    ],
)
def test_incremental_load_handles_failures_new_data_and_changed_batch_boundaries(
    spark, awkward_dir, tmp_path, table_class, feed, query
):
    books = Books.open(spark, awkward_dir)
    table_class(spark, str(tmp_path)).catch_up(
        books.received_before(date(2024, 9, 1)).raw(feed), 1
    )
    with pytest.raises(Stopped), stop_at_marker(2):
        table_class(spark, str(tmp_path)).catch_up(books.raw(feed), 3)

    resumed = table_class(spark, str(tmp_path))
    resumed.catch_up(books.raw(feed), 1)
    batches = resumed.table.batches()
    resumed.catch_up(books.raw(feed))
    assert not resumed.merge(batches[0], books.raw(feed))
    assert resumed.table.batches() == batches and len(batches) == 3
    assert_matches_sql(resumed.read(), QUERIES[query], awkward_dir)


def files_by_month(facts: MonthlyFacts) -> dict[date, set[str]]:
    return {
        date.fromisoformat(partition.name.removeprefix("month=")): set(
            os.listdir(partition)
        )
        for partition in Path(facts.folder).glob("month=*")
    }


def test_refresh_rewrites_only_changed_partitions(spark, tmp_path):
    data_dir = sample_data_dir("sf0.001")
    cutoff = date(2025, 12, 20)
    books = Books.open(spark, data_dir)
    facts = MonthlyFacts(spark, str(tmp_path))
    facts.build(books.received_before(cutoff))
    before = files_by_month(facts)

    rewritten_months = facts.refresh(books, cutoff)

    after = files_by_month(facts)
    assert rewritten_months == sorted(
        month for month in after if after[month] != before.get(month)
    )
    assert 0 < len(rewritten_months) < len(after)
    assert facts.refresh(books, cutoff) == [] and files_by_month(facts) == after

    # A failure during partition overwrite can leave a month's partition empty.
    empty_partition_path = f"{facts.folder}/month={rewritten_months[-1]}"
    facts.read().drop("month").limit(0).write.parquet(empty_partition_path, "overwrite")
    assert facts.refresh(books, cutoff) == rewritten_months[-1:]
    assert_matches_sql(
        facts.read().drop("month", "is_paid"), QUERIES["enriched_orders"], data_dir
    )
    assert_matches_sql(payment_rate(facts.read()), QUERIES["payment_rate"], data_dir)


def test_refresh_handles_extreme_order_dates(spark, tmp_path):
    days = [date.min, date(1582, 10, 10), date.max]
    received_at = datetime(2025, 12, 31)
    data_dir = write_data_dir(
        tmp_path,
        raw_customers=[(1, "1", "Made up", "SE", received_at)],
        raw_orders=[
            (None, "1", day.isoformat(), "5", "USD", received_at) for day in days
        ],
    )
    result_df = QUERIES["enriched_orders_refresh"](spark, data_dir)
    assert collect_sorted_rows(result_df) == [
        (day.replace(day=1), 0, 1, 0, 0, True) for day in days
    ]


def test_restatement_applies_changes_exactly_once(spark, awkward_dir, tmp_path):
    restate = QUERIES["daily_revenue_restatement"]
    with pytest.raises(Stopped), stop_at_marker(2):
        restate(spark, awkward_dir, str(tmp_path))
    changes = collect_sorted_rows(restate(spark, awkward_dir, str(tmp_path)))
    assert {row[2] for row in changes} == {"insert", "update", "delete"}

    assert_matches_sql(restate(spark, awkward_dir, str(tmp_path)), restate, awkward_dir)
    published_df = PublishedRevenue(spark, str(tmp_path / "published_revenue")).read()
    assert_matches_sql(published_df, QUERIES["daily_revenue_by_country"], awkward_dir)
