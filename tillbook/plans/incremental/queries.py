"""Incremental batch updates to stored tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.books import Books
from tillbook.jobs.incremental import CustomerMaster, PaidTotals
from tillbook.jobs.refresh import MonthlyFacts, compare_summaries
from tillbook.jobs.restatement import PublishedRevenue, report_changes
from tillbook.plans.query import resolve_output_folder, query
from tillbook.reports.revenue import daily_revenue_by_country
from tillbook.rules import STANDARD_RULES, Rules
from tillbook.sources.scratch import materialize, create_scratch_folder


@query
def customer_master_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 3,
    *,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Upsert unprocessed customer records into the stored customer master and return it."""
    master = CustomerMaster(
        spark, resolve_output_folder(spark, output_dir, "stored_customers")
    )
    master.catch_up(Books.open(spark, data_dir, rules).raw_customers, batches)
    return master.read()


@query
def paid_totals_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 3,
    *,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Merge unprocessed payments into the stored per-order totals and return the updated totals."""
    totals = PaidTotals(
        spark, resolve_output_folder(spark, output_dir, "stored_paid_totals"), rules
    )
    totals.catch_up(Books.open(spark, data_dir, rules).raw_payments, batches)
    return totals.read()


@query
def enriched_orders_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2025, 12, 31),
    *,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Build the fact table as of `cutoff`, apply later rows, and compare the monthly summaries."""
    books = Books.open(spark, data_dir, rules)
    facts = MonthlyFacts(
        spark, output_dir or create_scratch_folder(spark, "monthly-facts")
    )
    initial_summary = facts.build(books.received_before(cutoff))
    facts.refresh(books, since=cutoff)
    return compare_summaries(initial_summary, facts.summary())


@query
def daily_revenue_restatement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2025, 12, 1),
    *,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Publish daily revenue as of `cutoff`, restate it with later rows, and return the changes."""
    books = Books.open(spark, data_dir, rules)
    report = PublishedRevenue(
        spark, resolve_output_folder(spark, output_dir, "published_revenue")
    )
    initial_revenue = materialize(
        daily_revenue_by_country(books.received_before(cutoff).enriched), "report"
    )
    if not report.editions():
        report.publish(initial_revenue)
    report.publish(daily_revenue_by_country(books.enriched))
    return report_changes(initial_revenue, report.read())
