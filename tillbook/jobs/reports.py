"""Jobs that build CSV reports from raw customers, orders and payments."""

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.books import Books
from tillbook.functions.money import sum_usd
from tillbook.operators.cleaning import PAID, sum_payments_by_order
from tillbook.operators.enrichment import FACT_COLUMNS, enrich_orders
from tillbook.reports import customers, payments, receivables, revenue, trends
from tillbook.rules import STANDARD_RULES, Rules
from tillbook.sources import files
from tillbook.sources.csv_delivery import CsvDelivery
from tillbook.sources.csv_tables import write_csv
from tillbook.sources.scratch import materialize, save_table


@dataclass(frozen=True)
class Report:
    """A report DataFrame and its output settings.

    Attributes:
        rows: The report data.
        control_column: The column summed as a control total to verify that a copy is complete.
        sort_by: The columns to sort by on write, for a report that is not already ordered.
    """

    rows: DataFrame
    control_column: str
    sort_by: tuple[str, ...] = ()


@dataclass(frozen=True)
class ReportRun:
    """The output of a job: `saved` reports read back from storage, and unsaved `figures`."""

    saved: Mapping[str, Report]
    figures: Mapping[str, Report] = field(default_factory=dict)

    def control_totals(self) -> DataFrame:
        """Return one row per result with its row count and control total."""
        totals = (
            report.rows.agg(
                F.lit(name).alias("report"),
                F.lit(name in self.saved).alias("saved"),
                F.count("*").alias("row_count"),
                sum_usd(report.control_column).alias("control_total"),
            )
            for name, report in {**self.saved, **self.figures}.items()
        )
        return reduce(DataFrame.union, totals)


def run_revenue_reports(
    spark: SparkSession, input_dir: str, output_dir: str, rules: Rules = STANDARD_RULES
) -> ReportRun:
    """Run the full job on a directory containing the three feeds in Parquet or CSV format."""
    return write_revenue_reports(Books.open(spark, input_dir, rules), output_dir)


def write_revenue_reports(books: Books, output_dir: str) -> ReportRun:
    """Write the eleven reports and return them with two KPIs and the ten most underpaid orders.

    Each report overwrites the directory of the same name under `output_dir`.
    """
    run = revenue_reports(books)
    return replace(
        run, saved=_save_reports(books.raw_orders.sparkSession, run.saved, output_dir)
    )


def revenue_reports(books: Books) -> ReportRun:
    """Build the `write_revenue_reports` results, unsaved, from one materialized fact table."""
    # Scan the largest feed once, for both the paid totals and the status breakdown.
    attempts_df = payments.attempts_per_status(books.raw_payments, books.rules)
    attempts_df = materialize(attempts_df, "attempts")
    paid_totals_df = sum_payments_by_order(
        attempts_df.filter(F.col("status") == PAID).dropna()
    )
    facts_df = _build_fact_table(books, paid_totals_df)
    gaps_df = receivables.order_payment_gap(facts_df, books.rules.rates)
    statuses_df = payments.attempts_by_order_date(attempts_df, facts_df)
    avg_ticket_df = customers.avg_ticket_over_time(facts_df)
    by_currency_df = revenue.revenue_by_currency(facts_df)
    segments_df = customers.customer_spend_segments(facts_df)
    daily_df = materialize(
        trends.daily_revenue(facts_df).toDF("order_date", "total_paid_usd"), "daily"
    )
    dod_df = trends.daily_revenue_dod(daily_df)
    moving_avg_df = trends.revenue_moving_avg(daily_df)
    reports = {
        **_build_core_reports(facts_df),
        "order_payment_gap": Report(gaps_df, "gap_usd"),
        "payment_status_breakdown": Report(
            statuses_df, "count", ("order_date", "status")
        ),
        "avg_ticket_over_time": Report(
            avg_ticket_df, "avg_ticket_usd", ("customer_id", "order_date")
        ),
        "customer_spend_segments": Report(segments_df, "customer_count"),
        "revenue_by_weekday": Report(
            revenue.revenue_by_weekday(facts_df), "total_revenue_usd"
        ),
        "daily_revenue_dod": Report(dod_df, "total_revenue_usd", ("order_date",)),
        "revenue_moving_avg_7d": Report(moving_avg_df, "ma_7d_usd", ("order_date",)),
        "revenue_by_currency": Report(
            by_currency_df, "total_revenue_usd", ("currency",)
        ),
    }
    figures = {
        "payment_rate": Report(payments.payment_rate(facts_df), "payment_rate_pct"),
        "repurchase_rate": Report(
            customers.repurchase_rate(facts_df), "repurchase_rate_pct"
        ),
        "top_underpaid_orders": Report(
            receivables.top_underpaid_orders(gaps_df), "gap_usd"
        ),
    }
    return ReportRun(reports, figures)


def run_csv_folder_reports(
    spark: SparkSession, input_dir: str, output_dir: str, rules: Rules = STANDARD_RULES
) -> ReportRun:
    """Run the core job on the CSV files under `customers/`, `orders/` and `payments/`."""
    return write_core_reports(CsvDelivery.open(spark, input_dir), output_dir, rules)


def write_core_reports(
    delivery: CsvDelivery, output_dir: str, rules: Rules = STANDARD_RULES
) -> ReportRun:
    """Write the three core reports, and write records that fail to load to `quarantine`."""
    feeds, quarantine_df = delivery.load()
    save_table(quarantine_df, files.join(output_dir, "quarantine"))
    books = Books(feeds.__getitem__, rules)
    facts_df = _build_fact_table(books, books.paid_totals)
    return ReportRun(
        _save_reports(facts_df.sparkSession, _build_core_reports(facts_df), output_dir)
    )


def _build_fact_table(books: Books, paid_totals_df: DataFrame) -> DataFrame:
    orders_df = books.well_formed_orders
    enriched_df = enrich_orders(
        orders_df, books.customers, paid_totals_df, hot_keys=books.hot_keys
    )
    return materialize(enriched_df.select(*FACT_COLUMNS, "is_paid"), "order-facts")


def _build_core_reports(facts_df: DataFrame) -> dict[str, Report]:
    by_day_df = revenue.daily_revenue_by_country(facts_df)
    by_customer_df = customers.customer_metrics(facts_df)
    by_country_df = revenue.country_metrics(facts_df)
    return {
        "daily_revenue_by_country": Report(
            by_day_df, "total_revenue_usd", ("date", "country")
        ),
        "customer_metrics": Report(
            by_customer_df, "avg_order_revenue_usd", ("customer_id",)
        ),
        "country_metrics": Report(by_country_df, "total_revenue_usd", ("country",)),
    }


def _save_reports(
    spark: SparkSession, reports: Mapping[str, Report], output_dir: str
) -> dict[str, Report]:
    """Write the reports concurrently so that a small report does not leave the cluster idle."""

    def write_report(name: str, report: Report) -> Report:
        saved_df = write_csv(report.rows, files.join(output_dir, name), report.sort_by)
        return replace(report, rows=saved_df)

    with ThreadPoolExecutor(len(reports)) as pool:
        # Wrap the target once per thread so that each gets its own copy of the job group and tags.
        futures = {
            name: pool.submit(
                inheritable_thread_target(spark)(write_report), name, report
            )
            for name, report in reports.items()
        }
        return {name: future.result() for name, future in futures.items()}
