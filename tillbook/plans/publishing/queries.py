"""Publish reports and tables for downstream consumers."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.books import Books
from tillbook.functions.money import USD
from tillbook.jobs.closing import close_months
from tillbook.jobs.mart import OrderMart
from tillbook.jobs.release import ReportReleases
from tillbook.jobs.rule_change import latest_rates, restate_reports
from tillbook.plans.query import query
from tillbook.rules import STANDARD_RULES, Rules
from tillbook.sources.csv_delivery import CsvDelivery
from tillbook.sources.feeds import read_table
from tillbook.sources.scratch import create_scratch_folder


@query
def csv_release_gate_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    allowed_loss: float = 0.1,
    *,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Submit a CSV delivery for release with a record loss threshold of `allowed_loss`, then 0."""
    delivery = CsvDelivery(read_table(spark, data_dir, "csv_lines"))
    releases = ReportReleases(
        spark, output_dir or create_scratch_folder(spark, "releases")
    )

    def attempt_release(run_number: int, loss_threshold: float) -> DataFrame:
        audit = releases.offer(delivery, loss_threshold, rules).drop("accepted_files")
        live_revenue = (
            F.lit(releases.live_revenue()).cast(USD).alias("live_revenue_usd")
        )
        return audit.select(F.lit(run_number).alias("run"), "*", live_revenue)

    return attempt_release(1, allowed_loss).union(attempt_release(2, 0))


@query
def rule_change_impact_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    added_date_form: str = "d.M.yyyy",
    *,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Restate all reports with the latest FX rates and an extra date format; return the impact."""
    rates = latest_rates(read_table(spark, data_dir, "rate_quotes"))
    new_rules = replace(
        rules, rates=rates, date_forms=(*rules.date_forms, added_date_form)
    )
    output_dir = output_dir or create_scratch_folder(spark, "reports")
    return restate_reports(spark, data_dir, output_dir, new_rules, rules)


@query
def order_mart_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Publish typed customer, order and payment tables to the data mart and return its KPIs."""
    mart = OrderMart(spark, output_dir or create_scratch_folder(spark, "mart"))
    mart.publish(Books.open(spark, data_dir, rules))
    return mart.key_figures()


@query
def month_end_close_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Post orders and payments to a ledger and compute monthly closing balances per customer."""
    output_dir = output_dir or create_scratch_folder(spark, "close")
    return close_months(Books.open(spark, data_dir, rules), output_dir)
