"""Measure the impact of different exchange rates or date formats on every report."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.books import Books
from tillbook.functions.money import Rates
from tillbook.functions.text import clean_code
from tillbook.jobs.reports import ReportRun, revenue_reports, run_revenue_reports
from tillbook.rules import STANDARD_RULES, Rules


def latest_rates(quotes_df: DataFrame) -> Rates:
    """Return the latest positive rate per currency, by quote date then ID, with USD fixed at 1."""
    latest_df = (
        quotes_df.withColumn("currency", clean_code("currency"))
        .filter(F.col("currency").isNotNull() & (F.col("usd_per_unit") > 0))
        .groupBy("currency")
        .agg(F.max_by("usd_per_unit", F.struct("quote_date", "quote_id")))
    )
    return {**dict(sorted(latest_df.collect())), "USD": Decimal(1)}


def restate_reports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    new_rules: Rules,
    standard_rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Write the eleven reports using `new_rules` and compare all results with `standard_rules`.

    The new rules apply to all dates and affect both row validation and amounts. Returns one row
    per `report`, with its row count and control total under each rule set.
    """

    def get_control_totals(run: ReportRun, prefix: str) -> DataFrame:
        return (
            run.control_totals()
            .drop("saved")
            .toDF("report", f"{prefix}_rows", f"{prefix}_total")
        )

    standard_run = revenue_reports(Books.open(spark, input_dir, standard_rules))
    restated_run = run_revenue_reports(spark, input_dir, output_dir, new_rules)
    return get_control_totals(standard_run, "standard").join(
        get_control_totals(restated_run, "new"), "report"
    )
