"""CSV ingestion and export.

Queries that read CSV load the file contents from the `csv_lines` table, which has one row per line
of each delivered file. `CsvDelivery.open` and `run_csv_folder_reports` read a folder directly.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.books import Books
from tillbook.jobs.exports import export_customers
from tillbook.jobs.reports import run_revenue_reports, write_core_reports
from tillbook.operators.cleaning import clean_customers
from tillbook.operators.enrichment import FACT_COLUMNS
from tillbook.plans.query import resolve_output_folder, query
from tillbook.rules import STANDARD_RULES, Rules
from tillbook.sources.csv_delivery import CsvDelivery
from tillbook.sources.csv_tables import with_record_position, write_csv
from tillbook.sources.feeds import CUSTOMERS, ORDERS, PAYMENTS, read_table
from tillbook.sources.scratch import save_table, create_scratch_folder


@query
def revenue_reports_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Run the full report job and return control totals for its fourteen outputs."""
    output_dir = output_dir or create_scratch_folder(spark, "reports")
    return run_revenue_reports(spark, data_dir, output_dir, rules).control_totals()


@query
def csv_folder_reports_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Write the three core reports from CSV exports and return the saved daily revenue report."""
    output_dir = output_dir or create_scratch_folder(spark, "reports")
    report_run = write_core_reports(
        _read_csv_delivery(spark, data_dir), output_dir, rules
    )
    return report_run.saved["daily_revenue_by_country"].rows


@query
def csv_file_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each CSV file's columns and records, and quarantine data that cannot be loaded."""
    delivery = _read_csv_delivery(spark, data_dir)
    save_table(
        delivery.set_aside(), resolve_output_folder(spark, output_dir, "quarantine")
    )
    return delivery.validation()


@query
def csv_scan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union order files with differing headers, including each record's source file and line."""
    return _read_csv_delivery(spark, data_dir).records(ORDERS, optional=["channel"])


@query
def csv_scan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union payment files with differing headers, including each record's source file and line."""
    return _read_csv_delivery(spark, data_dir).records(PAYMENTS, optional=["channel"])


@query
def csv_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest record across CSV files, with its source file and line."""
    latest = clean_customers(_read_csv_delivery(spark, data_dir).read_feed(CUSTOMERS))
    return latest.select(*CUSTOMERS.columns, "line_no.*")


@query
def customer_csv_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Export the customer master as sorted CSV, and return its records with their positions."""
    output_dir = output_dir or create_scratch_folder(spark, "customer-export")
    customers = Books.open(spark, data_dir, rules).customers
    return with_record_position(export_customers(customers, output_dir))


@query
def csv_roundtrip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Export the order fact table as CSV and read it back, preserving dates and amounts."""
    facts = Books.open(spark, data_dir, rules).enriched.select(*FACT_COLUMNS)
    return write_csv(facts, resolve_output_folder(spark, output_dir, "enriched_orders"))


def _read_csv_delivery(spark: SparkSession, data_dir: str) -> CsvDelivery:
    return CsvDelivery(read_table(spark, data_dir, "csv_lines"))
