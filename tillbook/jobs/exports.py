"""Exports for downstream systems."""

from pyspark.sql import DataFrame

from tillbook.sources import files
from tillbook.sources.csv_tables import write_csv
from tillbook.sources.feeds import CUSTOMERS


def export_customers(customers: DataFrame, output_dir: str) -> DataFrame:
    """Write the customer master as CSV, sorted lexicographically by ID, and read it back.

    Overwrites any previous export in `customer_master/` under `output_dir`.
    """
    export_dir = files.join(output_dir, "customer_master")
    return write_csv(customers.select(*CUSTOMERS.columns), export_dir, ["customer_id"])
