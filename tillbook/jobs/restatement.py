"""Restate the published daily revenue report for late-arriving data, keeping an audit trail."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import ROUNDED_TYPE
from tillbook.sources import files
from tillbook.sources.scratch import materialize, save_table
from tillbook.sources.stored import UpsertTable

_KEY_COLUMNS = ["date", "country"]
_SCHEMA = (
    f"date date, country string, total_orders long, total_revenue_usd {ROUNDED_TYPE}"
)


class PublishedRevenue:
    """Daily revenue by country under `report/`, with a change log per version under `changes/`."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.folder = base_dir
        self.table = UpsertTable(
            spark, files.join(base_dir, "report"), _SCHEMA, _KEY_COLUMNS
        )

    def read(self) -> DataFrame:
        """Read the current version of the report."""
        return self.table.read()

    def editions(self) -> list[str]:
        """Return the names of the published versions, oldest first."""
        return self.table.batches()

    def publish(self, report_df: DataFrame) -> DataFrame:
        """Update the stored report to match `report_df` and return the applied changes.

        The change log is written before the upsert. No new version is created if the report is
        identical to the stored one.
        """
        changes_df = materialize(
            report_changes(self.read(), report_df), "report-changes"
        )
        if not (self.editions() and changes_df.isEmpty()):
            version = f"edition-{len(self.editions()) + 1}"
            changes_df = save_table(
                changes_df, files.join(self.folder, "changes", version)
            )
            updates_df = changes_df.withColumnsRenamed(
                {"new_orders": "total_orders", "new_revenue_usd": "total_revenue_usd"}
            )
            self.table.upsert(version, updates_df, deleted=F.col("action") == "delete")
        return changes_df


def report_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two daily revenue reports and return the inserts, updates and deletes."""

    def prefix_metrics(report_df: DataFrame, prefix: str) -> DataFrame:
        metrics_df = report_df.select(
            *_KEY_COLUMNS, "total_orders", "total_revenue_usd"
        )
        return metrics_df.toDF(
            *_KEY_COLUMNS, f"{prefix}_orders", f"{prefix}_revenue_usd"
        )

    old_orders = F.col("old_orders")
    new_orders = F.col("new_orders")
    old_revenue = F.col("old_revenue_usd")
    new_revenue = F.col("new_revenue_usd")
    action = (
        F.when(old_orders.isNull(), "insert")
        .when(new_orders.isNull(), "delete")
        .when((old_orders != new_orders) | (old_revenue != new_revenue), "update")
    )
    return (
        prefix_metrics(old_df, "old")
        .join(prefix_metrics(new_df, "new"), _KEY_COLUMNS, "full")
        .select(
            *_KEY_COLUMNS,
            action.alias("action"),
            old_orders,
            old_revenue,
            new_orders,
            new_revenue,
        )
        .filter(F.col("action").isNotNull())
    )
