"""Audit a CSV delivery and publish its reports only if it passes the data quality checks."""

from decimal import Decimal

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import ROUNDED_TYPE, sum_usd
from tillbook.jobs.reports import write_core_reports
from tillbook.rules import STANDARD_RULES, Rules
from tillbook.sources import files
from tillbook.sources.csv_delivery import CsvDelivery
from tillbook.sources.csv_tables import read_csv
from tillbook.sources.scratch import materialize

_DAILY_REVENUE_SCHEMA = (
    f"date date, country string, total_orders long, total_revenue_usd {ROUNDED_TYPE}"
)


class ReleaseStoppedError(ValueError):
    """Raised when a delivery fails its audit. No reports are published."""


class ReportReleases:
    """Versioned releases of the three core reports, each in its own directory under `releases/`.

    A release is committed by creating an empty marker file of the same name under `released/`.
    Its reports therefore become visible atomically, and committed files are never overwritten.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self._releases = files.join(output_dir, "releases")
        self._markers = files.join(output_dir, "released")

    def live_folder(self) -> str | None:
        """Return the directory of the latest release, or None if there are no releases."""
        versions = self._released()
        return files.join(self._releases, versions[-1]) if versions else None

    def live_revenue(self) -> Decimal | None:
        """Read the latest release's daily revenue report, if any, and return its total."""
        if not (release_dir := self.live_folder()):
            return None
        daily_df = read_csv(
            self.spark,
            files.join(release_dir, "daily_revenue_by_country"),
            _DAILY_REVENUE_SCHEMA,
        )
        return daily_df.agg(sum_usd("total_revenue_usd")).first()[0]

    def offer(
        self,
        delivery: CsvDelivery,
        max_loss_ratio: float = 0,
        rules: Rules = STANDARD_RULES,
    ) -> DataFrame:
        """Publish the reports if every feed passes, and return the audit with a `released` flag."""
        audit_df = materialize(audit_delivery(delivery, max_loss_ratio), "audit")
        if all_passed := audit_df.filter(~F.col("passed")).isEmpty():
            version = f"{len(self._released()) + 1:08d}"
            write_core_reports(delivery, files.join(self._releases, version), rules)
            files.create_marker(self.spark, files.join(self._markers, version))
        return audit_df.withColumn("released", F.lit(all_passed))

    def _released(self) -> list[str]:
        return files.list_names(self.spark, self._markers, "[0-9]*")


def audit_delivery(delivery: CsvDelivery, max_loss_ratio: float = 0) -> DataFrame:
    """Return the per-feed metrics from `delivery.losses()` with a `passed` flag.

    A feed passes if it has an accepted file and loses at most `max_loss_ratio` of its records.
    """
    if not 0 <= max_loss_ratio <= 1:
        raise ValueError("the allowed loss is a share from 0 to 1")
    max_lost_count = F.col("record_count") * F.lit(str(max_loss_ratio)).cast(
        "decimal(17,16)"
    )
    passed = (F.col("accepted_files") > 0) & (F.col("lost_count") <= max_lost_count)
    return delivery.losses().withColumn("passed", passed)


def release_csv_reports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    max_loss_ratio: float = 0,
    rules: Rules = STANDARD_RULES,
) -> str:
    """Publish reports for `input_dir` and return the release path, or raise `ReleaseStoppedError`."""
    releases = ReportReleases(spark, output_dir)
    audit_df = releases.offer(CsvDelivery.open(spark, input_dir), max_loss_ratio, rules)
    if failures := sorted(audit_df.filter(~F.col("passed")).collect()):
        raise ReleaseStoppedError(
            "release stopped: " + "; ".join(map(_format_audit_failure, failures))
        )
    return releases.live_folder()


def _format_audit_failure(audit: Row) -> str:
    reasons = [] if audit.accepted_files else ["has no accepted file"]
    if audit.lost_count:
        reasons.append(
            f"loses {audit.lost_count} of {audit.record_count} records, "
            f"the first at line {audit.first_lost_line} of {audit.first_lost_file}"
        )
    return f"the {audit.feed} feed {' and '.join(reasons)}"
