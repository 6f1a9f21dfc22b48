"""Order fact table partitioned by order month, with incremental refresh for late-arriving data."""

from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.books import Books
from tillbook.functions.dates import is_in_dates, month_start, timestamp_ntz_literal
from tillbook.functions.money import AMOUNT_TYPE, USD, sum_usd, zero_if_null
from tillbook.operators import cleaning
from tillbook.operators.enrichment import FACT_COLUMNS, enrich_orders
from tillbook.operators.joins import lookup_join
from tillbook.sources import files
from tillbook.sources.feeds import FEEDS, ORDERS
from tillbook.sources.scratch import materialize
from tillbook.sources.stored import AppendTable

_SCHEMA = (
    f"order_id string, customer_id string, order_date date, amount {AMOUNT_TYPE}, currency string, "
    f"country string, total_paid_usd {USD}, is_paid boolean, month date"
)
_SUMMARY_SCHEMA = f"month date, rows long, paid_rows long, revenue_usd {USD}, fingerprint decimal(38,0)"


class MonthlyFacts:
    """Stores enriched orders in the Parquet table `order_facts/`, partitioned by order month.

    A log in the table directory, ignored by Parquet readers, holds each month's expected summary.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.folder = files.join(output_dir, "order_facts")

    def read(self) -> DataFrame:
        """Read the stored orders, including the `is_paid` and `month` columns."""
        return self.spark.read.schema(_SCHEMA).parquet(self.folder)

    def summary(self) -> DataFrame:
        """Return a snapshot of each partition's `rows`, `revenue_usd` and `fingerprint`."""
        return materialize(_summarize(self.read()), "month-summary")

    def build(self, books: Books) -> DataFrame:
        """Build the full table and return the summary recorded at build time.

        Feeds are append-only, so the build is skipped if the table was already built from the same
        feed row counts. Any refreshes applied since then are preserved.
        """
        batch_name = "built-from-" + "-".join(
            str(books.raw(feed).count()) for feed in FEEDS
        )
        if batch_name not in self._log().batches():
            self._write(_with_month(books.enriched), "static")
            self._log().append(batch_name, _summarize(self.read()))
        return self._log().read(batch_name)

    def refresh(self, books: Books, since: date | datetime) -> list[date]:
        """Apply rows received at or after `since` and return the months that were rewritten.

        Only orders affected by late-arriving rows are parsed and joined again. Scanning the feeds
        for them needs no shuffle as long as their keys are small enough to broadcast. A partition
        is rewritten only if those orders differ from the stored ones, so repeating a refresh is a
        no-op. Partitions left incomplete by an interrupted run are fully recomputed.
        """
        log = self._log()
        if not (entries := log.batches()):
            raise FileNotFoundError(f"{self.folder} holds no finished table to refresh")
        expected_summary = log.read(entries[-1])
        stored = self.read()
        actual_counts = stored.groupBy("month").count()
        incomplete_months = _collect_months(
            expected_summary.select("month", "rows").subtract(actual_counts)
        )

        mark_affected = _build_affected_order_marker(books, since)
        stored = mark_affected(stored.filter(~is_in_dates("month", incomplete_months)))
        recomputed = materialize(
            _recompute_facts(books, mark_affected, incomplete_months),
            "refreshed-orders",
        )
        changed_months = _collect_months(
            _summarize(recomputed).subtract(_summarize(stored.filter("concerned")))
        )
        if changed_months:
            in_changed_month = is_in_dates("month", changed_months)
            unaffected = stored.filter(~F.col("concerned")).select(*recomputed.columns)
            new_facts = unaffected.union(recomputed).filter(in_changed_month)
            new_summary = expected_summary.filter(~in_changed_month).union(
                _summarize(new_facts)
            )
            log.append(f"refresh-{len(entries)}", new_summary)
            self._write(new_facts, "dynamic")
        return changed_months

    def _log(self) -> AppendTable:
        return AppendTable(self.spark, files.join(self.folder, "_log"), _SUMMARY_SCHEMA)

    def _write(self, facts: DataFrame, overwrite_mode: str) -> None:
        # Rebalance so small partitions produce one file and large ones are split across tasks.
        writer = facts.hint("rebalance", "month").write.partitionBy("month")
        writer.option("partitionOverwriteMode", overwrite_mode).parquet(
            self.folder, "overwrite"
        )


def compare_summaries(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare monthly row counts and revenue between two summaries and flag changed months."""
    old, new = before.alias("old"), after.alias("new")
    is_unchanged = F.equal_null(
        F.struct("old.rows", "old.fingerprint"), F.struct("new.rows", "new.fingerprint")
    )
    return new.join(old, "month", "left").select(
        "month",
        zero_if_null(F.col("old.rows")).alias("rows_before"),
        F.col("new.rows").alias("rows_after"),
        zero_if_null(F.col("old.revenue_usd")).alias("revenue_before_usd"),
        F.col("new.revenue_usd").alias("revenue_after_usd"),
        (~is_unchanged).alias("changed"),
    )


def _build_affected_order_marker(
    books: Books, since: date | datetime
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that flags affected orders in a boolean `concerned` column.

    An order is affected if it matches a late-arriving order, payment or customer record.
    """
    is_late = F.col("received_at") >= timestamp_ntz_literal(since)
    late_orders = books.well_formed_orders.filter(is_late).select(
        _order_key().alias("order_key")
    )
    late_keys = (
        late_orders.union(books.counted_payments.filter(is_late).select("order_id")),
        books.customer_records.filter(is_late).select("customer_id"),
    )
    # Materialize the keys so Spark plans with their actual size, not that of the source feeds.
    late_keys = [materialize(keys.distinct(), "late-keys") for keys in late_keys]

    def mark_affected(orders: DataFrame) -> DataFrame:
        orders = orders.withColumns(
            {"order_key": _order_key(), "concerned": F.lit(False)}
        )
        for keys in late_keys:
            joined = lookup_join(
                orders, keys.withColumn("late", F.lit(True)), keys.columns, "left"
            )
            orders = joined.withColumn(
                "concerned", F.coalesce("late", "concerned")
            ).drop("late")
        return orders.drop("order_key")

    return mark_affected


def _order_key() -> Column:
    # Trimmed IDs never start with a space, so the per-customer fallback key cannot collide.
    return F.coalesce("order_id", F.concat(F.lit(" "), "customer_id"))


def _recompute_facts(
    books: Books,
    mark_affected: Callable[[DataFrame], DataFrame],
    months_to_rebuild: Sequence[date],
) -> DataFrame:
    """Recompute facts for affected orders and `months_to_rebuild` from only their source rows."""
    raw_orders = mark_affected(
        cleaning.normalize_text(books.raw_orders.select(*ORDERS.columns))
    )
    needs_recompute = F.col("concerned")
    if months_to_rebuild:
        needs_recompute |= is_in_dates(month_start("order_date"), months_to_rebuild)
    orders = cleaning.well_formed_orders(raw_orders, books.rules).filter(
        needs_recompute
    )
    orders = materialize(orders.select(*ORDERS.columns), "concerned-orders")

    def get_matching_rows(feed_df: DataFrame, join_key: str) -> DataFrame:
        keys = orders.select(join_key).distinct()
        return lookup_join(
            cleaning.normalize_text(feed_df), keys, join_key, "left_semi"
        )

    customers = cleaning.clean_customers(
        get_matching_rows(books.raw_customers, "customer_id")
    )
    paid_totals = cleaning.paid_totals(
        get_matching_rows(books.raw_payments, "order_id"), books.rules
    )
    return _with_month(enrich_orders(orders, customers, paid_totals))


def _collect_months(df: DataFrame) -> list[date]:
    return sorted(row.month for row in df.select("month").collect())


def _with_month(enriched: DataFrame) -> DataFrame:
    return enriched.select(
        *FACT_COLUMNS, "is_paid", month_start("order_date").alias("month")
    )


def _summarize(facts: DataFrame) -> DataFrame:
    # Summing row hashes is order-independent, detects duplicates and avoids shuffling the rows.
    row_hash = F.xxhash64(*FACT_COLUMNS).cast("decimal(28,0)")
    return facts.groupBy("month").agg(
        F.count("*").alias("rows"),
        F.count_if("is_paid").alias("paid_rows"),
        sum_usd("total_paid_usd").alias("revenue_usd"),
        F.sum(row_hash).alias("fingerprint"),
    )
