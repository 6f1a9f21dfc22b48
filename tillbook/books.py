"""A shop's three source feeds and the base tables used by all reports."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import timestamp_ntz_literal
from tillbook.operators import cleaning, dedup, enrichment
from tillbook.operators.joins import HotKeys
from tillbook.rules import STANDARD_RULES, Rules
from tillbook.sources.feeds import CUSTOMERS, ORDERS, PAYMENTS, Feed, read_feed


class Books:
    """Raw, cleaned and joined views of one shop's customers, orders and payments.

    Each view is a lazy DataFrame, and a feed is opened only on first use.
    """

    def __init__(
        self, feed_reader: Callable[[Feed], DataFrame], rules: Rules = STANDARD_RULES
    ):
        self.raw = cache(feed_reader)
        self.rules = rules

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, rules: Rules = STANDARD_RULES
    ) -> Books:
        """Create `Books` from a directory of Parquet tables or CSV exports; see `read_feed`."""
        return cls(lambda feed: read_feed(spark, data_dir, feed, rules.csv), rules)

    @classmethod
    def of(
        cls,
        customers: DataFrame,
        orders: DataFrame,
        payments: DataFrame,
        rules: Rules = STANDARD_RULES,
    ) -> Books:
        """Create `Books` from three raw DataFrames loaded from any source."""
        feeds = {CUSTOMERS: customers, ORDERS: orders, PAYMENTS: payments}
        return cls(lambda feed: feeds[feed], rules)

    def received_before(self, cutoff: date | datetime) -> Books:
        """Return a point-in-time view with all three feeds filtered to `received_at < cutoff`."""
        is_before_cutoff = F.col("received_at") < timestamp_ntz_literal(cutoff)
        return Books(lambda feed: self.raw(feed).filter(is_before_cutoff), self.rules)

    @property
    def raw_customers(self) -> DataFrame:
        return self.raw(CUSTOMERS)

    @property
    def raw_orders(self) -> DataFrame:
        return self.raw(ORDERS)

    @property
    def raw_payments(self) -> DataFrame:
        return self.raw(PAYMENTS)

    @cached_property
    def customer_records(self) -> DataFrame:
        """All valid versions of each customer record."""
        return cleaning.get_valid_customer_records(self.raw_customers)

    @cached_property
    def customers(self) -> DataFrame:
        """The customer master table, with one row per customer."""
        return cleaning.clean_customers(self.raw_customers)

    @cached_property
    def hot_keys(self) -> HotKeys:
        """Hot customer and order IDs in the order feed, used to handle skewed joins."""
        join_keys = ["order_id", "customer_id"]
        return HotKeys(
            cleaning.normalize_text(self.raw_orders.select(*join_keys)),
            together=join_keys,
        )

    @cached_property
    def well_formed_orders(self) -> DataFrame:
        """Orders with a valid date, amount and currency, whether or not the customer is known."""
        return cleaning.well_formed_orders(self.raw_orders, self.rules)

    @cached_property
    def orders(self) -> DataFrame:
        """Valid orders: well formed and from a known customer."""
        return cleaning.clean_orders(self.raw_orders, self.customers, self.rules)

    @cached_property
    def orders_with_country(self) -> DataFrame:
        """Valid orders with their customer's country."""
        return enrichment.with_country(
            self.well_formed_orders, self.customers, hot_keys=self.hot_keys
        )

    @cached_property
    def latest_orders(self) -> DataFrame:
        """The latest valid version for each order ID, with its customer's country."""
        return dedup.get_latest_order_versions(
            self.orders_with_country, carry=["country"]
        )

    @cached_property
    def payments(self) -> DataFrame:
        """All payment attempts, parsed and converted to USD where possible."""
        return cleaning.parse_payments(self.raw_payments, self.rules)

    @cached_property
    def receipts(self) -> DataFrame:
        """All successful payments convertible to USD, including those without an order ID."""
        is_paid = F.col("status") == cleaning.PAID
        return self.payments.filter(is_paid & F.col("paid_amount_usd").isNotNull())

    @cached_property
    def counted_payments(self) -> DataFrame:
        """Payments that count toward revenue."""
        return cleaning.counted_payments(self.raw_payments, self.rules)

    @cached_property
    def original_payments(self) -> DataFrame:
        """Deduplicated `counted_payments`, keeping the first record received for each payment."""
        return dedup.deduplicate_payments(self.counted_payments)

    @cached_property
    def paid_totals(self) -> DataFrame:
        """Total USD paid per order ID."""
        return cleaning.paid_totals(self.raw_payments, self.rules)

    @cached_property
    def enriched(self) -> DataFrame:
        """The order fact table: valid orders with `country`, `total_paid_usd` and `is_paid`."""
        return enrichment.enrich_orders(
            self.well_formed_orders,
            self.customers,
            self.paid_totals,
            hot_keys=self.hot_keys,
        )

    @cached_property
    def enriched_without_repeats(self) -> DataFrame:
        """The deduplicated fact table: latest version per order, first record per payment."""
        paid_totals_df = cleaning.sum_payments_by_order(self.original_payments)
        return enrichment.with_payments(
            self.latest_orders, paid_totals_df, hot_keys=self.hot_keys
        )
