"""Data mart of typed customer, order and payment tables, queryable without the raw feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.books import Books
from tillbook.functions.checks import passes_all
from tillbook.functions.money import percent, round_cents, sum_usd, zero_if_null
from tillbook.operators.cleaning import FAILED, payment_checks, sum_payments_by_order
from tillbook.operators.enrichment import FACT_COLUMNS, enrich_orders
from tillbook.operators.joins import lookup_join
from tillbook.reports.customers import is_recurring
from tillbook.sources import files
from tillbook.sources.feeds import CUSTOMERS, PAYMENTS
from tillbook.sources.scratch import materialize, save_table

_COUNT_COLUMNS = (
    "total_orders",
    "paid_orders",
    "total_customers",
    "recurring",
    "failed_attempts",
)


class OrderMart:
    """Manages the `customers`, `orders` and `payments` Parquet tables under `order_mart/`."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.folder = files.join(output_dir, "order_mart")

    def publish(self, books: Books) -> None:
        """Overwrite the tables with the customer master, order facts and all payment attempts.

        Attempts that cannot be converted are kept with a null USD value. Each feed is parsed once.
        """

        def save(df: DataFrame, table_name: str) -> DataFrame:
            return save_table(df, files.join(self.folder, table_name))

        customers = save(books.customers.select(*CUSTOMERS.columns), "customers")
        payments = save(
            books.payments.select(*PAYMENTS.columns, "paid_amount_usd"), "payments"
        )
        paid_totals = sum_payments_by_order(
            payments.filter(passes_all(payment_checks(books.rules)))
        )
        orders = enrich_orders(
            books.well_formed_orders, customers, paid_totals, hot_keys=books.hot_keys
        )
        save(orders.select(*FACT_COLUMNS, "is_paid"), "orders")

    def read(self, table_name: str) -> DataFrame:
        """Read a mart table by name."""
        return self.spark.read.parquet(files.join(self.folder, table_name))

    def key_figures(self) -> DataFrame:
        """Compute payment rate, repurchase rate, failed attempts and revenue per `country`.

        Includes a grand total row, `all`. A failed attempt is counted once per matching order row.
        """
        failure_counts = (
            self.read("payments")
            .filter(F.col("status") == FAILED)
            .groupBy("order_id")
            .count()
        )
        by_customer = (
            lookup_join(self.read("orders"), failure_counts, "order_id", "left")
            .groupBy("country", "customer_id")
            .agg(
                F.count("*").alias("total_orders"),
                F.count_if("is_paid").alias("paid_orders"),
                F.lit(1).alias("total_customers"),
                is_recurring().cast("int").alias("recurring"),
                F.sum("count").alias("failed_attempts"),
                sum_usd("total_paid_usd").alias("usd"),
            )
        )
        agg_exprs = [zero_if_null(F.sum(name)).alias(name) for name in _COUNT_COLUMNS]
        agg_exprs.append(sum_usd("usd").alias("usd"))
        by_country = materialize(
            by_customer.groupBy("country").agg(*agg_exprs), "country-figures"
        )
        return by_country.union(by_country.agg(F.lit("all"), *agg_exprs)).select(
            "country",
            "total_orders",
            "paid_orders",
            zero_if_null(percent("paid_orders", "total_orders")).alias(
                "payment_rate_pct"
            ),
            "total_customers",
            "recurring",
            zero_if_null(percent("recurring", "total_customers")).alias(
                "repurchase_rate_pct"
            ),
            "failed_attempts",
            round_cents("usd").alias("total_revenue_usd"),
        )
