"""Approximate metrics from bounded-size, mergeable sketches, which avoid a full shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import month_start
from tillbook.functions.text import clean_text
from tillbook.operators.frequent import approx_most_frequent

# 2^14 registers give a standard error below 1%, in at most 16 KiB per sketch.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000


def active_customers(orders: DataFrame) -> DataFrame:
    """Estimate distinct customers and distinct orders per order month and country."""
    return orders.groupBy(month_start("order_date").alias("month"), "country").agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_estimate(_sketch("customer_id")).alias("approx_customers"),
        F.hll_sketch_estimate(_sketch("order_id")).alias("approx_orders"),
    )


def daily_buyer_sketches(orders: DataFrame) -> DataFrame:
    """Return the exact row count and a HyperLogLog sketch of `buyers` for each order date."""
    return orders.groupBy("order_date").agg(
        F.count("*").alias("row_count"), _sketch("customer_id").alias("buyers")
    )


def rolling_buyers(
    sketches: DataFrame, window_days: Sequence[int] = (7, 30)
) -> DataFrame:
    """Estimate distinct buyers over trailing calendar-day windows by merging daily sketches."""
    age = F.col("age")
    buyer_counts = [
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(age < days, F.col("buyers")))
        ).alias(f"buyers_{days}d")
        for days in window_days
    ]
    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
        )
        .groupBy(F.date_add("order_date", age).alias("order_date"))
        .agg(
            F.sum(F.when(age == 0, F.col("row_count"))).alias("row_count"),
            *buyer_counts,
        )
        .filter(F.col("row_count").isNotNull())
    )


def order_revenue_percentiles(
    enriched: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate revenue percentiles of paid orders per country."""
    quantiles = [pct / 100 for pct in percentiles]
    values = F.percentile_approx(
        F.col("total_paid_usd").cast("double"), quantiles, _PERCENTILE_ACCURACY
    )
    return (
        enriched.filter("is_paid")
        .groupBy("country")
        .agg(
            F.count("*").alias("paid_orders"),
            *(
                values[index].alias(f"p{pct}_usd")
                for index, pct in enumerate(percentiles)
            ),
        )
    )


def find_heavy_hitters(
    raw_orders: DataFrame, raw_payments: DataFrame, top_n: int = 20
) -> DataFrame:
    """Estimate the most frequent customer ids in orders and order ids in payments."""

    def find_top_keys(feed: str, df: DataFrame, key: str) -> DataFrame:
        top_keys = approx_most_frequent(
            df, clean_text(F.col(key).cast("string")), top_n
        )
        return top_keys.select(
            F.lit(feed).alias("feed"),
            "place",
            F.col("value").alias("key_value"),
            "approx_rows",
            F.col("all_rows").alias("feed_rows"),
        )

    top_customers = find_top_keys("orders", raw_orders, "customer_id")
    return top_customers.union(find_top_keys("payments", raw_payments, "order_id"))


def _sketch(column: str) -> Column:
    return F.hll_sketch_agg(column, _HLL_LG_CONFIG_K)
