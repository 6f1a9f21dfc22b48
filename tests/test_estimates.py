"""Tests comparing approximate aggregations and samples with exact results."""

from collections import Counter, defaultdict
from datetime import timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import query_cleaned_tables, collect_sorted_rows, sample_data_dir
from tillbook.plans.estimates import queries
from tillbook.reports.estimates import daily_buyer_sketches, rolling_buyers


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, awkward_dir, empty_dir):
    data_dirs = {
        "sample": sample_data_dir("sf0.01"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }
    return data_dirs[request.param]


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_active_customers(spark, data_dir):
    exact_rows = query_cleaned_tables(
        data_dir,
        """SELECT month, country, count(*), count(DISTINCT customer_id), count(DISTINCT order_id)
           FROM enriched GROUP BY ALL ORDER BY ALL""",
    )
    expected = [
        (*row[:3], approx_count(row[3]), approx_count(row[4])) for row in exact_rows
    ]
    assert (
        collect_sorted_rows(queries.approx_active_customers(spark, data_dir))
        == expected
    )


def test_rolling_buyers(spark, data_dir):
    sql = "SELECT order_date, list(customer_id) FROM enriched GROUP BY ALL ORDER BY order_date"
    buyers = dict(query_cleaned_tables(data_dir, sql))

    def count_distinct(end_date, window_days):
        daily_buyers = (
            buyers.get(end_date - timedelta(days=i), ()) for i in range(window_days)
        )
        return approx_count(len(set().union(*daily_buyers)))

    expected = [
        (day, len(buyers[day]), count_distinct(day, 7), count_distinct(day, 30))
        for day in buyers
    ]
    assert (
        collect_sorted_rows(queries.approx_rolling_buyers(spark, data_dir)) == expected
    )


def test_buyer_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    orders_df = spark.range(900_000).select(
        F.date_from_unix_date((F.col("id") / 300_000).cast("int")).alias("order_date"),
        (F.col("id") % 500_000).cast("string").alias("customer_id"),
    )
    sketches_df = daily_buyer_sketches(orders_df)
    assert sketches_df.agg(F.max(F.length("buyers"))).first()[0] < 20_000
    weekly_counts = [
        row[2] for row in collect_sorted_rows(rolling_buyers(sketches_df, [7]))
    ]
    assert weekly_counts == [
        approx_count(300_000),
        approx_count(500_000),
        approx_count(500_000),
    ]


def test_ticket_percentiles(spark, data_dir):
    sql = "SELECT country, list(total_paid_usd::DOUBLE) FROM enriched WHERE is_paid GROUP BY ALL"
    tickets = dict(query_cleaned_tables(data_dir, sql))
    rows = collect_sorted_rows(queries.approx_ticket_percentiles(spark, data_dir))
    assert [row[:2] for row in rows] == sorted(
        (key, len(tickets[key])) for key in tickets
    )
    for country, count, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in tickets[country]
            assert (
                sum(value < estimate for value in tickets[country]) / count
                <= quantile + 0.005
            )
            assert (
                sum(value <= estimate for value in tickets[country]) / count
                >= quantile - 0.005
            )


def test_heavy_hitter_keys(spark, data_dir):
    top_keys = defaultdict(list)
    for feed, *row in collect_sorted_rows(queries.approx_heavy_keys(spark, data_dir)):
        top_keys[feed].append(row)
    for feed, key in ("orders", "customer_id"), ("payments", "order_id"):
        sql = f"SELECT {key}, count(*) FROM parsed_{feed} WHERE {key} IS NOT NULL GROUP BY ALL"
        counts = Counter(dict(query_cleaned_tables(data_dir, sql)))
        assert [row[0] for row in top_keys[feed]] == list(
            range(1, min(20, len(counts)) + 1)
        )
        for (_, value, estimate, feed_rows), (_, count_at_rank) in zip(
            top_keys[feed], counts.most_common()
        ):
            assert feed_rows == counts.total()
            assert abs(estimate - counts[value]) <= 0.0005 * feed_rows
            assert count_at_rank - counts[value] <= 0.001 * feed_rows


def test_audit_sample_is_stratified_unbiased_and_deterministic(
    spark, spark_as_if_large, data_dir
):
    sql = "SELECT country, currency, order_id, order_date, amount::DOUBLE FROM latest_orders"
    orders = query_cleaned_tables(data_dir, sql)
    sample = collect_sorted_rows(queries.order_audit_sample(spark, data_dir))

    expected = [
        (*stratum, draw + 1, size, size / min(size, 25))
        for stratum, size in sorted(Counter(order[:2] for order in orders).items())
        for draw in range(min(size, 25))
    ]
    assert [(*row[:3], *row[6:]) for row in sample] == expected
    sampled_orders = {(*row[:2], *row[3:6]) for row in sample}
    assert len(sampled_orders) == len(sample) and sampled_orders <= set(orders)
    assert (
        collect_sorted_rows(queries.order_audit_sample(spark_as_if_large, data_dir))
        == sample
    )

    large_strata_ids = {row[3] for row in sample if row[6] > 25}
    if len(large_strata_ids) >= 400:
        orders_pdf = pd.DataFrame(
            orders, columns=["country", "currency", "id", "day", "amount"]
        )
        ranks = orders_pdf.groupby(["country", "currency"])[["day", "amount"]].rank(
            pct=True
        )
        assert (
            ranks[orders_pdf.id.isin(large_strata_ids)].mean().between(0.45, 0.55).all()
        )
        assert (
            collect_sorted_rows(queries.order_audit_sample(spark, data_dir, seed=1))
            != sample
        )
