"""Customer order metrics, spend, segmentation and rankings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import (
    USD,
    percent,
    round_cents,
    rounded_mean,
    sum_usd,
    zero_if_null,
)
from tillbook.functions.segments import SPEND_SEGMENTS, Segment, spend_segment
from tillbook.operators.ordering import (
    exact_quantiles,
    find_run_starts,
    with_running_totals,
)
from tillbook.sources.scratch import materialize


def customer_metrics(enriched: DataFrame) -> DataFrame:
    """Compute order count and average and maximum order revenue per customer with orders."""
    return enriched.groupBy("customer_id").agg(
        F.count("order_id").alias("total_orders"),
        rounded_mean("total_paid_usd").alias("avg_order_revenue_usd"),
        round_cents(F.max("total_paid_usd")).alias("max_order_revenue_usd"),
    )


def avg_ticket_over_time(enriched: DataFrame) -> DataFrame:
    """Compute average order revenue per customer and order date."""
    avg_ticket = rounded_mean("total_paid_usd")
    return enriched.groupBy("customer_id", "order_date").agg(
        avg_ticket.alias("avg_ticket_usd")
    )


def customer_revenue(enriched: DataFrame) -> DataFrame:
    """Compute unrounded `revenue_usd` per customer with orders."""
    return enriched.groupBy("customer_id").agg(
        sum_usd("total_paid_usd").alias("revenue_usd")
    )


def customer_spend_segments(
    enriched: DataFrame, segments: Sequence[Segment] = SPEND_SEGMENTS
) -> DataFrame:
    """Count customers per spend segment, from lowest to highest, including empty segments."""
    segment_counts = [
        F.struct(
            F.lit(label).alias("segment"),
            F.count_if(F.col("segment") == label).alias("customer_count"),
        )
        for label, _ in segments
    ]
    return (
        customer_revenue(enriched)
        .select(spend_segment("revenue_usd", segments).alias("segment"))
        .agg(F.array(*segment_counts).alias("segments"))
        .select(F.inline("segments"))
    )


def repurchase_rate(orders: DataFrame) -> DataFrame:
    """Summarize in one row how many customers placed multiple distinct orders, paid or not."""
    customers = orders.groupBy("customer_id").agg(is_recurring().alias("is_recurring"))
    return customers.agg(
        F.count("*").alias("total_customers"),
        F.count_if(~F.col("is_recurring")).alias("one_time"),
        F.count_if("is_recurring").alias("recurring"),
    ).withColumn(
        "repurchase_rate_pct", zero_if_null(percent("recurring", "total_customers"))
    )


def customer_segment_labels(
    enriched: DataFrame,
    customers: DataFrame,
    segments: Sequence[Segment] = SPEND_SEGMENTS,
) -> DataFrame:
    """Return order date range, repeat-buyer flag, spend and segment per customer with orders."""
    activity = enriched.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        is_recurring().alias("recurring"),
        sum_usd("total_paid_usd").alias("total_revenue_usd"),
    )
    return (
        customers.select("customer_id", "name", "country")
        .join(activity, "customer_id")
        .withColumn("segment", spend_segment("total_revenue_usd", segments))
    )


def customer_rfm_scores(enriched: DataFrame, levels: int = 5) -> DataFrame:
    """Score each customer from 1 to `levels` on recency, frequency and monetary value (RFM).

    The score is `1 + floor(levels * p)`, where `p` is the exact fraction of customers with a
    smaller value, so ties get the same score. It is computed as 1 plus the number of quantile cut
    points below the value, which avoids joining a rank back to every customer.
    """
    profiles = materialize(
        enriched.groupBy("customer_id").agg(
            F.max("order_date").alias("last_order_date"),
            F.count_distinct("order_id").alias("order_count"),
            sum_usd("total_paid_usd").alias("revenue_usd"),
        ),
        "customer-profiles",
    )
    measures = {
        "recency_score": F.unix_date(F.col("last_order_date").cast("date")).cast(USD),
        "frequency_score": F.col("order_count").cast(USD),
        "spend_score": F.col("revenue_usd"),
    }
    cut_points = exact_quantiles(
        profiles.withColumns(measures).select(*measures), levels
    )
    scores = {
        name: sum(
            ((value > cut).cast("int") for cut in cut_points[name]), start=F.lit(1)
        )
        for name, value in measures.items()
    }
    return profiles.withColumns(scores)


def revenue_concentration(
    enriched: DataFrame, a_cutoff_pct: int = 80, b_cutoff_pct: int = 95
) -> DataFrame:
    """Rank paying customers by revenue, with their cumulative share and ABC analysis tier.

    The tier is based on the cumulative revenue share of all higher-ranked customers.
    """
    revenue = F.col("revenue_usd")
    running_total = F.col("running_usd").cast(USD)
    ranked = with_running_totals(
        customer_revenue(enriched).filter(revenue > 0),
        [revenue.desc(), "customer_id"],
        customers=F.lit(1),
        usd=revenue,
    )
    # Use a lower precision than the USD type so that the products below keep their full scale.
    preceding_total = (running_total - revenue).cast("decimal(34,10)")
    grand_total = F.col("overall_usd").cast("decimal(34,10)")
    tier = (
        F.when(preceding_total * 100 < grand_total * a_cutoff_pct, "A")
        .when(preceding_total * 100 < grand_total * b_cutoff_pct, "B")
        .otherwise("C")
    )
    return ranked.select(
        "customer_id",
        revenue,
        F.col("running_customers").alias("place"),
        (running_total.cast("double") / grand_total.cast("double")).alias(
            "cumulative_share"
        ),
        tier.alias("tier"),
    )


def customer_ticket_trend(enriched: DataFrame) -> DataFrame:
    """Compute the least-squares slope of daily average ticket for customers with 2+ order days.

    The sums are decimal, so a flat series has a slope of exactly 0 and no spurious direction.
    """
    day = F.unix_date(F.col("order_date").cast("date")).cast("decimal(7,0)")
    avg_ticket = F.col("avg_ticket_usd")
    n_days = F.count("*")
    rise = F.col("rise")
    return (
        avg_ticket_over_time(enriched)
        .groupBy("customer_id")
        .agg(
            n_days.alias("order_days"),
            (n_days * F.sum(day * avg_ticket) - F.sum(day) * F.sum(avg_ticket)).alias(
                "rise"
            ),
            (n_days * F.sum(day * day) - F.sum(day) * F.sum(day)).alias("run"),
        )
        .filter(F.col("order_days") > 1)
        .select(
            "customer_id",
            "order_days",
            (rise.cast("double") / F.col("run").cast("double")).alias(
                "slope_usd_per_day"
            ),
            F.when(rise > 0, "up")
            .when(rise < 0, "down")
            .otherwise("flat")
            .alias("direction"),
        )
    )


def customer_country_history(customer_records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer's country, versioned in `line_no` order."""
    records = customer_records.select(
        "customer_id", "line_no", "country", "received_at"
    )
    return find_run_starts(records, "customer_id", "line_no", "country").select(
        "customer_id",
        F.col("run").alias("version"),
        "country",
        F.col("line_no").alias("from_line_no"),
        F.col("next_run_at").alias("to_line_no"),
        "received_at",
        F.col("next_run_at").isNull().alias("is_current"),
    )


def is_recurring() -> Column:
    """Return an aggregate expression for whether a customer has multiple distinct order ids."""
    # min < max holds exactly when there are multiple distinct ids, which avoids a distinct count.
    return (F.min("order_id") < F.max("order_id")).eqNullSafe(True)
