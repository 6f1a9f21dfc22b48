"""Point-in-time customer snapshots for models that predict the next period.

A snapshot pairs a customer's features as of a date with their activity in the next period.
Snapshots before a cutoff are training examples with no leakage from data on or after the cutoff.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A period is one quarter long.
PERIOD_DAYS = 92

RECENT_COUNT_COLUMNS = (
    "orders_last_period",
    "orders_period_before",
    "orders_two_periods_earlier",
)


def build_customer_snapshots(
    orders: DataFrame, cutoff: date, past_periods: int | None = 0, **extra_aggs: Column
) -> DataFrame:
    """Build customer snapshots at the cutoff and at each of `past_periods` periods before it.

    With None, the snapshots go back to each customer's first order. `periods_back` identifies the
    snapshot. `next_orders` counts the orders in the period after a snapshot, and the other columns
    describe the history before it. `extra_aggs` are additional aggregates, which can filter orders
    with `is_before_snapshot` and `is_in_period_range`.
    """
    is_past = is_before_snapshot()
    is_next_period = is_in_period_range(0, 0)
    recent_conditions = (
        is_in_period_range(1, 1),
        is_in_period_range(2, 2),
        is_in_period_range(3, 4),
    )
    aggs = {
        "recency_days": F.min(F.when(is_past, F.col("days_ago"))),
        "tenure_days": F.max("days_ago"),
        "orders": F.count_if(is_past),
        **{
            name: F.count_if(condition)
            for name, condition in zip(RECENT_COUNT_COLUMNS, recent_conditions)
        },
        "next_orders": F.count_if(is_next_period),
        **extra_aggs,
    }
    snapshot_date = F.date_sub(F.lit(cutoff), F.col("periods_back") * PERIOD_DAYS)
    # An order counts as history in all later snapshots, and in `next_orders` of the preceding one.
    order_period = F.ceil(F.datediff(F.lit(cutoff), "order_date") / PERIOD_DAYS).cast(
        "int"
    )
    max_periods_back = F.least(F.greatest(order_period, F.lit(0)), F.lit(past_periods))
    return (
        orders.withColumn(
            "periods_back", F.explode(F.sequence(F.lit(0), max_periods_back))
        )
        .withColumn("days_ago", F.datediff(snapshot_date, "order_date"))
        .filter(is_past | is_next_period)
        .groupBy("customer_id", "periods_back")
        .agg(*(expr.alias(name) for name, expr in aggs.items()))
        .filter(F.col("orders") > 0)
    )


def is_before_snapshot() -> Column:
    """Whether an order is dated before the snapshot date."""
    return F.col("days_ago") > 0


def is_in_period_range(first: int, last: int) -> Column:
    """Whether an order is `first` to `last` periods before the snapshot; 0 is the next period."""
    return F.col("days_ago").between((first - 1) * PERIOD_DAYS + 1, last * PERIOD_DAYS)


def split_past_and_current(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split snapshots into those whose next period ends before the cutoff and those at the cutoff."""
    is_past = F.col("periods_back") > 0
    return snapshots.filter(is_past), snapshots.filter(~is_past)
