"""Outlier detection for order amounts, using iterative sigma clipping per country."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import FIXED_RATES, Rates, to_usd
from tillbook.operators.joins import lookup_join
from tillbook.sources.scratch import materialize

# Prevents floating-point error from clipping a value that lies exactly on a bound.
_TOLERANCE_FACTOR = 1 + 1e-9


def find_order_amount_outliers(
    orders: DataFrame, n_sigma: float = 3.0, rates: Rates = FIXED_RATES
) -> DataFrame:
    """Find outliers among positive orders by sigma clipping the log USD amount per country.

    Each pass removes all amounts more than `n_sigma` standard deviations from the mean of the
    remaining amounts, until a pass removes none; `removed_in_round` is the 1-based pass number.
    The remaining amounts always form an interval, so the passes run over a histogram of distinct
    amounts and track only each country's bounds. The orders are read once more at the end.
    """
    output_columns = ("order_id", "customer_id", "country", "amount_usd")
    amounts = materialize(
        orders.filter(F.col("amount") > 0)
        .withColumn("amount_usd", to_usd("amount", "currency", rates))
        .select(*output_columns, F.log("amount_usd").alias("x")),
        "order-amounts",
    )
    histogram = materialize(amounts.groupBy("country", "x").count(), "amount-histogram")

    initial_bounds = histogram.groupBy("country").agg(
        F.avg("x").alias("centre"), F.min("x").alias("low"), F.max("x").alias("high")
    )
    passes = [materialize(initial_bounds, "amount-limits")]
    while not passes[-1].isEmpty():
        passes.append(
            materialize(
                _run_sigma_clip_pass(histogram, passes[-1], n_sigma), "amount-limits"
            )
        )

    # A country's intervals are nested, so an amount falls in one interval per pass it reached.
    country_intervals = (
        reduce(DataFrame.union, passes)
        .groupBy("country")
        .agg(
            F.collect_list(F.struct("low", "high")).alias("intervals"),
            F.max("low").alias("low"),
            F.min("high").alias("high"),
        )
    )
    enclosing = F.filter(
        "intervals", lambda bounds: F.col("x").between(bounds.low, bounds.high)
    )
    return (
        lookup_join(
            amounts, materialize(country_intervals, "amount-intervals"), "country"
        )
        .filter(~_is_within_bounds())
        .select(*output_columns, F.size(enclosing).alias("removed_in_round"))
    )


def _run_sigma_clip_pass(
    histogram: DataFrame, bounds: DataFrame, n_sigma: float
) -> DataFrame:
    """Run one clipping pass and return new bounds for the countries where it removes values."""
    # Compute moments around the previous mean to avoid catastrophic cancellation.
    offset = F.col("x") - F.col("centre")
    count = F.col("count")
    mean_offset = F.sum(count * offset) / F.sum(count)
    variance = F.sum(count * offset * offset) / F.sum(count) - mean_offset * mean_offset
    mean, threshold = F.col("mean"), F.col("reach")
    min_x, max_x = F.col("smallest"), F.col("largest")
    return (
        lookup_join(histogram, bounds, "country")
        .filter(_is_within_bounds())
        .groupBy("country")
        .agg(
            (F.min("centre") + mean_offset).alias("mean"),
            (
                F.sqrt(F.greatest(variance, F.lit(0.0))) * (n_sigma * _TOLERANCE_FACTOR)
            ).alias("reach"),
            F.min("x").alias("smallest"),
            F.max("x").alias("largest"),
        )
        .filter(
            (min_x < max_x) & ((min_x < mean - threshold) | (max_x > mean + threshold))
        )
        .select(
            "country",
            mean.alias("centre"),
            F.greatest(min_x, mean - threshold).alias("low"),
            F.least(max_x, mean + threshold).alias("high"),
        )
    )


def _is_within_bounds() -> Column:
    return F.col("x").between(F.col("low"), F.col("high"))
