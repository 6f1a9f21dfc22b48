"""Revenue trends. All window functions run over daily or monthly totals, never over orders."""

from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import month_number, month_start
from tillbook.functions.money import percent, rounded_ratio, rounded_sum, zero_if_null
from tillbook.reports.revenue import daily_revenue_by_country


def daily_revenue(enriched: DataFrame) -> DataFrame:
    """Return the rounded total revenue for each day that has orders."""
    total = rounded_sum("total_paid_usd")
    return enriched.groupBy("order_date").agg(total.alias("total_revenue_usd"))


def daily_revenue_dod(
    enriched: DataFrame, zero_base: Literal["null", "inf"] = "null"
) -> DataFrame:
    """Return daily revenue and its change from the previous day with orders, sorted by date.

    The percentage change is null when the previous revenue is zero. With `zero_base="inf"` the
    column is a double, and any nonzero change from zero gives infinity with the change's sign.
    """
    if zero_base not in ("null", "inf"):
        raise ValueError(f"zero_base must be 'null' or 'inf', not {zero_base!r}")
    previous = F.col("previous")
    change = F.col("total_revenue_usd") - previous
    change_pct = percent(change, previous)
    if zero_base == "inf":
        signed_infinity = F.signum(change) * float("inf")
        change_pct = F.when((previous == 0) & (change != 0), signed_infinity).otherwise(
            change_pct
        )
    return (
        daily_revenue(enriched)
        .withColumn(
            "previous", F.lag("total_revenue_usd").over(Window.orderBy("order_date"))
        )
        .select(
            "order_date",
            "total_revenue_usd",
            change.alias("dod_change_usd"),
            change_pct.alias("dod_change_pct"),
        )
        .orderBy("order_date")
    )


def revenue_moving_avg(enriched: DataFrame, days: int = 7) -> DataFrame:
    """Return daily revenue and its moving average over the last `days` order dates, sorted by date."""
    if days < 1:
        raise ValueError("a moving average needs at least one day")
    window = Window.orderBy("order_date").rowsBetween(1 - days, Window.currentRow)
    return (
        daily_revenue(enriched)
        .withColumns(
            {
                "sum": F.sum("total_revenue_usd").over(window),
                "days": F.count("*").over(window),
            }
        )
        .select(
            "order_date",
            "total_revenue_usd",
            rounded_ratio("sum", "days").alias(f"ma_{days}d_usd"),
        )
        .orderBy("order_date")
    )


def country_daily_trend(enriched: DataFrame) -> DataFrame:
    """Compute the day-over-day revenue change and 7-day moving average per country.

    Days without orders count as zero revenue.
    """
    country_window = Window.partitionBy("country").orderBy(
        F.unix_date(F.col("date").cast("date"))
    )
    revenue = F.col("total_revenue_usd")
    return (
        daily_revenue_by_country(enriched)
        .withColumns(
            {
                "day_before": F.sum(revenue).over(country_window.rangeBetween(-1, -1)),
                "week": F.sum(revenue).over(country_window.rangeBetween(-6, 0)),
            }
        )
        .select(
            "country",
            "date",
            revenue,
            (revenue - zero_if_null("day_before")).alias("dod_change_usd"),
            rounded_ratio("week", F.lit(7)).alias("ma_7d_usd"),
        )
    )


def country_monthly_growth(enriched: DataFrame) -> DataFrame:
    """Compute monthly revenue, MoM and YoY growth, and year-to-date revenue per country."""
    country_window = Window.partitionBy("country").orderBy(month_number("month"))
    ytd_window = Window.partitionBy("country", F.year("month")).orderBy("month")
    revenue = F.col("revenue_usd")

    def growth_pct(base_column: str) -> Column:
        return percent(revenue - F.col(base_column), base_column)

    return (
        enriched.groupBy("country", month_start("order_date").alias("month"))
        .agg(rounded_sum("total_paid_usd").alias("revenue_usd"))
        .withColumns(
            {
                "month_ago": F.max(revenue).over(country_window.rangeBetween(-1, -1)),
                "year_ago": F.max(revenue).over(country_window.rangeBetween(-12, -12)),
                "ytd_usd": F.sum(revenue).over(ytd_window),
            }
        )
        .select(
            "country",
            "month",
            revenue,
            growth_pct("month_ago").alias("mom_pct"),
            growth_pct("year_ago").alias("yoy_pct"),
            "ytd_usd",
        )
    )
