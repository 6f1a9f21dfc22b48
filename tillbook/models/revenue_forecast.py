"""Forecast daily revenue per country from its level, trend and weekday seasonality."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.money import zero_if_null
from tillbook.models.fitting import REACH, blend_share, blend_forecast
from tillbook.sources import files
from tillbook.sources.scratch import materialize, save_table


@dataclass(frozen=True)
class ForecastSettings:
    """Forecast hyperparameters. All history is used, with exponentially decaying weekly weights.

    Attributes:
        weekly_decay: The weight of a week relative to the next, for level and trend.
        pattern_decay: The decay factor for weekday seasonality, which changes more slowly.
        half_trust_orders: The recent order count at which a country's own trend and seasonality
            get the same weight as the estimates pooled across all countries.
        trend_damping: The fraction of the observed trend that is expected to persist.
        max_weekly_growth: The maximum absolute weekly trend, as a fraction of the level.
        peak_weeks: Cap each day's revenue at the maximum of the other days on the same weekday
            within this many weeks, as it may include a mistyped amount. 0 disables the cap.
        reach: See `blend_share`.
    """

    weekly_decay: float = 0.8
    pattern_decay: float = 0.95
    half_trust_orders: int = 5000
    trend_damping: float = 0.7
    max_weekly_growth: float = 0.05
    peak_weeks: int = 12
    reach: float = REACH


@dataclass(frozen=True)
class RevenueModel:
    """A weighted least-squares trend of each country's weekly revenue, allocated to weekdays.

    Weekday seasonality cancels out over whole weeks, and the coefficients are plain weighted
    sums, so one aggregation fits all countries at once.

    Attributes:
        terms: Per `country` and `weekday`: the weekly `level` at `start` and its weekly `slope`,
            the `weekday_share`, and the `last_week_usd` baseline with its `blend_share` weight.
    """

    terms: DataFrame

    @classmethod
    def fit(
        cls,
        daily_revenue: DataFrame,
        start_date: date,
        days: int = 28,
        settings: ForecastSettings = ForecastSettings(),
    ) -> RevenueModel:
        """Fit on daily revenue by country before `start_date`, treating missing days as 0.

        The blend weight is fitted for a forecast horizon of `days`.
        """
        sums = _weighted_sums(
            daily_revenue.filter(F.col("date") < start_date), start_date, settings
        )
        sum_cols = ("level", "slope", "weekday_total", "total")
        pooled = sums.groupBy("weekday").agg(
            *(F.sum(name).alias(f"all_{name}") for name in sum_cols)
        )
        country_weight = F.col("orders") / (
            F.col("orders") + settings.half_trust_orders
        )

        def smoothed_ratio(numerator: str, denominator: str) -> Column:
            country_ratio = F.try_divide(numerator, denominator)
            pooled_ratio = F.try_divide(f"all_{numerator}", f"all_{denominator}")
            return zero_if_null(
                country_weight * country_ratio + (1 - country_weight) * pooled_ratio
            )

        max_growth = F.lit(settings.max_weekly_growth)
        growth = smoothed_ratio("slope", "level") * settings.trend_damping
        slope = F.col("level") * F.greatest(F.least(growth, max_growth), -max_growth)
        terms = sums.join(pooled, "weekday").select(
            "country",
            "weekday",
            F.lit(start_date).alias("start"),
            (F.col("level") + slope * _weighted_mean_age_weeks(settings)).alias(
                "level"
            ),
            slope.alias("slope"),
            smoothed_ratio("weekday_total", "total").alias("weekday_share"),
            "last_week_usd",
        )
        terms = materialize(terms, "forecast-terms")
        unblended = cls(terms).forecast(days, blend=False)
        baseline_share = blend_share(
            unblended, "forecast_usd", "baseline_usd", settings.reach
        )
        return cls(terms.withColumn("blend_share", F.lit(baseline_share)))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> RevenueModel:
        return cls(spark.read.parquet(files.join(model_dir, "terms")))

    def save(self, model_dir: str) -> None:
        save_table(self.terms, files.join(model_dir, "terms"))

    def forecast(self, days: int = 28, blend: bool = True) -> DataFrame:
        """Return `forecast_usd` by country and date, with last week's revenue as `baseline_usd`."""
        weekly_usd = F.col("level") + F.col("slope") * (F.col("days_ahead") + 0.5) / 7
        forecast_usd = F.greatest(weekly_usd, F.lit(0.0)) * F.col("weekday_share")
        if blend:
            forecast_usd = blend_forecast(
                forecast_usd, "last_week_usd", F.col("blend_share")
            )
        return (
            self.terms.withColumn("days_ahead", F.explode(F.lit(list(range(days)))))
            .withColumn("date", F.date_add("start", "days_ahead"))
            .filter(F.weekday("date") == F.col("weekday"))
            .select("country", "date", "last_week_usd", forecast_usd)
            .toDF("country", "date", "baseline_usd", "forecast_usd")
        )


def backtest_daily_revenue(
    daily_revenue: DataFrame,
    cutoff: date,
    model_dir: str,
    days: int = 28,
    blend: bool = True,
) -> DataFrame:
    """Return the forecast from `cutoff` with actuals and last week's same-weekday baseline."""
    daily_revenue = materialize(daily_revenue, "daily-revenue")
    model = RevenueModel.fit(daily_revenue, cutoff, days)
    model.save(model_dir)
    actual_usd = zero_if_null("total_revenue_usd").alias("actual_usd")
    comparison = model.forecast(days, blend).join(
        daily_revenue, ["country", "date"], "left"
    )
    return comparison.select(
        "country", "date", actual_usd, "baseline_usd", "forecast_usd"
    )


def _weighted_sums(
    history: DataFrame, start_date: date, settings: ForecastSettings
) -> DataFrame:
    """Compute weekly `level`, `slope`, revenue totals and recent `orders` by country and weekday."""
    weeks_ago = ((F.datediff(F.lit(start_date), "date") - 1) / 7).cast("int")
    decay = settings.weekly_decay
    # The weights sum to 1; `variance` is the weighted variance of the age in weeks.
    weight = (1 - decay) * F.pow(decay, weeks_ago)
    variance = decay / (1 - decay) ** 2
    slope_weight = (
        weight * (_weighted_mean_age_weeks(settings) - weeks_ago - 0.5) / variance
    )
    seasonal_weight = F.pow(settings.pattern_decay, weeks_ago)

    revenue = F.greatest(F.col("total_revenue_usd").cast("double"), F.lit(0.0))
    if weeks := settings.peak_weeks:
        weekday_window = Window.partitionBy("country", F.weekday("date")).orderBy(
            weeks_ago
        )
        frames = (
            weekday_window.rangeBetween(*bounds)
            for bounds in ((-weeks, -1), (1, weeks))
        )
        revenue = F.least(
            revenue, F.greatest(*(F.max(revenue).over(frame) for frame in frames))
        )
    usd = F.col("usd")

    def aggregate_weekday(weekday: int) -> Column:
        matches_weekday = F.weekday("date") == weekday
        last_week_usd = F.when(
            matches_weekday & (weeks_ago == 0), F.col("total_revenue_usd")
        )
        return F.struct(
            F.lit(weekday).alias("weekday"),
            zero_if_null(F.sum(F.when(matches_weekday, usd * seasonal_weight))).alias(
                "weekday_total"
            ),
            zero_if_null(F.sum(last_week_usd)).alias("last_week_usd"),
        )

    return (
        history.withColumn("usd", revenue)
        .groupBy("country")
        .agg(
            F.sum(usd * weight).alias("level"),
            F.sum(usd * slope_weight).alias("slope"),
            F.sum(usd * seasonal_weight).alias("total"),
            F.sum(F.col("total_orders") * seasonal_weight).alias("orders"),
            F.array(*map(aggregate_weekday, range(7))).alias("weekdays"),
        )
        .select("country", "level", "slope", "total", "orders", F.inline("weekdays"))
    )


def _weighted_mean_age_weeks(settings: ForecastSettings) -> float:
    """Return the weighted mean age in weeks, which is the lag of the weighted mean revenue."""
    return settings.weekly_decay / (1 - settings.weekly_decay) + 0.5
