"""Customer retention, repurchase intervals and transitions between spend segments."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import month_number, month_start
from tillbook.functions.money import percent, rounded_ratio, rounded_sum, sum_usd
from tillbook.functions.segments import INACTIVE, NEGATIVE, SPEND_SEGMENTS, spend_state

STATES = (*(segment.label for segment in SPEND_SEGMENTS), NEGATIVE, INACTIVE)


def cohort_retention(enriched: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first order month."""
    cohort_month = F.min("month").over(Window.partitionBy("customer_id"))
    months_since = month_number("month") - month_number("cohort_month")
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        enriched.groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(sum_usd("total_paid_usd").alias("revenue"))
        .withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            F.count("*").alias("active_customers"),
            rounded_sum("revenue").alias("revenue_usd"),
        )
        .withColumn("cohort_size", cohort_size)
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            percent("active_customers", "cohort_size").alias("retention_pct"),
            "revenue_usd",
        )
    )


def repurchase_intervals(orders: DataFrame) -> DataFrame:
    """Compute the mean, median and p90 of days between a customer's order dates, per country.

    The percentiles are exact. They come from a histogram of interval lengths, which avoids
    collecting all of a country's intervals in one task.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    histogram = (
        orders.select("customer_id", "country", "order_date")
        .distinct()
        .select(
            "country",
            F.datediff("order_date", F.lag("order_date").over(customer_window)).alias(
                "days"
            ),
            (F.row_number().over(customer_window) == 2).alias("is_first_return"),
        )
        .filter(F.col("days").isNotNull())
        .groupBy("country", "days")
        .agg(
            F.count("*").alias("intervals"),
            F.count_if("is_first_return").alias("customers"),
        )
    )
    country_window = Window.partitionBy("country")
    cumulative_counts = histogram.withColumns(
        {
            "through": F.sum("intervals").over(country_window.orderBy("days")),
            "overall": F.sum("intervals").over(country_window),
        }
    )

    def percentile(pct: int) -> Column:
        return F.min(
            F.when(F.col("through") * 100 >= F.col("overall") * pct, F.col("days"))
        )

    total_days = F.sum(F.col("days") * F.col("intervals"))
    return cumulative_counts.groupBy("country").agg(
        F.sum("customers").alias("repeat_customers"),
        F.sum("intervals").alias("interval_count"),
        rounded_ratio(total_days, F.sum("intervals")).alias("mean_days"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
    )


def segment_migration(enriched: DataFrame) -> DataFrame:
    """Count spend segment transitions between consecutive calendar years that both have orders."""
    yearly_states = enriched.groupBy(
        "customer_id", F.year("order_date").alias("year")
    ).agg(spend_state(sum_usd("total_paid_usd")).alias("state"))
    customer_window = Window.partitionBy("customer_id").orderBy("year")
    year = F.col("year")
    state = F.col("state")
    inactive = F.lit(INACTIVE)
    was_active = F.lag(year).over(customer_window) == year - 1
    with_adjacent_years = yearly_states.withColumns(
        {
            "before": F.when(was_active, F.lag(state).over(customer_window)).otherwise(
                inactive
            ),
            "leaves": ~F.lead(year).over(customer_window).eqNullSafe(year + 1),
        }
    )
    incoming = _transition_struct(F.col("before"), state, order_year=year)
    churn = F.when(
        F.col("leaves"), _transition_struct(state, inactive, order_year=year + 1)
    )

    year_window = Window.partitionBy("order_year")
    from_year_has_orders = F.bool_or(F.col("from_segment") != inactive).over(
        year_window
    )
    to_year_has_orders = F.bool_or(F.col("to_segment") != inactive).over(year_window)
    return (
        with_adjacent_years.select(F.inline(F.array(incoming, churn)))
        .filter(F.col("order_year").isNotNull())
        .groupBy("order_year", "from_segment", "to_segment")
        .agg(F.count("*").alias("customer_count"))
        .withColumn("comparable", from_year_has_orders & to_year_has_orders)
        .filter("comparable")
        .drop("comparable")
    )


def count_monthly_transitions(
    enriched: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Count monthly transitions (`moves`) for each pair of states, including self-transitions.

    A customer has a state in every month from their first order in the period to its end. Rows
    with a null `to_segment` count the customers in each state in the last month. Inactive periods
    are counted from their length instead of being exploded into one row per month.
    """
    first = month_number(F.lit(first_month))
    last = month_number(F.lit(last_month))
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    month = F.col("month")
    state = F.col("state")
    inactive = F.lit(INACTIVE)
    next_state = F.col("next_state")
    idle_months = F.col("idle_months")
    gap_flag = (idle_months > 0).cast("int")
    transitions = F.array(
        _transition_struct(state, next_state, moves=1 - gap_flag),
        _transition_struct(state, inactive, moves=gap_flag),
        _transition_struct(inactive, inactive, moves=idle_months - gap_flag),
        _transition_struct(inactive, next_state, moves=gap_flag),
    )
    return (
        enriched.withColumn("month", month_number("order_date"))
        .filter(month.between(first, last))
        .groupBy("customer_id", "month")
        .agg(spend_state(sum_usd("total_paid_usd")).alias("state"))
        .select(
            state,
            F.lead(state).over(customer_window).alias("next_state"),
            (
                F.coalesce(F.lead(month).over(customer_window), last + 1) - month - 1
            ).alias("idle_months"),
        )
        .select(F.inline(transitions))
        .groupBy("from_segment", "to_segment")
        .agg(F.sum("moves").alias("moves"))
    )


def segment_share_projection(
    enriched: DataFrame, first_month: date, last_month: date, horizon_months: int = 12
) -> DataFrame:
    """Project the shares of the monthly spend states past `last_month` as a Markov chain.

    Transition probabilities are the observed counts normalized per source state. A state with no
    observed outgoing transitions is treated as absorbing.
    """

    def count_transitions(source: str, target: str | None) -> Column:
        matches = (F.col("from_segment") == source) & F.col("to_segment").eqNullSafe(
            target
        )
        return F.sum(F.when(matches, F.col("moves")).otherwise(0))

    def sum_array(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)

    def transition_prob(source: Column, target: Column) -> Column:
        counts = F.col("matrix")[source]
        absorbing_prob = (source == target).cast("double")
        return F.coalesce(
            F.try_divide(counts[target], sum_array(counts)), absorbing_prob
        )

    def append_next_month(acc: Column, _: Column) -> Column:
        shares = F.element_at(acc, -1)

        def project_share(_: Column, target: Column) -> Column:
            return sum_array(
                F.transform(
                    shares,
                    lambda share, source: share * transition_prob(source, target),
                )
            )

        return F.array_append(acc, F.transform(shares, project_share))

    matrix = F.array(
        *(
            F.array(*(count_transitions(source, target) for target in STATES))
            for source in STATES
        )
    )
    last_month_counts = F.array(*(count_transitions(state, None) for state in STATES))
    total_customers = sum_array(F.col("closing"))
    initial_shares = F.transform("closing", lambda count: count / total_customers)
    projection = F.aggregate(
        F.array_repeat(F.lit(0), horizon_months),
        F.array(initial_shares),
        append_next_month,
    )
    return (
        count_monthly_transitions(enriched, first_month, last_month)
        .agg(matrix.alias("matrix"), last_month_counts.alias("closing"))
        .filter(total_customers > 0)
        .select(F.posexplode(projection).alias("months_ahead", "shares"))
        .select(
            "months_ahead",
            F.explode(F.map_from_arrays(F.lit(list(STATES)), "shares")).alias(
                "segment", "share"
            ),
        )
    )


def _transition_struct(
    source: Column, target: Column, **extra_fields: Column
) -> Column:
    aliased_fields = (value.alias(name) for name, value in extra_fields.items())
    return F.struct(
        source.alias("from_segment"), target.alias("to_segment"), *aliased_fields
    )
