"""Revenue and revenue trend queries."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.books import Books
from tillbook.plans.query import query
from tillbook.reports import revenue, trends
from tillbook.rules import STANDARD_RULES, Rules


@query
def daily_revenue_by_country(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Aggregate order count and USD revenue by order date and customer country."""
    return revenue.daily_revenue_by_country(Books.open(spark, data_dir, rules).enriched)


@query
def country_metrics(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Compute average order revenue and total revenue per country."""
    return revenue.country_metrics(Books.open(spark, data_dir, rules).enriched)


@query
def revenue_by_weekday(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Aggregate order count and revenue by day of the week, from Monday to Sunday."""
    return revenue.revenue_by_weekday(Books.open(spark, data_dir, rules).enriched)


@query
def revenue_by_currency(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Aggregate order count, revenue, unconverted amounts and revenue share by order currency."""
    return revenue.revenue_by_currency(Books.open(spark, data_dir, rules).enriched)


@query
def daily_revenue_dod(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Compute daily revenue and its change from the previous day that had orders."""
    return trends.daily_revenue_dod(Books.open(spark, data_dir, rules).enriched)


@query
def revenue_moving_avg_7d(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Compute the moving average of daily revenue over the last seven days that had orders."""
    return trends.revenue_moving_avg(
        Books.open(spark, data_dir, rules).enriched, days=7
    )


@query
def country_daily_trend(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Compute each country's daily revenue change and 7-day moving average by calendar day."""
    return trends.country_daily_trend(Books.open(spark, data_dir, rules).enriched)


@query
def country_monthly_growth(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Compute monthly revenue, MoM and YoY growth, and year-to-date revenue per country."""
    return trends.country_monthly_growth(Books.open(spark, data_dir, rules).enriched)


@query
def revenue_cube(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Aggregate orders, buyers and revenue by month, country and currency, with all subtotals."""
    return revenue.revenue_cube(Books.open(spark, data_dir, rules).enriched)


@query
def net_revenue_after_refunds(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Compute monthly revenue per country net of refunds, which the standard reports ignore."""
    books = Books.open(spark, data_dir, rules)
    return revenue.net_revenue_after_refunds(
        books.orders_with_country, books.payments, hot_keys=books.hot_keys
    )


@query
def daily_revenue_without_repeats(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Compute daily revenue by country after deduplicating orders and payments."""
    books = Books.open(spark, data_dir, rules)
    return revenue.daily_revenue_by_country(books.enriched_without_repeats)


@query
def revenue_by_country_at_order_time(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Compare revenue by customer country at order time with revenue by current country."""
    books = Books.open(spark, data_dir, rules)
    return revenue.revenue_by_country_at_order_time(
        books.enriched, books.customer_records
    )
