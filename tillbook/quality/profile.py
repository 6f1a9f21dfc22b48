"""Profiles of the raw feeds, and side-by-side views of raw and parsed values."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import as_column, with_pushdown_barrier
from tillbook.functions.dates import (
    DATE_FORMATS,
    date_in_form,
    detect_date_format,
    parse_date,
)
from tillbook.functions.money import (
    FIXED_RATES,
    Rates,
    has_rate,
    parse_amount,
    get_usd_rate,
    sum_amount,
    zero_if_null,
)
from tillbook.functions.text import clean_code, clean_text
from tillbook.operators.cleaning import normalize_text


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute null, blank, padded and distinct counts and maximum length per string column.

    Each table is scanned once. Every string column gets a row, even if its table is empty.
    """
    raw, value = F.col("raw"), F.col("value")
    count_columns = (
        "row_count",
        "null_count",
        "blank_count",
        "padded_count",
        "distinct_values",
    )
    unpivoted_tables, string_columns = [], []
    for table_name, table in tables.items():
        column_names = [
            name for name, data_type in table.dtypes if data_type == "string"
        ]
        unpivoted_tables.append(_unpivot_columns(table_name, table, column_names))
        string_columns += [_column_id_struct(table_name, name) for name in column_names]

    value_stats = (
        reduce(DataFrame.union, unpivoted_tables)
        .withColumn("value", clean_text(raw))
        .groupBy("table_name", "column_name", "value")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(raw.isNull()).alias("null_count"),
            F.count_if(raw.isNotNull() & value.isNull()).alias("blank_count"),
            F.count_if(raw != value).alias("padded_count"),
            value.isNotNull().cast("long").alias("distinct_values"),
            F.max(F.length(raw)).cast("long").alias("max_length"),
        )
    )
    all_columns = value_stats.sparkSession.range(0, 1, 1, 1).select(
        F.inline(F.array(*string_columns))
    )
    return (
        value_stats.unionByName(all_columns, allowMissingColumns=True)
        .groupBy("table_name", "column_name")
        .agg(
            *(zero_if_null(F.sum(name)).alias(name) for name in count_columns),
            zero_if_null(F.max("max_length")).alias("max_length"),
        )
    )


def count_code_variants(
    table_name: str, table: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count the rows and raw spellings that normalize to each code in the given columns."""
    changed_count = F.when(F.col("raw") != F.col("code"), F.col("count")).otherwise(0)
    return (
        _unpivot_columns(table_name, table, columns)
        .groupBy(F.concat_ws(".", "table_name", "column_name").alias("field"), "raw")
        .count()
        .withColumn("code", with_pushdown_barrier(clean_code("raw")))
        .filter(F.col("code").isNotNull())
        .groupBy("field", "code")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("spellings"),
            F.sum(changed_count).alias("changed_rows"),
        )
    )


def compare_parsed_dates(
    raw_orders: DataFrame, forms: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Return each order's raw date, parsed date and detected date format."""
    return raw_orders.withColumn("text", clean_text("order_date")).select(
        "order_id",
        F.col("order_date").alias("raw_date"),
        parse_date("text", forms).alias("order_date"),
        detect_date_format("text", forms).alias("date_form"),
    )


def compare_parsed_amounts(raw_orders: DataFrame, raw_payments: DataFrame) -> DataFrame:
    """Return the raw and parsed amount of each order and payment."""
    orders = raw_orders.select(F.lit("orders"), "order_id", "amount")
    payments = raw_payments.select(F.lit("payments"), "payment_id", "paid_amount")
    return (
        orders.union(payments)
        .toDF("feed", "record_id", "raw_amount")
        .withColumn("amount", clean_text("raw_amount"))
        .withColumn("amount", parse_amount("amount"))
    )


def profile_unparseable_formats(
    table_name: str, table: DataFrame, column: str, parse: Callable[[str], Column]
) -> DataFrame:
    """Group the non-blank values that `parse` rejects by pattern, with an example of each.

    In a pattern (`shape`), `9` stands for a run of digits and `a` for a run of words, so
    `12,50 EUR` becomes `9,9 a`. A frequent pattern points to an exporter to fix or a format to
    support.
    """
    digits_masked = F.regexp_replace("text", "[0-9]+", "9")
    pattern = F.regexp_replace(digits_masked, r"\p{L}(?:[\p{L} ]*\p{L})?", "a")
    return (
        table.select(with_pushdown_barrier(clean_text(column)).alias("text"))
        .filter(F.col("text").isNotNull() & parse("text").isNull())
        .groupBy(F.lit(f"{table_name}.{column}").alias("field"), pattern.alias("shape"))
        .agg(F.count("*").alias("row_count"), F.min("text").alias("example"))
    )


def ambiguous_order_dates(raw_orders: DataFrame) -> DataFrame:
    """Find orders whose date parses differently as day-first and month-first.

    Cleaning uses the day-first date. An order is flagged `suspect` when the month-first date is
    closer to the date it was received.
    """

    def days_from_received(date_column: str) -> Column:
        return F.abs(F.datediff(date_column, "received_date"))

    return (
        raw_orders.filter(F.col("order_date").contains("/"))
        .withColumns(
            {"order_id": clean_text("order_id"), "date_text": clean_text("order_date")}
        )
        .withColumn(
            "day_first", with_pushdown_barrier(date_in_form("date_text", "d/M/yyyy"))
        )
        .withColumn(
            "month_first", with_pushdown_barrier(date_in_form("date_text", "M/d/yyyy"))
        )
        .filter(F.col("day_first") != F.col("month_first"))
        .withColumn("received_date", F.col("received_at").cast("date"))
        .select("order_id", "date_text", "day_first", "month_first", "received_date")
        .withColumn(
            "suspect",
            days_from_received("month_first") < days_from_received("day_first"),
        )
    )


def order_value_by_currency(
    raw_orders: DataFrame, rates: Rates = FIXED_RATES
) -> DataFrame:
    """Sum order amounts by currency; currencies with no exchange rate are reported as 0 USD."""
    return (
        normalize_text(raw_orders.select("amount", "currency"))
        .withColumn("amount", with_pushdown_barrier(parse_amount("amount")))
        .dropna()
        .groupBy("currency")
        .agg(
            has_rate("currency", rates).alias("rated"),
            F.count("*").alias("order_count"),
            sum_amount("amount").alias("total_amount"),
        )
        .withColumn(
            "amount_usd",
            zero_if_null(F.col("total_amount") * get_usd_rate("currency", rates)),
        )
    )


def _unpivot_columns(
    table_name: str, table: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Unpivot `columns` into one row per value: `table_name`, `column_name` and the `raw` text."""
    unpivoted = table.unpivot([], list(map(as_column, columns)), "column_name", "raw")
    return unpivoted.select(F.lit(table_name).alias("table_name"), "column_name", "raw")


def _column_id_struct(table_name: str, column_name: str) -> Column:
    return F.struct(
        F.lit(table_name).alias("table_name"), F.lit(column_name).alias("column_name")
    )
