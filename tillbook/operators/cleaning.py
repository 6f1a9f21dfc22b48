"""Parse and validate raw exports into typed customers, orders and payments.

Every step passes extra input columns through, and malformed values never fail a job. The `parse_`
steps keep all rows and set invalid values to null; the validation steps also drop rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.checks import Checks, passes_all
from tillbook.functions.columns import as_column, with_pushdown_barrier
from tillbook.functions.dates import parse_date
from tillbook.functions.money import has_rate, parse_amount, sum_usd, to_usd
from tillbook.functions.text import clean_code, clean_text
from tillbook.operators.dedup import keep_latest_per_key
from tillbook.operators.joins import HotKeys, lookup_join
from tillbook.rules import STANDARD_RULES, Rules

PAID = "PAID"
FAILED = "FAILED"
REFUNDED = "REFUNDED"

_CODE_COLUMNS = ("country", "currency", "status")
_STRING_COLUMNS = (
    "customer_id",
    "order_id",
    "payment_id",
    "amount",
    "paid_amount",
    *_CODE_COLUMNS,
)


def trim_text(df: DataFrame) -> DataFrame:
    """Trim every string column and convert blanks to null."""
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    return df.withColumns({name: clean_text(name) for name in string_cols})


def normalize_text(df: DataFrame) -> DataFrame:
    """Trim as `trim_text` does, and uppercase countries, currencies and statuses.

    Numeric ids and amounts are cast to strings, so that all inputs follow the same rules.
    """
    cleaned_cols = {}
    for name, data_type in df.dtypes:
        clean = clean_code if name in _CODE_COLUMNS else clean_text
        if data_type == "string":
            cleaned_cols[name] = clean(name)
        elif name in _STRING_COLUMNS:
            cleaned_cols[name] = clean(as_column(name).cast("string"))
    return df.withColumns(cleaned_cols)


def customer_checks() -> Checks:
    """Return the validation checks for a normalized customer record."""
    return {
        "missing_id": F.isnotnull("customer_id"),
        "missing_country": F.isnotnull("country"),
    }


def get_valid_customer_records(raw_customers: DataFrame) -> DataFrame:
    """Return every customer record version that has an id and a country."""
    return normalize_text(raw_customers).filter(passes_all(customer_checks()))


def clean_customers(
    raw_customers: DataFrame, sequence_col: str = "line_no"
) -> DataFrame:
    """Build the customer master from each customer's latest valid record by `sequence_col`.

    Invalid records are dropped first, so an older record with a country is kept over a newer one
    without.
    """
    return keep_latest_per_key(
        get_valid_customer_records(raw_customers), ["customer_id"], sequence_col
    )


def parse_orders(raw_orders: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Normalize all order rows, parsing `order_date` as a date and `amount` as a decimal."""
    if dict(raw_orders.dtypes)["order_date"] in ("date", "timestamp", "timestamp_ntz"):
        order_date = F.col("order_date").cast("date")
    else:
        order_date = parse_date("order_date", rules.date_forms)
    return (
        normalize_text(raw_orders)
        .withColumn("order_date", with_pushdown_barrier(order_date))
        .withColumn("amount", with_pushdown_barrier(parse_amount("amount")))
    )


def order_checks(rules: Rules = STANDARD_RULES) -> Checks:
    """Return the validation checks for a parsed order."""
    return {
        "bad_date": F.isnotnull("order_date"),
        "bad_amount": F.isnotnull("amount"),
        "bad_currency": has_rate("currency", rules.rates),
    }


def well_formed_orders(
    raw_orders: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return orders with a valid date, amount and currency, without checking the customer."""
    return parse_orders(raw_orders, rules).filter(passes_all(order_checks(rules)))


def filter_known_customer_orders(
    orders: DataFrame,
    customers: DataFrame,
    *,
    hot_keys: HotKeys | None = None,
    bucketed: bool = False,
) -> DataFrame:
    """Keep normalized orders whose customer exists in the clean `customers`; see `lookup_join`."""
    matched_orders = lookup_join(
        orders,
        customers.select("customer_id"),
        "customer_id",
        "left_semi",
        hot_keys=hot_keys,
        spread_by=["order_date"],
        bucketed=bucketed,
    )
    return matched_orders.select(*map(as_column, orders.columns))


def clean_orders(
    raw_orders: DataFrame, customers: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """The orders with a valid date, amount, currency and customer. Repeated orders all stay."""
    hot_keys = HotKeys(normalize_text(raw_orders.select("customer_id")))
    return filter_known_customer_orders(
        well_formed_orders(raw_orders, rules), customers, hot_keys=hot_keys
    )


def parse_payments(raw_payments: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Normalize all payment attempts, parse `paid_amount` as a decimal and add `paid_amount_usd`."""
    return (
        normalize_text(raw_payments)
        .withColumn("paid_amount", with_pushdown_barrier(parse_amount("paid_amount")))
        .withColumn("paid_amount_usd", to_usd("paid_amount", "currency", rules.rates))
    )


def payment_checks(rules: Rules = STANDARD_RULES) -> Checks:
    """Return the checks a parsed payment must pass to count as revenue."""
    return {
        "not_paid": F.col("status").eqNullSafe(PAID),
        "bad_amount": F.isnotnull("paid_amount"),
        "bad_currency": has_rate("currency", rules.rates),
        "missing_order_id": F.isnotnull("order_id"),
    }


def counted_payments(
    raw_payments: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return payments that count as revenue: successful, convertible to USD, with an order id."""
    return parse_payments(raw_payments, rules).filter(passes_all(payment_checks(rules)))


def sum_payments_by_order(payments: DataFrame) -> DataFrame:
    """Sum counted payments into an unrounded `total_paid_usd` per order id."""
    return payments.groupBy("order_id").agg(
        sum_usd("paid_amount_usd").alias("total_paid_usd")
    )


def paid_totals(raw_payments: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Sum successful payments in USD per order id, ignoring refunds and including duplicates."""
    return sum_payments_by_order(counted_payments(raw_payments, rules))
