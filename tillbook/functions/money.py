"""Exact decimal arithmetic for monetary values.

Amounts stay decimal from parsing through final rounding. Floating-point sums would depend on
partitioning, and rates such as 1.1 put many totals exactly on a half-cent rounding boundary.
"""

from collections.abc import Mapping
from decimal import Decimal
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillbook.functions.columns import ColumnOrName, as_column, reusable

Rates = Mapping[str, Decimal | float | str]

# Exchange rates in USD per unit of each supported currency.
FIXED_RATES: Rates = MappingProxyType({"USD": "1.0", "EUR": "1.1", "GBP": "1.3"})

AMOUNT_TYPE = "decimal(18,4)"
RATE_TYPE = "decimal(12,6)"
# Spark reduces a result's scale when its precision would exceed 38. These types leave headroom to
# multiply a sum of amounts by a rate, and to add or subtract USD values, without precision loss.
AMOUNT_SUM_TYPE = "decimal(25,4)"
USD = "decimal(36,10)"
ROUNDED_TYPE = "decimal(28,2)"

_MANTISSA = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"


@reusable
def parse_amount(text: ColumnOrName) -> Column:
    """Parse trimmed `text` as a decimal with scale 4.

    Accepts an optional sign, ASCII digits with at most one decimal point, and an optional exponent.
    Invalid input and magnitudes of 10^14 or more yield null.
    """
    text = as_column(text)
    amount = text.try_cast(AMOUNT_TYPE)
    # Casting to decimal fully expands the exponent, so extreme exponents fail or hang.
    magnitude = F.abs(text.cast("double"))
    scientific_amount = F.when(magnitude < 1e-5, 0).when(magnitude < 1e15, amount)
    return F.when(text.rlike(rf"\A{_MANTISSA}\z"), amount).when(
        text.rlike(rf"\A{_MANTISSA}[eE][+-]?+[0-9]++\z"), scientific_amount
    )


def has_rate(currency: ColumnOrName, rates: Rates = FIXED_RATES) -> Column:
    """Return whether the currency has an exchange rate. A null currency yields false, not null."""
    return as_column(currency).isin(*rates).eqNullSafe(True)


def get_usd_rate(currency: ColumnOrName, rates: Rates = FIXED_RATES) -> Column:
    """Return USD per unit of the currency to six decimal places, or null if it has no rate."""
    return F.try_element_at(_rate_map(tuple(rates.items())), as_column(currency))


def to_usd(
    amount: ColumnOrName, currency: ColumnOrName, rates: Rates = FIXED_RATES
) -> Column:
    """Convert an amount to USD without rounding. Return null if its currency has no rate."""
    return as_column(amount).cast(AMOUNT_TYPE) * get_usd_rate(currency, rates)


def multiply_usd(usd: ColumnOrName, count: ColumnOrName) -> Column:
    """Multiply a USD value by a count, splitting integer and fractional parts to preserve scale."""
    usd, count = as_column(usd), as_column(count)
    dollars = F.floor(usd)
    return (dollars * count).cast(USD) + (usd - dollars).cast("decimal(10,10)") * count


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(as_column(value), F.lit(0))


def sum_amount(amount: ColumnOrName) -> Column:
    """Sum unconverted amounts exactly, leaving enough precision to multiply by an exchange rate."""
    return F.sum(as_column(amount).cast(AMOUNT_TYPE)).cast(AMOUNT_SUM_TYPE)


@reusable
def sum_usd(value: ColumnOrName) -> Column:
    """Sum USD values exactly, returning 0 if there are none."""
    return zero_if_null(F.sum(as_column(value)).cast(USD))


def round_cents(value: ColumnOrName) -> Column:
    """Round half-even to two decimal places."""
    return F.bround(as_column(value), 2).cast(ROUNDED_TYPE)


@reusable
def rounded_ratio(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the exact quotient rounded half-even to two decimals, or null if the divisor is 0.

    The divisor must be a count or a rounded sum. Decimal division also rounds, which can turn a
    quotient near half a cent into a tie. The remainder is used to correct this double rounding.
    """
    dividend = as_column(dividend).cast(USD)
    divisor = as_column(divisor).cast(ROUNDED_TYPE)
    rounded = round_cents(F.try_divide(dividend, divisor))
    remainder = dividend - (rounded * divisor).cast(USD)
    is_false_tie = F.abs(remainder) > F.abs(divisor) * Decimal("0.005")
    correction = (F.signum(remainder) * F.signum(divisor) / 100).cast("decimal(2,2)")
    return (rounded + F.when(is_false_tie, correction).otherwise(0)).cast(ROUNDED_TYPE)


@reusable
def rounded_sum(value: ColumnOrName) -> Column:
    """Sum USD values exactly, then round the total to cents."""
    return round_cents(sum_usd(value))


@reusable
def rounded_mean(value: ColumnOrName) -> Column:
    """Compute the exact mean, rounded half-even to two decimal places."""
    total = F.sum(as_column(value))
    count = F.count(as_column(value))
    # Decimal division is slow, so skip it for the common case of single-row groups.
    return F.coalesce(
        rounded_ratio(total, F.when(count > 1, count)), round_cents(total.cast(USD))
    )


@reusable
def percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return `100 * part / whole` rounded half-even to two decimals, or null if `whole` is 0."""
    return rounded_ratio(as_column(part).cast(ROUNDED_TYPE) * 100, whole)


def decimals_as_doubles(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double, for consumers that do no further aggregation."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: as_column(name).cast("double") for name in decimal_columns}
    )


@reusable
def _rate_map(rates: tuple) -> Column:
    entries = (F.lit(str(entry)) for code_and_rate in rates for entry in code_and_rate)
    return F.create_map(*entries).cast(f"map<string,{RATE_TYPE}>")
