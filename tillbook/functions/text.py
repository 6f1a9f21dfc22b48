"""Whitespace trimming and case normalization for raw text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.columns import ColumnOrName, as_column, reusable

# Unicode whitespace and the separator control characters U+001C to U+001F, in code point order.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing whitespace. Blank values become empty strings."""
    return F.btrim(as_column(text), F.lit(WHITE_SPACE))


@reusable
def clean_text(text: ColumnOrName) -> Column:
    """Trim leading and trailing whitespace. Blank values become null."""
    text = as_column(text)
    # Fast path: most values start and end with a visible ASCII character. Checking two bytes is
    # several times cheaper than searching the whitespace list at both ends.
    last_byte = F.substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(b"!", b"~")
    return F.when(is_trimmed, text).otherwise(F.nullif(strip(text), F.lit("")))


@reusable
def clean_code(text: ColumnOrName) -> Column:
    """Trim and uppercase a country, currency or status code. Blank values become null."""
    return F.upper(clean_text(text))


def normalize_name(name: ColumnOrName) -> Column:
    """Lowercase a name and collapse each run of whitespace to a single space for comparison."""
    return F.regexp_replace(F.lower(as_column(name)), f"[{WHITE_SPACE}]+", " ")
