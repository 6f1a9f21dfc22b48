"""Read CSV exports that share a header, without letting a malformed record corrupt others.

Spark's CSV reader silently repairs invalid quoting, and in multi-line mode one unclosed quote
consumes the rest of its file. This module treats each line as one record unless the caller opts
into multi-line mode, and a malformed record either fails the job or is quarantined.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.columns import as_column, with_pushdown_barrier
from tillbook.functions.csv_fields import split_fields, unquote
from tillbook.sources.scratch import save_table

# Standard CSV, in which a quote is escaped by doubling it and no other character is special.
STANDARD_CSV_OPTIONS = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}

# Disable quoting and use a separator that should never occur in data, so Spark leaves lines
# unparsed and only skips and validates the headers.
_RAW_LINE_OPTIONS = {
    "header": True,
    "quote": "",
    "sep": "\N{REPLACEMENT CHARACTER}\x01\uffff",
}


class DamagedCsvError(ValueError):
    """Raised when a CSV file cannot be split into records."""


@dataclass(frozen=True)
class CsvOptions:
    """Options for reading CSV feeds.

    Attributes:
        null_tokens: Strings to treat as null, in addition to empty fields. There are none by
            default, because `NA` is also a country code.
        multi_line: The feeds, such as `customers`, whose quoted fields may contain line breaks.
            Each file of such a feed is read by a single task.
        quarantine_dir: Where to write each feed's malformed lines instead of failing on the first.
    """

    null_tokens: tuple[str, ...] = ()
    multi_line: tuple[str, ...] = ()
    quarantine_dir: str | None = None


def read_line_records(
    spark: SparkSession,
    location: str,
    quarantine: str | None = None,
    **extra_columns: Column,
) -> DataFrame:
    """Read a CSV file or folder as string columns, with one record per line.

    A line is malformed if a quoted field is not closed properly or it has too many fields.
    Malformed lines overwrite the table at `quarantine`; if that is unset, any action that reads
    one fails. `extra_columns` are computed at the scan, so they may reference file metadata.
    """
    column_names = spark.read.csv(location, **STANDARD_CSV_OPTIONS).columns
    df = spark.read.csv(location, enforceSchema=False, **_RAW_LINE_OPTIONS)
    if not column_names:
        return df
    line = as_column(df.columns[0])
    fields = F.col("fields")
    reject_reason = F.when(fields.isNull(), "bad_quoting").when(
        F.size(fields) > len(column_names), "too_many_fields"
    )
    df = (
        df.select(
            F.col("_metadata.file_path").alias("file_path"),
            line.alias("line_text"),
            *(column.alias(name) for name, column in extra_columns.items()),
        )
        .withColumn(
            "fields", with_pushdown_barrier(split_fields("line_text", bare_quotes=True))
        )
        .withColumn("reason", reject_reason)
    )
    is_valid = F.col("reason").isNull()
    if quarantine:
        save_table(
            df.filter(~is_valid).select("file_path", "line_text", "reason"), quarantine
        )
        df = df.filter(is_valid)

    error_message = F.format_string(
        "Damaged CSV record (%s) in %s: %.200s. Name a quarantine folder to set such records "
        "aside, or read the feed as multi-line if its quoted fields hold line breaks.",
        "reason",
        "file_path",
        "line_text",
    )
    values = (
        unquote(F.get(fields, index)).alias(name)
        for index, name in enumerate(column_names)
        if name not in extra_columns
    )
    # A generator blocks predicate pushdown, so every line is validated and unquoting runs once.
    record = F.when(is_valid, F.array(F.struct(*values))).otherwise(
        F.raise_error(error_message)
    )
    return df.select(F.inline(record), *extra_columns)


def read_multi_line_records(
    spark: SparkSession, location: str, **extra_columns: Column
) -> DataFrame:
    """Read CSV like `read_line_records`, but allow records to span lines.

    A misplaced quote makes record boundaries ambiguous, so nothing is quarantined. A file with an
    odd number of quotes raises `DamagedCsvError`; other quoting errors fail at read time.
    """
    unbalanced_file = (
        spark.read.text(location)
        .groupBy("_metadata.file_path")
        .agg(F.sum(F.regexp_count("value", F.lit('"'))).alias("quotes"))
        .filter(F.col("quotes") % 2 == 1)
        .first()
    )
    if unbalanced_file:
        raise DamagedCsvError(
            f"{unbalanced_file.file_path} has a quote that is never closed"
        )
    df = spark.read.csv(
        location,
        enforceSchema=False,
        multiLine=True,
        unescapedQuoteHandling="RAISE_ERROR",
        **STANDARD_CSV_OPTIONS,
    )
    return df.withColumns(extra_columns)
