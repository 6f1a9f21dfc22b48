"""The three raw feeds, read from Parquet tables or CSV files with headers."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillbook.functions.columns import as_column
from tillbook.sources import files
from tillbook.sources.csv_exports import (
    CsvOptions,
    read_line_records,
    read_multi_line_records,
)


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


@dataclass(frozen=True)
class Feed:
    """The definition of a source feed.

    Attributes:
        name: The name of its CSV file or folder; its Parquet table is `raw_<name>`.
        columns: The columns that every delivery must have.
        ordered: Whether later records replace earlier ones, so that each needs a `line_no`.
    """

    name: str
    columns: tuple[str, ...]
    ordered: bool = False

    @property
    def table(self) -> str:
        return f"raw_{self.name}"

    @property
    def schema(self) -> StructType:
        """The landing table schema: unvalidated string columns plus an ingestion timestamp."""
        order_fields = [StructField("line_no", LongType())] if self.ordered else []
        fields = [StructField(name, StringType()) for name in self.columns]
        return StructType(
            [*order_fields, *fields, StructField("received_at", TimestampNTZType())]
        )


CUSTOMERS = Feed("customers", ("customer_id", "name", "country"), ordered=True)
ORDERS = Feed("orders", ("order_id", "customer_id", "order_date", "amount", "currency"))
PAYMENTS = Feed(
    "payments", ("payment_id", "order_id", "paid_amount", "currency", "status")
)
FEEDS = (CUSTOMERS, ORDERS, PAYMENTS)


def table_location(data_dir: str, table_name: str) -> str:
    """Return the path of a table's Parquet file or folder under `data_dir`."""
    return files.join(data_dir, f"{table_name}.parquet")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from `data_dir`."""
    return spark.read.parquet(table_location(data_dir, table_name))


def read_feed(
    spark: SparkSession, data_dir: str, feed: Feed, options: CsvOptions = CsvOptions()
) -> DataFrame:
    """Read a feed from `raw_<name>.parquet`, or else `<name>.csv`, and validate its columns."""
    parquet_path = table_location(data_dir, feed.table)
    if files.exists(spark, parquet_path):
        required_columns = ("line_no", *feed.columns) if feed.ordered else feed.columns
        return require_columns(
            spark.read.parquet(parquet_path), required_columns, parquet_path
        )
    csv_path = files.join(data_dir, f"{feed.name}.csv")
    if files.exists(spark, csv_path):
        return read_csv_feed(spark, csv_path, feed, options)
    raise FileNotFoundError(f"found neither {parquet_path} nor {csv_path}")


def read_csv_feed(
    spark: SparkSession, location: str, feed: Feed, options: CsvOptions = CsvOptions()
) -> DataFrame:
    """Read a CSV file, or a folder of files with identical headers, as string columns.

    An ordered feed gets a `line_no` that sorts records by file path, then position in the file.
    For files with differing headers, use `CsvDelivery`.
    """
    extra_columns = {}
    if feed.ordered:
        extra_columns["line_no"] = F.struct(
            "_metadata.file_path",
            "_metadata.file_block_start",
            F.monotonically_increasing_id().alias("record"),
        )
    if feed.name in options.multi_line:
        df = read_multi_line_records(spark, location, **extra_columns)
    else:
        quarantine = options.quarantine_dir and files.join(
            options.quarantine_dir, f"damaged_{feed.name}"
        )
        df = read_line_records(spark, location, quarantine, **extra_columns)
    require_columns(df, feed.columns, location)
    if not options.null_tokens:
        return df
    string_columns = {
        name: as_column(name) for name in df.columns if name not in extra_columns
    }
    return df.withColumns(
        {
            name: F.when(~col.isin(*options.null_tokens), col)
            for name, col in string_columns.items()
        }
    )


def require_columns(
    df: DataFrame, required_columns: Iterable[str], source: str
) -> DataFrame:
    """Return `df`, or raise `MissingColumnsError` listing the columns missing from `source`."""
    missing_columns = [name for name in required_columns if name not in df.columns]
    if missing_columns:
        raise MissingColumnsError(
            f"{source} lacks the columns {', '.join(missing_columns)}"
        )
    return df
