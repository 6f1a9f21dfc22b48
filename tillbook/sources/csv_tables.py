"""Losslessly round-trip tables through folders of UTF-8 CSV files with headers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from tillbook.functions.columns import as_column
from tillbook.sources.csv_exports import STANDARD_CSV_OPTIONS
from tillbook.sources.scratch import materialize

# By default Spark would trim values on write and normalize their line breaks on read.
_DIALECT = {
    **STANDARD_CSV_OPTIONS,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Null is written as an empty field and an empty string as "". The reader distinguishes them only
# if `nullValue` is some other string, so use a sentinel that should never occur in data.
_NULL_MARKER = "\N{REPLACEMENT CHARACTER}\0null\0"


def write_csv(df: DataFrame, folder: str, sort_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the folder with the DataFrame as CSV, and return the data read back from it.

    Each task writes its own file. Taken in file name order, the rows are sorted by `sort_by`,
    or keep the DataFrame's existing order if it is empty.
    """
    sorted_df = df.orderBy(*sort_by) if sort_by else df
    formatted_decimals = {
        field.name: _format_decimal(as_column(field.name))
        for field in df.schema
        if isinstance(field.dataType, DecimalType) and field.dataType.scale > 2
    }
    sorted_df.withColumns(formatted_decimals).write.csv(
        folder, mode="overwrite", **_DIALECT
    )
    return read_csv(df.sparkSession, folder, df.schema)


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read `write_csv` output, failing on any header or record that does not match `schema`."""
    return spark.read.csv(
        folder,
        schema,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        nullValue=_NULL_MARKER,
        **_DIALECT,
    )


def with_record_position(df: DataFrame) -> DataFrame:
    """Add a 1-based `position` across files in name order to untransformed `read_csv` output."""
    indexed_df = materialize(
        df.withColumns(
            {
                "_file": F.col("_metadata.file_name"),
                "_serial": F.monotonically_increasing_id(),
            }
        ),
        "csv-records",
    )
    cumulative_count = F.sum("records").over(Window.orderBy("_file"))
    offsets_df = (
        indexed_df.groupBy("_file")
        .agg(F.count("*").alias("records"), F.max("_serial").alias("last_serial"))
        .select("_file", (cumulative_count - F.col("last_serial")).alias("_shift"))
    )
    position = F.col("_serial") + F.col("_shift")
    return indexed_df.join(offsets_df, "_file").select(
        *df.columns, position.alias("position")
    )


def _format_decimal(column: Column) -> Column:
    """Format exactly, with no exponent or trailing zeros past two places: `0.00`, not `0E-10`."""
    return F.regexp_extract(column.try_cast("string"), r"-?\d+\.\d\d(?:\d*[1-9])?", 0)
