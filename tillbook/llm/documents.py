"""Helpers for reading document text and adding result columns to document DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import as_column, with_pushdown_barrier
from tillbook.operators.joins import lookup_join

# Input columns are nested in this struct to avoid name collisions with temporary columns.
ROW_COLUMN = "row"


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def row_key() -> Column:
    """Build a non-null join key from the document id and a hash of its text."""
    return F.concat_ws(":", "doc_id", F.xxhash64(sanitize_text()))


def pack_row(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest all columns in the `ROW_COLUMN` struct and add `temp_columns` at the top level."""
    row_struct = F.struct(*map(as_column, df.columns)).alias(ROW_COLUMN)
    return df.select(
        row_struct, *(value.alias(name) for name, value in temp_columns.items())
    )


def unpack_row(packed: DataFrame, *outputs: str) -> DataFrame:
    """Reverse `pack_row`, keeping the temporary columns or struct fields listed in `outputs`."""
    output_names = {output.rpartition(".")[2].lower() for output in outputs}
    input_names = [
        name
        for name in packed.schema[ROW_COLUMN].dataType.names
        if name.lower() not in output_names
    ]
    return packed.select(
        *(F.col(ROW_COLUMN)[name].alias(name) for name in input_names), *outputs
    )


def with_struct_fields(df: DataFrame, result: Column) -> DataFrame:
    """Expand an expensive struct into columns, evaluating it once regardless of later filters."""
    packed = pack_row(df, result=with_pushdown_barrier(result))
    return unpack_row(
        packed, *(f"result.{name}" for name in packed.schema["result"].dataType.names)
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Call `lookup_join`, broadcasting a small lookup even for few rows, as each can be costly."""
    return lookup_join(df, lookup, on, how, prefer_broadcast=True)


def left_join_results(df: DataFrame, join_key: Column, results: DataFrame) -> DataFrame:
    """Left join `results`, which must have at most one row per `key`. Unmatched rows get nulls."""
    joined = join_lookup(pack_row(df, key=join_key), results, "key", "left")
    return unpack_row(joined, *results.drop("key").columns)


def unpack_with_text(packed: DataFrame, text_column: str) -> DataFrame:
    """Reverse `pack_row`, replacing `text` with `text_column` and updating `n_chars` if present."""
    row_struct = F.col(ROW_COLUMN).withField("text", F.col(text_column))
    if "n_chars" in (row_schema := packed.schema[ROW_COLUMN].dataType).names:
        row_struct = row_struct.withField(
            "n_chars", F.length(text_column).cast(row_schema["n_chars"].dataType)
        )
    return unpack_row(packed.withColumn(ROW_COLUMN, row_struct))
