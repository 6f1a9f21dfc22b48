"""Helpers for building small inputs and comparing results."""

import csv
import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.functions.columns import as_column
from tillbook.functions.money import decimals_as_doubles
from tillbook.operators.joins import HOT_KEY_ROWS_CONF, SMALL_INPUT_BYTES_CONF
from tillbook.plans.catalog import Query, read_statement, get_reference_sql
from tillbook.sources import files

# Forces small inputs onto the large-input code paths: salted shuffle joins, many range partitions.
LARGE_INPUT_CONF = {
    SMALL_INPUT_BYTES_CONF: "0",
    HOT_KEY_ROWS_CONF: "3",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def _string_fields(*names: str) -> list[tuple[str, pa.DataType]]:
    return [(name, pa.string()) for name in names]


_LINE_NO = ("line_no", pa.int64())
_RECEIVED_AT = ("received_at", pa.timestamp("us"))
TABLE_SCHEMAS = {
    "raw_customers": [
        _LINE_NO,
        *_string_fields("customer_id", "name", "country"),
        _RECEIVED_AT,
    ],
    "raw_orders": [
        *_string_fields("order_id", "customer_id", "order_date", "amount", "currency"),
        _RECEIVED_AT,
    ],
    "raw_payments": [
        *_string_fields("payment_id", "order_id", "paid_amount", "currency", "status"),
        _RECEIVED_AT,
    ],
    "csv_lines": [*_string_fields("file_path"), _LINE_NO, *_string_fields("line_text")],
    "rate_quotes": [
        ("quote_id", pa.int64()),
        ("quote_date", pa.date32()),
        *_string_fields("currency"),
        ("usd_per_unit", pa.decimal128(12, 6)),
    ],
}

_SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def sample_data_dir(scale_factor: str) -> str:
    """Return the directory of the sample dataset for a scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def write_table(path: Path, table_name: str, rows: Iterable[tuple]) -> None:
    """Write rows to a single Parquet file using the schema of a raw table."""
    schema = pa.schema(TABLE_SCHEMAS[table_name])
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_data_dir(data_dir: Path, **rows_by_table: Iterable[tuple]) -> str:
    """Write all raw tables to `data_dir` and return its path. Omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        write_table(
            data_dir / f"{table_name}.parquet",
            table_name,
            rows_by_table.get(table_name, ()),
        )
    return str(data_dir)


def csv_records(csv_dir: Path) -> list[dict[str, str]]:
    """Read a directory's CSV files in filename order, using a parser independent of Spark."""
    records = []
    for path in sorted(csv_dir.glob("*.csv")):
        with open(path, newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame, casting values to the types in `schema`."""
    fields = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(fields)
    arrow_table = pa.table(
        {field.name: pa.array(values) for field, values in zip(fields, columns)}
    )
    inferred_df = spark.createDataFrame(arrow_table)
    return inferred_df.select(
        *(
            as_column(field.name).cast(field.dataType).alias(field.name)
            for field in fields
        )
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples in result order, converting decimals to floats."""
    return [tuple(row) for row in decimals_as_doubles(df).collect()]


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples sorted with nulls first, converting decimals to floats."""
    return sort_rows(collect_rows(df))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        values = (
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in row
        )
        return [(value is not None, value) for value in values]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that two multisets of rows are equal, within floating-point tolerance."""

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-13, abs_tol=1e-11)
        return left == right

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def run_sql(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run SQL in DuckDB and return the result's schema, as Spark dtypes, and its rows."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            connection.read_parquet(
                os.path.join(data_dir, f"{table_name}.parquet")
            ).create_view(table_name)
        result = connection.execute(sql)
        dtypes = [
            (name, _SPARK_TYPES.get(str(duckdb_type)))
            for name, duckdb_type, *_ in result.description
        ]
        return dtypes, result.fetchall()


def query_cleaned_tables(data_dir: str, select_sql: str) -> list[tuple]:
    """Run a query against the CTEs defined in `cleaned_tables.sql` and return its rows."""
    return run_sql(data_dir, f"WITH {read_statement('cleaned_tables')} {select_sql}")[1]


def expected_rows(query: Query, data_dir: str) -> list[tuple]:
    """Return the rows produced by the query's reference SQL."""
    return run_sql(data_dir, get_reference_sql(query))[1]


def assert_matches_sql(result_df: DataFrame, query: Query, data_dir: str) -> None:
    """Assert that column names, types and rows match the query's reference SQL."""
    dtypes, rows = run_sql(data_dir, get_reference_sql(query))
    assert decimals_as_doubles(result_df).dtypes == dtypes
    assert_same_rows(collect_rows(result_df), rows)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration within a `with` block."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_at_marker(nth: int, after_creating: bool = False) -> Iterator[None]:
    """Simulate a crash just before or after the job writes its `nth` batch commit marker."""
    create_marker = files.create_marker
    call_counter = count(1)

    def create_or_stop(spark: SparkSession, location: str) -> None:
        should_stop = next(call_counter) == nth
        if after_creating or not should_stop:
            create_marker(spark, location)
        if should_stop:
            raise Stopped

    with patch.object(files, "create_marker", create_or_stop):
        yield
