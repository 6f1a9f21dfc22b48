"""Small synthetic corpora and helpers for testing the corpus operators."""

import os
import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df, sort_rows, collect_sorted_rows

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zé".split()

# Rows every operator must handle: null, empty and blank text, a null id, and a duplicate row.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\n"),
    (None, "No id."),
    *[(904, "Twice.")] * 2,
]


def words(seed: object, count: int) -> list[str]:
    """Generate synthetic words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed: object, count: int = 60) -> str:
    """Generate a single line of synthetic words."""
    return " ".join(words(seed, count)) + "."


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from `(doc_id, text)` rows."""
    return create_df(spark, "doc_id long, text string", rows).repartition(
        num_partitions
    )


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names conflict with an operator's output and temporary columns."""
    names = [
        *output_columns,
        "row",
        "key",
        "result",
        "digest",
        "hash",
        "_salt",
        "_range",
        "a.b",
    ]
    return df.select("*", *(F.lit("mine").alias(name) for name in names))


def assert_input_columns_preserved(result_df: DataFrame) -> None:
    """Assert that `with_conflicting_columns`' fixed columns are intact and all names are unique."""
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    passthrough_df = result_df.select(
        "row", "key", "result", "digest", "hash", "_salt", "_range", "`a.b`"
    )
    assert set(collect_sorted_rows(passthrough_df)) == {("mine",) * 8}


def read_parquet_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples, without Spark."""
    arrow_table = pq.read_table(
        os.path.join(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def store(
    data_dir: os.PathLike,
    table_name: str,
    schema: dict[str, str],
    rows: Iterable[tuple],
) -> str:
    """Write rows as a Parquet table in `data_dir` and return the directory path."""
    records = [dict(zip(schema, row)) for row in rows]
    path = os.path.join(data_dir, f"{table_name}.parquet")
    pq.write_table(pa.Table.from_pylist(records, pa.schema(schema)), path)
    return str(data_dir)


def query_duckdb_rows(sql: str, data_dir: str, table_name: str) -> list[tuple]:
    """Run a DuckDB query against one Parquet table and return the sorted rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(
            os.path.join(data_dir, f"{table_name}.parquet")
        ).create_view(table_name)
        return sort_rows(connection.execute(sql).fetchall())
