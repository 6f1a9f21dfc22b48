"""Helpers for running Python code on executors in size-limited Arrow batches."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 * 1024 * 1024
_BATCH_ROWS = 10_000


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Transform each partition's batches. `transform` yields the columns of each output batch."""
    _prepare(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in transform(batch for batch in batches if len(batch)):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_rows(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Transform each partition as an iterator of tuples, allowing state to be kept across rows."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        buffer, buffer_size = [], 0
        for row in transform(
            row for batch in batches for row in iter_rows(batch.columns)
        ):
            buffer.append(row)
            buffer_size += sum(
                len(value) for value in row if isinstance(value, str | bytes)
            )
            if buffer_size >= _BATCH_BYTES or len(buffer) >= _BATCH_ROWS:
                yield list(zip(*buffer))
                buffer, buffer_size = [], 0
        if buffer:
            yield list(zip(*buffer))

    return map_batches(df, process_partition, schema)


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array | Sequence], return_type: str
) -> Callable[..., Column]:
    """Create a UDF from a function that takes Arrow arrays and returns one value per row."""
    _prepare(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def run(*columns: pa.Array) -> pa.Array:
        return pa.array(func(*columns), arrow_type)

    return F.arrow_udf(run, return_type)


def iter_rows(columns: Iterable[pa.Array]) -> Iterator[tuple]:
    """Iterate over equal-length Arrow arrays as row tuples of Python values."""
    return zip(*(column.to_pylist() for column in columns))


def _prepare(spark: SparkSession) -> None:
    """Add the library to the workers' PYTHONPATH and limit the Arrow batch size.

    Hashing a batch uses about 20 times its size in memory, which is too much at Spark's default
    of 64 MB. A batch size already set on the session is not overridden.
    """
    environment = spark.sparkContext.environment
    search_path = [
        entry for entry in environment.get("PYTHONPATH", "").split(os.pathsep) if entry
    ]
    library_root = str(Path(__file__).resolve().parents[2])
    if library_root not in search_path:
        environment["PYTHONPATH"] = os.pathsep.join([*search_path, library_root])
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, _BATCH_BYTES)
