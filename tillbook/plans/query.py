"""Shared helpers for the predefined queries."""

from collections.abc import Callable
from functools import wraps
from typing import ParamSpec

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.money import decimals_as_doubles
from tillbook.sources import files
from tillbook.sources.scratch import create_scratch_folder

Arguments = ParamSpec("Arguments")


def query(build: Callable[Arguments, DataFrame]) -> Callable[Arguments, DataFrame]:
    """Decorate a predefined query to cast the decimal columns in its result to doubles."""

    @wraps(build)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        return decimals_as_doubles(build(*args, **kwargs))

    return wrapper


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, name: str
) -> str:
    """Return the path for output `name` under `output_dir`, defaulting to a scratch directory."""
    return files.join(output_dir or create_scratch_folder(spark, "output"), name)
