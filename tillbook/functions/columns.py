"""Helpers for referencing columns and reusing expressions."""

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Return a Column unchanged, or resolve a top-level column name, treating dots literally."""
    if isinstance(column, str):
        return F.col("`" + column.replace("`", "``") + "`")
    return column


def with_pushdown_barrier(column: Column) -> Column:
    """Wrap a `withColumn` expression to block predicate pushdown.

    Spark pushes a filter below a projection by inlining the column's expression, which would
    repeat an expensive parse for every filter. Expressions inside a generator are not inlined.
    """
    return F.explode(F.array(column))


def reusable(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize an expression builder for calls whose arguments are all strings or tuples.

    Columns are safe to cache because they are immutable and not bound to a DataFrame or session.
    Each operator takes several JVM calls to build, which for the long cleaning expressions adds
    up to a second per query or micro-batch.
    """
    cached_build = lru_cache(maxsize=256)(build)

    @wraps(build)
    def wrapper(*args, **kwargs) -> Column:
        is_cacheable = all(
            isinstance(value, str | tuple) for value in (*args, *kwargs.values())
        )
        return (cached_build if is_cacheable else build)(*args, **kwargs)

    return wrapper
