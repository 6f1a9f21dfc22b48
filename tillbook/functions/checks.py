"""Named row-level checks, used both to filter valid rows and to report rejection reasons."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps rejection reasons to non-nullable pass conditions, in order of precedence.
Checks = Mapping[str, Column]


def passes_all(checks: Checks) -> Column:
    """Return whether a row passes every check. Spark pushes each predicate down independently."""
    return reduce(and_, checks.values())


def first_failure(checks: Checks) -> Column:
    """Return the rejection reason for the first failed check, or null if all checks pass."""
    return F.coalesce(
        *(F.when(~condition, reason) for reason, condition in checks.items())
    )
