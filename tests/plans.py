"""Helpers for inspecting the physical plans that a job executes."""

import re
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tests.support import settings
from tillbook.functions.text import WHITE_SPACE


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of `DataFrame.explain` as a string."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), mode)


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Record the physical plan of each DataFrame written or collected within a `with` block."""
    plans = []

    def wrap_action(action):
        def wrapper(target, *args, **kwargs):
            plans.append(
                explain_plan(target if isinstance(target, DataFrame) else target._df)
            )
            return action(target, *args, **kwargs)

        return wrapper

    write_actions = [
        (DataFrameWriter, name) for name in ("parquet", "csv", "saveAsTable")
    ]
    with ExitStack() as stack, settings(
        spark, {"spark.sql.maxMetadataStringLength": "99999"}
    ):
        for cls, name in [*write_actions, (type(spark.range(0)), "collect")]:
            stack.enter_context(
                patch.object(cls, name, wrap_action(getattr(cls, name)))
            )
        yield plans


def find_file_scans(plans: list[str], location_pattern: str) -> list[list[str]]:
    """Return the plan lines from scan to root for each file scan whose location matches."""
    scans = []
    for plan in plans:
        node_path = []
        # Plans print the whitespace characters used for trimming verbatim, including line breaks.
        for line in plan.replace(WHITE_SPACE, "").splitlines():
            depth = len(re.match(r"[ :+-]*", line)[0])
            node_path = [
                *(node for node in node_path if node[0] < depth),
                (depth, line[depth:]),
            ]
            if re.search(rf"FileScan .*Location: [^\]]*{location_pattern}", line):
                scans.append([text for _, text in reversed(node_path)])
    return scans


def is_shuffled_before_any_join(scan: list[str]) -> bool:
    """Return whether a scan from `find_file_scans` feeds a shuffle before reaching any join."""
    first_shuffle_or_join = next(
        (node for node in scan if re.match(r"Exchange|(\*\(\d+\) )?\w+Join", node)), ""
    )
    return first_shuffle_or_join.startswith("Exchange")
