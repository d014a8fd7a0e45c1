"""Helpers for checking physical plans for operators that do not scale to large tables."""

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame

_CROSS_JOIN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin")
_ONE_ROW_PER_TASK = re.compile(r"Aggregate\(keys?=\[\]|LocalLimit")


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def get_shuffle_partitionings(df: DataFrame) -> list[str]:
    """Return the partitioning of each shuffle, with expression IDs and partition counts removed."""
    partitionings = re.findall(
        r"\bExchange (SinglePartition|\w+\(.*?\)), [A-Z_]+, \[", get_physical_plan(df)
    )
    return [
        re.sub(r"#\d+L?|, \d+(?=\)$)", "", partitioning)
        for partitioning in partitionings
    ]


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert that the plan has no cross joins, row-at-a-time Python UDFs or unbounded single-partition shuffles.

    A single-partition shuffle is allowed only directly after an ungrouped partial aggregate or a local limit.
    """
    plan = get_physical_plan(df)
    assert not any(
        operator in plan for operator in (*_CROSS_JOIN_OPERATORS, "BatchEvalPython")
    ), plan
    lines = plan.splitlines()
    for line, child_line in zip(lines, lines[1:]):
        assert "Exchange SinglePartition" not in line or _ONE_ROW_PER_TASK.search(
            child_line
        ), plan
