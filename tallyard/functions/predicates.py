"""Helpers for building multi-column predicates."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty iterable evaluates to true."""
    return reduce(and_, conditions, F.lit(True))


def all_not_null(columns: Iterable[str]) -> Column:
    """Check that all given columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return all_of(F.col(column).isNotNull() for column in columns)


def is_true(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))
