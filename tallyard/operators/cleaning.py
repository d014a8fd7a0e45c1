"""Deduplication and filtering of invalid rows, with an audit of the rows removed at each step."""

import math
import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tallyard.functions.numbers import zero_if_null
from tallyard.functions.predicates import all_of
from tallyard.operators.frames import aggregate_to_rows
from tallyard.operators.skew import find_hot_keys
from tallyard.sources.schemas import column_named

DUPLICATE_COUNT = "_copies"

_BYTES_PER_PARTITION = 64 * 2**20
_BYTES_PER_CELL = 8
_MIN_PARTITIONS = 2


def count_duplicates(df: DataFrame) -> DataFrame:
    """The distinct rows (null equals null), each with the number of times it occurs."""
    return df.groupBy(*map(column_named, df.columns)).agg(
        F.count("*").alias(DUPLICATE_COUNT)
    )


def count_duplicates_partitioned(df: DataFrame) -> DataFrame:
    """Run ``count_duplicates`` on a large stored table, with a partition count based on its size.

    A plain ``groupBy`` makes each task hold every distinct row it reads, at many times the on-disk size, so the
    rows are first shuffled into small partitions. Only hot keys (heavily duplicated rows) are aggregated
    map-side, to avoid skewed partitions. The input is scanned several times.
    """
    columns = [column_named(name) for name in df.columns]
    n_partitions = max(
        math.ceil(_estimate_memory_bytes(df) / _BYTES_PER_PARTITION), _MIN_PARTITIONS
    )
    # Maps are not hashable, and strings that are equal under a collation may hash differently.
    hashable_cols = (
        column_named(name)
        for name, data_type in df.dtypes
        if not re.search("map<|collate", data_type)
    )
    row_hash = F.xxhash64(F.lit(0), *hashable_cols)
    hot_keys = find_hot_keys(df.select(row_hash.alias("digest")), "digest")
    is_hot = row_hash.isin(list(hot_keys.values)) if hot_keys.values else F.lit(False)
    return count_duplicates(
        df.filter(~is_hot).repartition(n_partitions, *columns)
    ).union(count_duplicates(df.filter(is_hot)))


def audit_cleaning(counts_df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return row counts before and after deduplication and each successive rule, computed in one pass.

    ``counts_df`` is the output of ``count_duplicates``; each rule is a predicate that a row must satisfy to be kept.
    """
    conditions = list(rules.values())
    row_counts = [
        zero_if_null(F.sum(DUPLICATE_COUNT)),
        *(F.count_if(all_of(conditions[:n])) for n in range(len(rules) + 1)),
    ]
    return aggregate_to_rows(
        counts_df,
        (
            {
                "step_no": F.lit(step_no),
                "step": F.lit(step),
                "rows_before": row_counts[step_no - 1],
                "rows_after": row_counts[step_no],
                "rows_removed": row_counts[step_no - 1] - row_counts[step_no],
            }
            for step_no, step in enumerate(["duplicates", *rules], start=1)
        ),
    )


def _estimate_memory_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of the DataFrame in bytes."""
    non_numeric_cols = (
        column_named(field.name)
        for field in df.schema
        if not isinstance(field.dataType, NumericType)
    )
    fixed_bytes = F.lit(_BYTES_PER_CELL * len(df.columns)).cast("bigint")
    row_bytes = sum(
        (
            zero_if_null(F.octet_length(column.cast("string")))
            for column in non_numeric_cols
        ),
        fixed_bytes,
    )
    return df.agg(zero_if_null(F.sum(row_bytes))).first()[0]
