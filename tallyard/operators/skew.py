"""Many-to-one joins that handle skewed join keys.

Adaptive query execution (AQE) splits a skewed partition only if both sides of a join come directly from a shuffle.
In these jobs the lookup side is nearly always an aggregate on the join key, which rules that out, so hot keys
are detected up front and salted. Without hot keys, a regular join is used.
"""

import math
from contextlib import suppress
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SAMPLE_FRACTION = 0.01
_MIN_SLICE_ROWS = 4_000
_MIN_SLICES = 4_096
_MAX_BROADCAST_KEYS = 4_000_000


@dataclass(frozen=True)
class HotKeys:
    """Join key values that are too frequent for one task, and the number of salt buckets for each."""

    values: tuple = ()
    slices: int = 1


def find_hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Estimate which keys, including null, have more rows than fit in one slice.

    A slice is the smaller of 1/4096 of the rows and one shuffle partition's share, so it always fits in a task.
    There are always fewer hot keys than slices. Only the key column is read. The estimate is based on a sample,
    but it affects only how rows are distributed across tasks, never the join result.
    """
    n_slices = max(
        _MIN_SLICES, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    counts = (
        df.select(key)
        .sample(_SAMPLE_FRACTION, seed=0)
        .rollup(key)
        .agg(F.count("*").alias("_rows"), F.grouping(key).alias("_is_total"))
        .filter(F.col("_rows") > _MIN_SLICE_ROWS * _SAMPLE_FRACTION)
        .orderBy(F.desc("_is_total"), F.desc("_rows"))
        .take(n_slices + 1)
    )
    if not counts:
        return HotKeys()
    total, *key_counts = counts
    slice_size = max(total["_rows"] / n_slices, _MIN_SLICE_ROWS * _SAMPLE_FRACTION)
    hot = [row for row in key_counts if row["_rows"] > slice_size]
    return (
        HotKeys(tuple(row[key] for row in hot), math.ceil(hot[0]["_rows"] / slice_size))
        if hot
        else HotKeys()
    )


def repartition_unless_skewed(df: DataFrame, key: str, hot: HotKeys) -> DataFrame:
    """Repartition by ``key`` so that a multi-column aggregation and a later join on the key share one shuffle.

    With hot keys, ``df`` is returned unchanged: the aggregation then shuffles on all its grouping columns, after
    map-side partial aggregation.
    """
    return df if hot.values else df.repartition(key)


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``fact_df`` to a ``lookup_df`` that has one row per key, salting any hot keys.

    ``how`` must be ``"inner"`` or ``"left"``. If ``fact_df`` is expensive to compute, detect hot keys on its
    stored source table and pass them as ``hot``.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A lookup join is 'inner' or 'left', not {how!r}")
    hot = hot or find_hot_keys(fact_df, key)
    non_null_keys = [value for value in hot.values if value is not None]
    if not non_null_keys and (how == "inner" or None not in hot.values):
        return fact_df.join(lookup_df, key, how)

    is_hot = F.col(key).isin(non_null_keys)
    salt = F.when(
        is_hot | F.col(key).isNull(),
        F.pmod(_deterministic_salt(fact_df), F.lit(hot.slices)),
    ).otherwise(0)
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, hot.slices - 1).otherwise(0))
    )
    salted_df = fact_df.withColumn("_salt", salt)
    replicated_df = lookup_df.withColumn("_salt", all_salts)
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def filter_by_batch_keys(
    df: DataFrame,
    batch_df: DataFrame,
    key: str,
    batch_size: int,
    hot: HotKeys = HotKeys(),
) -> DataFrame:
    """Return the rows whose numeric ``key`` occurs in ``batch_df``, which has at most ``batch_size`` rows.

    A small batch's keys are broadcast to avoid shuffling the large table; a large batch uses ``lookup_join``.
    """
    keys_df = batch_df.select(key).distinct()
    if batch_size <= _MAX_BROADCAST_KEYS:
        return df.join(F.broadcast(keys_df), key)
    return lookup_join(df, keys_df, key, hot=hot)


def key_range_predicate(batch_df: DataFrame, key: str, n_ranges: int = 32) -> Column:
    """Build a predicate covering a batch's numeric keys with a few tight ranges, for data skipping on a sorted table."""
    min_key, max_key = batch_df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return F.lit(False)
    bucket = F.floor(
        (F.col(key) - float(min_key)) / float(max_key - min_key + 1) * n_ranges
    )
    ranges = (
        batch_df.filter(F.col(key).isNotNull())
        .groupBy(bucket)
        .agg(F.min(key), F.max(key))
        .collect()
    )
    return reduce(
        or_, (F.col(key).between(lower, upper) for _, lower, upper in sorted(ranges))
    )


def _deterministic_salt(df: DataFrame) -> Column:
    """Return a salt that varies even across duplicate rows but, unlike ``rand()``, is stable across task retries."""
    # Row index metadata is only available for rows read directly from Parquet files.
    with suppress(AnalysisException):
        metadata = df.metadataColumn("_metadata")
        if "row_index" in df.select(metadata).schema[0].dataType.names:
            return F.hash(metadata["file_name"], metadata["row_index"])
    return F.hash("*", F.spark_partition_id())
