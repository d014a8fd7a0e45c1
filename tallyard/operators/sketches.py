"""Compact summaries of high-cardinality columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fingerprint(column: str) -> Column:
    """Return a 64-bit hash for counting long strings cheaply. Nulls stay null; empty strings are hashed."""
    return F.when(F.col(column).isNotNull(), F.xxhash64(column))


def approximate_distinct(column: str) -> Column:
    """Return an aggregate that estimates the number of distinct non-null values in an integer column.

    The count is exact up to 4096, with a 1.6% standard error beyond that. A theta sketch stays small for small
    groups, whereas ``approx_count_distinct`` allocates kilobytes per group in every task.
    """
    return F.theta_sketch_estimate(F.theta_sketch_agg(column))


def heavy_hitters(
    df: DataFrame, item_col: str, weight_col: str, min_share: float
) -> DataFrame:
    """Return the non-null items that account for at least ``min_share`` of the total positive integer weight.

    The output columns are ``item``, ``weight`` and ``total``, all exact. Partial aggregation in the JVM is cheaper
    than a Python sketch and shuffles at most one row per item per task.
    """
    if not 0 < min_share <= 1:
        raise ValueError(
            f"The share sought must be above 0 and at most 1, not {min_share}"
        )
    weighted_df = df.select(
        F.col(item_col).alias("item"), F.col(weight_col).cast("bigint").alias("weight")
    )
    valid_df = weighted_df.filter(F.col("item").isNotNull() & (F.col("weight") > 0))
    item_weights_df = valid_df.groupBy("item").agg(F.sum("weight").alias("weight"))
    with_total_df = item_weights_df.withColumn(
        "total", item_weights_df.agg(F.sum("weight")).scalar()
    )
    return with_total_df.filter(F.col("weight") / F.col("total") >= min_share)
