"""Top-N queries and globally ordered running totals that avoid moving all rows to a single partition."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.operators.frames import create_small_df
from tallyard.sources.scratch import materialize


def descending_order(measure_col: str, *tie_breakers: str) -> list[Column]:
    """Return the standard report sort order: measure descending, then tie-breakers ascending, all with nulls last."""
    return [F.desc_nulls_last(measure_col), *map(F.asc_nulls_last, tie_breakers)]


def top(df: DataFrame, order_by: Sequence[Column], limit: int | None) -> DataFrame:
    """Sort the rows and apply an optional limit. With a limit, each task keeps only its local top N."""
    sorted_df = df.orderBy(*order_by)
    return sorted_df if limit is None else sorted_df.limit(limit)


def top_with_position(
    df: DataFrame, order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the ``top`` rows with a one-based ``position``. The unpartitioned window runs after the limit."""
    return top(df, order_by, limit).withColumn(
        "position", F.row_number().over(Window.orderBy(*order_by))
    )


@dataclass(frozen=True)
class RunningTotals:
    """A DataFrame with running total columns, and the grand total of each."""

    rows: DataFrame
    totals: dict


def running_totals(
    df: DataFrame, order_by: Column, sum_cols: Mapping[str, str]
) -> RunningTotals:
    """Add an inclusive cumulative sum for each ``output: column`` pair in ``sum_cols``.

    ``df`` must have one row per ``order_by`` value and no nulls in the summed columns; pre-aggregating ties
    prevents skew from frequent values. Rows are range-partitioned, summed with a window within each partition,
    and then offset by the totals of the preceding partitions.
    """
    # Range boundaries are sampled, so materialize the rows to keep their partition IDs stable across actions.
    partitioned_df = materialize(
        df.repartitionByRange(order_by).withColumn("_range", F.spark_partition_id()),
        "ranges",
    )
    subtotals_df = partitioned_df.groupBy("_range").agg(
        *(F.sum(column).alias(output) for output, column in sum_cols.items())
    )
    # One row per shuffle partition regardless of data size, so this is safe to collect and broadcast.
    subtotals = sorted(subtotals_df.collect())
    offsets = {
        output: list(accumulate((row[output] for row in subtotals), initial=0))
        for output in sum_cols
    }
    offsets_df = create_small_df(
        df.sparkSession,
        [
            (row["_range"], *(str(offsets[output][index]) for output in sum_cols))
            for index, row in enumerate(subtotals)
        ],
        ", ".join(f"{name} {data_type}" for name, data_type in subtotals_df.dtypes),
    )

    window = (
        Window.partitionBy("_range")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumulative_df = partitioned_df.join(F.broadcast(offsets_df), "_range").withColumns(
        {
            output: F.col(output) + F.sum(column).over(window)
            for output, column in sum_cols.items()
        }
    )
    return RunningTotals(
        cumulative_df.drop("_range"),
        {output: offsets[output][-1] for output in sum_cols},
    )
