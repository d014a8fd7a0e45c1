"""Data profiling: summary statistics, missing values and distributions."""

from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tallyard.functions.numbers import percentage
from tallyard.operators.frames import aggregate_to_rows, lookup, create_small_df
from tallyard.operators.quantiles import QUARTILES, column_quantiles, quantiles
from tallyard.operators.ranking import descending_order
from tallyard.sources.schemas import column_named

_WHISKER_IQR_MULTIPLIER = 1.5
_FENCE_TOLERANCE = 1e-9


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def describe(
    df: DataFrame, columns: Sequence[str] | None = None, rank_error: float = 0.0
) -> DataFrame:
    """Return count, mean, sample standard deviation, min, max and quartiles per column (default: all numeric).

    Quartiles are exact by default. A nonzero ``rank_error`` (a fraction of the count) trades accuracy for fewer passes.
    """
    columns = columns or numeric_columns(df)
    quartiles = column_quantiles(df, columns, rank_error=rank_error)

    def build_record(name: str) -> dict[str, Column]:
        value = column_named(name).cast("double")
        q25, q50, q75 = (
            F.lit(quartile).cast("double")
            for quartile in quartiles.get(name, [None] * len(QUARTILES))
        )
        return {
            "column_name": F.lit(name),
            "n": F.count(value),
            "mean": F.avg(value),
            "std": F.stddev_samp(value),
            "min_value": F.min(value),
            "q25": q25,
            "q50": q50,
            "q75": q75,
            "max_value": F.max(value),
        }

    return aggregate_to_rows(df, map(build_record, columns))


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's ordinal position, data type and non-null count, along with the total row count."""
    non_null_counts = F.array(*(F.count(column_named(name)) for name in df.columns))
    counts_df = df.agg(F.count("*").alias("n_rows"), non_null_counts.alias("filled"))
    return counts_df.select(
        "n_rows", F.posexplode("filled").alias("place", "non_null_count")
    ).select(
        F.get(F.lit([name.lower() for name in df.columns]), "place").alias(
            "column_name"
        ),
        (F.col("place") + 1).alias("ordinal"),
        F.get(F.lit([data_type for _, data_type in df.dtypes]), "place").alias(
            "data_type"
        ),
        "n_rows",
        "non_null_count",
    )


def missing_values(df: DataFrame) -> DataFrame:
    """Return each column's null count and null percentage (to 2 decimal places)."""
    null_count = F.col("n_rows") - F.col("non_null_count")
    null_pct = percentage(null_count, F.col("n_rows")).cast("decimal(5,2)")
    return column_profile(df).select(
        "column_name", null_count.alias("missing_count"), null_pct.alias("missing_pct")
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count the occurrences of each non-null value, most frequent first."""
    counts_df = (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("n"))
    )
    return counts_df.orderBy(*descending_order("n", column))


def histogram(df: DataFrame, column: str, bins: int, noise: float = 0.0) -> DataFrame:
    """Count values in equal-width bins between the column's minimum and maximum, including empty bins.

    Each bin covers ``lo <= value < hi``, and the last also includes the maximum. Integers and decimals are binned
    with exact arithmetic. If the range is at most ``noise``, it is widened by 0.5 on each side. The input is
    scanned twice.
    """
    if bins < 1:
        raise ValueError(f"A histogram needs at least one bin, not {bins}")
    spark, value = df.sparkSession, F.col(column)
    low, high = df.agg(F.min(value), F.max(value)).first()
    if low is None:
        return create_small_df(spark, [], "bin int, lo double, hi double, n bigint")

    numeric_type = float if isinstance(low, float) else Decimal
    margin = numeric_type("0.5" if high - low <= noise else "0")
    low, high = numeric_type(low) - margin, numeric_type(high) + margin
    offset = (value - F.lit(low)) * bins
    width = F.lit(high - low)
    bin_index = (
        F.floor(offset / width)
        if numeric_type is float
        else F.call_function("div", offset, width)
    )

    binned_df = df.filter(value.isNotNull()).select(
        F.least(bin_index, F.lit(bins - 1)).alias("place"), F.lit(1).alias("n")
    )
    all_bins_df = spark.range(bins, numPartitions=1).withColumn("n", F.lit(0))
    counts_df = (
        binned_df.union(all_bins_df)
        .groupBy((F.col("place") + 1).cast("int").alias("bin"))
        .agg(F.sum("n").alias("n"))
    )
    edges = F.lit(
        [
            float(Fraction(low) + (Fraction(high) - Fraction(low)) * n / bins)
            for n in range(bins + 1)
        ]
    )
    return counts_df.select(
        "bin",
        F.get(edges, F.col("bin") - 1).alias("lo"),
        F.get(edges, "bin").alias("hi"),
        "n",
    ).orderBy("bin")


def box_statistics(df: DataFrame, column: str, group_col: str) -> DataFrame:
    """Compute box plot statistics per group. Whiskers end at the furthest values within 1.5 IQR of the box."""
    quartiles_by_group = quantiles(df, column, group=group_col)
    q1, median, q3 = (
        lookup(
            F.col(group_col),
            {key: quartiles[index] for key, quartiles in quartiles_by_group.items()},
        ).cast("double")
        for index in range(len(QUARTILES))
    )
    value = F.col(column).cast("double")
    fence_distance = _WHISKER_IQR_MULTIPLIER * (q3 - q1) + _FENCE_TOLERANCE
    is_inlier = value.between(q1 - fence_distance, q3 + fence_distance)
    return (
        df.filter(value.isNotNull())
        .groupBy(group_col)
        .agg(
            F.count("*").alias("n"),
            q1.alias("q1"),
            median.alias("median"),
            q3.alias("q3"),
            F.min(F.when(is_inlier, value)).alias("whisker_low"),
            F.max(F.when(is_inlier, value)).alias("whisker_high"),
            F.count_if(~is_inlier).alias("n_outliers"),
        )
    )


def scatter_series(
    df: DataFrame, x_cols: Sequence[str], y_col: str, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``x_cols`` into scatter plot points against ``y_col``; ``series`` names the source column of ``x``."""
    points_df = df.select(
        *extra_cols,
        F.col(y_col).cast("double").alias("y"),
        *(F.col(x).cast("double") for x in x_cols),
    )
    return points_df.unpivot([*extra_cols, "y"], list(x_cols), "series", "x").select(
        "series", "x", "y", *extra_cols
    )
