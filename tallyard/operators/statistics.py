"""Pairwise correlations and two-sample significance tests."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.functions.distributions import student_t_two_sided
from tallyard.functions.numbers import clamp, zero_if_null, ratio, rounded_ratio, varies
from tallyard.functions.predicates import is_true
from tallyard.operators.frames import explode_records

SIGNIFICANCE_LEVEL = 0.05


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``r`` for every ordered pair of columns, over the ``n`` rows where both are non-null.

    ``r`` is null if either column is constant on those rows. Each pair is computed once, in a single pass.
    """
    pairs = list(combinations_with_replacement(columns, 2))
    # An all-null row does not affect the aggregates, but guarantees an output row per pair even for empty input.
    null_row_df = df.sparkSession.range(1, numPartitions=1).select(
        *(F.lit(None).alias(name) for name in columns)
    )
    numeric_df = df.select(*(F.col(name).cast("double") for name in columns)).union(
        null_row_df
    )
    points_df = numeric_df.select(
        explode_records(
            {"pair": F.lit(i), "x": F.col(a), "y": F.col(b)}
            for i, (a, b) in enumerate(pairs)
        )
    )

    x = F.when(F.col("y").isNotNull(), F.col("x"))
    y = F.when(F.col("x").isNotNull(), F.col("y"))
    on_diagonal = F.col("pair").isin([i for i, (a, b) in enumerate(pairs) if a == b])
    pearson = clamp(
        ratio(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)), -1.0, 1.0
    )
    correlations_df = points_df.groupBy("pair").agg(
        F.count(x).alias("n"),
        F.when(
            varies(x) & varies(y), F.when(on_diagonal, 1.0).otherwise(pearson)
        ).alias("r"),
    )

    a, b = (F.get(F.lit([pair[side] for pair in pairs]), "pair") for side in (0, 1))
    ordered_pairs = F.array(
        *(
            F.struct(left.alias("col_a"), right.alias("col_b"))
            for left, right in ((a, b), (b, a))
        )
    )
    return correlations_df.select(F.inline(F.array_distinct(ordered_pairs)), "n", "r")


def welch_tests(
    df: DataFrame,
    features: Sequence[str],
    label_col: str,
    alpha: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Run Welch's two-sided t-test on each feature, comparing flagged rows (label 1) with normal rows (label 0).

    Nulls are ignored per feature. Means are rounded to 2 decimal places and test statistics to 4; ``significant``
    uses the unrounded p-value. The test is skipped if a class has fewer than two values or both have zero variance.
    """
    dtypes = dict(df.dtypes)
    moments_df = df.groupBy(label_col).agg(
        F.array(*(_moments(name, dtypes[name]) for name in features)).alias("moments")
    )
    pivoted_df = moments_df.agg(
        F.first(
            F.when(F.col(label_col) == 1, F.col("moments")), ignorenulls=True
        ).alias("flagged"),
        F.first(
            F.when(F.col(label_col) == 0, F.col("moments")), ignorenulls=True
        ).alias("normal"),
    ).select(
        F.posexplode(F.lit(list(features))).alias("place", "feature"),
        "flagged",
        "normal",
    )

    flagged = F.get("flagged", "place")
    normal = F.get("normal", "place")
    squared_se = flagged["noise"] + normal["noise"]
    results_df = pivoted_df.select(
        "feature",
        zero_if_null(flagged["n"]).alias("n_flagged"),
        zero_if_null(normal["n"]).alias("n_normal"),
        flagged["rounded_mean"].alias("flagged_mean"),
        normal["rounded_mean"].alias("normal_mean"),
        ratio(flagged["mean"] - normal["mean"], F.sqrt(squared_se)).alias("t_stat"),
        ratio(
            squared_se**2,
            sum(
                ratio(group["noise"] ** 2, group["n"] - 1)
                for group in (flagged, normal)
            ),
        ).alias("freedom"),
    ).withColumn("p_value", student_t_two_sided(F.col("t_stat"), F.col("freedom")))
    return results_df.drop("freedom").withColumns(
        {
            "t_stat": F.round("t_stat", 4),
            "p_value": F.round("p_value", 4),
            "significant": is_true(F.col("p_value") < alpha),
        }
    )


def _moments(feature: str, data_type: str) -> Column:
    """Aggregate a feature into a struct of its count, mean and squared standard error of the mean (``noise``)."""
    value = F.col(feature)
    n, total = F.count(value), F.sum(value)
    rounded_mean = (
        F.round(ratio(total, n), 2)
        if data_type in ("float", "double")
        else rounded_ratio(total, n)
    )
    variance = F.when(varies(value), F.var_samp(value)).when(n > 1, 0.0)
    return F.struct(
        n.alias("n"),
        ratio(total, n).alias("mean"),
        rounded_mean.cast("double").alias("rounded_mean"),
        ratio(variance, n).alias("noise"),
    )
