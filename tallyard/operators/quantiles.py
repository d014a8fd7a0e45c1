"""Exact order statistics and quantiles, without sorting a column or collecting it into a single partition.

Spark's ``percentile`` holds every distinct value in a single task, and ``percentile_approx`` merges all partial
sketches in a single task. This module builds a histogram, then subdivides the bin containing each target rank
on every subsequent pass until the value is resolved. Only bin counts are shuffled, and a trillion values need
about four passes; one or two if a small rank error is accepted.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.operators.frames import collect_small
from tallyard.sources.schemas import column_named

QUARTILES = (0.25, 0.5, 0.75)

_BINS_PER_DOUBLING = 256
_BINS_PER_SPLIT = 4_096
_MAX_BINS = 1_000_000


@dataclass
class OrderStatistics:
    """A group's value count and the value at each requested zero-based rank."""

    n: int
    values: dict[int, float] = field(default_factory=dict)


@dataclass(frozen=True)
class _Bin:
    """A histogram bin of one group's values in ``[low, high]``, covering ``n`` ranks starting at ``first_rank``."""

    group: Hashable
    low: float
    high: float
    first_rank: int
    n: int


def order_statistics(
    df: DataFrame,
    value_col: Column,
    ranks_fn: Callable[[int], Iterable[int]],
    group: str | None = None,
    rank_error: float = 0.0,
) -> dict[Hashable, OrderStatistics]:
    """Return the values at the zero-based ranks ``ranks_fn(n)`` for each group of ``n`` non-null, non-NaN values.

    ``group`` names a low-cardinality column, such as a class label; without it the only group is ``None``.
    Groups without values are omitted. A returned value may be up to ``rank_error * n`` ranks from its target.
    """
    values = df.select(
        (F.col(group) if group else F.lit(None)).alias("group"),
        value_col.cast("double").alias("value"),
    )
    values = values.filter(F.col("value").isNotNull() & ~F.isnan("value"))

    bins_by_group = _build_initial_bins(values)
    stats_by_group = {
        key: OrderStatistics(sum(b.n for b in bins))
        for key, bins in bins_by_group.items()
    }
    target_ranks = {
        key: set(ranks_fn(stats.n)) for key, stats in stats_by_group.items()
    }
    while True:
        bins_to_refine = set()
        for key, bins in bins_by_group.items():
            rank_tolerance = rank_error * stats_by_group[key].n
            for rank in target_ranks[key] - stats_by_group[key].values.keys():
                target_bin = next(b for b in bins if 0 <= rank - b.first_rank < b.n)
                if (
                    target_bin.low == target_bin.high
                    or rank - target_bin.first_rank <= rank_tolerance
                ):
                    stats_by_group[key].values[rank] = target_bin.low
                elif target_bin.first_rank + target_bin.n - 1 - rank <= rank_tolerance:
                    stats_by_group[key].values[rank] = target_bin.high
                else:
                    bins_to_refine.add(target_bin)
        if not bins_to_refine:
            return stats_by_group
        bins_by_group = _refine_bins(values, list(bins_to_refine))


def quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Sequence[float] = QUARTILES,
    group: str | None = None,
    rank_error: float = 0.0,
) -> dict[Hashable, list[float]]:
    """Return each group's quantiles, interpolated linearly at position ``p * (n - 1)`` of the sorted values."""
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError(f"Probabilities lie between 0 and 1: {probabilities}")

    def get_bounding_ranks(n: int) -> list[int]:
        return [
            round_fn(p * (n - 1))
            for p in probabilities
            for round_fn in (math.floor, math.ceil)
        ]

    def interpolate(stats: OrderStatistics, p: float) -> float:
        position = p * (stats.n - 1)
        lower = stats.values[math.floor(position)]
        upper = stats.values[math.ceil(position)]
        return lower if lower == upper else lower + (upper - lower) * (position % 1)

    stats_by_group = order_statistics(
        df, F.col(value_col), get_bounding_ranks, group, rank_error
    )
    return {
        key: [interpolate(stats, p) for p in probabilities]
        for key, stats in stats_by_group.items()
    }


def column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float] = QUARTILES,
    rank_error: float = 0.0,
) -> dict[str, list[float]]:
    """Compute ``quantiles`` for several columns in shared passes. Columns without values are omitted."""
    values = F.array(*(column_named(name).cast("double") for name in columns))
    exploded_df = df.select(F.posexplode(values).alias("place", "value"))
    quantiles_by_index = quantiles(
        exploded_df, "value", probabilities, "place", rank_error
    )
    return {
        name: quantiles_by_index[i]
        for i, name in enumerate(columns)
        if i in quantiles_by_index
    }


def _build_initial_bins(values: DataFrame) -> dict[Hashable, list[_Bin]]:
    """Build logarithmic bins, which avoid an extra pass to compute the value range."""
    value_col = F.col("value")
    magnitude = F.floor(F.log2(F.abs(value_col)) * _BINS_PER_DOUBLING)
    counts_by_group = _count_bins(
        values, F.col("group"), [F.signum(value_col), magnitude]
    )
    return {
        group: _build_ranked_bins(group, 0, counts)
        for group, counts in counts_by_group.items()
    }


def _refine_bins(values: DataFrame, parents: list[_Bin]) -> dict[Hashable, list[_Bin]]:
    """Split each parent into equal-width bins. Parents never overlap, so a single pass refines them all."""
    value_col = F.col("value")
    conditions = [
        F.col("group").eqNullSafe(F.lit(b.group)) & value_col.between(b.low, b.high)
        for b in parents
    ]
    parent_index = F.coalesce(
        *(F.when(condition, i) for i, condition in enumerate(conditions))
    )
    binned_df = values.select(value_col, parent_index.alias("parent")).filter(
        F.col("parent").isNotNull()
    )
    low = F.get(F.lit([b.low for b in parents]), "parent")
    width = F.get(F.lit([b.high - b.low for b in parents]), "parent")
    counts_by_parent = _count_bins(
        binned_df,
        F.col("parent"),
        [F.floor((value_col - low) / width * _BINS_PER_SPLIT)],
    )

    refined_bins = defaultdict(list)
    for i, counts in counts_by_parent.items():
        refined_bins[parents[i].group] += _build_ranked_bins(
            parents[i].group, parents[i].first_rank, counts
        )
    return refined_bins


def _count_bins(
    values: DataFrame, group_key: Column, bin_key: list[Column]
) -> dict[Hashable, list[tuple]]:
    counts_df = values.groupBy(group_key.alias("owner"), *bin_key).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.count("*").alias("n"),
    )
    counts_by_key = defaultdict(list)
    for key, *bin_stats in collect_small(
        counts_df.select("owner", "low", "high", "n"), _MAX_BINS, "quantile bins"
    ):
        counts_by_key[key].append(tuple(bin_stats))
    return counts_by_key


def _build_ranked_bins(
    group: Hashable, first_rank: int, counts: list[tuple]
) -> list[_Bin]:
    bins = []
    for low, high, n in sorted(counts):
        bins.append(_Bin(group, low, high, first_rank, n))
        first_rank += n
    return bins
