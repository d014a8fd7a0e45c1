"""Exact-size train/test splits, folds and samples that are deterministic across runs and partitionings.

Each row gets an ID hashed from its content. A seeded hash of that ID defines a pseudo-random order, and the
split thresholds are computed as exact order statistics. No rows are shuffled, and a later run, such as the
evaluation of a saved model, can reproduce a split from the raw tables.
"""

import math
from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.operators.cleaning import DUPLICATE_COUNT, count_duplicates
from tallyard.operators.frames import lookup
from tallyard.operators.quantiles import order_statistics
from tallyard.sources.schemas import column_named

ROW_ID = "_row_id"
DEFAULT_SEED = 42
DEFAULT_TEST_SHARE = 0.2

_COPIES_PER_CHUNK = 4_096


@dataclass(frozen=True)
class Split:
    """Rows marked 'train' or 'test' in a ``split`` column, with stratum sizes and settings to reproduce the split."""

    rows: DataFrame
    sizes: dict[Hashable, int]
    test_sizes: dict[Hashable, int]
    settings: dict

    @property
    def train_sizes(self) -> dict[Hashable, int]:
        return {
            stratum: n - self.test_sizes[stratum] for stratum, n in self.sizes.items()
        }

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(F.col("split") == "test")

    @property
    def n(self) -> int:
        return sum(self.sizes.values())

    @property
    def n_train(self) -> int:
        return self.n - self.n_test

    @property
    def n_test(self) -> int:
        return sum(self.test_sizes.values())


def with_row_id(df: DataFrame, key_cols: Iterable[str]) -> DataFrame:
    """Add a 64-bit row ID by hashing ``key_cols``, which must uniquely identify each row."""
    columns = [column_named(name) for name in sorted(key_cols)]
    # Spark's hash skips nulls, so (x, null) and (null, x) would collide without the null indicators.
    return df.withColumn(
        ROW_ID, F.xxhash64(*columns, *(column.isNull() for column in columns))
    )


def with_copy_ids(df: DataFrame) -> DataFrame:
    """Add a 64-bit row ID, assigning a different ID to each duplicate.

    Duplicates are counted and then exploded back into rows with a sequence number each. Heavily duplicated rows
    are first split into chunks and repartitioned to avoid skew.
    """
    counts_df = with_row_id(count_duplicates(df), df.columns)
    duplicate_count = F.col(DUPLICATE_COUNT)
    # Chunks are tiny until exploded; without an explicit partition count, AQE would coalesce them into one task.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    single_chunk_df = counts_df.filter(duplicate_count <= _COPIES_PER_CHUNK).withColumn(
        "_first", F.lit(1).cast("bigint")
    )
    multi_chunk_df = (
        counts_df.filter(duplicate_count > _COPIES_PER_CHUNK)
        .withColumn(
            "_first",
            F.explode(F.sequence(F.lit(1), duplicate_count, F.lit(_COPIES_PER_CHUNK))),
        )
        .repartition(n_partitions, ROW_ID, "_first")
    )
    sequence_numbers = F.sequence(
        "_first", F.least(F.col("_first") + (_COPIES_PER_CHUNK - 1), duplicate_count)
    )
    exploded_df = single_chunk_df.union(multi_chunk_df).withColumn(
        "_copy", F.explode(sequence_numbers)
    )
    return exploded_df.withColumn(ROW_ID, F.xxhash64(ROW_ID, "_copy")).drop(
        DUPLICATE_COUNT, "_first", "_copy"
    )


def hold_out(
    df: DataFrame,
    test_fraction: float = DEFAULT_TEST_SHARE,
    seed: int = DEFAULT_SEED,
    stratify: str | None = None,
) -> Split:
    """Hold out ``test_fraction`` of all rows (rounded up) or of each ``stratify`` class (rounded to nearest)."""
    if not 0 < test_fraction < 1:
        raise ValueError(
            f"The test share lies strictly between 0 and 1, not at {test_fraction}"
        )
    exact_fraction = Fraction(str(test_fraction))

    def get_test_size(n: int) -> int:
        return (
            math.floor(n * exact_fraction + Fraction(1, 2))
            if stratify
            else math.ceil(n * exact_fraction)
        )

    split_index, sizes = _assign_stratified_splits(
        df, _uniform_draw("hold-out", seed), stratify, lambda n: [get_test_size(n)]
    )
    return Split(
        df.withColumn("split", F.when(split_index == 0, "test").otherwise("train")),
        sizes,
        test_sizes={stratum: get_test_size(n) for stratum, n in sizes.items()},
        settings={"test_share": test_fraction, "seed": seed},
    )


def with_folds(
    df: DataFrame, n_folds: int, seed: int = DEFAULT_SEED, stratify: str | None = None
) -> DataFrame:
    """Add a zero-based ``fold`` column. Within each ``stratify`` class, fold sizes differ by at most one row."""
    if n_folds < 2:
        raise ValueError(f"Cross-validation needs at least 2 folds, not {n_folds}")
    fold_index, _ = _assign_stratified_splits(
        df,
        _uniform_draw("folds", seed),
        stratify,
        lambda n: [n * fold // n_folds for fold in range(1, n_folds)],
    )
    return df.withColumn("fold", fold_index)


def sample_exactly(
    df: DataFrame, size: int, seed: int = DEFAULT_SEED, stratify: str | None = None
) -> DataFrame:
    """Sample ``size`` rows per stratum (all rows if there are fewer) and add the stratum size as ``population``."""
    split_index, sizes = _assign_stratified_splits(
        df, _uniform_draw("sample", seed), stratify, lambda n: [min(n, size)]
    )
    return df.filter(split_index == 0).withColumn(
        "population", lookup(_stratum(stratify), sizes).cast("bigint")
    )


def sample_share(
    df: DataFrame, fraction: Fraction, seed: int, stratify: str
) -> tuple[DataFrame, int]:
    """Sample ``fraction`` of each ``stratify`` class, rounded down, and return the sample and its row count."""
    split_index, sizes = _assign_stratified_splits(
        df, _uniform_draw("share", seed), stratify, lambda n: [math.floor(n * fraction)]
    )
    return df.filter(split_index == 0), sum(
        math.floor(n * fraction) for n in sizes.values()
    )


def _uniform_draw(salt: str, seed: int) -> Column:
    """Return a deterministic uniform value in [0, 1) per row. Different salts give independent values."""
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(f"{salt}:{seed}"), ROW_ID), 11) * 2.0**-53
    )


def _stratum(stratify: str | None) -> Column:
    return F.col(stratify) if stratify else F.lit(None)


def _assign_stratified_splits(
    df: DataFrame,
    random_value: Column,
    stratify: str | None,
    boundaries_fn: Callable[[int], list[int]],
) -> tuple[Column, dict[Hashable, int]]:
    """Return a split index column and stratum sizes, splitting ``n``-row strata at offsets ``boundaries_fn(n)``."""
    stats_by_stratum = order_statistics(
        df,
        random_value,
        lambda n: [end - 1 for end in boundaries_fn(n) if end],
        stratify,
    )
    split_indices = {
        stratum: sum(
            (random_value > stats.values.get(end - 1, -1.0)).cast("int")
            for end in boundaries_fn(stats.n)
        )
        for stratum, stats in stats_by_stratum.items()
    }
    return lookup(_stratum(stratify), split_indices).cast("int"), {
        stratum: stats.n for stratum, stats in stats_by_stratum.items()
    }
