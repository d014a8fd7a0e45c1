"""Training examples and their deterministic partitioning for MLlib."""

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from fractions import Fraction

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.operators.frames import lookup
from tallyard.operators.sampling import ROW_ID, Split, sample_share
from tallyard.operators.scaling import balanced_weights

DEFAULT_TASKS = 8

_MAX_ROWS_PER_TASK = 1_000_000
_MIN_ROWS_PER_TASK = 2_000
_WEIGHT_STEP = 2.0**-24


@dataclass(frozen=True)
class Examples:
    """A training set of ``n`` rows for predicting ``target``. Every row has a row ID and no null features.

    ``class_weights`` maps each target value to its sample weight. If it is empty, every row has weight 1.
    """

    rows: DataFrame
    features: tuple[str, ...]
    target: str
    n: int
    class_weights: dict = field(default_factory=dict)
    _laid_out: DataFrame | None = None

    @classmethod
    def from_split(
        cls, split: Split, features: Sequence[str], target: str, balanced: bool = False
    ) -> "Examples":
        """Build examples from a split's training rows. ``balanced`` assumes the split was stratified by the target."""
        weights = balanced_weights(split.train_sizes) if balanced else {}
        return cls(split.train, tuple(features), target, split.n_train, weights)

    def at_most(self, max_rows: int, seed: int) -> "Examples":
        """Downsample to ``max_rows``, stratified by class label. Return ``self`` if already within the limit."""
        if self.n <= max_rows:
            return self
        sample_df, n = sample_share(
            self.rows, Fraction(max_rows, self.n), seed, stratify=self.target
        )
        return Examples(sample_df, self.features, self.target, n, self.class_weights)

    def n_tasks(self, tasks: int = DEFAULT_TASKS) -> int:
        """Return the number of partitions that ``for_mllib`` uses for these examples."""
        max_useful_tasks = math.ceil(self.n / _MIN_ROWS_PER_TASK)
        return max(
            math.ceil(self.n / _MAX_ROWS_PER_TASK), min(tasks, max_useful_tasks), 1
        )

    @contextmanager
    def laid_out(
        self, feature_fn: Callable[[str], Column], target_fn: Callable[[str], Column]
    ) -> Iterator["Examples"]:
        """Yield pre-partitioned examples so that several fits with the same encoding share one shuffle and cache.

        A fit that needs more partitions still repartitions and caches its own copy.
        """
        with self.for_mllib(feature_fn, target_fn) as cached_df:
            yield replace(self, _laid_out=cached_df)

    @contextmanager
    def for_mllib(
        self,
        feature_fn: Callable[[str], Column] = F.col,
        target_fn: Callable[[str], Column] = F.col,
        extra_cols: Sequence[str] = (),
        tasks: int = DEFAULT_TASKS,
    ) -> Iterator[DataFrame]:
        """Yield a cached DataFrame with ``features``, ``label`` and ``weight`` columns.

        Uses up to ``tasks`` partitions, or more if the row count requires it. ``feature_fn`` and ``target_fn`` map a
        column name to its encoded expression. MLlib samples by position within a partition, so partitioning and sort
        order depend only on the data. A rerun, a larger cluster or a partition recomputed after a failure therefore
        produces the same model.
        """
        if self._laid_out is not None and self.n_tasks(tasks) <= self.n_tasks():
            yield self._laid_out
            return
        feature_array = F.array(
            *(feature_fn(name).cast("double") for name in self.features)
        ).alias("features")
        label = target_fn(self.target).cast("double").alias("label")
        cached_df = (
            self.rows.select(
                ROW_ID,
                feature_array,
                label,
                row_weight(self.target, self.class_weights),
                *extra_cols,
            )
            .repartition(self.n_tasks(tasks), ROW_ID)
            .sortWithinPartitions(ROW_ID, "features", "label")
            .select(
                array_to_vector("features").alias("features"),
                "label",
                "weight",
                *extra_cols,
            )
            # Make the plan unique: identical plans share a cache entry, which one fit could unpersist during another.
            .withColumn("_owner", F.lit(uuid.uuid4().hex))
            .persist()
        )
        try:
            yield cached_df
        finally:
            cached_df.unpersist()


def row_weight(label_col: str, class_weights: dict) -> Column:
    """Return a ``weight`` column holding each row's class weight.

    Weights are rounded to 24 fractional bits so that their sums are exact in any order. Otherwise floating-point
    error would break ties between equally good splits nondeterministically.
    """
    weights = {
        label: round(weight / _WEIGHT_STEP) * _WEIGHT_STEP
        for label, weight in class_weights.items()
    }
    return (lookup(F.col(label_col), weights) if weights else F.lit(1.0)).alias(
        "weight"
    )
