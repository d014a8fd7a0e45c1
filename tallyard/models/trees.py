"""Decision trees and random forests trained with MLlib.

Classifiers are trained as regressors on the 0/1 label. The variance of a binary label is half its Gini impurity,
so the splits match those of a Gini tree and a leaf's mean is its weighted fraction of positives. MLlib's own
classifiers would merge sibling leaves that predict the same class, which coarsens the probabilities used to
rank invoices.
"""

import math
from dataclasses import asdict, dataclass
from typing import ClassVar

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    DecisionTreeRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.predicates import all_not_null
from tallyard.models.base import Model, UntrainedModel
from tallyard.models.encoding import Encoding
from tallyard.models.examples import DEFAULT_TASKS, Examples
from tallyard.operators.frames import create_small_df
from tallyard.operators.sampling import DEFAULT_SEED
from tallyard.sources.scratch import enable_checkpoints, new_scratch_path

UNLIMITED_DEPTH = 0
DEFAULT_BINS = 256

_MLLIB_MAX_DEPTH = 30
_SMALL_TREE_MAX_DEPTH = 10
_NO_CHILD = -1

_FOREST_BYTES_PER_TASK = 128_000_000
_BYTES_PER_ROW = 112
_BYTES_PER_ROW_AND_TREE = 4


@dataclass(frozen=True)
class TreeSettings:
    """Tree stopping criteria: maximum depth, minimum rows to split a node, and minimum rows per leaf."""

    max_depth: int = 5
    min_split: int = 2
    min_leaf: int = 1

    @property
    def depth(self) -> int:
        """The effective depth limit: ``max_depth``, or MLlib's maximum if unlimited."""
        return _MLLIB_MAX_DEPTH if self.max_depth == UNLIMITED_DEPTH else self.max_depth

    @property
    def is_deep(self) -> bool:
        """Whether the depth limit is high enough that the training row count bounds the tree's size instead."""
        return self.depth > _SMALL_TREE_MAX_DEPTH

    def __str__(self) -> str:
        return f"max_depth={self.max_depth}, min_split={self.min_split}, min_leaf={self.min_leaf}"


@dataclass(frozen=True)
class TreeModel(Model):
    """A fitted decision tree and the encoding used to train it."""

    fitted: DecisionTreeRegressionModel | RandomForestRegressionModel
    encoding: Encoding

    _MLLIB_TYPE: ClassVar[type] = DecisionTreeRegressionModel

    def _predict(self, df: DataFrame, output_col: str) -> DataFrame:
        feature_array = F.array(
            *(
                F.coalesce(self.encoding.feature(feature), F.lit(0.0))
                for feature in self.features
            )
        )
        scored_df = self.fitted.transform(
            df.withColumn("_features", array_to_vector(feature_array)),
            {self.fitted.featuresCol: "_features", self.fitted.predictionCol: "_value"},
        )
        prediction = F.when(
            all_not_null(self.features), self.encoding.decoded(F.col("_value"))
        )
        return scored_df.withColumn(output_col, prediction).drop("_features", "_value")

    def dump(self, folder: str) -> dict:
        self.fitted.save(folder)
        return asdict(self.encoding)

    @classmethod
    def restore(
        cls, features: tuple[str, ...], state: dict, folder: str
    ) -> "TreeModel":
        return cls(features, cls._MLLIB_TYPE.load(folder), Encoding(**state))


@dataclass(frozen=True)
class ForestModel(TreeModel):
    """A fitted random forest, which averages the predictions of its trees."""

    _MLLIB_TYPE: ClassVar[type] = RandomForestRegressionModel


def fit_tree(
    examples: Examples,
    settings: TreeSettings = TreeSettings(),
    seed: int = DEFAULT_SEED,
    bins: int = DEFAULT_BINS,
    encoding: Encoding = Encoding(),
) -> Model:
    """Fit a decision tree, using up to ``bins`` quantiles per feature as split candidates."""
    if not examples.n:
        return UntrainedModel(examples.features)
    with examples.for_mllib(encoding.feature, encoding.target) as train_df:
        mllib_model = fit_mllib_tree(train_df, settings, seed, bins)
    # Nodes with fewer than 2 * min_leaf rows are never split, so only a larger min_split requires pruning.
    if settings.min_split > 2 * settings.min_leaf:
        mllib_model = _prune_small_splits(
            train_df.sparkSession, mllib_model, settings.min_split
        )
    return TreeModel(examples.features, mllib_model, encoding)


def fit_forest(
    examples: Examples,
    features_per_split: str,
    n_trees: int = 100,
    max_depth: int = 6,
    seed: int = DEFAULT_SEED,
    bins: int = DEFAULT_BINS,
    encoding: Encoding = Encoding(),
) -> Model:
    """Fit a forest on bootstrap samples; ``features_per_split`` is ``"all"``, ``"sqrt"`` or a numeric string."""
    if not examples.n:
        return UntrainedModel(examples.features)
    estimator = RandomForestRegressor(
        numTrees=n_trees,
        maxDepth=max_depth,
        featureSubsetStrategy=features_per_split,
        maxBins=bins,
        weightCol="weight",
        seed=seed,
    )
    with examples.for_mllib(
        encoding.feature, encoding.target, tasks=_forest_task_count(examples.n, n_trees)
    ) as train_df:
        return ForestModel(examples.features, estimator.fit(train_df), encoding)


def feature_importances(spark: SparkSession, model: Model) -> DataFrame:
    """Return normalized impurity-based feature importances, with each feature's descending rank as ``position``."""
    is_trained = not isinstance(model, UntrainedModel)
    importances = (
        model.fitted.featureImportances.toArray().tolist()
        if is_trained
        else [0.0] * len(model.features)
    )
    ranked = sorted(
        zip(model.features, importances), key=lambda pair: (-pair[1], pair[0])
    )
    rows = [
        (feature, importance, position)
        for position, (feature, importance) in enumerate(ranked, start=1)
    ]
    return create_small_df(
        spark, rows, "feature string, importance double, position int"
    )


def fit_mllib_tree(
    train_df: DataFrame, settings: TreeSettings, seed: int, bins: int
) -> DecisionTreeRegressionModel:
    """Fit an MLlib tree with the given settings, ignoring ``min_split``, which MLlib does not support."""
    if settings.is_deep:
        enable_checkpoints(train_df.sparkSession)
    return DecisionTreeRegressor(
        maxDepth=settings.depth,
        minInstancesPerNode=settings.min_leaf,
        maxBins=bins,
        weightCol="weight",
        seed=seed,
        # Caching each row's node ID avoids sending a deep tree to every task at every level.
        cacheNodeIds=settings.is_deep,
    ).fit(train_df)


def node_table(
    spark: SparkSession, mllib_model: DecisionTreeRegressionModel
) -> DataFrame:
    """Return a tree's nodes in MLlib's saved format, numbered depth first, with their row counts (``rawCount``)."""
    return spark.read.parquet(f"{_save_mllib_model(spark, mllib_model)}/data")


def _forest_task_count(n_rows: int, n_trees: int) -> int:
    """Return the smallest multiple of ``DEFAULT_TASKS`` that keeps each task's cached data within the target size.

    MLlib caches every row with a bootstrap count per tree, and each task rescans its partition at every level.
    """
    cached_bytes = n_rows * (_BYTES_PER_ROW + _BYTES_PER_ROW_AND_TREE * n_trees)
    return DEFAULT_TASKS * math.ceil(
        cached_bytes / (DEFAULT_TASKS * _FOREST_BYTES_PER_TASK)
    )


def _save_mllib_model(
    spark: SparkSession, mllib_model: DecisionTreeRegressionModel
) -> str:
    model_path = new_scratch_path(spark, "tree")
    mllib_model.save(model_path)
    return model_path


def _prune_small_splits(
    spark: SparkSession, mllib_model: DecisionTreeRegressionModel, min_split: int
) -> DecisionTreeRegressionModel:
    """Return a copy of the tree in which every node with fewer than ``min_split`` rows is a leaf."""
    original_path = _save_mllib_model(spark, mllib_model)
    pruned_path = new_scratch_path(spark, "tree")
    is_small = F.col("rawCount") < min_split
    children = {
        side: F.when(is_small, _NO_CHILD).otherwise(F.col(side))
        for side in ("leftChild", "rightChild")
    }
    spark.read.parquet(f"{original_path}/data").withColumns(children).write.parquet(
        f"{pruned_path}/data"
    )
    spark.read.text(f"{original_path}/metadata").write.text(f"{pruned_path}/metadata")
    return DecisionTreeRegressionModel.load(pruned_path)
