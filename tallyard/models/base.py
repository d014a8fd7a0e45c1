"""Base class and shared helpers for fitted models."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.operators.frames import create_single_row_df
from tallyard.sources.schemas import require_columns


@dataclass(frozen=True)
class Model(ABC):
    """A model that predicts one value per row: a regression estimate or a positive-class probability."""

    features: tuple[str, ...]

    @property
    def is_trained(self) -> bool:
        """False if the training set was empty."""
        return True

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a prediction column to a batch or streaming DataFrame. The prediction is null if any feature is null."""
        require_columns(df.columns, self.features, "The model's input")
        return self._predict(df, output_col)

    def predict_one(
        self, spark: SparkSession, values: Mapping[str, float]
    ) -> float | None:
        """Return the prediction for a single set of feature values."""
        return self.predict(create_single_row_df(spark, values)).first()["prediction"]

    @abstractmethod
    def _predict(self, df: DataFrame, output_col: str) -> DataFrame: ...

    def dump(self, folder: str) -> dict:
        """Return the fitted state as a JSON-serializable dict. Large artifacts are written to ``folder`` instead."""
        return {}

    @classmethod
    def restore(cls, features: tuple[str, ...], state: dict, folder: str) -> "Model":
        """Rebuild a model from the output of ``dump``."""
        return cls(features, **state)


@dataclass(frozen=True)
class UntrainedModel(Model):
    """Placeholder model for an empty training set. It predicts null so that jobs on empty tables still complete."""

    @property
    def is_trained(self) -> bool:
        return False

    def _predict(self, df: DataFrame, output_col: str) -> DataFrame:
        return df.withColumn(output_col, F.lit(None).cast("double"))


def with_model_predictions(models: Mapping[str, Model], df: DataFrame) -> DataFrame:
    """Add a prediction column named after each model, so that all models can be compared in a single pass."""
    for name, model in models.items():
        df = model.predict(df, name)
    return df
