"""Feature standardization and balanced class weights."""

from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.numbers import varies
from tallyard.operators.frames import create_small_df


@dataclass(frozen=True)
class Scaling:
    """Per-feature center (mean) and scale (population standard deviation, or 1 for a constant feature)."""

    centers: dict[str, float]
    scales: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Scaling":
        values = [F.col(feature).cast("double") for feature in features]
        centers, scales = df.agg(
            F.array(
                *(
                    F.coalesce(
                        F.when(varies(value), F.avg(value)), F.min(value), F.lit(0.0)
                    )
                    for value in values
                )
            ),
            F.array(
                *(
                    F.when(varies(value), F.stddev_pop(value)).otherwise(1.0)
                    for value in values
                )
            ),
        ).first()
        return cls(dict(zip(features, centers)), dict(zip(features, scales)))

    @classmethod
    def of(cls, scaled_df: DataFrame) -> "Scaling":
        """Recover the scaling from column metadata for use on new data, even after a write and reload."""
        metadata = {
            field.metadata["feature"]: field.metadata
            for field in scaled_df.schema
            if "center" in field.metadata
        }
        return cls(
            *(
                {feature: params[key] for feature, params in metadata.items()}
                for key in ("center", "scale")
            )
        )

    def scaled(self, feature: str) -> Column:
        return (F.col(feature).cast("double") - self.centers[feature]) / self.scales[
            feature
        ]

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``scaled_<feature>`` for every feature, with its center and scale in the column's metadata."""
        metadata = [
            {"feature": name, "center": self.centers[name], "scale": self.scales[name]}
            for name in self.centers
        ]
        scaled_cols = (
            self.scaled(params["feature"]).alias(
                f"scaled_{params['feature']}", metadata=params
            )
            for params in metadata
        )
        return df.select("*", *scaled_cols)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [
            (feature, center, self.scales[feature])
            for feature, center in self.centers.items()
        ]
        return create_small_df(
            spark, rows, "feature string, center double, scale double"
        )


def balanced_weights(class_sizes: Mapping[Hashable, int]) -> dict[Hashable, float]:
    """Return a row weight per non-empty class, so that classes have equal total weight and the mean weight is 1."""
    nonzero_sizes = {label: size for label, size in class_sizes.items() if size}
    return {
        label: sum(nonzero_sizes.values()) / (len(nonzero_sizes) * size)
        for label, size in nonzero_sizes.items()
    }
