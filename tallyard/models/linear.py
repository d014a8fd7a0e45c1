"""Linear and logistic regression models. Predictions use native column expressions."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.functions.numbers import varies
from tallyard.models.base import Model, UntrainedModel
from tallyard.models.examples import Examples
from tallyard.operators.scaling import Scaling

# Relative singular value cutoff below which the standardized features are treated as collinear.
_COLLINEARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel(Model):
    """Linear model ``intercept + sum(coefficient * feature)`` fitted on ``n`` rows. All terms are null if ``n`` is 0."""

    intercept: float | None
    coefficients: dict[str, float | None]
    n: int

    @property
    def is_trained(self) -> bool:
        return self.n > 0

    def _predict(self, df: DataFrame, output_col: str) -> DataFrame:
        terms = (
            F.col(feature).cast("double") * F.lit(self.coefficients[feature])
            for feature in self.features
        )
        return df.withColumn(
            output_col, sum(terms, F.lit(self.intercept).cast("double"))
        )

    def dump(self, folder: str) -> dict:
        return {
            "intercept": self.intercept,
            "coefficients": self.coefficients,
            "n": self.n,
        }


def fit_least_squares(
    df: DataFrame, features: Sequence[str], target: str
) -> LinearModel:
    """Fit ordinary least squares with an intercept in a single pass. The input must not contain nulls.

    Spark aggregates the means and covariances, and the driver solves the normal equations. Constant features get
    a coefficient of 0, and collinear features split the weight between them.
    """
    xs = [F.col(feature).cast("double") for feature in features]
    y = F.col(target).cast("double")
    n, mean_y, mean_x, has_variance, cov_xy, cov_xx = df.agg(
        F.count("*"),
        F.avg(y),
        F.array(*map(F.avg, xs)),
        F.array(*map(varies, xs)),
        F.array(*(F.covar_pop(x, y) for x in xs)),
        F.array(*(F.array(*(F.covar_pop(x, other) for other in xs)) for x in xs)),
    ).first()
    if n == 0:
        return LinearModel(tuple(features), None, dict.fromkeys(features), 0)

    inv_std = np.divide(
        1, np.sqrt(np.diag(cov_xx)), out=np.zeros(len(xs)), where=has_variance
    )
    correlations = np.array(cov_xx) * np.outer(inv_std, inv_std)
    slopes = (
        np.linalg.lstsq(correlations, cov_xy * inv_std, rcond=_COLLINEARITY_TOLERANCE)[
            0
        ]
        * inv_std
    )
    return LinearModel(
        tuple(features),
        float(mean_y - slopes @ mean_x),
        dict(zip(features, slopes.tolist())),
        n,
    )


@dataclass(frozen=True)
class LogisticModel(Model):
    """Logistic regression on standardized features. Predicts the positive-class probability."""

    intercept: float
    coefficients: dict[str, float]
    scaling: Scaling

    def _predict(self, df: DataFrame, output_col: str) -> DataFrame:
        terms = (
            self.scaling.scaled(feature) * self.coefficients[feature]
            for feature in self.features
        )
        return df.withColumn(
            output_col, 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))
        )

    def dump(self, folder: str) -> dict:
        return {
            "intercept": self.intercept,
            "coefficients": self.coefficients,
            "scaling": asdict(self.scaling),
        }

    @classmethod
    def restore(
        cls, features: tuple[str, ...], state: dict, folder: str
    ) -> "LogisticModel":
        return cls(
            features,
            state["intercept"],
            state["coefficients"],
            Scaling(**state["scaling"]),
        )


def fit_logistic(
    examples: Examples, inverse_penalty: float = 1.0, max_iterations: int = 1000
) -> Model:
    """Fit a weighted logistic regression with the L2 penalty ``||coefficients||^2 / (2 * inverse_penalty)``.

    Features are standardized using only these examples, and the intercept is not regularized.
    """
    if not examples.n:
        return UntrainedModel(examples.features)
    scaling = Scaling.fit(examples.rows, examples.features)
    estimator = LogisticRegression(
        family="binomial",
        # MLlib averages the loss over the total weight, which is n, so divide the penalty by n as well.
        regParam=1 / (inverse_penalty * examples.n),
        standardization=False,
        weightCol="weight",
        maxIter=max_iterations,
    )
    with examples.for_mllib(scaling.scaled) as train_df:
        mllib_model = estimator.fit(train_df)
    coefficients = dict(
        zip(examples.features, mllib_model.coefficients.toArray().tolist())
    )
    return LogisticModel(
        examples.features, mllib_model.intercept, coefficients, scaling
    )
