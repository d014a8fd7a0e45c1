"""Feature and target encoding for MLlib tree models."""

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyard.models.examples import Examples
from tallyard.operators.quantiles import column_quantiles

_CENTS = 100
_STEPS_PER_DOUBLING = 16
_EQUAL_WIDTH_BINS = 32


@dataclass(frozen=True)
class Encoding:
    """Feature binning and target scaling; a no-op by default. Features in ``edges`` are replaced by their bin index."""

    target_scale: int = 1
    edges: dict[str, list[float]] = field(default_factory=dict)

    @classmethod
    def for_amounts(cls, examples: Examples) -> "Encoding":
        """Build an encoding for predicting monetary amounts from long-tailed features.

        MLlib splits only between equal-frequency bins, so the few largest orders, which dominate the squared error,
        would share one bin. Combining quantile edges with log-spaced edges about 4% apart resolves both the tail and
        the bulk of the distribution. The target is scaled to cents so that sums do not depend on summation order.
        """
        probabilities = [i / _EQUAL_WIDTH_BINS for i in range(1, _EQUAL_WIDTH_BINS)]
        quantiles = column_quantiles(
            examples.rows, examples.features, probabilities, rank_error=0.002
        )
        return cls(
            _CENTS,
            {feature: sorted(set(edges)) for feature, edges in quantiles.items()},
        )

    def feature(self, name: str) -> Column:
        value = F.col(name).cast("double")
        if name not in self.edges:
            return value
        log_bin = F.signum(value) * F.floor(
            F.log2(1 + F.abs(value)) * _STEPS_PER_DOUBLING
        )
        return sum(
            ((value > edge).cast("double") for edge in self.edges[name]), log_bin
        )

    def target(self, name: str) -> Column:
        return F.col(name) * self.target_scale

    def decoded(self, prediction: Column) -> Column:
        return prediction / self.target_scale
