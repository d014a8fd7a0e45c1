"""Tail probabilities computed with Spark's bundled Commons Math, since Spark SQL has no built-in equivalent."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyard.functions.numbers import clamp

_BETA_CLASS_NAME = "org.apache.commons.math3.special.Beta"

# Above this cap the distribution has converged to 8 decimal places, while the beta function loses accuracy.
_MAX_DEGREES_OF_FREEDOM = 1e8


def student_t_two_sided(t: Column, degrees_of_freedom: Column) -> Column:
    """Return the two-sided p-value for a Student's t statistic, or null if either argument is null."""
    dof = clamp(degrees_of_freedom, 0.0, _MAX_DEGREES_OF_FREEDOM)
    beta_x = F.try_divide(t * t, dof + t * t)
    central_prob = F.reflect(
        F.lit(_BETA_CLASS_NAME), F.lit("regularizedBeta"), beta_x, F.lit(0.5), dof / 2
    )
    return F.when(
        beta_x.isNotNull(), F.greatest(1 - central_prob.cast("double"), F.lit(0.0))
    )
