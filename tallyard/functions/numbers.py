"""Exact monetary sums, and ratios that never raise on division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"


def money_sum(amount: Column | str) -> Column:
    """Sum amounts exactly to the cent, returning null if all are null."""
    return F.sum(amount).cast(MONEY_TOTAL)


def money_sum_or_zero(amount: Column | str) -> Column:
    """Sum amounts exactly to the cent, returning 0 if all are null."""
    return F.coalesce(money_sum(amount), F.lit(0).cast(MONEY_TOTAL))


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning 0 if the result is undefined, as is conventional for precision and recall."""
    return zero_if_null(ratio(numerator, denominator))


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two counts or amounts and round HALF_UP to 2 decimal places, returning null if the denominator is 0.

    Spark rounds high-precision decimal division to 6 places, so double rounding would turn 1.2349996 into
    1.24. Subtracting the remainder first truncates the quotient to 3 places, which then rounds correctly.
    """
    dividend = numerator.cast("decimal(30,2)") * 1000
    divisor = denominator.cast("decimal(30,2)")
    return F.round(
        F.try_divide(dividend - F.try_mod(dividend, divisor), divisor * 1000), 2
    )


def percentage(part: Column, total: Column) -> Column:
    """Return ``100 * part / total`` rounded HALF_UP to 2 decimal places, or null if ``total`` is 0."""
    return rounded_ratio(part.cast(MONEY_TOTAL) * 100, total).cast(MONEY_TOTAL)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def varies(value: Column) -> Column:
    """Return an aggregate that checks whether a column has at least two distinct values.

    Compares min and max because a constant column's variance can be slightly above 0 after merging partitions.
    """
    return F.min(value) < F.max(value)
