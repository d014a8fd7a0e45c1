"""Locale-independent number formatting for display. Uses half-even rounding and never emits negative zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_with_separators(number: Column, places: int = 0) -> Column:
    """Format a number with thousands separators, e.g. ``12,345``."""
    return F.format_number(F.bround(number, places), places)


def format_dollars(amount: Column) -> Column:
    """Format an amount in whole dollars, e.g. ``$1,234`` or ``$-56``."""
    return F.concat(F.lit("$"), format_with_separators(amount))


def format_millions(amount: Column) -> Column:
    """Format an amount in millions of dollars, e.g. ``$1.2M``."""
    return F.concat(
        F.lit("$"),
        F.bround(amount * F.lit(Decimal("0.000001")), 1).cast("string"),
        F.lit("M"),
    )


def thousands(amount: Column) -> Column:
    """Format an amount in thousands of dollars, e.g. ``$1235k``."""
    return F.concat(
        F.lit("$"),
        _format_without_separators(amount * F.lit(Decimal("0.001")), 0),
        F.lit("k"),
    )


def dollars_and_cents(amount: Column) -> Column:
    """Format an amount in dollars and cents, e.g. ``$1,234.50``."""
    return F.concat(F.lit("$"), format_with_separators(amount, 2))


def unit_price(amount: Column) -> Column:
    """Format a unit price to 4 decimal places, e.g. ``$0.2500``."""
    return F.concat(F.lit("$"), _format_without_separators(amount, 4))


def percent(percentage: Column, places: int = 2) -> Column:
    """Format a percentage, e.g. ``1.25%``."""
    return F.concat(_format_without_separators(percentage, places), F.lit("%"))


def signed_units(change: Column) -> Column:
    """Format a signed change in quantity, e.g. ``+1,234 units`` or ``-56 units``. Zero is ``+0 units``."""
    return F.concat(
        F.when(F.bround(change) < 0, "").otherwise("+"),
        format_with_separators(change),
        F.lit(" units"),
    )


def truncate_text(text: Column, length: int = 20) -> Column:
    """Truncate text to ``length`` code points for use as a chart label."""
    return F.substring(text, 1, length)


def _format_without_separators(number: Column, places: int) -> Column:
    return F.replace(format_with_separators(number, places), F.lit(","))
