"""Parse unvalidated date strings without failing the job on malformed input."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse_day(column: str, date_format: str | None = None) -> Column:
    """Parse a string column as a date, returning null unless it is a valid date in strict ``yyyy-MM-dd`` format.

    Pass a Spark datetime pattern as ``date_format`` for sources that use a different format.
    """
    date_str = F.col(column).cast("string")
    if date_format:
        return F.try_to_date(date_str, date_format)
    return F.when(_has_iso_date_shape(date_str), date_str.try_cast("date"))


def with_parsed_days(
    df: DataFrame, columns: Iterable[str], date_format: str | None = None
) -> DataFrame:
    """Replace the given string columns with parsed dates, keeping their names and positions."""
    return df.withColumns(
        {column: parse_day(column, date_format) for column in columns}
    )


def days_between(start: str, end: str) -> Column:
    """Return the signed number of calendar days between two date string columns, or null if either is invalid."""
    return F.datediff(parse_day(end), parse_day(start))


def _has_iso_date_shape(date_str: Column) -> Column:
    """Check for ``yyyy-MM-dd``, since Spark's cast also accepts "2025-1-2", "2025", padded strings and year 0.

    The cast already rejects non-digits in the remaining positions. Comparing individual bytes is much cheaper than
    a regex, which has to decode every string.
    """
    raw = date_str.cast("binary")
    has_dashes = (raw.substr(5, 1) == b"-") & (raw.substr(8, 1) == b"-")
    return (
        (F.octet_length(date_str) == 10)
        & (date_str >= "0001")
        & has_dashes
        & raw.substr(10, 1).between(b"0", b"9")
    )
