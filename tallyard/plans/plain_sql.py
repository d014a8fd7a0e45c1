"""Shared helpers for the reference SQL queries (DuckDB dialect) in each job package."""

from collections.abc import Sequence
from itertools import product


def day(column: str) -> str:
    """Build SQL that parses a string column as a strict yyyy-MM-dd date, returning null for invalid values."""
    is_valid_format = (
        rf"regexp_full_match({column}, '\d{{4}}-\d\d-\d\d') AND {column} >= '0001'"
    )
    return f"CASE WHEN {is_valid_format} THEN try_cast({column} AS DATE) END"


def rounded_ratio_sql(numerator: str, denominator: str) -> str:
    """Build SQL that divides two amounts using integer arithmetic, rounding half away from zero to 2 decimal places."""
    dividend, divisor = (
        f"CAST(({amount}) * 100 AS HUGEINT)" for amount in (numerator, denominator)
    )
    hundredths = f"sign({dividend}) * sign({divisor}) * ((200 * abs({dividend}) + abs({divisor})) // nullif(2 * abs({divisor}), 0))"
    return f"CAST(CAST({hundredths} AS DECIMAL(30, 0)) * 0.01 AS DECIMAL(28, 2))"


def correlation_matrix_sql(source_query: str, columns: Sequence[str]) -> str:
    """Build SQL that computes Pearson's r for every ordered pair of columns, over rows where both are non-null."""
    return f"WITH measured AS MATERIALIZED ({source_query})" + " UNION ALL ".join(f"""
        SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) AS n,
               CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS r
        FROM measured WHERE {a} IS NOT NULL AND {b} IS NOT NULL
        """ for a, b in product(columns, repeat=2))
