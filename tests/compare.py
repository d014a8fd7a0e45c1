"""Helpers for comparing job output with the results of a reference SQL query."""

import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from tallyard.sources.schemas import SCHEMAS


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each known Parquet table in ``folder``."""
    conn = duckdb.connect()
    for table in SCHEMAS:
        path = Path(folder) / f"{table}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
    return conn


def fetch_sql_rows(folder: str | Path, query: str) -> list[tuple]:
    return connect_duckdb(folder).execute(query).fetchall()


def assert_matches_sql(
    result_df: DataFrame, folder: str | Path, query: str, ordered: bool = False
) -> None:
    expected = connect_duckdb(folder).execute(query)
    assert result_df.columns == [column[0] for column in expected.description]
    assert_same_rows(result_df.collect(), expected.fetchall(), ordered)


def assert_same_rows(
    actual: Sequence[Sequence], expected: Sequence[Sequence], ordered: bool = False
) -> None:
    """Assert that the rows match, ignoring order unless ``ordered``. Only floats are compared with a tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{tuple(got)} instead of {tuple(wanted)}"


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return got == wanted


def _sort_key(row: Sequence) -> tuple:
    exact_key = [
        (0,) if value is None else (1,) if isinstance(value, float) else (2, value)
        for value in row
    ]
    return exact_key, [value for value in row if isinstance(value, float)]


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC from score ranks (the normalized Mann-Whitney U statistic)."""
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    rank_sum = scores.astype(float).rank()[labels == 1].sum()
    return (rank_sum - n_positive * (n_positive + 1) / 2) / (n_positive * n_negative)


def read_output_tables(folder: Path) -> dict[str, pd.DataFrame]:
    """Read a job's Parquet output into pandas DataFrames, keyed by table name."""
    return {
        path.name.removesuffix(".parquet"): pd.read_parquet(path)
        for path in folder.glob("*.parquet")
    }
