"""Shared assertions for the LLM tests."""

import duckdb
from pyspark.sql import DataFrame

from tests.compare import assert_same_rows
from tests.plan_checks import assert_scalable_plan, get_physical_plan


def assert_matches_sql(result_df: DataFrame, folder: str, query: str) -> None:
    conn = duckdb.connect()
    conn.read_parquet(f"{folder}/documents.parquet").create_view("documents")
    expected = conn.sql(query)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df.collect(), expected.fetchall())


def assert_native_plan(df: DataFrame) -> None:
    """Assert that the physical plan is scalable and contains no Python operators."""
    assert_scalable_plan(df)
    assert not any(
        operator in get_physical_plan(df)
        for operator in ("Python", "InArrow", "InPandas")
    )
