"""Helpers for converting between DataFrames and small driver-side collections."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyard.errors import TooManyRowsError


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so that downstream plans need no Python workers."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def create_single_row_df(
    spark: SparkSession, values: Mapping[str, float | None]
) -> DataFrame:
    """Create a single-row DataFrame with one double column per named value."""
    return create_small_df(
        spark, [list(values.values())], ", ".join(f"{name} double" for name in values)
    )


def collect_small(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising ``TooManyRowsError`` above ``max_rows`` to protect driver memory."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise TooManyRowsError(f"Expected at most {max_rows} {description}")
    return rows


def explode_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator column for ``select`` that explodes each input row into one row per record."""
    return F.inline(_record_array(records))


def aggregate_to_rows(
    df: DataFrame, records: Iterable[Mapping[str, Column]]
) -> DataFrame:
    """Compute all aggregates in a single pass and return one row per record, even for empty input."""
    return df.agg(_record_array(records).alias("records")).select(F.inline("records"))


def literal_counts(**counts: int) -> list[Column]:
    """Return precomputed counts as named bigint literal columns."""
    return [F.lit(count).cast("bigint").alias(name) for name, count in counts.items()]


def lookup(key: Column, values: Mapping) -> Column:
    """Look up ``key`` in a small mapping using null-safe equality, returning null if there is no match."""
    return F.coalesce(
        *(
            F.when(key.eqNullSafe(F.lit(map_key)), value)
            for map_key, value in values.items()
        ),
        F.lit(None),
    )


def _record_array(records: Iterable[Mapping[str, Column]]) -> Column:
    return F.array(
        *(
            F.struct(*(value.alias(name) for name, value in record.items()))
            for record in records
        )
    )
