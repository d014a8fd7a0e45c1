"""Read-only SQLite table store with parallel reads."""

import math
import os
import sqlite3
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.errors import SourceNotFoundError
from tallyard.sources.schemas import SCHEMAS, require_columns
from tallyard.sources.store import Store

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SQLITE_SUFFIXES = (".db", ".sqlite", ".sqlite3")

# Spark types for undeclared columns, keyed by the type name substrings that determine SQLite column affinity.
_AFFINITY_TO_SPARK_TYPE = {
    "INT": "bigint",
    "BLOB": "binary",
    "REAL": "double",
    "FLOA": "double",
    "DOUB": "double",
}
_ROWS_PER_BATCH = 10_000
_TYPICAL_ROW_BYTES = 64


@dataclass(frozen=True)
class SqliteFiles(Store):
    """SQLite files on a mount shared by all executors. Each table is the union of its rows across all files.

    SQLite does not enforce column types, so values are fetched as text and cast in Spark. An invalid cast
    fails the job instead of producing a null.
    """

    paths: Sequence[str]
    rows_per_task: int = 250_000

    def __post_init__(self) -> None:
        paths = (
            [self.paths] if isinstance(self.paths, (str, os.PathLike)) else self.paths
        )
        object.__setattr__(
            self, "paths", tuple(dict.fromkeys(os.path.abspath(path) for path in paths))
        )

    def tables(self, spark: SparkSession) -> list[str]:
        with _connect_read_only(self._existing_paths()[0]) as connection:
            names = connection.execute(
                "SELECT name FROM sqlite_master WHERE type = 'table'"
            ).fetchall()
        return sorted(
            name.lower() for (name,) in names if not name.startswith("sqlite_")
        )

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return self.read_part(spark, table, columns=(), above={})

    def read_part(
        self,
        spark: SparkSession,
        table: str,
        columns: Sequence[str],
        above: Mapping[str, float],
    ) -> DataFrame:
        """Read a table, pushing column pruning and filters down to SQLite. Empty ``columns`` selects all columns."""
        types = _infer_column_types(
            self._existing_paths()[0], table, columns or SCHEMAS.get(table, {})
        )
        types = {
            name: data_type
            for name, data_type in types.items()
            if not columns or name.lower() in columns
        }
        files_df = spark.createDataFrame(pa.table({"path": list(self.paths)}))
        if len(self.paths) > 1:
            required = [name.lower() for name in types]
            for (path,) in files_df.mapInArrow(
                partial(_find_files_missing_columns, table=table, columns=required),
                "path string",
            ).take(1):
                _infer_column_types(path, table, required)

        n_tasks = math.ceil(
            sum(map(os.path.getsize, self.paths))
            / (_TYPICAL_ROW_BYTES * self.rows_per_task)
        )
        partitions_df = files_df.mapInArrow(
            partial(_list_partitions, table=table, size=self.rows_per_task),
            "path string, clause string",
        ).repartition(
            max(n_tasks, spark.sparkContext.defaultParallelism), "path", "clause"
        )

        raw_types = [
            "binary" if data_type == "binary" else "string"
            for data_type in types.values()
        ]
        raw_df = partitions_df.mapInArrow(
            partial(
                _read_partitions,
                table=table,
                columns=dict(zip(types, raw_types)),
                above=above,
            ),
            ", ".join(f"c{i} {data_type}" for i, data_type in enumerate(raw_types)),
        )
        return raw_df.select(
            *(
                _cast_or_raise(F.col(f"c{i}"), name, types[name]).alias(name)
                for i, name in enumerate(types)
            )
        )

    def _existing_paths(self) -> Sequence[str]:
        missing = [path for path in self.paths if not os.path.isfile(path)]
        if missing or not self.paths:
            raise SourceNotFoundError(
                f"SQLite file not found: {', '.join(missing) or 'no path was given'}"
            )
        return self.paths


def _infer_column_types(
    path: str, table: str, required: Iterable[str]
) -> dict[str, str]:
    """Return the Spark type of each column. Raise if the table or a required column is missing from the file."""
    if not (schema := _read_table_schema(path, table)):
        raise SourceNotFoundError(f"Table '{table}' not found in {path}")
    require_columns(schema, required, f"Table '{table}' in {path}")
    return {
        name: SCHEMAS.get(table, {}).get(name.lower(), _to_spark_type(sqlite_type))
        for name, sqlite_type in schema.items()
    }


def _read_table_schema(path: str, table: str) -> dict[str, str]:
    with _connect_read_only(path) as connection:
        return dict(
            connection.execute(
                "SELECT name, upper(type) FROM pragma_table_info(?)", [table]
            )
        )


def _find_files_missing_columns(
    files: Iterable[pa.RecordBatch], table: str, columns: list[str]
) -> Iterator[pa.RecordBatch]:
    for batch in files:
        for path in batch["path"].to_pylist():
            if not set(columns) <= set(map(str.lower, _read_table_schema(path, table))):
                yield pa.record_batch({"path": [path]})


def _to_spark_type(sqlite_type: str) -> str:
    return next(
        (
            data_type
            for substring, data_type in _AFFINITY_TO_SPARK_TYPE.items()
            if substring in sqlite_type
        ),
        "string",
    )


def _cast_or_raise(text: Column, name: str, data_type: str) -> Column:
    if data_type in ("string", "binary"):
        return text
    # Integers in a REAL column are read as "5.0"; pandas stores integer columns with missing values this way.
    integer_text = F.when(
        text.endswith(".0"), F.substring_index(text, ".", 1)
    ).otherwise(text)
    value = (integer_text if data_type == "bigint" else text).try_cast(data_type)
    cast_error = F.raise_error(
        F.concat(
            F.lit(f"Column '{name}' holds a value that is not a {data_type}: "), text
        )
    )
    return F.when(text.isNotNull(), F.coalesce(value, cast_error))


def _connect_read_only(path: str) -> closing:
    return closing(sqlite3.connect(f"{Path(path).as_uri()}?mode=ro", uri=True))


def _quote_identifier(identifier: str) -> str:
    return '"' + identifier.replace('"', '""') + '"'


def _list_partitions(
    files: Iterable[pa.RecordBatch], table: str, size: int
) -> Iterator[pa.RecordBatch]:
    for batch in files:
        for path in batch["path"].to_pylist():
            if predicates := _build_partition_predicates(path, table, size):
                yield pa.record_batch(
                    {"path": [path] * len(predicates), "clause": predicates}
                )


def _build_partition_predicates(path: str, table: str, size: int) -> list[str]:
    """Build SQL predicates for partitions of at most ``size`` rows. Each row matches exactly one predicate."""
    with _connect_read_only(path) as connection:
        try:
            bounds_query = f"SELECT (SELECT min(_rowid_) FROM {_quote_identifier(table)}), (SELECT max(_rowid_) FROM {_quote_identifier(table)})"
            min_id, max_id = connection.execute(bounds_query).fetchone()
        except sqlite3.OperationalError:
            # A WITHOUT ROWID table is stored in primary key order.
            primary_key = connection.execute(
                "SELECT name FROM pragma_table_info(?) WHERE pk ORDER BY pk", [table]
            )
            return _build_key_range_predicates(
                connection,
                table,
                [_quote_identifier(name) for (name,) in primary_key],
                size,
            )
        if min_id is None:
            return []
        if max_id - min_id >= os.path.getsize(path):
            # A rowid range wider than the file size in bytes means the rowids are sparse.
            return _build_key_range_predicates(connection, table, ["_rowid_"], size)
    return [
        f"_rowid_ BETWEEN {start} AND {min(start + size - 1, max_id)}"
        for start in range(min_id, max_id + 1, size)
    ]


def _build_key_range_predicates(
    connection: sqlite3.Connection, table: str, key: list[str], size: int
) -> list[str]:
    """Build range predicates over a unique key in a single pass, using keyset pagination to find the boundaries."""
    names = ", ".join(key)
    literals = " || ', ' || ".join(f"quote({name})" for name in key)
    select_sql = f"SELECT {literals}, {names} FROM {_quote_identifier(table)}"
    offset_sql = f"ORDER BY {names} LIMIT 1 OFFSET {size}"
    seek_sql = (
        f"{select_sql} WHERE ({names}) >= ({', '.join('?' * len(key))}) {offset_sql}"
    )
    predicates = []
    lower_bound = "TRUE"
    boundary = connection.execute(f"{select_sql} {offset_sql}").fetchone()
    while boundary:
        predicates.append(f"{lower_bound} AND ({names}) < ({boundary[0]})")
        lower_bound = f"({names}) >= ({boundary[0]})"
        boundary = connection.execute(seek_sql, boundary[1:]).fetchone()
    return [*predicates, lower_bound]


def _read_partitions(
    slices: Iterable[pa.RecordBatch],
    table: str,
    columns: dict[str, str],
    above: Mapping[str, float],
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [(f"c{i}", data_type) for i, data_type in enumerate(columns.values())]
    )
    projection = ", ".join(
        f"CAST({_quote_identifier(name)} AS {'BLOB' if data_type == 'binary' else 'TEXT'})"
        for name, data_type in columns.items()
    )
    # SQLite casts non-numeric text to 0. Keep those rows so that the cast in Spark still fails the job.
    filters = "".join(
        f" AND (CAST({_quote_identifier(name)} AS REAL) > {float(threshold)} OR {_quote_identifier(name)} GLOB '*[^0-9.+-]*')"
        for name, threshold in above.items()
    )
    for batch in slices:
        for partition in batch.to_pylist():
            with _connect_read_only(partition["path"]) as connection:
                cursor = connection.execute(
                    f"SELECT {projection} FROM {_quote_identifier(table)} WHERE {partition['clause']}{filters}"
                )
                while rows := cursor.fetchmany(_ROWS_PER_BATCH):
                    yield pa.record_batch(list(zip(*rows)), schema=schema)
