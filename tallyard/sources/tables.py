"""Load input tables from any supported source."""

import glob
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from tallyard.errors import SourceNotFoundError
from tallyard.sources.catalog import CatalogDatabase
from tallyard.sources.files import generate_timestamped_id
from tallyard.sources.jdbc import JdbcDatabase
from tallyard.sources.parquet import ParquetFolder
from tallyard.sources.schemas import conform_to_schema
from tallyard.sources.scratch import new_scratch_path
from tallyard.sources.sqlite import SQLITE_SUFFIXES, SqliteFiles
from tallyard.sources.store import Store

Source = str | PathLike | Store | Mapping[str, DataFrame]


@dataclass(frozen=True)
class LoadedTables(Store):
    """DataFrames already loaded by the caller, used as is without validation or casting."""

    frames: Mapping[str, DataFrame]

    def tables(self, spark: SparkSession) -> list[str]:
        return sorted(self.frames)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        if table not in self.frames:
            raise SourceNotFoundError(f"Table '{table}' is not among the frames given")
        return self.frames[table]


def open_store(source: Source) -> Store:
    """Resolve a source to a ``Store``.

    Strings are parsed as ``jdbc:...`` for a relational database, ``catalog:<name>`` for a catalog database, a path
    or glob ending in ``.db``, ``.sqlite`` or ``.sqlite3`` for SQLite files, and otherwise a Parquet folder.
    """
    if isinstance(source, Store):
        return source
    if isinstance(source, Mapping):
        return LoadedTables(source)
    location = str(source)
    if location.startswith("jdbc:"):
        return JdbcDatabase(location)
    if location.startswith("catalog:"):
        return CatalogDatabase(location.removeprefix("catalog:"))
    if location.endswith(SQLITE_SUFFIXES):
        return SqliteFiles(sorted(glob.glob(location)) or [location])
    return ParquetFolder(location)


def open_database(spark: SparkSession, database: Source | None, label: str) -> Store:
    """Resolve a source like ``open_store``, but treat a bare identifier as a catalog database.

    ``None`` returns a uniquely named temporary database for trial runs. Its files last until the application ends.
    """
    if database is None:
        return CatalogDatabase(
            f"{label}_{generate_timestamped_id()}", new_scratch_path(spark, label)
        )
    return (
        CatalogDatabase(database)
        if isinstance(database, str) and database.isidentifier()
        else open_store(database)
    )


def load_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Load an input table with its declared schema. Fail fast if the table or a required column is missing."""
    store = open_store(source)
    df = store.read(spark, table)
    return df if isinstance(store, LoadedTables) else conform_to_schema(df, table)


def extract_table(
    spark: SparkSession,
    source: Source,
    table: str,
    columns: Sequence[str],
    above: Mapping[str, float],
) -> DataFrame:
    """Load a subset of the declared columns, keeping rows that exceed every per-column threshold in ``above``.

    Unlike filtering the result of ``load_table``, this also pushes filters down to stores where Spark cannot.
    """
    df = conform_to_schema(
        open_store(source).read_part(spark, table, columns, above), table, columns
    ).select(*columns)
    for column, threshold in above.items():
        df = df.filter(df[column] > threshold)
    return df


def load_tables(
    spark: SparkSession, source: Source, tables: Iterable[str]
) -> dict[str, DataFrame]:
    """Load input tables into a dict keyed by name. The result can itself be used as a source."""
    return {table: load_table(spark, source, table) for table in tables}
