"""Data sources and sinks."""

from tallyard.sources.catalog import CatalogDatabase
from tallyard.sources.jdbc import JdbcDatabase
from tallyard.sources.parquet import ParquetFolder
from tallyard.sources.sqlite import SqliteFiles
from tallyard.sources.store import Store
from tallyard.sources.tables import (
    Source,
    extract_table,
    load_table,
    load_tables,
    open_database,
    open_store,
)

__all__ = [
    "CatalogDatabase",
    "JdbcDatabase",
    "ParquetFolder",
    "Source",
    "SqliteFiles",
    "Store",
    "extract_table",
    "load_table",
    "load_tables",
    "open_database",
    "open_store",
]
