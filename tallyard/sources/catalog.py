"""Table store backed by a Spark catalog database."""

import re
import threading
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tallyard.errors import SourceNotFoundError
from tallyard.sources.files import SharedPath, generate_timestamped_id
from tallyard.sources.retention import (
    RETAINED_VERSIONS,
    schedule_deletion,
    write_version,
)
from tallyard.sources.store import Store

# Tables are written concurrently, and some metastores do not support concurrent creation of the same database.
_creation_lock = threading.Lock()

_STAGING_SUFFIX = "__incoming"


@dataclass(frozen=True)
class CatalogDatabase(Store):
    """A catalog database, created on first write at ``location`` or, by default, in the warehouse directory.

    For each table, retains the last ``versions_kept`` superseded versions written by this application.
    """

    name: str
    location: str | None = None
    versions_kept: int = RETAINED_VERSIONS

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w+(\.\w+)?", self.name):
            raise ValueError(f"Not a database name: {self.name!r}")

    def tables(self, spark: SparkSession) -> list[str]:
        if not spark.catalog.databaseExists(self.name):
            raise SourceNotFoundError(f"Database not found: {self.name}")
        table_names = (
            table.name.lower()
            for table in spark.catalog.listTables(self.name)
            if not table.isTemporary
        )
        return sorted({name.removesuffix(_STAGING_SUFFIX) for name in table_names})

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        for name in (f"{self.name}.{table}", f"{self.name}.{table}{_STAGING_SUFFIX}"):
            if spark.catalog.tableExists(name):
                return spark.table(name)
        raise SourceNotFoundError(f"Table '{table}' not found in database {self.name}")

    def address(self, spark: SparkSession) -> str:
        return f"catalog:{self.name.lower()}"

    def write(self, df: DataFrame, table: str) -> None:
        """Write the data to a new directory, then atomically switch the table's location to it.

        A schema change requires recreating the table. A staging table is created first, and ``read`` falls back to it
        if the writer fails between dropping the old table and renaming the new one.
        """
        spark = df.sparkSession
        name = f"{self.name}.{table}"
        base_path = f"{self._create(spark)}/{table}"
        version_dir = SharedPath(spark, f"{base_path}-{generate_timestamped_id()}")
        write_version(df, version_dir)
        sql_args = {"name": name, "incoming": name + _STAGING_SUFFIX}
        if _can_set_location(name, df):
            spark.sql(
                f"ALTER TABLE IDENTIFIER(:name) SET LOCATION {_quote_literal(str(version_dir))}",
                sql_args,
            )
        else:
            spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:incoming)", sql_args)
            spark.catalog.createTable(
                sql_args["incoming"], str(version_dir), "parquet", df.schema
            )
            spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", sql_args)
            spark.sql(
                "ALTER TABLE IDENTIFIER(:incoming) RENAME TO IDENTIFIER(:name)",
                sql_args,
            )
        # Retain one extra entry because the current version is also in the deletion queue, at the end.
        schedule_deletion(base_path, [version_dir], self.versions_kept + 1)

    def _create(self, spark: SparkSession) -> str:
        """Create the database if it does not exist, and return its location."""
        statement = f"CREATE DATABASE IF NOT EXISTS {self.name}"
        if self.location:
            statement += f" LOCATION {_quote_literal(self.location)}"
        with _creation_lock:
            spark.sql(statement)
        return unquote(spark.catalog.getDatabase(self.name).locationUri)


def _can_set_location(name: str, df: DataFrame) -> bool:
    """Return whether the table is unpartitioned, unbucketed external Parquet with the same schema as ``df``."""
    spark = df.sparkSession
    if not spark.catalog.tableExists(name) or spark.table(name).dtypes != df.dtypes:
        return False
    metadata_rows = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": name}
    ).collect()
    metadata = {row["col_name"]: row["data_type"] for row in metadata_rows}
    has_flat_layout = metadata.keys().isdisjoint(
        ("# Partition Information", "Num Buckets")
    )
    return has_flat_layout and (metadata.get("Type"), metadata.get("Provider")) == (
        "EXTERNAL",
        "parquet",
    )


def _quote_literal(text: str) -> str:
    return "'{}'".format(text.replace("\\", "\\\\").replace("'", "\\'"))
