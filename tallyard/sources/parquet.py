"""Table store backed by Parquet files or folders."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyard.errors import SourceNotFoundError
from tallyard.sources.files import SharedPath, generate_timestamped_id
from tallyard.sources.retention import (
    RETAINED_VERSIONS,
    schedule_deletion,
    write_version,
)
from tallyard.sources.store import Store

_SUFFIX = ".parquet"


@dataclass(frozen=True)
class ParquetFolder(Store):
    """A folder in which each table is a file or a folder named ``<table>.parquet``.

    The latest ``versions_kept`` superseded versions written by this application are retained for each table.
    """

    location: str
    versions_kept: int = RETAINED_VERSIONS

    def tables(self, spark: SparkSession) -> list[str]:
        folder = SharedPath(spark, self.location)
        if not folder.exists():
            raise SourceNotFoundError(f"Source folder not found: {self.location}")
        return sorted(
            name.removesuffix(_SUFFIX)
            for name in folder.names()
            if name.endswith(_SUFFIX)
        )

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        path = SharedPath(spark, self.location) / f"{table}{_SUFFIX}"
        if not path.exists():
            raise SourceNotFoundError(f"Table '{table}' not found: there is no {path}")
        return spark.read.parquet(str(path))

    def address(self, spark: SparkSession) -> str:
        return SharedPath(spark, self.location).qualified()

    def write(self, df: DataFrame, table: str) -> None:
        """Write to a staging path and rename it into place, archiving the previous version under ``_replaced``.

        Spark's overwrite mode deletes first, so a failed run would leave no table at all.
        """
        folder = SharedPath(df.sparkSession, self.location)
        version_id = generate_timestamped_id()
        staging_path = folder / f"_incoming-{table}-{version_id}"
        target_path = folder / f"{table}{_SUFFIX}"
        archive_path = folder / f"_replaced/{table}-{version_id}"
        write_version(df, staging_path)
        if target_path.exists():
            target_path.rename(archive_path)
        staging_path.rename(target_path)
        df.sparkSession.catalog.refreshByPath(str(target_path))
        schedule_deletion(target_path.qualified(), [archive_path], self.versions_kept)
