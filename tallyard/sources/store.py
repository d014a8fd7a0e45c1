"""Common interface for table stores."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


class Store(ABC):
    """Base class for storage backends that hold named tables."""

    @abstractmethod
    def tables(self, spark: SparkSession) -> list[str]:
        """Return the table names, lowercased and sorted."""

    @abstractmethod
    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a table as stored. Raise ``SourceNotFoundError`` if it does not exist."""

    def read_part(
        self,
        spark: SparkSession,
        table: str,
        columns: Sequence[str],
        above: Mapping[str, float],
    ) -> DataFrame:
        """Read at least ``columns`` for rows exceeding the ``above`` thresholds. Spark handles pushdown by default."""
        return self.read(spark, table)

    def address(self, spark: SparkSession) -> object:
        """Return a canonical identifier that compares equal for stores pointing to the same location."""
        return self

    def write(self, df: DataFrame, table: str) -> None:
        """Write ``df`` as a table, overwriting any existing table with that name."""
        raise TypeError(f"{type(self).__name__} is read-only")
