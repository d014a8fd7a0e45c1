"""JDBC table store with parallel reads and writes."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from tallyard.errors import SourceNotFoundError
from tallyard.sources.division import build_partition_predicates
from tallyard.sources.scratch import materialize
from tallyard.sources.store import Store

# Columns distributed evenly enough to partition reads by, in order of preference.
_PARTITION_COLUMNS = ("request_id", "ponumber", "store")
_MAX_PARTITION_COLUMNS = 3


@dataclass(frozen=True)
class JdbcDatabase(Store):
    """A database accessed over JDBC. The JDBC driver must be on the classpath of every Spark process.

    Spark pushes down column pruning and filters, so only the required data is fetched. Tables are read in
    partitions of about ``rows_per_task`` rows, planned with count queries over ranges of their numeric columns.
    To skip those queries, supply ``predicates`` for the table: SQL conditions such that every row matches exactly one.
    ``options`` are passed to both Spark's JDBC source and the connection.
    """

    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    predicates: Mapping[str, Sequence[str]] = field(default_factory=dict)
    rows_per_task: int = 500_000
    max_connections: int = 32

    def tables(self, spark: SparkSession) -> list[str]:
        with self._connection(spark) as connection:
            types = spark.sparkContext._gateway.new_array(spark._jvm.String, 2)
            types[0], types[1] = "TABLE", "VIEW"
            result_set = connection.getMetaData().getTables(
                connection.getCatalog(), connection.getSchema(), "%", types
            )
            names = []
            while result_set.next():
                names.append(result_set.getString("TABLE_NAME").lower())
        return sorted(names)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        if table.lower() not in self.tables(spark):
            raise SourceNotFoundError(f"Table '{table}' not found in the database")
        predicates = list(
            self.predicates.get(table) or self._even_predicates(spark, table)
        )
        return spark.read.jdbc(
            self.url,
            table,
            predicates=predicates or None,
            properties=self._properties(),
        )

    def write(self, df: DataFrame, table: str) -> None:
        """Overwrite the table, materializing ``df`` first because it may be derived from the table being dropped."""
        properties = {"numPartitions": str(self.max_connections), **self._properties()}
        staged_df = materialize(df, table)
        staged_df.write.jdbc(self.url, table, mode="overwrite", properties=properties)
        # Verify the row count: if an executor is lost just after committing, the task retry writes duplicates.
        with self._connection(df.sparkSession) as connection:
            [[actual_count]] = _fetch_int_rows(
                connection, f"SELECT COUNT(*) FROM {table}"
            )
        if actual_count != (expected_count := staged_df.count()):
            raise RuntimeError(
                f"Table '{table}' holds {actual_count} rows instead of {expected_count}; run the job again"
            )

    def _even_predicates(self, spark: SparkSession, table: str) -> list[str]:
        schema = spark.read.jdbc(self.url, table, properties=self._properties()).schema
        numeric = {
            column.name.lower(): column.name
            for column in schema
            if isinstance(column.dataType, NumericType)
        }
        columns = list(
            dict.fromkeys(
                numeric[name]
                for name in (*_PARTITION_COLUMNS, *numeric)
                if name in numeric
            )
        )
        if not columns:
            return []
        with self._connection(spark) as connection:
            quote = connection.getMetaData().getIdentifierQuoteString()
            quoted = [
                quote + column.replace(quote, quote * 2) + quote
                for column in columns[:_MAX_PARTITION_COLUMNS]
            ]
            fetch = partial(_fetch_int_rows, connection)
            return build_partition_predicates(
                fetch, table, quoted, self.rows_per_task, self.max_connections
            )

    def _properties(self) -> dict[str, str]:
        defaults = {
            "fetchsize": "10000",
            "batchsize": "10000",
            "user": self.user,
            "password": self.password,
        }
        return {
            **{name: value for name, value in defaults.items() if value is not None},
            **self.options,
        }

    @contextmanager
    def _connection(self, spark: SparkSession) -> Iterator[JavaObject]:
        properties = spark._jvm.java.util.Properties()
        properties.putAll(self._properties())
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            yield connection
        finally:
            connection.close()


def _fetch_int_rows(connection: JavaObject, statement: str) -> list[list[int]]:
    """Run a query with a small result set and return its rows as integers, mapping NULL to 0."""
    result_set = connection.createStatement().executeQuery(statement)
    rows = []
    while result_set.next():
        rows.append(
            [
                result_set.getLong(i + 1)
                for i in range(result_set.getMetaData().getColumnCount())
            ]
        )
    return rows
