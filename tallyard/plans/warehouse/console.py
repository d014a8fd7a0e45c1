"""Ad hoc SQL queries over the five purchasing tables."""

from collections import OrderedDict

from pyspark.sql import DataFrame, SparkSession

from tallyard.sources import Source, load_tables, open_store
from tallyard.sources.schemas import PURCHASING_TABLES

# Default query: row count, distinct key count, total units and total dollars per table.
TABLE_TOTALS = """
SELECT 'purchases' AS table_name, count(*) AS n_rows, count(DISTINCT ponumber) AS n_keys,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(dollars) AS DECIMAL(28, 2)) AS dollars
FROM purchases
UNION ALL
SELECT 'vendor_invoice', count(*), count(DISTINCT ponumber), CAST(sum(quantity) AS BIGINT),
       CAST(sum(dollars) AS DECIMAL(28, 2))
FROM vendor_invoice
UNION ALL
SELECT 'purchase_prices', count(*), count(DISTINCT description), NULL, NULL FROM purchase_prices
UNION ALL
SELECT 'begin_inventory', count(*), count(DISTINCT inventoryid), CAST(sum(onhand) AS BIGINT), NULL FROM begin_inventory
UNION ALL
SELECT 'end_inventory', count(*), count(DISTINCT inventoryid), CAST(sum(onhand) AS BIGINT), NULL FROM end_inventory
"""

# LRU cache of consoles opened by ``adhoc_sql``, keyed by session and source address; most recently used last.
_console_cache: list[tuple[tuple, "SqlConsole"]] = []
_MAX_CACHED_CONSOLES = 4


class SqlConsole:
    """Runs Spark SQL against one source's tables by name, and caches recent results on the executors.

    Repeated queries are served from the cache and recomputed if an executor is lost. Results larger than
    ``most_rows_kept`` rows are returned in full but not cached. Commands such as ``USE`` always run, and invalidate the
    cache because they can change how a query resolves. Call ``forget`` to clear the cache when the source changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        results_kept: int = 16,
        most_rows_kept: int = 1_000_000,
    ):
        self._spark = spark
        self._source = source
        self._results_kept = results_kept
        self._most_rows_kept = most_rows_kept
        self._results: OrderedDict[str, DataFrame] = OrderedDict()

    def run(self, statement: str) -> DataFrame:
        statement = statement.strip().removesuffix(";")
        if statement in self._results:
            self._results.move_to_end(statement)
            return self._results[statement]

        # Re-register the temp views each time, because another console may have replaced them.
        for name, df in load_tables(
            self._spark, self._source, PURCHASING_TABLES
        ).items():
            df.createOrReplaceTempView(name)
        result = self._spark.sql(statement)
        if result.isLocal():
            self.forget()
        elif result.persist().offset(self._most_rows_kept).select().take(1):
            result.unpersist()
        else:
            self._results[statement] = result
            self._keep_at_most(self._results_kept)
        return result

    def forget(self) -> None:
        self._keep_at_most(0)

    def _keep_at_most(self, max_results: int) -> None:
        while len(self._results) > max_results:
            self._results.popitem(last=False)[1].unpersist()


def adhoc_sql(
    spark: SparkSession,
    source: Source,
    statement: str = TABLE_TOTALS,
    refresh: bool = False,
) -> DataFrame:
    """Run a SQL statement against the five purchasing tables.

    The 16 most recently used results are cached per session and source; ``refresh`` clears them first.
    """
    key = (spark, open_store(source).address(spark))
    cache_index = next(
        (
            index
            for index, (cached_key, _) in enumerate(_console_cache)
            if cached_key == key
        ),
        None,
    )
    console = (
        SqlConsole(spark, source)
        if cache_index is None
        else _console_cache.pop(cache_index)[1]
    )
    _console_cache.append((key, console))
    if len(_console_cache) > _MAX_CACHED_CONSOLES:
        _console_cache.pop(0)[1].forget()
    if refresh:
        console.forget()
    return console.run(statement)
