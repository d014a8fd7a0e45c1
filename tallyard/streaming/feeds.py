"""Streaming file sources and exactly-once sinks."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyard.errors import SourceNotFoundError
from tallyard.session import default_settings
from tallyard.sources.files import SharedPath
from tallyard.sources.incremental import IncrementalTable
from tallyard.sources.schemas import get_schema_ddl

RESULTS_TABLE = "results"

# Without a watermark, state outgrows the heap, so use RocksDB unless the session configures another provider.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Row count tracking is only used for a metric and adds a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files that land in ``folder`` as a stream with the table's declared schema."""
    if not SharedPath(spark, folder).exists():
        raise SourceNotFoundError(f"Arrival folder for '{table}' not found: {folder}")
    # By default Spark ignores files over a week older than the newest one, which could skip late-arriving files.
    reader = spark.readStream.schema(get_schema_ddl(table)).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(folder))


def read_results(
    spark: SparkSession, folder: str, table: str = RESULTS_TABLE
) -> DataFrame:
    """Read the output of the streaming job in ``folder`` as of its last committed micro-batch."""
    return get_result_table(spark, folder, table).read()


def get_result_table(spark: SparkSession, folder: str, table: str) -> IncrementalTable:
    return IncrementalTable(spark, f"{folder}/{table}")


def write_stream(
    rows: DataFrame, folder: str, key: Sequence[str] = (), every: str | None = None
) -> StreamingQuery:
    """Write a stream to the results table, upserting updated aggregates by ``key`` or appending if there is no key."""
    table = get_result_table(rows.sparkSession, folder, RESULTS_TABLE).create_if_absent(
        rows.schema, key
    )
    return start_foreach_batch(
        rows, folder, partial(write_once, table), every, "update" if key else "append"
    )


def start_foreach_batch(
    rows: DataFrame,
    folder: str,
    handler: Callable[[DataFrame, int], None],
    every: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query with trigger interval ``every`` (e.g. "1 minute"), or ``availableNow`` if None."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        rows.writeStream.outputMode(mode)
        .trigger(**trigger)
        .option("checkpointLocation", f"{folder}/checkpoint")
    )
    # A query copies the session config at startup, so these settings are only needed during start().
    with default_settings(rows.sparkSession, _STATE_SETTINGS):
        return writer.foreachBatch(handler).start()


def write_once(table: IncrementalTable, rows: DataFrame, batch_id: int) -> None:
    """Write a micro-batch idempotently, skipping the write if Spark replays the last stored batch after a restart."""
    last_batch_id = table.progress.get("batch_id", -1)
    if batch_id == last_batch_id + 1:
        table.write(rows, {"batch_id": batch_id})
    elif batch_id == last_batch_id:
        # The replayed batch must still be evaluated for the state store to advance.
        rows.write.format("noop").mode("append").save()
    else:
        raise RuntimeError(
            f"Checkpoint (batch {batch_id}) and table (batch {last_batch_id}) do not belong together"
        )
