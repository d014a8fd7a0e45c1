"""A persisted purchase order summary, updated incrementally from batches of purchase lines."""

import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.dates import parse_day
from tallyard.functions.numbers import money_sum, money_sum_or_zero, zero_if_null, ratio
from tallyard.operators.frames import create_small_df
from tallyard.operators.sampling import ROW_ID, with_row_id
from tallyard.operators.skew import HotKeys, find_hot_keys, filter_by_batch_keys
from tallyard.plans.risk.orders import receiving_delay
from tallyard.session import run_concurrently
from tallyard.sources import Source, load_table
from tallyard.sources.files import SharedPath
from tallyard.sources.incremental import IncrementalTable
from tallyard.sources.schemas import get_schema_ddl
from tallyard.sources.scratch import new_scratch_path

_LINE_COLUMNS = ("ponumber", "brand", "quantity", "dollars", "podate", "receivingdate")
_MONTH_PREFIX = "month="


class OrderSummary:
    """A table of ``po_rollup`` metrics in ``folder``, maintained incrementally without rereading earlier lines.

    Distinct counts and averages are not additive, so each batch's partial aggregates per order and brand are
    appended to a ledger, from which only the affected orders are recomputed. Both tables checkpoint the delivery
    (version) of each batch they contain, so a merge interrupted between the two writes is completed by the next one.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        empty_entries = _build_ledger_entries(
            create_small_df(spark, [], get_schema_ddl("purchases")), delivery=""
        )
        self._ledger = IncrementalTable(spark, f"{folder}/ledger")
        self._ledger.create_if_absent(empty_entries.schema, order=["ponumber", "brand"])
        self._orders = IncrementalTable(spark, f"{folder}/orders")
        self._orders.create_if_absent(
            _aggregate_order_metrics(empty_entries, {}).schema, key=["ponumber"]
        )

    @property
    def batches(self) -> list[str]:
        """The names of the batches ingested so far."""
        return list(self._ledger.progress)

    def merge(
        self, batches: Mapping[str, DataFrame], corrections: bool = True
    ) -> list[str]:
        """Merge named batches of purchase lines sequentially and return the names of the batches applied.

        Resubmitting an unchanged batch is a no-op. A changed batch replaces its previous delivery, unless
        ``corrections`` is false, in which case a ``ValueError`` is raised and no batches are merged.
        """
        self._enter(batches, corrections)
        return self._update_orders()

    def read(self) -> DataFrame:
        return self._orders.read().filter("has_lines").drop("has_lines")

    def _enter(self, batches: Mapping[str, DataFrame], corrections: bool) -> None:
        fingerprints = run_concurrently(
            self._spark,
            {
                name: partial(_compute_fingerprint, lines)
                for name, lines in batches.items()
            },
        )
        ingested, writes = self._ledger.progress, []
        changed = [
            name
            for name in batches
            if name in ingested and ingested[name]["content"] != fingerprints[name]
        ]
        if changed and not corrections:
            raise ValueError(
                f"The summary holds other lines for {', '.join(changed)}; "
                "name a batch to add these to them, or ask for a full refresh to replace them"
            )
        for name, lines in batches.items():
            if name not in ingested or name in changed:
                ingested = {
                    **ingested,
                    name: {
                        "delivery": uuid.uuid4().hex[:12],
                        "content": fingerprints[name],
                    },
                }
                writes.append(
                    (_build_ledger_entries(lines, ingested[name]["delivery"]), ingested)
                )
        self._ledger.write_each(writes)

    def _update_orders(self) -> list[str]:
        merged, writes = self._orders.progress, []
        pending = {
            name: checkpoint
            for name, checkpoint in self._ledger.progress.items()
            if merged.get(name) != checkpoint
        }
        if not pending:
            return []
        ledger = self._ledger.read()
        hot_keys = find_hot_keys(ledger, "ponumber")
        for name, checkpoint in pending.items():
            entries = _get_affected_order_entries(
                ledger,
                [checkpoint, merged[name]] if name in merged else [checkpoint],
                hot_keys,
            )
            merged = {**merged, name: checkpoint}
            writes.append((_aggregate_order_metrics(entries, merged), merged))
        self._orders.write_each(writes)
        return list(pending)


def po_rollup_merge(
    spark: SparkSession,
    source: Source,
    summary_dir: str | None = None,
    batch: str | None = None,
    full_refresh: bool = False,
) -> DataFrame:
    """Merge purchase lines into the summary in ``summary_dir``, batched by receiving month, and return the summary.

    The source only needs to contain new months: stored months absent from it are preserved, and reloading an
    unchanged month is idempotent. Lines without a valid receiving date form a separate batch.

    A stored month whose lines have changed is rejected, because the lines could be either additions or corrections.
    For additions, pass a ``batch`` name to merge the entire source as one batch. Alternatively, set
    ``full_refresh`` to make the summary reflect exactly the lines in the source.
    """
    purchases = load_table(spark, source, "purchases")
    summary = OrderSummary(
        spark, summary_dir or new_scratch_path(spark, "order-summary")
    )
    batches = {batch: purchases} if batch else _partition_by_month(purchases)
    empty_batches = (
        dict.fromkeys(summary.batches, purchases.limit(0)) if full_refresh else {}
    )
    summary.merge(empty_batches | batches, corrections=full_refresh or bool(batch))
    return summary.read()


def _partition_by_month(purchases: DataFrame) -> dict[str, DataFrame]:
    """Partition purchase lines by receiving month in one pass to avoid a full table scan per batch."""
    spark = purchases.sparkSession
    folder = new_scratch_path(purchases.sparkSession, "monthly-lines")
    lines = purchases.select(*_LINE_COLUMNS)
    month = F.when(
        parse_day("receivingdate").isNotNull(), F.substring("receivingdate", 1, 7)
    ).otherwise("undated")
    lines.withColumn("month", month).write.parquet(folder, partitionBy="month")
    partition_names = [
        name
        for name in SharedPath(spark, folder).names()
        if name.startswith(_MONTH_PREFIX)
    ]
    return {
        name: spark.read.schema(lines.schema).parquet(f"{folder}/{name}")
        for name in partition_names
    }


def _compute_fingerprint(lines: DataFrame) -> dict:
    """Compute a batch fingerprint for change detection, independent of row order."""
    return (
        with_row_id(lines, _LINE_COLUMNS)
        .agg(
            F.count("*").alias("n_lines"),
            F.sum(F.col(ROW_ID).cast("decimal(28,0)")).cast("string").alias("checksum"),
            F.min("ponumber").alias("first_order"),
            F.max("ponumber").alias("last_order"),
        )
        .first()
        .asDict()
    )


def _get_affected_order_entries(
    ledger: DataFrame, checkpoints: list[dict], hot_keys: HotKeys
) -> DataFrame:
    """Return all ledger entries for orders that appear in the deliveries identified by ``checkpoints``."""
    fingerprints = [checkpoint["content"] for checkpoint in checkpoints]
    bounds = [
        fp[key]
        for fp in fingerprints
        for key in ("first_order", "last_order")
        if fp[key] is not None
    ]
    # Order numbers increase over time, so Parquet predicate pushdown on this range skips most of the ledger.
    candidates = ledger.filter(
        F.col("ponumber").between(min(bounds, default=None), max(bounds, default=None))
    )
    batch_entries = candidates.filter(
        F.col("delivery").isin([checkpoint["delivery"] for checkpoint in checkpoints])
    )
    return filter_by_batch_keys(
        candidates,
        batch_entries,
        "ponumber",
        sum(fp["n_lines"] for fp in fingerprints),
        hot_keys,
    )


def _build_ledger_entries(lines: DataFrame, delivery: str) -> DataFrame:
    return (
        lines.filter(F.col("ponumber").isNotNull())
        .withColumn("delay", receiving_delay())
        .groupBy("ponumber", "brand")
        .agg(
            F.sum("quantity").alias("quantity"),
            money_sum("dollars").alias("dollars"),
            F.sum("delay").alias("delay_days"),
            F.count("delay").alias("n_dated"),
            F.lit(delivery).alias("delivery"),
        )
    )


def _aggregate_order_metrics(
    entries: DataFrame, checkpoints: Mapping[str, dict]
) -> DataFrame:
    """Aggregate current entries per order. Superseded entries serve only to identify orders with no remaining lines."""
    is_current = F.col("delivery").isin(
        [checkpoint["delivery"] for checkpoint in checkpoints.values()]
    )
    brand, quantity, dollars, delay_days, n_dated = (
        F.when(F.col("is_current"), F.col(name))
        for name in ("brand", "quantity", "dollars", "delay_days", "n_dated")
    )
    return (
        entries.withColumn("is_current", is_current)
        .groupBy("ponumber")
        .agg(
            F.count_distinct(brand).alias("total_brands"),
            zero_if_null(F.sum(quantity)).alias("total_item_quantity"),
            money_sum_or_zero(dollars).alias("total_item_dollars"),
            ratio(F.sum(delay_days), F.sum(n_dated)).alias("avg_receiving_delay"),
            F.bool_or("is_current").alias("has_lines"),
        )
    )
