"""An extendible hash index of byte strings, stored as files in a shared folder (Fagin et al., 1979).

The *directory* maps the leading bits of a key's hash to a bucket, so each bucket covers a hash range. A bucket that
exceeds its byte capacity is split on its next bit, doubling the directory if needed. Each bucket is processed by one
task, which resolves hash collisions by chaining and comparing key bytes, then writes the bucket's *page*.

Duplicate keys are combined at every stage, starting with a map-side combine. Each combined entry records its
``members`` but passes only its own id downstream in their place, so no bucket task receives every row of a key.
"""

import json
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tallyard.llm.corpus import get_shuffle_partitions
from tallyard.llm.tasks import iter_rows
from tallyard.sources.files import SharedPath
from tallyard.sources.scratch import new_scratch_path

# The directory is broadcast, so cap it at about four million slots. Past this depth, buckets grow instead of splitting.
MAX_DEPTH = 22
BUCKET_BYTES = 32 << 20

_ENTRY_OVERHEAD = 256
_EXTRA_DEPTH_BITS = 4
_EXISTING_KEY_PRIORITY = 2**63 - 1
_ENTRY_COLUMNS = ("hash", "key", "size", "priority", "keep_id")


@dataclass(frozen=True)
class Directory:
    """The local depth of each slot's bucket. A bucket of depth d spans all slots that share their first d bits."""

    local_depths: np.ndarray

    @property
    def depth(self) -> int:
        return len(self.local_depths).bit_length() - 1

    def buckets(self) -> np.ndarray:
        """Return the bucket id of each slot, numbered from 0 in hash order."""
        widths = 1 << (self.depth - self.local_depths)
        return np.cumsum(np.arange(len(widths)) % widths == 0, dtype=np.int32) - 1

    def grown(self, loads: np.ndarray, capacity: int) -> "Directory":
        """Return a directory whose buckets are split until they fit ``capacity`` or reach the resolution of ``loads``.

        ``loads`` is a histogram over equal-width hash ranges.
        """
        buckets = self.buckets()
        over_capacity = (
            np.bincount(buckets, loads.reshape(len(buckets), -1).sum(axis=1))[buckets]
            > capacity
        )
        should_split = over_capacity & (1 << self.local_depths < len(loads))
        if not should_split.any():
            return self
        depths = self.local_depths + should_split
        return Directory(
            np.repeat(depths, 2) if depths.max() > self.depth else depths
        ).grown(loads, capacity)


@dataclass(frozen=True)
class HashIndex:
    """A persisted index. ``pages`` has one row per distinct key, with ``hash``, ``key``, ``size`` and ``keep_id``."""

    directory: Directory
    pages: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "HashIndex":
        depths = json.loads((SharedPath(spark, folder) / "directory.json").read_text())
        return cls(Directory(np.array(depths)), spark.read.parquet(f"{folder}/pages"))


def index_rows(
    df: DataFrame,
    folder: str,
    existing_index: HashIndex | None = None,
    bucket_bytes: int = BUCKET_BYTES,
    hash_of: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """Write an index of ``df`` and ``existing_index`` to a new folder, and return each row's deduplication result.

    Each row has a binary ``key``, a ``priority``, a ``keep_id`` and a ``member`` identifier of any type. For each key
    not already indexed, ``leads`` marks the row with the highest priority, with ties broken by the smallest id.
    The result has each ``member``, its ``leads`` flag, and its key's ``size``, ``keep_id`` and ``sha256``.
    """
    spark = df.sparkSession
    hashed = df.withColumns(
        {"hash": hash_of(F.col("key")), "size": F.lit(1).cast("bigint")}
    )
    entries = _write_and_reload(
        _combine_within_partitions(hashed, bucket_bytes),
        new_scratch_path(spark, "entries"),
    )
    incoming = entries.select("member", "bytes", *_ENTRY_COLUMNS)
    if existing_index:
        existing = existing_index.pages.withColumns(
            {"member": F.lit(None), "priority": F.lit(_EXISTING_KEY_PRIORITY)}
        )
        incoming = incoming.unionByName(existing.select(*incoming.columns))

    directory = (
        existing_index.directory if existing_index else Directory(np.zeros(1, int))
    )
    loads, capacity = _estimate_bucket_loads(incoming, bucket_bytes, directory.depth)
    directory = directory.grown(loads, capacity)

    # Splitting cannot fix skew from a single hot key, so salt oversized ranges and pre-aggregate them across tasks.
    skewed_entries = None
    if skewed_ranges := np.flatnonzero(loads > capacity).tolist():
        is_skewed = _leading_bits(len(loads).bit_length() - 1).isin(skewed_ranges)
        salt = F.pmod(F.xxhash64("member"), F.lit(math.ceil(loads.max() / capacity)))
        salted = _combine_within_partitions(
            incoming.where(is_skewed).repartition(
                get_shuffle_partitions(df), "hash", salt
            ),
            bucket_bytes,
        )
        skewed_entries = _write_and_reload(
            salted.withColumn("member", -1 - F.col("member")),
            new_scratch_path(spark, "floods"),
        )
        incoming = incoming.where(~is_skewed).unionByName(
            skewed_entries.select(*incoming.columns)
        )

    bucketed = _combine_within_partitions(
        _partition_by_bucket(incoming, directory), math.inf
    ).withColumn("sha256", F.sha2("key", 256))
    pages = _write_and_reload(bucketed, f"{folder}/pages")
    (SharedPath(spark, folder) / "directory.json").create(
        json.dumps(directory.local_depths.tolist())
    )

    resolved = _propagate_to_members(pages.withColumn("leads", F.lit(True)))
    if skewed_entries is not None:
        resolved = resolved.unionByName(
            _propagate_to_members(
                resolved.join(skewed_entries.select("member", "members"), "member")
            )
        )
    return _propagate_to_members(
        resolved.join(entries.select("member", "members"), "member")
    )


def _write_and_reload(entries: DataFrame, folder: str) -> DataFrame:
    entries.write.parquet(folder, compression="zstd")
    return entries.sparkSession.read.schema(entries.schema).parquet(folder)


def _leading_bits(depth: int) -> Column:
    return F.shiftrightunsigned(F.shiftrightunsigned("hash", 1), 63 - depth)


def _estimate_bucket_loads(
    entries: DataFrame, bucket_bytes: int, min_depth: int
) -> tuple[np.ndarray, int]:
    """Return the bytes per fine-grained hash range, and a bucket capacity sized to give every task a bucket."""
    total_bytes = entries.agg(F.sum("bytes")).first()[0] or 1
    capacity = min(
        bucket_bytes, max(total_bytes // get_shuffle_partitions(entries), 1 << 16)
    )
    depth = min(
        MAX_DEPTH,
        max(min_depth, (total_bytes // capacity).bit_length() + _EXTRA_DEPTH_BITS),
    )
    range_ids, range_bytes = (
        entries.groupBy(_leading_bits(depth)).agg(F.sum("bytes")).toArrow().columns
    )
    return (
        np.bincount(range_ids.to_numpy(), range_bytes.to_numpy(), 1 << depth),
        capacity,
    )


def _partition_by_bucket(entries: DataFrame, directory: Directory) -> DataFrame:
    buckets = directory.buckets()
    slots = entries.sparkSession.createDataFrame(
        pa.table({"slot": np.arange(len(buckets)), "bucket": buckets})
    )
    bucketed = entries.withColumn("slot", _leading_bits(directory.depth)).join(
        F.broadcast(slots), "slot"
    )
    return bucketed.repartitionById(int(buckets[-1]) + 1, "bucket")


def _propagate_to_members(entries: DataFrame) -> DataFrame:
    """Explode entries into one row per member. Only the first, top-ranked member inherits ``leads``."""
    members = entries.select(
        "size",
        "keep_id",
        "sha256",
        "leads",
        F.posexplode("members").alias("place", "member"),
    )
    return members.withColumn("leads", F.col("leads") & (F.col("place") == 0)).drop(
        "place"
    )


def _combine_within_partitions(entries: DataFrame, memory: float) -> DataFrame:
    """Combine entries by key within each partition and assign each result a unique ``member`` id.

    The hash table is flushed whenever it exceeds ``memory`` bytes, so a key may be emitted more than once.
    """
    schema = entries.select(
        *_ENTRY_COLUMNS, F.array("member").alias("members")
    ).schema.toNullable()
    combine_fn = partial(
        _combine_batches, schema=to_arrow_schema(schema), memory=memory
    )
    return (
        entries.select("member", *_ENTRY_COLUMNS)
        .mapInArrow(combine_fn, schema)
        .withColumns(
            {
                "member": F.monotonically_increasing_id(),
                "bytes": F.length("key") + _ENTRY_OVERHEAD,
            }
        )
    )


def _combine_batches(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, memory: float
) -> Iterator[pa.RecordBatch]:
    chains: dict[int, list[dict]] = {}
    used_bytes = 0
    for entry in iter_rows(batches):
        used_bytes += _upsert_entry(chains, entry)
        if used_bytes > memory:
            yield from _chains_to_batches(chains, schema)
            chains, used_bytes = {}, 0
    yield from _chains_to_batches(chains, schema)


def _upsert_entry(chains: dict[int, list[dict]], entry: dict) -> int:
    """Insert or merge an entry into its hash chain, and return the approximate number of bytes added."""
    chain = chains.setdefault(entry["hash"], [])
    existing = next(
        (candidate for candidate in chain if candidate["key"] == entry["key"]), None
    )
    if existing is None:
        chain.append(entry | {"members": [entry["member"]]})
        return len(entry["key"]) + _ENTRY_OVERHEAD
    members = existing["members"]
    members.append(entry["member"])
    existing["size"] += entry["size"]
    if _entry_sort_key(entry) < _entry_sort_key(existing):
        existing.update(priority=entry["priority"], keep_id=entry["keep_id"])
        members[0], members[-1] = members[-1], members[0]
    return _ENTRY_OVERHEAD


def _entry_sort_key(entry: dict) -> tuple:
    return -entry["priority"], entry["keep_id"] is None, entry["keep_id"] or 0


def _chains_to_batches(
    chains: dict[int, list[dict]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    entries = [entry for hash_value in sorted(chains) for entry in chains[hash_value]]
    for start in range(0, len(entries), 256):
        yield pa.RecordBatch.from_pylist(entries[start : start + 256], schema)
