"""Count shingle frequencies across the corpus and compute each document's prefix under several global orderings.

Under any global ordering, two matching sets share a shingle among their first few: the *prefix*. Every ordering here
starts with the shingles that occur in only one document. These cannot match, so they are omitted, and a document
with enough of them has an empty prefix and is never compared.

Counting takes one shuffle round trip. A *block* of documents sends each distinct shingle once to the *shard* that
counts it, and receives counts only for shingles that occur more than once. Shingles are shuffled as packed arrays of
short *keys*. Key collisions inflate frequencies, which can add candidates but never drops one.

A very common shingle generates a request from every block, so a shard never buffers all of its requests. They are
streamed in two passes, one to count and one to respond, and only one count per key is kept in memory.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import count, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from numpy.typing import ArrayLike
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyard.llm.corpus import identity, get_shuffle_partitions, text_or_empty
from tallyard.llm.hashing import run_start_mask, mix64
from tallyard.llm.jaccard.similarity import Similarity
from tallyard.llm.jaccard.tally import KeyCounter
from tallyard.llm.tasks import (
    BLOCK_ROWS,
    iter_block_slices,
    flatten_with_offsets,
    sizes_to_offsets,
)

# The global orderings rank shingles by exact document frequency, by bucketed frequency, and without frequency.
# Each ordering breaks ties with a different hash.
PREFIX_ORDERINGS = (
    lambda counts: counts,
    lambda counts: np.frexp(counts)[1] // 3,
    np.zeros_like,
)

_TEXT_BYTES_PER_SHARD = 8 << 20
# A key and a row index are packed into one 63-bit integer for sorting. Past this limit, each shard counts more keys.
_MAX_SHARDS = 2**63 // (BLOCK_ROWS << 32)
_BLOCKS_PER_PARTITION = 1 << 24
_DOCUMENT_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
    }
)
# Messages between blocks and shards carry keys, the first row containing each key, and counts. Each block also sends
# itself a metadata message, under a unique negative shard id, with its documents and the remaining rows for each key.
_MESSAGE_SCHEMA = pa.schema(
    {"shard": pa.int64(), "block": pa.int64()}
    | dict.fromkeys(("keys", "rows", "counts"), pa.binary())
    | {"documents": pa.list_(_DOCUMENT_TYPE)}
)
_PROFILE_SCHEMA = pa.schema(
    [*_DOCUMENT_TYPE, ("row", pa.int64()), ("typicality", pa.float32())]
    + [("prefixes", pa.list_(pa.list_(pa.int64()))), ("reaches", pa.list_(pa.int64()))]
)


def profile_documents(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return one row per document, with a unique ``row`` id, ``doc_id``, ``text_hash`` and shingle set ``size``.

    These columns are populated for documents that could match another, and are null otherwise:

    - ``digest``: a hash of the shingle set;
    - ``prefixes``: one prefix per ordering;
    - ``reaches``: for each key of the first prefix, the maximum size of a matching set if that is the first shared key;
    - ``typicality``: a score that is highest for texts at the centre of a near-duplicate cluster.
    """
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = min(
        max(
            4 * get_shuffle_partitions(docs),
            math.ceil(text_bytes / _TEXT_BYTES_PER_SHARD),
        ),
        _MAX_SHARDS,
    )
    # Sort so that a retried task builds the same blocks, even if its input order changes.
    texts = docs.select(
        identity().alias("id"), text_or_empty().cast("binary").alias("text")
    ).sortWithinPartitions("id")
    schema = from_arrow_schema(_MESSAGE_SCHEMA)
    requests = texts.mapInArrow(
        partial(_emit_count_requests, similarity=similarity, n_shards=n_shards), schema
    )
    passes = F.when(F.col("shard") >= 0, F.lit([False, True])).otherwise(F.lit([True]))
    return (
        partition_shards_round_robin(requests)
        .select(*_MESSAGE_SCHEMA.names, F.explode(passes).alias("answering"))
        .sortWithinPartitions("shard", "answering")
        .mapInArrow(_count_shard_keys, schema)
        .groupBy("block")
        .applyInArrow(
            lambda responses: _build_profiles(responses, similarity),
            from_arrow_schema(_PROFILE_SCHEMA),
        )
    )


def partition_shards_round_robin(requests: DataFrame) -> DataFrame:
    """Assign each ``shard`` to a ``task`` partition round-robin.

    With so few shards per task, hash partitioning would give some tasks twice the average load. The negative shard
    ids used for block metadata are not consecutive, so those are hashed.
    """
    shard = F.col("shard")
    n_partitions = get_shuffle_partitions(requests)
    partition_id = F.pmod(
        F.when(shard >= 0, shard).otherwise(F.xxhash64(shard)), F.lit(n_partitions)
    )
    return requests.withColumn("task", partition_id.cast("int")).repartitionById(
        n_partitions, "task"
    )


def _emit_count_requests(
    batches: Iterator[pa.RecordBatch], similarity: Similarity, n_shards: int
) -> Iterator[pa.RecordBatch]:
    block_ids = count(TaskContext.get().partitionId() * _BLOCKS_PER_PARTITION)
    for texts in (
        batch[rows] for batch in batches for rows in iter_block_slices(batch["text"])
    ):
        block = next(block_ids)
        shingle_sets = [similarity.shingles(text) for text in texts["text"].to_pylist()]
        # The low 32 bits of a key are sent in the request, and the high bits are its shard id.
        keys = (np.concatenate(shingle_sets) % np.uint64(n_shards << 32)).view(np.int64)
        doc_indices = np.repeat(
            np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
        )
        keys, rows = np.divmod(np.sort(keys * BLOCK_ROWS + doc_indices), BLOCK_ROWS)

        is_first = run_start_mask(keys)
        counts = np.diff(np.flatnonzero(is_first), append=len(keys))
        sizes = np.bincount(keys[is_first] >> 32)
        yield _pack_messages(
            np.arange(len(sizes)),
            block,
            sizes,
            keys[is_first],
            rows[is_first],
            counts.astype(np.uint16),
        )

        documents = [
            {
                **row,
                "size": len(shingles),
                "digest": xxhash.xxh3_128_digest(shingles.tobytes()),
            }
            for row, shingles in zip(texts["id"].to_pylist(), shingle_sets)
        ]
        duplicates = {
            "keys": keys[~is_first].tobytes(),
            "rows": rows[~is_first].astype(np.uint16).tobytes(),
        }
        metadata = {
            "shard": -1 - block,
            "block": block,
            "documents": documents,
            **duplicates,
        }
        yield pa.RecordBatch.from_pylist([metadata], _MESSAGE_SCHEMA)


def _count_shard_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard, runs in groupby(_split_message_runs(batches), itemgetter(0)):
        counter = KeyCounter()
        for _, is_response_pass, requests in runs:
            if shard < 0:
                yield requests
            elif is_response_pass:
                yield _build_count_responses(shard, requests, counter)
            else:
                _, keys, _, counts = _unpack_messages(requests, np.uint16)
                counter.add(keys, counts)


def _split_message_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """Split each batch into runs of consecutive messages with the same shard and pass."""
    for batch in batches:
        shards = batch["shard"].to_numpy()
        is_response_pass = batch["answering"].to_numpy(zero_copy_only=False)
        messages = pa.record_batch(
            batch.select(_MESSAGE_SCHEMA.names).columns, schema=_MESSAGE_SCHEMA
        )
        starts = np.flatnonzero(
            run_start_mask(shards) | run_start_mask(is_response_pass)
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield shards[start], is_response_pass[start], messages[start:end]


def _build_count_responses(
    shard: int, requests: pa.RecordBatch, counter: KeyCounter
) -> pa.RecordBatch:
    """Build each block's response with the total counts of its keys, omitting keys that occur only once."""
    message_indices, keys, rows, _ = _unpack_messages(requests, np.uint16)
    totals = counter.totals_of(keys).astype(np.float32)
    is_shared = totals > 1
    sizes = np.bincount(message_indices[is_shared], minlength=len(requests))
    return _pack_messages(
        shard,
        requests["block"].to_numpy(),
        sizes,
        keys[is_shared],
        rows[is_shared],
        totals[is_shared],
    )


def _build_profiles(messages: pa.Table, similarity: Similarity) -> pa.Table:
    sorted_messages = pa.concat_batches(messages.sort_by("shard").to_batches())
    metadata = sorted_messages[:1].to_pylist()[0]
    responses = sorted_messages[1:]
    message_indices, low_bits, rows, counts = _unpack_messages(responses, np.float32)
    keys = responses["shard"].to_numpy()[message_indices] << 32 | low_bits

    duplicate_keys = np.frombuffer(metadata["keys"], np.int64)
    counts = np.concatenate([counts, counts[np.searchsorted(keys, duplicate_keys)]])
    keys, rows = np.concatenate([keys, duplicate_keys]), np.concatenate(
        [rows, np.frombuffer(metadata["rows"], np.uint16)]
    )
    indices_by_row = np.split(
        np.argsort(rows, kind="stable"),
        np.cumsum(np.bincount(rows, minlength=len(metadata["documents"]))),
    )
    profiles = [
        {
            **document,
            "row": row,
            **_compute_prefixes(
                keys[indices], counts[indices], document["size"], similarity
            ),
        }
        for row, (document, indices) in enumerate(
            zip(metadata["documents"], indices_by_row), metadata["block"] * BLOCK_ROWS
        )
    ]
    return pa.Table.from_pylist(profiles, _PROFILE_SCHEMA)


def _compute_prefixes(
    keys: np.ndarray, counts: np.ndarray, size: int, similarity: Similarity
) -> dict:
    """Compute the prefixes of a set of ``size`` shingles, given the ``keys`` of those that also occur elsewhere."""
    prefix_length = len(keys) - similarity.least_overlap(size) + 1
    if prefix_length < 1 or not size:
        return {"digest": None}
    tie_breaker = keys.view(np.uint64)
    prefix_indices = []
    for rank_fn in PREFIX_ORDERINGS:
        tie_breaker = mix64(tie_breaker)
        prefix_indices.append(
            np.lexsort((tie_breaker, rank_fn(counts)))[:prefix_length]
        )
    return {
        "prefixes": [keys[indices] for indices in prefix_indices],
        "reaches": similarity.reach(size, len(keys) - np.arange(prefix_length)),
        "typicality": np.log(counts[prefix_indices[0]]).sum()
        / (size - len(keys) + prefix_length),
    }


def _pack_messages(
    shard: ArrayLike,
    block: ArrayLike,
    sizes: np.ndarray,
    keys: np.ndarray,
    rows: np.ndarray,
    counts: np.ndarray,
) -> pa.RecordBatch:
    """Pack ``keys``, ``rows`` and ``counts`` into consecutive messages of the given sizes, skipping empty messages."""
    non_empty = sizes > 0

    def to_binary_array(values: np.ndarray) -> pa.Array:
        offsets = (sizes_to_offsets(sizes[non_empty]) * values.itemsize).astype(
            np.int32
        )
        return pa.Array.from_buffers(
            pa.binary(),
            len(offsets) - 1,
            [None, pa.py_buffer(offsets), pa.py_buffer(values)],
        )

    id_columns = [
        np.broadcast_to(ids, sizes.shape)[non_empty] for ids in (shard, block)
    ]
    payloads = map(
        to_binary_array, (keys.astype(np.uint32), rows.astype(np.uint16), counts)
    )
    return pa.record_batch(
        [*id_columns, *payloads, pa.nulls(non_empty.sum(), pa.list_(_DOCUMENT_TYPE))],
        schema=_MESSAGE_SCHEMA,
    )


def _unpack_messages(
    messages: pa.RecordBatch, count_dtype: type
) -> tuple[np.ndarray, ...]:
    """Return each key's message index, followed by the flattened keys, rows and counts of all messages."""
    keys, offsets = flatten_with_offsets(messages["keys"])
    rows, counts = (
        flatten_with_offsets(messages[name])[0] for name in ("rows", "counts")
    )
    message_indices = np.repeat(
        np.arange(len(messages), dtype=np.int32), np.diff(offsets) // 4
    )
    return (
        message_indices,
        keys.view(np.uint32),
        rows.view(np.uint16),
        counts.view(count_dtype),
    )
