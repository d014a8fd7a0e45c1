"""Skew-resistant streaming deduplication."""

import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCHES_PER_CHUNK = 16


def deduplicate_stream(
    stream_df: DataFrame, key: Sequence[str] | None = None
) -> DataFrame:
    """Keep the first row per ``key``, or each distinct row if no key is given, with no watermark.

    Unlike its batch counterpart, streaming ``dropDuplicates`` shuffles every row, so a burst of duplicates would
    overload the task that holds their state. Map-side deduplication before the shuffle reduces this skew.
    """
    return stream_df.mapInArrow(_deduplicate_batches, stream_df.schema).dropDuplicates(
        list(key) if key else None
    )


def _deduplicate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = iter(batches)
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        table = pa.Table.from_batches(chunk)
        yield from table.group_by(table.column_names, use_threads=False).aggregate(
            []
        ).to_batches()
