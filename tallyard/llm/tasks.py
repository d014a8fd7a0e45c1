"""Running Python inside tasks on pieces of bounded size, however large a partition or a group is."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

BLOCK_ROWS = 1 << 10
BLOCK_SIZE = 2 << 20


def iter_block_slices(values: pa.Array) -> Iterator[slice]:
    """Cut texts or lists into runs of at most ``BLOCK_ROWS`` rows and ``BLOCK_SIZE`` bytes or elements.

    A row that is larger than that is a block of its own; no row is ever cut.
    """
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    before = sizes_to_offsets(sizes.fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        fitting = int(np.searchsorted(before, before[start] + BLOCK_SIZE, "right")) - 1
        end = min(max(fitting, start + 1), start + BLOCK_ROWS)
        yield slice(start, end)
        start = end


def apply_in_blocks(
    function: Callable[[pa.Array], pa.Array], values: Column, result_type: str
) -> Column:
    """Apply a vectorised function, which gives one result per row, to a column of texts or lists."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in iter_block_slices(batch):
                yield function(batch[rows])

    # Otherwise the optimizer copies the call into every filter on its result, and the work is done twice.
    return F.arrow_udf(apply, result_type).asNondeterministic()(values)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Each row as a dictionary, converting only a few at a time."""
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def stream_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    function: Callable[[Iterator[dict]], Iterable[dict]],
    fields: pa.Schema,
) -> DataFrame:
    """Feed each group's rows to a function one by one, in order, and return the keys with the rows that it yields.

    Unlike with ``applyInArrow``, a group is never held in memory. The keys must be ``bigint`` columns.
    """
    schema = pa.schema([*(pa.field(key, pa.int64()) for key in keys), *fields])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results, size = [], 0
        for _, group in groupby(iter_rows(batches), itemgetter(*keys)):
            first = next(group)
            for result in function(chain([first], group)):
                results.append(
                    pa.array(
                        [{key: first[key] for key in keys} | result], pa.struct(schema)
                    )
                )
                size += results[-1].nbytes
                if size >= BLOCK_SIZE or len(results) >= BLOCK_ROWS:
                    yield pa.RecordBatch.from_struct_array(pa.concat_arrays(results))
                    results, size = [], 0
        if results:
            yield pa.RecordBatch.from_struct_array(pa.concat_arrays(results))

    return (
        rows.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(apply, from_arrow_schema(schema))
    )


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of several consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """One or more NumPy arrays as a column of lists."""
    return pa.ListArray.from_arrays(
        sizes_to_offsets([len(array) for array in arrays]), np.concatenate(arrays)
    )


def flatten_with_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts, or the elements of lists, end to end, and the offsets of the rows in them."""
    # A session can choose to send texts with 64-bit offsets.
    offset_type = np.dtype(
        np.int64 if values.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    offsets = np.frombuffer(
        values.buffers()[1],
        offset_type,
        len(values) + 1,
        offset_type.itemsize * values.offset,
    )
    if pa.types.is_list(values.type):
        return values.values[offsets[0] : offsets[-1]].to_numpy(), offsets - offsets[0]
    return (
        np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
