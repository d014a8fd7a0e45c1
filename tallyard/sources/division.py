"""Split a database table into balanced partitions using statistics computed by the database.

Oversized chunks are split on their actual min/max range, so an outlier costs only one iteration. If a column is
constant or entirely null within a chunk, the next column is used.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

_SPLITS_PER_ITERATION = 4
# Each iteration scans the table once. Stopping early leaves more partition skew but never drops rows.
_MAX_ITERATIONS = 8


@dataclass(frozen=True)
class _Piece:
    """A table chunk. ``limits`` maps each filtered column to a half-open range (bounds optional) or None for NULL."""

    limits: dict[str, tuple[int | None, int | None] | None] = field(
        default_factory=dict
    )
    n_rows: int = 0
    extents: dict[str, Sequence[int]] = field(default_factory=dict)

    def condition(self) -> str:
        predicates = []
        for column, bounds in self.limits.items():
            terms = [
                f"{column} {op} {bound}"
                for op, bound in zip((">=", "<"), bounds or ())
                if bound is not None
            ]
            predicates += terms or [
                f"{column} IS NOT NULL" if bounds else f"{column} IS NULL"
            ]
        return " AND ".join(predicates) or "1 = 1"

    def cut(self) -> list["_Piece"]:
        """Split into disjoint chunks that cover this one, or return an empty list if no column can split it."""
        for column, (low, high, n_non_null) in self.extents.items():
            if low < high or 0 < n_non_null < self.n_rows:
                start, end = self.limits.get(column) or (None, None)
                split_points = {
                    high - (high - low) * i // _SPLITS_PER_ITERATION
                    for i in range(1, _SPLITS_PER_ITERATION)
                }
                boundaries = [start, *sorted(split_points - {low, start, end}), end]
                ranges = [
                    *zip(boundaries, boundaries[1:]),
                    *([] if column in self.limits else [None]),
                ]
                return [_Piece({**self.limits, column: bounds}) for bounds in ranges]
        return []


def build_partition_predicates(
    fetch: Callable[[str], list[list[int]]],
    table: str,
    columns: Sequence[str],
    rows_per_partition: int,
    max_partitions: int,
) -> list[str]:
    """Build SQL predicates on the quoted numeric ``columns`` so that every possible row matches exactly one."""
    chunks = _fetch_partition_stats(fetch, table, columns, [_Piece()])
    n_rows = chunks[0].n_rows
    n_partitions = min(math.ceil(n_rows / rows_per_partition), max_partitions)
    for _ in range(_MAX_ITERATIONS if n_partitions > 1 else 0):
        splits = [
            chunk.cut() if chunk.n_rows > n_rows / n_partitions / 2 else []
            for chunk in chunks
        ]
        if not any(splits):
            break
        unsplit = [chunk for chunk, split in zip(chunks, splits) if not split]
        chunks = unsplit + _fetch_partition_stats(
            fetch, table, columns, [chunk for split in splits for chunk in split]
        )

    partitions: list[list[_Piece]] = [[] for _ in range(max(n_partitions, 1))]
    for chunk in sorted(chunks, key=lambda chunk: -chunk.n_rows):
        min(
            partitions, key=lambda partition: sum(member.n_rows for member in partition)
        ).append(chunk)
    return [
        " OR ".join(f"({chunk.condition()})" for chunk in partition)
        for partition in partitions
        if partition
    ]


def _fetch_partition_stats(
    fetch: Callable[[str], list[list[int]]],
    table: str,
    columns: Sequence[str],
    chunks: list[_Piece],
) -> list[_Piece]:
    cases = " ".join(
        f"WHEN {chunk.condition()} THEN {index}" for index, chunk in enumerate(chunks)
    )
    subquery = f"SELECT CASE {cases} ELSE -1 END AS piece_number, {', '.join(columns)} FROM {table}"
    aggregates = ", ".join(
        f"MIN({column}), MAX({column}), COUNT({column})" for column in columns
    )
    statement = f"SELECT piece_number, COUNT(*), {aggregates} FROM ({subquery}) placed GROUP BY piece_number"
    stats_by_chunk = {
        index: {
            "n_rows": n_rows,
            "extents": dict(zip(columns, zip(stats[0::3], stats[1::3], stats[2::3]))),
        }
        for index, n_rows, *stats in fetch(statement)
    }
    return [
        replace(chunk, **stats_by_chunk.get(index, {}))
        for index, chunk in enumerate(chunks)
    ]
