"""Streaming aggregation of counts by key within a task."""

import numpy as np

from tallyard.llm.hashing import run_start_mask


class KeyCounter:
    """Running totals per 32-bit key, using memory proportional to the number of distinct keys."""

    def __init__(self) -> None:
        # The first part holds the sorted distinct keys and their totals; the rest are buffered until the next merge.
        self._parts = [(np.zeros(0, np.uint32), np.zeros(0, np.int64))]
        self._n_entries = 0

    def __len__(self) -> int:
        """Return the number of stored entries, which is at most twice the number of distinct keys."""
        return self._n_entries

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        # Copy the arrays, since a view would keep the entire source batch in memory.
        self._parts.append((keys.copy(), counts.copy()))
        self._n_entries += len(keys)
        if self._n_entries > 2 * len(self._parts[0][0]):
            self._merge()

    def totals_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the total count for each key. All keys must have been added already."""
        if len(self._parts) > 1:
            self._merge()
        sorted_keys, totals = self._parts[0]
        return totals[np.searchsorted(sorted_keys, keys)]

    def _merge(self) -> None:
        keys, counts = map(np.concatenate, zip(*self._parts))
        # Sorting packed (key, index) integers is several times faster than ``argsort``.
        packed = np.sort(
            keys.astype(np.uint64) << np.uint64(32)
            | np.arange(len(keys), dtype=np.uint64)
        )
        keys = (packed >> np.uint64(32)).astype(np.uint32)
        indices = packed.astype(np.uint32)
        starts = np.flatnonzero(run_start_mask(keys))
        self._parts = [(keys[starts], np.add.reduceat(counts[indices], starts))]
        self._n_entries = len(starts)
