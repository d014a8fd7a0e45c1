"""Candidate filtering and verification for one *tile*: a bounded group of sets processed in a single task.

Each row has a ``label``, ``size``, ``reach``, ``prefixes`` and ``shingles``, and is flagged as a ``probe``, a
``target`` or both. Each probe is joined with the targets that have a different label. Pairs are never emitted:
the task returns only the edges between connected labels, or the match count for each probe.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyard.llm.jaccard.prefixes import PREFIX_ORDERINGS
from tallyard.llm.jaccard.similarity import Similarity
from tallyard.llm.tasks import flatten_with_offsets


def merge_labels(rows: pa.Table, similarity: Similarity) -> pa.Table:
    """Return label edges ``a, b`` that form the same connected components as all matching pairs in the tile.

    Labels are merged as soon as they match, so a cluster of near-duplicates costs about one comparison per member.
    """
    tile = _Tile(rows, similarity)
    original_labels = rows["label"].to_numpy()
    labels = original_labels.copy()
    for probe in tile.probes:
        if len(matches := tile.partners(probe, labels)):
            labels[np.isin(labels, labels[matches])] = labels[probe]
    changed = labels != original_labels
    return pa.table({"a": original_labels[changed], "b": labels[changed]})


def count_links(rows: pa.Table, similarity: Similarity) -> pa.Table:
    """Return each probe's label as ``node`` and the sum of ``copies`` over its matching targets as ``n_links``."""
    tile = _Tile(rows, similarity)
    labels = rows["label"].to_numpy()
    copies = rows["copies"].to_numpy()
    counts = [copies[tile.partners(probe, labels)].sum() for probe in tile.probes]
    return pa.table(
        {"node": labels[tile.probes], "n_links": np.array(counts, np.int64)}
    )


class _Tile:
    def __init__(self, rows: pa.Table, similarity: Similarity):
        self._similarity = similarity
        self._sizes = rows["size"].to_numpy()
        self._reaches = rows["reach"].to_numpy()
        self._is_target = rows["target"].to_numpy()
        prefixes = rows["prefixes"].combine_chunks()
        self._prefixes = [
            _IndexedSets(pc.list_element(prefixes, i))
            for i in range(len(PREFIX_ORDERINGS))
        ]
        self._shingles = _IndexedSets(rows["shingles"].combine_chunks())
        # Probe the sets with the fewest unshared shingles first, since they have the most matches.
        probes = np.flatnonzero(rows["probe"].to_numpy())
        self.probes = probes[
            np.argsort(-self._reaches[probes] / self._sizes[probes], kind="stable")
        ]

    def partners(self, probe: int, labels: np.ndarray) -> np.ndarray:
        """Return the targets that match a probe. Only those sharing a prefix key in every ordering are verified."""
        size = self._sizes[probe]
        size_mask = (self._sizes <= self._reaches[probe]) & (self._reaches >= size)
        candidates = np.flatnonzero(
            size_mask & self._is_target & (labels != labels[probe])
        )
        for prefixes in self._prefixes:
            candidates = candidates[prefixes.in_common(probe, candidates) > 0]
        overlaps = self._shingles.in_common(probe, candidates)
        return candidates[
            self._similarity.links(overlaps, size, self._sizes[candidates])
        ]


class _IndexedSets:
    """Non-empty sets, dictionary-encoded so that intersection sizes can be computed with a boolean mask."""

    def __init__(self, lists: pa.ListArray):
        members, self._offsets = flatten_with_offsets(lists)
        encoded = pa.array(members).dictionary_encode()
        self._members = encoded.indices.to_numpy()
        self._lists = pa.ListArray.from_arrays(self._offsets, encoded.indices)
        self._marked = np.zeros(len(encoded.dictionary), bool)

    def in_common(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        if not len(candidates):
            return np.zeros(0, np.int64)
        probe_members = self._members[self._offsets[probe] : self._offsets[probe + 1]]
        members, offsets = flatten_with_offsets(self._lists.take(candidates))
        self._marked[probe_members] = True
        overlaps = np.add.reduceat(self._marked[members], offsets[:-1], dtype=np.int64)
        self._marked[probe_members] = False
        return overlaps
