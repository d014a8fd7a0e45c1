"""Co-locate shingle sets with overlapping prefixes, without enumerating all pairs in a large cluster.

1. Identical sets are deduplicated into one *node*.
2. Nodes are matched on the keys of their first prefix. Each is assigned to the matching node with the highest
   ``typicality`` (its ``home``), and each ``home`` group is split into *cells* of bounded size.
3. Each cell is self-joined in one task. This connects nearly all of a cluster at a cost linear in its size.
4. Any remaining link has a prefix key on which a node's label differs from the most common label. These minority
   nodes are joined with all nodes on those keys, one pair of cells at a time, which makes the result exact.

Hot keys are aggregated before the shuffle, and the lookup side of each join is materialized first so that adaptive
query execution (AQE) can split skewed partitions.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.llm.components import connected_components, relabel_nodes
from tallyard.llm.corpus import (
    broadcast_if_small,
    identity,
    filter_kept_documents,
    get_shuffle_partitions,
    text_or_empty,
)
from tallyard.llm.jaccard import tiles
from tallyard.llm.jaccard.prefixes import profile_documents
from tallyard.llm.jaccard.similarity import Similarity
from tallyard.llm.tasks import to_list_array, apply_in_blocks
from tallyard.sources.scratch import materialize, materialize_and_clean_up

CELL_SHINGLES = 1 << 20

# Small sets count as this many shingles, which also bounds the number of sets per cell.
_MIN_NODE_WEIGHT = 512
_EDGE_SCHEMA = "a bigint, b bigint"


def jaccard_join(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    count_links: bool = False,
    cell_shingles: int = CELL_SHINGLES,
) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity.

    Returns one row per input row: ``doc_id, n_shingles, component_id, component_size, kept, text_hash``.
    ``component_id`` is the smallest id in the connected component, and only that row is ``kept``. No link is missed
    at any scale; shingles are compared by 64-bit hash. ``cell_shingles`` affects task size, not the result.

    With ``count_links``, ``n_links`` is the number of other rows each row matches. This verifies every pair of
    distinct near-duplicates, so the work, though distributed across tasks, is quadratic in cluster size.

    Texts that are null or have no words match nothing. Duplicate rows match each other. Null ids sort last. Texts
    are never truncated. Other columns are ignored, and empty input produces empty output.
    """
    profiles = materialize(profile_documents(docs, similarity), "profiles")
    matchable = profiles.filter(F.col("digest").isNotNull())
    nodes = materialize(
        matchable.groupBy("digest")
        .agg(
            F.min(_representative_sort_key()).alias("first"),
            F.count("*").alias("copies"),
            *(
                F.first(name).alias(name)
                for name in ("size", "typicality", "prefixes", "reaches")
            ),
        )
        .withColumn("node", F.col("first.row")),
        "nodes",
    )
    candidates = _find_candidates(docs, nodes, similarity, cell_shingles)

    labelled = relabel_nodes(
        nodes.withColumn("label", F.col("node")), "label", candidates.labels()
    )
    node_labels = materialize(
        labelled.select("digest", "node", "label", "first", "copies"), "classes"
    )
    components = node_labels.groupBy("label").agg(
        F.min("first").alias("leader"), F.sum("copies").alias("members")
    )
    node_labels = node_labels.join(materialize(components, "leaders"), "label")
    extra_cols = []
    if count_links:
        node_labels = node_labels.join(candidates.link_counts(), "node", "left")
        extra_cols = [
            (
                F.coalesce("n_links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1
            ).alias("n_links")
        ]

    singletons = profiles.filter(F.col("digest").isNull()).withColumns(
        {"leader": _representative_sort_key(), "members": F.lit(1)}
    )
    return (
        matchable.join(node_labels, "digest")
        .unionByName(singletons, allowMissingColumns=True)
        .select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.col("leader.doc_id").alias("component_id"),
            F.col("members").alias("component_size"),
            (F.col("row") == F.col("leader.row")).alias("kept"),
            "text_hash",
            *extra_cols,
        )
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the row that ``jaccard_join`` keeps for each component, with all its columns."""
    return filter_kept_documents(
        docs,
        materialize_and_clean_up(
            docs.sparkSession, lambda: jaccard_join(docs, similarity), "near-duplicates"
        ),
    )


@dataclass(frozen=True)
class _Candidates:
    """Nodes that share a prefix key with another, with their shingles, cell (``home``, ``part``) and shared keys."""

    records: DataFrame
    similarity: Similarity
    cell_shingles: int

    def labels(self) -> DataFrame:
        """Return each ``node`` with the ``label`` of its connected component."""
        nodes = self.records.withColumn("label", F.col("node"))
        # Replicate part n of each group into part n // 2, so that the cells of a cluster connect as a binary tree.
        parts = F.explode(F.array_distinct(F.array("part", F.shiftright("part", 1))))
        replicated = nodes.withColumn("part", parts).withColumns(
            {"probe": F.lit(True), "target": F.lit(True)}
        )
        edges = self._per_tile(
            replicated.withColumn("tile", _cell_key()), tiles.merge_labels, _EDGE_SCHEMA
        )

        node_metadata = nodes.select("node", "label", "size", "home", "part", "meets")
        labelled = materialize(
            relabel_nodes(node_metadata, "label", connected_components(edges)), "labels"
        )
        conflicting_keys = materialize(
            _explode_postings(labelled)
            .groupBy("key", "label")
            .count()
            .groupBy("key")
            .agg(
                F.max_by("label", "count").alias("commonest"),
                F.count("*").alias("labels"),
            )
            .filter("labels > 1"),
            "disputed-keys",
        )
        if conflicting_keys.isEmpty():
            return labelled
        targets = materialize(
            _explode_postings(labelled).join(conflicting_keys, "key"),
            "disputed-postings",
        )
        minority_postings = targets.filter(F.col("label") != F.col("commonest"))
        probes = _assign_cells(
            minority_postings,
            minority_postings.select("node", "home", "size").distinct(),
            self.cell_shingles,
        )
        edges = self._per_tile(
            self._facing(probes, targets), tiles.merge_labels, _EDGE_SCHEMA
        )
        return relabel_nodes(labelled, "label", connected_components(edges))

    def link_counts(self) -> DataFrame:
        """Count the rows that each ``node`` matches, excluding rows with an identical shingle set."""
        postings = _explode_postings(self.records.withColumn("label", F.col("node")))
        counts = self._per_tile(
            self._facing(postings, postings),
            tiles.count_links,
            "node bigint, n_links bigint",
        )
        return counts.groupBy("node").agg(F.sum("n_links").alias("n_links"))

    def _facing(self, probes: DataFrame, targets: DataFrame) -> DataFrame:
        """Build a tile for each pair of probe and target cells that share a key, with only the nodes on shared keys."""

        def group_by_cell(postings: DataFrame, side: str) -> DataFrame:
            summary = F.struct(
                _cell_key().alias("cell"),
                F.min("size").alias("size"),
                F.max("reach").alias("reach"),
                F.collect_list(
                    F.struct("node", "label", F.lit(side == "probes").alias("probe"))
                ).alias("nodes"),
            )
            return (
                postings.groupBy("key", "home", "part")
                .agg(summary.alias(side))
                .select("key", side)
            )

        cell_pairs = group_by_cell(probes, "probes").join(
            group_by_cell(targets, "targets"), "key"
        )
        members = (
            cell_pairs.filter(
                "targets.size <= probes.reach AND probes.size <= targets.reach"
            )
            .groupBy(F.array("probes.cell", "targets.cell").alias("tile"))
            .agg(
                F.sort_array(
                    F.flatten(F.collect_set(F.concat("probes.nodes", "targets.nodes")))
                ).alias("nodes")
            )
        )
        distinct_nodes = F.filter(
            "nodes", lambda member, i: ~member.eqNullSafe(F.get("nodes", i - 1))
        )
        tile_nodes = members.select("tile", F.inline(distinct_nodes)).withColumn(
            "target", ~F.col("probe")
        )
        return tile_nodes.join(self.records, "node")

    def _per_tile(
        self, df: DataFrame, tile_fn: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        similarity = self.similarity
        projected = df.select(
            "tile",
            "label",
            "probe",
            "target",
            "copies",
            "size",
            "reach",
            "prefixes",
            "shingles",
        )
        # Repartition explicitly: near-duplicates compress so well that AQE would coalesce too many tiles into one task.
        repartitioned = projected.repartition(get_shuffle_partitions(df), "tile")
        return repartitioned.groupBy("tile").applyInArrow(
            lambda tile: tile_fn(tile, similarity), schema
        )


def _find_candidates(
    docs: DataFrame, nodes: DataFrame, similarity: Similarity, cell_shingles: int
) -> _Candidates:
    entries = F.arrays_zip(
        F.col("prefixes")[0].alias("key"), F.col("reaches").alias("reach")
    )
    postings = nodes.select("node", "size", "typicality", F.inline(entries))
    key_stats = postings.groupBy("key").agg(
        F.count("*").alias("holders"),
        F.min("size").alias("smallest"),
        F.max("reach").alias("farthest"),
        F.max("typicality").alias("appeal"),
        F.max_by("node", "typicality").alias("host"),
    )
    shared_postings = postings.join(
        materialize(key_stats.filter("holders > 1"), "keys"), "key"
    )
    most_typical_node = F.max(F.struct("appeal", "host"))["host"]
    assignments = materialize(
        shared_postings.filter("smallest <= reach AND size <= farthest")
        .groupBy("node", "size")
        .agg(
            most_typical_node.alias("home"),
            F.collect_list(F.struct("key", "reach")).alias("meets"),
        )
        .join(
            nodes.select(
                "node", F.struct("first.doc_id", "first.text_hash").alias("id")
            ),
            "node",
        ),
        "homes",
    )

    def compute_shingles(texts: pa.Array) -> pa.Array:
        return to_list_array(
            [similarity.shingles(text).view(np.int64) for text in texts.to_pylist()]
        )

    # Shingle sets are larger than their texts, so they were not persisted. Recompute them for the candidates only.
    texts = (
        docs.select(
            identity().alias("id"), text_or_empty().cast("binary").alias("text")
        )
        .join(
            broadcast_if_small(assignments.select("id", "node"), assignments.count()),
            "id",
        )
        .groupBy("node")
        .agg(F.first("text").alias("text"))
    )
    records = (
        _assign_cells(assignments, assignments, cell_shingles)
        .join(
            nodes.select(
                "node", "copies", "prefixes", F.col("reaches")[0].alias("reach")
            ),
            "node",
        )
        .join(texts, "node")
        .withColumn(
            "shingles",
            apply_in_blocks(compute_shingles, F.col("text"), "array<bigint>"),
        )
    )
    return _Candidates(
        materialize(records.drop("id", "text"), "candidates"), similarity, cell_shingles
    )


def _assign_cells(df: DataFrame, nodes: DataFrame, cell_shingles: int) -> DataFrame:
    """Add a ``part`` salt so that each (``home``, ``part``) cell holds at most about ``cell_shingles`` shingles."""
    weight = F.least(F.greatest("size", F.lit(_MIN_NODE_WEIGHT)), F.lit(cell_shingles))
    oversized = (
        nodes.groupBy("home")
        .agg(F.ceil(F.sum(weight) / cell_shingles).alias("parts"))
        .filter("parts > 1")
    )
    salt = F.pmod(F.xxhash64("node"), F.coalesce("parts", F.lit(1)))
    return (
        df.join(materialize(oversized, "crowded-homes"), "home", "left")
        .withColumn("part", salt)
        .drop("parts")
    )


def _explode_postings(nodes: DataFrame) -> DataFrame:
    return nodes.select("node", "label", "size", "home", "part", F.inline("meets"))


def _cell_key() -> Column:
    return F.struct("home", "part")


def _representative_sort_key() -> Column:
    """Return the sort key for rows in a component. The row that sorts first is kept."""
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash", "row"
    )
