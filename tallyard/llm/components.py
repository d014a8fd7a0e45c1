"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.sources.scratch import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK, seed: int = 0
) -> DataFrame:
    """Assign each ``node`` in the ``(a, b)`` edge list a ``label``, which is a representative node of its component.

    Each iteration relabels every node with its lowest-hash neighbour, which shrinks even a long chain by a
    constant factor. Once at most ``edges_per_task`` edges remain, they are processed in a single task. Every
    iteration is materialised, as are both sides of each join, so adaptive query execution can split skewed keys.
    Nodes that have only self-loops are excluded.
    """
    canonical_edges = edges.filter(F.col("a") != F.col("b")).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    edges = materialize(canonical_edges.distinct(), "edges")
    if edges.count() <= edges_per_task:
        return materialize(
            edges.coalesce(1).mapInArrow(
                _find_local_components, "node bigint, label bigint"
            ),
            "components",
        )

    def hash_node(column: str) -> Column:
        return F.xxhash64(F.lit(seed), column)

    min_hash_node = F.when(hash_node("a") < hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates = edges.select(
        min_hash_node.alias("offer"), F.explode(F.array("a", "b")).alias("node")
    )
    labels = materialize(
        candidates.groupBy("node").agg(
            F.min_by("offer", hash_node("offer")).alias("label")
        ),
        "names",
    )
    contracted_labels = connected_components(
        relabel_nodes(relabel_nodes(edges, "a", labels), "b", labels),
        edges_per_task,
        seed + 1,
    )
    return materialize(relabel_nodes(labels, "label", contracted_labels), "components")


def relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the node ids in a column with their labels, leaving unlabelled nodes unchanged."""
    joined_df = df.join(
        labels.select(F.col("node").alias(column), F.col("label").alias("_label")),
        column,
        "left",
    )
    return joined_df.withColumn(column, F.coalesce("_label", column)).drop("_label")


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if not (edge_batches := list(batches)):
        return
    edges = pa.concat_batches(edge_batches)
    nodes, node_indices = np.unique(
        np.concatenate([edges["a"], edges["b"]]), return_inverse=True
    )
    endpoints = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    yield pa.record_batch({"node": nodes, "label": nodes[roots]})
