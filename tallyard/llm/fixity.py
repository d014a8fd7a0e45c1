"""Audit a replica of a WARC archive against the original using Merkle trees.

Each file has its own tree. A leaf hashes, in order, the records that start in one offset range; an internal node
hashes consecutive child nodes; the root covers every byte of the file. Leaves use fixed byte ranges rather than
record counts, so local corruption does not affect other leaves. An audit compares roots and descends only into
mismatched nodes, so join sizes scale with the amount of corruption rather than the size of the archive.
"""

import json
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.llm.corpus import broadcast_if_small
from tallyard.llm.warc import scan_warc
from tallyard.sources.files import SharedPath
from tallyard.sources.scratch import materialize, new_scratch_path


@dataclass(frozen=True)
class TreeShape:
    """Bytes per leaf, children per internal node, and root level. The root is not limited by ``fan_out``."""

    leaf_bytes: int = 64 << 10
    fan_out: int = 32
    height: int = 3


@dataclass(frozen=True)
class MerkleTrees:
    """An archive's ``spans``, each with its leaf as ``parent``, and its ``nodes``, keyed by ``file, level, place``."""

    spans: DataFrame
    nodes: DataFrame
    shape: TreeShape

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "MerkleTrees":
        shape = TreeShape(
            **json.loads((SharedPath(spark, folder) / "shape.json").read_text())
        )
        return cls(
            spark.read.parquet(f"{folder}/spans"),
            spark.read.parquet(f"{folder}/nodes"),
            shape,
        )

    def level(self, level: int) -> DataFrame:
        return self.nodes.filter(F.col("level") == level)

    def roots(self) -> DataFrame:
        """Return the ``root`` digest, ``n_spans`` and ``n_bytes`` of each ``file``."""
        return self.level(self.shape.height).select(
            "file", F.col("sha256").alias("root"), "n_spans", "n_bytes"
        )


def build_trees(
    spark: SparkSession,
    archive_path: str,
    folder: str | None = None,
    shape: TreeShape = TreeShape(),
) -> MerkleTrees:
    """Scan an archive once and write its Merkle trees. Pass a new ``folder`` to persist them for later audits."""
    folder = folder or new_scratch_path(spark, "merkle-trees")
    leaf_index = F.expr(f"offset div {shape.leaf_bytes}")
    scan_warc(spark, archive_path).withColumn("parent", leaf_index).write.parquet(
        f"{folder}/spans"
    )

    spans = spark.read.parquet(f"{folder}/spans")
    nodes = spans.withColumns(
        {"place": F.col("offset"), "n_spans": F.lit(1), "n_bytes": F.col("length")}
    )
    levels = []
    for level in range(shape.height + 1):
        parent = (
            F.expr(f"place div {shape.fan_out}")
            if level + 1 < shape.height
            else F.lit(0).cast("bigint")
        )
        nodes = (
            nodes.groupBy("file", F.col("parent").alias("place"))
            .agg(
                _hash_children(level).alias("sha256"),
                *(F.sum(c).alias(c) for c in ("n_spans", "n_bytes")),
            )
            .withColumns({"level": F.lit(level), "parent": parent})
        )
        levels.append(nodes)
    reduce(DataFrame.unionByName, levels).write.parquet(f"{folder}/nodes")
    (SharedPath(spark, folder) / "shape.json").create(json.dumps(asdict(shape)))
    return MerkleTrees.open(spark, folder)


def audit_replica(original: MerkleTrees, replica: MerkleTrees) -> DataFrame:
    """Return the differences as ``file, finding, record_id, url, offset, length, replica_offset, replica_length``.

    A record is ``missing`` if the replica has no readable record with its id, ``altered`` if its bytes differ,
    ``moved`` if only its offset differs, and ``unexpected`` if it exists only in the replica. Bytes that do not parse
    as a record and exist on only one side are ``unreadable``. An absent or empty file is treated as having no records.
    Identical archives, including empty ones, produce no rows.
    """
    leaves, n_leaves = find_differing_leaves(original, replica)
    original_spans, replica_spans = (
        _select_children(trees.spans, leaves, n_leaves) for trees in (original, replica)
    )
    join_keys = ["file", "offset", "sha256"]
    expected = _key_spans_by_record(
        original_spans.join(replica_spans, join_keys, "left_anti"), "expected"
    )
    found = _key_spans_by_record(
        replica_spans.join(original_spans, join_keys, "left_anti"), "found"
    )
    # Zip the two sides within each group, since a join would fan out on duplicate record ids.
    pairs = (
        expected.unionByName(found, allowMissingColumns=True)
        .groupBy("file", "record_id", "unreadable_at")
        .agg(
            *(
                F.sort_array(F.collect_list(side)).alias(side)
                for side in ("expected", "found")
            )
        )
        .select("file", "record_id", F.inline(F.arrays_zip("expected", "found")))
    )
    finding = (
        F.when(F.col("record_id").isNull(), "unreadable")
        .when(F.col("found").isNull(), "missing")
        .when(F.col("expected").isNull(), "unexpected")
        .when(F.col("expected.sha256") != F.col("found.sha256"), "altered")
        .otherwise("moved")
    )
    return pairs.select(
        "file",
        finding.alias("finding"),
        "record_id",
        F.coalesce("expected.url", "found.url").alias("url"),
        "expected.offset",
        "expected.length",
        F.col("found.offset").alias("replica_offset"),
        F.col("found.length").alias("replica_length"),
    )


def find_differing_leaves(
    original: MerkleTrees, replica: MerkleTrees
) -> tuple[DataFrame, int]:
    """Compare the trees top-down and return the mismatched leaves (``file``, ``place``) and their count."""
    if original.shape != replica.shape:
        raise ValueError("Only trees of the same shape can be compared")
    mismatches, n_mismatches = None, 0
    for level in range(original.shape.height, -1, -1):
        original_nodes, replica_nodes = (
            (
                trees.level(level)
                if mismatches is None
                else _select_children(trees.level(level), mismatches, n_mismatches)
            )
            for trees in (original, replica)
        )
        is_match = (F.count("*") == 2) & (F.min("sha256") == F.max("sha256"))
        compared = (
            original_nodes.unionByName(replica_nodes)
            .groupBy("file", "place")
            .agg(is_match.alias("agree"))
        )
        mismatches = materialize(
            compared.filter("NOT agree").drop("agree"), "suspect-nodes"
        )
        if not (n_mismatches := mismatches.count()):
            break
    return mismatches, n_mismatches


def _hash_children(level: int) -> Column:
    """Hash a node's children, including the level and child positions so one node cannot be mistaken for another."""
    children = F.sort_array(F.collect_list(F.struct("place", "sha256")))
    serialized = F.transform(
        children, lambda child: F.concat_ws(":", child["place"], child["sha256"])
    )
    return F.sha2(F.concat_ws(" ", F.lit(level), serialized), 256)


def _select_children(df: DataFrame, nodes: DataFrame, n_nodes: int) -> DataFrame:
    parents = broadcast_if_small(nodes.withColumnRenamed("place", "parent"), n_nodes)
    return df.join(parents, ["file", "parent"], "left_semi")


def _key_spans_by_record(spans: DataFrame, side: str) -> DataFrame:
    unreadable_at = F.when(F.col("record_id").isNull(), F.col("offset")).alias(
        "unreadable_at"
    )
    return spans.select(
        "file",
        "record_id",
        unreadable_at,
        F.struct("offset", "length", "sha256", "url").alias(side),
    )
