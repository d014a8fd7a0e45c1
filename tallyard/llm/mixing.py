"""Weighted source mixing with hierarchical token budgets, using native DataFrame operations.

Documents are grouped into the leaves of a hierarchy such as domain, language, source. Each node splits its budget
among its children by weight. A child's shortfall is redistributed to its siblings, and is only passed up a level
once all siblings are at capacity. Each leaf then samples its documents in epochs, with a different seeded order
per epoch, until its budget is met.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.llm.corpus import (
    ASCII_SPACES,
    broadcast_if_small,
    unique_column_name,
    text_or_empty,
)
from tallyard.operators.frames import lookup
from tallyard.sources.scratch import materialize


@dataclass(frozen=True)
class Level:
    """A level of the hierarchy: the column that identifies its nodes, and their weights relative to their siblings.

    ``weights`` maps values to weights, or is an expression over the columns of this level and those above it.
    Nodes without a weight, including the node for null values, default to ``otherwise``. A weight of zero
    or less excludes the node.
    """

    column: str
    weights: Mapping[str | None, float] | Column = field(default_factory=dict)
    otherwise: float = 1.0

    def weight(self) -> Column:
        weight_col = (
            self.weights
            if isinstance(self.weights, Column)
            else lookup(F.col(self.column), self.weights)
        )
        return F.coalesce(weight_col.cast("double"), F.lit(float(self.otherwise)))


@dataclass(frozen=True)
class Recipe:
    """Mixture settings: sample ``total_tokens`` (if unset, a ``share`` of all tokens), up to ``max_epochs`` per leaf."""

    levels: Sequence[Level]
    total_tokens: int | None = None
    share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not self.levels
            or min(self.total_tokens or 0, self.share, self.max_epochs) < 0
        ):
            raise ValueError(
                "A recipe needs at least one level, and no negative amounts"
            )

    def path(self) -> Column:
        """Return a document's leaf path as an array, which works as a join key even when it contains nulls."""
        return F.array(*(F.col(level.column).cast("string") for level in self.levels))

    def draw(self, row_hash: Column, epoch: Column) -> Column:
        """Return a document's seeded pseudorandom sort key for an epoch, from 0 to 2**63."""
        return F.shiftrightunsigned(F.xxhash64(F.lit(self.seed), epoch, row_hash), 1)


def word_count() -> Column:
    """Count the words in a document, as a proxy for its token count before tokenization."""
    return F.regexp_count(text_or_empty(), F.lit(f"[^{ASCII_SPACES}]+")).cast("bigint")


def mix_sources(
    docs: DataFrame, recipe: Recipe, tokens: Column | None = None
) -> DataFrame:
    """Return the sampled documents with all their columns, once per zero-based ``epoch`` in which they are sampled.

    ``tokens`` is a document's token count and defaults to its word count. Documents are never truncated, so a leaf
    can exceed its budget by less than its last document. Sampling depends on the seed, ids and texts, not on
    partitioning.

    Null is a valid domain, language or source. Null or negative token counts are treated as 0; such documents are
    still sampled by sort key, unless their leaf has no tokens at all. Rows with the same id and text are sampled
    together. An existing ``epoch`` column is overwritten, and empty input produces empty output.
    """
    cost = F.greatest(
        (word_count() if tokens is None else tokens).cast("bigint"), F.lit(0)
    )
    row_hash = F.xxhash64("doc_id", "text")
    costs = materialize(
        docs.select(
            recipe.path().alias("path"), row_hash.alias("hash"), cost.alias("tokens")
        ),
        "costs",
    )
    leaf_totals = costs.groupBy("path").agg(
        F.sum("tokens").alias("supply"), F.count("*").alias("n_docs")
    )
    leaves = materialize(leaf_totals, "leaves")
    n_leaves = leaves.count()
    plan = materialize(
        _with_epoch_cutoffs(
            costs, allocate_leaf_budgets(leaves, recipe), recipe, n_leaves
        ),
        "mixture",
    )

    path_col = unique_column_name(docs, "path")
    quota_col = unique_column_name(docs, "quota")
    quotas = plan.select(
        F.col("path").alias(path_col), F.struct("whole_epochs", "cut").alias(quota_col)
    )
    whole_epochs = F.col(quota_col)["whole_epochs"]
    n_copies = whole_epochs + F.when(
        recipe.draw(row_hash, whole_epochs) <= F.col(quota_col)["cut"], 1
    ).otherwise(0)
    return (
        docs.withColumn(path_col, recipe.path())
        .join(broadcast_if_small(quotas, n_leaves), path_col)
        .withColumn(
            "epoch", F.explode(F.when(n_copies > 0, F.sequence(F.lit(0), n_copies - 1)))
        )
        .drop(path_col, quota_col)
    )


def allocate_leaf_budgets(leaves: DataFrame, recipe: Recipe) -> DataFrame:
    """Add a ``budget`` to each leaf from its ``path`` and token ``supply``, dropping leaves that cannot contribute.

    Budgets are integers that sum to the recipe's total or the leaves' combined capacity, whichever is smaller.
    """
    with_levels = leaves.select(
        F.struct("path", "supply").alias("_leaf"),
        *(
            F.col("path")[depth].alias(level.column)
            for depth, level in enumerate(recipe.levels)
        ),
    )
    eligible_leaves = (
        with_levels.select(
            "_leaf.*",
            F.array(*(level.weight() for level in recipe.levels)).alias("weights"),
        )
        .withColumn("capacity", F.floor(F.col("supply") * recipe.max_epochs))
        .filter((F.array_min("weights") > 0) & (F.col("capacity") > 0))
    )
    total_budget = F.coalesce(
        F.lit(recipe.total_tokens),
        F.round(F.sum("supply") * recipe.share).cast("bigint"),
    )
    budgets = leaves.groupBy(F.slice("path", 1, 0).alias("path")).agg(
        total_budget.alias("budget")
    )
    for depth in range(len(recipe.levels)):
        nodes = eligible_leaves.groupBy(
            F.slice("path", 1, depth + 1).alias("path")
        ).agg(
            F.sum("capacity").alias("capacity"),
            F.max(F.col("weights")[depth]).alias("weight"),
        )
        children = nodes.withColumn("parent", F.slice("path", 1, depth))
        budgets = _split_parent_budget(
            children.join(budgets.withColumnRenamed("path", "parent"), "parent")
        )
    return leaves.join(budgets, "path")


def _split_parent_budget(children: DataFrame) -> DataFrame:
    """Split each parent's ``budget`` among its children with the water-filling algorithm.

    Children saturate in order of capacity per weight. For each child, compute the fill level assuming that all
    earlier children are saturated and the rest share the remaining budget. The maximum is the actual fill level.
    """
    sibling_window = Window.partitionBy("parent").orderBy(
        F.col("capacity") / F.col("weight"), "path"
    )
    running_window = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    reverse_window = Window.partitionBy("parent").orderBy(
        (F.col("capacity") / F.col("weight")).desc(), F.desc("path")
    )

    remaining_budget = (
        F.col("budget") - F.sum("capacity").over(running_window) + F.col("capacity")
    )
    fill_levels = children.withColumn(
        "level", remaining_budget / F.sum("weight").over(reverse_window)
    )
    shares = fill_levels.withColumn(
        "share", F.least("capacity", F.col("weight") * F.max("level").over(full_window))
    )
    # Rounding the running total rather than each share keeps the sum exact.
    rounded = shares.withColumn(
        "reached", F.round(F.sum("share").over(running_window)).cast("bigint")
    )
    return rounded.select(
        "path",
        (F.col("reached") - F.lag("reached", 1, 0).over(sibling_window)).alias(
            "budget"
        ),
    )


def _with_epoch_cutoffs(
    costs: DataFrame, budgets: DataFrame, recipe: Recipe, n_leaves: int
) -> DataFrame:
    """Add each leaf's ``whole_epochs`` and ``cut``, the sort key cutoff of its partial epoch (null if it has none).

    To avoid sorting a whole leaf, its n documents are aggregated into about sqrt(n) buckets by sort key range.
    Only the bucket in which the budget runs out is searched for the exact cutoff.
    """
    epoch_cols = {
        "whole_epochs": F.expr("budget div supply"),
        "wanted": F.col("budget") % F.col("supply"),
    }
    plan = materialize(budgets.withColumns(epoch_cols), "budgets")
    bucketed = (
        costs.join(broadcast_if_small(plan.filter("wanted > 0"), n_leaves), "path")
        .withColumn("draw", recipe.draw(F.col("hash"), F.col("whole_epochs")))
        .withColumn("slice", F.floor(F.col("draw") / 2.0**63 * F.sqrt("n_docs")))
    )
    cutoff_buckets = materialize(_find_budget_cutoff(bucketed, "slice"), "last-slices")
    candidates = bucketed.drop("wanted").join(
        broadcast_if_small(cutoff_buckets, n_leaves), ["path", "slice"]
    )
    return plan.join(
        _find_budget_cutoff(candidates, "draw").select(
            "path", F.col("draw").alias("cut")
        ),
        "path",
        "left",
    )


def _find_budget_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """Find each leaf's ``order_col`` value where cumulative tokens reach ``wanted``, and the budget left before it."""
    totals = df.groupBy("path", "wanted", order_col).agg(
        F.sum("tokens").alias("tokens")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("path").orderBy(order_col)
    ) - F.col("tokens")
    remaining = totals.withColumn("wanted", F.col("wanted") - preceding_tokens)
    return remaining.filter(F.col("wanted").between(1, F.col("tokens"))).select(
        "path", order_col, "wanted"
    )
