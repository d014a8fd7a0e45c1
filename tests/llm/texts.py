"""Helpers for building small synthetic document datasets."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.operators.frames import create_small_df

# Names that collide with the operators' own columns, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "hash",
    "size",
    "label",
    "path",
    "score",
    "kept",
    "ids",
    "_record0",
    "_identity0",
    "a.b",
)


def make_random_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(100_000)}" for _ in range(n_words))


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to expose column name collisions in operators."""
    df = create_small_df(spark, list(rows), schema).repartition(
        3, "doc_id" if "doc_id" in schema else "text"
    )
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})
