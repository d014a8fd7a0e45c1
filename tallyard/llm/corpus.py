"""Shared helpers for document tables, which have ``doc_id``, ``text`` and any additional columns."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.sources.scratch import materialize

ASCII_SPACES = r"\x20\x09-\x0D"

_MAX_BROADCAST_ROWS = 500_000


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def identity() -> Column:
    """Build a composite key of ``doc_id`` and ``text_hash`` to distinguish rows with null or duplicate ids."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Generate a temporary column name that does not collide with any existing column."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for name in (f"_{prefix}{suffix}" for suffix in count())
        if name not in existing_names
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, overwriting columns with the same names."""
    temp_col = unique_column_name(df, "record")
    temp_df = df.withColumn(temp_col, struct_col)
    return temp_df.withColumns(
        {
            name: F.col(temp_col)[name]
            for name in temp_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def broadcast_if_small(narrow_df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow table of keys and metrics. Tables above the row limit use a shuffle join."""
    return F.broadcast(narrow_df) if n_rows <= _MAX_BROADCAST_ROWS else narrow_df


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def filter_kept_documents(docs: DataFrame, flags_df: DataFrame) -> DataFrame:
    """Filter documents using ``flags_df``, which has a ``doc_id``, ``text_hash`` and ``kept`` flag per input row.

    Rows with the same id and text are indistinguishable, so if only some are marked as kept, exactly one is returned.
    """
    join_key = unique_column_name(docs, "identity")
    rejected_df = materialize(
        flags_df.groupBy(F.struct("doc_id", "text_hash").alias(join_key))
        .agg(F.bool_or("kept").alias("some_kept"), F.bool_and("kept").alias("all_kept"))
        .filter(~F.col("all_kept")),
        "losers",
    )
    n_rejected, n_partially_kept = rejected_df.agg(
        F.count("*"), F.count_if("some_kept")
    ).first()
    keyed_df = docs.withColumn(join_key, identity())
    result_df = keyed_df.join(
        broadcast_if_small(rejected_df.select(join_key), n_rejected),
        join_key,
        "left_anti",
    )
    if n_partially_kept:
        partially_kept_df = broadcast_if_small(
            rejected_df.filter("some_kept").select(join_key), n_partially_kept
        )
        result_df = result_df.unionByName(
            keyed_df.join(partially_kept_df, join_key, "left_semi").dropDuplicates(
                [join_key]
            )
        )
    return result_df.drop(join_key)
