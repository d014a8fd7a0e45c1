"""Exact deduplication using an extendible hash index. Keys are compared byte for byte, never by hash alone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.llm.corpus import (
    ASCII_SPACES,
    identity,
    filter_kept_documents,
    text_or_empty,
)
from tallyard.llm.hash_index import BUCKET_BYTES, HashIndex, index_rows
from tallyard.sources.scratch import new_scratch_path, materialize_and_clean_up


def text_without_whitespace() -> Column:
    """Return the document text with all ASCII whitespace removed."""
    return F.regexp_replace(text_or_empty(), f"[{ASCII_SPACES}]+", "")


def find_exact_duplicates(
    docs: DataFrame,
    key: Column | None = None,
    index_folder: str | None = None,
    earlier_index: str | None = None,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Flag exact duplicates, returning ``doc_id, keep_id, group_size, kept, text_sha256, text_hash`` per input row.

    Documents are grouped by ``key``, which defaults to the text without whitespace; ``text_sha256`` is its digest.
    Each group keeps the longest document by code point count, with ties broken by smallest id.

    Pass a new ``index_folder`` to persist the index. When it is passed as ``earlier_index`` to a later call,
    previously kept documents take precedence over all new ones, and group sizes include both old and new rows.

    Null texts and keys are treated as empty, and all empty keys are equal. Null ids sort last. Duplicate rows all
    count towards the group size, and only one row per group is ``kept``. Texts are compared in full regardless of
    length. Other columns are ignored, and empty input yields empty output.
    """
    spark = docs.sparkSession
    keyed_df = docs.select(
        identity().alias("member"),
        F.coalesce(
            (text_without_whitespace() if key is None else key).cast("binary"),
            F.lit(b""),
        ).alias("key"),
        F.length(text_or_empty()).cast("bigint").alias("priority"),
        F.col("doc_id").cast("bigint").alias("keep_id"),
    )
    existing_index = HashIndex.open(spark, earlier_index) if earlier_index else None
    return index_rows(
        keyed_df,
        index_folder or new_scratch_path(spark, "index"),
        existing_index,
        bucket_bytes,
    ).select(
        "member.doc_id",
        "keep_id",
        F.col("size").alias("group_size"),
        F.col("leads").alias("kept"),
        F.col("sha256").alias("text_sha256"),
        "member.text_hash",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Drop the duplicates flagged by ``find_exact_duplicates``, preserving all input columns."""
    return filter_kept_documents(
        docs,
        materialize_and_clean_up(
            docs.sparkSession, lambda: find_exact_duplicates(docs), "exact-duplicates"
        ),
    )
