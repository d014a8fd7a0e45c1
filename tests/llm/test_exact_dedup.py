import hashlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tallyard.llm import plain_sql
from tallyard.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tallyard.llm.hash_index import Directory, HashIndex, index_rows
from tallyard.llm.queries import duplicate_groups
from tests.llm.compare import assert_matches_sql
from tests.llm.texts import documents, make_random_text

LONG_TEXT = make_random_text(0, 400_000)
EDGE_CASE_ROWS = [
    *[(1, "a b"), (2, "a\t\n b"), (3, " ab\x0b\x0c"), (4, "a\u00a0b"), (5, "A b")],
    *[
        (6, None),
        (7, ""),
        (8, " \r"),
        (9, "twice"),
        (9, "twice"),
        (None, "twice"),
        (None, "nameless"),
    ],
    *[(10, LONG_TEXT), (11, LONG_TEXT + " "), (12, LONG_TEXT + "!")],
]


def test_keeps_longest_duplicate_and_breaks_ties_by_id(spark):
    actual = find_exact_duplicates(documents(spark, EDGE_CASE_ROWS)).collect()
    assert Counter(tuple(row[:4]) for row in actual) == Counter(
        [
            (1, 2, 3, False),
            (2, 2, 3, True),
            (3, 2, 3, False),
            (4, 4, 1, True),
            (5, 5, 1, True),
        ]
        + [
            (6, 8, 3, False),
            (7, 8, 3, False),
            (8, 8, 3, True),
            (9, 9, 3, True),
            (9, 9, 3, False),
        ]
        + [
            (None, 9, 3, False),
            (None, None, 1, True),
            (10, 11, 2, False),
            (11, 11, 2, True),
            (12, 12, 1, True),
        ]
    )
    digests = {row.doc_id: row.text_sha256 for row in actual}
    assert (digests[3], digests[6]) == (
        hashlib.sha256(b"ab").hexdigest(),
        hashlib.sha256().hexdigest(),
    )


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [2, 4, 5, 8, 9, None, 11, 12]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).count() == 0


def test_directory_doubles_only_when_splitting_bucket_at_global_depth():
    grown_once = Directory(np.zeros(1, int)).grown(
        np.array([5, 5, 0, 1, 1, 1, 1, 1]), capacity=6
    )
    assert grown_once.local_depths.tolist() == [3, 3, 2, 2, 1, 1, 1, 1]
    assert grown_once.buckets().tolist() == [0, 1, 2, 2, 3, 3, 3, 3]
    grown_twice = grown_once.grown(np.repeat([1, 1, 0, 0, 1, 1, 1, 1], 2), capacity=6)
    assert grown_twice.local_depths.tolist() == [3, 3, 2, 2, 2, 2, 2, 2]


def test_index_compares_key_bytes_under_hash_collisions_and_skew(spark, tmp_path):
    key = (
        F.when(F.col("id") % 3 == 0, "flood")
        .otherwise((F.col("id") % 50).cast("string"))
        .cast("binary")
    )
    input_df = spark.range(600, numPartitions=6).select(
        F.col("id").alias("member"),
        key.alias("key"),
        F.lit(0).alias("priority"),
        F.col("id").alias("keep_id"),
    )
    indexed_df = index_rows(
        input_df,
        str(tmp_path),
        bucket_bytes=2000,
        hash_of=lambda key: F.shiftleft(F.xxhash64(key), 62),
    )

    keys = ["flood" if member % 3 == 0 else member % 50 for member in range(600)]
    expected = [
        (member, keys.index(key), keys.count(key), keys.index(key) == member)
        for member, key in enumerate(keys)
    ]
    assert (
        sorted(
            map(
                tuple, indexed_df.select("member", "keep_id", "size", "leads").collect()
            )
        )
        == expected
    )


def test_incremental_dedup_grows_index_and_prefers_existing_documents(spark, tmp_path):
    old_path = str(tmp_path / "first")
    new_path = str(tmp_path / "second")
    find_exact_duplicates(
        documents(spark, [(n, make_random_text(n, 20)) for n in range(10)]),
        None,
        old_path,
        bucket_bytes=4000,
    )
    new_docs_df = documents(
        spark, [(100 + n, make_random_text(n, 20) + "  ") for n in range(5, 60)]
    )
    actual = find_exact_duplicates(
        new_docs_df, None, new_path, earlier_index=old_path, bucket_bytes=4000
    ).collect()
    assert {
        row.doc_id: (row.keep_id, row.group_size) for row in actual if not row.kept
    } == {100 + n: (n, 2) for n in range(5, 10)}

    index = HashIndex.open(spark, new_path)
    assert index.directory.depth > HashIndex.open(spark, old_path).directory.depth
    page_stats = (
        index.pages.groupBy(F.input_file_name())
        .agg(F.count("*"), F.sum("bytes"))
        .collect()
    )
    assert (
        sum(page[1] for page in page_stats) == 60
        and max(page[2] for page in page_stats) <= 4000
    )


def test_duplicate_groups_match_reference_sql(spark, small_source):
    assert_matches_sql(
        duplicate_groups(spark, small_source), small_source, plain_sql.DUPLICATE_GROUPS
    )
