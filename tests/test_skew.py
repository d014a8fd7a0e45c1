"""Test that a hot key with a third of the rows is spread across tasks without changing the results."""

import pytest
from pyspark.sql import functions as F

from tallyard.operators.frames import create_small_df
from tallyard.operators.skew import (
    HotKeys,
    find_hot_keys,
    key_range_predicate,
    lookup_join,
    filter_by_batch_keys,
)
from tallyard.plans.risk import labels
from tallyard.sources.scratch import materialize
from tallyard.streaming.copies import deduplicate_stream
from tests.plan_checks import get_physical_plan, get_shuffle_partitionings
from tests.tables import make_messy_tables, write_source

pytestmark = pytest.mark.usefixtures("as_if_large")

N_ROWS = 120_000


def make_skewed_facts(spark, hot_key):
    key = F.when(F.col("id") % 3 == 0, F.lit(hot_key)).otherwise(F.col("id") % 5000)
    return spark.range(N_ROWS, numPartitions=16).select(key.alias("key"), "id")


def max_partition_share(df):
    return (
        max(n for _, n in df.groupBy(F.spark_partition_id()).count().collect()) / N_ROWS
    )


@pytest.fixture
def lookup(spark):
    return (
        spark.range(0, 9000, 2)
        .groupBy((F.col("id") % 4500).alias("key"))
        .agg(F.sum("id").alias("value"))
    )


@pytest.mark.parametrize("hot_key", [8, 9, None], ids=["matched", "unmatched", "null"])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, lookup, hot_key, how):
    facts_df = make_skewed_facts(spark, hot_key)
    assert find_hot_keys(facts_df, "key").values == (hot_key,)
    salted_df = lookup_join(facts_df, lookup, "key", how)
    unsalted_df = facts_df.join(lookup, "key", how)
    assert salted_df.columns == unsalted_df.columns
    assert (
        salted_df.exceptAll(unsalted_df)
        .union(unsalted_df.exceptAll(salted_df))
        .isEmpty()
    )


@pytest.mark.parametrize("hot_key", [8, None])
@pytest.mark.parametrize(
    "columns", [["key", "id"], ["key"]], ids=["distinct rows", "exact copies"]
)
def test_hot_key_is_spread_across_partitions(spark, lookup, hot_key, columns):
    facts_df = make_skewed_facts(spark, hot_key).select(*columns)
    lookup_predicate = F.coalesce("value", F.lit(0)) >= 0
    assert (
        max_partition_share(
            facts_df.join(lookup, "key", "left").filter(lookup_predicate)
        )
        > 0.4
    )
    assert (
        max_partition_share(
            lookup_join(facts_df, lookup, "key", "left").filter(lookup_predicate)
        )
        < 0.25
    )


def test_duplicates_in_single_file_are_spread_across_partitions(spark, lookup):
    facts_df = materialize(
        make_skewed_facts(spark, 8).select("key").coalesce(1), "copies"
    )
    assert max_partition_share(lookup_join(facts_df, lookup, "key")) < 0.25


def test_stream_is_partially_deduplicated_before_shuffle(spark):
    plan = get_physical_plan(deduplicate_stream(spark.range(5)))
    assert plan.index("Exchange") < plan.index("MapInArrow")
    df = spark.range(N_ROWS, numPartitions=2).select(
        F.when(F.col("id") % 3 == 0, F.col("id") % 2).alias("x")
    )
    assert sorted(deduplicate_stream(df).collect(), key=str) == [(0,), (1,), (None,)]


def test_uniform_keys_add_no_extra_shuffle(spark, lookup):
    facts_df = spark.range(N_ROWS).select((F.col("id") % 5000).alias("key"))
    assert find_hot_keys(facts_df, "key") == HotKeys()
    assert get_shuffle_partitionings(
        lookup_join(facts_df, lookup, "key")
    ) == get_shuffle_partitionings(facts_df.join(lookup, "key"))


@pytest.mark.parametrize("batch_size, is_broadcast", [(10, True), (10**9, False)])
def test_batch_is_broadcast_only_when_known_to_be_small(
    spark, lookup, batch_size, is_broadcast
):
    batch_df = spark.range(10).select((F.col("id") % 5).alias("key"))
    matched_df = filter_by_batch_keys(lookup, batch_df, "key", batch_size)
    assert ("BroadcastHashJoin" in get_physical_plan(matched_df)) is is_broadcast
    assert sorted(row["key"] for row in matched_df.collect()) == [0, 2, 4]


@pytest.fixture(scope="module")
def hot_source(tmp_path_factory):
    """Write messy tables in which one purchase order and one inventory ID are frequent enough to trigger salting."""
    tables = make_messy_tables(seed=2)
    dates = ("2025-01-01", "2025-01-09", "2025-02-01")
    tables["vendor_invoice"] += [
        (1, "Acme", n % 2 * 7 or None, n, n % 700, 1 + n % 9, *dates)
        for n in range(24_000)
    ]
    tables["purchases"] += [
        (7, f"X{n}", "Acme", n, f"Tied {n}", 1, 1, 1, *dates[:2]) for n in range(12_000)
    ]
    tables["begin_inventory"] += [
        ("S0-0", n % 30, f"Tied {n}", n % 11) for n in range(12_000)
    ]
    return write_source(tmp_path_factory.mktemp("hot"), **tables)


def test_batch_key_ranges_are_pushed_down_to_sorted_table(spark):
    sorted_df = materialize(spark.range(100_000), "sorted")
    batch_df = create_small_df(
        spark, [(7,), (None,), (99_000,), (99_010,)], "id bigint"
    )
    filtered_df = sorted_df.filter(key_range_predicate(batch_df, "id"))
    assert (
        filtered_df.count() == 12
        and "PushedFilters: [Or(And(GreaterThanOrEqual(id,7)"
        in get_physical_plan(filtered_df)
    )
    assert sorted_df.filter(
        key_range_predicate(batch_df.filter("id IS NULL"), "id")
    ).isEmpty()
