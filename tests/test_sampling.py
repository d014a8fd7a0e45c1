from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyard.operators.frames import create_small_df
from tallyard.operators.sampling import (
    ROW_ID,
    hold_out,
    sample_exactly,
    with_copy_ids,
    with_folds,
    with_row_id,
)
from tests.plan_checks import get_shuffle_partitionings


def population(spark, n_rows):
    return with_row_id(
        spark.range(n_rows).withColumn("label", (F.col("id") % 4 == 0).cast("int")),
        ["id"],
    )


def ids(df):
    return {row["id"] for row in df.collect()}


@pytest.mark.parametrize(
    "n, share, n_test",
    [(0, 0.2, 0), (1, 0.2, 1), (15, 0.2, 3), (100, 0.07, 7), (50_001, 0.2, 10_001)],
)
def test_holdout_size_is_rounded_up_exactly(spark, n, share, n_test):
    split = hold_out(population(spark, n), share)
    assert (
        (split.n_test, split.n_train)
        == (split.test.count(), split.train.count())
        == (n_test, n - n_test)
    )


@pytest.mark.parametrize("n, expected", [(7, {0: 1, 1: 0}), (1_010, {0: 151, 1: 51})])
def test_stratified_holdout_sizes_are_rounded_to_nearest(spark, n, expected):
    split = hold_out(population(spark, n), stratify="label")
    assert split.test_sizes == expected
    assert Counter(row["label"] for row in split.test.collect()) == Counter(expected)


def test_split_depends_on_seed_but_not_partitioning(spark):
    df = population(spark, 3_000)
    holdout_ids = ids(hold_out(df).test)
    assert holdout_ids == ids(hold_out(df.orderBy(F.desc("id")).repartition(7)).test)
    assert len(holdout_ids & ids(hold_out(df, seed=1).test)) == pytest.approx(
        120, abs=40
    )
    assert sum(holdout_ids) / len(holdout_ids) == pytest.approx(1_500, abs=120)


def test_split_does_not_shuffle(spark):
    assert (
        get_shuffle_partitionings(
            hold_out(population(spark, 100), stratify="label").rows
        )
        == []
    )


@pytest.mark.parametrize("share", [0, 1, -0.1])
def test_out_of_range_holdout_fraction_raises(spark, share):
    with pytest.raises(ValueError):
        hold_out(population(spark, 5), share)


def test_fold_sizes_are_balanced_within_each_class(spark):
    folds_df = with_folds(
        hold_out(population(spark, 1_254), stratify="label").train, 5, stratify="label"
    )
    sizes = Counter((row["label"], row["fold"]) for row in folds_df.collect())
    assert sorted(sizes[0, fold] for fold in range(5)) == [150, 150, 150, 151, 151]
    assert sorted(sizes[1, fold] for fold in range(5)) == [50, 50, 50, 50, 51]


def test_sample_includes_all_rows_of_small_stratum(spark):
    sample_df = sample_exactly(population(spark, 400), 150, stratify="label")
    assert Counter(
        (row["label"], row["population"]) for row in sample_df.collect()
    ) == {(0, 300): 150, (1, 100): 100}


def test_row_ids_distinguish_null_positions(spark):
    df = create_small_df(
        spark,
        [("x", None), (None, "x"), ("x", ""), ("", "x"), (None, None)],
        "a string, b string",
    )
    assert with_row_id(df, ["a", "b"]).select(ROW_ID).distinct().count() == 5


def test_duplicates_get_unique_ids_and_large_groups_span_partitions(spark):
    value = (
        F.when(F.col("id") < 40_000, None)
        .when(F.col("id") < 44_096, -1)
        .otherwise(F.col("id") % 50)
    )
    df = spark.range(45_000).select(value.alias("x"))
    with_ids_df = with_copy_ids(df)
    assert dict(with_ids_df.groupBy("x").count().collect()) == dict(
        df.groupBy("x").count().collect()
    )
    assert with_ids_df.select(ROW_ID).distinct().count() == 45_000
    assert (
        with_ids_df.filter("x IS NULL")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 1
    )
    assert hold_out(with_ids_df).test.filter("x IS NULL").count() == pytest.approx(
        8_000, abs=150
    )
