import math
import random
from collections import Counter
from decimal import Decimal
from itertools import accumulate

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tallyard.errors import TooManyRowsError
from tallyard.operators.curves import ThresholdSweep
from tallyard.operators.frames import collect_small, create_small_df
from tallyard.operators.metrics import (
    select_best_model,
    confusion_counts,
    regression_scores,
    with_classifier_scores,
)
from tallyard.operators.profiling import (
    box_statistics,
    histogram,
    scatter_series,
    value_counts,
)
from tallyard.operators.quantiles import quantiles
from tallyard.operators.ranking import running_totals
from tallyard.operators.scaling import Scaling, balanced_weights
from tallyard.operators.sketches import approximate_distinct, fingerprint, heavy_hitters
from tallyard.operators.statistics import correlations, welch_tests
from tests.compare import assert_same_rows
from tests.plan_checks import assert_scalable_plan

_rng = np.random.default_rng(0)
DISTRIBUTIONS = {
    "one value": [7.0],
    "two values": [1.0, 4.0],
    "heavy tails": _rng.standard_cauchy(20_000).tolist(),
    "a third tied": [5.0] * 7_000 + _rng.normal(5, 1, 14_000).tolist(),
    "narrow and far from zero": (1e15 + _rng.permutation(30_000)).tolist(),
    "around zero": [0.0, -0.0, 5e-324, -5e-324, 1e-300, -1e300, 1e300] * 3,
    "neighbouring floats": [1 + n * 2.0**-52 for n in range(50)] + [1.001],
}
PROBABILITIES = [0, 0.1, 0.25, 0.5, 0.75, 1]


def make_numeric_df(spark, values, data_type="double"):
    return create_small_df(
        spark, [(value,) for value in values], f"x {data_type}"
    ).repartition(5)


class TestQuantiles:
    @pytest.mark.parametrize("name", DISTRIBUTIONS)
    def test_exact_quantiles_match_numpy(self, spark, name):
        actual = quantiles(
            make_numeric_df(spark, [*DISTRIBUTIONS[name], None, math.nan]),
            "x",
            PROBABILITIES,
        )
        assert actual[None] == pytest.approx(
            np.quantile(DISTRIBUTIONS[name], PROBABILITIES), rel=1e-15, abs=0
        )

    @pytest.mark.parametrize(
        "name", ["heavy tails", "a third tied", "narrow and far from zero"]
    )
    def test_approximate_quantiles_are_within_rank_error(self, spark, name):
        values = np.array(DISTRIBUTIONS[name])
        actual = quantiles(
            make_numeric_df(spark, values.tolist()),
            "x",
            PROBABILITIES,
            rank_error=0.001,
        )[None]
        assert actual == sorted(actual)
        for p, value in zip(PROBABILITIES, actual):
            assert (values < value).sum() <= (p + 0.001) * len(values) + 1
            assert (values <= value).sum() >= (p - 0.001) * len(values) - 1

    def test_grouped_quantiles_include_null_group(self, spark):
        df = create_small_df(
            spark, [("a", 1), ("a", 2), (None, 10), ("b", None)], "g string, x int"
        )
        assert quantiles(df, "x", [0.5], "g") == {"a": [1.5], None: [10.0]}


def test_running_totals_accumulate_across_range_partitions(spark, as_if_large):
    rng = random.Random(0)
    amounts = [Decimal(rng.randint(-(10**20), 10**20)) / 100 for _ in range(2_000)]
    levels_df = create_small_df(
        spark, list(enumerate(amounts)), "level int, amount decimal(28,2)"
    )
    result = running_totals(levels_df, F.desc("level"), {"so_far": "amount"})
    assert_scalable_plan(result.rows)
    assert [
        row["so_far"] for row in sorted(result.rows.collect(), reverse=True)
    ] == list(accumulate(amounts[::-1]))
    assert result.totals == {"so_far": sum(amounts)}


def test_collect_small_raises_above_row_limit(spark):
    assert len(collect_small(spark.range(5), 5, "rows")) == 5
    with pytest.raises(TooManyRowsError):
        collect_small(spark.range(6), 5, "rows")


class TestDistributions:
    def test_histogram_assigns_edge_value_to_upper_bin(self, spark):
        # In floating point 0.30 / 0.10 is just under 3, which would put 0.30 one bin too low.
        df = make_numeric_df(
            spark, [Decimal(n) / 10 for n in (0, 3, 3, 7, 10)] + [None], "decimal(18,2)"
        )
        assert [row["n"] for row in histogram(df, "x", 10).collect()] == [
            1,
            0,
            0,
            2,
            0,
            0,
            0,
            1,
            0,
            1,
        ]

    @pytest.mark.parametrize(
        "value, data_type",
        [(2, "bigint"), (2.0, "double"), (Decimal(2), "decimal(18,2)")],
    )
    def test_histogram_pads_range_for_constant_column(self, spark, value, data_type):
        bins = histogram(
            make_numeric_df(spark, [value] * 3, data_type), "x", 2
        ).collect()
        assert bins == [(1, 1.5, 2.0, 0), (2, 2.0, 2.5, 3)]

    def test_value_on_iqr_fence_is_not_an_outlier(self, spark):
        df = make_numeric_df(
            spark, [-20.0, 2.0, 2.0, 3.0, 3.0, 3.0, 4.0, 4.0, 7.0]
        ).withColumn("g", F.lit(1))
        assert box_statistics(df, "x", "g").collect() == [
            (1, 9, 2.0, 3.0, 4.0, 2.0, 7.0, 1)
        ]

    def test_value_counts_skip_nulls(self, spark):
        assert value_counts(
            make_numeric_df(spark, [2, 1, 2, None], "int"), "x"
        ).collect() == [(2, 2), (1, 1)]

    def test_scatter_series_has_one_point_per_row_and_column(self, spark):
        points_df = scatter_series(
            create_small_df(spark, [(1, 2.5, 3)], "a int, b double, c int"),
            ["a", "b"],
            "c",
        )
        assert points_df.collect() == [("a", 1.0, 3.0), ("b", 2.5, 3.0)]


class TestStatistics:
    def test_correlations_use_pairwise_complete_rows(self, spark):
        rows = [(1.0, 1.0, 0.1), (2.0, 3.0, 0.1), (3.0, 2.0, 0.1), (None, 9.0, 5.0)] * 7
        corr_df = correlations(
            create_small_df(spark, rows, "a double, b double, c double").repartition(3),
            ["a", "b", "c"],
        )
        actual = {(a, b): (n, r) for a, b, n, r in corr_df.collect()}
        assert actual["a", "b"] == actual["b", "a"] == (21, pytest.approx(0.5))
        assert actual["a", "c"] == (21, None)
        assert actual["c", "c"] == (28, 1.0)

    def test_welch(self, spark):
        rows = [
            (1, 3, 100, 0.1, 1),
            (1, 5, 101, 0.1, None),
            (0, 0, 0, 0.7, 1),
            (0, 2, 1, 0.7, 2),
        ]
        df = create_small_df(
            spark, rows, "flag int, close int, apart int, constant double, scarce int"
        )
        assert welch_tests(df, df.columns[1:], "flag").collect() == [
            ("close", 2, 2, 4.0, 1.0, 2.1213, 0.1679, False),
            ("apart", 2, 2, 100.5, 0.5, 141.4214, 0.0, True),
            ("constant", 2, 2, 0.1, 0.7, None, None, False),
            ("scarce", 1, 2, 1.0, 1.5, None, None, False),
        ]

    def test_welch_with_unequal_classes_matches_numerical_integration(self, spark):
        flagged = _rng.normal(0.9, 3, 12)
        normal = _rng.normal(0, 1, 40)
        a = flagged.var(ddof=1) / 12
        b = normal.var(ddof=1) / 40
        t_stat = (flagged.mean() - normal.mean()) / math.sqrt(a + b)
        dof = (a + b) ** 2 / (a**2 / 11 + b**2 / 39)
        grid = np.linspace(0, abs(t_stat), 100_001)
        norm_constant = math.exp(
            math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)
        ) / math.sqrt(dof * math.pi)
        density = norm_constant * (1 + grid**2 / dof) ** (-(dof + 1) / 2)
        p_value = 1 - (density[1:] + density[:-1]).sum() * grid[1]
        rows = [(1, x) for x in flagged.tolist()] + [(0, x) for x in normal.tolist()]
        result = welch_tests(
            create_small_df(spark, rows, "flag int, x double"), ["x"], "flag"
        ).first()
        assert (result["t_stat"], result["p_value"]) == (
            round(t_stat, 4),
            round(p_value, 4),
        )

    def test_welch_includes_feature_when_class_is_missing(self, spark):
        df = create_small_df(
            spark,
            [(0, Decimal("1.00")), (0, Decimal("1.01"))],
            "flag int, x decimal(18,2)",
        )
        assert welch_tests(df, ["x"], "flag").collect() == [
            ("x", 0, 2, None, 1.01, None, None, False)
        ]


class TestMetrics:
    @pytest.mark.parametrize(
        "pairs, expected",
        [
            ([(1, 2), (2, 2), (4, 3)], (3, 0.5714, 0.6667, 0.8165, 41.67)),
            ([(0, 1), (2, 2)], (2, 0.5, 0.5, 0.7071, None)),
            ([(2, 1), (2, 3)], (2, None, 1.0, 1.0, 50.0)),
        ],
    )
    def test_regression(self, spark, pairs, expected):
        assert regression_scores(
            create_small_df(spark, pairs, "y int, m double"), "y", ["m"]
        ).first() == ("m", *expected)

    def test_best_model_has_highest_r2_or_lowest_mae(self):
        scores = [
            {"model": "a", "r2": None, "mae": 3.0},
            {"model": "b", "r2": -0.5, "mae": 2.0},
            {"model": "c", "r2": -0.5, "mae": 1.0},
        ]
        assert (select_best_model(scores, "r2"), select_best_model(scores, "mae")) == (
            "b",
            "c",
        )

    def test_undefined_classifier_scores_are_zero(self, spark):
        scored_df = create_small_df(
            spark,
            [(1, 0.9, 0.5), (0, 0.6, 0.5), (0, 0.2, 0.5)],
            "y int, keen double, shy double",
        )
        metrics_df = with_classifier_scores(
            confusion_counts(scored_df, "y", ["keen", "shy"]), places=4
        )
        assert metrics_df.collect() == [
            ("keen", 1, 1, 0, 1, 0.6667, 0.5, 1.0, 0.6667, 0.6667),
            ("shy", 2, 0, 1, 0, 0.6667, 0.0, 0.0, 0.0, 0.5333),
        ]

    def test_tied_scores_produce_single_roc_point(self, spark):
        scored_df = create_small_df(
            spark, [(1, 0.9), (0, 0.9), (1, 0.4), (0, 0.1)], "y int, score double"
        )
        sweep = ThresholdSweep.of(scored_df, "y", "score")
        assert tuple(sweep.areas().first()) == pytest.approx((0.625, 2 / 3))
        points = sweep.roc_curve().select("threshold", "tp", "fp").collect()
        assert_same_rows(points, [(None, 0, 0), (0.9, 1, 1), (0.4, 2, 1), (0.1, 2, 2)])

    def test_roc_auc_matches_mllib(self, spark, as_if_large):
        label = (F.col("id") % 3 == 0).cast("int")
        scored_df = spark.range(5_000).select(
            label.alias("label"), (F.hash("id") / 2**31 + label / 2).alias("score")
        )
        expected = BinaryClassificationEvaluator(
            rawPredictionCol="score", numBins=0
        ).evaluate(scored_df)
        assert ThresholdSweep.of(scored_df, "label", "score").areas().first()[
            "roc_auc"
        ] == pytest.approx(expected)

    def test_roc_rate_is_null_for_missing_class(self, spark):
        sweep = ThresholdSweep.of(
            create_small_df(spark, [(1, 0.3)], "y int, score double"), "y", "score"
        )
        assert_same_rows(
            sweep.roc_curve().collect(),
            [(None, 0, 0, 0.0, None, None), (0.3, 1, 0, 1.0, None, None)],
        )


def test_scaling_uses_population_stddev_and_handles_constant_columns(spark):
    schema = "x double, constant double"
    scaling = Scaling.fit(
        create_small_df(spark, [(1.0, 0.1), (3.0, 0.1)] * 3, schema).repartition(4),
        ["x", "constant"],
    )
    assert scaling.apply(create_small_df(spark, [(5.0, 0.1)], schema)).first() == (
        5.0,
        0.1,
        pytest.approx(3),
        0.0,
    )


def test_balanced_weights_sum_to_row_count():
    assert balanced_weights({0: 3, 1: 1, 2: 0}) == {0: pytest.approx(2 / 3), 1: 2}


class TestSketches:
    @pytest.mark.parametrize("n_tasks", [1, 7])
    def test_heavy_hitters_are_exact(self, spark, n_tasks):
        rng = random.Random(0)
        rows = [
            (str(int(rng.paretovariate(0.3))), rng.randint(1, 9)) for _ in range(20_000)
        ] + [("", 9_000)]
        expected = Counter()
        for item, weight in rows:
            expected[item] += weight
        df = create_small_df(
            spark,
            [*rows, (None, 10**6), ("1", -5), ("1", None)],
            "item string, weight bigint",
        )
        actual = heavy_hitters(
            df.repartition(n_tasks), "item", "weight", min_share=0.02
        ).collect()

        total = expected.total()
        assert {item for item in expected if expected[item] >= 0.02 * total} == {
            row["item"] for row in actual
        }
        for item, weight, reported_total in actual:
            assert (weight, reported_total) == (expected[item], total)

    def test_approximate_distinct_is_within_tolerance_and_ignores_duplicates(
        self, spark
    ):
        values_df = spark.range(60_000).select(F.col("id").cast("string").alias("x"))
        estimate, estimate_with_duplicates = (
            df.select(fingerprint("x").alias("x"))
            .agg(approximate_distinct("x"))
            .first()[0]
            for df in (
                values_df.coalesce(1),
                values_df.union(values_df).union(values_df).repartition(11),
            )
        )
        assert estimate == estimate_with_duplicates == pytest.approx(60_000, rel=0.05)
