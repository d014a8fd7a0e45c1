import shutil
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyard.errors import MissingColumnError, ModelNotFoundError
from tallyard.models.base import UntrainedModel
from tallyard.models.encoding import Encoding
from tallyard.models.examples import Examples
from tallyard.models.linear import fit_least_squares, fit_logistic
from tallyard.models.store import load_model, save_model
from tallyard.models.trees import (
    TreeSettings,
    feature_importances,
    fit_forest,
    fit_tree,
)
from tallyard.operators.frames import create_small_df
from tallyard.operators.metrics import regression_scores
from tallyard.operators.sampling import with_row_id
from tallyard.operators.scaling import balanced_weights

FEATURES = ("a", "b", "constant")


def make_balanced_examples(df):
    class_counts = Counter(row["y"] for row in df.collect())
    return Examples(
        df, FEATURES, "y", class_counts.total(), balanced_weights(class_counts)
    )


def collect_predictions(model, df):
    return [row["prediction"] for row in model.predict(df).orderBy("id").collect()]


@pytest.fixture(scope="module")
def examples(spark):
    rng = np.random.default_rng(3)
    a, b = rng.integers(0, 25, (2, 400))
    y = (a + b / 3 + rng.normal(0, 6, 400) > 21).astype(int)
    rows = [
        (n, *row, 0.1) for n, row in enumerate(zip(a.tolist(), b.tolist(), y.tolist()))
    ]
    return make_balanced_examples(
        with_row_id(
            create_small_df(
                spark, rows, "id int, a int, b int, y int, constant double"
            ),
            ["id"],
        )
    )


class TestLeastSquares:
    def fit(self, spark, rows):
        df = create_small_df(spark, rows, "a double, b double, y double")
        return fit_least_squares(df.repartition(3), ["a", "b"], "y")

    def test_matches_numpy_with_very_different_feature_scales(self, spark):
        rng = np.random.default_rng(0)
        a = rng.normal(0, 1e-3, 200)
        b = rng.normal(0, 1e5, 200)
        y = 3 + 500 * a + 1e-4 * b + rng.normal(size=200)
        model = self.fit(spark, np.column_stack([a, b, y]).tolist())
        expected = np.linalg.lstsq(
            np.column_stack([np.ones(200), a, b]), y, rcond=None
        )[0]
        assert [model.intercept, *model.coefficients.values()] == pytest.approx(
            expected
        )

    @pytest.mark.parametrize(
        "rows",
        [
            [(1.0, 2.0, 7.0)],
            [(1.0, 5.0, 1.0), (2.0, 3.0, 4.0)],
            [(0.1, float(n), 2.0 * n + 1) for n in range(9)],
            [(n * 0.1, n * 0.3, n + 1.0) for n in range(9)],
        ],
        ids=["one row", "two rows", "a constant feature", "collinear features"],
    )
    def test_finds_exact_fit_for_rank_deficient_input(self, spark, rows):
        model = self.fit(spark, rows)
        for a, b, y in rows[::4]:
            assert model.predict_one(spark, {"b": b, "a": a}) == pytest.approx(y)


class TestLogistic:
    def test_matches_newtons_method_solution(self, examples):
        data = np.array(examples.rows.select("a", "b", "y").collect(), float)
        x, y = data[:, :2], data[:, 2]
        x = np.column_stack([np.ones(len(y)), (x - x.mean(axis=0)) / x.std(axis=0)])
        weight = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
        penalty = np.diag([0, 1, 1])
        coefs = np.zeros(3)
        for _ in range(25):
            p = 1 / (1 + np.exp(-x @ coefs))
            hessian = x.T * (weight * p * (1 - p)) @ x + penalty
            coefs -= np.linalg.solve(
                hessian, x.T @ (weight * (p - y)) + penalty @ coefs
            )

        model = fit_logistic(examples)
        assert [model.intercept, *model.coefficients.values()] == pytest.approx(
            [*coefs, 0], abs=1e-4
        )
        assert collect_predictions(model, examples.rows) == pytest.approx(
            1 / (1 + np.exp(-x @ coefs)), abs=1e-4
        )

    @pytest.mark.parametrize("label", [0, 1])
    def test_single_class_fit_always_predicts_that_class(self, examples, label):
        model = fit_logistic(
            make_balanced_examples(examples.rows.filter(F.col("y") == label))
        )
        assert set(collect_predictions(model, examples.rows)) == {label}


def predict_reference_tree(x, y, weight, settings, depth=0):
    """Return each training row's predicted probability from a Gini tree built by exhaustive split search."""

    def impurity(mask):
        positive_rate = np.average(y[mask], weights=weight[mask])
        return weight[mask].sum() * positive_rate * (1 - positive_rate)

    splits = [
        x[:, column] <= value
        for column in range(x.shape[1])
        for value in np.unique(x[:, column])
    ]
    splits = [
        left for left in splits if min(left.sum(), (~left).sum()) >= settings.min_leaf
    ]
    probabilities = np.full(len(y), np.average(y, weights=weight))
    if splits and depth < settings.depth and len(y) >= settings.min_split:
        left = min(splits, key=lambda left: round(impurity(left) + impurity(~left), 9))
        for child in (left, ~left):
            probabilities[child] = predict_reference_tree(
                x[child], y[child], weight[child], settings, depth + 1
            )
    return probabilities


class TestTrees:
    @pytest.mark.parametrize(
        "settings",
        [TreeSettings(3), TreeSettings(0, 60, 1), TreeSettings(6, 2, 15)],
        ids=str,
    )
    def test_tree_matches_brute_force_gini_tree(self, examples, settings):
        data = np.array(examples.rows.orderBy("id").select("a", "b", "y").collect())
        weight = np.array([examples.class_weights[label] for label in data[:, 2]])
        expected = predict_reference_tree(data[:, :2], data[:, 2], weight, settings)
        assert collect_predictions(
            fit_tree(examples, settings), examples.rows
        ) == pytest.approx(expected, abs=1e-6)

    def test_forest_is_invariant_to_row_order_and_partitioning(self, examples):
        shuffled = replace(
            examples, rows=examples.rows.orderBy(F.desc("id")).repartition(5)
        )
        first, second = (
            fit_forest(dataset, "sqrt", n_trees=10) for dataset in (examples, shuffled)
        )
        assert collect_predictions(first, examples.rows) == collect_predictions(
            second, examples.rows
        )

    @pytest.mark.parametrize(
        "amount, least_r2",
        [("1e5 / (id + 1)", 0.995), ("if(id = 0, 0, 1000 + id / 500)", 0.999)],
        ids=["a long tail", "a narrow bulk"],
    )
    def test_amount_encoding_handles_long_tailed_and_narrow_distributions(
        self, spark, amount, least_r2
    ):
        df = with_row_id(
            spark.range(5_000).selectExpr("id", f"{amount} AS x", "round(x, 2) AS y"),
            ["id"],
        )
        dataset = Examples(df, ("x",), "y", 5_000)
        tree = fit_tree(
            dataset, TreeSettings(6), encoding=Encoding.for_amounts(dataset)
        )
        assert (
            regression_scores(
                tree.predict(df.filter("x > 0")), "y", ["prediction"]
            ).first()["r2"]
            >= least_r2
        )

    def test_importances_sum_to_one_and_are_zero_for_constant_features(
        self, spark, examples
    ):
        ranked = feature_importances(spark, fit_tree(examples)).collect()
        assert [(row["feature"], row["position"]) for row in ranked] == [
            ("a", 1),
            ("b", 2),
            ("constant", 3),
        ]
        assert (
            sum(row["importance"] for row in ranked) == pytest.approx(1)
            and ranked[-1]["importance"] == 0
        )

    def test_tree_without_splits_has_zero_importances(self, spark, examples):
        single_leaf_tree = fit_tree(
            make_balanced_examples(examples.rows.filter("y = 1"))
        )
        assert [
            row["importance"]
            for row in feature_importances(spark, single_leaf_tree).collect()
        ] == [0, 0, 0]

    def test_fits_reuse_cached_training_data(self, examples):
        with examples.laid_out(F.col, F.col) as shared:
            with shared.for_mllib() as first_df:
                tree = fit_tree(shared)
            with shared.for_mllib() as second_df:
                assert first_df is second_df and second_df.is_cached
        assert not first_df.is_cached
        assert collect_predictions(tree, examples.rows) == collect_predictions(
            fit_tree(examples), examples.rows
        )

    def test_fit_does_not_leak_cached_rdds(self, spark, examples):
        cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
        fit_tree(examples)
        assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


class TestSaving:
    FITS = {
        "line": lambda examples: fit_least_squares(examples.rows, FEATURES, "y"),
        "logistic": fit_logistic,
        "cut tree": lambda examples: fit_tree(examples, TreeSettings(0, 40, 1)),
        "forest": lambda examples: fit_forest(
            examples, "all", n_trees=3, encoding=Encoding.for_amounts(examples)
        ),
    }

    @pytest.mark.parametrize("kind", FITS)
    def test_copied_model_round_trips_and_resolves_features_by_name(
        self, spark, examples, tmp_path, kind
    ):
        model = self.FITS[kind](examples)
        save_model(spark, model, tmp_path / "first", name=kind)
        loaded = load_model(
            spark, shutil.copytree(tmp_path / "first", tmp_path / "second")
        )
        assert loaded.notes == {"name": kind}
        reordered = examples.rows.select(*reversed(examples.rows.columns))
        assert collect_predictions(loaded.model, reordered) == collect_predictions(
            model, examples.rows
        )
        assert set(
            collect_predictions(loaded.model, reordered.withColumn("b", F.lit(None)))
        ) == {None}
        with pytest.raises(MissingColumnError, match=": b"):
            loaded.model.predict(reordered.drop("b"))

    def test_save_overwrites_existing_model_but_rejects_untrained_model(
        self, spark, examples, tmp_path
    ):
        with pytest.raises(ModelNotFoundError):
            load_model(spark, tmp_path)
        for features in (["a"], ["b"]):
            save_model(spark, fit_least_squares(examples.rows, features, "y"), tmp_path)
        for untrained in (
            UntrainedModel(FEATURES),
            fit_least_squares(examples.rows.limit(0), FEATURES, "y"),
        ):
            with pytest.raises(ValueError, match="no rows"):
                save_model(spark, untrained, tmp_path)
        assert load_model(spark, tmp_path).model.features == ("b",)
