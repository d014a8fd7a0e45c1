import math

import numpy as np
import pandas as pd
import pytest

from tallyard.errors import ModelNotFoundError
from tallyard.models.linear import LinearModel
from tallyard.models.store import load_model
from tallyard.plans.freight import plain_sql
from tallyard.plans.freight.analysis import (
    bulk_discount,
    freight_linear,
    residual_diagnostics,
    residual_histogram,
)
from tallyard.plans.freight.dataset import freight_prepare
from tallyard.plans.freight.evaluation import freight_evaluate, freight_trial
from tallyard.plans.freight.quotes import freight_quote
from tallyard.plans.freight.training import (
    freight_forest,
    freight_study,
    freight_train,
    freight_tree,
)
from tallyard.sources import load_table
from tallyard.sources.schemas import INVOICE_COLUMNS
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    fetch_sql_rows,
    read_output_tables,
)
from tests.plan_checks import assert_scalable_plan
from tests.tables import write_source


def build_design_matrix(invoices: pd.DataFrame) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(invoices)), invoices[["quantity", "dollars"]].astype(float)]
    )


class TestPreparing:
    def test_order_at_upper_quartile_is_medium_but_counts_as_bulk(
        self, spark, tmp_path
    ):
        source = write_source(
            tmp_path,
            vendor_invoice=[
                {"quantity": n, "dollars": 1, "freight": 12} for n in range(1, 6)
            ],
        )
        sizes = (
            freight_prepare(spark, source).orderBy("quantity").toPandas()["order_size"]
        )
        assert list(sizes) == ["low", "low", "medium", "medium", "high"]
        assert tuple(bulk_discount(spark, source).first()) == pytest.approx(
            (2, 4, 2, 2, 1, 9, 2.7, 70)
        )

    def test_rows_and_split_are_invariant_to_row_order_and_duplicates(
        self, spark, messy_source
    ):
        prepared = freight_prepare(spark, messy_source)
        assert_scalable_plan(prepared)
        expected_sql = f"SELECT *, freight / nullif(quantity, 0) AS freight_per_unit FROM ({plain_sql.CLEAN_INVOICES})"
        assert_matches_sql(
            prepared.drop("order_size", "split"), messy_source, expected_sql
        )
        assert prepared.where("split = 'test'").count() == math.ceil(
            prepared.count() / 5
        )

        invoices = load_table(spark, messy_source, "vendor_invoice")
        rerun = freight_prepare(
            spark, {"vendor_invoice": invoices.union(invoices).repartition(5)}
        )
        assert_same_rows(rerun.collect(), prepared.collect())

    def test_writes_reports(self, spark, worked_source, tmp_path):
        freight_prepare(spark, worked_source, tmp_path)
        reports = read_output_tables(tmp_path)
        assert set(reports) == {
            "raw_statistics",
            "missing_values",
            "cleaning_audit",
            "bulk_discount",
        }
        assert reports["cleaning_audit"][
            ["rows_before", "rows_after"]
        ].values.tolist() == [[6, 5], [5, 4], [4, 4]]


def test_perfect_fit_puts_all_residuals_in_one_bin(spark, tmp_path):
    invoices = [
        {"quantity": n, "dollars": n * n, "freight": round(7 + n / 10 + n * n / 100, 2)}
        for n in range(9)
    ]
    bins = residual_histogram(
        spark, write_source(tmp_path, vendor_invoice=invoices)
    ).collect()
    assert (bins[0]["lo"], bins[-1]["hi"], bins[22]["n"]) == pytest.approx(
        (-0.5, 0.5, 9)
    )


def test_residuals_are_sorted_by_dollars_ascending(spark, as_if_large, messy_source):
    assert (
        residual_diagnostics(spark, messy_source)
        .toPandas()["dollars"]
        .is_monotonic_increasing
    )


@pytest.mark.parametrize("tables", ["messy_source", "medium_source"])
@pytest.mark.parametrize("job", [freight_tree, freight_forest], ids=["tree", "forest"])
def test_tree_models_outperform_quartile_mean_baseline(spark, request, job, tables):
    scored = (
        job(spark, request.getfixturevalue(tables))
        .toPandas()
        .astype({"freight": float, "dollars": float})
    )
    train = scored[scored["split"] == "train"]
    quartile = pd.qcut(train["dollars"], 4, duplicates="drop")
    quartile_means = train.groupby(quartile, observed=True)["freight"].transform("mean")
    assert ((train["freight"] - train["prediction"]) ** 2).sum() < (
        (train["freight"] - quartile_means) ** 2
    ).sum()
    assert (
        scored["prediction"]
        .between(train["freight"].min(), train["freight"].max())
        .all()
    )
    if job is freight_tree:
        leaf_means = train.groupby("prediction")["freight"].mean()
        assert len(leaf_means) <= 32 and list(leaf_means) == pytest.approx(
            list(leaf_means.index)
        )


@pytest.fixture(scope="module")
def training_run(spark, medium_source, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("freight")
    comparison = freight_train(
        spark, medium_source, str(output_dir / "model"), output_dir / "reports"
    )
    return output_dir, comparison.toPandas().set_index("model")


class TestTraining:
    def test_linear_model_is_fitted_on_train_and_evaluated_on_test(
        self, spark, medium_source, training_run
    ):
        prepared = (
            freight_prepare(spark, medium_source).toPandas().astype({"freight": float})
        )
        train, test = (
            prepared[prepared["split"] == split] for split in ("train", "test")
        )
        coefs = np.linalg.lstsq(
            build_design_matrix(train), train["freight"], rcond=None
        )[0]
        residuals = test["freight"] - build_design_matrix(test) @ coefs
        expected = {
            "n_train": len(train),
            "n_test": len(test),
            "r2": round(1 - (residuals**2).mean() / test["freight"].var(ddof=0), 4),
            "mae": round(residuals.abs().mean(), 4),
            "rmse": round(math.sqrt((residuals**2).mean()), 4),
            "sample_prediction": round(coefs @ [1, 500, 12000], 4),
        }
        assert training_run[1].loc["linear", list(expected)].to_dict() == expected

    def test_all_models_exceed_min_r2_and_best_is_saved(self, spark, training_run):
        output_dir, comparison = training_run
        assert (
            list(comparison.index) == ["linear", "tree", "forest"]
            and (comparison["r2"] > 0.8).all()
        )
        best_model = comparison["r2"].idxmax()
        assert list(comparison.index[comparison["is_best"]]) == [best_model]
        assert load_model(spark, output_dir / "model").notes["name"] == best_model
        reports = read_output_tables(output_dir / "reports")
        assert len(reports["model_comparison"]) == 3
        assert len(reports["held_out_predictions"]) == comparison["n_test"].max()

    def test_evaluation_reproduces_training_run_metrics(
        self, spark, medium_source, training_run, tmp_path
    ):
        output_dir, comparison = training_run
        summary = freight_evaluate(
            spark, medium_source, output_dir / "model", tmp_path
        ).first()
        metrics = ["n_test", "r2", "mae", "rmse"]
        assert [summary[name] for name in metrics] == list(
            comparison.loc[summary["model"], metrics]
        )
        expected_sql = f"""
            SELECT corr(quantity, dollars), corr(quantity, freight), corr(dollars, freight)
            FROM ({plain_sql.CLEAN_INVOICES})
        """
        assert summary[7:10] == pytest.approx(
            fetch_sql_rows(medium_source, expected_sql)[0]
        )
        assert summary[10:] == pytest.approx(
            fetch_sql_rows(medium_source, plain_sql.BULK_DISCOUNT_STATS)[0][5:7]
        )

        reports = read_output_tables(tmp_path)
        held_out = reports["held_out_predictions"]
        assert held_out["dollars"].is_monotonic_increasing
        relative_errors = held_out["residual"] / held_out["freight"].astype(float)
        assert summary["mape"] == round(100 * relative_errors.abs().mean(), 2)
        assert (
            len(reports["residual_histogram"]),
            reports["residual_histogram"]["n"].sum(),
        ) == (45, summary["n_test"])
        assert len(reports["freight_scatter"]) == 2 * summary["n_clean"]

    def test_evaluation_reproduces_split_with_custom_settings(
        self, spark, messy_source, tmp_path
    ):
        comparison = freight_train(
            spark, messy_source, tmp_path, criterion="mae", test_share=0.3, seed=7
        ).toPandas()
        summary = freight_evaluate(spark, messy_source, tmp_path).first()
        assert (summary["n_test"], summary["mae"]) == (
            math.ceil(0.3 * summary["n_clean"]),
            comparison["mae"].min(),
        )

    def test_study_keeps_duplicates_and_saves_linear_model(
        self, spark, messy_source, tmp_path
    ):
        study = freight_study(spark, messy_source, tmp_path / "model", tmp_path).first()
        expected_sql = """
            SELECT quantile_cont(quantity, [0.25, 0.75]), count(quantity + dollars + freight) FROM vendor_invoice
        """
        assert ([study["q25"], study["q75"]], study["n_rows"]) == fetch_sql_rows(
            messy_source, expected_sql
        )[0]
        assert (
            study["n_test"]
            == math.ceil(study["n_rows"] / 5)
            == len(read_output_tables(tmp_path)["held_out_predictions"])
        )
        assert all(
            0 < r2 == round(r2, 3) <= 1
            for r2 in (study["linear_r2"], study["tree_r2"], study["forest_r2"])
        )
        model = load_model(spark, tmp_path / "model").model
        assert isinstance(model, LinearModel)
        assert (model.intercept, model.n) == (
            study["intercept"],
            study["n_rows"] - study["n_test"],
        )
        coefs = [study["intercept"], study["coef_quantity"], study["coef_dollars"]]
        assert study["sample_prediction"] == pytest.approx(
            np.dot(coefs, [1, 500, 12000])
        )


@pytest.mark.parametrize("job", [freight_evaluate, freight_quote])
def test_missing_model_raises(spark, worked_source, tmp_path, job):
    with pytest.raises(ModelNotFoundError, match="run the training job"):
        job(spark, worked_source, str(tmp_path))


def test_quotes_use_saved_model_without_training_data(spark, tmp_path):
    invoices = [
        {"quantity": q, "dollars": d, "freight": 2 + q + d / 100}
        for q, d in [(1, 100), (2, 100), (1, 300)]
    ]
    freight_linear(
        spark,
        write_source(tmp_path / "past", vendor_invoice=invoices),
        tmp_path / "model",
    )
    orders = [(4, 400), (0, 0), (-10, 100), (None, 100)]
    requests = [
        {"request_id": n, "quantity": q, "dollars": d}
        for n, (q, d) in enumerate(orders)
    ] * 2
    quotes = freight_quote(
        spark,
        write_source(tmp_path / "new", freight_requests=requests),
        tmp_path / "model",
    )
    expected = [(10, 2.5, 2.5, 1), (2, 0, 0, 0), (-7, -7, 0, 1), (None,) * 4]
    assert_same_rows(
        [row[3:] for row in sorted(quotes.collect())], expected, ordered=True
    )


def test_jobs_handle_empty_input(spark, empty_source):
    assert freight_prepare(spark, empty_source).isEmpty()
    assert freight_forest(spark, empty_source).columns == [
        *INVOICE_COLUMNS,
        "split",
        "prediction",
    ]
    assert freight_trial(spark, empty_source).first() == ("linear", 0, 0, *[None] * 9)
    assert freight_study(spark, empty_source).first() == (
        *[None] * 4,
        0,
        0,
        *[None] * 7,
    )
