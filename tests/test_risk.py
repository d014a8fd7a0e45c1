import math
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from tallyard.models.store import load_model
from tallyard.operators.scaling import Scaling
from tallyard.plans.risk import analysis, plain_sql, training
from tallyard.plans.risk.dataset import (
    ALL_FEATURES,
    FEATURES,
    report_class_balance,
    invoice_prepare,
)
from tallyard.plans.risk.labels import invoice_labels, invoice_reconciliation
from tallyard.plans.risk.score_quality import roc_curve
from tallyard.plans.risk.scoring import score_invoice_risk, score_invoice_risk_nine
from tallyard.sources import load_table, load_tables
from tallyard.streaming.plain_sql import INVOICE_STATUS
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    compute_roc_auc,
    connect_duckdb,
    fetch_sql_rows,
    read_output_tables,
)
from tests.plan_checks import assert_scalable_plan, get_shuffle_partitionings
from tests.tables import write_source


def duplicate_and_shuffle_source(spark, source):
    """Return the invoice and purchase tables, reordered and repartitioned, with every invoice duplicated."""
    invoices_df, purchases_df = load_tables(
        spark, source, ["vendor_invoice", "purchases"]
    ).values()
    return {
        "vendor_invoice": invoices_df.union(invoices_df).repartition(5),
        "purchases": purchases_df.repartition(3),
    }


def collect_flags(df):
    return sorted(df.select("ponumber", "flag_invoice").collect())


class TestLabels:
    def test_both_rule_thresholds_are_exclusive(self, spark, worked_source):
        assert collect_flags(invoice_labels(spark, worked_source)) == [
            (1, 0),
            (2, 1),
            (3, 1),
            (4, 0),
        ]
        assert collect_flags(invoice_labels(spark, worked_source, 5.01, 9.5)) == [
            (1, 1),
            (2, 0),
            (3, 1),
            (4, 0),
        ]

    def test_reconciliation_preserves_all_invoices(self, spark, worked_source):
        assert collect_flags(invoice_reconciliation(spark, worked_source)) == [
            (1, 0),
            (2, 1),
            (2, 1),
            (3, 1),
            (4, 0),
            (5, 0),
        ]

    def test_null_order_total_is_treated_as_zero_only_for_labelling(
        self, spark, tmp_path
    ):
        invoice = (1, "Acme", 1, 1, 50, 1, *["2025-01-01"] * 3)
        source = write_source(
            tmp_path, purchases=[{"ponumber": 1}], vendor_invoice=[invoice]
        )
        assert collect_flags(invoice_labels(spark, source)) == [(1, 1)]
        assert collect_flags(invoice_reconciliation(spark, source)) == [(1, 0)]

    def test_invoices_are_shuffled_once_and_unused_brand_count_is_pruned(
        self, spark, as_if_large, small_source
    ):
        labelled_df = invoice_labels(spark, small_source)
        assert sorted(get_shuffle_partitionings(labelled_df)) == [
            *["hashpartitioning(ponumber)"] * 2,
            "hashpartitioning(ponumber, brand)",
        ]
        assert (
            get_shuffle_partitionings(labelled_df.select("flag_invoice"))
            == ["hashpartitioning(ponumber)"] * 2
        )

    def test_extra_invoice_columns_are_preserved_and_used_for_deduplication(
        self, spark, worked_source
    ):
        tables = load_tables(spark, worked_source, ["vendor_invoice", "purchases"])
        tables["vendor_invoice"] = tables["vendor_invoice"].withColumn(
            "Approved.By", F.explode(F.lit(["Kim", "Lee"]))
        )
        prepared_df = invoice_prepare(spark, tables)
        assert "Approved.By" in prepared_df.columns
        assert Counter(row["split"] for row in prepared_df.collect()) == {
            "train": 6,
            "test": 2,
        }


class TestPreparing:
    def test_rows_split_scaling_and_reports(self, spark, messy_source, tmp_path):
        prepared_df = invoice_prepare(spark, messy_source, tmp_path)
        assert_scalable_plan(prepared_df)
        assert_matches_sql(
            prepared_df.select(prepared_df.columns[:16]),
            messy_source,
            plain_sql.LABELLED_INVOICES,
        )
        pdf = prepared_df.toPandas()
        reports = read_output_tables(tmp_path)
        for _, group in pdf.groupby("flag_invoice"):
            assert (group["split"] == "test").sum() == round(len(group) / 5)

        scaling_pdf = reports["scaling"].set_index("feature")
        for feature in FEATURES:
            values = pdf[feature].astype(float)
            train = values[pdf["split"] == "train"]
            assert list(scaling_pdf.loc[feature]) == pytest.approx(
                [train.mean(), train.std(ddof=0)]
            )
            assert list(pdf[f"scaled_{feature}"]) == pytest.approx(
                list((values - train.mean()) / train.std(ddof=0))
            )
        prepared_df.write.parquet(str(tmp_path / "rows"))
        restored_scaling = Scaling.of(spark.read.parquet(str(tmp_path / "rows")))
        assert restored_scaling == Scaling(
            scaling_pdf["center"].to_dict(), scaling_pdf["scale"].to_dict()
        )
        assert (
            reports["cleaning_audit"]["rows_after"].min()
            == reports["class_balance"]["n"].sum()
            == len(pdf)
        )
        assert len(reports["missing_values"]) == 15

    def test_training_split_is_independent_of_partitioning_and_duplicates(
        self, spark, messy_source
    ):
        scored_df = training.risk_tree(
            spark, duplicate_and_shuffle_source(spark, messy_source)
        ).drop("risk_proba", "prediction")
        assert_same_rows(
            scored_df.collect(),
            invoice_prepare(spark, messy_source).select(scored_df.columns).collect(),
        )

    @pytest.mark.parametrize(
        "sizes, warned",
        [({0: 100, 1: 19}, True), ({0: 100, 1: 20}, False), ({0: 100}, False)],
    )
    def test_class_imbalance_warning(self, spark, caplog, sizes, warned):
        assert report_class_balance(spark, sizes).first()["imbalance_warning"] is warned
        assert ("imbalanced" in caplog.text) is warned


class TestAnalysis:
    @pytest.mark.parametrize("tables", ["messy_source", "small_source"])
    def test_welch_statistics(self, spark, request, tables):
        source = request.getfixturevalue(tables)
        by_label = (
            connect_duckdb(source)
            .sql(plain_sql.LABELLED_INVOICES)
            .df()
            .groupby("flag_invoice")
        )
        results = analysis.welch_ttest(spark, source).collect()
        assert [row["feature"] for row in results] == list(FEATURES)
        for feature, flagged_mean, normal_mean, t_stat, p_value, significant in results:
            means = by_label[feature].mean()
            diff_variance = (by_label[feature].sem() ** 2).sum()
            assert (flagged_mean, normal_mean) == pytest.approx(
                (means[1], means[0]), abs=0.005001
            )
            assert t_stat == round(
                (means[1] - means[0]) / math.sqrt(diff_variance), 4
            ) and significant == (p_value < 0.05)

    def test_significant_features_use_raw_reconciliation(self, spark, messy_source):
        by_label = (
            connect_duckdb(messy_source)
            .sql(plain_sql.RECONCILED_INVOICES)
            .df()
            .groupby("flag_invoice")
        )
        actual = {
            row["feature"]: row
            for row in analysis.significant_features(spark, messy_source).collect()
        }
        assert 0 < len(actual) < len(ALL_FEATURES)
        for feature in ALL_FEATURES:
            values = by_label[feature]
            t = abs(values.mean()[1] - values.mean()[0]) / math.sqrt(
                (values.sem() ** 2).sum()
            )
            if feature in actual:
                assert t > 1.96 and (
                    actual[feature]["n_normal"],
                    actual[feature]["n_flagged"],
                ) == tuple(values.count())
            else:
                assert t < 2

    def test_scatter_sample_contains_source_invoices_stratified_by_label(
        self, spark, messy_source
    ):
        status_sql = f"SELECT * REPLACE ((status = 'risky')::INT AS status) FROM ({INVOICE_STATUS})"
        candidates = set(
            fetch_sql_rows(
                messy_source,
                f"{status_sql} WHERE status <> 'rejected' AND dollars IS NOT NULL",
            )
        )
        label_counts = Counter(row[-1] for row in candidates)
        sample = analysis.scatter_sample(spark, messy_source, size=30).collect()
        assert len({row[:-1] for row in sample} & candidates) == 60
        assert Counter(row[-2:] for row in sample) == dict.fromkeys(
            label_counts.items(), 30
        )
        assert_same_rows(
            analysis.scatter_sample(
                spark, duplicate_and_shuffle_source(spark, messy_source), size=30
            ).collect(),
            sample,
        )


class TestSingleModels:
    def test_logistic_loss_gradient_is_zero_at_fitted_coefficients(
        self, spark, messy_source
    ):
        terms_pdf = (
            training.risk_logistic(spark, messy_source).toPandas().set_index("term")
        )
        labelled_pdf = (
            connect_duckdb(messy_source).sql(plain_sql.LABELLED_INVOICES).df()
        )
        x = labelled_pdf[list(FEATURES)].astype(float)
        y = labelled_pdf["flag_invoice"]
        coefs = terms_pdf["coefficient"][list(FEATURES)]
        assert list(terms_pdf["scale"].dropna()) == pytest.approx(list(x.std(ddof=0)))
        x = (x - x.mean()) / x.std(ddof=0)
        p = 1 / (1 + np.exp(-(x @ coefs + terms_pdf["coefficient"]["intercept"])))
        weighted_residuals = (p - y) * len(y) / (2 * y.map(y.value_counts()))
        assert [
            weighted_residuals.sum(),
            *(x.T @ weighted_residuals + coefs),
        ] == pytest.approx([0] * 7, abs=0.01)

    @pytest.mark.parametrize("tables", ["messy_source", "medium_source"])
    @pytest.mark.parametrize(
        "job", [training.risk_tree, training.risk_forest], ids=["tree", "forest"]
    )
    def test_tree_model_auc_exceeds_single_feature_auc(
        self, spark, request, job, tables
    ):
        scored_pdf = job(spark, request.getfixturevalue(tables)).toPandas()
        assert (scored_pdf["prediction"] == (scored_pdf["risk_proba"] > 0.5)).all()
        train_pdf = scored_pdf[scored_pdf["split"] == "train"]
        label = train_pdf["flag_invoice"]
        probability = train_pdf["risk_proba"]
        days = (train_pdf["invoicedate"] - train_pdf["podate"]).map(
            lambda delta: delta.days
        )
        feature_aucs = [
            compute_roc_auc(label, feature)
            for feature in (train_pdf["invoice_quantity"], train_pdf["freight"], days)
        ]
        assert compute_roc_auc(label, probability) > max(
            max(auc, 1 - auc) for auc in feature_aucs
        )

        weight = 1 / label.map(label.value_counts())
        assert np.average(probability, weights=weight) == pytest.approx(0.5, abs=0.03)
        if job is training.risk_tree:
            positive_rates = (weight * label).groupby(
                probability
            ).sum() / weight.groupby(probability).sum()
            assert len(positive_rates) <= 32 and list(positive_rates) == pytest.approx(
                list(positive_rates.index), abs=1e-6
            )

    def test_feature_importance(self, spark, messy_source):
        ranked_pdf = training.feature_importance(spark, messy_source).toPandas()
        assert set(ranked_pdf["feature"]) == set(FEATURES) and list(
            ranked_pdf["position"]
        ) == [1, 2, 3, 4, 5, 6]
        assert ranked_pdf["importance"].is_monotonic_decreasing and ranked_pdf[
            "importance"
        ].sum() == pytest.approx(1)


@pytest.fixture(scope="module")
def training_run(spark, medium_source, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("risk")
    comparison_df = training.invoice_train(
        spark, medium_source, str(output_dir / "model"), output_dir
    )
    return output_dir, comparison_df.toPandas().set_index("model")


class TestTraining:
    def test_all_models_outperform_random_baseline_on_test_set(self, training_run):
        comparison_pdf = training_run[1]
        assert list(comparison_pdf.index) == [
            "logistic",
            "tree",
            "forest",
            "tuned_tree",
        ]
        assert list(comparison_pdf["best_params"].notna()) == [
            False,
            False,
            False,
            True,
        ]
        for row in comparison_pdf.itertuples():
            assert (row.tn + row.fp + row.fn + row.tp, row.fn + row.tp) == (
                row.n_test,
                row.test_risky,
            )
            assert row.tp / (row.tp + row.fn) + row.tn / (row.tn + row.fp) > 1.25
            assert row.f1_risky == round(2 * row.tp / (2 * row.tp + row.fp + row.fn), 4)

    def test_grid_search_is_exhaustive_and_reproducible(
        self, spark, medium_source, training_run, tmp_path
    ):
        output_dir, comparison_pdf = training_run
        scores_pdf = training.tune_decision_tree(
            spark, duplicate_and_shuffle_source(spark, medium_source), output=tmp_path
        ).toPandas()
        assert len(scores_pdf) == 45 and list(scores_pdf["mean_f1"]) == list(
            read_output_tables(output_dir)["tuning"]["mean_f1"]
        )
        assert list(scores_pdf.index[scores_pdf["is_best"]]) == [
            scores_pdf["mean_f1"].idxmax()
        ]
        redundant_min_split_pdf = scores_pdf[
            scores_pdf["min_split"] <= 2 * scores_pdf["min_leaf"]
        ]
        assert (
            redundant_min_split_pdf.groupby(["max_depth", "min_leaf"])[
                "mean_f1"
            ].nunique()
            == 1
        ).all()
        assert (
            scores_pdf.query("max_depth == 0 and min_leaf == 1")["mean_f1"].nunique()
            == 3
        )
        columns = ["tn", "fp", "fn", "tp", "best_params"]
        assert list(
            read_output_tables(tmp_path)["held_out_scores"].loc[0, columns]
        ) == list(comparison_pdf.loc["tuned_tree", columns])

    def test_tuned_tree_is_saved_and_scores_sample_invoice(self, spark, training_run):
        output_dir, comparison_pdf = training_run
        saved = load_model(spark, output_dir / "model")
        sample = read_output_tables(output_dir)["sample_invoice"].loc[0]
        assert saved.notes["settings"] == comparison_pdf["best_params"]["tuned_tree"]
        assert list(sample[list(FEATURES)]) == [20, 120, 5, 10, 3, 200]
        assert sample["risk_proba"] == round(
            saved.model.predict_one(spark, training.SAMPLE_INVOICE), 4
        )

    def test_model_auc_exceeds_heuristic_baseline(
        self, spark, medium_source, training_run
    ):
        model_roc_df = roc_curve(spark, medium_source, training_run[0] / "model")
        baseline_roc_df = roc_curve(spark, medium_source)
        assert model_roc_df.first()["auc"] > baseline_roc_df.first()["auc"]


class TestScoring:
    def answered(self, spark, job, source, *args):
        requests_df = load_table(spark, source, "risk_requests").distinct()
        results_pdf = (
            job(spark, source, *args).join(requests_df, "request_id").toPandas()
        )
        assert len(results_pdf) == requests_df.count()
        return results_pdf

    def test_only_requests_with_all_six_features_are_scored(self, spark, messy_source):
        results_pdf = self.answered(spark, score_invoice_risk, messy_source)
        assert list(results_pdf["scored"]) == list(
            results_pdf[list(FEATURES)].notna().all(axis=1)
        )
        assert (
            results_pdf[~results_pdf["scored"]][["prediction", "label", "risk_proba"]]
            .isna()
            .all(axis=None)
        )
        scored_pdf = results_pdf[results_pdf["scored"]]
        assert list(scored_pdf["label"]) == list(
            scored_pdf["prediction"].map({0: "NORMAL", 1: "RISKY"})
        )
        assert scored_pdf["avg_receiving_delay"].isna().any() and scored_pdf[
            "risk_proba"
        ].round(4).equals(scored_pdf["risk_proba"])

    @pytest.mark.parametrize("job", [score_invoice_risk, score_invoice_risk_nine])
    def test_untrained_model_raises_only_for_complete_requests(
        self, spark, messy_source, empty_source, job
    ):
        requests_df = load_table(spark, messy_source, "risk_requests")
        tables = load_tables(spark, empty_source, ["vendor_invoice", "purchases"])
        with pytest.raises(PySparkException, match="untrained"):
            job(spark, tables | {"risk_requests": requests_df}).select(
                "scored"
            ).collect()
        unscored_df = job(
            spark,
            tables | {"risk_requests": requests_df.withColumn("freight", F.lit(None))},
        )
        assert {row[1:] for row in unscored_df.collect()} == {(False, None, None, None)}

    def test_requests_violating_rules_score_higher(
        self, spark, medium_source, training_run
    ):
        results_pdf = self.answered(
            spark, score_invoice_risk, medium_source, training_run[0] / "model"
        ).dropna()
        amount_diff = results_pdf["invoice_dollars"] - results_pdf["total_item_dollars"]
        violates_rules = (amount_diff.abs() > 5) | (
            results_pdf["avg_receiving_delay"] > 10
        )
        assert (
            results_pdf["risk_proba"][violates_rules].mean()
            > results_pdf["risk_proba"][~violates_rules].mean() + 0.1
        )

    def test_nine_feature_model_learns_delay_rule(self, spark, medium_source):
        results_pdf = self.answered(spark, score_invoice_risk_nine, medium_source)
        assert list(results_pdf["scored"]) == list(
            results_pdf[list(ALL_FEATURES)].notna().all(axis=1)
        )
        assert (
            results_pdf.query("scored and avg_receiving_delay > 11")[
                "prediction"
            ].mean()
            > 0.99
        )
