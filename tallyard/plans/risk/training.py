"""Training, tuning and evaluation of the invoice-risk classifiers."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.models.base import Model, with_model_predictions
from tallyard.models.examples import Examples
from tallyard.models.linear import fit_logistic
from tallyard.models.store import save_model
from tallyard.models.trees import (
    TreeSettings,
    feature_importances,
    fit_forest,
    fit_tree,
)
from tallyard.models.tuning import TreeGrid, TreeSearch, search_trees
from tallyard.operators.frames import (
    literal_counts,
    create_single_row_df,
    create_small_df,
)
from tallyard.operators.metrics import (
    CONFUSION_CELLS,
    class_report,
    confusion_counts,
    predicted_class,
    with_classifier_scores,
)
from tallyard.operators.profiling import describe, missing_values
from tallyard.operators.sampling import DEFAULT_SEED, DEFAULT_TEST_SHARE, ROW_ID, Split
from tallyard.operators.scaling import balanced_weights
from tallyard.operators.statistics import correlations, welch_tests
from tallyard.plans.risk.analysis import build_exploration_charts, filter_significant
from tallyard.plans.risk.dataset import (
    ALL_FEATURES,
    FEATURES,
    split_labelled,
    split_reconciled,
    materialize_labelled,
)
from tallyard.plans.risk.labels import (
    DERIVED_COLUMNS,
    LABEL,
    invoice_labels,
    invoice_reconciliation,
)
from tallyard.plans.risk.verdicts import with_risk_prediction
from tallyard.session import run_concurrently
from tallyard.sources import Source
from tallyard.sources.publish import publish
from tallyard.sources.scratch import new_scratch_path

# Sample invoice scored by each saved model as a sanity check in its report.
SAMPLE_INVOICE = {
    "invoice_quantity": 20,
    "invoice_dollars": 1500,
    "freight": 120,
    "days_po_to_invoice": 5,
    "days_to_pay": 10,
    "total_brands": 3,
    "total_item_quantity": 200,
    "total_item_dollars": 1400,
    "avg_receiving_delay": 6,
}

_BASELINE_TREE_SETTINGS = TreeSettings(max_depth=5)


def risk_logistic(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a class-balanced logistic regression on all labelled invoices and return its coefficients.

    Positive coefficients indicate higher risk. They apply to features standardized by ``center`` and ``scale``.
    The result is empty if there is only one class.
    """
    labelled_df = materialize_labelled(invoice_labels(spark, source))
    class_counts = dict(labelled_df.groupBy(LABEL).count().collect())
    terms = []
    if len(class_counts) > 1:
        weights = balanced_weights(class_counts)
        model = fit_logistic(
            Examples(labelled_df, FEATURES, LABEL, sum(class_counts.values()), weights)
        )
        centers = model.scaling.centers
        scales = model.scaling.scales
        terms = [
            (name, model.coefficients[name], centers[name], scales[name])
            for name in FEATURES
        ]
        terms.append(("intercept", model.intercept, None, None))
    return create_small_df(
        spark, terms, "term string, coefficient double, center double, scale double"
    )


def risk_tree(
    spark: SparkSession,
    source: Source,
    model_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a class-balanced, depth-5 decision tree on the training set and score every labelled invoice.

    The model is saved to ``model_dir`` if provided.
    """
    split = split_labelled(invoice_labels(spark, source), seed=seed)
    model = fit_baseline_tree(build_balanced_examples(split), seed)
    if model_dir:
        save_model(spark, model, model_dir, name="tree", split=split.settings)
    return _score_all(model, split)


def risk_forest(
    spark: SparkSession,
    source: Source,
    model_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a class-balanced, 100-tree random forest on the training set and score every labelled invoice.

    The model is saved to ``model_dir`` if provided.
    """
    split = split_labelled(invoice_labels(spark, source), seed=seed)
    model = _fit_forest(build_balanced_examples(split), seed)
    if model_dir:
        save_model(spark, model, model_dir, name="forest", split=split.settings)
    return _score_all(model, split)


def feature_importance(
    spark: SparkSession, source: Source, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the feature importances of the class-balanced, depth-5 decision tree."""
    split = split_labelled(invoice_labels(spark, source), seed=seed)
    return feature_importances(
        spark, fit_baseline_tree(build_balanced_examples(split), seed)
    )


def tune_decision_tree(
    spark: SparkSession,
    source: Source,
    model_dir: str | None = None,
    output: Source | None = None,
    seed: int = DEFAULT_SEED,
    grid: TreeGrid = TreeGrid(),
) -> DataFrame:
    """Run a cross-validated grid search on the training set, maximizing F1 for the risky class.

    The best model is refitted, its ``held_out_scores`` are written to ``output``, and it is saved to ``model_dir`` if
    provided. This is the same tree that ``invoice_train`` saves.
    """
    split = split_labelled(invoice_labels(spark, source), seed=seed)
    search = search_trees(build_balanced_examples(split), grid, seed)
    counts = confusion_counts(
        search.model.predict(split.test, "tuned_tree"), LABEL, ["tuned_tree"]
    )
    scores = with_classifier_scores(counts, places=4).withColumn(
        "best_params", F.lit(str(search.best))
    )
    publish(spark, output, {"held_out_scores": scores})
    if model_dir:
        save_model(
            spark,
            search.model,
            model_dir,
            name="tuned_tree",
            settings=str(search.best),
            split=split.settings,
        )
    return search.scores(spark)


def invoice_train(
    spark: SparkSession,
    source: Source,
    model_dir: str | None = None,
    output: Source | None = None,
    test_share: float = DEFAULT_TEST_SHARE,
    seed: int = DEFAULT_SEED,
    grid: TreeGrid = TreeGrid(),
) -> DataFrame:
    """Train three class-balanced classifiers and a tuned tree, and return their test-set metrics.

    The tuned tree is saved to ``model_dir`` even if another model outperforms it, because it is interpretable.
    Writes ``model_comparison`` and ``classification_reports`` to ``output``, plus ``tuning``,
    ``feature_importance`` and ``sample_invoice`` for the tuned tree.
    """
    split = split_labelled(invoice_labels(spark, source), test_share, seed)
    evaluation = _Contest.run(build_balanced_examples(split), split.test, grid, seed)
    comparison = with_classifier_scores(evaluation.counts, places=4).select(
        "model",
        *literal_counts(
            n_train=split.n_train,
            n_test=split.n_test,
            test_risky=split.test_sizes.get(1, 0),
        ),
        *CONFUSION_CELLS,
        "accuracy",
        "f1_weighted",
        "f1_risky",
        F.when(F.col("model") == "tuned_tree", str(evaluation.search.best)).alias(
            "best_params"
        ),
    )
    publish(
        spark, output, {"model_comparison": comparison, **evaluation.reports(spark)}
    )
    evaluation.save_tuned_tree(spark, model_dir, split=split.settings)
    return comparison


def invoice_study(
    spark: SparkSession,
    source: Source,
    model_dir: str | None = None,
    output: Source | None = None,
    test_share: float = DEFAULT_TEST_SHARE,
    seed: int = DEFAULT_SEED,
    grid: TreeGrid = TreeGrid(),
) -> DataFrame:
    """Compare the ``invoice_train`` models on uncleaned reconciliation data, with nine features and no class weights.

    The tuned tree is saved to ``model_dir`` for forms that collect all nine features. In addition to that job's
    reports, writes ``statistics``, ``missing_values``, ``correlations``, ``welch_tests``, ``significant_features``,
    ``untuned_feature_importance`` and the ``reconciliation_explore`` charts to ``output``.
    """
    dataset = split_reconciled(invoice_reconciliation(spark, source), test_share, seed)
    split = dataset.split
    evaluation = _Contest.run(
        Examples.from_split(split, ALL_FEATURES, LABEL), split.test, grid, seed
    )
    n_risky = split.rows.filter(F.col(LABEL) == 1).count()
    comparison = with_classifier_scores(evaluation.counts).select(
        "model",
        *literal_counts(n_rows=split.n, n_risky=n_risky, n_test=split.n_test),
        *CONFUSION_CELLS,
        "accuracy",
        "recall_risky",
        "f1_risky",
    )
    reports = {
        "statistics": lambda: describe(dataset.reconciled),
        "missing_values": missing_values(dataset.reconciled),
        **build_exploration_charts(dataset.reconciled),
        "untuned_feature_importance": feature_importances(
            spark, evaluation.untuned_tree
        ),
        "correlations": correlations(dataset.reconciled, [*ALL_FEATURES, LABEL]),
        "welch_tests": welch_tests(dataset.reconciled, ALL_FEATURES, LABEL),
        "model_comparison": comparison,
    }
    output_store = publish(spark, output, reports | evaluation.reports(spark))
    publish(
        spark,
        output_store,
        {
            "significant_features": filter_significant(
                output_store.read(spark, "welch_tests")
            )
        },
    )
    evaluation.save_tuned_tree(spark, model_dir)
    return comparison


def label_leakage_audit(
    spark: SparkSession,
    source: Source,
    test_share: float = DEFAULT_TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare importances and metrics of the untuned ``invoice_study`` tree with and without label-leaking features."""
    split = split_reconciled(
        invoice_reconciliation(spark, source), test_share, seed
    ).split

    def audit(name: str, features: tuple[str, ...]) -> DataFrame:
        tree = fit_baseline_tree(Examples.from_split(split, features, LABEL), seed)
        scores = with_classifier_scores(
            confusion_counts(tree.predict(split.test), LABEL, ["prediction"])
        ).first()
        return feature_importances(spark, tree).select(
            F.lit(name).alias("feature_set"),
            "feature",
            (~F.col("feature").isin(*FEATURES)).alias("behind_label"),
            *literal_counts(n_rows=split.n, n_test=split.n_test),
            "importance",
            *(
                F.lit(scores[metric]).alias(metric)
                for metric in ("accuracy", "recall_risky")
            ),
        )

    feature_sets = {"nine": ALL_FEATURES, "six": FEATURES}
    audits = run_concurrently(
        spark,
        {
            name: partial(audit, name, features)
            for name, features in feature_sets.items()
        },
    )
    return audits["nine"].union(audits["six"]).filter(F.lit(split.n_train > 0))


def build_balanced_examples(split: Split) -> Examples:
    """Build training examples from a labelled invoice split, with the six features and balanced class weights."""
    return Examples.from_split(split, FEATURES, LABEL, balanced=True)


def fit_baseline_tree(examples: Examples, seed: int = DEFAULT_SEED) -> Model:
    return fit_tree(examples, _BASELINE_TREE_SETTINGS, seed)


def _fit_forest(examples: Examples, seed: int) -> Model:
    return fit_forest(
        examples, features_per_split="sqrt", n_trees=100, max_depth=6, seed=seed
    )


@dataclass(frozen=True)
class _Contest:
    """Results of comparing the four classifiers: the grid search, untuned tree and test-set confusion counts."""

    search: TreeSearch
    untuned_tree: Model
    counts: DataFrame

    @classmethod
    def run(
        cls, examples: Examples, test_df: DataFrame, grid: TreeGrid, seed: int
    ) -> "_Contest":
        spark = test_df.sparkSession
        fit_actions = {
            "logistic": partial(fit_logistic, examples),
            "tree": partial(
                fit_tree, examples, _BASELINE_TREE_SETTINGS, seed, grid.bins
            ),
            "forest": partial(_fit_forest, examples, seed),
            "search": partial(search_trees, examples, grid, seed),
        }
        models = run_concurrently(spark, fit_actions)
        search = models.pop("search")
        models["tuned_tree"] = search.model
        counts = confusion_counts(
            with_model_predictions(models, test_df), LABEL, list(models)
        )
        return cls(
            search,
            models["tree"],
            create_small_df(spark, counts.collect(), counts.schema.toDDL()),
        )

    def reports(self, spark: SparkSession) -> dict[str, DataFrame]:
        tree = self.search.model
        sample_df = create_single_row_df(
            spark, {name: SAMPLE_INVOICE[name] for name in tree.features}
        )
        return {
            "classification_reports": class_report(self.counts),
            "tuning": self.search.scores(spark),
            "feature_importance": feature_importances(spark, tree),
            "sample_invoice": with_risk_prediction(
                tree, sample_df.filter(F.lit(tree.is_trained))
            ),
        }

    def save_tuned_tree(
        self, spark: SparkSession, model_dir: str | None, **metadata: object
    ) -> None:
        model_dir = model_dir or new_scratch_path(spark, "risk-model")
        save_model(
            spark,
            self.search.model,
            model_dir,
            name="tuned_tree",
            settings=str(self.search.best),
            **metadata,
        )


def _score_all(model: Model, split: Split) -> DataFrame:
    scored_df = model.predict(split.rows, "risk_proba").drop(ROW_ID, *DERIVED_COLUMNS)
    return scored_df.withColumn("prediction", predicted_class(F.col("risk_proba")))
