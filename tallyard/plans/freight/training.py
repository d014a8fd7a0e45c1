"""Train the three candidate freight models, compare them on the test set, and save the selected model."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.predicates import all_not_null
from tallyard.models.base import Model, with_model_predictions
from tallyard.models.encoding import Encoding
from tallyard.models.examples import Examples
from tallyard.models.linear import fit_least_squares
from tallyard.models.store import save_model
from tallyard.models.trees import TreeSettings, fit_forest, fit_tree
from tallyard.operators.frames import literal_counts, create_small_df
from tallyard.operators.metrics import select_best_model, regression_scores
from tallyard.operators.profiling import describe, missing_values
from tallyard.operators.sampling import (
    DEFAULT_SEED,
    DEFAULT_TEST_SHARE,
    ROW_ID,
    Split,
    hold_out,
    with_copy_ids,
)
from tallyard.operators.statistics import correlations
from tallyard.plans.freight.analysis import get_linear_terms, with_residuals
from tallyard.plans.freight.dataset import (
    FEATURES,
    MEASURES,
    SAMPLE_ORDER,
    TARGET,
    OrderSizes,
    split_invoices,
)
from tallyard.session import run_concurrently
from tallyard.sources import Source, load_table
from tallyard.sources.publish import publish
from tallyard.sources.scratch import materialize, new_scratch_path

# Large enough to give each discrete value of the encoded features its own bin.
_MAX_BINS = 512


def _fit_linear(examples: Examples, encoding: Encoding, seed: int) -> Model:
    return fit_least_squares(examples.rows, examples.features, examples.target)


def _fit_tree(examples: Examples, encoding: Encoding, seed: int) -> Model:
    return fit_tree(examples, TreeSettings(max_depth=5), seed, _MAX_BINS, encoding)


def _fit_forest(examples: Examples, encoding: Encoding, seed: int) -> Model:
    return fit_forest(
        examples,
        "all",
        n_trees=100,
        max_depth=6,
        seed=seed,
        bins=_MAX_BINS,
        encoding=encoding,
    )


# Ordered by complexity, so that ties go to the simpler model.
_CANDIDATE_TRAINERS = {"linear": _fit_linear, "tree": _fit_tree, "forest": _fit_forest}


def freight_tree(
    spark: SparkSession, source: Source, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit a regression tree of depth 5 on the training invoices and predict freight for every clean invoice."""
    return _fit_and_predict(
        load_table(spark, source, "vendor_invoice"), _fit_tree, seed
    )


def freight_forest(
    spark: SparkSession, source: Source, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit 100 bagged trees of depth 6 on the training invoices and predict freight for every clean invoice."""
    return _fit_and_predict(
        load_table(spark, source, "vendor_invoice"), _fit_forest, seed
    )


def freight_train(
    spark: SparkSession,
    source: Source,
    model_dir: str | None = None,
    output: Source | None = None,
    criterion: str = "r2",
    test_share: float = DEFAULT_TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train linear, tree and forest models, return their test scores, and save the best to ``model_dir``.

    ``criterion`` must be ``r2``, ``mae`` or ``rmse``. Reports written to ``output``: ``model_comparison`` and the
    best model's ``held_out_predictions``.
    """
    if criterion not in ("r2", "mae", "rmse"):
        raise ValueError(
            f"Models are compared by r2, mae or rmse, not by {criterion!r}"
        )
    split = split_invoices(
        load_table(spark, source, "vendor_invoice"), test_share, seed
    )
    models = _fit_candidates(split, seed)
    scores = _evaluate_on_test_set(split, models, places=4).collect()
    best_name = select_best_model(scores, criterion)
    sample_predictions = {
        name: model.predict_one(spark, SAMPLE_ORDER) for name, model in models.items()
    }
    comparison_df = create_small_df(
        spark,
        [
            (
                name,
                split.n_train,
                split.n_test,
                *metrics,
                name == best_name,
                sample_predictions[name],
            )
            for name, *metrics in scores
        ],
        "model string, n_train bigint, n_test bigint, r2 double, mae double, rmse double, "
        "is_best boolean, sample_prediction double",
    ).withColumn("sample_prediction", F.round("sample_prediction", 4))
    predictions_df = with_residuals(models[best_name], split.test).drop(ROW_ID, "split")
    publish(
        spark,
        output,
        {"model_comparison": comparison_df, "held_out_predictions": predictions_df},
    )
    model_dir = model_dir or new_scratch_path(spark, "freight-model")
    save_model(
        spark, models[best_name], model_dir, name=best_name, split=split.settings
    )
    return comparison_df


def freight_study(
    spark: SparkSession,
    source: Source,
    model_dir: str | None = None,
    output: Source | None = None,
    test_share: float = DEFAULT_TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run exploratory analysis on the raw invoices, compare the three models, and save the linear model.

    Duplicates and rows with zero or negative freight are kept. The linear model is saved regardless of its score,
    because its coefficients can be explained to a vendor. Reports written to ``output``: ``raw_statistics``,
    ``missing_values``, ``correlations``, ``model_comparison`` and ``held_out_predictions``.
    """
    invoices_df = load_table(spark, source, "vendor_invoice")
    complete_df = with_copy_ids(
        invoices_df.filter(all_not_null(MEASURES)).select(*MEASURES)
    )
    split = hold_out(materialize(complete_df, "complete-invoices"), test_share, seed)
    models = _fit_candidates(split, seed)
    scores = _evaluate_on_test_set(split, models, places=3).collect()
    reports = {
        "raw_statistics": lambda: describe(invoices_df),
        "missing_values": missing_values(invoices_df),
        "correlations": correlations(invoices_df, MEASURES),
        "model_comparison": create_small_df(
            spark, scores, "model string, r2 double, mae double, rmse double"
        ),
        "held_out_predictions": with_residuals(models["linear"], split.test).drop(
            ROW_ID, "split"
        ),
    }
    publish(spark, output, reports)
    save_model(
        spark,
        models["linear"],
        model_dir or new_scratch_path(spark, "freight-model"),
        name="linear",
    )

    summary = {f"{row['model']}_r2": row["r2"] for row in scores} | get_linear_terms(
        spark, models["linear"]
    )
    discount_df = OrderSizes(invoices_df).bulk_discount()
    return discount_df.select(
        "q25",
        "q75",
        "low_per_unit",
        "high_per_unit",
        *literal_counts(n_rows=split.n, n_test=split.n_test),
        *(F.lit(value).cast("double").alias(name) for name, value in summary.items()),
    )


def _fit_and_predict(
    invoices_df: DataFrame, fit: Callable[[Examples, Encoding, int], Model], seed: int
) -> DataFrame:
    split = split_invoices(invoices_df, seed=seed)
    examples = Examples.from_split(split, FEATURES, TARGET)
    return (
        fit(examples, Encoding.for_amounts(examples), seed)
        .predict(split.rows)
        .drop(ROW_ID)
    )


def _fit_candidates(split: Split, seed: int) -> dict[str, Model]:
    examples = Examples.from_split(split, FEATURES, TARGET)
    encoding = Encoding.for_amounts(examples)
    with examples.laid_out(encoding.feature, encoding.target) as shared_examples:
        fit_tasks = {
            name: partial(fit, shared_examples, encoding, seed)
            for name, fit in _CANDIDATE_TRAINERS.items()
        }
        return run_concurrently(split.rows.sparkSession, fit_tasks)


def _evaluate_on_test_set(
    split: Split, models: Mapping[str, Model], places: int
) -> DataFrame:
    scores_df = regression_scores(
        with_model_predictions(models, split.test), TARGET, list(models), places
    )
    return scores_df.select("model", "r2", "mae", "rmse")
