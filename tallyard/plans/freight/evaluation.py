"""Evaluate a saved freight model separately from its training run."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.models.store import load_model
from tallyard.operators.frames import literal_counts
from tallyard.operators.metrics import regression_scores
from tallyard.operators.profiling import scatter_series
from tallyard.operators.sampling import ROW_ID
from tallyard.operators.statistics import correlations
from tallyard.plans.freight.analysis import sort_by_value, residual_bins, with_residuals
from tallyard.plans.freight.dataset import (
    FEATURES,
    MEASURES,
    TARGET,
    OrderSizes,
    split_invoices,
)
from tallyard.plans.freight.training import freight_train
from tallyard.sources import Source, load_table
from tallyard.sources.publish import publish
from tallyard.sources.scratch import materialize, new_scratch_path


def freight_evaluate(
    spark: SparkSession, source: Source, model_dir: str, output: Source | None = None
) -> DataFrame:
    """Load the model saved by ``freight_train`` and evaluate it on that run's test set.

    Returns one summary row. Reports written to ``output``: ``held_out_predictions`` and ``residual_histogram`` for
    the test set, and ``correlations``, ``bulk_discount`` and ``freight_scatter`` for all clean invoices.
    """
    saved_model = load_model(spark, model_dir)
    split = split_invoices(
        load_table(spark, source, "vendor_invoice"), **saved_model.split_settings()
    )
    predictions_df = materialize(
        with_residuals(saved_model.model, split.test).drop(ROW_ID, "split"),
        "held-out-freight",
    )
    published = publish(
        spark,
        output,
        {
            "held_out_predictions": sort_by_value(predictions_df),
            "residual_histogram": lambda: residual_bins(predictions_df, bins=45),
            "correlations": correlations(split.rows, MEASURES),
            "bulk_discount": lambda: OrderSizes(split.rows).bulk_discount(),
            "freight_scatter": scatter_series(split.rows, FEATURES, TARGET),
        },
    )
    correlations_df = published.read(spark, "correlations")
    discount_df = published.read(spark, "bulk_discount")

    def get_correlation(a: str, b: str) -> Column:
        return (
            correlations_df.filter((F.col("col_a") == a) & (F.col("col_b") == b))
            .select("r")
            .scalar()
            .alias(f"corr_{a}_{b}")
        )

    return regression_scores(predictions_df, TARGET, ["prediction"]).select(
        F.lit(saved_model.notes["name"]).alias("model"),
        *literal_counts(n_clean=split.n, n_test=split.n_test),
        "r2",
        "mae",
        "rmse",
        "mape",
        get_correlation("quantity", "dollars"),
        get_correlation("quantity", "freight"),
        get_correlation("dollars", "freight"),
        *(
            discount_df.select(column).scalar().alias(column)
            for column in ("low_per_unit", "high_per_unit")
        ),
    )


def freight_trial(
    spark: SparkSession, source: Source, output: Source | None = None
) -> DataFrame:
    """Train, save, reload and evaluate a freight model in a scratch directory, leaving the deployed model unchanged."""
    model_dir = new_scratch_path(spark, "freight-model")
    freight_train(spark, source, model_dir, output)
    return freight_evaluate(spark, source, model_dir, output)
