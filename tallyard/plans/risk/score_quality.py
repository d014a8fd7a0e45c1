"""Evaluate a risk score's classification performance on all labelled invoices.

The default score is a heuristic that serves as the baseline for models. Pass ``model_dir`` to evaluate a saved
model instead, for example on a period outside its training data.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.numbers import clamp
from tallyard.models.store import load_model
from tallyard.operators.curves import ThresholdSweep
from tallyard.operators.metrics import (
    class_report,
    confusion_cells,
    confusion_counts,
    with_classifier_scores,
)
from tallyard.plans.risk.labels import LABEL, invoice_labels
from tallyard.sources import Source


def heuristic_risk_score() -> Column:
    """Score risk from invoicing delay and freight cost: ``(days to invoice + freight / 100) / 25``, clamped to [0, 1]."""
    return clamp(
        (F.col("days_po_to_invoice") + F.col("freight") / 100) / 25, 0, 1
    ).cast("decimal(7,6)")


def confusion_matrix(
    spark: SparkSession, source: Source, model_dir: str | None = None
) -> DataFrame:
    """Return the confusion matrix, classifying scores above 0.5 as risky."""
    return confusion_cells(_compute_confusion_counts(spark, source, model_dir))


def classification_report(
    spark: SparkSession, source: Source, model_dir: str | None = None
) -> DataFrame:
    """Return per-class precision, recall and F1, with accuracy and the macro and weighted averages."""
    return class_report(_compute_confusion_counts(spark, source, model_dir)).drop(
        "model"
    )


def classifier_metrics(
    spark: SparkSession, source: Source, model_dir: str | None = None
) -> DataFrame:
    """Return one row of confusion counts and summary metrics (4 decimal places) in the model comparison format."""
    return with_classifier_scores(
        _compute_confusion_counts(spark, source, model_dir), places=4
    ).drop("model")


def roc_curve(
    spark: SparkSession, source: Source, model_dir: str | None = None
) -> DataFrame:
    """Return the true and false positive rates at each score threshold, with the area under the curve (AUC)."""
    return ThresholdSweep.of(
        _score_invoices(spark, source, model_dir), LABEL, "score"
    ).roc_curve()


def pr_curve(
    spark: SparkSession, source: Source, model_dir: str | None = None
) -> DataFrame:
    """Return precision and recall at each score threshold, with the area under the curve (AUC)."""
    return ThresholdSweep.of(
        _score_invoices(spark, source, model_dir), LABEL, "score"
    ).precision_recall_curve()


def _compute_confusion_counts(
    spark: SparkSession, source: Source, model_dir: str | None
) -> DataFrame:
    return confusion_counts(_score_invoices(spark, source, model_dir), LABEL, ["score"])


def _score_invoices(
    spark: SparkSession, source: Source, model_dir: str | None
) -> DataFrame:
    if model_dir is None:
        return invoice_labels(spark, source).withColumn("score", heuristic_risk_score())
    return load_model(spark, model_dir).model.predict(
        invoice_labels(spark, source), "score"
    )
