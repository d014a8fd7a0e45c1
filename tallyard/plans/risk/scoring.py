"""Batch scoring of the invoice risk requests submitted by clerks.

Each job takes a ``model_dir`` containing a saved risk model. If omitted, the job trains a depth-5 decision tree on the
source's invoices, saves it, and scores with the reloaded model.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyard.models.examples import Examples
from tallyard.models.store import load_model, save_model
from tallyard.plans.risk.dataset import ALL_FEATURES, split_labelled, split_reconciled
from tallyard.plans.risk.labels import LABEL, invoice_labels, invoice_reconciliation
from tallyard.plans.risk.training import build_balanced_examples, fit_baseline_tree
from tallyard.plans.risk.verdicts import PREDICTION_COLUMNS, with_risk_prediction
from tallyard.sources import Source, load_table
from tallyard.sources.scratch import new_scratch_path


def score_invoice_risk(
    spark: SparkSession, source: Source, model_dir: str | None = None
) -> DataFrame:
    """Classify submitted invoices as normal or risky using six features, rounding probabilities to 4 decimals."""
    requests = load_table(spark, source, "risk_requests")
    model_dir = model_dir or _train_and_save_tree(
        build_balanced_examples(split_labelled(invoice_labels(spark, source)))
    )
    return _score_requests(requests, model_dir, places=4)


def score_invoice_risk_nine(
    spark: SparkSession, source: Source, model_dir: str | None = None
) -> DataFrame:
    """Classify submitted invoices with a nine-feature model, such as the one saved by ``invoice_study``."""
    requests = load_table(spark, source, "risk_requests")
    if model_dir is None:
        split = split_reconciled(invoice_reconciliation(spark, source)).split
        model_dir = _train_and_save_tree(
            Examples.from_split(split, ALL_FEATURES, LABEL)
        )
    return _score_requests(requests, model_dir, places=None)


def _train_and_save_tree(examples: Examples) -> str:
    spark = examples.rows.sparkSession
    model_dir = new_scratch_path(spark, "risk-model")
    save_model(spark, fit_baseline_tree(examples), model_dir, name="tree")
    return model_dir


def _score_requests(
    requests: DataFrame, model_dir: str, places: int | None
) -> DataFrame:
    model = load_model(requests.sparkSession, model_dir).model
    return with_risk_prediction(
        model, requests.dropDuplicates(["request_id"]), places
    ).select("request_id", *PREDICTION_COLUMNS)
