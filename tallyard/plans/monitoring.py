"""Monitor saved models for performance drift."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyard.functions.dates import parse_day
from tallyard.models.base import Model
from tallyard.models.store import load_model
from tallyard.operators.metrics import (
    confusion_aggregates,
    regression_aggregates,
    with_classifier_scores,
)
from tallyard.plans.freight.analysis import freight_linear
from tallyard.plans.freight.dataset import TARGET, clean_invoices
from tallyard.plans.risk.labels import LABEL, invoice_labels
from tallyard.plans.risk.training import risk_tree
from tallyard.sources import Source, load_table
from tallyard.sources.scratch import new_scratch_path

# An overall error below this threshold is effectively zero, so error ratios would be meaningless.
_ERROR_TOLERANCE = 1e-6


def model_drift(
    spark: SparkSession,
    source: Source,
    freight_model_dir: str | None = None,
    risk_model_dir: str | None = None,
) -> DataFrame:
    """Compute each saved model's error metrics by invoice month.

    An ``error_ratio`` consistently above 1 indicates that the model needs retraining. Pass one or both model
    directories. If neither is given, the linear freight model and the risk tree are trained and saved first.
    """
    if not freight_model_dir and not risk_model_dir:
        freight_model_dir = new_scratch_path(spark, "freight-model")
        risk_model_dir = new_scratch_path(spark, "risk-model")
        freight_linear(spark, source, freight_model_dir)
        risk_tree(spark, source, risk_model_dir)
    reports = []
    if freight_model_dir:
        invoices_df = clean_invoices(load_table(spark, source, "vendor_invoice"))
        reports.append(
            _compute_monthly_freight_metrics(
                load_model(spark, freight_model_dir).model, invoices_df
            )
        )
    if risk_model_dir:
        reports.append(
            _compute_monthly_risk_metrics(
                load_model(spark, risk_model_dir).model, invoice_labels(spark, source)
            )
        )
    monthly_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), reports
    )

    model_window = Window.partitionBy("model")
    overall_error = F.sum(F.col("error") * F.col("n")).over(model_window) / F.sum(
        "n"
    ).over(model_window)
    error_ratio = F.when(
        overall_error >= _ERROR_TOLERANCE, F.col("error") / overall_error
    )
    return monthly_df.withColumn("error_ratio", error_ratio).drop("error")


def _compute_monthly_freight_metrics(model: Model, invoices_df: DataFrame) -> DataFrame:
    monthly_df = _aggregate_by_month(
        "freight",
        model.predict(invoices_df),
        regression_aggregates(TARGET, "prediction"),
    )
    return monthly_df.withColumn("error", F.col("mae"))


def _compute_monthly_risk_metrics(model: Model, invoices_df: DataFrame) -> DataFrame:
    monthly_df = with_classifier_scores(
        _aggregate_by_month(
            "risk",
            model.predict(invoices_df),
            confusion_aggregates(LABEL, "prediction"),
        )
    )
    error_rate = (F.col("fp") + F.col("fn")) / F.col("n")
    return monthly_df.select(
        "model",
        "invoice_month",
        "n",
        (F.col("tp") + F.col("fn")).alias("n_risky"),
        "fp",
        "fn",
        error_rate.alias("error_rate"),
        "f1_risky",
        error_rate.alias("error"),
    )


def _aggregate_by_month(
    model_name: str, predictions_df: DataFrame, metrics: dict[str, Column]
) -> DataFrame:
    month = F.trunc(parse_day("invoicedate"), "month").alias("invoice_month")
    agg_exprs = (expr.alias(metric_name) for metric_name, expr in metrics.items())
    return (
        predictions_df.groupBy(month)
        .agg(F.count("*").alias("n"), *agg_exprs)
        .select(F.lit(model_name).alias("model"), "*")
    )
