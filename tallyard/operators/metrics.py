"""Regression and classification metrics. Models are evaluated in a single pass, with one prediction column each."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyard.functions.numbers import ratio, ratio_or_zero, varies
from tallyard.operators.frames import aggregate_to_rows, explode_records

# Confusion matrix cells as (actual, predicted); the positive class is risky (1).
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}

_SCORE_COLUMNS = ("precision_score", "recall_score", "f1_score")


def regression_aggregates(label_col: str, prediction_col: str) -> dict[str, Column]:
    """Return aggregate expressions for ``bias`` (mean error), ``r2``, ``mae``, ``rmse`` and ``mape`` (in percent).

    R-squared is null if the actual values are constant, and MAPE is null if any actual value is 0.
    """
    actual = F.col(label_col).cast("double")
    error = actual - F.col(prediction_col)
    mse = F.avg(error * error)
    return {
        "bias": F.avg(error),
        "r2": F.when(varies(actual), 1 - ratio(mse, F.var_pop(actual))),
        "mae": F.avg(F.abs(error)),
        "rmse": F.sqrt(mse),
        "mape": F.when(
            ~F.bool_or(actual == 0), 100 * F.avg(F.abs(ratio(error, actual)))
        ),
    }


def regression_scores(
    scored_df: DataFrame, label_col: str, model_cols: Sequence[str], places: int = 4
) -> DataFrame:
    """Return ``n``, ``r2``, ``mae``, ``rmse`` and ``mape`` (percent) per model, to ``places`` decimals (MAPE to 2)."""
    decimal_places = {"r2": places, "mae": places, "rmse": places, "mape": 2}

    def build_record(model: str) -> dict[str, Column]:
        metrics = regression_aggregates(label_col, model)
        rounded = {
            name: F.round(metrics[name], digits)
            for name, digits in decimal_places.items()
        }
        return {
            "model": F.lit(model),
            "n": F.count(F.col(label_col) - F.col(model)),
            **rounded,
        }

    return aggregate_to_rows(scored_df, map(build_record, model_cols))


def select_best_model(scores: Sequence[Row], metric: str) -> str:
    """Return the name of the best model by ``metric`` (highest ``r2`` or lowest error), taking the first on ties."""
    sign = -1 if metric == "r2" else 1
    return min(
        scores, key=lambda row: math.inf if row[metric] is None else sign * row[metric]
    )["model"]


def predicted_class(probability: Column) -> Column:
    """Return 1 if the positive-class probability exceeds 0.5, otherwise 0; nulls are preserved."""
    return (probability > 0.5).cast("int")


def confusion_aggregates(label_col: str, probability_col: str) -> dict[str, Column]:
    """Return aggregate expressions for ``tn``, ``fp``, ``fn`` and ``tp``."""
    return {
        cell: F.count_if(
            (F.col(label_col) == actual)
            & (predicted_class(F.col(probability_col)) == predicted)
        )
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    }


def confusion_counts(
    scored_df: DataFrame, label_col: str, model_cols: Sequence[str]
) -> DataFrame:
    """Return ``tn``, ``fp``, ``fn`` and ``tp`` for each model's probability column."""
    return aggregate_to_rows(
        scored_df,
        (
            {"model": F.lit(model), **confusion_aggregates(label_col, model)}
            for model in model_cols
        ),
    )


def confusion_cells(counts_df: DataFrame) -> DataFrame:
    """Unpivot one model's ``confusion_counts`` into four rows of ``actual``, ``predicted`` and ``n``."""
    return counts_df.select(
        explode_records(
            {"actual": F.lit(actual), "predicted": F.lit(predicted), "n": F.col(cell)}
            for cell, (actual, predicted) in CONFUSION_CELLS.items()
        )
    )


def class_report(counts_df: DataFrame) -> DataFrame:
    """Return each model's per-class precision, recall and F1, plus accuracy and macro and weighted averages."""
    report = explode_records(
        {"row_name": F.lit(name), **scores} for name, scores in _report_rows().items()
    )
    return counts_df.select("model", report)


def with_classifier_scores(
    counts_df: DataFrame, places: int | None = None
) -> DataFrame:
    """Add summary metrics to the output of ``confusion_counts``, rounded if ``places`` is given."""
    report = _report_rows()
    scores = {
        "accuracy": report["accuracy"]["f1_score"],
        "precision_risky": report["risky"]["precision_score"],
        "recall_risky": report["risky"]["recall_score"],
        "f1_risky": report["risky"]["f1_score"],
        "f1_weighted": report["weighted_avg"]["f1_score"],
    }
    return counts_df.withColumns(
        scores
        if places is None
        else {name: F.round(scores[name], places) for name in scores}
    )


def _report_rows() -> dict[str, dict[str, Column]]:
    """Build classification report expressions from the confusion counts; division by zero yields 0."""
    tn, fp, fn, tp = map(F.col, CONFUSION_CELLS)
    normal = _class_scores(tn, fn, fp)
    risky = _class_scores(tp, fp, fn)
    n = tn + fp + fn + tp
    weighted = {
        name: normal[name] * normal["support"] + risky[name] * risky["support"]
        for name in _SCORE_COLUMNS
    }
    return {
        "normal": normal,
        "risky": risky,
        "accuracy": {
            **dict.fromkeys(_SCORE_COLUMNS, ratio_or_zero(tn + tp, n)),
            "support": n,
        },
        "macro_avg": {
            **{name: (normal[name] + risky[name]) / 2 for name in _SCORE_COLUMNS},
            "support": n,
        },
        "weighted_avg": {
            **{name: ratio_or_zero(weighted[name], n) for name in _SCORE_COLUMNS},
            "support": n,
        },
    }


def _class_scores(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision_score": ratio_or_zero(tp, tp + fp),
        "recall_score": ratio_or_zero(tp, tp + fn),
        "f1_score": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        "support": tp + fn,
    }
