"""Risk model predictions formatted for display to clerks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.functions.predicates import all_not_null
from tallyard.models.base import Model
from tallyard.operators.metrics import predicted_class

PREDICTION_COLUMNS = ("scored", "prediction", "label", "risk_proba")

_UNTRAINED_MODEL_MESSAGE = "The risk model is untrained, as there were no labelled invoices; train it again before scoring"


def with_risk_prediction(
    model: Model, invoices: DataFrame, places: int | None = 4
) -> DataFrame:
    """Add a ``scored`` flag and, for scored rows, the prediction (1/0), label ('RISKY'/'NORMAL') and probability.

    The class is predicted before the probability is rounded to ``places``. Supports batch and streaming DataFrames.
    If the model is untrained, any invoice with no null features fails the job instead of getting a null prediction.
    """
    probability = F.col("_probability")
    if not model.is_trained:
        probability = F.when(
            all_not_null(model.features), F.raise_error(_UNTRAINED_MODEL_MESSAGE)
        ).cast("double")
    prediction = predicted_class(probability)
    prediction_columns = {
        "scored": probability.isNotNull(),
        "prediction": prediction,
        "label": F.when(prediction == 1, "RISKY").when(prediction == 0, "NORMAL"),
        "risk_proba": probability if places is None else F.round(probability, places),
    }
    return (
        model.predict(invoices, "_probability")
        .withColumns(prediction_columns)
        .drop("_probability")
    )
