"""Freight cost analysis and diagnostics for a linear regression fitted on all clean invoices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.numbers import money_sum, ratio
from tallyard.models.base import Model
from tallyard.models.linear import LinearModel, fit_least_squares
from tallyard.models.store import save_model
from tallyard.operators.frames import literal_counts, create_single_row_df
from tallyard.operators.metrics import regression_scores
from tallyard.operators.profiling import histogram, scatter_series
from tallyard.operators.statistics import correlations
from tallyard.plans.freight.dataset import (
    FEATURES,
    MEASURES,
    SAMPLE_ORDER,
    TARGET,
    OrderSizes,
    clean_invoices,
)
from tallyard.sources import Source, load_table
from tallyard.sources.scratch import materialize

# Even a perfect fit has floating-point error, which must not be reported as a surcharge.
_ROUNDING_TOLERANCE = 1e-6


def freight_correlations(spark: SparkSession, source: Source) -> DataFrame:
    """Compute pairwise correlations between quantity, dollar amount and freight in the raw invoices."""
    return correlations(load_table(spark, source, "vendor_invoice"), MEASURES)


def freight_scatter(spark: SparkSession, source: Source) -> DataFrame:
    """Return two scatter plot points per clean invoice: freight against quantity and against dollar amount."""
    return scatter_series(
        clean_invoices(load_table(spark, source, "vendor_invoice")), FEATURES, TARGET
    )


def bulk_discount(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the per-unit freight discount of the top quantity quartile relative to the bottom quartile."""
    return OrderSizes(
        _materialize_clean_invoices(spark, source, "quantity", TARGET)
    ).bulk_discount()


def freight_linear(
    spark: SparkSession, source: Source, model_dir: str | None = None
) -> DataFrame:
    """Fit the linear model used for quotes and forecasts on all clean invoices, and return its coefficients.

    The model is saved to ``model_dir`` if provided.
    """
    model = fit_linear_freight_model(load_table(spark, source, "vendor_invoice"))
    if model_dir:
        save_model(spark, model, model_dir, name="linear")
    return create_single_row_df(spark, get_linear_terms(spark, model)).select(
        *literal_counts(n=model.n), "*"
    )


def regression_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the linear model's in-sample R-squared, MAE, RMSE and MAPE."""
    residuals_df = _with_in_sample_residuals(
        _materialize_clean_invoices(spark, source, *MEASURES)
    )
    return regression_scores(residuals_df, TARGET, ["prediction"]).drop("model")


def residual_diagnostics(spark: SparkSession, source: Source) -> DataFrame:
    """Return every clean invoice with the linear model's prediction and residual, by ascending dollar amount."""
    return sort_by_value(
        _with_in_sample_residuals(_materialize_clean_invoices(spark, source, "*"))
    )


def residual_histogram(
    spark: SparkSession, source: Source, bins: int = 45
) -> DataFrame:
    """Return a histogram of the linear model's residuals."""
    return residual_bins(
        _with_in_sample_residuals(
            _materialize_clean_invoices(spark, source, *MEASURES)
        ),
        bins,
    )


def freight_overcharge(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each vendor's actual freight with the linear model's predictions, to support negotiation."""
    vendor_totals_df = (
        _with_in_sample_residuals(
            _materialize_clean_invoices(spark, source, "vendorname", *MEASURES)
        )
        .groupBy("vendorname")
        .agg(
            F.count("*").alias("n_invoices"),
            money_sum(TARGET).alias("actual_freight"),
            F.sum("prediction").alias("expected_freight"),
        )
    )
    expected = F.col("expected_freight")
    excess = F.col("actual_freight") - expected
    return vendor_totals_df.withColumns(
        {
            "excess": excess,
            "excess_pct": F.when(expected > 0, 100 * ratio(excess, expected)),
        }
    )


def freight_surcharges(
    spark: SparkSession, source: Source, multiple: float = 3.0
) -> DataFrame:
    """Return clean invoices to dispute: those whose linear model residual exceeds ``multiple`` times the RMSE."""
    residuals_df = _with_in_sample_residuals(
        _materialize_clean_invoices(spark, source, "*")
    )
    invoices_df = residuals_df.withColumnsRenamed(
        {"prediction": "expected_freight", "residual": "excess"}
    )
    expected = F.col("expected_freight")
    excess = F.col("excess")
    threshold = F.lit(
        invoices_df.agg(multiple * F.sqrt(F.avg(excess * excess))).first()[0]
    ).cast("double")
    metrics = {
        "excess_pct": F.when(expected > 0, 100 * ratio(excess, expected)),
        "excess_limit": threshold,
    }
    return invoices_df.filter(excess - threshold > _ROUNDING_TOLERANCE).withColumns(
        metrics
    )


def fit_linear_freight_model(invoices_df: DataFrame) -> LinearModel:
    """Clean the raw invoices and fit a least-squares freight model."""
    return fit_least_squares(clean_invoices(invoices_df), FEATURES, TARGET)


def get_linear_terms(
    spark: SparkSession, model: LinearModel
) -> dict[str, float | None]:
    """Return a linear freight model's intercept, coefficients and prediction for the sample order."""
    coefficients = {
        f"coef_{feature}": value for feature, value in model.coefficients.items()
    }
    return {
        "intercept": model.intercept,
        **coefficients,
        "sample_prediction": model.predict_one(spark, SAMPLE_ORDER),
    }


def with_residuals(model: Model, invoices_df: DataFrame) -> DataFrame:
    """Add the ``prediction`` and ``residual`` (actual minus predicted freight) columns."""
    return model.predict(invoices_df).withColumn(
        "residual", F.col(TARGET) - F.col("prediction")
    )


def residual_bins(residuals_df: DataFrame, bins: int) -> DataFrame:
    """Build a histogram of residuals, treating them as equal if they differ only by rounding, as in a perfect fit."""
    return histogram(residuals_df, "residual", bins, noise=1e-9)


def sort_by_value(invoices_df: DataFrame) -> DataFrame:
    """Sort distinct invoices by dollar amount, breaking ties by hash so common amounts do not skew partitions."""
    return (
        invoices_df.withColumn("_tie_break", F.hash("*"))
        .orderBy("dollars", "_tie_break")
        .drop("_tie_break")
    )


def _materialize_clean_invoices(
    spark: SparkSession, source: Source, *columns: str
) -> DataFrame:
    """Materialize the given columns of the clean invoices so that later passes do not repeat the deduplication."""
    return materialize(
        clean_invoices(load_table(spark, source, "vendor_invoice")).select(*columns),
        "clean-invoices",
    )


def _with_in_sample_residuals(clean_df: DataFrame) -> DataFrame:
    return with_residuals(fit_least_squares(clean_df, FEATURES, TARGET), clean_df)
