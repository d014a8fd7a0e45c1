"""Predict freight for orders that have not been invoiced yet.

Each job accepts a ``model_dir`` containing any saved freight model. If omitted, the job first fits the linear model
on the source's invoices.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.numbers import money_sum, ratio
from tallyard.functions.predicates import all_not_null
from tallyard.models.base import Model
from tallyard.models.store import load_model, save_model
from tallyard.plans.freight.analysis import fit_linear_freight_model
from tallyard.plans.freight.dataset import FEATURES
from tallyard.sources import Source, load_table
from tallyard.sources.scratch import new_scratch_path

# Heuristic that buyers use without a model: freight is about 1% of the order amount.
_APPROX_FREIGHT_RATIO = 0.01


def freight_quote(
    spark: SparkSession, source: Source, model_dir: str | None = None
) -> DataFrame:
    """Predict freight for each planned order: in total, as a percentage of the order amount, and per unit.

    Requests missing a quantity or dollar amount are kept with null predictions.
    """
    requests_df = _load_requests(spark, source).select("request_id", *FEATURES)
    quotes_df = _load_quote_model(spark, source, model_dir).predict(
        requests_df, "predicted_freight"
    )
    freight = F.col("predicted_freight")
    quantity = F.col("quantity")
    dollars = F.col("dollars")

    def divide_freight_by(divisor: Column) -> Column:
        return F.when(divisor > 0, ratio(freight, divisor)).otherwise(0.0)

    metrics = {
        "freight_pct": 100 * divide_freight_by(dollars),
        "freight_per_unit": divide_freight_by(quantity),
        "rough_guide": dollars * _APPROX_FREIGHT_RATIO / F.greatest(quantity, F.lit(1)),
    }
    return quotes_df.withColumns(
        {name: F.when(all_not_null(FEATURES), expr) for name, expr in metrics.items()}
    )


def freight_unit_curve(
    spark: SparkSession,
    source: Source,
    model_dir: str | None = None,
    step: int = 10,
    largest: int = 2000,
) -> DataFrame:
    """Predict freight per unit for each planned order over a range of quantities, holding its dollar amount fixed."""
    quantities = F.explode(
        F.sequence(F.lit(step).cast("bigint"), F.lit(largest), F.lit(step))
    )
    requests_df = _load_requests(spark, source).filter(F.col("dollars").isNotNull())
    # The input is small before the explode; an explicit partition count stops AQE from coalescing it into one task.
    repartitioned_df = requests_df.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), F.xxhash64("request_id")
    )
    points_df = repartitioned_df.select(
        "request_id", quantities.alias("quantity"), "dollars"
    )
    quotes_df = _load_quote_model(spark, source, model_dir).predict(
        points_df, "predicted_freight"
    )
    return quotes_df.withColumn(
        "freight_per_unit", ratio(F.col("predicted_freight"), F.col("quantity"))
    )


def open_order_freight_forecast(
    spark: SparkSession, source: Source, model_dir: str | None = None
) -> DataFrame:
    """Forecast freight and landed cost for each purchase order that has no invoice yet."""
    orders_df = (
        load_table(spark, source, "purchases")
        .filter(F.col("ponumber").isNotNull())
        .groupBy("ponumber")
        .agg(F.sum("quantity").alias("quantity"), money_sum("dollars").alias("dollars"))
    )
    invoiced_df = (
        load_table(spark, source, "vendor_invoice").select("ponumber").distinct()
    )
    open_orders_df = orders_df.join(invoiced_df, "ponumber", "anti")
    forecast_df = _load_quote_model(spark, source, model_dir).predict(
        open_orders_df, "predicted_freight"
    )
    return forecast_df.withColumn(
        "landed_cost", F.col("dollars") + F.col("predicted_freight")
    )


def _load_requests(spark: SparkSession, source: Source) -> DataFrame:
    return load_table(spark, source, "freight_requests").dropDuplicates(["request_id"])


def _load_quote_model(
    spark: SparkSession, source: Source, model_dir: str | None
) -> Model:
    """Load a saved model, fitting and saving one first if needed, so that predictions match those of later runs."""
    if model_dir is None:
        model_dir = new_scratch_path(spark, "freight-model")
        save_model(
            spark,
            fit_linear_freight_model(load_table(spark, source, "vendor_invoice")),
            model_dir,
            name="linear",
        )
    return load_model(spark, model_dir).model
