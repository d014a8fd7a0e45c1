"""Format predictions for display in the freight and risk request forms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.display import dollars_and_cents, percent, unit_price
from tallyard.plans.freight.quotes import freight_quote
from tallyard.plans.risk.scoring import score_invoice_risk_nine
from tallyard.sources import Source


def request_answer_text(
    spark: SparkSession,
    source: Source,
    freight_model_dir: str | None = None,
    risk_model_dir: str | None = None,
) -> DataFrame:
    """Return the response text for each freight and risk request. The text is null if an input value is missing."""
    quotes_df = freight_quote(spark, source, freight_model_dir).select(
        F.lit("freight").alias("form"),
        "request_id",
        dollars_and_cents(F.col("predicted_freight")).alias("freight_text"),
        percent(F.col("freight_pct")).alias("share_text"),
        unit_price(F.col("freight_per_unit")).alias("per_unit_text"),
    )
    risk_scores_df = score_invoice_risk_nine(spark, source, risk_model_dir).select(
        F.lit("risk").alias("form"),
        "request_id",
        F.concat("label", F.lit(" INVOICE")).alias("verdict_text"),
        percent(100 * F.col("risk_proba"), places=1).alias("probability_text"),
    )
    return quotes_df.unionByName(risk_scores_df, allowMissingColumns=True)
