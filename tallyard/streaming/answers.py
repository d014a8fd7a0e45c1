"""Streaming jobs that score each request or invoice once, on first arrival."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyard.functions.dates import parse_day
from tallyard.functions.predicates import all_of, all_not_null
from tallyard.models.store import load_model
from tallyard.operators.skew import (
    key_range_predicate,
    lookup_join,
    filter_by_batch_keys,
)
from tallyard.plans.risk.labels import RiskRules
from tallyard.plans.risk.orders import order_totals
from tallyard.plans.risk.verdicts import with_risk_prediction
from tallyard.sources.schemas import INVOICE_DATES, column_named
from tallyard.sources.scratch import materialize
from tallyard.streaming.copies import deduplicate_stream
from tallyard.streaming.feeds import (
    RESULTS_TABLE,
    get_result_table,
    start_foreach_batch,
    write_stream,
    write_once,
)

REJECTED_TABLE = "rejected"


def quote_requests(
    freight_requests: DataFrame, model_dir: str, folder: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate freight requests by ID and predict their cost with the saved freight model."""
    model = load_model(freight_requests.sparkSession, model_dir).model
    predictions_df = model.predict(
        deduplicate_stream(freight_requests, ["request_id"]), "predicted_freight"
    )
    return write_stream(
        predictions_df.select("request_id", "requested_at", "predicted_freight"),
        folder,
        every=every,
    )


def score_requests(
    risk_requests: DataFrame, model_dir: str, folder: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate risk requests by ID and score them with the saved risk model."""
    model = load_model(risk_requests.sparkSession, model_dir).model
    predictions_df = with_risk_prediction(
        model, deduplicate_stream(risk_requests, ["request_id"])
    )
    results_df = predictions_df.select(
        "request_id", "requested_at", "scored", "label", "risk_proba"
    )
    return write_stream(results_df, folder, every=every)


def flag_invoices(
    vendor_invoice: DataFrame,
    stored_purchases: DataFrame,
    folder: str,
    every: str | None = None,
    rules: RiskRules = RiskRules(),
) -> StreamingQuery:
    """Label each distinct invoice 'risky' or 'normal' against a snapshot of the purchase lines taken at job start.

    Invoices that cannot be classified are written to a separate ``rejected`` table in ``folder``.
    """
    spark = vendor_invoice.sparkSession
    totals_df = order_totals(stored_purchases).select(
        "ponumber", "total_item_dollars", "avg_receiving_delay"
    )
    orders_df = materialize(totals_df.orderBy("ponumber"), "order-totals")
    schema = vendor_invoice.withColumn("status", F.lit(REJECTED_TABLE)).schema
    results_table, rejected_table = (
        get_result_table(spark, folder, name).create_if_absent(schema)
        for name in (RESULTS_TABLE, REJECTED_TABLE)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        labeled_df = _with_status(batch_df, orders_df, rules).persist()
        rejected_df = labeled_df.filter(F.col("status") == REJECTED_TABLE)
        if results_table.progress != rejected_table.progress:
            # The last run stopped between the two writes. Its results are final, even if purchase lines have changed.
            rejected_df = batch_df.subtract(
                results_table.read_newest_part().drop("status")
            ).withColumn("status", F.lit(REJECTED_TABLE))
        try:
            write_once(
                results_table,
                labeled_df.filter(F.col("status") != REJECTED_TABLE),
                batch_id,
            )
            write_once(rejected_table, rejected_df, batch_id)
        finally:
            labeled_df.unpersist()
            batch_df.unpersist()

    return start_foreach_batch(
        deduplicate_stream(vendor_invoice), folder, process_batch, every
    )


def _with_status(
    invoices_df: DataFrame, orders_df: DataFrame, rules: RiskRules
) -> DataFrame:
    # Prefilter orders to this batch's join keys; a plain left join would scan and shuffle all orders on every batch.
    orders_in_range_df = orders_df.filter(key_range_predicate(invoices_df, "ponumber"))
    batch_orders_df = filter_by_batch_keys(
        orders_in_range_df, invoices_df, "ponumber", invoices_df.count()
    )
    has_valid_dates = all_of(parse_day(column).isNotNull() for column in INVOICE_DATES)
    is_valid = has_valid_dates & all_not_null(
        ["quantity", "freight", "total_item_dollars"]
    )
    status = (
        F.when(~is_valid, REJECTED_TABLE)
        .when(rules.risky("dollars"), "risky")
        .otherwise("normal")
    )
    joined_df = lookup_join(invoices_df, batch_orders_df, "ponumber", "left")
    return joined_df.select(
        *map(column_named, invoices_df.columns), status.alias("status")
    )
