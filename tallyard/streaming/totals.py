"""Streaming aggregations per vendor and per order. Each micro-batch upserts only the rows that changed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyard.functions.dates import parse_day
from tallyard.functions.numbers import money_sum, money_sum_or_zero
from tallyard.plans.reports.vendors import with_freight_percentage
from tallyard.plans.risk.labels import RiskRules
from tallyard.streaming.copies import deduplicate_stream
from tallyard.streaming.feeds import write_stream


def track_vendor_spend(
    purchases: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each vendor's running line count, spend and quantity as purchase lines arrive."""
    spend_df = purchases.groupBy("vendorname").agg(
        F.count("*").alias("n_lines"),
        money_sum("dollars").alias("total_purchase_value"),
        F.sum("quantity").alias("total_items_purchased"),
    )
    return write_stream(spend_df, folder, ["vendorname"], every)


def track_monthly_freight(
    vendor_invoice: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the freight percentage per vendor and month. Late invoices update their original invoice month."""
    month = F.trunc(parse_day("invoicedate"), "month").alias("invoice_month")
    monthly_totals_df = vendor_invoice.groupBy("vendorname", month).agg(
        F.count("*").alias("n_invoices"),
        money_sum("dollars").alias("total_invoice_value"),
        money_sum("freight").alias("total_freight_cost"),
    )
    return write_stream(
        with_freight_percentage(monthly_totals_df),
        folder,
        ["vendorname", "invoice_month"],
        every,
    )


def track_billing_status(
    purchases: DataFrame,
    vendor_invoice: DataFrame,
    folder: str,
    every: str | None = None,
    rules: RiskRules = RiskRules(),
) -> StreamingQuery:
    """Keep each order's billing status current while its lines and invoices arrive in any order.

    The two streams are stacked and summed per order rather than joined, so an order's state is four numbers and a
    status can be revised any number of times. Repeated invoices count once; repeated lines count each time.
    """
    has_po_number = F.col("ponumber").isNotNull()
    lines_df = purchases.filter(has_po_number).select("ponumber", "dollars")
    invoices_df = deduplicate_stream(vendor_invoice.filter(has_po_number)).select(
        "ponumber", "dollars"
    )
    is_invoice = F.col("billed")
    orders_df = (
        lines_df.withColumn("billed", F.lit(False))
        .union(invoices_df.withColumn("billed", F.lit(True)))
        .groupBy("ponumber")
        .agg(
            F.count_if(~is_invoice).alias("n_lines"),
            F.count_if(is_invoice).alias("n_invoices"),
            money_sum_or_zero(F.when(~is_invoice, F.col("dollars"))).alias(
                "line_dollars"
            ),
            money_sum_or_zero(F.when(is_invoice, F.col("dollars"))).alias(
                "invoiced_dollars"
            ),
        )
    )
    status = (
        F.when(F.col("n_invoices") == 0, "no_invoice")
        .when(F.col("n_lines") == 0, "no_lines")
        .when(rules.mismatch("invoiced_dollars", "line_dollars"), "mismatch")
        .otherwise("matched")
    )
    return write_stream(
        orders_df.withColumn("status", status), folder, ["ponumber"], every
    )
