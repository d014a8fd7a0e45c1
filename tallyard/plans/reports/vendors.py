"""Vendor reports covering spend, freight costs and supplier dependency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.dates import parse_day
from tallyard.functions.numbers import (
    money_sum,
    money_sum_or_zero,
    zero_if_null,
    percentage,
    ratio,
)
from tallyard.functions.predicates import all_not_null
from tallyard.operators.ranking import descending_order, top
from tallyard.operators.sketches import approximate_distinct, fingerprint
from tallyard.plans.risk.labels import LABEL, labelled_invoices
from tallyard.plans.risk.orders import receiving_delay
from tallyard.sources import Source, load_table
from tallyard.sources.schemas import INVOICE_COLUMNS


def top_vendors(spark: SparkSession, source: Source, limit: int = 10) -> DataFrame:
    """Return the top vendors by total spend, with the quantity purchased from each."""
    vendor_spend = (
        load_table(spark, source, "purchases")
        .groupBy("vendorname")
        .agg(
            money_sum("dollars").alias("total_purchase_value"),
            F.sum("quantity").alias("total_items_purchased"),
        )
    )
    return top(
        vendor_spend, descending_order("total_purchase_value", "vendorname"), limit
    )


def vendor_freight_ratio(spark: SparkSession, source: Source) -> DataFrame:
    """Return each vendor's freight as a percentage of invoice value, highest first, to identify costly shipping."""
    totals = (
        load_table(spark, source, "vendor_invoice")
        .groupBy("vendorname")
        .agg(
            money_sum("dollars").alias("total_invoice_value"),
            money_sum("freight").alias("total_freight_cost"),
        )
    )
    return with_freight_percentage(totals).orderBy(
        *descending_order("freight_percentage", "vendorname")
    )


def with_freight_percentage(totals: DataFrame) -> DataFrame:
    """Add freight as a percentage of invoice value, rounded to 2 decimal places; null if the invoice value is 0."""
    freight_percentage = percentage(
        F.col("total_freight_cost"), F.col("total_invoice_value")
    )
    return totals.withColumn("freight_percentage", freight_percentage)


def vendor_dependency(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct product count and total spend per vendor, ordered by spend descending."""
    return (
        load_table(spark, source, "purchases")
        .groupBy("vendorname")
        .agg(
            F.count_distinct("description").alias("number_of_products"),
            money_sum("dollars").alias("total_purchase_value"),
        )
        .orderBy(*descending_order("total_purchase_value", "vendorname"))
    )


def approx_vendor_dependency(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact spend and approximate distinct product and order counts per vendor in a single shuffle."""
    return (
        load_table(spark, source, "purchases")
        .withColumn("product", fingerprint("description"))
        .groupBy("vendorname")
        .agg(
            money_sum("dollars").alias("total_purchase_value"),
            approximate_distinct("product").alias("approx_products"),
            approximate_distinct("ponumber").alias("approx_orders"),
        )
    )


def sole_source_exposure(spark: SparkSession, source: Source) -> DataFrame:
    """Measure supply risk per vendor: the number of sole-source products and their share of overall spend.

    Purchase lines with a null vendor or product are excluded.
    """
    vendor_product_spend = (
        load_table(spark, source, "purchases")
        .filter(all_not_null(["vendorname", "description"]))
        .groupBy("vendorname", "description")
        .agg(money_sum("dollars").alias("spend"))
    )
    sole_source_totals = (
        vendor_product_spend.groupBy("description")
        .agg(
            F.count("*").alias("n_vendors"),
            F.min("vendorname").alias("vendorname"),
            F.min("spend").alias("spend"),
        )
        .filter(F.col("n_vendors") == 1)
        .groupBy("vendorname")
        .agg(
            F.count("*").alias("sole_products"), money_sum("spend").alias("sole_spend")
        )
    )
    vendor_totals = vendor_product_spend.groupBy("vendorname").agg(
        F.count("*").alias("number_of_products"),
        money_sum_or_zero("spend").alias("total_spend"),
    )
    return vendor_totals.join(sole_source_totals, "vendorname", "left").select(
        "vendorname",
        "number_of_products",
        zero_if_null("sole_products").alias("sole_products"),
        "total_spend",
        zero_if_null("sole_spend").alias("sole_spend"),
        ratio(
            zero_if_null("sole_spend"),
            vendor_product_spend.agg(F.sum("spend")).scalar(),
        ).alias("exposure"),
    )


def vendor_payment_timing(spark: SparkSession, source: Source) -> DataFrame:
    """Return days-to-pay statistics and the unpaid invoice value per vendor.

    Rows that differ only in ``paydate`` are deduplicated into one invoice with the earliest valid pay date. An
    invoice is counted as unclear if it has non-null pay dates but none of them is valid.
    """
    invoices = (
        load_table(spark, source, "vendor_invoice")
        .groupBy(*(column for column in INVOICE_COLUMNS if column != "paydate"))
        .agg(
            F.min(parse_day("paydate")).alias("paid_on"),
            (F.count("paydate") == 0).alias("unpaid"),
        )
    )
    is_paid = F.col("paid_on").isNotNull()
    is_unpaid = F.col("unpaid")
    days_to_pay = F.col("days")
    return (
        invoices.withColumn("days", F.datediff("paid_on", parse_day("invoicedate")))
        .groupBy("vendorname")
        .agg(
            F.count("*").alias("n_invoices"),
            F.count_if(is_paid).alias("n_paid"),
            F.count_if(is_unpaid).alias("n_unpaid"),
            F.count_if(~is_paid & ~is_unpaid).alias("n_unclear"),
            money_sum_or_zero(F.when(is_unpaid, F.col("dollars"))).alias(
                "unpaid_value"
            ),
            money_sum_or_zero(F.when(~is_paid & ~is_unpaid, F.col("dollars"))).alias(
                "unclear_value"
            ),
            F.count(days_to_pay).alias("n_timed"),
            F.avg(days_to_pay).alias("avg_days_to_pay"),
            # The exact median stores one count per distinct value, and day differences have bounded cardinality.
            F.median(days_to_pay).alias("median_days_to_pay"),
            F.max(days_to_pay).alias("max_days_to_pay"),
        )
    )


def vendor_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Return spend, product count, receiving delay, freight percentage and invoice risk per vendor in either table."""
    purchases = load_table(spark, source, "purchases")
    invoices = load_table(spark, source, "vendor_invoice")
    purchasing = purchases.groupBy("vendorname").agg(
        money_sum("dollars").alias("total_purchase_value"),
        F.count_distinct("description").alias("number_of_products"),
        F.avg(receiving_delay()).alias("avg_receiving_delay"),
    )
    freight = invoices.groupBy("vendorname").agg(
        (100 * ratio(F.sum("freight"), F.sum("dollars"))).alias("freight_percentage")
    )
    risk = (
        labelled_invoices(invoices, purchases)
        .groupBy("vendorname")
        .agg(F.count("*").alias("n_labelled"), F.sum(LABEL).alias("n_risky"))
    )
    # A union followed by a groupBy acts as a null-safe, three-way full outer join on vendor name.
    metrics = purchasing.unionByName(freight, allowMissingColumns=True).unionByName(
        risk, allowMissingColumns=True
    )
    return (
        metrics.groupBy("vendorname")
        .agg(*(F.max(column).alias(column) for column in metrics.columns[1:]))
        .fillna(0, ["number_of_products", "n_labelled", "n_risky"])
    )
