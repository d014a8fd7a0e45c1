"""Build and publish all ten standard reports in one run."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.numbers import money_sum
from tallyard.plans.reports.inventory import (
    estimated_sales,
    inventory_change_by_store,
    inventory_turnover,
)
from tallyard.plans.reports.margins import price_margin
from tallyard.plans.reports.products import abc_product_value, pareto_rank, top_products
from tallyard.plans.reports.vendors import (
    top_vendors,
    vendor_dependency,
    vendor_freight_ratio,
)
from tallyard.sources import Source, load_tables, open_database
from tallyard.sources.publish import publish
from tallyard.sources.schemas import PURCHASING_TABLES
from tallyard.sources.scratch import materialize

# Map each report to the measure it is sorted by. The first group needs only spend per vendor and product.
_SPEND_REPORTS = {
    top_vendors: "total_purchase_value",
    top_products: "total_quantity_purchased",
    abc_product_value: "total_purchase_value",
    vendor_dependency: "total_purchase_value",
    pareto_rank: "total_value",
}
_OTHER_REPORTS = {
    inventory_change_by_store: "inventory_change",
    vendor_freight_ratio: "freight_percentage",
    price_margin: "potential_profit",
    inventory_turnover: "inventory_used",
    estimated_sales: "estimated_sales",
}


def report_pack(
    spark: SparkSession, source: Source, database: Source | None = None
) -> DataFrame:
    """Publish the ten vendor, product and inventory reports as tables in ``database``, creating it if needed.

    Returns each table's row count and measure total, read back after writing. Uses a temporary database if
    none is given.
    """
    tables = load_tables(spark, source, PURCHASING_TABLES)
    target = open_database(spark, database, "reports")
    # Five reports only aggregate by vendor or product, so pre-aggregate to share a single scan of purchases.
    spend = (
        tables["purchases"]
        .groupBy("vendorname", "description")
        .agg(F.sum("quantity").alias("quantity"), money_sum("dollars").alias("dollars"))
    )
    spend_tables = {"purchases": materialize(spend, "spend")}

    measures = _SPEND_REPORTS | _OTHER_REPORTS
    reports = {
        fn.__name__: partial(
            fn, spark, spend_tables if fn in _SPEND_REPORTS else tables
        )
        for fn in measures
    }
    publish(spark, target, reports)
    totals = (
        target.read(spark, report.__name__).agg(
            F.lit(report.__name__).alias("report"),
            F.count("*").alias("n_rows"),
            F.sum(F.col(measure).cast("decimal(38,2)")).alias("measure_total"),
        )
        for report, measure in measures.items()
    )
    return reduce(DataFrame.union, totals)
