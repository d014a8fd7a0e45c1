"""Aggregate purchase lines into the order-level metrics used for invoice reconciliation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.dates import days_between
from tallyard.functions.numbers import money_sum, zero_if_null
from tallyard.sources import Source, load_table

ORDER_METRIC_COLUMNS = (
    "total_brands",
    "total_item_quantity",
    "total_item_dollars",
    "avg_receiving_delay",
)


def receiving_delay() -> Column:
    """Return the number of days from a purchase line's order date to its receiving date."""
    return days_between("podate", "receivingdate")


def order_totals(purchases: DataFrame, unknown_as_zero: bool = True) -> DataFrame:
    """Return the distinct brand count, total quantity, total value and average receiving delay per order.

    If an order's quantities or values are all null, that total is 0, or null when ``unknown_as_zero`` is false. This
    affects reconciliation: an invoice can mismatch a total of 0, but cannot be compared with a null total.
    """
    sums = {
        "total_item_quantity": F.sum("quantity"),
        "total_item_dollars": money_sum("dollars"),
    }
    return (
        purchases.filter(F.col("ponumber").isNotNull())
        .groupBy("ponumber")
        .agg(
            F.count_distinct("brand").alias("total_brands"),
            *(
                (zero_if_null(total) if unknown_as_zero else total).alias(name)
                for name, total in sums.items()
            ),
            F.avg(receiving_delay()).alias("avg_receiving_delay"),
        )
    )


def po_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the lines of each purchase order: distinct brands, quantity, value and average receiving delay."""
    return order_totals(load_table(spark, source, "purchases"))
