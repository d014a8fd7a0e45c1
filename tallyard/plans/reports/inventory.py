"""Inventory movement reports comparing the opening and closing snapshots.

The standard reports join the snapshots many-to-many on ``inventoryid``, so positions with duplicate rows are
counted more than once. To get the same totals without the join fan-out, the closing snapshot is pre-aggregated
to one row per position and each opening row is weighted by the number of rows it would have matched.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.numbers import zero_if_null, ratio
from tallyard.functions.predicates import all_not_null
from tallyard.operators.ranking import descending_order, top
from tallyard.operators.skew import lookup_join
from tallyard.sources import Source, load_table


def inventory_change_by_store(spark: SparkSession, source: Source) -> DataFrame:
    """Return each store's net inventory change over the period, largest gain first."""
    stores = _aggregate_matched_stock(spark, source, "store")
    change = F.col("ending_inventory") - F.col("beginning_inventory")
    return stores.withColumn("inventory_change", change).orderBy(
        *descending_order("inventory_change", "store")
    )


def inventory_turnover(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product's net inventory decrease over the period, largest first."""
    products = _aggregate_matched_stock(spark, source, "description")
    units_used = F.col("beginning_inventory") - F.col("ending_inventory")
    return products.withColumn("inventory_used", units_used).orderBy(
        *descending_order("inventory_used", "description")
    )


def estimated_sales(spark: SparkSession, source: Source, limit: int = 10) -> DataFrame:
    """Return the top products by estimated sales: opening stock plus purchases minus closing stock.

    As in the standard report, a position's stock is counted once per purchase line, and products with no
    purchases get a null estimate. Use ``product_stock_flow`` to count stock only once.
    """
    n_lines = F.coalesce("n_lines", F.lit(1))
    positions = (
        _aggregate_closing_stock(load_table(spark, source, "end_inventory"))
        .join(
            _aggregate_purchases(load_table(spark, source, "purchases")),
            "inventoryid",
            "left",
        )
        .select(
            "inventoryid",
            (F.col("n_partners") * n_lines).alias("n_partners"),
            (F.col("closing") * n_lines).alias("closing"),
            (F.col("purchased") * F.col("n_partners")).alias("purchased"),
        )
    )
    opening = load_table(spark, source, "begin_inventory").select(
        "inventoryid", "description", "onhand"
    )
    products = (
        lookup_join(opening, positions, "inventoryid")
        .groupBy("description")
        .agg(*_stock_sum_exprs(), F.sum("purchased").alias("total_purchased"))
    )
    return top(
        _with_estimated_sales(products),
        descending_order("estimated_sales", "description"),
        limit,
    )


def product_stock_flow(spark: SparkSession, source: Source) -> DataFrame:
    """Return estimated sales and stock cover (closing stock / sales) per product, counting each position once.

    Positions with duplicate rows use their maximum on-hand quantity. A high ``stock_cover`` indicates overstock,
    and ``n_out_of_stock`` counts the positions with zero or negative closing stock.
    """
    products = (
        stock_positions(spark, source)
        .join(
            _aggregate_purchases(load_table(spark, source, "purchases")),
            "inventoryid",
            "left",
        )
        .groupBy("description")
        .agg(
            F.count("*").alias("n_positions"),
            F.count_if(F.col("closing") <= 0).alias("n_out_of_stock"),
            F.sum("opening").alias("beginning_inventory"),
            F.sum(zero_if_null("purchased")).alias("total_purchased"),
            F.sum("closing").alias("ending_inventory"),
        )
    )
    sales = F.col("estimated_sales")
    stock_cover = F.when(sales > 0, ratio(F.col("ending_inventory"), sales))
    return _with_estimated_sales(products).withColumn("stock_cover", stock_cover)


def stock_positions(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per position counted in both snapshots, with max quantities and min store and description."""
    opening = (
        load_table(spark, source, "begin_inventory")
        .groupBy("inventoryid")
        .agg(
            F.min("store").alias("store"),
            F.min("description").alias("description"),
            F.max("onhand").alias("opening"),
        )
    )
    closing = (
        load_table(spark, source, "end_inventory")
        .groupBy("inventoryid")
        .agg(F.max("onhand").alias("closing"))
    )
    return opening.join(closing, "inventoryid").filter(
        all_not_null(["opening", "closing"])
    )


def _aggregate_matched_stock(
    spark: SparkSession, source: Source, group_col: str
) -> DataFrame:
    """Sum opening and closing stock by the opening snapshot's ``group_col``, for positions in both snapshots."""
    opening = load_table(spark, source, "begin_inventory").select(
        "inventoryid", group_col, "onhand"
    )
    closing = _aggregate_closing_stock(load_table(spark, source, "end_inventory"))
    return (
        lookup_join(opening, closing, "inventoryid")
        .groupBy(group_col)
        .agg(*_stock_sum_exprs())
    )


def _aggregate_closing_stock(end_inventory: DataFrame) -> DataFrame:
    return end_inventory.groupBy("inventoryid").agg(
        F.count("*").alias("n_partners"), F.sum("onhand").alias("closing")
    )


def _aggregate_purchases(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("inventoryid").agg(
        F.count("*").alias("n_lines"), F.sum("quantity").alias("purchased")
    )


def _stock_sum_exprs() -> list[Column]:
    return [
        F.sum(F.col("onhand") * F.col("n_partners")).alias("beginning_inventory"),
        F.sum("closing").alias("ending_inventory"),
    ]


def _with_estimated_sales(products: DataFrame) -> DataFrame:
    sales = (
        F.col("beginning_inventory")
        + F.col("total_purchased")
        - F.col("ending_inventory")
    )
    return products.withColumn("estimated_sales", sales)
