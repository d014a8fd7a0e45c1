"""Product reports on purchase volume and spend concentration (Pareto and ABC analysis)."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.numbers import money_sum, money_sum_or_zero, ratio
from tallyard.operators.ranking import (
    RunningTotals,
    descending_order,
    running_totals,
    top,
)
from tallyard.operators.sketches import heavy_hitters
from tallyard.operators.skew import lookup_join
from tallyard.sources import Source, load_table
from tallyard.sources.scratch import materialize


def top_products(spark: SparkSession, source: Source, limit: int = 10) -> DataFrame:
    """Return the top products by quantity purchased, with their total cost."""
    product_totals = (
        load_table(spark, source, "purchases")
        .groupBy("description")
        .agg(
            F.sum("quantity").alias("total_quantity_purchased"),
            money_sum("dollars").alias("total_purchase_cost"),
        )
    )
    return top(
        product_totals,
        descending_order("total_quantity_purchased", "description"),
        limit,
    )


def approx_frequent_products(
    spark: SparkSession, source: Source, min_share: float = 0.002
) -> DataFrame:
    """Return the products that account for at least ``min_share`` of all units purchased, excluding returns.

    Approximate counts would be sufficient, but exact aggregation proved faster, so the counts are exact.
    """
    frequent_products = heavy_hitters(
        load_table(spark, source, "purchases"), "description", "quantity", min_share
    )
    return frequent_products.toDF("description", "approx_quantity", "total_quantity")


def abc_product_value(spark: SparkSession, source: Source) -> DataFrame:
    """Return total spend per product, highest first."""
    spend = _aggregate_product_spend(load_table(spark, source, "purchases"))
    return spend.orderBy(*descending_order("total_value", "description")).toDF(
        "description", "total_purchase_value"
    )


def pareto_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Rank products by descending spend, nulls last. Ties share a rank and leave a gap, as in SQL ``RANK()``."""
    cumulative = _compute_running_totals(
        _aggregate_product_spend(load_table(spark, source, "purchases"))
    )
    n_preceding = F.coalesce(
        F.col("products_so_far") - F.col("n_tied"),
        F.lit(cumulative.totals["products_so_far"]),
    )
    ranked = cumulative.rows.select(
        "description", "total_value", (n_preceding + 1).alias("product_rank")
    )
    return ranked.orderBy(*descending_order("total_value", "description"))


def abc_classes(
    spark: SparkSession, source: Source, a_share: float = 0.8, b_share: float = 0.95
) -> DataFrame:
    """Classify products with positive spend as A, B or C by cumulative share of total spend.

    A product is class A if higher-spend products account for less than ``a_share`` of the total, B if less than
    ``b_share``, and C otherwise. Tied products get the same class and shares.
    """
    cumulative = _compute_running_totals(
        _aggregate_product_spend(load_table(spark, source, "purchases")).filter(
            F.col("total_value") > 0
        )
    )
    total_spend = F.lit(cumulative.totals["value_so_far"])
    n_products = F.lit(cumulative.totals["products_so_far"])
    preceding_spend = F.col("value_so_far") - F.col("tied_value")
    within_a, within_b = (
        preceding_spend < total_spend * F.lit(Decimal(str(share)))
        for share in (a_share, b_share)
    )
    return cumulative.rows.select(
        "description",
        "total_value",
        ratio(F.col("total_value"), total_spend).alias("spend_share"),
        ratio(F.col("value_so_far"), total_spend).alias("cumulative_share"),
        ratio(F.col("products_so_far"), n_products).alias("product_share"),
        F.when(within_a, "A").when(within_b, "B").otherwise("C").alias("abc_class"),
    )


def _aggregate_product_spend(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("description").agg(
        money_sum("dollars").alias("total_value")
    )


def _compute_running_totals(products: DataFrame) -> RunningTotals:
    """Add the count and spend of each product's tie group, and running totals of both in descending spend order."""
    products = materialize(products, "product-spend")
    tie_groups = (
        products.filter(F.col("total_value").isNotNull())
        .groupBy("total_value")
        .agg(
            F.count("*").alias("n_tied"),
            money_sum_or_zero("total_value").alias("tied_value"),
        )
    )
    cumulative = running_totals(
        tie_groups,
        F.desc("total_value"),
        {"products_so_far": "n_tied", "value_so_far": "tied_value"},
    )
    return RunningTotals(
        lookup_join(products, cumulative.rows, "total_value", "left"), cumulative.totals
    )
