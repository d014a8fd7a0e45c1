"""Stock reorder, transfer and valuation reports. Each position is counted once, as in ``product_stock_flow``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.dates import parse_day
from tallyard.functions.numbers import zero_if_null, ratio
from tallyard.operators.skew import find_hot_keys, lookup_join
from tallyard.plans.reports.inventory import stock_positions
from tallyard.plans.risk.orders import receiving_delay
from tallyard.sources import Source, load_table


def reorder_plan(
    spark: SparkSession, source: Source, period_days: int = 365
) -> DataFrame:
    """Return positions whose closing stock is below the reorder point, with the shortfall and latest vendor.

    ``period_days`` is the number of days between the two snapshots. A delivery is a purchase line with positive
    quantity, received on or after its order date. Positions without deliveries have no lead time and are excluded.
    """
    shortages = _with_shortages(spark, source, period_days).filter(
        F.col("units_short").isNotNull()
    )
    return shortages.select(
        "inventoryid",
        "store",
        "description",
        F.col("closing").alias("ending_inventory"),
        _estimated_sales_expr().alias("estimated_sales"),
        ratio(F.col("days_waited"), F.col("n_deliveries")).alias("lead_days"),
        "reorder_point",
        "units_short",
        "last.vendorname",
        "last.purchaseprice",
    )


def stock_transfers(
    spark: SparkSession, source: Source, period_days: int = 365
) -> DataFrame:
    """Return units to transfer and to buy for products with shortages in some positions and idle stock in others.

    Shortages are defined as in ``reorder_plan`` and idle stock as in ``stock_valuation``. The snapshots have no pack
    sizes, so units of all sizes are treated as interchangeable. Positions with a null description are excluded.
    """
    units_to_move = F.least("units_short", "units_idle")
    return (
        _with_shortages(spark, source, period_days)
        .filter(F.col("description").isNotNull())
        .groupBy("description")
        .agg(
            F.count("units_short").alias("n_short"),
            F.sum("units_short").alias("units_short"),
            F.count_if(_is_idle()).alias("n_idle"),
            F.sum(F.when(_is_idle(), F.col("closing"))).alias("units_idle"),
        )
        .filter((F.col("n_short") > 0) & (F.col("n_idle") > 0))
        .withColumns(
            {
                "units_to_move": units_to_move,
                "units_to_buy": F.col("units_short") - units_to_move,
            }
        )
    )


def stock_valuation(spark: SparkSession, source: Source) -> DataFrame:
    """Return the value of each store's opening, closing and idle (no estimated sales) stock at purchase cost.

    Positions with no purchase cost fall back to the product's average cost, and are unpriced if that is also null.
    """
    purchases = load_table(spark, source, "purchases")
    has_cost = (F.col("quantity") > 0) & (F.col("dollars") > 0)
    unit_cost = ratio(
        *(F.sum(F.when(has_cost, F.col(name))) for name in ("dollars", "quantity"))
    )
    purchase_stats = purchases.groupBy("inventoryid").agg(
        F.sum("quantity").alias("purchased"), unit_cost.alias("own_cost")
    )
    product_costs = purchases.groupBy("description").agg(
        unit_cost.alias("product_cost")
    )
    hot_keys = find_hot_keys(
        load_table(spark, source, "begin_inventory"), "description"
    )
    positions = stock_positions(spark, source).join(
        purchase_stats, "inventoryid", "left"
    )

    cost = F.coalesce("own_cost", "product_cost")
    is_idle = _is_idle()
    return (
        lookup_join(positions, product_costs, "description", "left", hot_keys)
        .groupBy("store")
        .agg(
            F.count("*").alias("n_positions"),
            F.count_if(cost.isNull()).alias("n_unpriced"),
            zero_if_null(F.sum(F.col("opening") * cost)).alias("opening_value"),
            zero_if_null(F.sum(F.col("closing") * cost)).alias("closing_value"),
            F.count_if(is_idle).alias("n_idle"),
            zero_if_null(F.sum(F.when(is_idle, F.col("closing") * cost))).alias(
                "idle_value"
            ),
        )
    )


def _with_shortages(spark: SparkSession, source: Source, period_days: int) -> DataFrame:
    """Return all positions with delivery statistics, ``reorder_point`` and ``units_short`` (null if no shortfall)."""
    if period_days < 1:
        raise ValueError(
            f"The stock counts lie at least a day apart, not {period_days}"
        )
    is_delivery = (F.col("quantity") > 0) & (F.col("delay") >= 0)
    latest_then_cheapest = F.struct(
        (-F.unix_date(parse_day("podate"))).alias("age"),
        F.col("purchaseprice").isNull().alias("unpriced"),
        "purchaseprice",
        F.col("vendorname").isNull().alias("unnamed"),
        "vendorname",
    )
    purchase_stats = (
        load_table(spark, source, "purchases")
        .withColumn("delay", receiving_delay())
        .groupBy("inventoryid")
        .agg(
            F.sum("quantity").alias("purchased"),
            F.count_if(is_delivery).alias("n_deliveries"),
            F.sum(F.when(is_delivery, F.col("delay"))).alias("days_waited"),
            F.min(F.when(is_delivery, latest_then_cheapest)).alias("last"),
        )
    )
    # Use integer ceiling division, since floating-point error could round an exact quotient up to the next integer.
    numerator = _estimated_sales_expr().cast("decimal(19,0)") * F.col(
        "days_waited"
    ).cast("decimal(17,0)")
    divisor = F.col("n_deliveries") * period_days
    reorder_point = F.when(
        (divisor > 0) & (_estimated_sales_expr() > 0),
        F.call_function("div", numerator + divisor - 1, divisor),
    )
    shortfall = F.col("reorder_point") - F.col("closing")
    return (
        stock_positions(spark, source)
        .join(purchase_stats, "inventoryid", "left")
        .withColumn("reorder_point", reorder_point)
        .withColumn("units_short", F.when(shortfall > 0, shortfall))
    )


def _is_idle() -> Column:
    return (F.col("closing") > 0) & (_estimated_sales_expr() <= 0)


def _estimated_sales_expr() -> Column:
    return F.col("opening") + zero_if_null("purchased") - F.col("closing")
