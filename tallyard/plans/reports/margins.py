"""Reports on product margins, before and after freight, and purchase price variance."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyard.functions.dates import parse_day
from tallyard.functions.numbers import money_sum, zero_if_null, ratio
from tallyard.operators.ranking import descending_order, top
from tallyard.operators.skew import find_hot_keys, lookup_join
from tallyard.sources import Source, load_table
from tallyard.sources.scratch import materialize

_MAX_BROADCAST_TOP_ROWS = 50_000


def price_margin(
    spark: SparkSession, source: Source, limit: int = 10, distinct: bool = False
) -> DataFrame:
    """Return the top purchase lines by margin: listed retail price minus purchase price.

    Each line appears once per matching price-list entry; set ``distinct`` to deduplicate the pairs.
    Both sides are pruned before the join to limit fan-out: the top pairs can only come from the top ``limit``
    products by maximum margin, and from the top ``limit`` purchase lines and price-list entries of each.
    """
    costs = load_table(spark, source, "purchases").select(
        "description", "purchaseprice"
    )
    prices = load_table(spark, source, "purchase_prices").select(
        "description", F.col("price").alias("retail_price")
    )
    profit = F.col("retail_price") - F.col("purchaseprice")
    sort_order = descending_order(
        "potential_profit", "description", "purchaseprice", "retail_price"
    )

    lowest_cost = costs.groupBy("description").agg(
        F.min("purchaseprice").alias("purchaseprice")
    )
    highest_price = prices.groupBy("description").agg(
        F.max("retail_price").alias("retail_price")
    )
    max_margins = lowest_cost.join(highest_price, "description").withColumn(
        "potential_profit", profit
    )
    is_cost_null = F.col("purchaseprice").isNull().alias("uncosted")
    candidates = materialize(
        top(max_margins, sort_order, limit).select("description", is_cost_null),
        "margin-leaders",
    )

    def get_top_per_candidate(
        df: DataFrame, sort_key: Column, rank_col: str
    ) -> DataFrame:
        df = df.join(
            F.broadcast(candidates) if limit <= _MAX_BROADCAST_TOP_ROWS else candidates,
            "description",
        )
        window = Window.partitionBy("description").orderBy(sort_key.asc_nulls_last())
        ranked = (df.distinct() if distinct else df).withColumn(
            rank_col, F.row_number().over(window)
        )
        return ranked.filter(F.col(rank_col) <= limit)

    # If all of a product's costs are null, its pairs tie on null profit and ascending retail price breaks the tie.
    price_sort_key = F.when(F.col("uncosted"), 1).otherwise(-1) * F.col("retail_price")
    top_lines = get_top_per_candidate(costs, F.col("purchaseprice"), "cost_place")
    top_prices = get_top_per_candidate(prices, price_sort_key, "price_place")
    pairs = top_lines.join(top_prices, "description").select(
        *costs.columns, "retail_price", profit.alias("potential_profit")
    )
    return top(pairs, sort_order, limit)


def landed_cost_margin(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product's landed unit cost (goods plus freight) and margin against its highest retail price.

    Freight from an order's deduplicated invoices is allocated to its lines pro rata by value. Lines without a
    positive quantity and value, such as returns, are excluded.
    """
    purchases = load_table(spark, source, "purchases")
    lines = purchases.filter((F.col("quantity") > 0) & (F.col("dollars") > 0))
    lines = lines.select("ponumber", "description", "quantity", "dollars")

    invoices = (
        load_table(spark, source, "vendor_invoice")
        .filter(F.col("freight") != 0)
        .distinct()
    )
    order_freight = invoices.groupBy("ponumber").agg(F.sum("freight").alias("freight"))
    order_value = lines.groupBy("ponumber").agg(F.sum("dollars").alias("value"))
    freight_rates = order_freight.join(order_value, "ponumber").select(
        "ponumber", ratio(F.col("freight"), F.col("value")).alias("freight_per_dollar")
    )
    products = (
        lookup_join(
            lines,
            freight_rates,
            "ponumber",
            "left",
            find_hot_keys(purchases, "ponumber"),
        )
        .groupBy("description")
        .agg(
            F.sum("quantity").alias("units"),
            money_sum("dollars").alias("goods_cost"),
            F.sum(F.col("dollars") * zero_if_null("freight_per_dollar")).alias(
                "freight_cost"
            ),
        )
        .withColumn(
            "landed_unit_cost",
            (F.col("goods_cost") + F.col("freight_cost")) / F.col("units"),
        )
    )
    price_list = load_table(spark, source, "purchase_prices")
    retail_prices = price_list.groupBy("description").agg(
        F.max("price").alias("retail_price")
    )
    margin = F.col("retail_price") - F.col("landed_unit_cost")
    return products.join(retail_prices, "description", "left").withColumn(
        "unit_margin", margin
    )


def purchase_price_variance(spark: SparkSession, source: Source) -> DataFrame:
    """Return the amount paid to each vendor above the lowest price from any vendor for the same item and month.

    Items are keyed by ``brand`` because a product's pack sizes share a description; months come from the order date.
    Only lines with a brand, a valid order date and a positive quantity and price are included. Duplicates are kept.
    """
    price = F.col("purchaseprice")
    monthly_purchases = (
        load_table(spark, source, "purchases")
        .withColumn("month", F.trunc(parse_day("podate"), "month"))
        .filter(
            (F.col("quantity") > 0)
            & (price > 0)
            & F.col("brand").isNotNull()
            & F.col("month").isNotNull()
        )
        .groupBy("brand", "month", "vendorname")
        .agg(
            F.count("*").alias("n_lines"),
            F.sum("quantity").alias("units"),
            money_sum(F.col("quantity") * price).alias("paid"),
            F.min(price).alias("lowest_price"),
        )
    )
    # Pre-aggregation limits each window partition to one row per vendor, regardless of the number of purchase lines.
    best_price = F.min("lowest_price").over(Window.partitionBy("brand", "month"))
    return (
        monthly_purchases.withColumn(
            "overpaid", F.col("paid") - F.col("units") * best_price
        )
        .groupBy("vendorname")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            *(money_sum(name).alias(name) for name in ("paid", "overpaid")),
        )
        .withColumn("overpaid_pct", 100 * ratio(F.col("overpaid"), F.col("paid")))
    )
