"""Datasets for the purchasing dashboard: four top-N panels and their summary metrics."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyard.functions.display import (
    format_millions,
    percent,
    truncate_text,
    signed_units,
    thousands,
    format_dollars,
    format_with_separators,
)
from tallyard.functions.numbers import MONEY_TOTAL
from tallyard.functions.predicates import is_true
from tallyard.operators.frames import explode_records
from tallyard.operators.ranking import descending_order, top_with_position, top
from tallyard.plans.reports.inventory import inventory_change_by_store
from tallyard.plans.reports.products import top_products
from tallyard.plans.reports.vendors import top_vendors, vendor_freight_ratio
from tallyard.sources import Source, load_tables
from tallyard.sources.publish import publish

PANEL_ROWS = 15

# Each panel's label, measure and detail columns.
_PANELS = {
    "vendors": ("vendorname", "total_purchase_value", "total_items_purchased"),
    "products": ("description", "total_quantity_purchased", "total_purchase_cost"),
    "freight": ("vendorname", "freight_percentage", "total_freight_cost"),
    "stores": ("store", "inventory_change", "ending_inventory"),
}


def vendor_freight_top(
    spark: SparkSession, source: Source, limit: int = PANEL_ROWS
) -> DataFrame:
    """Return the top vendors by freight percentage, among those with a positive invoice total."""
    invoiced_vendors = vendor_freight_ratio(spark, source).filter(
        F.col("total_invoice_value") > 0
    )
    return top(
        invoiced_vendors, descending_order("freight_percentage", "vendorname"), limit
    )


def freight_outlier_vendors(
    spark: SparkSession, source: Source, limit: int = PANEL_ROWS
) -> DataFrame:
    """Return the top vendors by freight percentage, flagging those above the group's median for renegotiation."""
    return _flag_outliers(vendor_freight_top(spark, source, limit), limit)


def store_movement_summary(
    spark: SparkSession, source: Source, limit: int = PANEL_ROWS
) -> DataFrame:
    """Count stores that gained or lost stock and find the largest gain, for all stores and for the top ``limit``."""
    stores = inventory_change_by_store(spark, source)
    top_stores = top(stores, descending_order("inventory_change"), limit)
    return _summarize_inventory_change(stores, "all").union(
        _summarize_inventory_change(top_stores, f"top{limit}")
    )


def format_report(spark: SparkSession, source: Source, limit: int = 10) -> DataFrame:
    """Format the top vendors for display, with truncated names, dollar amounts and thousands separators."""
    spend = F.col("total_purchase_value")
    sort_order = descending_order("total_purchase_value", "vendorname")
    return top_with_position(
        top_vendors(spark, source, limit), sort_order, limit
    ).select(
        "position",
        "vendorname",
        truncate_text(F.col("vendorname")).alias("short_name"),
        format_dollars(spend).alias("spend_text"),
        format_with_separators(F.col("total_items_purchased")).alias("units_text"),
        format_millions(spend).alias("spend_millions"),
    )


def insights_refresh(
    spark: SparkSession, source: Source, output: Source | None = None
) -> DataFrame:
    """Overwrite the dashboard tables in ``output`` and return the union of the four published panels.

    Writes ``vendors_panel``, ``products_panel``, ``freight_panel`` and ``stores_panel``, plus ``freight_summary``
    and ``stores_summary``, which summarize only the rows in their respective panels.
    """
    tables = load_tables(
        spark,
        source,
        ["purchases", "vendor_invoice", "begin_inventory", "end_inventory"],
    )
    store_order = descending_order("inventory_change", "store")
    published = publish(
        spark,
        output,
        {
            "vendors_panel": top_vendors(spark, tables),
            "products_panel": top_products(spark, tables),
            "freight_panel": vendor_freight_top(spark, tables),
            "stores_panel": lambda: top(
                inventory_change_by_store(spark, tables), store_order, PANEL_ROWS
            ),
        },
    )
    panels = {panel: published.read(spark, f"{panel}_panel") for panel in _PANELS}
    worst_vendor = _flag_outliers(panels["freight"], PANEL_ROWS).filter("is_worst")
    summaries = {
        "freight_summary": worst_vendor.select(
            "median_percentage",
            "mean_percentage",
            F.col("freight_percentage").alias("worst_percentage"),
            F.col("vendorname").alias("worst_vendor"),
            "n_above_median",
        ),
        "stores_summary": _summarize_inventory_change(
            panels["stores"], f"top{PANEL_ROWS}"
        ),
    }
    publish(spark, published, summaries)
    return reduce(
        DataFrame.union, (_build_panel_rows(panel, df) for panel, df in panels.items())
    )


def insights_display(
    spark: SparkSession, source: Source, output: Source | None = None
) -> DataFrame:
    """Refresh the dashboard and format the freight, product and store panels and summary metrics for display."""
    panels = insights_refresh(spark, source, output)
    freight, products, stores = (
        panels.filter(F.col("panel") == name)
        for name in ("freight", "products", "stores")
    )
    position = F.col("position").cast("string")
    label = F.col("label")
    measure = F.col("measure")

    def build_display_rows(
        df: DataFrame, *items: tuple[Column | str, Column | None, Column]
    ) -> DataFrame:
        columns = ("item", "label_text", "value_text")
        records = (
            {name: F.lit(text).cast("string") for name, text in zip(columns, item)}
            for item in items
        )
        return df.select("panel", explode_records(records))

    # The panel is small, so compute its statistics as decimals to keep halfway values exact for rounding.
    freight_stats = freight.groupBy("panel").agg(
        F.sort_array(F.collect_list(measure)).alias("sorted"),
        F.count(measure).alias("n"),
        F.avg(measure).alias("mean"),
    )
    median = (
        F.get("sorted", F.shiftright(F.col("n") - 1, 1))
        + F.get("sorted", F.shiftright("n", 1))
    ) / 2
    display_dfs = [
        build_display_rows(freight, (position, label, percent(measure))),
        build_display_rows(
            freight.filter("position = 1"),
            ("highest", truncate_text(label), percent(measure)),
        ),
        build_display_rows(
            freight_stats,
            ("median", None, percent(median, places=1)),
            ("mean", None, percent(F.col("mean"))),
        ),
        build_display_rows(
            products, (position, truncate_text(label, 18), thousands(F.col("detail")))
        ),
        build_display_rows(stores, (position, label, signed_units(measure))),
        build_display_rows(
            stores.filter("position = 1"), ("largest_gain", None, signed_units(measure))
        ),
    ]
    return reduce(DataFrame.union, display_dfs)


def _flag_outliers(vendors: DataFrame, limit: int) -> DataFrame:
    freight_pct = F.col("freight_percentage").cast("double")
    window = Window.partitionBy()
    ranked = top_with_position(
        vendors, descending_order("freight_percentage", "vendorname"), limit
    ).withColumns(
        {
            "median_percentage": F.median(freight_pct).over(window),
            "mean_percentage": F.avg(freight_pct).over(window),
        }
    )
    above_median = is_true(freight_pct > F.col("median_percentage"))
    return ranked.select(
        *vendors.columns,
        above_median.alias("above_median"),
        (F.col("position") == 1).alias("is_worst"),
        "median_percentage",
        "mean_percentage",
        F.count_if(above_median).over(window).alias("n_above_median"),
    )


def _summarize_inventory_change(stores: DataFrame, scope: str) -> DataFrame:
    change = F.col("inventory_change")
    return stores.agg(
        F.lit(scope).alias("scope"),
        F.count("*").alias("n_stores"),
        F.count_if(change > 0).alias("stores_gained"),
        F.count_if(change < 0).alias("stores_declined"),
        F.max(change).alias("largest_gain"),
    )


def _build_panel_rows(panel: str, df: DataFrame) -> DataFrame:
    label_col, measure_col, detail_col = _PANELS[panel]
    return top_with_position(
        df, descending_order(measure_col, label_col), PANEL_ROWS
    ).select(
        F.lit(panel).alias("panel"),
        "position",
        F.col(label_col).cast("string").alias("label"),
        F.col(measure_col).cast(MONEY_TOTAL).alias("measure"),
        F.col(detail_col).cast(MONEY_TOTAL).alias("detail"),
    )
