"""Join invoices to their purchase orders and label them using two risk rules."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.dates import with_parsed_days
from tallyard.functions.numbers import money_sum, zero_if_null
from tallyard.functions.predicates import all_not_null, is_true
from tallyard.operators.cleaning import DUPLICATE_COUNT, count_duplicates
from tallyard.operators.frames import aggregate_to_rows
from tallyard.operators.skew import (
    HotKeys,
    repartition_unless_skewed,
    find_hot_keys,
    lookup_join,
)
from tallyard.plans.risk.orders import (
    ORDER_METRIC_COLUMNS,
    order_totals,
    receiving_delay,
)
from tallyard.sources import Source, load_table
from tallyard.sources.schemas import INVOICE_DATES, column_named

LABEL = "flag_invoice"
DOLLAR_THRESHOLD = 5
DELAY_THRESHOLD = 10

# Prefix the invoice's quantity and value to distinguish them from the order totals after the join.
INVOICE_COLUMN_RENAMES = {"quantity": "invoice_quantity", "dollars": "invoice_dollars"}
DERIVED_COLUMNS = ("days_po_to_invoice", "days_to_pay", *ORDER_METRIC_COLUMNS)


@dataclass(frozen=True)
class RiskRules:
    """Rules that flag an invoice if its difference from the order total, or the receiving delay, exceeds a threshold.

    Both comparisons are strict and exact. A rule evaluates to false if any of its inputs is null.
    """

    dollar_threshold: float = DOLLAR_THRESHOLD
    delay_threshold: float = DELAY_THRESHOLD

    def mismatch(
        self,
        invoice_col: str = "invoice_dollars",
        order_col: str = "total_item_dollars",
    ) -> Column:
        return is_true(
            F.abs(F.col(invoice_col) - F.col(order_col))
            > F.lit(Decimal(str(self.dollar_threshold)))
        )

    def slow(self) -> Column:
        return is_true(F.col("avg_receiving_delay") > self.delay_threshold)

    def risky(self, invoice_col: str = "invoice_dollars") -> Column:
        return self.mismatch(invoice_col) | self.slow()


def cleaning_rules() -> dict[str, Column]:
    """Return the validation rules for ``matched_invoices``: quantity, freight, three valid dates and a matching order."""
    return {
        "required_values": all_not_null(
            ["invoice_quantity", "freight", *INVOICE_DATES, "total_item_dollars"]
        )
    }


def matched_invoices(invoices: DataFrame, purchases: DataFrame) -> DataFrame:
    """Set invalid dates to null, deduplicate invoices with a duplicate count, and left join their order totals."""
    hot_keys = find_hot_keys(invoices, "ponumber")
    deduplicated = count_duplicates(
        repartition_unless_skewed(
            with_parsed_days(invoices, INVOICE_DATES), "ponumber", hot_keys
        )
    )
    return _join_orders(deduplicated, order_totals(purchases), hot_keys)


def label_matched(matched: DataFrame, rules: RiskRules = RiskRules()) -> DataFrame:
    """Keep the valid rows of ``matched_invoices`` and add ``flag_invoice`` (1 if risky, 0 if normal)."""
    return (
        matched.filter(cleaning_rules()["required_values"])
        .drop(DUPLICATE_COUNT)
        .withColumn(LABEL, rules.risky().cast("int"))
    )


def labelled_invoices(
    invoices: DataFrame, purchases: DataFrame, rules: RiskRules = RiskRules()
) -> DataFrame:
    """Build labelled invoices from the raw invoice and purchase tables."""
    return label_matched(
        matched_invoices(invoices.filter(F.col("ponumber").isNotNull()), purchases),
        rules,
    )


def invoice_labels(
    spark: SparkSession,
    source: Source,
    dollar_threshold: float = DOLLAR_THRESHOLD,
    delay_threshold: float = DELAY_THRESHOLD,
) -> DataFrame:
    """Label each valid invoice as risky or normal based on dollar mismatch and receiving delay."""
    invoices = load_table(spark, source, "vendor_invoice")
    purchases = load_table(spark, source, "purchases")
    return labelled_invoices(
        invoices, purchases, RiskRules(dollar_threshold, delay_threshold)
    )


def invoice_reconciliation(
    spark: SparkSession,
    source: Source,
    dollar_threshold: float = DOLLAR_THRESHOLD,
    delay_threshold: float = DELAY_THRESHOLD,
) -> DataFrame:
    """Left join raw invoices to their order totals and apply the risk rules, without dropping rows or filling nulls."""
    invoices = load_table(spark, source, "vendor_invoice").select(
        "ponumber", *INVOICE_COLUMN_RENAMES, "freight", *INVOICE_DATES
    )
    orders = order_totals(load_table(spark, source, "purchases"), unknown_as_zero=False)
    reconciled = _join_orders(
        with_parsed_days(invoices, INVOICE_DATES),
        orders,
        find_hot_keys(invoices, "ponumber"),
    )
    is_risky = RiskRules(dollar_threshold, delay_threshold).risky()
    return reconciled.drop(*INVOICE_DATES).withColumn(LABEL, is_risky.cast("int"))


def reconciliation_exceptions(
    spark: SparkSession,
    source: Source,
    dollar_threshold: float = DOLLAR_THRESHOLD,
    delay_threshold: float = DELAY_THRESHOLD,
) -> DataFrame:
    """Return the purchase orders that need manual review, with one row per order and reason."""
    has_po_number = F.col("ponumber").isNotNull()
    line_totals = (
        load_table(spark, source, "purchases")
        .filter(has_po_number)
        .groupBy("ponumber")
        .agg(
            F.count("*").alias("n_lines"),
            money_sum("dollars").alias("line_dollars"),
            F.avg(receiving_delay()).alias("avg_receiving_delay"),
        )
    )
    # Checking the min and max is enough: if any invoice exceeds the mismatch threshold, one of those does.
    invoice_totals = (
        load_table(spark, source, "vendor_invoice")
        .filter(has_po_number)
        .distinct()
        .groupBy("ponumber")
        .agg(
            F.count("*").alias("n_invoices"),
            money_sum("dollars").alias("invoiced_dollars"),
            F.min("dollars").alias("smallest"),
            F.max("dollars").alias("largest"),
        )
    )
    metric_cols = ["n_lines", "n_invoices", "line_dollars", "invoiced_dollars"]
    orders = line_totals.join(invoice_totals, "ponumber", "full").withColumns(
        {c: zero_if_null(c) for c in metric_cols}
    )

    rules = RiskRules(dollar_threshold, delay_threshold)
    has_mismatch = rules.mismatch("smallest", "line_dollars") | rules.mismatch(
        "largest", "line_dollars"
    )
    reasons = {
        "no_invoice": F.col("n_invoices") == 0,
        "no_lines": F.col("n_lines") == 0,
        "several_invoices": F.col("n_invoices") > 1,
        "dollar_mismatch": (F.col("n_lines") > 0) & has_mismatch,
        "slow_receiving": rules.slow(),
    }
    reason = F.explode(
        F.array(*(F.when(condition, name) for name, condition in reasons.items()))
    )
    return orders.select("ponumber", reason.alias("reason"), *metric_cols).filter(
        F.col("reason").isNotNull()
    )


def risk_threshold_sweep(
    spark: SparkSession,
    source: Source,
    dollar_thresholds: Sequence[int] = (0, 1, 5, 25, 100),
    delay_thresholds: Sequence[int] = (5, 10, 15, 20),
) -> DataFrame:
    """Count the invoices flagged by each rule, and by either rule, for every threshold pair in a single pass."""
    mismatch_rules = {
        dollars: RiskRules(dollar_threshold=dollars).mismatch()
        for dollars in dollar_thresholds
    }
    delay_rules = {
        days: RiskRules(delay_threshold=days).slow() for days in delay_thresholds
    }
    return aggregate_to_rows(
        invoice_labels(spark, source),
        (
            {
                "dollar_threshold": F.lit(dollars),
                "delay_threshold": F.lit(days),
                "n_invoices": F.count("*"),
                "n_mismatch": F.count_if(has_mismatch),
                "n_slow": F.count_if(is_delayed),
                "n_risky": F.count_if(has_mismatch | is_delayed),
            }
            for (dollars, has_mismatch), (days, is_delayed) in product(
                mismatch_rules.items(), delay_rules.items()
            )
        ),
    )


def _join_orders(
    parsed_invoices: DataFrame, orders: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    joined = lookup_join(parsed_invoices, orders, "ponumber", "left", hot_keys).select(
        *map(column_named, parsed_invoices.columns),
        F.datediff("invoicedate", "podate").alias("days_po_to_invoice"),
        F.datediff("paydate", "invoicedate").alias("days_to_pay"),
        *ORDER_METRIC_COLUMNS,
    )
    return joined.withColumnsRenamed(INVOICE_COLUMN_RENAMES)
