"""Table profiles and data quality reports for the model inputs."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.errors import SourceNotFoundError
from tallyard.functions.dates import parse_day
from tallyard.functions.numbers import MONEY_TOTAL, zero_if_null
from tallyard.operators.cleaning import (
    DUPLICATE_COUNT,
    audit_cleaning,
    count_duplicates,
)
from tallyard.operators.profiling import column_profile, describe, missing_values
from tallyard.plans.freight import dataset as freight
from tallyard.plans.risk import labels as risk
from tallyard.sources import Source, load_table, open_store
from tallyard.sources.schemas import INVOICE_COLUMNS, PURCHASING_TABLES

logger = logging.getLogger(__name__)


def preview_rows(
    spark: SparkSession, source: Source, table: str = "purchases", limit: int = 10
) -> DataFrame:
    """Return up to ``limit`` rows of a table to confirm that the source is readable."""
    return load_table(spark, source, table).limit(limit)


def schema_profile(
    spark: SparkSession, source: Source, all_tables: bool = False
) -> DataFrame:
    """Return each column's stored type and non-null count for the purchasing tables, or optionally all tables.

    Logs a warning listing any missing purchasing tables.
    """
    store = open_store(source)
    tables = [
        table
        for table in store.tables(spark)
        if all_tables or table in PURCHASING_TABLES
    ]
    if not tables:
        raise SourceNotFoundError(f"There are no tables to profile in {store}")
    if missing_tables := [table for table in PURCHASING_TABLES if table not in tables]:
        logger.warning(
            "The profile lacks tables that are not in %s: %s",
            store,
            ", ".join(missing_tables),
        )
    profiles = (
        _prepend_literal_column(
            "table_name", table, column_profile(store.read(spark, table))
        )
        for table in tables
    )
    return reduce(DataFrame.union, profiles)


def describe_table(
    spark: SparkSession, source: Source, table: str = "vendor_invoice"
) -> DataFrame:
    """Return exact summary statistics for each numeric column of a raw table."""
    return describe(load_table(spark, source, table))


def approx_describe(
    spark: SparkSession, source: Source, rank_error: float = 0.001
) -> DataFrame:
    """Summarize purchase line price, quantity and dollars, with approximate quartiles within ``rank_error`` in rank."""
    return describe(
        load_table(spark, source, "purchases"),
        ["purchaseprice", "quantity", "dollars"],
        rank_error,
    )


def cleaning_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the invoices dropped at each cleaning step of the freight and invoice-risk pipelines."""
    invoices = load_table(spark, source, "vendor_invoice")
    purchases = load_table(spark, source, "purchases")
    freight_df = audit_cleaning(count_duplicates(invoices), freight.cleaning_rules())
    risk_df = audit_cleaning(
        risk.matched_invoices(invoices, purchases), risk.cleaning_rules()
    )
    return _prepend_literal_column("flow", "freight", freight_df).union(
        _prepend_literal_column("flow", "invoice", risk_df)
    )


def duplicate_invoices(spark: SparkSession, source: Source) -> DataFrame:
    """Return duplicate invoices, with the amount overpaid for those that have multiple payment dates.

    Duplicates match on every invoice column except ``paydate``. Cleaning removes only exact duplicates.
    """
    key_columns = [column for column in INVOICE_COLUMNS if column != "paydate"]
    extra_payments = F.greatest(F.col("n_pay_dates") - 1, F.lit(0))
    return (
        load_table(spark, source, "vendor_invoice")
        .groupBy(*key_columns)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(parse_day("paydate")).alias("n_pay_dates"),
        )
        .filter(F.col("n_rows") > 1)
        .withColumn(
            "overpaid",
            (extra_payments * (zero_if_null("dollars") + zero_if_null("freight"))).cast(
                MONEY_TOTAL
            ),
        )
    )


def missing_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count missing values per column in the deduplicated inputs of the freight and invoice-risk pipelines."""
    invoices = load_table(spark, source, "vendor_invoice")
    purchases = load_table(spark, source, "purchases")
    freight_df = missing_values(invoices.distinct())
    risk_df = missing_values(
        risk.matched_invoices(invoices, purchases).drop(DUPLICATE_COUNT)
    )
    return _prepend_literal_column("flow", "freight", freight_df).union(
        _prepend_literal_column("flow", "invoice", risk_df)
    )


def _prepend_literal_column(column: str, value: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(value).alias(column), "*")
