"""Reference SQL (DuckDB dialect) that the tests use to validate the table profiling and load jobs."""

from tallyard.plans.freight.plain_sql import CLEAN_INVOICES
from tallyard.plans.plain_sql import day, rounded_ratio_sql
from tallyard.plans.risk.labels import DERIVED_COLUMNS, INVOICE_COLUMN_RENAMES
from tallyard.plans.risk.plain_sql import (
    RECEIVING_DELAY_EXPR,
    LABELLED_INVOICES,
    MATCHED_INVOICES,
)
from tallyard.sources.schemas import INVOICE_COLUMNS, PURCHASING_TABLES, SCHEMAS

_DISTINCT_INVOICES = "SELECT DISTINCT * FROM vendor_invoice"

ALL_INVOICES = f"SELECT {', '.join(INVOICE_COLUMNS)} FROM vendor_invoice"

INVOICES_WITH_FREIGHT = "SELECT vendornumber, quantity, dollars, freight FROM vendor_invoice WHERE freight > 0"

TYPED_PURCHASES = f"""
SELECT * REPLACE ({day('podate')} AS podate, {day('receivingdate')} AS receivingdate),
       ({RECEIVING_DELAY_EXPR})::INT AS receiving_delay_days
FROM purchases
"""

TABLE_FINGERPRINTS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, {len(SCHEMAS[table])} AS n_columns, count(*) AS n_rows,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS n_distinct_rows,
           {' + '.join(f'count(*) - count({column})' for column in SCHEMAS[table])} AS n_null_cells
    FROM {table}
    """ for table in PURCHASING_TABLES)

COLUMN_PROFILES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {ordinal} AS ordinal, '{data_type}' AS data_type,
           count(*) AS n_rows, count({column}) AS non_null_count
    FROM {table}
    """
    for table in PURCHASING_TABLES
    for ordinal, (column, data_type) in enumerate(SCHEMAS[table].items(), start=1)
)

INVOICE_STATISTICS = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
           quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
           max(x) AS max_value
    FROM (SELECT {column}::DOUBLE AS x FROM vendor_invoice)
    """ for column in ["vendornumber", "ponumber", "quantity", "dollars", "freight"])

_STEP_ROW_COUNTS = f"""
SELECT flow, step_no, step,
       lag(rows_after, 1, (SELECT count(*) FROM vendor_invoice))
           OVER (PARTITION BY flow ORDER BY step_no) AS rows_before,
       rows_after
FROM (
    SELECT 'freight' AS flow, 1 AS step_no, 'duplicates' AS step, count(*) AS rows_after FROM ({_DISTINCT_INVOICES})
    UNION ALL SELECT 'freight', 2, 'positive_freight', count(*) FROM ({_DISTINCT_INVOICES} WHERE freight > 0)
    UNION ALL SELECT 'freight', 3, 'required_values', count(*) FROM ({CLEAN_INVOICES})
    UNION ALL SELECT 'invoice', 1, 'duplicates', count(*) FROM ({MATCHED_INVOICES})
    UNION ALL SELECT 'invoice', 2, 'required_values', count(*) FROM ({LABELLED_INVOICES})
)
"""
CLEANING_AUDIT = (
    f"SELECT *, rows_before - rows_after AS rows_removed FROM ({_STEP_ROW_COUNTS})"
)

DUPLICATE_INVOICES = f"""
SELECT vendornumber, vendorname, ponumber, quantity, dollars, freight, podate, invoicedate,
       count(*) AS n_rows, count(DISTINCT {day('paydate')}) AS n_pay_dates,
       (greatest(n_pay_dates - 1, 0) * (coalesce(dollars, 0) + coalesce(freight, 0)))::DECIMAL(28, 2) AS overpaid
FROM vendor_invoice GROUP BY 1, 2, 3, 4, 5, 6, 7, 8 HAVING n_rows > 1
"""

MISSING_VALUES = f"""
WITH freight_flow AS MATERIALIZED ({_DISTINCT_INVOICES}), invoice_flow AS MATERIALIZED ({MATCHED_INVOICES})
""" + " UNION ALL ".join(
    f"""
    SELECT '{flow}' AS flow, '{column}' AS column_name, count(*) - count({column}) AS missing_count,
           {rounded_ratio_sql('100 * missing_count', 'count(*)')}::DECIMAL(5, 2) AS missing_pct
    FROM {flow}_flow
    """
    for flow, columns in [
        ("freight", INVOICE_COLUMNS),
        (
            "invoice",
            [
                *(INVOICE_COLUMN_RENAMES.get(name, name) for name in INVOICE_COLUMNS),
                *DERIVED_COLUMNS,
            ],
        ),
    ]
    for column in columns
)
