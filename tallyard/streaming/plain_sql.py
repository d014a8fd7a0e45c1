"""Reference SQL (DuckDB dialect) for each streaming job's expected output once all input has been processed."""

from tallyard.plans.freight.plain_sql import PREDICTION, LINEAR_FIT_CTE
from tallyard.plans.plain_sql import day
from tallyard.plans.reports.plain_sql import FREIGHT_TOTALS
from tallyard.plans.risk.plain_sql import ORDER_BILLING, ORDER_TOTALS
from tallyard.sources.schemas import INVOICE_DATES

VENDOR_SPEND = """
SELECT vendorname, count(*) AS n_lines, sum(dollars)::DECIMAL(28, 2) AS total_purchase_value,
       sum(quantity)::BIGINT AS total_items_purchased
FROM purchases GROUP BY 1
"""

MONTHLY_FREIGHT = f"""
SELECT vendorname, date_trunc('month', {day('invoicedate')})::DATE AS invoice_month,
       count(*) AS n_invoices, {FREIGHT_TOTALS}
FROM vendor_invoice GROUP BY 1, 2
"""

BILLING_STATUS = f"""
SELECT * EXCLUDE (delay),
       CASE WHEN n_invoices = 0 THEN 'no_invoice' WHEN n_lines = 0 THEN 'no_lines'
            WHEN abs(line_dollars - invoiced_dollars) > 5 THEN 'mismatch' ELSE 'matched' END AS status
FROM ({ORDER_BILLING})
"""

INVOICE_STATUS = f"""
SELECT invoice.*,
       CASE WHEN quantity IS NULL OR freight IS NULL OR total_brands IS NULL
                 OR {' OR '.join(f'{day(column)} IS NULL' for column in INVOICE_DATES)} THEN 'rejected'
            WHEN abs(dollars - total_item_dollars) > 5 OR avg_receiving_delay > 10 THEN 'risky'
            ELSE 'normal' END AS status
FROM (SELECT DISTINCT * FROM vendor_invoice) AS invoice LEFT JOIN ({ORDER_TOTALS}) USING (ponumber)
"""

SCORED_FREIGHT_REQUESTS = f"""
{LINEAR_FIT_CTE} SELECT DISTINCT request_id, requested_at, {PREDICTION} AS predicted_freight FROM freight_requests
"""
