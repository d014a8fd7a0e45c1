"""The reports stated in plain SQL (DuckDB's dialect), every join spelled out. The tests hold the jobs to these."""

from tallyard.plans.plain_sql import day, rounded_ratio_sql
from tallyard.plans.risk.plain_sql import RECEIVING_DELAY_EXPR, LABELLED_INVOICES

_SPEND_EXPR = "sum(dollars)::DECIMAL(28, 2)"
_STOCK_SUM_EXPRS = "sum(opening.onhand)::BIGINT AS beginning_inventory, sum(closing.onhand)::BIGINT AS ending_inventory"
_INVENTORY_JOIN = (
    "begin_inventory AS opening JOIN end_inventory AS closing USING (inventoryid)"
)

FREIGHT_TOTALS = f"""
{_SPEND_EXPR} AS total_invoice_value, sum(freight)::DECIMAL(28, 2) AS total_freight_cost,
{rounded_ratio_sql('100 * sum(freight)', 'sum(dollars)')} AS freight_percentage
"""

TOP_VENDORS = f"""
SELECT vendorname, {_SPEND_EXPR} AS total_purchase_value, sum(quantity)::BIGINT AS total_items_purchased
FROM purchases GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 NULLS LAST LIMIT 10
"""

VENDOR_FREIGHT_RATIO = f"""
SELECT vendorname, {FREIGHT_TOTALS} FROM vendor_invoice GROUP BY 1 ORDER BY 4 DESC NULLS LAST, 1 NULLS LAST
"""

VENDOR_DEPENDENCY = f"""
SELECT vendorname, count(DISTINCT description) AS number_of_products, {_SPEND_EXPR} AS total_purchase_value
FROM purchases GROUP BY 1 ORDER BY 3 DESC NULLS LAST, 1 NULLS LAST
"""

SOLE_SOURCE_EXPOSURE = """
SELECT *, sole_spend / nullif(sum(total_spend) OVER (), 0) AS exposure
FROM (
    SELECT vendorname, count(DISTINCT description) AS number_of_products,
           count(DISTINCT description) FILTER (sole) AS sole_products,
           coalesce(sum(dollars), 0)::DECIMAL(28, 2) AS total_spend,
           coalesce(sum(dollars) FILTER (sole), 0)::DECIMAL(28, 2) AS sole_spend
    FROM (
        SELECT *, count(DISTINCT vendorname) OVER (PARTITION BY description) = 1 AS sole
        FROM purchases WHERE vendorname IS NOT NULL AND description IS NOT NULL
    )
    GROUP BY 1
)
"""

VENDOR_SCORECARD = f"""
WITH buying AS (
    SELECT vendorname AS name, {_SPEND_EXPR} AS spend, count(DISTINCT description) AS products, avg({RECEIVING_DELAY_EXPR}) AS delay
    FROM purchases GROUP BY 1
), billing AS (
    SELECT vendorname AS name, 100 * sum(freight) / nullif(sum(dollars), 0) AS share FROM vendor_invoice GROUP BY 1
), risk AS (
    SELECT vendorname AS name, count(*) AS labelled, sum(flag_invoice) AS risky FROM ({LABELLED_INVOICES}) GROUP BY 1
)
SELECT vendorname, spend AS total_purchase_value, coalesce(products, 0) AS number_of_products,
       delay AS avg_receiving_delay, share AS freight_percentage,
       coalesce(labelled, 0) AS n_labelled, coalesce(risky, 0)::BIGINT AS n_risky
FROM (SELECT name AS vendorname FROM buying UNION SELECT name FROM billing)
LEFT JOIN buying ON buying.name IS NOT DISTINCT FROM vendorname
LEFT JOIN billing ON billing.name IS NOT DISTINCT FROM vendorname
LEFT JOIN risk ON risk.name IS NOT DISTINCT FROM vendorname
"""

TOP_PRODUCTS = f"""
SELECT description, sum(quantity)::BIGINT AS total_quantity_purchased, {_SPEND_EXPR} AS total_purchase_cost
FROM purchases GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 NULLS LAST LIMIT 10
"""

PRODUCT_SPEND = f"""
SELECT description, {_SPEND_EXPR} AS total_purchase_value FROM purchases GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 NULLS LAST
"""

PRODUCT_RANKS = f"""
SELECT *, rank() OVER (ORDER BY total_value DESC NULLS LAST) AS product_rank
FROM ({PRODUCT_SPEND}) AS spend (description, total_value) ORDER BY 3, 1 NULLS LAST
"""

ABC_CLASSES = f"""
SELECT description, total_value, total_value / everything AS spend_share, through / everything AS cumulative_share,
       product_share,
       CASE WHEN through - tied < 0.8 * everything THEN 'A' WHEN through - tied < 0.95 * everything THEN 'B' ELSE 'C'
       END AS abc_class
FROM (
    SELECT *, sum(total_value) OVER () AS everything, sum(total_value) OVER (ORDER BY total_value DESC) AS through,
           sum(total_value) OVER (PARTITION BY total_value) AS tied,
           cume_dist() OVER (ORDER BY total_value DESC) AS product_share
    FROM ({PRODUCT_SPEND}) AS spend (description, total_value) WHERE total_value > 0
)
"""

PRICE_MARGIN = """
SELECT description, purchaseprice, price AS retail_price, price::DECIMAL(19, 2) - purchaseprice AS potential_profit
FROM purchases JOIN purchase_prices USING (description)
ORDER BY 4 DESC NULLS LAST, 1, 2 NULLS LAST, 3 NULLS LAST LIMIT 10
"""

LANDED_COST_MARGIN = f"""
WITH lines AS (
    SELECT description, quantity, dollars,
           coalesce(order_freight * (dollars / sum(dollars) OVER (PARTITION BY ponumber)), 0) AS share
    FROM purchases LEFT JOIN (
        SELECT ponumber, sum(freight) AS order_freight FROM (SELECT DISTINCT * FROM vendor_invoice) GROUP BY 1
    ) USING (ponumber)
    WHERE quantity > 0 AND dollars > 0
), products AS (
    SELECT description, sum(quantity)::BIGINT AS units, {_SPEND_EXPR} AS goods_cost, sum(share) AS freight_cost,
           (goods_cost + freight_cost) / units AS landed_unit_cost
    FROM lines GROUP BY 1
)
SELECT *, retail_price - landed_unit_cost AS unit_margin
FROM products
LEFT JOIN (SELECT description, max(price) AS retail_price FROM purchase_prices GROUP BY 1) USING (description)
"""

STORE_STOCK_CHANGE = f"""
SELECT store, {_STOCK_SUM_EXPRS}, ending_inventory - beginning_inventory AS inventory_change
FROM {_INVENTORY_JOIN} GROUP BY 1 ORDER BY 4 DESC NULLS LAST, 1 NULLS LAST
"""

PRODUCT_STOCK_USED = f"""
SELECT description, {_STOCK_SUM_EXPRS}, beginning_inventory - ending_inventory AS inventory_used
FROM {_INVENTORY_JOIN} GROUP BY 1 ORDER BY 4 DESC NULLS LAST, 1 NULLS LAST
"""

ESTIMATED_SALES = f"""
SELECT opening.description, {_STOCK_SUM_EXPRS}, sum(quantity)::BIGINT AS total_purchased,
       beginning_inventory + total_purchased - ending_inventory AS estimated_sales
FROM {_INVENTORY_JOIN} LEFT JOIN purchases USING (inventoryid)
GROUP BY 1 ORDER BY 5 DESC NULLS LAST, 1 NULLS LAST LIMIT 10
"""

PRODUCT_STOCK_FLOW = f"""
WITH positions AS (
    SELECT inventoryid, min(description) AS description, max(opening.onhand) AS opened, max(closing.onhand) AS closed
    FROM {_INVENTORY_JOIN} GROUP BY 1 HAVING opened IS NOT NULL AND closed IS NOT NULL
)
SELECT description, count(*) AS n_positions, count(*) FILTER (closed <= 0) AS n_out_of_stock,
       sum(opened)::BIGINT AS beginning_inventory, coalesce(sum(bought), 0)::BIGINT AS total_purchased,
       sum(closed)::BIGINT AS ending_inventory,
       beginning_inventory + total_purchased - ending_inventory AS estimated_sales,
       CASE WHEN estimated_sales > 0 THEN ending_inventory / estimated_sales END AS stock_cover
FROM positions LEFT JOIN (SELECT inventoryid, sum(quantity) AS bought FROM purchases GROUP BY 1) USING (inventoryid)
GROUP BY 1
"""

VENDOR_FREIGHT_TOP = f"""
SELECT * FROM ({VENDOR_FREIGHT_RATIO}) WHERE total_invoice_value > 0 ORDER BY 4 DESC NULLS LAST, 1 NULLS LAST LIMIT 15
"""

FREIGHT_OUTLIER_VENDORS = f"""
SELECT * EXCLUDE (middle), coalesce(freight_percentage::DOUBLE > middle, false) AS above_median,
       row_number() OVER (ORDER BY freight_percentage DESC NULLS LAST, vendorname NULLS LAST) = 1 AS is_worst,
       middle AS median_percentage, avg(freight_percentage) OVER () AS mean_percentage,
       count(*) FILTER (freight_percentage::DOUBLE > middle) OVER () AS n_above_median
FROM (SELECT *, median(freight_percentage::DOUBLE) OVER () AS middle FROM ({VENDOR_FREIGHT_TOP}))
"""

STORE_MOVEMENT_SUMMARY = " UNION ALL ".join(f"""
    SELECT '{scope}' AS scope, count(*) AS n_stores, count(*) FILTER (inventory_change > 0) AS stores_gained,
           count(*) FILTER (inventory_change < 0) AS stores_declined, max(inventory_change) AS largest_gain
    FROM ({STORE_STOCK_CHANGE} {cut})
    """ for scope, cut in [("all", ""), ("top15", "LIMIT 15")])

FORMATTED_TOP_VENDORS = f"""
SELECT (row_number() OVER (ORDER BY total_purchase_value DESC NULLS LAST, vendorname NULLS LAST))::INT AS position,
       vendorname, left(vendorname, 20) AS short_name,
       '$' || format('{{:,}}', round_even(total_purchase_value, 0)::BIGINT) AS spend_text,
       format('{{:,}}', total_items_purchased) AS units_text,
       '$' || round_even(total_purchase_value / 100000, 0)::BIGINT * 0.1 || 'M' AS spend_millions
FROM ({TOP_VENDORS})
"""

DASHBOARD_PANELS = " UNION ALL ".join(
    f"""
    SELECT '{panel}' AS panel,
           (row_number() OVER (ORDER BY {measure} DESC NULLS LAST, {label} NULLS LAST))::INT AS position,
           {label}::VARCHAR AS label, {measure}::DECIMAL(28, 2) AS measure, {detail}::DECIMAL(28, 2) AS detail
    FROM ({report})
    """
    for panel, report, label, measure, detail in [
        (
            "vendors",
            TOP_VENDORS,
            "vendorname",
            "total_purchase_value",
            "total_items_purchased",
        ),
        (
            "products",
            TOP_PRODUCTS,
            "description",
            "total_quantity_purchased",
            "total_purchase_cost",
        ),
        (
            "freight",
            VENDOR_FREIGHT_TOP,
            "vendorname",
            "freight_percentage",
            "total_freight_cost",
        ),
        (
            "stores",
            f"{STORE_STOCK_CHANGE} LIMIT 15",
            "store",
            "inventory_change",
            "ending_inventory",
        ),
    ]
)

REPORT_TOTALS = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS n_rows, sum({measure})::DECIMAL(38, 2) AS measure_total FROM ({report})"
    for name, report, measure in [
        ("top_vendors", TOP_VENDORS, "total_purchase_value"),
        ("inventory_change_by_store", STORE_STOCK_CHANGE, "inventory_change"),
        ("top_products", TOP_PRODUCTS, "total_quantity_purchased"),
        ("vendor_freight_ratio", VENDOR_FREIGHT_RATIO, "freight_percentage"),
        ("price_margin", PRICE_MARGIN, "potential_profit"),
        ("abc_product_value", PRODUCT_SPEND, "total_purchase_value"),
        ("vendor_dependency", VENDOR_DEPENDENCY, "total_purchase_value"),
        ("inventory_turnover", PRODUCT_STOCK_USED, "inventory_used"),
        ("estimated_sales", ESTIMATED_SALES, "estimated_sales"),
        ("pareto_rank", PRODUCT_RANKS, "total_value"),
    ]
)

_POSITIONS = f"""
SELECT *, opened + coalesce(bought, 0) - closed AS sold
FROM (
    SELECT inventoryid, min(store) AS store, min(description) AS description,
           max(opening.onhand) AS opened, max(closing.onhand) AS closed
    FROM {_INVENTORY_JOIN} GROUP BY 1 HAVING opened IS NOT NULL AND closed IS NOT NULL
) LEFT JOIN (SELECT inventoryid, sum(quantity) AS bought FROM purchases GROUP BY 1) USING (inventoryid)
"""

REORDER_PLAN = f"""
WITH deliveries AS (
    SELECT inventoryid, vendorname, purchaseprice, sum(waited) OVER own AS days, count(*) OVER own AS n
    FROM (SELECT *, {day('receivingdate')} - {day('podate')} AS waited FROM purchases)
    WHERE quantity > 0 AND waited >= 0
    WINDOW own AS (PARTITION BY inventoryid)
    QUALIFY row_number() OVER (own ORDER BY podate DESC, purchaseprice NULLS LAST, vendorname NULLS LAST) = 1
)
SELECT inventoryid, store, description, closed AS ending_inventory, sold::BIGINT AS estimated_sales,
       days / n AS lead_days, ((sold * days + 365 * n - 1) // (365 * n))::BIGINT AS reorder_point,
       reorder_point - closed AS units_short, vendorname, purchaseprice
FROM ({_POSITIONS}) JOIN deliveries USING (inventoryid) WHERE sold > 0 AND closed < reorder_point
"""

_UNIT_COST = "sum(dollars)::DOUBLE / sum(quantity) AS cost FROM purchases WHERE quantity > 0 AND dollars > 0 GROUP BY 1"

STOCK_VALUATION = f"""
SELECT store, count(*) AS n_positions, count(*) FILTER (cost IS NULL) AS n_unpriced,
       coalesce(sum(opened * cost), 0) AS opening_value, coalesce(sum(closed * cost), 0) AS closing_value,
       count(*) FILTER (idle) AS n_idle, coalesce(sum(closed * cost) FILTER (idle), 0) AS idle_value
FROM (
    SELECT store, opened, closed, closed > 0 AND sold <= 0 AS idle, coalesce(own.cost, product.cost) AS cost
    FROM ({_POSITIONS})
    LEFT JOIN (SELECT inventoryid, {_UNIT_COST}) own USING (inventoryid)
    LEFT JOIN (SELECT description, {_UNIT_COST}) product USING (description)
) GROUP BY 1
"""

STOCK_TRANSFERS = f"""
SELECT *, least(units_short, units_idle) AS units_to_move, greatest(units_short - units_idle, 0) AS units_to_buy
FROM (SELECT description, count(*) AS n_short, sum(units_short)::BIGINT AS units_short FROM ({REORDER_PLAN}) GROUP BY 1)
JOIN (
    SELECT description, count(*) AS n_idle, sum(closed)::BIGINT AS units_idle
    FROM ({_POSITIONS}) WHERE closed > 0 AND sold <= 0 GROUP BY 1
) USING (description)
"""

PURCHASE_PRICE_VARIANCE = f"""
SELECT *, 100 * overpaid::DOUBLE / paid::DOUBLE AS overpaid_pct
FROM (
    SELECT vendorname, count(*) AS n_lines, sum(quantity * purchaseprice)::DECIMAL(28, 2) AS paid,
           sum(quantity * (purchaseprice - best_price))::DECIMAL(28, 2) AS overpaid
    FROM (
        SELECT *, min(purchaseprice) OVER (PARTITION BY brand, left(podate, 7)) AS best_price FROM purchases
        WHERE quantity > 0 AND purchaseprice > 0 AND brand IS NOT NULL AND {day('podate')} IS NOT NULL
    ) GROUP BY 1
)
"""

VENDOR_PAYMENT_TIMING = f"""
SELECT vendorname, count(*) AS n_invoices, count(paid_on) AS n_paid, count(*) FILTER (unpaid) AS n_unpaid,
       n_invoices - n_paid - n_unpaid AS n_unclear,
       coalesce(sum(dollars) FILTER (unpaid), 0)::DECIMAL(28, 2) AS unpaid_value,
       coalesce(sum(dollars) FILTER (paid_on IS NULL AND NOT unpaid), 0)::DECIMAL(28, 2) AS unclear_value,
       count(days) AS n_timed, avg(days) AS avg_days_to_pay, median(days)::DOUBLE AS median_days_to_pay,
       max(days)::INT AS max_days_to_pay
FROM (
    SELECT vendorname, dollars, min({day('paydate')}) AS paid_on, bool_and(paydate IS NULL) AS unpaid,
           paid_on - {day('invoicedate')} AS days
    FROM vendor_invoice GROUP BY vendornumber, vendorname, ponumber, quantity, dollars, freight, podate, invoicedate
) GROUP BY 1
"""
