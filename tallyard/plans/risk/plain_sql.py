"""Reference SQL queries (DuckDB dialect) that the tests use to validate the invoice risk jobs."""

from tallyard.plans.plain_sql import correlation_matrix_sql, day
from tallyard.plans.risk.dataset import ALL_FEATURES, FEATURES
from tallyard.plans.risk.labels import LABEL

RECEIVING_DELAY_EXPR = f"{day('receivingdate')} - {day('podate')}"
_RISK_FLAG_EXPR = "CASE WHEN abs(invoice_dollars - total_item_dollars) > 5 OR avg_receiving_delay > 10 THEN 1 ELSE 0 END"

ORDER_TOTALS = f"""
SELECT ponumber, count(DISTINCT brand) AS total_brands, coalesce(sum(quantity), 0)::BIGINT AS total_item_quantity,
       coalesce(sum(dollars), 0)::DECIMAL(28, 2) AS total_item_dollars, avg({RECEIVING_DELAY_EXPR}) AS avg_receiving_delay
FROM purchases WHERE ponumber IS NOT NULL GROUP BY ponumber
"""

_DATED_INVOICES = f"""
SELECT *, (invoicedate - podate)::INT AS days_po_to_invoice, (paydate - invoicedate)::INT AS days_to_pay
FROM (
    SELECT vendornumber, vendorname, ponumber, quantity AS invoice_quantity, dollars AS invoice_dollars, freight,
           {day('podate')} AS podate, {day('invoicedate')} AS invoicedate, {day('paydate')} AS paydate
    FROM vendor_invoice
)
"""

MATCHED_INVOICES = f"""
SELECT * FROM (SELECT DISTINCT * FROM ({_DATED_INVOICES})) LEFT JOIN ({ORDER_TOTALS}) USING (ponumber)
"""

LABELLED_INVOICES = f"""
SELECT *, {_RISK_FLAG_EXPR} AS flag_invoice FROM ({MATCHED_INVOICES})
WHERE {' AND '.join(f'{feature} IS NOT NULL' for feature in FEATURES)}
"""

RECONCILED_INVOICES = f"""
SELECT * EXCLUDE (vendornumber, vendorname, podate, invoicedate, paydate), {_RISK_FLAG_EXPR} AS flag_invoice
FROM ({_DATED_INVOICES}) LEFT JOIN (
    SELECT ponumber, count(DISTINCT brand) AS total_brands, sum(quantity)::BIGINT AS total_item_quantity,
           sum(dollars)::DECIMAL(28, 2) AS total_item_dollars, avg({RECEIVING_DELAY_EXPR}) AS avg_receiving_delay
    FROM purchases GROUP BY ponumber
) USING (ponumber)
"""

ORDER_BILLING = f"""
SELECT ponumber, coalesce(n_lines, 0) AS n_lines, coalesce(n_invoices, 0) AS n_invoices,
       coalesce(ordered, 0)::DECIMAL(28, 2) AS line_dollars,
       coalesce(billed, 0)::DECIMAL(28, 2) AS invoiced_dollars, delay
FROM (SELECT ponumber, count(*) AS n_lines, sum(dollars) AS ordered, avg({RECEIVING_DELAY_EXPR}) AS delay FROM purchases GROUP BY 1)
FULL JOIN (
    SELECT ponumber, count(*) AS n_invoices, sum(dollars) AS billed
    FROM (SELECT DISTINCT * FROM vendor_invoice) GROUP BY 1
) USING (ponumber)
WHERE ponumber IS NOT NULL
"""

RECONCILIATION_EXCEPTIONS = f"""
WITH billing AS ({ORDER_BILLING}), reasons AS (
    SELECT ponumber, 'no_invoice' AS reason FROM billing WHERE n_invoices = 0
    UNION SELECT ponumber, 'no_lines' FROM billing WHERE n_lines = 0
    UNION SELECT ponumber, 'several_invoices' FROM billing WHERE n_invoices > 1
    UNION SELECT ponumber, 'slow_receiving' FROM billing WHERE delay > 10
    UNION SELECT ponumber, 'dollar_mismatch' FROM billing JOIN vendor_invoice USING (ponumber)
          WHERE n_lines > 0 AND abs(dollars - line_dollars) > 5
)
SELECT ponumber, reason, n_lines, n_invoices, line_dollars, invoiced_dollars FROM reasons JOIN billing USING (ponumber)
"""

THRESHOLD_SWEEP = f"""
SELECT dollar_threshold, delay_threshold, count(flag_invoice) AS n_invoices,
       count(*) FILTER (gap > dollar_threshold) AS n_mismatch,
       count(*) FILTER (avg_receiving_delay > delay_threshold) AS n_slow,
       count(*) FILTER (gap > dollar_threshold OR avg_receiving_delay > delay_threshold) AS n_risky
FROM (SELECT *, unnest([5, 10, 15, 20]) AS delay_threshold FROM (SELECT unnest([0, 1, 5, 25, 100]) AS dollar_threshold))
LEFT JOIN (SELECT *, abs(invoice_dollars - total_item_dollars) AS gap FROM ({LABELLED_INVOICES})) ON true
GROUP BY ALL
"""

CLASS_BALANCE = f"""
SELECT flag_invoice, count(*) AS n, sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS class_weight,
       CASE WHEN count(*) OVER () = 2 THEN min(count(*)) OVER () / max(count(*)) OVER () END AS imbalance_ratio,
       coalesce(imbalance_ratio < 0.2, false) AS imbalance_warning
FROM ({LABELLED_INVOICES}) GROUP BY flag_invoice
"""

FEATURE_CORRELATIONS = f"SELECT * EXCLUDE (n) FROM ({correlation_matrix_sql(LABELLED_INVOICES, [*FEATURES, LABEL])})"

RECONCILIATION_CORRELATIONS = correlation_matrix_sql(
    RECONCILED_INVOICES, [*ALL_FEATURES, LABEL]
)

FREIGHT_HISTOGRAM = f"""
WITH labelled AS ({LABELLED_INVOICES}), bins AS (
    SELECT unnest(range(1, 41))::INT AS bin, if(min(freight) = max(freight), 0.5, 0) AS margin,
           min(freight) - margin AS low, max(freight) - min(freight) + 2 * margin AS width
    FROM labelled HAVING count(*) > 0
)
SELECT bin, (40 * low + (bin - 1) * width) / 40 AS lo, (40 * low + bin * width) / 40 AS hi, count(freight) AS n
FROM bins LEFT JOIN labelled
    ON 40 * (freight - low) >= (bin - 1) * width AND (40 * (freight - low) < bin * width OR bin = 40)
GROUP BY ALL ORDER BY bin
"""

DELAY_BOX_STATS = f"""
WITH delays AS (
    SELECT flag_invoice, avg_receiving_delay AS delay FROM ({LABELLED_INVOICES}) WHERE avg_receiving_delay IS NOT NULL
), boxes AS (
    SELECT flag_invoice, quantile_cont(delay, 0.25) AS q1, quantile_cont(delay, 0.5) AS median,
           quantile_cont(delay, 0.75) AS q3
    FROM delays GROUP BY 1
)
SELECT flag_invoice, count(*) AS n, q1, median, q3, min(delay) FILTER (inside) AS whisker_low,
       max(delay) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
FROM (
    SELECT *, delay BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM delays JOIN boxes USING (flag_invoice)
)
GROUP BY ALL
"""

_SCORED = f"""
SELECT flag_invoice AS actual,
       least(greatest(days_po_to_invoice * 0.04 + freight::DECIMAL(30, 2) * 0.0004, 0), 1)::DECIMAL(7, 6) AS score,
       (score > 0.5)::INT AS predicted
FROM ({LABELLED_INVOICES})
"""

CONFUSION_MATRIX = f"""
SELECT actual, predicted, count(score) AS n
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cells (actual, predicted)
LEFT JOIN ({_SCORED}) USING (actual, predicted)
GROUP BY ALL
"""

CLASSIFICATION_REPORT = f"""
WITH counts AS (
    SELECT row_name, count(*) FILTER (actual = class AND predicted = class) AS hits,
           count(*) FILTER (predicted = class) AS claimed, count(*) FILTER (actual = class) AS support
    FROM (VALUES (0, 'normal'), (1, 'risky')) AS classes (class, row_name) LEFT JOIN ({_SCORED}) ON true GROUP BY 1
), scores AS (
    SELECT row_name, hits / greatest(claimed, 1) AS precision_score, hits / greatest(support, 1) AS recall_score,
           if(hits = 0, 0, 2 / (1 / precision_score + 1 / recall_score)) AS f1_score, support,
           support / greatest(sum(support) OVER (), 1) AS share
    FROM counts
)
SELECT * EXCLUDE (share) FROM scores
UNION ALL SELECT 'macro_avg', avg(precision_score), avg(recall_score), avg(f1_score), sum(support)::BIGINT FROM scores
UNION ALL SELECT 'weighted_avg', sum(share * precision_score), sum(share * recall_score), sum(share * f1_score),
                 sum(support)::BIGINT FROM scores
UNION ALL SELECT 'accuracy', sum(hits) / greatest(sum(support), 1) AS correct, correct, correct, sum(support)::BIGINT
          FROM counts
"""

CLASSIFIER_METRICS = f"""
SELECT count(*) FILTER (actual = 0 AND predicted = 0) AS tn, count(*) FILTER (actual < predicted) AS fp,
       count(*) FILTER (actual > predicted) AS fn, count(*) FILTER (actual = 1 AND predicted = 1) AS tp,
       round((tn + tp) / greatest(count(*), 1), 4) AS accuracy, round(tp / greatest(tp + fp, 1), 4) AS precision_risky,
       round(tp / greatest(tp + fn, 1), 4) AS recall_risky,
       round(2 * tp / greatest(2 * tp + fp + fn, 1), 4) AS f1_risky,
       (SELECT round(f1_score, 4) FROM ({CLASSIFICATION_REPORT}) WHERE row_name = 'weighted_avg') AS f1_weighted
FROM ({_SCORED})
"""

_CURVE_POINTS = f"""
SELECT threshold, (sum(risky) OVER falling)::BIGINT AS tp, (sum(normal) OVER falling)::BIGINT AS fp,
       tp / nullif(sum(risky) OVER (), 0) AS tpr, fp / nullif(sum(normal) OVER (), 0) AS fpr,
       coalesce(tp / nullif(tp + fp, 0), 1) AS precision_score
FROM (
    SELECT score AS threshold, sum(actual) AS risky, sum(1 - actual) AS normal FROM ({_SCORED}) GROUP BY 1
    UNION ALL SELECT NULL, 0, 0
)
WINDOW falling AS (ORDER BY threshold DESC NULLS FIRST)
"""

ROC_CURVE = f"""
SELECT threshold, tp, fp, tpr, fpr, sum(strip) OVER () AS auc
FROM (
    SELECT *, (fpr - lag(fpr) OVER falling) * (tpr + lag(tpr) OVER falling) / 2 AS strip
    FROM ({_CURVE_POINTS}) WINDOW falling AS (ORDER BY threshold DESC NULLS FIRST)
)
"""

PRECISION_RECALL_CURVE = f"""
SELECT threshold, precision_score, tpr AS recall_score, sum(strip) OVER () AS auc
FROM (
    SELECT *, (tpr - lag(tpr) OVER falling) * (precision_score + lag(precision_score) OVER falling) / 2 AS strip
    FROM ({_CURVE_POINTS}) WINDOW falling AS (ORDER BY threshold DESC NULLS FIRST)
)
"""

SPLIT_LABEL_COUNTS = f"""
WITH classes AS (
    SELECT flag_invoice, label, count(ponumber) AS size, round(size / 5)::BIGINT AS held_out
    FROM (VALUES (0, 'Normal'), (1, 'Risky')) names(flag_invoice, label)
    LEFT JOIN ({LABELLED_INVOICES}) USING (flag_invoice) GROUP BY 1, 2
)
SELECT *, n / nullif(sum(n) OVER (PARTITION BY split), 0) AS share
FROM (
    SELECT 'train' AS split, flag_invoice, label, size - held_out AS n FROM classes
    UNION ALL SELECT 'test', flag_invoice, label, held_out FROM classes
)
"""
