"""Reference SQL queries (DuckDB dialect) that the tests use to verify the freight jobs."""

from tallyard.plans.freight.dataset import FEATURES, MEASURES
from tallyard.plans.plain_sql import correlation_matrix_sql

CLEAN_INVOICES = """
SELECT DISTINCT * FROM vendor_invoice WHERE freight > 0 AND quantity IS NOT NULL AND dollars IS NOT NULL
"""

# Solve the least-squares fit with Cramer's rule; PREDICTION applies it to a row's quantity and dollars.
LINEAR_FIT_CTE = f"""
WITH clean AS ({CLEAN_INVOICES}), line AS (
    SELECT var_pop(quantity) AS qq, var_pop(dollars) AS dd, covar_pop(quantity, dollars) AS qd,
           covar_pop(quantity, freight) AS qf, covar_pop(dollars, freight) AS df,
           (qf * dd - df * qd) / (qq * dd - qd * qd) AS per_unit,
           (df * qq - qf * qd) / (qq * dd - qd * qd) AS per_dollar,
           avg(freight) - per_unit * avg(quantity) - per_dollar * avg(dollars) AS base
    FROM clean
)
"""
PREDICTION = """
(SELECT base FROM line) + (SELECT per_unit FROM line) * quantity + (SELECT per_dollar FROM line) * dollars
"""

FREIGHT_CORRELATIONS = correlation_matrix_sql("FROM vendor_invoice", MEASURES)

FREIGHT_SCATTER = " UNION ALL ".join(
    f"SELECT '{name}' AS series, {name}::DOUBLE AS x, freight::DOUBLE AS y FROM ({CLEAN_INVOICES})"
    for name in FEATURES
)

BULK_DISCOUNT_STATS = f"""
SELECT min(lower) AS q25, min(upper) AS q75, count(*) FILTER (quantity <= lower) AS n_low,
       count(*) FILTER (quantity > lower AND quantity <= upper) AS n_medium,
       count(*) FILTER (quantity > upper) AS n_high,
       avg(per_unit) FILTER (quantity <= lower) AS low_per_unit,
       avg(per_unit) FILTER (quantity >= upper) AS high_per_unit,
       if(low_per_unit = 0, 0, 100 * (low_per_unit - high_per_unit) / low_per_unit) AS discount_pct
FROM (
    SELECT quantity, freight / nullif(quantity, 0) AS per_unit,
           quantile_cont(quantity, 0.25) OVER () AS lower, quantile_cont(quantity, 0.75) OVER () AS upper
    FROM ({CLEAN_INVOICES})
)
"""

LINEAR_COEFFICIENTS = f"""
{LINEAR_FIT_CTE}
SELECT (SELECT count(*) FROM clean) AS n, base AS intercept, per_unit AS coef_quantity, per_dollar AS coef_dollars,
       base + 500 * per_unit + 12000 * per_dollar AS sample_prediction
FROM line
"""

RESIDUALS = f"""
{LINEAR_FIT_CTE} SELECT *, freight - prediction AS residual FROM (SELECT *, {PREDICTION} AS prediction FROM clean)
"""

REGRESSION_METRICS = f"""
SELECT count(*) AS n, round(1 - avg(residual * residual) / nullif(var_pop(freight), 0), 4) AS r2,
       round(avg(abs(residual)), 4) AS mae, round(sqrt(avg(residual * residual)), 4) AS rmse,
       round(100 * avg(abs(residual) / freight), 2) AS mape
FROM ({RESIDUALS})
"""

RESIDUAL_HISTOGRAM = f"""
WITH residuals AS ({RESIDUALS}), bins AS (
    SELECT bin, low + (bin - 1) * width / 45 AS lo, low + bin * width / 45 AS hi
    FROM (
        SELECT unnest(range(1, 46))::INT AS bin, if(min(residual) = max(residual), 0.5, 0) AS margin,
               min(residual) - margin AS low, max(residual) - min(residual) + 2 * margin AS width
        FROM residuals HAVING count(*) > 0
    )
)
SELECT bin, lo, hi, count(residual) AS n
FROM bins LEFT JOIN residuals ON (residual >= lo OR bin = 1) AND (residual < hi OR bin = 45) GROUP BY ALL ORDER BY bin
"""

FREIGHT_OVERCHARGE = f"""
SELECT vendorname, count(*) AS n_invoices, sum(freight)::DECIMAL(28, 2) AS actual_freight,
       sum(prediction) AS expected_freight, actual_freight - expected_freight AS excess,
       CASE WHEN expected_freight > 0 THEN 100 * excess / expected_freight END AS excess_pct
FROM ({RESIDUALS}) GROUP BY 1
"""

FREIGHT_QUOTES = f"""
{LINEAR_FIT_CTE}
SELECT *, if(dollars > 0, 100 / dollars, 0) * predicted_freight AS freight_pct,
       if(quantity > 0, 1 / quantity, 0) * predicted_freight AS freight_per_unit,
       dollars / 100 / if(quantity < 1, 1, quantity) AS rough_guide
FROM (SELECT DISTINCT request_id, quantity, dollars, {PREDICTION} AS predicted_freight FROM freight_requests)
"""

FREIGHT_UNIT_CURVES = f"""
{LINEAR_FIT_CTE}, points AS (
    SELECT DISTINCT request_id, unnest(range(10, 2001, 10)) AS quantity, dollars
    FROM freight_requests WHERE dollars IS NOT NULL
)
SELECT *, predicted_freight / quantity AS freight_per_unit
FROM (SELECT *, {PREDICTION} AS predicted_freight FROM points)
"""

OPEN_ORDER_FORECAST = f"""
{LINEAR_FIT_CTE}, unbilled AS (
    SELECT ponumber, sum(quantity)::BIGINT AS quantity, sum(dollars)::DECIMAL(28, 2) AS dollars
    FROM purchases ANTI JOIN vendor_invoice USING (ponumber) WHERE ponumber IS NOT NULL GROUP BY 1
)
SELECT *, dollars + predicted_freight AS landed_cost FROM (SELECT *, {PREDICTION} AS predicted_freight FROM unbilled)
"""

FREIGHT_SURCHARGES = f"""
{LINEAR_FIT_CTE}
SELECT *, CASE WHEN expected_freight > 0 THEN 100 * excess / expected_freight END AS excess_pct,
       3 * sqrt(avg(excess * excess) OVER ()) AS excess_limit
FROM (SELECT *, freight - expected_freight AS excess FROM (SELECT *, {PREDICTION} AS expected_freight FROM clean))
QUALIFY excess - excess_limit > 1e-6
"""
