"""The product jobs in DuckDB SQL."""

from string import ascii_lowercase, ascii_uppercase

from tillmart.plans.cleaning_sql import (
    CODED_SALES,
    DATED_SALES,
    MONEY,
    RETURNS,
    SALES,
    UNITS,
    pct,
)

_SALES_AGGREGATES = f"""sum(quantity)::BIGINT AS sales_quantity, sum(line_revenue)::{MONEY} AS sales_revenue,
    count(DISTINCT invoice) AS sales_orders"""
_RETURN_AGGREGATES = f"""sum({UNITS})::BIGINT AS units, abs(sum(line_revenue))::{MONEY} AS worth,
    count(DISTINCT invoice) AS slips"""
_RETURNS_OR_ZERO = f"""ifnull(units, 0) AS returned_quantity, ifnull(worth, 0) AS returned_value,
    ifnull(slips, 0) AS return_orders,
    {pct("returned_quantity", "sales_quantity + returned_quantity")} AS return_share_pct"""


def _chart_label_sql(rank_col: str) -> str:
    return f"""format('{{:03d}}. {{}} - {{}}', {rank_col}, stock_code,
        ifnull(product_description, 'Unknown product')[:35]) AS product_label"""


PRODUCT_SALES_SQL = f"""
SELECT stock_code, max(description) AS product_description, {_SALES_AGGREGATES}
FROM {CODED_SALES} GROUP BY ALL"""

PRODUCT_RETURNS_SQL = f"""
SELECT stock_code, units AS returned_quantity, worth AS returned_value, slips AS return_orders
FROM (SELECT stock_code, {_RETURN_AGGREGATES} FROM {RETURNS} GROUP BY ALL)"""

PRODUCT_RETURN_SHARE_SQL = f"""
SELECT sold.*, {_RETURNS_OR_ZERO}
FROM ({PRODUCT_SALES_SQL}) sold
LEFT JOIN (SELECT stock_code, {_RETURN_AGGREGATES} FROM {RETURNS} GROUP BY ALL) USING (stock_code)"""

PRODUCT_PERFORMANCE_SQL = f"""
SELECT sold.*, {_RETURNS_OR_ZERO}
FROM (SELECT stock_code, description, {_SALES_AGGREGATES} FROM {SALES} GROUP BY ALL) sold
LEFT JOIN (SELECT stock_code, description AS note, {_RETURN_AGGREGATES} FROM {RETURNS} GROUP BY ALL)
USING (stock_code)"""

PARETO_CURVE_SQL = f"""
SELECT stock_code, sales_revenue, count(*) OVER so_far AS pareto_rank,
       (sum(sales_revenue) OVER ())::{MONEY} AS total_revenue_all_products,
       (sum(sales_revenue) OVER so_far)::{MONEY} AS cumulative_revenue
FROM ({PRODUCT_SALES_SQL}) WINDOW so_far AS (ORDER BY -sales_revenue, stock_code)"""

PRODUCTS_TO_REVENUE_SHARE_SQL = f"""
SELECT min(pareto_rank) FILTER (5 * cumulative_revenue >= 4 * total_revenue_all_products)
    AS products_needed_for_80pct_revenue
FROM ({PARETO_CURVE_SQL})"""

TOP_N_REVENUE_SHARE_SQL = f"""
SELECT {pct("max(cumulative_revenue) FILTER (pareto_rank <= 20)", "sum(sales_revenue)")}
    AS top20_revenue_share_pct
FROM ({PARETO_CURVE_SQL})"""

PRODUCT_PARETO_TOP20_SQL = f"""
SELECT pareto_rank, {_chart_label_sql("pareto_rank")}, stock_code, product_description, sales_revenue,
       sales_quantity, sales_orders, returned_quantity, return_orders, return_share_pct,
       {pct("sales_revenue", "total_revenue_all_products")} AS revenue_share_pct,
       {pct("cumulative_revenue", "total_revenue_all_products")} AS cumulative_revenue_pct
FROM ({PARETO_CURVE_SQL}) JOIN ({PRODUCT_RETURN_SHARE_SQL}) USING (stock_code, sales_revenue)
ORDER BY pareto_rank LIMIT 20"""

PRODUCT_RETURN_RISK_TOP20_SQL = f"""
SELECT place AS return_risk_rank, {_chart_label_sql("place")}, * EXCLUDE (place)
FROM (
    SELECT *, count(*) OVER (
        ORDER BY -return_share_pct, -returned_quantity, -sales_revenue, stock_code) AS place
    FROM ({PRODUCT_RETURN_SHARE_SQL})
    WHERE sales_orders >= 20 AND sales_quantity >= 50 AND sales_revenue > 500
      AND returned_quantity > 0)
ORDER BY place LIMIT 20"""

KPI_SUMMARY_SQL = f"""
SELECT count(*) AS active_products, round(sum(sales_revenue), 2)::DECIMAL(32, 2) AS total_revenue,
       (SELECT count(DISTINCT country) FROM {SALES}) AS total_countries,
       {pct("sum(returned_quantity)", "sum(sales_quantity) + sum(returned_quantity)")}
           AS weighted_return_share_pct,
       ({PRODUCTS_TO_REVENUE_SHARE_SQL}) AS products_needed_for_80pct_revenue,
       ({TOP_N_REVENUE_SHARE_SQL}) AS top20_revenue_share_pct
FROM ({PRODUCT_RETURN_SHARE_SQL}) HAVING count(*) > 0"""

LONG_TAIL_CLASSES_SQL = f"""
WITH idle AS (
    SELECT stock_code, (max(max(invoice_date)) OVER () - max(invoice_date))::INT AS days_since_sale
    FROM {SALES} GROUP BY stock_code)
SELECT stock_code, sales_revenue,
       CASE WHEN cumulative_revenue - sales_revenue < 0.80 * total_revenue_all_products THEN 'A'
            WHEN cumulative_revenue - sales_revenue < 0.95 * total_revenue_all_products THEN 'B'
            ELSE 'C' END AS revenue_class,
       days_since_sale, days_since_sale > 90 IS TRUE AS is_dormant
FROM ({PARETO_CURVE_SQL}) JOIN idle USING (stock_code)"""

PRODUCT_NAME_HISTORY_SQL = f"""
WITH daily AS (
    SELECT stock_code, invoice_date, description
    FROM {DATED_SALES} WHERE stock_code IS NOT NULL AND description IS NOT NULL
    GROUP BY stock_code, invoice_date, description
    QUALIFY row_number() OVER (
        PARTITION BY stock_code, invoice_date ORDER BY count(*) DESC, description DESC) = 1),
renamings AS (
    SELECT *, row_number() OVER by_day AS day_no, count(*) OVER (PARTITION BY stock_code) AS n_days
    FROM daily WINDOW by_day AS (PARTITION BY stock_code ORDER BY invoice_date)
    QUALIFY description IS DISTINCT FROM lag(description) OVER by_day)
SELECT stock_code, (row_number() OVER by_day)::INT AS version_no, description,
       invoice_date AS valid_from, lead(invoice_date) OVER by_day AS valid_to,
       coalesce(lead(day_no) OVER by_day, n_days + 1) - day_no AS selling_days
FROM renamings WINDOW by_day AS (PARTITION BY stock_code ORDER BY invoice_date)"""

PRODUCT_IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE sold AS {CODED_SALES},
texts AS (
    SELECT DISTINCT stock_code, translate(text, '{ascii_lowercase}', '{ascii_uppercase}') AS text
    FROM (SELECT stock_code,
                 unnest(['1' || trim(stock_code, ' '), '2' || description]) AS text FROM sold)),
links AS (
    SELECT DISTINCT a.stock_code AS here, b.stock_code AS there
    FROM texts a JOIN texts b USING (text)),
reach AS (
    SELECT here AS stock_code, there FROM links
    UNION SELECT stock_code, links.there FROM reach JOIN links ON reach.there = links.here)
SELECT stock_code, product_code, count(*) OVER product AS n_codes,
       (sum(revenue) OVER product)::{MONEY} AS product_revenue
FROM (SELECT stock_code, min(there) AS product_code FROM reach GROUP BY ALL)
JOIN (SELECT stock_code, sum(line_revenue) AS revenue FROM sold GROUP BY ALL) USING (stock_code)
WINDOW product AS (PARTITION BY product_code)"""

PRICE_OUTLIER_LINES_SQL = f"""
SELECT invoice, stock_code, customer_id, quantity, price,
       quantile_disc(price, 0.5) OVER (PARTITION BY stock_code) AS median_price,
       (quantity * (price - median_price)::{MONEY})::{MONEY} AS revenue_effect
FROM {CODED_SALES} QUALIFY price > 3 * median_price OR 3 * price < median_price"""
