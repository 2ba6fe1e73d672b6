"""The revenue jobs in DuckDB SQL."""

from tillmart.plans.cleaning_sql import (
    CLEAN,
    CODED_SALES,
    DATED_SALES,
    IS_RETURN,
    IS_SALE,
    MONEY,
    SALES,
    pct,
)
from tillmart.plans.customers_sql import CUSTOMERS


def monthly_mart_sql(clean_sql: str) -> str:
    """Build the monthly mart query from a subquery of cleaned lines."""
    return f"""
    SELECT invoice_month, strftime(invoice_month, '%Y-%m') AS invoice_month_label,
           ifnull(sum(line_revenue) FILTER {IS_SALE}, 0)::{MONEY} AS sales_revenue,
           count(DISTINCT invoice) FILTER {IS_SALE} AS sales_orders,
           ifnull(abs(sum(line_revenue) FILTER {IS_RETURN}),
                  if(bool_and({IS_RETURN} IS TRUE), NULL, 0))::{MONEY} AS returned_value,
           count(DISTINCT invoice) FILTER {IS_RETURN} AS return_orders
    FROM {clean_sql} GROUP BY invoice_month"""


MONTHLY_REVENUE_RETURNS_SQL = monthly_mart_sql(CLEAN)


def _prior_revenue_sql(lag_months: int) -> str:
    return f"""(
    SELECT ifnull(sum(revenue), 0)::{MONEY} FROM daily
    WHERE daily.invoice_month = monthly.invoice_month - INTERVAL {lag_months} MONTH
      AND (NOT is_partial OR day(invoice_date) <= day(last_sale)))"""


LIKE_FOR_LIKE_MONTHLY_GROWTH_SQL = f"""
WITH daily AS (
    SELECT invoice_month, invoice_date, sum(line_revenue) AS revenue
    FROM {DATED_SALES} GROUP BY ALL),
monthly AS (
    SELECT invoice_month, max(invoice_date) AS last_sale,
           invoice_month = max(invoice_month) OVER () AND last_sale < last_day(invoice_month)
               AS is_partial,
           sum(revenue)::{MONEY} AS sales_revenue
    FROM daily GROUP BY invoice_month)
SELECT *, sales_revenue::DOUBLE / nullif(previous_month_revenue, 0) AS month_ratio,
       sales_revenue::DOUBLE / nullif(previous_year_revenue, 0) AS year_ratio
FROM (SELECT * EXCLUDE (last_sale), {_prior_revenue_sql(1)} AS previous_month_revenue,
             {_prior_revenue_sql(12)} AS previous_year_revenue
      FROM monthly)"""

MONTHLY_TOP_PRODUCTS_SQL = f"""
WITH chart AS (
    SELECT invoice_month,
           row_number() OVER (PARTITION BY invoice_month ORDER BY -sum(line_revenue), stock_code)
               AS product_rank,
           stock_code, sum(line_revenue)::{MONEY} AS sales_revenue,
           {pct("sum(line_revenue)", "sum(sum(line_revenue)) OVER (PARTITION BY invoice_month)")}
               AS revenue_share_pct
    FROM {CODED_SALES} WHERE invoice_month IS NOT NULL GROUP BY invoice_month, stock_code)
SELECT now.*, was.product_rank AS previous_rank
FROM chart now LEFT JOIN chart was
  ON was.stock_code = now.stock_code AND was.invoice_month = now.invoice_month - INTERVAL 1 MONTH
WHERE now.product_rank <= 20"""

COUNTRY_REVENUE_CONCENTRATION_SQL = f"""
WITH totals AS (
    SELECT country, 'product' AS dimension, stock_code AS member, sum(line_revenue) AS revenue
    FROM {CODED_SALES} GROUP BY ALL
    UNION ALL SELECT country, 'customer', customer_id, sum(line_revenue) FROM {SALES} GROUP BY ALL),
curve AS (
    SELECT *, count(*) OVER so_far AS place, sum(revenue) OVER so_far AS reached,
           sum(revenue) OVER (PARTITION BY country, dimension) AS total
    FROM totals WINDOW so_far AS (PARTITION BY country, dimension ORDER BY -revenue, member))
SELECT country, dimension, count(*) AS members, sum(revenue)::{MONEY} AS total_revenue,
       min(place) FILTER (5 * reached >= 4 * total) AS members_for_80pct,
       {pct("sum(revenue) FILTER (place <= 20)", "sum(revenue)")} AS top20_share_pct
FROM curve GROUP BY ALL"""

REVENUE_CUBE_SQL = f"""
SELECT grouping(invoice_month, country, customer_segment)::INT AS total_level, invoice_month,
       country, customer_segment, sum(line_revenue)::{MONEY} AS sales_revenue,
       count(DISTINCT invoice) AS sales_orders, count(DISTINCT customer_id) AS customers
FROM {SALES} JOIN {CUSTOMERS} USING (customer_id)
GROUP BY CUBE (invoice_month, country, customer_segment) HAVING count(*) > 0"""
