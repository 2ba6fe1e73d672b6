"""DuckDB reference queries for the load checks and audit reports."""

from tillmart.plans.cleaning_sql import (
    CLEAN,
    IS_CANCELLED,
    IS_RETURN,
    IS_SALE,
    MONEY,
    SALES,
    pct,
)
from tillmart.plans.customers_sql import RFM_SEGMENT_SUMMARY_SQL
from tillmart.plans.products_sql import (
    KPI_SUMMARY_SQL,
    PRODUCT_PARETO_TOP20_SQL,
    PRODUCT_PERFORMANCE_SQL,
)
from tillmart.plans.retention_sql import RETENTION_CURVE_SQL
from tillmart.plans.revenue_sql import MONTHLY_REVENUE_RETURNS_SQL
from tillmart.schema import RAW_COLUMNS

STATUS_TOTALS = """count(*) AS total_rows, sum(is_valid_sales_row)::BIGINT AS valid_sales_rows,
    sum(is_missing_customer)::BIGINT AS missing_customer_rows,
    sum(is_cancelled_invoice)::BIGINT AS cancelled_invoice_rows,
    sum(is_negative_quantity)::BIGINT AS negative_quantity_rows,
    sum(is_zero_or_negative_price)::BIGINT AS zero_or_negative_price_rows"""

RAW_ROW_COUNT_SQL = "SELECT count(*) AS total_raw_rows FROM invoice_lines"
ROW_STATUS_COUNTS_SQL = f"SELECT {STATUS_TOTALS} FROM {CLEAN}"

DATE_RANGE_SQL = f"""
SELECT min(invoice_datetime)::DATE AS first_invoice_date,
       max(invoice_datetime)::DATE AS last_invoice_date
FROM {CLEAN}"""

ENTITY_COUNTS_SQL = f"""
SELECT * FROM (
    SELECT count(DISTINCT COLUMNS(*))
    FROM (SELECT customer_id, invoice, stock_code, country FROM {SALES})
) counts(unique_customers, unique_invoices, unique_products, unique_countries)"""

REVENUE_BY_COUNTRY_SQL = f"""
SELECT country, round(sum(revenue), 2)::DECIMAL(32, 2) AS total_revenue, count(*) AS total_orders
FROM (SELECT country, invoice, sum(line_revenue) AS revenue FROM {SALES} GROUP BY ALL)
GROUP BY ALL ORDER BY total_revenue DESC"""

VALIDATION_REPORT_SQL = f"""
SELECT * FROM ({RAW_ROW_COUNT_SQL}) POSITIONAL JOIN ({ROW_STATUS_COUNTS_SQL})
POSITIONAL JOIN ({DATE_RANGE_SQL}) POSITIONAL JOIN ({ENTITY_COUNTS_SQL})"""


def _column_profile_sql(column: str) -> str:
    text_expr = "NULL::VARCHAR" if column in ("quantity", "price") else column
    return f"""
    SELECT '{column}' AS column_name, count(*) AS total_rows,
           count(*) - count({column}) AS null_rows,
           count(*) FILTER (trim({text_expr}, ' ') = '') AS blank_rows,
           count(*) FILTER (trim({text_expr}, ' ') NOT IN ('', {text_expr})) AS padded_rows,
           count(DISTINCT {column}) AS distinct_values, max(length({text_expr}))::INT AS max_length
    FROM invoice_lines"""


RAW_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    _column_profile_sql(column) for column in RAW_COLUMNS
)

DUPLICATE_LINES_REPORT_SQL = f"""
SELECT *, if({IS_SALE}, (copies - 1) * quantity * price::{MONEY}, 0)::{MONEY} AS surplus_revenue
FROM (SELECT *, count(*) AS copies FROM invoice_lines GROUP BY ALL) WHERE copies > 1"""

EXCLUDED_REVENUE_BREAKDOWN_SQL = f"""
SELECT *, {pct("n_rows", "sum(n_rows) OVER (PARTITION BY invoice_month)")} AS row_share_pct
FROM (
    SELECT invoice_month,
           CASE WHEN {IS_SALE} THEN 'valid' WHEN {IS_CANCELLED} THEN 'cancelled'
                WHEN quantity < 0 THEN 'negative_quantity' WHEN price <= 0 THEN 'bad_price'
                WHEN customer_id IS NULL THEN 'missing_customer' ELSE 'other' END AS status,
           count(*) AS n_rows, ifnull(sum(line_revenue), 0)::{MONEY} AS revenue
    FROM {CLEAN} GROUP BY ALL)"""

INVOICE_SUMMARY_SQL = f"""
SELECT invoice, count(*) AS n_lines, count(DISTINCT stock_code) AS n_products,
       count(DISTINCT customer_id) AS n_customers, count(DISTINCT country) AS n_countries,
       min(invoice_datetime) AS first_time, max(invoice_datetime) AS last_time,
       ifnull(sum(line_revenue) FILTER {IS_SALE}, 0)::{MONEY} AS sales_revenue,
       ifnull(abs(sum(line_revenue) FILTER {IS_RETURN}), 0)::{MONEY} AS returned_value,
       greatest(n_customers, n_countries, count(DISTINCT invoice_date)) > 1 AS is_inconsistent
FROM {CLEAN} WHERE invoice IS NOT NULL GROUP BY invoice"""

MART_RECONCILIATION_SQL = f"""
WITH segments AS ({RFM_SEGMENT_SUMMARY_SQL}), kpis AS ({KPI_SUMMARY_SQL}),
monthly AS (SELECT sum(sales_revenue) AS revenue FROM ({MONTHLY_REVENUE_RETURNS_SQL})),
sides(check_name, one, other) AS (
    SELECT 'segment_revenue', (SELECT sum(total_revenue) FROM segments), revenue FROM monthly
    UNION ALL
    SELECT 'kpi_revenue', (SELECT total_revenue FROM kpis), round(revenue, 2)::{MONEY} FROM monthly
    UNION ALL
    SELECT 'performance_revenue', (SELECT sum(sales_revenue) FROM ({PRODUCT_PERFORMANCE_SQL})),
           revenue FROM monthly
    UNION ALL
    SELECT 'cohort_customers', (SELECT sum(customer_count)::BIGINT FROM segments),
           (SELECT total_retained_customers FROM ({RETENTION_CURVE_SQL})
            WHERE cohort_month_number = 1)
    UNION ALL
    SELECT 'top20_share', (SELECT max(cumulative_revenue_pct) FROM ({PRODUCT_PARETO_TOP20_SQL})),
           (SELECT top20_revenue_share_pct FROM kpis))
SELECT check_name, ifnull(one, 0)::{MONEY} AS left_value, ifnull(other, 0)::{MONEY} AS right_value,
       (left_value - right_value)::{MONEY} AS difference, difference = 0 AS agrees
FROM sides"""
