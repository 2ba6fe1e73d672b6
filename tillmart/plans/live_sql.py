"""DuckDB SQL batch queries for the expected final output of the streaming jobs."""

from tillmart.plans.baskets_sql import top_pairs_sql
from tillmart.plans.checks_sql import STATUS_TOTALS
from tillmart.plans.cleaning_sql import (
    CLEAN_COLUMNS,
    IS_RETURN,
    IS_SALE,
    MONEY,
    RAW_COLUMNS,
    UNITS,
    clean,
    pct,
    sales,
)
from tillmart.plans.customers_sql import CUSTOMERS, rfm_metrics_sql
from tillmart.plans.retention_sql import retention_grid

FEED = "(SELECT *, count(*) AS deliveries FROM invoice_feed GROUP BY ALL)"
HISTORY_AND_FEED = f"""(
    SELECT {RAW_COLUMNS} FROM invoice_lines UNION ALL SELECT {RAW_COLUMNS} FROM {FEED})"""

STREAM_CLEAN_FEED_SQL = f"SELECT line_id, sent_at, {CLEAN_COLUMNS} FROM {clean(FEED)}"
STREAM_CUSTOMER_METRICS_SQL = (
    f"SELECT * EXCLUDE (grp) FROM {rfm_metrics_sql(sales(HISTORY_AND_FEED))}"
)
STREAM_COHORT_RETENTION_SQL = retention_grid(sales(HISTORY_AND_FEED))
STREAM_PRODUCT_PAIRS_SQL = top_pairs_sql(sales(FEED))

STREAM_QUALITY_MONITOR_SQL = f"""
SELECT sent_at::DATE AS sent_date, sum(deliveries)::BIGINT AS delivered_rows, {STATUS_TOTALS},
       count(*) - count(invoice_datetime) AS undated_rows,
       count(*) FILTER (sent_at > invoice_datetime + INTERVAL 24 HOUR) AS late_rows
FROM {clean(FEED)} GROUP BY ALL"""

STREAM_HOURLY_REVENUE_SQL = f"""
SELECT date_trunc('hour', invoice_datetime) AS window_start, country, count(*) AS sales_lines,
       sum(line_revenue)::{MONEY} AS sales_revenue, count(DISTINCT invoice) AS sales_orders
FROM {sales(FEED)} WHERE sent_at <= invoice_datetime + INTERVAL 24 HOUR GROUP BY ALL"""

STREAM_SEGMENT_REVENUE_SQL = f"""
SELECT invoice_date, ifnull(customer_segment, 'Unsegmented') AS customer_segment,
       sum(line_revenue)::{MONEY} AS sales_revenue, count(DISTINCT invoice) AS sales_orders,
       count(DISTINCT customer_id) AS customers
FROM {sales(FEED)} LEFT JOIN {CUSTOMERS} USING (customer_id) GROUP BY ALL"""

STREAM_RETURN_RISK_WINDOWS_SQL = f"""
SELECT date_trunc('week', invoice_date)::DATE - days_back AS window_start, stock_code,
       (sum(quantity) FILTER {IS_SALE})::BIGINT AS sales_quantity,
       (sum({UNITS}) FILTER {IS_RETURN})::BIGINT AS returned_quantity,
       {pct("returned_quantity", "sales_quantity + returned_quantity")} AS return_share_pct
FROM (SELECT *, unnest([0, 7, 14, 21]) AS days_back FROM {clean(FEED)})
WHERE invoice_date IS NOT NULL AND stock_code IS NOT NULL
GROUP BY window_start, stock_code HAVING sales_quantity >= 50 AND returned_quantity > 0"""

STREAM_RETURN_MATCHING_SQL = f"""
SELECT back.line_id AS return_line_id, back.customer_id, back.stock_code,
       back.invoice_datetime AS return_time, sale.line_id AS sale_line_id,
       sale.invoice AS sale_invoice, sale.invoice_datetime AS sale_time
FROM (SELECT * FROM {clean(FEED)} WHERE {IS_RETURN}) back
LEFT JOIN {sales(FEED)} sale
  ON sale.customer_id = back.customer_id AND sale.stock_code = back.stock_code
 AND sale.invoice_datetime BETWEEN back.invoice_datetime - INTERVAL 720 HOUR
                               AND back.invoice_datetime
QUALIFY row_number() OVER (
    PARTITION BY return_line_id ORDER BY sale_time DESC, sale_line_id DESC) = 1"""
