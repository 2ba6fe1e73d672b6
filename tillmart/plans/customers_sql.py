"""DuckDB reference queries for the customer jobs."""

from tillmart.plans.cleaning_sql import CODED_SALES, DATED_SALES, MONEY, SALES, pct


def rfm_metrics_sql(sales_sql: str, group_expr: str = "NULL") -> str:
    """Build a subquery of RFM metrics per customer and scoring group (``group_expr``)."""
    return f"""(
    SELECT {group_expr} AS grp, customer_id, max(invoice_date) AS last_purchase_date,
           (max(max(invoice_date)) OVER (PARTITION BY grp) - max(invoice_date) + 1)::INT
               AS recency_days,
           count(DISTINCT invoice) AS frequency, sum(line_revenue)::{MONEY} AS monetary
    FROM {sales_sql} GROUP BY grp, customer_id)"""


def rfm_segments_sql(sales_sql: str, group_expr: str = "NULL") -> str:
    """Extend :func:`rfm_metrics_sql` with scores and the first match of the nine segment rules."""
    return f"""(
    SELECT *, (100 * recency_score + 10 * frequency_score + monetary_score)::VARCHAR AS rfm_score,
           CASE WHEN recency_score >= 4 AND frequency_score >= 4 AND monetary_score >= 4
                    THEN 'Champions'
                WHEN recency_score >= 3 AND frequency_score >= 4 AND monetary_score >= 3
                    THEN 'Loyal Customers'
                WHEN recency_score >= 4 AND frequency_score IN (2, 3) THEN 'Potential Loyalists'
                WHEN recency_score = 5 AND frequency_score = 1 THEN 'New Customers'
                WHEN recency_score <= 2 AND frequency_score >= 4 AND monetary_score >= 4
                    THEN 'Cannot Lose Them'
                WHEN recency_score <= 2 AND frequency_score >= 3 THEN 'At Risk'
                WHEN recency_score = 1 AND frequency_score <= 2 THEN 'Lost'
                WHEN recency_score <= 2 AND frequency_score <= 2 THEN 'Hibernating'
                ELSE 'Needs Attention' END AS customer_segment
    FROM (
        SELECT *, {_quintile_sql("recency_days DESC NULLS FIRST")} AS recency_score,
               {_quintile_sql("frequency")} AS frequency_score,
               {_quintile_sql("monetary")} AS monetary_score
        FROM {rfm_metrics_sql(sales_sql, group_expr)}))"""


def _quintile_sql(order_by: str) -> str:
    return f"(ntile(5) OVER (PARTITION BY grp ORDER BY {order_by}, customer_id))::INT"


CUSTOMERS = rfm_segments_sql(SALES)

SNAPSHOT_DATE_SQL = f"SELECT max(invoice_date) + 1 AS analysis_date FROM {SALES}"
RFM_METRICS_SQL = f"SELECT * EXCLUDE (grp) FROM {rfm_metrics_sql(SALES)}"
RFM_SCORES_SQL = f"SELECT * EXCLUDE (grp, rfm_score, customer_segment) FROM {CUSTOMERS}"
RFM_CUSTOMERS_SQL = f"SELECT * EXCLUDE (grp) FROM {CUSTOMERS}"

RFM_SEGMENT_SUMMARY_SQL = f"""
SELECT customer_segment, count(*) AS customer_count, sum(monetary)::{MONEY} AS total_revenue,
       mean(recency_days) AS avg_recency_days, mean(frequency) AS avg_frequency,
       total_revenue::DOUBLE / customer_count AS avg_monetary_value
FROM {CUSTOMERS} GROUP BY customer_segment"""

RFM_SEGMENT_SHARE_SQL = f"""
SELECT customer_segment,
       {pct("customer_count", "sum(customer_count) OVER ()")} AS customer_share_pct,
       {pct("total_revenue", "sum(total_revenue) OVER ()")} AS revenue_share_pct
FROM ({RFM_SEGMENT_SUMMARY_SQL})"""

RFM_SEGMENT_MIGRATION_SQL = f"""
WITH sold AS {SALES},
early AS (SELECT * FROM sold WHERE invoice_date <= (SELECT max(invoice_date) - 90 FROM sold))
SELECT coalesce(was.customer_segment, 'Unsegmented') AS from_segment,
       now.customer_segment AS to_segment, count(*) AS customer_count,
       sum(now.monetary - coalesce(was.monetary, 0))::{MONEY} AS added_revenue
FROM {rfm_segments_sql("sold")} now LEFT JOIN {rfm_segments_sql("early")} was USING (customer_id)
GROUP BY ALL"""

RFM_MONTHLY_BACKFILL_SQL = f"""
WITH sold AS {DATED_SALES},
seen AS (
    SELECT * FROM (SELECT DISTINCT invoice_month AS snapshot FROM sold)
    JOIN sold ON invoice_month <= snapshot)
SELECT grp AS snapshot_month, customer_segment, count(*) AS customer_count,
       sum(monetary)::{MONEY} AS total_revenue
FROM {rfm_segments_sql("seen", "snapshot")} GROUP BY ALL"""

WIN_BACK_TARGETS_SQL = f"""
WITH favourites AS (
    SELECT customer_id, stock_code, sum(line_revenue)::{MONEY} AS revenue
    FROM {CODED_SALES} GROUP BY customer_id, stock_code
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY revenue DESC, stock_code) = 1)
SELECT customer_id, row_number() OVER (ORDER BY monetary DESC, customer_id) AS priority,
       customer_segment, recency_days, monetary, stock_code AS top_stock_code,
       revenue AS top_product_revenue
FROM {CUSTOMERS} LEFT JOIN favourites USING (customer_id)
WHERE recency_score < 3 AND monetary_score > 3 AND recency_days IS NOT NULL"""

SEGMENT_TOP_PRODUCTS_SQL = f"""
WITH people AS (
    SELECT *, count(*) OVER (PARTITION BY customer_segment) AS segment_size FROM {CUSTOMERS}),
bought AS (
    SELECT customer_segment, segment_size, stock_code, sum(line_revenue)::{MONEY} AS sales_revenue,
           count(DISTINCT customer_id) AS buyers
    FROM {CODED_SALES} JOIN people USING (customer_id) GROUP BY ALL)
SELECT customer_segment,
       row_number() OVER (PARTITION BY customer_segment ORDER BY sales_revenue DESC, stock_code)
           AS product_rank,
       stock_code, sales_revenue, buyers, {pct("buyers", "segment_size")} AS buyer_share_pct,
       {pct("sales_revenue", "sum(sales_revenue) OVER (PARTITION BY stock_code)")}
           AS product_revenue_share_pct
FROM bought QUALIFY product_rank <= 20"""
