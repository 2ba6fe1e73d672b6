"""Expected final output of the incremental update jobs, fully recomputed in DuckDB SQL."""

from tillmart.plans.cleaning_sql import (
    IS_RETURN,
    IS_SALE,
    MONEY,
    RAW_COLUMNS,
    UNITS,
    clean,
    sales,
)
from tillmart.plans.customers_sql import rfm_segments_sql
from tillmart.plans.live_sql import HISTORY_AND_FEED
from tillmart.plans.revenue_sql import monthly_mart_sql

MERGE_INVOICE_REVISIONS_SQL = f"""
SELECT {RAW_COLUMNS} FROM invoice_lines ANTI JOIN invoice_revisions USING (invoice)
UNION ALL
SELECT {RAW_COLUMNS} FROM invoice_revisions
QUALIFY revision_no = max(revision_no) OVER (PARTITION BY invoice) AND NOT is_void"""

_MERGED = f"({MERGE_INVOICE_REVISIONS_SQL})"


def _product_totals_sql(source: str) -> str:
    return f"""(
    SELECT stock_code, (sum(line_revenue) FILTER {IS_SALE})::{MONEY} AS revenue,
           (sum(quantity) FILTER {IS_SALE})::BIGINT AS sold,
           ifnull(sum({UNITS}) FILTER {IS_RETURN}, 0)::BIGINT AS returned
    FROM {clean(source)} WHERE stock_code IS NOT NULL GROUP BY stock_code HAVING sold > 0)"""


REFRESH_DIFFERENCE_REPORT_SQL = f"""
SELECT stock_code,
       CASE WHEN was.sold IS NULL THEN 'added' WHEN now.sold IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       was.revenue AS old_revenue, now.revenue AS new_revenue, was.sold AS old_quantity,
       now.sold AS new_quantity, was.returned AS old_returned, now.returned AS new_returned
FROM {_product_totals_sql("invoice_lines")} was
FULL JOIN {_product_totals_sql(_MERGED)} now USING (stock_code)
WHERE (was.revenue, was.sold, was.returned)
      IS DISTINCT FROM (now.revenue, now.sold, now.returned)"""

INCREMENTAL_MONTHLY_REFRESH_SQL = monthly_mart_sql(clean(HISTORY_AND_FEED))
INCREMENTAL_RFM_REFRESH_SQL = (
    f"SELECT * EXCLUDE (grp) FROM {rfm_segments_sql(sales(_MERGED))}"
)
