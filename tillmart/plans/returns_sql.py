"""The returns jobs in DuckDB SQL."""

from tillmart.plans.cleaning_sql import (
    CLEAN,
    DATED_SALES,
    IS_RETURN,
    IS_SALE,
    MONEY,
    RETURNS,
    SALES,
    UNITS,
)

RETURN_SALE_MATCHING_SQL = f"""
SELECT back.invoice AS return_invoice, back.customer_id, back.stock_code,
       back.invoice_datetime AS return_time, back.quantity, sale.invoice AS sale_invoice,
       sale.invoice_datetime AS sale_time, sale.price AS sale_price,
       (back.invoice_date - sale.invoice_date)::INT AS days_to_return
FROM (SELECT *, row_number() OVER () AS line FROM {RETURNS}) back
LEFT JOIN {SALES} sale
  ON sale.customer_id = back.customer_id AND sale.stock_code = back.stock_code
 AND sale.invoice_datetime <= back.invoice_datetime
QUALIFY row_number() OVER (
    PARTITION BY line ORDER BY sale_time DESC, sale_invoice DESC, sale_price DESC) = 1"""

# Apply returns in chronological order. Each one adds to the cumulative returned quantity, capped
# at the quantity purchased as of that return.
RETURN_FIFO_NETTING_SQL = f"""
WITH RECURSIVE lots AS (
    SELECT customer_id, stock_code, invoice_datetime AS sale_time, invoice,
           sum(quantity)::BIGINT AS sold_quantity
    FROM {DATED_SALES} GROUP BY ALL),
claims AS (
    SELECT customer_id, stock_code, {UNITS} AS wanted,
           row_number() OVER (PARTITION BY customer_id, stock_code ORDER BY invoice_datetime)
               AS turn,
           (SELECT ifnull(sum(sold_quantity), 0)::BIGINT FROM lots
            WHERE lots.customer_id = back.customer_id AND lots.stock_code = back.stock_code
              AND sale_time <= invoice_datetime) AS bought
    FROM {RETURNS} back WHERE invoice_datetime IS NOT NULL AND quantity IS NOT NULL),
replay AS (
    SELECT customer_id, stock_code, turn, least(wanted, bought) AS taken FROM claims WHERE turn = 1
    UNION ALL
    SELECT customer_id, stock_code, claims.turn, least(taken + wanted, bought)
    FROM replay JOIN claims USING (customer_id, stock_code) WHERE claims.turn = replay.turn + 1)
SELECT lots.*,
       least(sold_quantity, taken + sold_quantity - sum(sold_quantity) OVER (
           PARTITION BY customer_id, stock_code ORDER BY sale_time, invoice))::BIGINT
           AS returned_quantity,
       sold_quantity - returned_quantity AS kept_quantity
FROM lots JOIN (SELECT customer_id, stock_code, max(taken) AS taken FROM replay GROUP BY ALL)
USING (customer_id, stock_code)
QUALIFY returned_quantity > 0"""

CUSTOMER_NET_VALUE_SQL = f"""
SELECT *, rank() OVER (ORDER BY -gross_revenue) AS gross_rank,
       rank() OVER (ORDER BY -net_revenue) AS net_rank
FROM (
    SELECT customer_id, ifnull(sum(line_revenue) FILTER {IS_SALE}, 0)::{MONEY} AS gross_revenue,
           ifnull(abs(sum(line_revenue) FILTER {IS_RETURN}), 0)::{MONEY} AS returned_value,
           (gross_revenue - returned_value)::{MONEY} AS net_revenue
    FROM {CLEAN} WHERE customer_id IS NOT NULL AND ({IS_SALE} OR {IS_RETURN})
    GROUP BY customer_id)"""
