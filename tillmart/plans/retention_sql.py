"""The retention jobs in DuckDB SQL."""

from tillmart.plans.cleaning_sql import DATED_SALES, MONEY, SALES, pct


def _cohort_month_number_sql(sales_sql: str) -> str:
    return f"""(
    SELECT *, (date_diff('month', cohort_month, invoice_month) + 1)::INT AS cohort_month_number
    FROM (SELECT *, min(invoice_month) OVER (PARTITION BY customer_id) AS cohort_month
          FROM {sales_sql}))"""


def retention_grid(sales_sql: str) -> str:
    """Build the cohort retention matrix query from a sales subquery."""
    return f"""
    SELECT cohort_month, strftime(cohort_month, '%Y-%m') AS cohort_month_label,
           cohort_month_number, cohort_customers, count(DISTINCT customer_id) AS retained_customers,
           {pct("retained_customers", "cohort_customers")} AS retention_rate_pct
    FROM (SELECT *, count(DISTINCT customer_id) OVER (PARTITION BY cohort_month) AS cohort_customers
          FROM {_cohort_month_number_sql(sales_sql)} WHERE cohort_month IS NOT NULL)
    GROUP BY cohort_month, cohort_month_number, cohort_customers"""


CUSTOMER_COHORTS_SQL = (
    f"SELECT DISTINCT customer_id, cohort_month FROM {_cohort_month_number_sql(SALES)}"
)

COHORT_SIZES_SQL = f"""
SELECT cohort_month, count(*) AS cohort_customers FROM ({CUSTOMER_COHORTS_SQL}) GROUP BY ALL"""

COHORT_ACTIVITY_SQL = f"""
SELECT DISTINCT customer_id, cohort_month, invoice_month AS purchase_month, cohort_month_number
FROM {_cohort_month_number_sql(SALES)}"""

COHORT_RETENTION_SQL = retention_grid(SALES)

RETENTION_CURVE_SQL = f"""
SELECT cohort_month_number,
       {pct("sum(retention_rate_pct)", "100 * count(*)")} AS avg_retention_rate_pct,
       sum(retained_customers)::BIGINT AS total_retained_customers,
       sum(cohort_customers)::BIGINT AS total_cohort_customers
FROM ({COHORT_RETENTION_SQL}) GROUP BY ALL"""

_DENSE_COHORT_GRID = f"""(
    WITH sold AS {_cohort_month_number_sql(DATED_SALES)},
    cells AS (
        SELECT cohort_month, cohort_customers,
               unnest(generate_series(1, date_diff('month', cohort_month, latest) + 1))::INT
                   AS cohort_month_number
        FROM (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_customers,
                     max(max(invoice_month)) OVER () AS latest
              FROM sold GROUP BY cohort_month))
    SELECT cohort_month, cohort_month_number, cohort_customers,
           coalesce(sum(line_revenue), 0)::{MONEY} AS revenue, count(DISTINCT customer_id) AS buyers
    FROM cells LEFT JOIN sold USING (cohort_month, cohort_month_number) GROUP BY ALL)"""

WEIGHTED_RETENTION_CURVE_SQL = f"""
SELECT cohort_month_number, count(*) AS eligible_cohorts,
       sum(cohort_customers)::BIGINT AS eligible_customers,
       sum(buyers)::BIGINT AS retained_customers,
       {pct("retained_customers", "eligible_customers")} AS retention_rate_pct
FROM {_DENSE_COHORT_GRID} GROUP BY cohort_month_number"""

COHORT_LIFETIME_REVENUE_SQL = f"""
SELECT * EXCLUDE (buyers),
       (sum(revenue) OVER (PARTITION BY cohort_month ORDER BY cohort_month_number))::{MONEY}
           AS cumulative_revenue,
       cumulative_revenue::DOUBLE / cohort_customers AS revenue_per_customer
FROM {_DENSE_COHORT_GRID}"""

MONTHLY_CUSTOMER_FLOW_SQL = f"""
WITH now AS (
    SELECT DISTINCT customer_id, invoice_month, cohort_month FROM {_cohort_month_number_sql(DATED_SALES)}),
was AS (
    SELECT customer_id, (invoice_month + INTERVAL 1 MONTH)::DATE AS invoice_month, true AS before
    FROM now)
SELECT invoice_month, count(cohort_month) AS active_customers,
       count(*) FILTER (cohort_month = invoice_month) AS new_customers,
       count(cohort_month) FILTER (before) AS retained_customers,
       active_customers - new_customers - retained_customers AS reactivated_customers,
       count(*) FILTER (cohort_month IS NULL) AS lapsed_customers
FROM now FULL JOIN was USING (customer_id, invoice_month)
WHERE invoice_month <= (SELECT max(invoice_month) FROM now)
GROUP BY invoice_month"""

_PURCHASE_DAYS = f"""(
    SELECT customer_id, invoice_date AS bought, sum(line_revenue) AS revenue,
           lead(bought) OVER (PARTITION BY customer_id ORDER BY bought) AS bought_next,
           bought = min(bought) OVER (PARTITION BY customer_id) AS is_first,
           max(bought) OVER () AS latest
    FROM {DATED_SALES} GROUP BY customer_id, bought)"""

ROLLING_ACTIVE_CUSTOMERS_SQL = f"""
WITH visits AS {_PURCHASE_DAYS}
SELECT invoice_date, count(DISTINCT customer_id) FILTER (bought = invoice_date) AS active_1d,
       count(DISTINCT customer_id) FILTER (bought > invoice_date - 7) AS active_7d,
       count(DISTINCT customer_id) AS active_30d, sum(revenue)::{MONEY} AS revenue_30d
FROM (SELECT DISTINCT bought AS invoice_date FROM visits)
JOIN visits ON bought BETWEEN invoice_date - 29 AND invoice_date
GROUP BY invoice_date"""

SECOND_PURCHASE_WITHIN_30_DAYS_SQL = f"""
SELECT date_trunc('month', bought)::DATE AS cohort_month, count(*) AS cohort_customers,
       count(*) FILTER (latest - bought >= 30) AS observed_customers,
       count(*) FILTER (latest - bought >= 30 AND bought_next - bought <= 30) AS repeat_customers,
       {pct("repeat_customers", "observed_customers")} AS repeat_rate_pct
FROM {_PURCHASE_DAYS} WHERE is_first GROUP BY cohort_month"""

REPEAT_PURCHASE_SURVIVAL_SQL = f"""
WITH lengths AS (
    SELECT if(is_first, 'first', 'later') AS wait_kind,
           (coalesce(bought_next, latest) - bought)::INT AS wait_days,
           (sum(count(*)) OVER (PARTITION BY wait_kind ORDER BY wait_days DESC))::BIGINT AS at_risk,
           count(bought_next) AS repurchased, count(*) - count(bought_next) AS censored
    FROM {_PURCHASE_DAYS} GROUP BY wait_kind, wait_days)
SELECT *, product(1 - repurchased / at_risk) OVER (PARTITION BY wait_kind ORDER BY wait_days)
    AS survival
FROM lengths"""
