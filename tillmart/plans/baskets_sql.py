"""DuckDB reference queries for the market basket jobs, using plain self-joins."""

from tillmart.plans.cleaning_sql import CODED_SALES, SALES, pct


def _pair_counts_sql(sales_sql: str) -> str:
    return f"""
    WITH held AS (SELECT DISTINCT invoice, stock_code, description FROM {sales_sql})
    SELECT * EXCLUDE (invoice), count(*) AS times_bought_together
    FROM held one(invoice, product_1_code, product_1_description)
    JOIN held other(invoice, product_2_code, product_2_description) USING (invoice)
    WHERE product_1_code < product_2_code GROUP BY ALL"""


def top_pairs_sql(sales_sql: str) -> str:
    """Build a query for the top 100 product pairs in a sales subquery, including ties."""
    return f"""
    SELECT *, rank() OVER (ORDER BY -times_bought_together) AS pair_rank
    FROM ({_pair_counts_sql(sales_sql)}) QUALIFY pair_rank <= 100"""


BASKET_PAIR_COUNTS_SQL = _pair_counts_sql(SALES)
PRODUCT_PAIRS_SQL = top_pairs_sql(SALES)

_BASKET_ITEMS_CTE = f"""held AS (
    SELECT invoice, stock_code, count(*) OVER (PARTITION BY stock_code) AS baskets,
           count(DISTINCT invoice) OVER () AS all_baskets
    FROM (SELECT DISTINCT invoice, stock_code FROM {CODED_SALES}))"""

_COOCCURRENCE_CTES = f"""{_BASKET_ITEMS_CTE},
met AS (
    SELECT a.stock_code AS here, b.stock_code AS there, count(*) AS together,
           a.baskets AS here_baskets, b.baskets AS there_baskets, a.all_baskets
    FROM held a JOIN held b USING (invoice) WHERE a.stock_code <> b.stock_code GROUP BY ALL)"""

PAIR_ASSOCIATION_RULES_SQL = f"""
WITH {_COOCCURRENCE_CTES}
SELECT here AS antecedent, there AS consequent, together AS times_bought_together,
       together / all_baskets AS support, together / here_baskets AS confidence,
       confidence / (there_baskets / all_baskets) AS lift
FROM met WHERE together >= 5 AND 10 * together >= here_baskets"""

CROSS_SELL_TOP5_SQL = f"""
WITH {_COOCCURRENCE_CTES}
SELECT here AS stock_code,
       (row_number() OVER (PARTITION BY here ORDER BY -together, there))::INT AS companion_rank,
       there AS companion_code, together AS times_bought_together,
       {pct("together", "here_baskets")} AS attach_rate_pct
FROM met QUALIFY companion_rank <= 5"""

APPROX_FREQUENT_PAIRS_SQL = f"""
WITH {_COOCCURRENCE_CTES}
SELECT here AS product_1_code, there AS product_2_code, together AS estimated_count
FROM met WHERE here < there AND together >= 10 AND 500 * together >= all_baskets"""

FREQUENT_BUNDLES_SQL = f"""
WITH RECURSIVE {_BASKET_ITEMS_CTE},
grown AS (
    SELECT invoice, [stock_code] AS stock_codes, all_baskets FROM held
    WHERE baskets >= 10 AND 1000 * baskets >= all_baskets
    UNION ALL
    SELECT invoice, list_append(stock_codes, stock_code), held.all_baskets
    FROM grown JOIN held USING (invoice) WHERE stock_code > stock_codes[-1]
    QUALIFY count(*) OVER (PARTITION BY stock_codes, stock_code)
        >= greatest(10, held.all_baskets / 1000))
SELECT stock_codes, len(stock_codes)::INT AS bundle_size, count(*) AS times_bought_together,
       count(*) / max(all_baskets) AS support
FROM grown WHERE len(stock_codes) > 1 GROUP BY stock_codes"""

PRODUCT_AFFINITY_GROUPS_SQL = f"""
WITH RECURSIVE {_COOCCURRENCE_CTES},
links AS (
    SELECT here, there FROM met
    WHERE together >= 3 AND 10 * together >= here_baskets + there_baskets - together),
reach AS (
    SELECT stock_code, stock_code AS there FROM held
    UNION SELECT stock_code, links.there FROM reach JOIN links ON reach.there = links.here)
SELECT stock_code, group_code, count(*) OVER (PARTITION BY group_code) AS group_size,
       (SELECT count(*) FROM links WHERE here = stock_code) AS n_links
FROM (SELECT stock_code, min(there) AS group_code FROM reach GROUP BY ALL)"""
