"""Spark SQL definitions of the clean layer and the ten marts, since catalog views require SQL.

The rules and thresholds match :mod:`tillmart.operators`, and tests check that both return the same
rows. Views cannot materialize intermediate results, so the operators are faster for writing tables.
"""

from tillmart.functions.dates import ISO_REWRITES
from tillmart.operators import baskets, products, rfm
from tillmart.scale.pairs import BLOCK_SIZE
from tillmart.schema import ROUNDED_MONEY

RANGE_BITS = 14
# Number of top products whose pair counts set the minimum support; must fit a bigint bitmask.
BEST_SELLERS = 60
FILTER_SLOTS = 2**20

CANCELLED = "(invoice LIKE 'C%' OR invoice LIKE 'c%')"
IS_SALE = (
    f"(NOT {CANCELLED} AND quantity > 0 AND price > 0 AND trim(customer_id) != '')"
)
IS_RETURN = f"(quantity < 0 OR {CANCELLED})"
KIND = f"CASE WHEN {IS_SALE} THEN 'sale' WHEN {IS_RETURN} THEN 'return' END"


def build_view_queries(separator: str, strict: bool = False) -> dict[str, str]:
    """Map each view name, ``<layer><separator><view>``, to its query, in dependency order."""
    raw, clean, mart = (f"{layer}{separator}" for layer in ("raw", "clean", "mart"))
    lines = f"{clean}transactions"
    return {
        lines: _clean_lines(f"{raw}invoice_lines", strict),
        f"{mart}rfm_customers": _customers(lines),
        f"{mart}rfm_segment_summary": _segment_summary_query(f"{mart}rfm_customers"),
        f"{mart}cohort_retention": _retention_query(lines),
        f"{mart}retention_curve": _retention_curve_query(f"{mart}cohort_retention"),
        f"{mart}product_performance": _product_performance_query(lines),
        f"{mart}monthly_revenue_returns": _monthly_summary_query(lines),
        f"{mart}product_pairs": _product_pairs_query(lines),
        f"{mart}product_pareto_top20": _top_revenue_products_query(lines),
        f"{mart}product_return_risk_top20": _return_risk_query(lines),
        f"{mart}kpi_summary": _kpi_query(lines),
    }


def _cast_money(amount: str) -> str:
    return f"CAST({amount} AS decimal(33, 4))"


def _pct(part: str, total: str) -> str:
    """Build the SQL equivalent of :func:`tillmart.functions.numbers.pct`."""
    part = _cast_money(part)
    total = _cast_money(total)
    return f"CAST(({part} * 20000 + {total}) div nullif({total} * 2, 0) * 0.01 AS decimal(5, 2))"


def _sum_for_kind(kind: str, measure: str) -> str:
    return f"sum(if(kind = '{kind}', {measure}, 0))"


def _hash_bucket(hash_expr: str) -> str:
    """Map a hash to its bucket in a broadcast filter.

    Unlike ``pmod``, a bitmask is non-nullable, so joining on it keeps a shared scan reusable.
    """
    return f"({hash_expr} & {FILTER_SLOTS - 1})"


def _product_label(rank: str) -> str:
    name = f"coalesce(product_description, '{products.UNKNOWN_PRODUCT}')"
    format_args = f"{rank}, stock_code, left({name}, {products.LABEL_NAME_LENGTH})"
    return f"format_string('{products.LABEL_FORMAT}', {format_args}) AS product_label"


def _add_rank_and_totals(source: str, order_by: str, value: str = "1") -> str:
    """Add ``position``, ``size``, ``running`` and ``total``; see :mod:`tillmart.scale.ordering`."""
    # Read the range boundaries from a scalar subquery; a column would be copied with every row.
    search_sql = "SELECT *, 0 AS _range FROM keyed"
    for bit in reversed(range(RANGE_BITS)):
        step = (
            f"if(get((SELECT * FROM cuts), _range + {2**bit - 1}) <= _key, {2**bit}, 0)"
        )
        search_sql = (
            f"SELECT * EXCEPT (_range), _range + {step} AS _range FROM ({search_sql})"
        )
    return f"""(
    WITH keyed AS (SELECT *, struct({order_by}) AS _key FROM {source}),
    drawn AS (SELECT _key FROM keyed ORDER BY xxhash64(_key), _key LIMIT {2**RANGE_BITS - 1}),
    cuts AS (SELECT sort_array(collect_list(_key)) FROM drawn),
    ranged AS ({search_sql}),
    offsets AS (
        SELECT _range, sum(n) OVER (ORDER BY _range) - n AS n_before, sum(n) OVER () AS size,
            sum(part) OVER (ORDER BY _range) - part AS before, sum(part) OVER () AS total
        FROM (SELECT _range, count(*) AS n, sum({value}) AS part FROM ranged GROUP BY _range))
    SELECT ranged.*, n_before + row_number() OVER so_far AS position, size,
        before + sum({value}) OVER so_far AS running, total
    FROM ranged JOIN offsets USING (_range) WINDOW so_far AS (PARTITION BY _range ORDER BY _key))"""


def _parse_invoice_time(text: str) -> str:
    """Build the SQL equivalent of :func:`tillmart.functions.dates.invoice_time`."""
    rewritten = (
        f"regexp_replace({text}, r'{old}', '{new}')" for old, new in ISO_REWRITES
    )
    iso_candidates = ", ".join(f"nullif({expr}, {text})" for expr in rewritten)
    return f"try_cast(coalesce({iso_candidates}) AS timestamp_ntz)"


def _add_date_columns(subtotals: str) -> str:
    """Add date and month columns to ``subtotals``. Parsing is costly, so it follows aggregation."""
    return f"""(
    SELECT *, date({_parse_invoice_time("invoice_date_text")}) AS invoice_date,
        trunc(invoice_date, 'month') AS invoice_month
    FROM ({subtotals}))"""


def _aggregate_orders(lines: str) -> str:
    """Sum valid sales revenue by customer, invoice and invoice time."""
    return _add_date_columns(f"""
    SELECT customer_id, invoice, invoice_date_text, sum(line_revenue) AS revenue
    FROM {lines} WHERE {IS_SALE} GROUP BY ALL""")


def _clean_lines(raw: str, strict: bool) -> str:
    text = "invoice_date_text"
    date_check = f"""assert_true({text} IS NULL OR invoice_datetime IS NOT NULL,
        format_string('Unreadable invoice date: \\'%s\\'', {text})) IS NULL"""
    return f"""
    SELECT invoice, stock_code, nullif(trim(description), '') AS description, quantity, {text},
        invoice_datetime, day AS invoice_date, trunc(day, 'month') AS invoice_month, price,
        customer AS customer_id, country, quantity * price AS line_revenue,
        if({CANCELLED}, 1, 0) AS is_cancelled_invoice,
        if(quantity < 0, 1, 0) AS is_negative_quantity,
        if(price <= 0, 1, 0) AS is_zero_or_negative_price,
        if(customer IS NULL, 1, 0) AS is_missing_customer, if({IS_SALE}, 1, 0) AS is_valid_sales_row
    FROM (
        SELECT *, {_parse_invoice_time(text)} AS invoice_datetime,
            date(invoice_datetime) AS day, nullif(trim(customer_id), '') AS customer
        FROM {raw})
    WHERE {date_check if strict else "true"}"""


def _customers(lines: str) -> str:
    # Unpivot the three RFM metrics so that their rankings share one distributed sort.
    metrics = "posexplode(array(unix_date(last_purchase_date), frequency, monetary))"
    unpivoted = f"totals LATERAL VIEW {metrics} AS measure, merit"
    ranked = _add_rank_and_totals(unpivoted, "measure, merit, customer_id")
    lower_quintiles = " + ".join(
        f"int(place > n div {rfm.QUINTILES} * {quintile} + least(n % {rfm.QUINTILES}, {quintile}))"
        for quintile in range(1, rfm.QUINTILES)
    )
    scores = ", ".join(
        f"max(if(measure = {index}, 1 + {lower_quintiles}, NULL)) AS {score}"
        for index, score in enumerate(rfm.SCORES)
    )
    segment_cases = " ".join(
        f"WHEN {' AND '.join(map(_score_between, rfm.SCORES, ranges))} THEN '{name}'"
        for name, *ranges in rfm.SEGMENT_RULES
    )
    return f"""
    WITH totals AS (
        SELECT customer_id, max(invoice_date) AS last_purchase_date,
            count(DISTINCT invoice) AS frequency, {_cast_money("sum(revenue)")} AS monetary
        FROM {_aggregate_orders(lines)} GROUP BY customer_id),
    scored AS (
        SELECT customer_id, last_purchase_date, frequency, monetary, {scores}
        FROM (SELECT *, size div 3 AS n, position - measure * n AS place FROM {ranked})
        GROUP BY ALL)
    SELECT customer_id, last_purchase_date,
        datediff((SELECT max(last_purchase_date) FROM totals), last_purchase_date) + 1
            AS recency_days,
        * EXCEPT (customer_id, last_purchase_date), concat({", ".join(rfm.SCORES)}) AS rfm_score,
        CASE {segment_cases} ELSE '{rfm.DEFAULT_SEGMENT}' END AS customer_segment
    FROM scored"""


def _score_between(score: str, ends: tuple[int, int]) -> str:
    return f"{score} BETWEEN {ends[0]} AND {ends[1]}"


def _segment_summary_query(customers: str) -> str:
    return f"""
    SELECT customer_segment, count(*) AS customer_count, {_cast_money("sum(monetary)")} AS total_revenue,
        avg(recency_days) AS avg_recency_days, avg(frequency) AS avg_frequency,
        double(total_revenue) / customer_count AS avg_monetary_value
    FROM {customers} GROUP BY customer_segment"""


def _retention_query(lines: str) -> str:
    return f"""
    WITH activity AS (
        SELECT invoice_month, min(invoice_month) OVER (PARTITION BY customer_id) AS cohort_month
        FROM {_aggregate_orders(lines)} GROUP BY customer_id, invoice_month),
    cells AS (
        SELECT cohort_month, invoice_month, count(*) AS retained_customers,
            max(count(*)) OVER (PARTITION BY cohort_month) AS cohort_customers
        FROM activity WHERE cohort_month IS NOT NULL GROUP BY cohort_month, invoice_month)
    SELECT cohort_month, left(string(cohort_month), 7) AS cohort_month_label,
        int(months_between(invoice_month, cohort_month)) + 1 AS cohort_month_number,
        cohort_customers, retained_customers,
        {_pct("retained_customers", "cohort_customers")} AS retention_rate_pct
    FROM cells"""


def _retention_curve_query(retention_view: str) -> str:
    return f"""
    SELECT cohort_month_number,
        {_pct("sum(retention_rate_pct)", "count(*) * 100")} AS avg_retention_rate_pct,
        sum(retained_customers) AS total_retained_customers,
        sum(cohort_customers) AS total_cohort_customers
    FROM {retention_view} GROUP BY cohort_month_number"""


def _aggregate_by_kind(lines: str, group_keys: str) -> str:
    """Aggregate units, value, order count and max description by ``group_keys`` and line kind.

    Selecting ``orders`` or ``name`` makes a task buffer nearly all its rows. The other measures
    need one row per group. ``orders_at_least`` is a lower bound: each invoice sets one of 64 bits.
    """
    return f"""(
    SELECT {group_keys}, {KIND} AS kind, sum(abs(bigint(quantity))) AS units,
        {_cast_money("abs(sum(line_revenue))")} AS value, count(DISTINCT invoice) AS orders,
        bit_count(bit_or(shiftleft(1L, pmod(hash(invoice), 64)))) AS orders_at_least,
        max(description) AS name
    FROM {lines} GROUP BY ALL)"""


def _monthly_summary_query(lines: str) -> str:
    invoices = _add_date_columns(f"""
    SELECT invoice, invoice_date_text, {KIND} AS kind, sum(line_revenue) AS revenue
    FROM {lines} GROUP BY ALL""")
    return f"""
    SELECT invoice_month, left(string(invoice_month), 7) AS invoice_month_label,
        {_cast_money(_sum_for_kind("sale", "value"))} AS sales_revenue, {_sum_for_kind("sale", "orders")} AS sales_orders,
        {_cast_money(_sum_for_kind("return", "value"))} AS returned_value,
        {_sum_for_kind("return", "orders")} AS return_orders
    FROM (
        SELECT invoice_month, kind, {_cast_money("abs(sum(revenue))")} AS value,
            count(DISTINCT invoice) AS orders
        FROM {invoices} GROUP BY ALL)
    GROUP BY invoice_month"""


def _with_return_share(query: str) -> str:
    share = _pct("returned_quantity", "sales_quantity + returned_quantity")
    return f"SELECT *, {share} AS return_share_pct FROM ({query})"


def _product_performance_query(lines: str) -> str:
    return _with_return_share(f"""
    WITH groups AS {_aggregate_by_kind(lines, "stock_code, description")}
    SELECT sold.stock_code, sold.description, sold.units AS sales_quantity,
        sold.value AS sales_revenue, sold.orders AS sales_orders,
        zeroifnull(back.units) AS returned_quantity, zeroifnull(back.value) AS returned_value,
        zeroifnull(back.orders) AS return_orders
    FROM groups sold
    LEFT JOIN groups back ON back.stock_code = sold.stock_code AND back.kind = 'return'
    WHERE sold.kind = 'sale'""")


def _product_totals_query(lines: str) -> str:
    return _with_return_share(f"""
    SELECT stock_code, max(name) FILTER (WHERE kind = 'sale') AS product_description,
        {_sum_for_kind("sale", "units")} AS sales_quantity, {_cast_money(_sum_for_kind("sale", "value"))} AS sales_revenue,
        {_sum_for_kind("sale", "orders")} AS sales_orders, {_sum_for_kind("return", "units")} AS returned_quantity,
        {_cast_money(_sum_for_kind("return", "value"))} AS returned_value,
        {_sum_for_kind("return", "orders")} AS return_orders,
        {_sum_for_kind("sale", "orders_at_least")} AS orders_at_least
    FROM {_aggregate_by_kind(lines, "stock_code")}
    WHERE stock_code IS NOT NULL GROUP BY stock_code HAVING sales_quantity > 0""")


def _prefilter_product_lines(selected_products: str, lines: str) -> str:
    """Prefilter ``lines`` to ``selected_products`` with a bounded-size broadcast hash filter.

    A false-positive product also keeps all its lines, so its totals remain correct.
    """
    bucket = _hash_bucket("xxhash64(stock_code)")
    return f"""(
    SELECT /*+ BROADCAST(slots) */ * FROM {lines}
    SEMI JOIN (SELECT DISTINCT {bucket} AS slot FROM {selected_products}) slots ON {bucket} = slot)"""


def _rank_top_products(source: str, order_by: str, rank: str) -> str:
    return f"""(
    SELECT bigint(row_number() OVER (ORDER BY {order_by})) AS {rank}, *
    FROM (SELECT * FROM {source} ORDER BY {order_by} LIMIT {products.TOP_PRODUCTS}))"""


def _top_revenue_products_query(lines: str) -> str:
    """Select the top products by revenue, then compute other measures from only their lines."""
    return f"""
    WITH products AS (SELECT stock_code, sales_revenue FROM ({_product_totals_query(lines)})),
    leaders AS {_rank_top_products("products", "sales_revenue DESC, stock_code", "pareto_rank")},
    details AS (SELECT * EXCEPT (sales_revenue) FROM ({_product_totals_query(_prefilter_product_lines("leaders", lines))}))
    SELECT pareto_rank, {_product_label("pareto_rank")}, stock_code, product_description, sales_revenue,
        sales_quantity, sales_orders, returned_quantity, return_orders, return_share_pct,
        {_pct("sales_revenue", "total")} AS revenue_share_pct,
        {_pct("running", "total")} AS cumulative_revenue_pct
    FROM (
        SELECT *, sum(sales_revenue) OVER (ORDER BY pareto_rank) AS running,
            (SELECT sum(sales_revenue) FROM products) AS total
        FROM leaders)
    LEFT JOIN details USING (stock_code)
    ORDER BY pareto_rank"""


def _return_risk_query(lines: str) -> str:
    """Rank products by return share, computing exact order counts only for candidates.

    Candidates are the top products whose lower bound on orders meets the minimum, plus those with
    an inconclusive bound that could outrank them.
    """
    top_n = products.TOP_PRODUCTS
    min_orders = products.MIN_ORDERS
    meets_thresholds = f"""sales_quantity >= {products.MIN_QUANTITY}
        AND sales_revenue > {products.MIN_REVENUE} AND returned_quantity > 0"""
    order_by = (
        "return_share_pct DESC, returned_quantity DESC, sales_revenue DESC, stock_code"
    )
    return f"""
    WITH candidates AS (SELECT * FROM ({_product_totals_query(lines)}) WHERE {meets_thresholds}),
    sure AS (
        SELECT * FROM candidates WHERE orders_at_least >= {min_orders} ORDER BY {order_by} LIMIT {top_n}),
    contenders AS (
        SELECT stock_code FROM sure UNION ALL
        SELECT stock_code FROM candidates WHERE orders_at_least < {min_orders} AND return_share_pct >=
            (SELECT if(count(*) = {top_n}, min(return_share_pct), 0) FROM sure)),
    qualified AS (
        SELECT * EXCEPT (orders_at_least) FROM ({_product_totals_query(_prefilter_product_lines("contenders", lines))})
        WHERE sales_orders >= {min_orders} AND {meets_thresholds})
    SELECT return_risk_rank, {_product_label("return_risk_rank")}, * EXCEPT (return_risk_rank)
    FROM {_rank_top_products("qualified", order_by, "return_risk_rank")} ORDER BY return_risk_rank"""


def _kpi_query(lines: str) -> str:
    returned_qty = "sum(returned_quantity)"
    top_n = products.TOP_PRODUCTS
    core_pct = products.CORE_SHARE_PCT
    return f"""
    SELECT count(*) AS active_products,
        CAST(round(sum(sales_revenue), 2) AS {ROUNDED_MONEY.simpleString()}) AS total_revenue,
        (SELECT count(DISTINCT country) FROM {lines} WHERE {IS_SALE}) AS total_countries,
        {_pct(returned_qty, f"sum(sales_quantity) + {returned_qty}")} AS weighted_return_share_pct,
        min(position) FILTER (WHERE running * 100 >= total * {core_pct})
            AS products_needed_for_{core_pct}pct_revenue,
        {_pct(f"sum(sales_revenue) FILTER (WHERE position <= {top_n})", "sum(sales_revenue)")}
            AS top{top_n}_revenue_share_pct
    FROM {_add_rank_and_totals(f"({_product_totals_query(lines)})", "-sales_revenue, stock_code", "sales_revenue")}
    HAVING count(*) > 0"""


def _top_pair_counts(pairs: str) -> str:
    """Collect the ``TOP_PAIRS`` highest counts in ``pairs`` into a descending array."""
    top_counts = (
        f"SELECT together FROM {pairs} ORDER BY together DESC LIMIT {baskets.TOP_PAIRS}"
    )
    return f"(SELECT sort_array(collect_list(together), false) FROM ({top_counts}))"


def _count_best_seller_pairs(sales: str, items: str) -> str:
    """Count co-occurrences of best sellers, using one bigint bitmask per invoice."""
    return f"""
    WITH leaders AS (
        SELECT max(struct(support, item)) AS best FROM {items}
        GROUP BY stock_code ORDER BY best DESC LIMIT {BEST_SELLERS}),
    places AS (SELECT best.item, row_number() OVER (ORDER BY best DESC) - 1 AS place FROM leaders),
    held AS (
        SELECT /*+ BROADCAST(places) */ bit_or(shiftleft(1L, place)) AS bits
        FROM {sales} JOIN places USING (item) GROUP BY invoice HAVING bit_count(bits) > 1)
    SELECT count(*) AS together FROM held
    LATERAL VIEW explode(sequence(0, {BEST_SELLERS - 1})) AS one
    LATERAL VIEW explode(sequence(0, one)) AS other
    WHERE bit_get(bits, one) = 1 AND bit_get(bits, other) = 1 AND other < one GROUP BY one, other"""


def _count_pairs(basket_items: str) -> str:
    """Count invoices per item pair, tiling large invoices to spread the work across tasks."""

    def slice_block(index: str) -> str:
        return f"slice(items, {index} * {BLOCK_SIZE} + 1, {BLOCK_SIZE})"

    return f"""
    WITH contents AS (
        SELECT invoice, sort_array(collect_set(item)) AS items FROM {basket_items} GROUP BY invoice),
    tiles AS (
        SELECT /*+ REPARTITION(tile) */ hash(invoice, low, high) AS tile, {slice_block("low")} AS lows,
            if(low < high, {slice_block("high")}, NULL) AS highs
        FROM contents
        LATERAL VIEW explode(sequence(0, int((size(items) - 1) div {BLOCK_SIZE}))) AS high
        LATERAL VIEW explode(sequence(0, high)) AS low
        WHERE size(items) > 1)
    SELECT one, other, count(*) AS together FROM tiles
    LATERAL VIEW explode(lows) AS one
    LATERAL VIEW explode(nvl(highs, lows)) AS other
    WHERE one < other GROUP BY one, other"""


def _product_pairs_query(lines: str) -> str:
    """Prune, tile and count pairs by ID, as in :func:`tillmart.operators.baskets.product_pairs`.

    Lines are pruned at the scan by a bounded-size broadcast hash filter. A false positive on an
    infrequent product only adds pairs below the minimum support.
    """
    item_expr = "xxhash64(stock_code, description) AS item"
    min_support = f"nvl(get({_top_pair_counts('known')}, {baskets.TOP_PAIRS - 1}), 1)"
    return f"""
    WITH sold AS (
        SELECT invoice, stock_code, description, {item_expr}
        FROM {lines} WHERE {IS_SALE} AND stock_code IS NOT NULL),
    items AS (
        SELECT stock_code, description, {item_expr}, count(*) AS support
        FROM sold GROUP BY stock_code, description),
    known AS ({_count_best_seller_pairs("sold", "items")}),
    common AS (
        SELECT item, struct(stock_code, description) AS product
        FROM (SELECT *, count(*) OVER (PARTITION BY item) AS n FROM items)
        WHERE if(n = 1, support, raise_error('Two products have the same 64-bit id.')) >= {min_support}),
    slots AS (SELECT DISTINCT {_hash_bucket("item")} AS slot FROM common),
    members AS (
        SELECT /*+ BROADCAST(slots) */ invoice, item
        FROM sold SEMI JOIN slots ON {_hash_bucket("item")} = slot),
    counts AS ({_count_pairs("members")}),
    pairs AS (
        SELECT least(a.product, b.product) AS one, greatest(a.product, b.product) AS other, together
        FROM counts JOIN common a ON a.item = counts.one JOIN common b ON b.item = counts.other
        WHERE together >= {min_support} AND a.product.stock_code != b.product.stock_code)
    SELECT * FROM (
        SELECT one.stock_code AS product_1_code, one.description AS product_1_description,
            other.stock_code AS product_2_code, other.description AS product_2_description,
            together AS times_bought_together,
            array_position({_top_pair_counts("pairs")}, together) AS pair_rank
        FROM pairs)
    WHERE pair_rank > 0"""
