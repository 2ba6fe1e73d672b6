"""Sales, returns and revenue concentration per product.

Sales and returns use different filters: a sale requires a customer and a positive price, while a
return requires neither. Revenue is always gross of returns.

Sums take one scan of the lines and almost no shuffle, whereas counting distinct orders per product
shuffles nearly every line. The top-k rankings therefore select candidates from the sums and count
orders only for those products.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmart.functions.lines import is_return, is_valid_sale, units
from tillmart.functions.numbers import (
    bit_mask,
    to_money,
    to_money_or_zero,
    pct,
    meets_share_threshold,
    round_money,
)
from tillmart.operators.cleaning import coded_sales, return_lines
from tillmart.scale.joins import KEY_ROWS, join_staged, key_row_count
from tillmart.scale.ordering import kth_highest, top_rows, with_running_sums
from tillmart.scale.partitions import spread, summarize_by
from tillmart.scale.staging import materialize

# Product dashboard settings: ranking size, revenue concentration threshold and label format.
TOP_PRODUCTS = 20
CORE_SHARE_PCT = 80
LABEL_FORMAT = "%03d. %s - %s"
LABEL_NAME_LENGTH = 35
UNKNOWN_PRODUCT = "Unknown product"
# Sales thresholds for inclusion in the return risk ranking.
MIN_ORDERS = 20
MIN_QUANTITY = 50
MIN_REVENUE = 500

SALES_MEASURES = ("sales_quantity", "sales_revenue", "sales_orders")
RETURN_MEASURES = ("returned_quantity", "returned_value", "return_orders")
PRODUCT_COLUMNS = (
    "stock_code",
    "product_description",
    *SALES_MEASURES,
    *RETURN_MEASURES,
)


def product_revenue(clean: DataFrame) -> DataFrame:
    """Sum valid sales revenue per product."""
    revenue = to_money(F.sum("line_revenue")).alias("sales_revenue")
    return coded_sales(clean).groupBy("stock_code").agg(revenue)


def product_subtotals(clean: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate sales and returns separately, grouped by stock code and any ``extra_keys``."""
    return (
        _sales_and_returns(clean)
        .groupBy("stock_code", "is_sale", *extra_keys)
        .agg(
            F.sum(units()).alias("units"),
            F.sum("line_revenue").alias("revenue"),
            F.bit_or(bit_mask(F.pmod(F.hash("invoice"), 64))).alias("invoice_bits"),
            key_row_count(),
        )
    )


def product_totals(subtotals: DataFrame) -> DataFrame:
    """Roll up :func:`product_subtotals` to one row per sold product.

    ``orders_at_least`` is a guaranteed lower bound, as each invoice hashes to one of 64 bits. If the
    subtotals are grouped by description, the result includes the maximum sale description.
    """
    extra_aggs = [
        F.bit_count(F.bit_or(_when_sale("invoice_bits"))).alias("orders_at_least"),
        F.sum(KEY_ROWS).alias(KEY_ROWS),
    ]
    if "description" in subtotals.columns:
        extra_aggs.append(F.max(_when_sale("description")).alias("product_description"))
    return _aggregate_by_product(subtotals, *extra_aggs)


def product_return_share(clean: DataFrame) -> DataFrame:
    """Aggregate sales and returns to one row per sold product, with additive measures."""

    def aggregate_lines(lines: DataFrame) -> DataFrame:
        orders = lines.groupBy("stock_code", "is_sale", "invoice").agg(
            F.sum(units()).alias("units"),
            F.sum("line_revenue").alias("revenue"),
            F.max("description").alias("description"),
        )
        description = F.max(_when_sale("description")).alias("product_description")
        return _aggregate_by_product(orders, description, *_order_counts())

    products = summarize_by(_sales_and_returns(clean), "stock_code", aggregate_lines)
    return products.select(*PRODUCT_COLUMNS, "return_share_pct")


def product_sales(clean: DataFrame) -> DataFrame:
    """Return the description, units, revenue and order count of each sold product."""
    return product_return_share(coded_sales(clean)).drop(
        *RETURN_MEASURES, "return_share_pct"
    )


def product_returns(clean: DataFrame) -> DataFrame:
    """Aggregate returned units, value and orders per stock code, including null and unsold codes."""
    returns = return_lines(clean).groupBy("stock_code").agg(*_units_value_and_orders())
    return returns.toDF("stock_code", *RETURN_MEASURES)


def product_performance(clean: DataFrame, sold: DataFrame | None = None) -> DataFrame:
    """Aggregate sales and returns by stock code and description, then join them on stock code.

    The join fans out: a code sold under two names and returned under three has six rows, so summing
    this mart overcounts. Use :func:`product_return_share` for additive measures.

    Pass the item totals from :func:`tillmart.operators.baskets.baskets_with_sales` for the same
    lines as ``sold`` to reuse them. Only returns and sales without a code are then aggregated.
    """
    product_key = ("stock_code", "description")

    def aggregate_lines(lines: DataFrame) -> DataFrame:
        return lines.groupBy(*product_key, "is_sale").agg(*_units_value_and_orders())

    lines = _sales_and_returns(clean).select(
        *product_key, "is_sale", "invoice", "quantity", "line_revenue"
    )
    if sold is not None:
        lines = materialize(
            lines.filter(~F.col("is_sale") | F.col("stock_code").isNull())
        )
    subtotals = materialize(summarize_by(lines, "stock_code", aggregate_lines))
    sales = (
        subtotals.filter(F.col("is_sale"))
        .drop("is_sale")
        .toDF(*product_key, *SALES_MEASURES)
    )
    if sold is not None:
        sales = sales.union(
            sold.select(*product_key, "units", to_money("revenue"), "support")
        )
    returns = (
        subtotals.filter(~F.col("is_sale"))
        .drop("is_sale")
        .toDF(*product_key, *RETURN_MEASURES)
    )
    return (
        spread(sales, *product_key)
        .join(returns.drop("description"), "stock_code", "left")
        .fillna(0, ["returned_quantity", "return_orders"])
        .withColumn("returned_value", to_money_or_zero("returned_value"))
        .withColumn("return_share_pct", return_share())
    )


def pareto_curve(products: DataFrame) -> DataFrame:
    """Rank products by ``sales_revenue`` and add the grand total and cumulative revenue."""
    revenue = F.col("sales_revenue")
    return with_running_sums(
        products,
        order_by=[-revenue, "stock_code"],
        running={"pareto_rank": F.lit(1), "cumulative_revenue": revenue},
        totals={"total_revenue_all_products": revenue},
    ).select(
        *products.columns,
        "pareto_rank",
        to_money("total_revenue_all_products").alias("total_revenue_all_products"),
        to_money("cumulative_revenue").alias("cumulative_revenue"),
    )


def products_to_revenue_share(
    curve: DataFrame, share_pct: int = CORE_SHARE_PCT
) -> DataFrame:
    """Return the minimum number of products needed to reach ``share_pct`` percent of revenue."""
    return curve.agg(_products_needed(share_pct))


def top_n_revenue_share(products: DataFrame, n: int = TOP_PRODUCTS) -> DataFrame:
    """Compute the top ``n`` products' share of total ``sales_revenue``. Needs no rank column."""
    revenue = F.col("sales_revenue")
    share = pct(F.sum(revenue), products.agg(F.sum(revenue)).scalar())
    return (
        products.orderBy(revenue.desc())
        .limit(n)
        .agg(share.alias(f"top{n}_revenue_share_pct"))
    )


def product_pareto_top20(clean: DataFrame, k: int = TOP_PRODUCTS) -> DataFrame:
    """Return the top ``k`` products by revenue, with their shares of total product revenue."""
    totals = materialize(product_totals(product_subtotals(clean, "description")))
    return _rank_by_revenue(
        _with_order_counts(_best_sellers(totals, k), clean), totals, k
    )


def product_return_risk_top20(
    clean: DataFrame,
    k: int = TOP_PRODUCTS,
    min_orders: int = MIN_ORDERS,
    min_quantity: int = MIN_QUANTITY,
    min_revenue: int = MIN_REVENUE,
) -> DataFrame:
    """Return the ``k`` eligible products with the highest share of returned units.

    A product must reach ``min_orders`` and ``min_quantity`` and exceed ``min_revenue``, so that a
    low-volume product cannot top the ranking with a single returned order.
    """
    totals = materialize(product_totals(product_subtotals(clean, "description")))
    meets_thresholds = _meets_risk_thresholds(min_quantity, min_revenue)
    candidates = _prune_risk_candidates(totals.filter(meets_thresholds), k, min_orders)
    return _rank_by_return_risk(_with_order_counts(candidates, clean), k, min_orders)


def kpi_summary(clean: DataFrame) -> DataFrame:
    """Return a single row of KPIs, or no rows if no product was sold.

    Sales without a stock code are excluded from revenue but included in the country count.
    """
    subtotals = materialize(product_subtotals(clean, "country"))
    return _kpis(materialize(product_totals(subtotals)), subtotals)


def product_dashboard(clean: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Build both top-k rankings and the KPIs, using one scan for sums and one for order counts."""
    subtotals = materialize(product_subtotals(clean, "description", "country"))
    totals = materialize(product_totals(subtotals))
    k = TOP_PRODUCTS
    meets_thresholds = _meets_risk_thresholds(MIN_QUANTITY, MIN_REVENUE)
    risk_candidates = _prune_risk_candidates(
        totals.filter(meets_thresholds), k, MIN_ORDERS
    )
    candidates = materialize(
        _with_order_counts(
            risk_candidates.union(_best_sellers(totals, k)).distinct(), clean
        )
    )
    risk_ranking = _rank_by_return_risk(
        candidates.filter(meets_thresholds), k, MIN_ORDERS
    )
    return (
        _rank_by_revenue(candidates, totals, k),
        risk_ranking,
        _kpis(totals, subtotals),
    )


def return_share() -> Column:
    """Compute returned units as a percentage of sold plus returned units."""
    returned = F.col("returned_quantity")
    return pct(returned, F.col("sales_quantity") + returned)


def _sales_and_returns(clean: DataFrame) -> DataFrame:
    """Filter to valid sales and returns, and add an ``is_sale`` flag."""
    is_sale = ~is_return().eqNullSafe(True)
    return clean.filter(is_valid_sale() | is_return()).withColumn("is_sale", is_sale)


def _when_sale(name: str) -> Column:
    return F.when(F.col("is_sale"), F.col(name))


def _when_return(name: str) -> Column:
    return F.when(~F.col("is_sale"), F.col(name))


def _aggregate_by_product(subtotals: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Sum ``units`` and ``revenue`` into sales and return columns, one row per sold product."""
    return (
        subtotals.groupBy("stock_code")
        .agg(
            F.sum(_when_sale("units")).alias("sales_quantity"),
            to_money(F.sum(_when_sale("revenue"))).alias("sales_revenue"),
            F.zeroifnull(F.sum(_when_return("units"))).alias("returned_quantity"),
            to_money_or_zero(F.abs(F.sum(_when_return("revenue")))).alias(
                "returned_value"
            ),
            *extra_aggs,
        )
        .dropna(subset=["stock_code", "sales_quantity"])
        .withColumn("return_share_pct", return_share())
    )


def _order_counts() -> list[Column]:
    """Build order count aggregates. Rows must be unique by stock code, ``is_sale`` and invoice."""
    return [
        F.count(_when_sale("invoice")).alias("sales_orders"),
        F.count(_when_return("invoice")).alias("return_orders"),
    ]


def _with_order_counts(totals: DataFrame, clean: DataFrame) -> DataFrame:
    """Add distinct sales and return order counts to a subset of :func:`product_totals`."""
    totals = materialize(totals)
    lines = _sales_and_returns(clean).select("stock_code", "is_sale", "invoice")
    matched_lines = join_staged(
        lines, totals, ["stock_code"], "left_semi", spread_by=["invoice"]
    )
    return (
        matched_lines.distinct()
        .groupBy("stock_code")
        .agg(*_order_counts())
        .join(totals, "stock_code")
    )


def _revenue_sort_order() -> list[Column | str]:
    return [F.desc("sales_revenue"), "stock_code"]


def _best_sellers(totals: DataFrame, k: int) -> DataFrame:
    return totals.orderBy(*_revenue_sort_order()).limit(k)


def _rank_by_revenue(candidates: DataFrame, totals: DataFrame, k: int) -> DataFrame:
    total = totals.agg(F.sum("sales_revenue")).scalar()
    running_total = F.sum("sales_revenue").over(Window.orderBy("pareto_rank"))
    return (
        top_rows(candidates, _revenue_sort_order(), k, "pareto_rank")
        .withColumns({"total": total, "running_total": running_total})
        .select(
            "pareto_rank",
            _chart_label("pareto_rank"),
            "stock_code",
            "product_description",
            "sales_revenue",
            "sales_quantity",
            "sales_orders",
            "returned_quantity",
            "return_orders",
            "return_share_pct",
            pct("sales_revenue", "total").alias("revenue_share_pct"),
            pct("running_total", "total").alias("cumulative_revenue_pct"),
        )
        .orderBy("pareto_rank")
    )


def _meets_risk_thresholds(min_quantity: int, min_revenue: int) -> Column:
    has_min_sales = (F.col("sales_quantity") >= min_quantity) & (
        F.col("sales_revenue") > min_revenue
    )
    return has_min_sales & (F.col("returned_quantity") > 0)


def _prune_risk_candidates(candidates: DataFrame, k: int, min_orders: int) -> DataFrame:
    """Drop a product if ``k`` others known to meet ``min_orders`` have a higher return share."""
    share = F.col("return_share_pct")
    known_eligible = candidates.filter(F.col("orders_at_least") >= min_orders)
    return candidates.filter(
        share >= kth_highest(known_eligible, share, k, default=0).scalar()
    )


def _rank_by_return_risk(candidates: DataFrame, k: int, min_orders: int) -> DataFrame:
    share = F.col("return_share_pct")
    has_min_orders = F.col("sales_orders") >= min_orders
    sort_order = [share.desc(), F.desc("returned_quantity"), *_revenue_sort_order()]
    return (
        top_rows(candidates.filter(has_min_orders), sort_order, k, "return_risk_rank")
        .select(
            "return_risk_rank",
            _chart_label("return_risk_rank"),
            *PRODUCT_COLUMNS,
            share,
        )
        .orderBy("return_risk_rank")
    )


def _kpis(totals: DataFrame, country_subtotals: DataFrame) -> DataFrame:
    country_count = (
        country_subtotals.filter("is_sale").agg(F.count_distinct("country")).scalar()
    )
    returned = F.sum("returned_quantity")
    sold = F.sum("sales_quantity")
    kpis = pareto_curve(totals).agg(
        F.count("*").alias("active_products"),
        round_money(F.sum("sales_revenue")).alias("total_revenue"),
        country_count.alias("total_countries"),
        pct(returned, sold + returned).alias("weighted_return_share_pct"),
        _products_needed(CORE_SHARE_PCT),
        _top_n_share(TOP_PRODUCTS),
    )
    return kpis.filter(F.col("active_products") > 0)


def _units_value_and_orders() -> list[Column]:
    """Build aggregates for units, value and distinct orders.

    Units always accumulate, whereas return values of opposite sign offset each other.
    """
    return [
        F.sum(units()).alias("units"),
        to_money(F.abs(F.sum("line_revenue"))).alias("value"),
        F.count_distinct("invoice").alias("orders"),
    ]


def _chart_label(rank: str) -> Column:
    """Build a chart label that sorts by rank."""
    name = F.coalesce("product_description", F.lit(UNKNOWN_PRODUCT)).substr(
        1, LABEL_NAME_LENGTH
    )
    return F.format_string(LABEL_FORMAT, rank, "stock_code", name).alias(
        "product_label"
    )


def _products_needed(share_pct: int) -> Column:
    meets_threshold = meets_share_threshold(
        "cumulative_revenue", "total_revenue_all_products", share_pct
    )
    first_rank = F.min(F.when(meets_threshold, F.col("pareto_rank")))
    return first_rank.alias(f"products_needed_for_{share_pct}pct_revenue")


def _top_n_share(n: int) -> Column:
    top_n_revenue = F.sum(F.when(F.col("pareto_rank") <= n, F.col("sales_revenue")))
    return pct(top_n_revenue, F.sum("sales_revenue")).alias(f"top{n}_revenue_share_pct")
