"""The ten dashboard marts, built together to share scans of the invoice lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.operators import baskets, cohorts, products, revenue, rfm
from tillmart.scale.concurrency import map_concurrently
from tillmart.scale.pairs import Baskets
from tillmart.scale.staging import materialize

MAIN_MARTS = (
    "rfm_customers",
    "rfm_segment_summary",
    "cohort_retention",
    "retention_curve",
    "product_performance",
    "monthly_revenue_returns",
    "product_pairs",
)
# Fixed-size marts, mapped to their sort columns.
RANKED_MARTS = {
    "product_pareto_top20": ("pareto_rank",),
    "product_return_risk_top20": ("return_risk_rank",),
    "kpi_summary": (),
}
ALL_MARTS = (*MAIN_MARTS, *RANKED_MARTS)


def build_marts(
    clean: DataFrame, names: Sequence[str] = ALL_MARTS
) -> dict[str, DataFrame]:
    """Return the requested marts in ``names`` order, building groups of marts concurrently."""
    builders = {
        **dict.fromkeys(MAIN_MARTS, _order_marts),
        **dict.fromkeys(RANKED_MARTS, _ranked_marts),
        "product_performance": _performance_mart,
        "product_pairs": _pairs_mart,
    }
    if set(MAIN_MARTS) <= set(names):
        builders |= dict.fromkeys(MAIN_MARTS, _main_marts)
    required_builders = dict.fromkeys(builders[name] for name in names)
    results = map_concurrently(
        clean.sparkSession, required_builders, lambda builder: builder(clean)
    )
    return {name: results[builders[name]][name] for name in names}


def _main_marts(clean: DataFrame) -> dict[str, DataFrame]:
    """Build all seven main marts.

    Sales are aggregated once for both product marts, with tasks sized from the order subtotals.
    """
    orders = _stage_order_subtotals(clean)
    sale_baskets, item_sales = baskets.baskets_with_sales(
        clean, orders.filter(F.col("kind") == "sale")
    )
    builders = (
        lambda: _order_marts(clean, orders),
        lambda: _performance_mart(clean, item_sales),
        lambda: _pairs_mart(clean, (sale_baskets, item_sales)),
    )
    results = map_concurrently(clean.sparkSession, builders, lambda builder: builder())
    return {name: mart for marts in results.values() for name, mart in marts.items()}


def _stage_order_subtotals(clean: DataFrame) -> DataFrame:
    """Materialize revenue and line ``count`` per order, date and line kind."""
    return materialize(
        revenue.classified_lines(clean)
        .groupBy("customer_id", "invoice", "invoice_date", "kind")
        .agg(F.sum("line_revenue").alias("line_revenue"), F.count("*").alias("count"))
        .withColumn("invoice_month", F.trunc("invoice_date", "month"))
    )


def _order_marts(
    clean: DataFrame, orders: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Build the marts that need no product detail from subtotals per order and date."""
    orders = _stage_order_subtotals(clean) if orders is None else orders
    sales = orders.filter(F.col("kind") == "sale")
    metrics = rfm.with_recency(materialize(rfm.purchase_totals(sales)))
    customers = materialize(rfm.segment_customers(metrics))
    cells = cohorts.retention_cells(cohorts.customer_months(sales))
    retention = materialize(cohorts.retention_grid(cells))
    return {
        "rfm_customers": customers,
        "rfm_segment_summary": rfm.rfm_segment_summary(customers),
        "cohort_retention": retention,
        "retention_curve": cohorts.retention_curve(retention),
        "monthly_revenue_returns": revenue.monthly_totals(orders),
    }


def _ranked_marts(clean: DataFrame) -> dict[str, DataFrame]:
    return dict(zip(RANKED_MARTS, products.product_dashboard(clean)))


def _performance_mart(
    clean: DataFrame, sold: DataFrame | None = None
) -> dict[str, DataFrame]:
    return {"product_performance": products.product_performance(clean, sold)}


def _pairs_mart(
    clean: DataFrame, described: tuple[Baskets, DataFrame] | None = None
) -> dict[str, DataFrame]:
    return {"product_pairs": baskets.product_pairs(clean, described=described)}
