"""Data quality reports, and reconciliation of totals across marts and between refreshes."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from tillmart.functions.lines import is_return, is_valid_sale
from tillmart.functions.numbers import to_money, to_money_or_zero, pct, round_money
from tillmart.operators.products import product_subtotals, product_totals
from tillmart.scale.partitions import summarize_by
from tillmart.schema import RAW_COLUMNS, RAW_SCHEMA

# Maps each line status to its flag column, in priority order: the first match applies.
LINE_STATUSES = {
    "valid": "is_valid_sales_row",
    "cancelled": "is_cancelled_invoice",
    "negative_quantity": "is_negative_quantity",
    "bad_price": "is_zero_or_negative_price",
    "missing_customer": "is_missing_customer",
}

RECONCILED_MARTS = (
    "rfm_segment_summary",
    "retention_curve",
    "product_performance",
    "monthly_revenue_returns",
    "product_pareto_top20",
    "kpi_summary",
)


def raw_column_profile(raw: DataFrame) -> DataFrame:
    """Profile each raw column: null, blank, padded and distinct counts, and maximum length.

    A single pass computes the value counts, so the string checks run once per distinct value.
    """
    value_counts = (
        raw.select(
            F.inline(
                F.array(*[_cell_struct(i, field) for i, field in enumerate(RAW_SCHEMA)])
            )
        )
        .groupBy("position", "text", "number")
        .count()
    )
    text = F.col("text")
    is_null = text.isNull() & F.col("number").isNull()
    is_blank = F.trim(text) == ""

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")))

    counts = {
        "total_rows": F.sum("count"),
        "null_rows": count_rows_where(is_null),
        "blank_rows": count_rows_where(is_blank),
        "padded_rows": count_rows_where(~is_blank & (F.trim(text) != text)),
        "distinct_values": F.count_if(~is_null),
    }
    profile = value_counts.groupBy("position").agg(
        *[count.alias(name) for name, count in counts.items()],
        F.max(F.length(text)).alias("max_length"),
    )
    column_names = raw.sparkSession.tvf.posexplode(F.lit(list(RAW_COLUMNS)))
    return (
        column_names.toDF("position", "column_name")
        .join(profile, "position", "left")
        .fillna(0, list(counts))
        .drop("position")
    )


def duplicate_lines_report(raw: DataFrame) -> DataFrame:
    """Report exact duplicate lines and the valid revenue that the extra copies add to the marts."""
    surplus = (F.col("copies") - 1) * (F.col("quantity") * F.col("price"))
    copies = F.count("*").alias("copies")
    return (
        summarize_by(raw, "invoice", lambda df: df.groupBy(*RAW_COLUMNS).agg(copies))
        .filter(F.col("copies") > 1)
        .withColumn(
            "surplus_revenue", to_money_or_zero(F.when(is_valid_sale(), surplus))
        )
    )


def excluded_revenue_breakdown(clean: DataFrame) -> DataFrame:
    """Break down monthly line counts and signed revenue by status: valid or an exclusion reason."""
    statuses = [
        F.when(F.col(flag) == 1, status) for status, flag in LINE_STATUSES.items()
    ]
    month_rows = F.sum("n_rows").over(Window.partitionBy("invoice_month"))
    return (
        clean.groupBy(
            "invoice_month", F.coalesce(*statuses, F.lit("other")).alias("status")
        )
        .agg(
            F.count("*").alias("n_rows"),
            to_money_or_zero(F.sum("line_revenue")).alias("revenue"),
        )
        .withColumn("row_share_pct", pct("n_rows", month_rows))
    )


def invoice_summary(clean: DataFrame) -> DataFrame:
    """Return one row per invoice, flagged if it spans multiple customers, countries or days."""
    return summarize_by(clean, "invoice", _invoice_totals)


def refresh_difference_report(old_clean: DataFrame, new_clean: DataFrame) -> DataFrame:
    """Report the products added, removed or changed between two snapshots of the raw table."""
    measures = {
        "revenue": "sales_revenue",
        "quantity": "sales_quantity",
        "returned": "returned_quantity",
    }

    def aggregate_snapshot(clean: DataFrame, side: str) -> DataFrame:
        products = product_totals(product_subtotals(clean))
        return products.select("stock_code", F.struct(*measures.values()).alias(side))

    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        aggregate_snapshot(old_clean, "old")
        .join(aggregate_snapshot(new_clean, "new"), "stock_code", "full")
        .filter(~old.eqNullSafe(new))
        .select(
            "stock_code",
            change_type.alias("change_type"),
            *[
                F.col(side)[measure].alias(f"{side}_{name}")
                for name, measure in measures.items()
                for side in ("old", "new")
            ],
        )
    )


def mart_reconciliation(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Run five reconciliation checks, each comparing two of the :data:`RECONCILED_MARTS`.

    The first and last always match. The others can differ due to sales without a stock code,
    product row fan-out or customers with no dated sales. These differences are reported but are not
    failures.
    """

    def get_metric(mart: str, aggregate: Column) -> Column:
        return marts[mart].agg(to_money_or_zero(aggregate)).scalar()

    cohort_size = F.when(
        F.col("cohort_month_number") == 1, F.col("total_retained_customers")
    )
    metrics = (
        marts["kpi_summary"]
        .agg(
            to_money_or_zero(F.max("total_revenue")).alias("kpi_revenue"),
            to_money_or_zero(F.max("top20_revenue_share_pct")).alias("kpi_share"),
        )
        .withColumns(
            {
                "monthly_revenue": get_metric(
                    "monthly_revenue_returns", F.sum("sales_revenue")
                ),
                "segment_revenue": get_metric(
                    "rfm_segment_summary", F.sum("total_revenue")
                ),
                "segment_customers": get_metric(
                    "rfm_segment_summary", F.sum("customer_count")
                ),
                "product_revenue": get_metric(
                    "product_performance", F.sum("sales_revenue")
                ),
                "cohort_customers": get_metric("retention_curve", F.max(cohort_size)),
                "pareto_share": get_metric(
                    "product_pareto_top20", F.max("cumulative_revenue_pct")
                ),
            }
        )
        .withColumn("rounded_revenue", to_money(round_money("monthly_revenue")))
    )
    checks = {
        "segment_revenue": ("segment_revenue", "monthly_revenue"),
        "kpi_revenue": ("kpi_revenue", "rounded_revenue"),
        "performance_revenue": ("product_revenue", "monthly_revenue"),
        "cohort_customers": ("segment_customers", "cohort_customers"),
        "top20_share": ("pareto_share", "kpi_share"),
    }
    check_structs = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.col(left).alias("left_value"),
            F.col(right).alias("right_value"),
        )
        for name, (left, right) in checks.items()
    ]
    difference = to_money(F.col("left_value") - F.col("right_value"))
    return metrics.select(F.inline_outer(F.array(*check_structs))).withColumns(
        {"difference": difference, "agrees": difference == 0}
    )


def _cell_struct(position: int, field: StructField) -> Column:
    """Build a struct of a column's position and its raw value, as either text or a number."""
    value, null = F.col(field.name), F.lit(None)
    text, number = (value, null) if field.dataType == StringType() else (null, value)
    return F.struct(
        F.lit(position).alias("position"),
        text.cast("string").alias("text"),
        number.cast("decimal(14,4)").alias("number"),
    )


def _invoice_totals(clean: DataFrame) -> DataFrame:
    """Aggregate each invoice, counting its few customers and countries with ``collect_set``.

    With three distinct counts, Spark would expand every line into four rows and shuffle them again.
    """
    revenue = F.col("line_revenue")
    spans_days = F.col("first_time").cast("date") < F.col("last_time").cast("date")
    is_inconsistent = (
        (F.col("n_customers") > 1) | (F.col("n_countries") > 1) | spans_days
    )
    return (
        clean.filter(F.col("invoice").isNotNull())
        .groupBy("invoice")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_distinct("stock_code").alias("n_products"),
            F.size(F.collect_set("customer_id")).cast("bigint").alias("n_customers"),
            F.size(F.collect_set("country")).cast("bigint").alias("n_countries"),
            F.min("invoice_datetime").alias("first_time"),
            F.max("invoice_datetime").alias("last_time"),
            to_money_or_zero(F.sum(F.when(is_valid_sale(), revenue))).alias(
                "sales_revenue"
            ),
            to_money_or_zero(F.abs(F.sum(F.when(is_return(), revenue)))).alias(
                "returned_value"
            ),
        )
        .withColumn("is_inconsistent", F.coalesce(is_inconsistent, F.lit(False)))
    )
