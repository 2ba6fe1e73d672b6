"""Revenue over time and across countries and segments."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmart.functions.dates import format_month
from tillmart.functions.lines import is_return, is_valid_sale
from tillmart.functions.numbers import (
    to_money,
    to_money_or_zero,
    pct,
    ratio,
    meets_share_threshold,
)
from tillmart.operators.cleaning import coded_sales, dated_sales, valid_sales
from tillmart.operators.products import CORE_SHARE_PCT, TOP_PRODUCTS
from tillmart.operators.rfm import order_days, purchase_totals, segment_customers
from tillmart.scale.joins import KEY_ROWS, join_staged
from tillmart.scale.ordering import with_running_sums
from tillmart.scale.staging import materialize

CUBE_DIMENSIONS = ("invoice_month", "country", "customer_segment")


def classified_lines(clean: DataFrame) -> DataFrame:
    """Add each line's ``kind``: ``sale``, ``return`` or ``other``."""
    kind = (
        F.when(is_valid_sale(), "sale").when(is_return(), "return").otherwise("other")
    )
    return clean.withColumn("kind", kind)


def monthly_totals(lines: DataFrame) -> DataFrame:
    """Build the monthly mart from :func:`classified_lines` or their per-invoice subtotals."""
    totals_by_kind = lines.groupBy("invoice_month", "kind").agg(
        F.sum("line_revenue").alias("revenue"),
        F.count_distinct("invoice").alias("orders"),
    )

    def sum_for_kind(kind: str, measure: str) -> Column:
        return F.sum(F.when(F.col("kind") == kind, F.col(measure)).otherwise(0))

    return totals_by_kind.groupBy("invoice_month").agg(
        format_month("invoice_month").alias("invoice_month_label"),
        to_money(sum_for_kind("sale", "revenue")).alias("sales_revenue"),
        sum_for_kind("sale", "orders").alias("sales_orders"),
        to_money(F.abs(sum_for_kind("return", "revenue"))).alias("returned_value"),
        sum_for_kind("return", "orders").alias("return_orders"),
    )


def monthly_revenue_returns(clean: DataFrame) -> DataFrame:
    """Aggregate the value and order count of valid sales and returns for each month with data.

    Undated lines are grouped under a null month. ``returned_value`` is null only when every line in
    the month is a return with a null value.
    """
    return monthly_totals(classified_lines(clean))


def like_for_like_monthly_growth(clean: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year revenue ratios.

    A partial final month is compared with the same days of the earlier months to avoid showing a
    false drop. The windows run over one row per calendar day or month.
    """
    day = F.col("invoice_date")
    last_day = F.col("last_day")
    revenue = F.col("revenue")
    monthly = (
        dated_sales(clean)
        .groupBy(day)
        .agg(F.sum("line_revenue").alias("revenue"))
        .withColumn("last_day", F.max(day).over(Window.partitionBy()))
        .groupBy(F.trunc(day, "month").alias("invoice_month"), last_day)
        .agg(
            to_money(F.sum(revenue)).alias("sales_revenue"),
            F.sum(F.when(F.day(day) <= F.day(last_day), revenue)).alias(
                "same_days_revenue"
            ),
        )
        .withColumn("is_partial", last_day < F.last_day("invoice_month"))
    )
    month_window = Window.orderBy(
        F.year("invoice_month") * 12 + F.month("invoice_month")
    )

    def lag_revenue(months_back: int) -> Column:
        lag_window = month_window.rangeBetween(-months_back, -months_back)
        month_to_date = F.sum("same_days_revenue").over(lag_window)
        full_month = F.sum("sales_revenue").over(lag_window)
        return to_money_or_zero(
            F.when(F.col("is_partial"), month_to_date).otherwise(full_month)
        )

    return monthly.select(
        "invoice_month",
        "is_partial",
        "sales_revenue",
        lag_revenue(1).alias("previous_month_revenue"),
        lag_revenue(12).alias("previous_year_revenue"),
    ).withColumns(
        {
            "month_ratio": ratio("sales_revenue", "previous_month_revenue"),
            "year_ratio": ratio("sales_revenue", "previous_year_revenue"),
        }
    )


def monthly_top_products(clean: DataFrame, k: int = TOP_PRODUCTS) -> DataFrame:
    """Return each month's top ``k`` products by revenue.

    Includes each product's rank in the previous month, even if it was outside the top ``k``.
    """
    revenue = F.col("sales_revenue")
    monthly = materialize(
        coded_sales(clean)
        .groupBy("invoice_month", "stock_code")
        .agg(to_money(F.sum("line_revenue")).alias("sales_revenue"))
    ).filter(F.col("invoice_month").isNotNull())
    ranked = materialize(
        with_running_sums(
            monthly,
            order_by=[-revenue, "stock_code"],
            running={"product_rank": F.lit(1)},
            totals={"month_revenue": revenue},
            partition_by=["invoice_month"],
        )
    )
    previous_ranks = ranked.select(
        F.add_months("invoice_month", 1).alias("invoice_month"),
        "stock_code",
        F.col("product_rank").alias("previous_rank"),
    )
    return (
        ranked.filter(F.col("product_rank") <= k)
        .join(previous_ranks, ["invoice_month", "stock_code"], "left")
        .select(
            "invoice_month",
            "product_rank",
            "stock_code",
            revenue,
            pct(revenue, "month_revenue").alias("revenue_share_pct"),
            "previous_rank",
        )
    )


def country_revenue_concentration(clean: DataFrame) -> DataFrame:
    """Measure each country's revenue concentration by product and by customer."""
    revenue, rank = F.col("revenue"), F.col("rank")
    member_revenue = materialize(
        valid_sales(clean)
        .withColumnsRenamed({"stock_code": "product", "customer_id": "customer"})
        .unpivot(
            ["country", "line_revenue"], ["product", "customer"], "dimension", "member"
        )
        .filter(F.col("member").isNotNull())
        .groupBy("country", "dimension", "member")
        .agg(F.sum("line_revenue").alias("revenue"))
    )
    ranked = with_running_sums(
        member_revenue,
        order_by=[-revenue, "member"],
        running={"rank": F.lit(1), "so_far": revenue},
        totals={"total": revenue},
        partition_by=["country", "dimension"],
    )
    meets_threshold = meets_share_threshold("so_far", "total", CORE_SHARE_PCT)
    return ranked.groupBy("country", "dimension").agg(
        F.count("*").alias("members"),
        to_money(F.sum(revenue)).alias("total_revenue"),
        F.min(F.when(meets_threshold, rank)).alias("members_for_80pct"),
        pct(F.sum(F.when(rank <= TOP_PRODUCTS, revenue)), F.sum(revenue)).alias(
            "top20_share_pct"
        ),
    )


def revenue_cube(clean: DataFrame) -> DataFrame:
    """Build a cube of revenue, order counts and customer counts by month, country and segment.

    ``total_level`` is the grouping ID, which distinguishes a rolled-up dimension from a null value:
    4 for month, 2 for country and 1 for segment, summed. The lines are scanned once. Orders and
    customers are cubed separately from their own subtotals, since two distinct counts in one cube
    would expand each row 24 times.
    """
    orders = materialize(order_days(clean, "country"))
    customers = segment_customers(materialize(purchase_totals(orders)))
    segments = customers.withColumnRenamed("frequency", KEY_ROWS)
    segments = materialize(segments.select("customer_id", "customer_segment", KEY_ROWS))
    orders = orders.withColumn("invoice_month", F.trunc("invoice_date", "month"))

    def build_cube(df: DataFrame, *measures: Column) -> DataFrame:
        grouping_id = F.grouping_id().cast("int").alias("total_level")
        segmented = join_staged(df, segments, ["customer_id"])
        return segmented.cube(*CUBE_DIMENSIONS).agg(grouping_id, *measures)

    order_cube = build_cube(
        orders,
        to_money(F.sum("line_revenue")).alias("sales_revenue"),
        F.count_distinct("invoice").alias("sales_orders"),
    )
    customer_cube = build_cube(
        orders.select("invoice_month", "country", "customer_id").distinct(),
        F.count_distinct("customer_id").alias("customers"),
    )
    return (
        order_cube.unionByName(customer_cube, allowMissingColumns=True)
        .groupBy("total_level", *CUBE_DIMENSIONS)
        .agg(
            *[
                F.max(name).alias(name)
                for name in ("sales_revenue", "sales_orders", "customers")
            ]
        )
    )
