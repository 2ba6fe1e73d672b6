"""Customer segment reports: migration, monthly history, targeting and sampling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmart.functions.numbers import to_money, pct, integer_divide, ratio
from tillmart.operators.cleaning import coded_sales, dated_sales
from tillmart.operators.products import TOP_PRODUCTS
from tillmart.operators.rfm import (
    UNSEGMENTED,
    order_days,
    purchase_totals,
    rfm_customers,
    segment_customers,
)
from tillmart.scale.ordering import (
    top_rows_per_group,
    with_row_number,
    with_running_sums,
)
from tillmart.scale.partitions import spread
from tillmart.scale.staging import materialize


def rfm_segment_migration(clean_df: DataFrame, days: int = 90) -> DataFrame:
    """Compute customer count and added revenue per segment transition in the last ``days`` days."""
    orders_df = materialize(order_days(clean_df))
    cutoff = orders_df.agg(F.date_sub(F.max("invoice_date"), days)).scalar()
    current_df = purchase_totals(orders_df).withColumn("is_current", F.lit(True))
    previous_df = purchase_totals(orders_df.filter(F.col("invoice_date") <= cutoff))
    snapshots_df = materialize(
        current_df.unionByName(previous_df.withColumn("is_current", F.lit(False)))
    )
    is_current = F.col("is_current")
    segment = F.col("customer_segment")
    monetary = F.col("monetary")
    return (
        segment_customers(snapshots_df, within=["is_current"])
        .groupBy("customer_id")
        .agg(
            F.coalesce(F.max(F.when(~is_current, segment)), F.lit(UNSEGMENTED)).alias(
                "from_segment"
            ),
            F.max(F.when(is_current, segment)).alias("to_segment"),
            F.sum(F.when(is_current, monetary).otherwise(-monetary)).alias("added"),
        )
        .groupBy("from_segment", "to_segment")
        .agg(
            F.count("*").alias("customer_count"),
            to_money(F.sum("added")).alias("added_revenue"),
        )
    )


def rfm_monthly_backfill(clean_df: DataFrame) -> DataFrame:
    """Compute each segment's size and revenue as of the end of every month with a sale.

    The input is scanned once. Each customer's cumulative metrics are forward-filled through
    inactive months, and all snapshots are scored in one distributed sort.
    """
    monthly_metrics_df = materialize(
        spread(_monthly_customer_snapshots(clean_df), "customer_id", "invoice_month")
    )
    months = monthly_metrics_df.agg(F.collect_set("invoice_month")).scalar()
    valid_from = F.col("invoice_month")
    valid_to = F.col("next_active_month")
    snapshot_months = F.filter(
        "months", lambda m: (m >= valid_from) & (valid_to.isNull() | (m < valid_to))
    )
    snapshots_df = (
        monthly_metrics_df.withColumn("months", months)
        .withColumn("snapshot_month", F.explode(snapshot_months))
        .select(
            "snapshot_month",
            "customer_id",
            "last_purchase_date",
            "frequency",
            "monetary",
        )
    )
    return (
        segment_customers(snapshots_df, within=["snapshot_month"])
        .groupBy("snapshot_month", "customer_segment")
        .agg(
            F.count("*").alias("customer_count"),
            to_money(F.sum("monetary")).alias("total_revenue"),
        )
    )


def win_back_targets(clean_df: DataFrame) -> DataFrame:
    """Rank lapsed high-value customers by descending spend, with each one's top product."""
    targets_df = materialize(
        rfm_customers(clean_df)
        .filter((F.col("recency_score") <= 2) & (F.col("monetary_score") >= 4))
        .filter(F.col("recency_days").isNotNull())
        .select("customer_id", "customer_segment", "recency_days", "monetary")
    )
    revenue_order = [F.desc("revenue"), "stock_code"]
    top_products_df = top_rows_per_group(
        _customer_product_revenue(clean_df), ["customer_id"], revenue_order, 1, "choice"
    )
    return (
        with_row_number(targets_df, [-F.col("monetary"), "customer_id"], "priority")
        .join(top_products_df, "customer_id", "left")
        .select(
            "customer_id",
            "priority",
            "customer_segment",
            "recency_days",
            "monetary",
            F.col("stock_code").alias("top_stock_code"),
            F.col("revenue").alias("top_product_revenue"),
        )
    )


def segment_top_products(clean_df: DataFrame, k: int = TOP_PRODUCTS) -> DataFrame:
    """Return the top ``k`` products by revenue for each segment."""
    segments_df = materialize(
        rfm_customers(clean_df).select("customer_id", "customer_segment")
    )
    segment_sizes_df = segments_df.groupBy("customer_segment").agg(
        F.count("*").alias("customers")
    )
    products_df = (
        _customer_product_revenue(clean_df)
        .join(segments_df, "customer_id")
        .groupBy("customer_segment", "stock_code")
        .agg(
            to_money(F.sum("revenue")).alias("sales_revenue"),
            F.count("*").alias("buyers"),
        )
        .withColumn(
            "everywhere", F.sum("sales_revenue").over(Window.partitionBy("stock_code"))
        )
    )
    revenue_order = [F.desc("sales_revenue"), "stock_code"]
    return (
        top_rows_per_group(
            products_df, ["customer_segment"], revenue_order, k, "product_rank"
        )
        .join(F.broadcast(segment_sizes_df), "customer_segment")  # At most nine rows.
        .select(
            "customer_segment",
            F.col("product_rank").cast("bigint"),
            "stock_code",
            "sales_revenue",
            "buyers",
            pct("buyers", "customers").alias("buyer_share_pct"),
            pct("sales_revenue", "everywhere").alias("product_revenue_share_pct"),
        )
    )


def sample_customers(
    customers_df: DataFrame, downsample_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Return a sample of customers stratified by segment, with sample weights.

    Each segment contributes exactly ``ceil(segment_size / downsample_factor)`` customers.
    Selection uses a hash of the customer ID, so it does not depend on row order or partitioning.
    """
    ranked_df = with_running_sums(
        customers_df,
        order_by=[F.xxhash64(F.lit(seed), "customer_id"), "customer_id"],
        running={"position": F.lit(1)},
        totals={"segment_size": F.lit(1)},
        partition_by=["customer_segment"],
    )
    sample_size = integer_divide(
        F.col("segment_size") + downsample_factor - 1, downsample_factor
    )
    return ranked_df.filter(F.col("position") <= sample_size).select(
        *customers_df.columns, ratio("segment_size", sample_size).alias("sample_weight")
    )


def _customer_product_revenue(clean_df: DataFrame) -> DataFrame:
    revenue = to_money(F.sum("line_revenue")).alias("revenue")
    return coded_sales(clean_df).groupBy("customer_id", "stock_code").agg(revenue)


def _monthly_customer_snapshots(clean_df: DataFrame) -> DataFrame:
    """Compute each customer's cumulative metrics as of the end of each month with a purchase.

    An invoice that spans several months is counted once, in its first month. Both windows have at
    most one row per calendar month in each partition.
    """
    month = F.col("invoice_month")
    cumulative_window = Window.partitionBy("customer_id").orderBy(month)
    return (
        dated_sales(clean_df)
        .groupBy("customer_id", "invoice", month)
        .agg(F.max("invoice_date").alias("day"), F.sum("line_revenue").alias("revenue"))
        .withColumn(
            "opened", F.min(month).over(Window.partitionBy("customer_id", "invoice"))
        )
        .groupBy("customer_id", month)
        .agg(
            F.max("day").alias("last_purchase_date"),
            F.count_if(month == F.col("opened")).alias("orders"),
            F.sum("revenue").alias("revenue"),
        )
        .select(
            "customer_id",
            month,
            F.lead(month).over(cumulative_window).alias("next_active_month"),
            "last_purchase_date",
            F.sum("orders").over(cumulative_window).alias("frequency"),
            to_money(F.sum("revenue").over(cumulative_window)).alias("monetary"),
        )
    )
