"""Approximate metrics from mergeable sketches, accepting bounded error to avoid a shuffle or sort."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.functions.dates import format_month
from tillmart.functions.numbers import to_money
from tillmart.operators.cleaning import valid_sales
from tillmart.operators.rfm import QUINTILES, score_sort_keys, rfm_metrics, segment
from tillmart.scale.staging import materialize

# 2**14 registers: at most 8 kB per sketch, and a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

SKETCHED_ENTITIES = {
    "customers": "customer_id",
    "invoices": "invoice",
    "products": "stock_code",
}
ORDER_VALUE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def monthly_entity_sketches(clean: DataFrame) -> DataFrame:
    """Build monthly valid sale counts and HyperLogLog sketches of customers, invoices and products."""
    sketches = [
        # Prefix every value because the sketch ignores empty strings.
        F.hll_sketch_agg(F.concat(F.lit("#"), id_col), SKETCH_BITS).alias(name)
        for name, id_col in SKETCHED_ENTITIES.items()
    ]
    line_count = F.count("*").alias("sales_lines")
    return valid_sales(clean).groupBy("invoice_month").agg(line_count, *sketches)


def approx_entity_counts(sketches: DataFrame) -> DataFrame:
    """Estimate monthly, yearly and overall distinct counts from :func:`monthly_entity_sketches`.

    A month may have several rows, so sketches of late-arriving data can simply be appended.
    """
    month = format_month("invoice_month")
    dated_periods = F.array(month, F.substring(month, 1, 4), F.lit("all"))
    periods = F.when(month.isNull(), F.lit(["undated", "all"])).otherwise(dated_periods)
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"unique_{name}")
        for name in SKETCHED_ENTITIES
    ]
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(F.sum("sales_lines").alias("sales_lines"), *estimates)
    )


def approx_rfm_scores(clean: DataFrame) -> DataFrame:
    """Compute RFM scores from approximate quintiles, avoiding a sort. Ties get the same score."""
    metrics = rfm_metrics(clean)
    values = {
        score: F.coalesce(value.cast("double"), F.lit(float("-inf")))
        for score, value in score_sort_keys().items()
    }
    probabilities = [step / QUINTILES for step in range(1, QUINTILES)]
    cut_points = [
        F.percentile_approx(value, probabilities, QUANTILE_ACCURACY).alias(score)
        for score, value in values.items()
    ]

    def assign_quintile(score: str) -> Column:
        return (
            F.size(F.filter(F.col("cuts")[score], lambda cut: values[score] > cut)) + 1
        )

    return (
        metrics.withColumn("cuts", metrics.agg(F.struct(*cut_points)).scalar())
        .select(
            *metrics.columns, *[assign_quintile(score).alias(score) for score in values]
        )
        .withColumn("customer_segment", segment())
        .drop("last_purchase_date")
    )


def approx_order_value_quantiles(clean: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value for each month."""
    value = F.col("value")
    orders = materialize(
        valid_sales(clean)
        .groupBy("invoice_month", "invoice")
        .agg(to_money(F.sum("line_revenue")).alias("value"))
        .drop("invoice")
    )
    probabilities = list(ORDER_VALUE_QUANTILES.values())
    monthly_estimates = orders.groupBy(F.col("invoice_month").alias("month")).agg(
        F.percentile_approx(
            value.cast("double"), probabilities, QUANTILE_ACCURACY
        ).alias("estimates")
    )
    # The sketch stores doubles, so map each estimate back to its exact source value.
    quantiles = [
        F.min(F.when(value.cast("double") == F.col("estimates")[i], value)).alias(name)
        for i, name in enumerate(ORDER_VALUE_QUANTILES)
    ]
    return (
        orders.join(
            F.broadcast(monthly_estimates),
            F.col("invoice_month").eqNullSafe(F.col("month")),
        )
        .groupBy("invoice_month")
        .agg(F.count("*").alias("n_orders"), *quantiles)
    )
