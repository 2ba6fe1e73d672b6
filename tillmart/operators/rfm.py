"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmart.functions.numbers import to_money, pct, ratio, tile
from tillmart.operators.cleaning import valid_sales
from tillmart.scale.ordering import with_running_sums
from tillmart.scale.staging import materialize

QUINTILES = 5
SCORES = ("recency_score", "frequency_score", "monetary_score")

# Segment names with their inclusive (min, max) recency, frequency and monetary score ranges.
# Rules are evaluated in order and the first match applies.
SEGMENT_RULES = (
    ("Champions", (4, 5), (4, 5), (4, 5)),
    ("Loyal Customers", (3, 5), (4, 5), (3, 5)),
    ("Potential Loyalists", (4, 5), (2, 3), (1, 5)),
    ("New Customers", (5, 5), (1, 1), (1, 5)),
    ("Cannot Lose Them", (1, 2), (4, 5), (4, 5)),
    ("At Risk", (1, 2), (3, 5), (1, 5)),
    ("Lost", (1, 1), (1, 2), (1, 5)),
    ("Hibernating", (1, 2), (1, 2), (1, 5)),
)
DEFAULT_SEGMENT = "Needs Attention"
UNSEGMENTED = "Unsegmented"

TOTALS_SCHEMA = "customer_id string, last_purchase_date date, frequency bigint, monetary decimal(33,4)"


def snapshot_date(clean_df: DataFrame) -> DataFrame:
    """Return the reference date for recency: the day after the last valid sale, not today."""
    return valid_sales(clean_df).agg(
        F.date_add(F.max("invoice_date"), 1).alias("analysis_date")
    )


def purchase_totals(sales_df: DataFrame) -> DataFrame:
    """Compute the last purchase date, order count and revenue per customer.

    Accepts valid sales lines or their subtotals. Rows are shuffled by both customer and invoice,
    which reduces skew from the largest customer.
    """
    return sales_df.groupBy("customer_id").agg(
        F.max("invoice_date").alias("last_purchase_date"),
        F.count_distinct("invoice").alias("frequency"),
        to_money(F.sum("line_revenue")).alias("monetary"),
    )


def order_days(clean_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Sum valid sales revenue by customer, invoice, date and any ``extra_cols``."""
    return (
        valid_sales(clean_df)
        .groupBy("customer_id", "invoice", "invoice_date", *extra_cols)
        .agg(F.sum("line_revenue").alias("line_revenue"))
    )


def with_recency(totals_df: DataFrame) -> DataFrame:
    """Add the days from last purchase to snapshot date to the output of :func:`purchase_totals`."""
    max_purchase_date = totals_df.agg(F.max("last_purchase_date")).scalar()
    return totals_df.select(
        "customer_id",
        "last_purchase_date",
        (F.datediff(max_purchase_date, "last_purchase_date") + 1).alias("recency_days"),
        "frequency",
        "monetary",
    )


def rfm_metrics(clean_df: DataFrame) -> DataFrame:
    """Compute recency, frequency and monetary value for every customer with a valid sale."""
    return with_recency(materialize(purchase_totals(valid_sales(clean_df))))


def score_sort_keys() -> dict[str, Column]:
    """Return the sort key for each score. Higher values score better and nulls rank lowest."""
    sort_keys = (
        F.unix_date("last_purchase_date"),
        F.col("frequency"),
        F.col("monetary"),
    )
    return dict(zip(SCORES, sort_keys))


def rfm_scores(metrics_df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add exact equal-count quintile scores for the three metrics, where 5 is best.

    Ties are broken by ``customer_id``, which makes the scores deterministic and distributes the
    many one-time buyers across tasks. All three rankings share one distributed sort.
    ``within`` lists grouping columns; each group is scored separately.
    """
    metric_index = F.col("measure")
    sort_keys = [
        F.when(metric_index == i, sort_key)
        for i, sort_key in enumerate(score_sort_keys().values())
    ]
    ranked_df = with_running_sums(
        metrics_df.withColumn("measure", F.explode(F.lit(list(range(len(SCORES)))))),
        order_by=[*sort_keys, "customer_id"],
        running={"position": F.lit(1)},
        totals={"customers": F.lit(1)},
        partition_by=[*within, "measure"],
    ).withColumn("quintile", tile("position", "customers", QUINTILES))
    score_aggs = [
        F.max(F.when(metric_index == i, F.col("quintile"))).alias(score)
        for i, score in enumerate(SCORES)
    ]
    return ranked_df.groupBy(*metrics_df.columns).agg(*score_aggs)


def segment() -> Column:
    """Return an expression that maps the three RFM scores to a segment name."""
    recency, frequency, monetary = (F.col(score) for score in SCORES)
    matches = [
        F.when(recency.between(*r) & frequency.between(*f) & monetary.between(*m), name)
        for name, r, f, m in SEGMENT_RULES
    ]
    return F.coalesce(*matches, F.lit(DEFAULT_SEGMENT))


def segment_customers(metrics_df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add the RFM scores, their three-digit code and the segment to customer totals."""
    rfm_code = F.concat(*[F.col(score).cast("string") for score in SCORES])
    scored_df = rfm_scores(metrics_df, within)
    return scored_df.withColumns({"rfm_score": rfm_code, "customer_segment": segment()})


def rfm_customers(clean_df: DataFrame) -> DataFrame:
    """Score every customer with a valid sale and assign one of the nine segments."""
    return segment_customers(rfm_metrics(clean_df))


def rfm_segment_summary(customers_df: DataFrame) -> DataFrame:
    """Compute customer count, revenue and unrounded RFM averages for each non-empty segment."""
    return customers_df.groupBy("customer_segment").agg(
        F.count("*").alias("customer_count"),
        to_money(F.sum("monetary")).alias("total_revenue"),
        F.avg("recency_days").alias("avg_recency_days"),
        F.avg("frequency").alias("avg_frequency"),
        ratio(F.sum("monetary"), F.count("*")).alias("avg_monetary_value"),
    )


def rfm_segment_share(summary_df: DataFrame) -> DataFrame:
    """Compute each segment's share of customers and revenue from the summary (nine rows at most)."""
    global_window = Window.partitionBy()
    return summary_df.select(
        "customer_segment",
        pct("customer_count", F.sum("customer_count").over(global_window)).alias(
            "customer_share_pct"
        ),
        pct("total_revenue", F.sum("total_revenue").over(global_window)).alias(
            "revenue_share_pct"
        ),
    )
