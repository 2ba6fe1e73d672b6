"""Rank invoices with likely data entry errors for review before they distort the data marts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.functions.lines import is_return, is_valid_sale, units
from tillmart.functions.numbers import to_money_or_zero
from tillmart.scale.joins import key_row_count, lookup_join
from tillmart.scale.ordering import with_row_number
from tillmart.scale.partitions import summarize_by
from tillmart.scale.staging import materialize

LINE_SIGNALS = ("quantity", "price")
ORDER_SIGNALS = ("order_value", "basket_size")
# Lower bound on each signal's spread, on the natural log scale. Without it, any discount on a
# product that always sells at one price would look extreme.
MIN_SPREAD = {"quantity": 0.7, "price": 0.25, "order_value": 0.7, "basket_size": 0.7}
# A baseline estimated from only this many observations has its variance doubled.
LOW_CONFIDENCE_OBSERVATIONS = 3
# Interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349
QUARTILES = [0.25, 0.5, 0.75]
QUARTILE_ACCURACY = 200


def unusual_invoice_detection(clean: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Return the anomaly score, reason and review rank of every sales or return invoice.

    Each line's quantity and price are compared with the product's baseline, then with the
    customer's typical deviation from product baselines. Each order's value and size are compared
    with the customer's baseline. Lines with a null stock code share one baseline, as do lines with
    a null customer. Returns are scored by absolute value.

    An invoice's score is its largest absolute robust z-score, and ``is_unusual`` is true at or
    above ``threshold``. ``subject`` is the product or customer concerned, and ``revenue_at_stake``
    is the revenue impact of replacing the observed value with the typical one. Unusual invoices
    rank first, ordered by that amount; the rest follow by score.
    """
    lines = materialize(
        clean.filter(is_valid_sale() | is_return()).select(
            "invoice",
            # Wrap the join keys in arrays so a null code or customer still matches its baseline.
            F.array("stock_code").alias("product"),
            F.array("customer_id").alias("customer"),
            units().alias("quantity"),
            "price",
            F.abs("line_revenue").alias("value"),
            F.when(is_valid_sale(), F.col("line_revenue")).alias("sales_revenue"),
        )
    )
    orders = materialize(
        lines.groupBy("invoice", "customer").agg(
            F.sum("value").alias("value"),
            F.sum("value").alias("order_value"),
            F.count("*").alias("basket_size"),
            F.sum("sales_revenue").alias("sales_revenue"),
        )
    )
    by_product = materialize(
        _score_deviations(
            _init_anomaly_columns(lines, LINE_SIGNALS), LINE_SIGNALS, "product"
        )
    )
    findings = _score_deviations(by_product, LINE_SIGNALS, "customer").select(
        "invoice", "finding"
    )
    findings = findings.unionByName(
        _score_deviations(
            _init_anomaly_columns(orders, ORDER_SIGNALS), ORDER_SIGNALS, "customer"
        ),
        allowMissingColumns=True,
    )
    invoices = materialize(
        findings.groupBy("invoice")
        .agg(F.max("finding"), to_money_or_zero(F.sum("sales_revenue")))
        .toDF("invoice", "finding", "sales_revenue")
        .select("invoice", "sales_revenue", "finding.*")
        .withColumn("is_unusual", F.col("anomaly_score") >= threshold)
    )
    is_unusual = F.col("is_unusual")
    priority = F.when(is_unusual, F.col("revenue_at_stake")).otherwise(
        F.col("anomaly_score")
    )
    ranked = with_row_number(
        invoices, [~is_unusual, -priority, "invoice"], "review_rank"
    )
    return ranked.select("review_rank", *invoices.columns)


def _init_anomaly_columns(df: DataFrame, signals: tuple[str, ...]) -> DataFrame:
    expected = {f"{name}_expected": F.lit(0.0) for name in signals}
    return df.withColumns({**expected, "finding": F.lit(None)})


def _score_deviations(
    df: DataFrame, signals: tuple[str, ...], group_col: str
) -> DataFrame:
    """Score signals against their ``group_col`` baseline, keeping each row's highest ``finding``.

    A baseline is the median and quartiles of the log values after subtracting earlier baselines,
    so it is robust to the outliers being detected. Null or non-positive signals score 0.
    """

    def log_residual(name: str) -> Column:
        return F.log(name) - F.col(f"{name}_expected")

    quartiles = [
        F.percentile_approx(log_residual(name), QUARTILES, QUARTILE_ACCURACY).alias(
            f"{name}_norm"
        )
        for name in signals
    ]
    agg_exprs = F.count("*").alias("observations"), key_row_count(), *quartiles
    baselines = summarize_by(
        df, group_col, lambda subset: subset.groupBy(group_col).agg(*agg_exprs)
    )
    small_sample_factor = F.sqrt(
        1 + LOW_CONFIDENCE_OBSERVATIONS / F.col("observations")
    )
    findings, expected = [], {}
    for name in signals:
        q1, median, q3 = (F.col(f"{name}_norm")[i] for i in range(3))
        spread = (
            F.greatest((q3 - q1) / NORMAL_IQR, F.lit(MIN_SPREAD[name]))
            * small_sample_factor
        )
        deviation = log_residual(name) - median
        log_typical = F.col(f"{name}_expected") + median
        expected[f"{name}_expected"] = log_typical
        findings.append(
            F.struct(
                F.zeroifnull(F.abs(deviation) / spread).alias("anomaly_score"),
                F.lit(name).alias("reason"),
                F.col(group_col)[0].alias("subject"),
                F.col(name).cast("double").alias("observed"),
                F.exp(log_typical).alias("typical"),
                F.zeroifnull(F.col("value") * F.abs(F.expm1(-deviation))).alias(
                    "revenue_at_stake"
                ),
            )
        )
    with_baselines = lookup_join(df, baselines, [group_col], spread_by=["invoice"])
    updates = {**expected, "finding": F.greatest("finding", *findings)}
    return with_baselines.withColumns(updates).select(*df.columns)
