"""Active customer counts and repeat purchase metrics.

Lines are first aggregated to one row per customer and day or month, so the size of a customer's
window partition is bounded by the date range regardless of purchase volume. Unpartitioned windows
run only over daily or monthly totals.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmart.functions.numbers import to_money, pct
from tillmart.operators.cleaning import dated_sales

ACTIVITY_WINDOW_DAYS = (1, 7, 30)
REVENUE_WINDOW_DAYS = 30


def purchase_days(clean: DataFrame) -> DataFrame:
    """Sum valid revenue per customer and day."""
    revenue = to_money(F.sum("line_revenue")).alias("revenue")
    return dated_sales(clean).groupBy("customer_id", "invoice_date").agg(revenue)


def monthly_customer_flow(clean: DataFrame) -> DataFrame:
    """Count new, retained, reactivated and lapsed customers per month."""
    month = F.col("invoice_month")
    customer_window = Window.partitionBy("customer_id").orderBy(month)
    prev_month = F.lag(month).over(customer_window)
    next_month = F.lead(month).over(customer_window)
    customer_months = (
        dated_sales(clean)
        .select("customer_id", month)
        .distinct()
        .select(
            month,
            prev_month.isNull().alias("is_new"),
            prev_month.eqNullSafe(F.add_months(month, -1)).alias("is_retained"),
            next_month.eqNullSafe(F.add_months(month, 1)).alias("will_stay"),
        )
    )
    active_status = F.when(F.col("is_new"), "new").when(
        F.col("is_retained"), "retained"
    )
    status_by_month = F.create_map(
        month,
        active_status.otherwise("reactivated"),
        F.add_months(month, 1),
        F.when(~F.col("will_stay"), "lapsed"),
    )
    status = F.col("move")
    return (
        customer_months.select(
            F.explode(status_by_month).alias("invoice_month", "move")
        )
        .groupBy(month)
        .agg(
            F.count_if(status != "lapsed").alias("active_customers"),
            *[
                F.count_if(status == name).alias(f"{name}_customers")
                for name in ("new", "retained", "reactivated", "lapsed")
            ],
        )
        # Drop the month after the data ends, in which every active customer appears to lapse.
        .withColumn("after_the_end", F.max(month).over(Window.partitionBy()))
        .filter(month < F.col("after_the_end"))
        .drop("after_the_end")
    )


def rolling_active_customers(clean: DataFrame) -> DataFrame:
    """Compute exact 1-, 7- and 30-day active customers and 30-day revenue for each trading day.

    A purchase keeps its customer active until the window expires or they buy again. Emitting +1 at
    the start of each such interval and -1 at its end turns a sliding distinct count into a running
    sum, without exploding a purchase into every day that it covers.
    """
    day = F.col("invoice_date")
    revenue = F.col("revenue")
    counters = {f"active_{days}d": days for days in ACTIVITY_WINDOW_DAYS}

    def build_delta(date: Column, increments: dict[str, int], amount: Column) -> Column:
        counts = [F.lit(increments.get(name, 0)).alias(name) for name in counters]
        return F.struct(
            date.alias("invoice_date"), *counts, to_money(amount).alias("revenue")
        )

    deltas = [
        build_delta(day, dict.fromkeys(counters, 1), revenue),
        build_delta(F.date_add(day, REVENUE_WINDOW_DAYS), {}, -revenue),
        *[
            build_delta(
                F.least(F.date_add(day, days), "next_day"), {name: -1}, F.lit(None)
            )
            for name, days in counters.items()
        ],
    ]
    running_window = Window.orderBy(day)
    return (
        _purchase_intervals(clean)
        .select(F.inline(F.array(*deltas)))
        .groupBy(day)
        .agg(*[F.sum(name).alias(name) for name in (*counters, "revenue")])
        .select(
            day,
            *[F.sum(name).over(running_window).alias(name) for name in counters],
            to_money(F.sum(revenue).over(running_window)).alias(
                f"revenue_{REVENUE_WINDOW_DAYS}d"
            ),
        )
        .filter(F.col("active_1d") > 0)
    )


def second_purchase_within_30_days(clean: DataFrame, days: int = 30) -> DataFrame:
    """Compute each cohort's share of customers who buy again on a later day within ``days`` days.

    Customers acquired too recently to have a full observation window are excluded from the rate.
    """
    day = F.col("invoice_date")
    is_first = F.col("is_first")
    is_observed = F.datediff(F.max(day).over(Window.partitionBy()), day) >= days

    def sum_observed(col_name: str) -> Column:
        return F.sum(F.when(F.col("is_observed"), F.col(col_name)).otherwise(0))

    return (
        _purchase_intervals(clean)
        .groupBy(day)
        .agg(
            F.count_if(is_first).alias("acquired"),
            F.count_if(is_first & (F.datediff("next_day", day) <= days)).alias(
                "came_back"
            ),
        )
        .withColumn("is_observed", is_observed)
        .filter(F.col("acquired") > 0)
        .groupBy(F.trunc(day, "month").alias("cohort_month"))
        .agg(
            F.sum("acquired").alias("cohort_customers"),
            sum_observed("acquired").alias("observed_customers"),
            sum_observed("came_back").alias("repeat_customers"),
        )
        .withColumn("repeat_rate_pct", pct("repeat_customers", "observed_customers"))
    )


def repeat_purchase_survival(clean: DataFrame) -> DataFrame:
    """Estimate Kaplan-Meier curves of time to next purchase, for first and for later purchases.

    An interval with no next purchase is right-censored on the last day of the data, not dropped.
    """
    day = F.col("invoice_date")
    next_day = F.col("next_day")
    open_since = F.col("open_since")
    interval_count = F.col("count")
    days_open = F.datediff(F.max(open_since).over(Window.partitionBy()), open_since)
    survival_window = Window.partitionBy("wait_kind").orderBy("wait_days")
    at_risk_window = Window.partitionBy("wait_kind").orderBy(F.desc("wait_days"))
    conditional_survival = 1 - F.col("repurchased") / F.col("at_risk")
    return (
        _purchase_intervals(clean)
        .groupBy(
            F.when(F.col("is_first"), "first").otherwise("later").alias("wait_kind"),
            F.datediff(next_day, day).alias("wait_days"),
            F.when(next_day.isNull(), day).alias("open_since"),
        )
        .count()
        .withColumn("wait_days", F.coalesce("wait_days", days_open))
        .groupBy("wait_kind", "wait_days")
        .agg(
            F.sum(F.when(open_since.isNull(), interval_count).otherwise(0)).alias(
                "repurchased"
            ),
            F.sum(F.when(open_since.isNull(), 0).otherwise(interval_count)).alias(
                "censored"
            ),
        )
        .select(
            "wait_kind",
            "wait_days",
            F.sum(F.col("repurchased") + F.col("censored"))
            .over(at_risk_window)
            .alias("at_risk"),
            "repurchased",
            "censored",
        )
        .withColumn("survival", F.product(conditional_survival).over(survival_window))
    )


def _purchase_intervals(clean: DataFrame) -> DataFrame:
    """Return purchase days with the customer's next purchase day and a first-purchase flag."""
    customer_window = Window.partitionBy("customer_id").orderBy("invoice_date")
    return purchase_days(clean).withColumns(
        {
            "is_first": F.lag("invoice_date").over(customer_window).isNull(),
            "next_day": F.lead("invoice_date").over(customer_window),
        }
    )
