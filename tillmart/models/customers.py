"""Predict customer churn and spend over the next 90 days.

Both models train on point-in-time snapshots: features are computed as of several dates in each
earlier year and labelled with the outcome of the following 90 days, all before the cutoff.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.functions.numbers import to_money_or_zero
from tillmart.models.training import fit_linear, fit_logistic, with_age
from tillmart.operators.activity import purchase_days
from tillmart.scale.staging import materialize

HORIZON_DAYS = 90
YEAR_DAYS = 365
# Snapshot offsets within each year before the cutoff. The last matches the season being forecast.
SNAPSHOT_OFFSET_DAYS = (90, 135, 180, 225, 270, YEAR_DAYS)
# Minimum prior sales history required for snapshots more than a year before the cutoff.
SETTLED_DAYS = 180
LOOKBACK_DAYS = (30, 90, 180, YEAR_DAYS)


def churn_prediction(clean: DataFrame, holdout_days: int = HORIZON_DAYS) -> DataFrame:
    """Return each customer's probability and outcome of churn (no purchase 90 days past cutoff)."""
    train_df, scoring_df = _build_training_and_scoring_sets(clean, holdout_days)
    is_churned = F.col("next_revenue") == 0
    return scoring_df.select(
        "customer_id",
        F.col("recency").alias("days_since_purchase"),
        is_churned.cast("int").alias("churned"),
        fit_logistic(train_df, _features(), is_churned).alias("churn_probability"),
    )


def customer_value_forecast(
    clean: DataFrame, holdout_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return each customer's predicted and actual revenue for the 90 days after the cutoff.

    The prediction is purchase probability times log spend given a purchase, converted back from
    the log scale. It is a typical value that ranks customers well, but summing it over customers
    underestimates total revenue.
    """
    train_df, scoring_df = _build_training_and_scoring_sets(clean, holdout_days)
    has_purchase = F.col("next_revenue") > 0
    purchase_prob = fit_logistic(train_df, _features(), has_purchase)
    log_spend = fit_linear(
        train_df.filter(has_purchase), _features(), F.log1p("next_revenue")
    )
    return scoring_df.select(
        "customer_id",
        F.col(f"revenue_{HORIZON_DAYS}").alias("previous_revenue"),
        F.col("next_revenue").alias("actual_revenue"),
        F.expm1(purchase_prob * F.greatest(log_spend, F.lit(0.0))).alias(
            "predicted_revenue"
        ),
    )


def _build_training_and_scoring_sets(
    clean: DataFrame, holdout_days: int
) -> tuple[DataFrame, DataFrame]:
    """Build training snapshots, excluding the holdout, and a scoring snapshot at the cutoff."""
    purchases = with_age(materialize(purchase_days(clean)), holdout_days)
    history = purchases.filter(F.col("age") >= 0)
    offsets = _snapshot_offsets(history.agg(F.collect_set("age")).first()[0])
    return materialize(
        _build_customer_snapshots(history, offsets)
    ), _build_customer_snapshots(purchases, [0])


def _snapshot_offsets(sale_ages: Collection[int]) -> list[int]:
    """Return the snapshot offsets for all years, given the age in days of each date with sales."""

    def has_sales(min_age: int, n_days: int) -> bool:
        return any(min_age <= age < min_age + n_days for age in sale_ages)

    year_offsets = range(YEAR_DAYS, max(sale_ages, default=0), YEAR_DAYS)
    return [*SNAPSHOT_OFFSET_DAYS] + [
        offset
        for offset in (
            year + day for year in year_offsets for day in SNAPSHOT_OFFSET_DAYS
        )
        if has_sales(offset - HORIZON_DAYS, HORIZON_DAYS)
        and has_sales(offset + SETTLED_DAYS, YEAR_DAYS)
    ]


def _build_customer_snapshots(
    purchases: DataFrame, days_back: Sequence[int]
) -> DataFrame:
    """Compute customer features and ``next_revenue`` as of ``days_back`` days before the cutoff."""
    age = F.col("age") - F.col("days_back")
    revenue = F.col("revenue")
    past_age = F.when(age >= 0, age)
    lookbacks = {span: age.between(0, span - 1) for span in LOOKBACK_DAYS}

    def sum_revenue_if(condition: Column) -> Column:
        return to_money_or_zero(F.sum(F.when(condition, revenue)))

    return (
        purchases.withColumn("days_back", F.explode(F.lit(list(days_back))))
        .groupBy("customer_id", "days_back")
        .agg(
            F.min(past_age).alias("recency"),
            F.max(past_age).alias("tenure"),
            F.count(past_age).alias("visits"),
            F.avg(F.when(age >= 0, F.log1p(revenue))).alias("log_visit_value"),
            *[
                F.count_if(cond).alias(f"visits_{span}")
                for span, cond in lookbacks.items()
            ],
            *[
                sum_revenue_if(cond).alias(f"revenue_{span}")
                for span, cond in lookbacks.items()
            ],
            sum_revenue_if(age.between(-HORIZON_DAYS, -1)).alias("next_revenue"),
        )
        .filter(F.col("visits") > 0)
    )


def _features() -> list[Column]:
    # Cap recency and tenure at two years, since a POS with an unset clock dates sales in 1970.
    recency = F.least("recency", F.lit(2 * YEAR_DAYS))
    tenure = F.least("tenure", F.lit(2 * YEAR_DAYS))
    purchase_interval = (tenure - recency + HORIZON_DAYS) / F.col("visits")
    return [
        F.log1p(recency),
        recency / YEAR_DAYS,
        F.log1p(tenure),
        F.log("visits"),
        F.log(purchase_interval),
        F.log1p(recency / purchase_interval),
        F.col("log_visit_value"),
        *[F.log1p(f"visits_{span}") for span in LOOKBACK_DAYS],
        *[F.log1p(f"revenue_{span}") for span in LOOKBACK_DAYS],
        (F.col("days_back") % YEAR_DAYS == 0).cast("int"),
    ]
