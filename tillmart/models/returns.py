"""Predict, at the time of sale, which purchases will be returned within 30 days."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmart.functions.dates import hours
from tillmart.models.training import fit_logistic, with_age
from tillmart.operators.cleaning import dated_sales, return_lines
from tillmart.operators.returns import CUSTOMER_PRODUCT, EVENT_KEY, RETURN_WINDOW_HOURS
from tillmart.scale.asof import asof_join
from tillmart.scale.concurrency import stage_all
from tillmart.scale.joins import join_sparse, join_staged, staged_semi_join
from tillmart.scale.partitions import summarize_by
from tillmart.scale.staging import materialize

RETURN_WINDOW_DAYS = RETURN_WINDOW_HOURS // 24
PURCHASE_KEY = ("invoice", *CUSTOMER_PRODUCT)
NUM_FOLDS = 5
# Smoothing prior: a pseudo-count of returns that shrinks each customer's or product's return rate
# towards the overall rate.
PRIOR_RETURNS = 1.0


def return_propensity(clean: DataFrame, test_days: int = 90) -> DataFrame:
    """Predict the return probability of each test period purchase, alongside its actual outcome.

    The test period is the last ``test_days`` days with known outcomes. The model is trained only on
    purchases whose 30-day return window closed before that period. Its features are the customer's
    and the product's return rates. For training, both are computed out of fold, with folds split by
    invoice, to prevent target leakage.
    """
    purchases = materialize(_label_purchases(clean, test_days + RETURN_WINDOW_DAYS))
    fold = F.pmod(F.hash("invoice"), NUM_FOLDS)
    matured = purchases.filter(F.col("age") >= RETURN_WINDOW_DAYS).withColumn(
        "fold", fold
    )
    train_df = matured
    test_df = purchases.filter(F.col("age").between(-test_days, -1))
    all_lifts = stage_all(
        [_out_of_fold_log_lifts(matured, key) for key in CUSTOMER_PRODUCT]
    )
    for key, lifts in zip(CUSTOMER_PRODUCT, all_lifts):
        feature_name = f"{key}_lift"
        out_of_fold = lifts.select(
            key, "fold", F.col("other_folds").alias(feature_name)
        )
        overall = lifts.filter("is_first").select(
            key, F.col("all_folds").alias(feature_name)
        )
        train_df = join_staged(train_df, out_of_fold, [key, "fold"])
        test_df = join_staged(test_df, overall, [key], "left")
    features = [F.zeroifnull(f"{key}_lift") for key in CUSTOMER_PRODUCT]
    return test_df.select(
        "invoice",
        *CUSTOMER_PRODUCT,
        F.col("invoice_datetime").alias("sale_time"),
        "returned",
        fit_logistic(train_df, features, F.col("returned") == 1).alias(
            "return_probability"
        ),
    )


def _label_purchases(clean: DataFrame, holdout_days: int) -> DataFrame:
    """Build one row per invoice, customer and stock code, with its age and ``returned`` label."""
    sale_time = F.col("invoice_datetime")
    time_aggs = F.min(sale_time).alias("invoice_datetime"), F.max("invoice_date").alias(
        "invoice_date"
    )
    purchases = summarize_by(
        clean,
        "invoice",
        lambda df: dated_sales(df).groupBy(*PURCHASE_KEY).agg(*time_aggs),
    )
    purchases, returns = stage_all([purchases, return_lines(clean).select(*EVENT_KEY)])
    candidates = staged_semi_join(
        purchases, returns, CUSTOMER_PRODUCT, EVENT_KEY
    ).distinct()
    returned_purchases = (
        asof_join(
            candidates,
            returns,
            CUSTOMER_PRODUCT,
            "invoice_datetime",
            "next",
            forward=True,
        )
        .filter(
            F.col("next.invoice_datetime") <= sale_time + hours(RETURN_WINDOW_HOURS)
        )
        .select(*EVENT_KEY, F.lit(1).alias("returned"))
    )
    return (
        with_age(purchases, holdout_days, of=sale_time)
        .filter(F.col("stock_code").isNotNull())
        .transform(join_sparse, materialize(returned_purchases), EVENT_KEY, "left")
        .fillna(0, "returned")
    )


def _out_of_fold_log_lifts(purchases: DataFrame, key: str) -> DataFrame:
    """Compute log(observed / expected returns) per key and fold, both out of fold and overall."""
    observed = F.col("seen")
    expected = F.col("expected")
    key_window = Window.partitionBy(key)
    total_observed = F.sum(observed).over(key_window) + PRIOR_RETURNS
    total_expected = F.sum(expected).over(key_window) + PRIOR_RETURNS
    return (
        purchases.groupBy(key, "fold")
        .agg(F.sum("returned").alias("seen"), F.count("*").alias("purchases"))
        .withColumn(
            "expected", F.col("purchases") * purchases.agg(F.avg("returned")).scalar()
        )
        .select(
            key,
            "fold",
            (F.col("fold") == F.min("fold").over(key_window)).alias("is_first"),
            F.log((total_observed - observed) / (total_expected - expected)).alias(
                "other_folds"
            ),
            F.log(total_observed / total_expected).alias("all_folds"),
        )
    )
