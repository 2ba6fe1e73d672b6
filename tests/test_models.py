"""Test models against naive baselines on holdout data, for data leakage, and on edge cases."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal
from tests.lines import line
from tillmart.models.anomalies import unusual_invoice_detection
from tillmart.models.categories import (
    product_categories,
    product_category_discovery,
    product_words,
)
from tillmart.models.clusters import METRICS, customer_clusters
from tillmart.models.customers import churn_prediction, customer_value_forecast
from tillmart.models.demand import product_demand_forecast
from tillmart.models.recommendations import product_recommendations
from tillmart.models.returns import return_propensity
from tillmart.operators.baskets import basket_members
from tillmart.operators.cleaning import dated_sales, return_lines, valid_sales
from tillmart.operators.products import product_return_share
from tillmart.operators.rfm import rfm_metrics
from tillmart.plans.cleaning import clean_lines


@pytest.fixture(scope="module")
def realistic(spark, medium_tables):
    return clean_lines(spark, medium_tables)


@pytest.fixture(scope="module")
def odd(spark, messy):
    return clean_lines(spark, messy)


def area_under_curve(scores, labels) -> float:
    positives = labels.sum()
    negatives = (1 - labels).sum()
    u_statistic = scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * negatives)


def rmsle(predicted, actual) -> float:
    errors = np.log1p(predicted.astype(float)) - np.log1p(actual.astype(float))
    return np.sqrt(np.mean(errors**2))


def get_cutoff_date(clean_df, days):
    return valid_sales(clean_df).agg(F.max("invoice_date")).first()[0] - timedelta(
        days=days
    )


def test_churn_matches_recency_baseline_auc_and_is_calibrated(realistic):
    predictions = churn_prediction(realistic).toPandas()
    probability = predictions.churn_probability
    churned = predictions.churned
    assert probability.between(0, 1).all()
    recency_auc = area_under_curve(predictions.days_since_purchase, churned)
    assert area_under_curve(probability, churned) >= recency_auc - 0.02
    assert ((probability - churned) ** 2).mean() < churned.var(ddof=0)


def test_value_forecast_beats_previous_quarter_and_constant_baselines(realistic):
    forecast = customer_value_forecast(realistic).toPandas()
    actual = forecast.actual_revenue
    best_constant_rmsle = np.log1p(actual.astype(float)).std(ddof=0)
    baseline_rmsle = min(rmsle(forecast.previous_revenue, actual), best_constant_rmsle)
    assert rmsle(forecast.predicted_revenue, actual) <= 0.9 * baseline_rmsle


def test_demand_forecast_beats_previous_month_baseline(realistic):
    forecast = product_demand_forecast(realistic).toPandas()
    baseline_rmsle = rmsle(forecast.naive_quantity, forecast.actual_quantity)
    assert (
        rmsle(forecast.forecast_quantity, forecast.actual_quantity)
        <= 0.9 * baseline_rmsle
    )


def test_return_propensity_meets_minimum_auc(realistic):
    predictions = return_propensity(realistic).toPandas()
    assert (
        area_under_curve(predictions.return_probability, predictions.returned) >= 0.65
    )


def split_purchases_at_cutoff(clean_df):
    cutoff = get_cutoff_date(clean_df, 90)
    before = defaultdict(set)
    after = defaultdict(set)
    sales_df = (
        dated_sales(clean_df)
        .select("customer_id", "stock_code", "invoice_date")
        .dropna()
    )
    for customer, code, invoice_date in sales_df.collect():
        (before if invoice_date <= cutoff else after)[customer].add(code)
    return before, after


def test_recommendations_beat_popularity_baseline(realistic):
    before, after = split_purchases_at_cutoff(realistic)
    buyer_counts = Counter(code for codes in before.values() for code in codes)
    ranked_codes = sorted(buyer_counts, key=lambda code: (-buyer_counts[code], code))
    baseline_hits = sum(
        len(
            after[customer].intersection(
                [code for code in ranked_codes if code not in codes][:10]
            )
        )
        for customer, codes in before.items()
    )
    rows = product_recommendations(realistic).collect()
    assert (
        sum(row.stock_code in after[row.customer_id] for row in rows)
        >= 1.2 * baseline_hits
    )


def test_recommends_up_to_ten_unpurchased_products_per_customer(odd):
    before, _ = split_purchases_at_cutoff(odd)
    catalogue = set().union(*before.values())
    recommendations = defaultdict(list)
    for row in sorted(product_recommendations(odd).collect()):
        recommendations[row.customer_id].append(row)
    assert recommendations.keys() <= before.keys()
    for customer, codes in before.items():
        rows, unpurchased = recommendations[customer], catalogue - codes
        assert [row.recommendation_rank for row in rows] == list(range(1, 11))[
            : len(unpurchased)
        ]
        assert len({row.stock_code for row in rows} & unpurchased) == len(rows)
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))


def test_churn_and_value_labels_match_brute_force(odd):
    cutoff = get_cutoff_date(odd, 90)
    sales_by_customer = defaultdict(list)
    for row in dated_sales(odd).collect():
        sales_by_customer[row.customer_id].append(
            ((cutoff - row.invoice_date).days, row.line_revenue)
        )
    expected_churn, expected_value = [], []
    for customer, sales in sales_by_customer.items():
        if ages := [age for age, _ in sales if age >= 0]:
            holdout_revenue = sum(revenue for age, revenue in sales if age < 0)
            expected_churn.append((customer, min(ages), int(not holdout_revenue)))
            expected_value.append(
                (
                    customer,
                    sum(revenue for age, revenue in sales if 0 <= age < 90),
                    holdout_revenue,
                )
            )
    assert_rows_equal(churn_prediction(odd).drop("churn_probability"), expected_churn)
    assert_rows_equal(
        customer_value_forecast(odd).drop("predicted_revenue"), expected_value
    )


def test_return_labels_match_brute_force(odd):
    cutoff = get_cutoff_date(odd, 120)
    first_sale_times = {}
    return_times = defaultdict(list)
    for row in (
        dated_sales(odd)
        .dropna(subset="stock_code")
        .orderBy("invoice_datetime")
        .collect()
    ):
        first_sale_times.setdefault(
            (row.invoice, row.customer_id, row.stock_code), row.invoice_datetime
        )
    for row in return_lines(odd).dropna(subset="invoice_datetime").collect():
        return_times[row.customer_id, row.stock_code].append(row.invoice_datetime)
    return_window = timedelta(hours=720)
    expected = [
        (
            *key,
            sold_at,
            int(
                any(
                    sold_at <= ts <= sold_at + return_window
                    for ts in return_times[key[1:]]
                )
            ),
        )
        for key, sold_at in first_sale_times.items()
        if 1 <= (sold_at.date() - cutoff).days <= 90
    ]
    assert {row[-1] for row in expected} == {0, 1}
    assert_rows_equal(return_propensity(odd).drop("return_probability"), expected)


def test_demand_labels_match_brute_force(odd):
    units = Counter()
    for row in dated_sales(odd).collect():
        units[
            row.stock_code, row.invoice_month.year * 12 + row.invoice_month.month
        ] += row.quantity
    start = max(month for _, month in units) - 3
    codes = {
        code
        for code, month in units
        if code is not None and start - 12 <= month < start
    }
    expected = [
        (code, month, units[code, month], units[code, start - 1])
        for code in codes
        for month in range(start, start + 3)
    ]
    month = F.year("forecast_month") * 12 + F.month("forecast_month")
    forecast_df = product_demand_forecast(odd).withColumn("forecast_month", month)
    assert_rows_equal(forecast_df.drop("forecast_quantity"), expected)


@pytest.mark.parametrize(
    "model, days, outcome",
    [
        (churn_prediction, 90, "churned"),
        (customer_value_forecast, 90, "actual_revenue"),
        (product_recommendations, 90, "nothing"),
        (product_demand_forecast, 104, "actual_quantity"),
    ],
)
def test_predictions_ignore_data_after_cutoff(odd, model, days, outcome):
    day = F.col("invoice_date")
    masked_df = odd.where(
        (day <= get_cutoff_date(odd, days)) | (day == get_cutoff_date(odd, 0))
    )
    assert_rows_equal(
        model(masked_df).drop(outcome), model(odd).drop(outcome).collect()
    )


def test_return_propensity_ignores_returns_after_cutoff(odd):
    masked_df = odd.where(
        (odd.invoice_date <= get_cutoff_date(odd, 120)) | (odd.is_valid_sales_row == 1)
    )
    expected = return_propensity(odd).drop("returned").collect()
    assert_rows_equal(return_propensity(masked_df).drop("returned"), expected)


def test_churn_prediction_handles_insufficient_training_history(clean_of):
    clean_df = clean_of([line(time="1/1/23 9:00"), line(time="4/15/23 9:00")])
    (row,) = churn_prediction(clean_df).collect()
    assert (row.churned, 0 <= row.churn_probability <= 1) == (0, True)


def test_clusters_are_compact_ordered_by_spend_and_deterministic(realistic):
    clusters_df = customer_clusters(realistic)
    customers = clusters_df.join(rfm_metrics(realistic), "customer_id").toPandas()
    log_metrics = np.log1p(customers[list(METRICS)].astype(float))
    features = (log_metrics - log_metrics.mean()) / log_metrics.std(ddof=0)
    centroids = features.groupby(customers.cluster_id).mean()
    distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert centroids.index.tolist() == [1, 2, 3, 4, 5]
    assert np.allclose(
        distances[np.arange(len(customers)), customers.cluster_id - 1],
        customers.distance,
    )
    assert (distances.argmin(axis=1) + 1 == customers.cluster_id).mean() >= 0.95
    assert (customers.distance**2).sum() <= 0.35 * (features**2).to_numpy().sum()
    assert (
        customers.monetary.astype(float)
        .groupby(customers.cluster_id)
        .mean()
        .is_monotonic_decreasing
    )
    assert_rows_equal(
        customer_clusters(realistic.repartition(3)), clusters_df.collect()
    )


def test_cluster_count_is_capped_by_distinct_feature_vectors(clean_of):
    spend = {"a": "1", "b": "1", "c": "9"}
    lines = [
        line(customer=customer_id, price=price) for customer_id, price in spend.items()
    ]
    clusters_df = customer_clusters(
        clean_of([*lines, line(customer="undated", time=None)])
    )
    expected = [("a", 2, 0.0), ("b", 2, 0.0), ("c", 1, 0.0)]
    assert_rows_equal(clusters_df.drop("customer_segment"), expected)


def test_categories_group_products_related_only_by_cooccurrence(clean_of):
    rng = random.Random(0)
    themes = {"K": ["WHISK", "LADLE"], "G": ["TROWEL", "RAKE"], "T": ["PUPPET", "DRUM"]}
    names = {
        f"{theme}{n}": (
            None if n == 0 else f"{rng.choice(['RED', 'BLUE', 'GREEN'])} {kinds[n % 2]}"
        )
        for theme, kinds in themes.items()
        for n in range(10)
    }
    lines = [
        line(f"{theme}-{basket}", f"{theme}{n}", names[f"{theme}{n}"])
        for theme in themes
        for basket in range(40)
        for n in rng.sample(range(10), 4)
    ]
    clean_df = clean_of(lines)
    assignments = product_categories(
        product_words(clean_df), basket_members(clean_df), k=3
    ).collect()
    assert len(assignments) == 30
    assert len({(code[0], category) for code, category in assignments}) == 3
    assert {category for _, category in assignments} == {1, 2, 3}


def test_category_totals_match_catalogue_totals(odd):
    report = product_category_discovery(odd).toPandas()
    catalogue = product_return_share(odd).toPandas()
    assert report.n_products.sum() == len(catalogue)
    for measure in ("sales_revenue", "sales_quantity", "returned_quantity"):
        assert report[measure].sum() == catalogue[measure].sum()


def test_injected_anomalies_rank_first_and_routine_bulk_orders_are_not_flagged(
    clean_of,
):
    rng = random.Random(0)
    normal_lines = [
        line(
            str(n),
            code,
            quantity=rng.randint(1, 6) * pack_size,
            price=price,
            customer=str(n % 7),
        )
        for n in range(100)
        for code, pack_size, price in (
            ("MUG", 1, "4"),
            ("PIN", 500, "0.01"),
            (None, 1, "1"),
        )
    ]
    anomalies = [
        line("too many", "MUG", quantity=40_000, price="4", customer="new"),
        line("too dear", "MUG", quantity=2, price="400", customer="1"),
        line("too cheap", "MUG", quantity=2, price="0.04", time=None, customer="other"),
    ]
    rows = sorted(
        unusual_invoice_detection(
            clean_of([*normal_lines, *anomalies, line("C1")])
        ).collect()
    )
    assert [row.review_rank for row in rows] == list(range(1, 105))
    assert [row.review_rank for row in rows if row.is_unusual] == [1, 2, 3]
    reasons = [(row.invoice, row.reason) for row in rows[:3]]
    assert reasons == [
        ("too many", "quantity"),
        ("too dear", "price"),
        ("too cheap", "price"),
    ]
    assert rows[1].revenue_at_stake == pytest.approx(792)


def test_flags_large_return_null_stock_code_and_customer_level_anomalies(clean_of):
    normal_lines = [
        line(str(n), code, quantity=4 ** (n % 5), price="4", customer=str(n % 5))
        for n in range(200)
        for code in ("MUG", "CUP", None)
    ]
    anomalies = [
        line("C1", "MUG", quantity=-40_000_000, price="4", customer=None),
        line("codeless", None, quantity=4, price="400", customer="4"),
        # A quantity of 1 is normal for this product, but this customer always orders 256 units.
        line("habit", "MUG", quantity=1, price="4", customer="4"),
        line("habit", "CUP", quantity=256, price="4", customer="4"),
    ]
    flagged_df = unusual_invoice_detection(clean_of([*normal_lines, *anomalies])).where(
        "is_unusual"
    )
    expected = [
        ("C1", "quantity", "MUG"),
        ("codeless", "price", None),
        ("habit", "quantity", "4"),
    ]
    assert_rows_equal(flagged_df.select("invoice", "reason", "subject"), expected)


@pytest.mark.parametrize("model", [product_demand_forecast, churn_prediction])
def test_training_uses_all_four_years_of_sales_history(clean_of, model):
    def generate_history(oldest_year_seed):
        """Yield sales whose oldest year has its own customers and products, to isolate its training effect."""
        for year in range(20, 24):
            seed, prefix = (oldest_year_seed, "old") if year == 20 else (year, "")
            rng = random.Random(seed)
            for n in range(300):
                code, customer = (f"{prefix}{rng.randrange(size)}" for size in (20, 80))
                time = f"{n % 12 + 1}/{rng.randint(1, 28)}/{year} 9:00"
                yield line(
                    f"{year}-{n}",
                    code,
                    "MUG",
                    rng.randint(1, 50),
                    time,
                    customer=customer,
                )

    def get_predictions(seed):
        rows = model(clean_of(list(generate_history(seed)))).collect()
        return [row[-1] for row in sorted(rows) if not row[0].startswith("old")]

    assert get_predictions(10) != pytest.approx(get_predictions(11), rel=1e-3)
