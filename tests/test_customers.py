import math
from datetime import date
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal
from tests.lines import create_df, line
from tillmart.operators import activity, rfm, segments
from tillmart.operators.cleaning import coded_sales


def test_all_125_rfm_score_combinations_map_to_segments(spark):
    schema = ", ".join(f"{score} int" for score in rfm.SCORES)
    scores_df = create_df(spark, list(product(range(1, 6), repeat=3)), schema)
    assert dict(scores_df.groupBy(rfm.segment()).count().collect()) == {
        "Champions": 8,
        "Loyal Customers": 10,
        "Potential Loyalists": 20,
        "New Customers": 5,
        "Cannot Lose Them": 8,
        "At Risk": 22,
        "Lost": 10,
        "Hibernating": 10,
        "Needs Attention": 32,
    }


@pytest.mark.parametrize("expected", [[1, 2, 3], [1, 1, 2, 2, 3, 3, 4, 5]])
def test_tied_customers_fill_lowest_quintiles_in_lexicographic_order(
    clean_of, expected
):
    ids = sorted(str(number) for number in range(8, 8 + len(expected)))
    scored_df = rfm.rfm_customers(
        clean_of([line(customer=customer_id) for customer_id in ids])
    )
    rfm_scores = [str(score) * 3 for score in expected]
    assert_rows_equal(
        scored_df.select("customer_id", "rfm_score"), zip(ids, rfm_scores)
    )


def test_inactive_days_count_toward_rolling_windows(clean_of):
    customer_by_day = {
        "1/1/23": "a",
        "1/7/23": "b",
        "1/8/23": "b",
        "1/30/23": "c",
        "1/31/23": "c",
    }
    lines = [
        line(time=f"{day} 9:00", price="1", customer=customer)
        for day, customer in customer_by_day.items()
    ]
    expected = {1: (1, 1, 1), 7: (2, 2, 2), 8: (1, 2, 3), 30: (1, 3, 4), 31: (1, 2, 4)}
    rows = [(date(2023, 1, day), 1, *metrics) for day, metrics in expected.items()]
    assert_rows_equal(activity.rolling_active_customers(clean_of(lines)), rows)


def test_sample_is_uniform_and_independent_of_row_order(spark):
    customers_df = spark.range(20_000).select(
        F.col("id").cast("string").alias("customer_id"),
        F.lit("Lost").alias("customer_segment"),
    )
    sample = segments.sample_customers(customers_df).collect()
    assert len(sample) == 2_000
    assert 0.46 < sum(int(row.customer_id) < 10_000 for row in sample) / 2_000 < 0.54
    assert_rows_equal(segments.sample_customers(customers_df.repartition(3)), sample)


def brute_force_similar_customers(clean_df) -> dict:
    codes_by_customer = {}
    for customer, code in (
        coded_sales(clean_df).select("customer_id", "stock_code").collect()
    ):
        codes_by_customer.setdefault(customer, set()).add(code)
    eligible = sorted(
        (customer, codes)
        for customer, codes in codes_by_customer.items()
        if len(codes) >= 5
    )
    return {
        (customer_a, customer_b): (len(a & b), len(a & b) / len(a | b))
        for (customer_a, a), (customer_b, b) in combinations(eligible, 2)
        if 10 * len(a & b) >= 3 * len(a | b)
    }
