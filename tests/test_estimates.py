"""Test that approximate metrics are within their error bounds of the exact values."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal

import pytest

from tests.comparison import assert_rows_equal
from tests.lines import line
from tillmart.operators import estimates, rfm
from tillmart.operators.cleaning import valid_sales
from tillmart.plans import estimates as jobs
from tillmart.plans.cleaning import clean_lines


@pytest.fixture(scope="module", params=["messy", "medium_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def sales(spark, tables):
    columns = ["invoice_month", "line_revenue", *estimates.SKETCHED_ENTITIES.values()]
    return (
        valid_sales(clean_lines(spark, tables)).select(*columns).toArrow().to_pylist()
    )


def test_entity_counts_are_within_five_percent(spark, tables, sales):
    sales_by_period = defaultdict(list)
    for sale in sales:
        month = sale["invoice_month"]
        for period in [
            "all",
            *([str(month)[:7], str(month)[:4]] if month else ["undated"]),
        ]:
            sales_by_period[period].append(sale)
    rows = jobs.approx_entity_counts(spark, tables).collect()
    assert sorted(row.period for row in rows) == sorted(sales_by_period)
    for row in rows:
        assert row.sales_lines == len(sales_by_period[row.period])
        for name, column in estimates.SKETCHED_ENTITIES.items():
            exact_count = len(
                {sale[column] for sale in sales_by_period[row.period]} - {None}
            )
            assert row[f"unique_{name}"] == pytest.approx(exact_count, rel=0.05)


def test_approx_rfm_scores_match_percentile_ranks(spark, tables):
    scored_df = jobs.approx_rfm_scores(spark, tables)
    exact_df = rfm.rfm_metrics(clean_lines(spark, tables)).drop("last_purchase_date")
    assert_rows_equal(scored_df.select(*exact_df.columns), exact_df.collect())
    for score, metric in zip(
        rfm.SCORES, (-scored_df.recency_days, "frequency", "monetary")
    ):
        rows = [
            (-1e9 if v is None else v, s)
            for v, s in scored_df.select(metric, score).collect()
        ]
        sorted_values = sorted(v for v, _ in rows)
        tolerance = 0.001 + 1 / len(rows)
        assert len(set(rows)) == len(set(sorted_values))
        assert [s for _, s in sorted(rows)] == sorted(s for _, s in rows)
        for v, s in rows:
            assert (
                (s - 1) / 5 - tolerance
                <= bisect_left(sorted_values, v) / len(rows)
                <= s / 5 + tolerance
            )


def test_order_value_quantiles_are_observed_values_within_rank_error(
    spark, tables, sales
):
    orders_by_month = defaultdict(lambda: defaultdict(int))
    for sale in sales:
        orders_by_month[sale["invoice_month"]][sale["invoice"]] += sale["line_revenue"]
    rows = jobs.approx_order_value_quantiles(spark, tables).collect()
    assert len(rows) == len(orders_by_month)
    for row in rows:
        values = sorted(orders_by_month[row.invoice_month].values())
        tolerance = 0.001 * row.n_orders + 1
        assert row.n_orders == len(values)
        for name, quantile in estimates.ORDER_VALUE_QUANTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_quantiles_preserve_decimal_precision(clean_of):
    clean_df = clean_of([line(quantity=2**31 - 1, price="98765432.1237")])
    median = estimates.approx_order_value_quantiles(clean_df).first().p50
    assert median == (2**31 - 1) * Decimal("98765432.1237")
