from collections import defaultdict, deque
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest

from tests.comparison import assert_rows_equal
from tests.lines import create_df, line
from tillmart.operators import baskets, catalogue, pricing, products, returns, revenue
from tillmart.plans.cleaning import clean_lines


@pytest.mark.parametrize("revenues, needed", [((80, 20), 1), ((7999996, 2000004), 2)])
def test_80_percent_threshold_uses_unrounded_revenue_share(clean_of, revenues, needed):
    clean_df = clean_of(
        [line(code=code, price=price) for code, price in zip("AB", revenues)]
    )
    assert (
        products.kpi_summary(clean_df).first().products_needed_for_80pct_revenue
        == needed
    )
    assert (
        catalogue.long_tail_classes(clean_df).filter("revenue_class = 'A'").count()
        == needed
    )


def test_product_labels_truncate_long_names_and_fill_missing_names(clean_of):
    clean_df = clean_of([line(code="9", name="é" * 36), line(code="10", name=" ")])
    labels = [
        row.product_label for row in products.product_pareto_top20(clean_df).collect()
    ]
    assert labels == ["001. 10 - Unknown product", "002. 9 - " + "é" * 35]


def test_return_risk_thresholds(clean_of):
    def make_product_lines(
        code, orders=20, quantity=50, last_price="451.0001", returned=1
    ):
        single_unit_lines = [
            line(str(invoice), code, price="1") for invoice in range(orders)
        ]
        bulk_line = line("0", code, quantity=quantity - orders - 1, price="1")
        return_line = line("C1", code, quantity=returned)
        return [
            *single_unit_lines,
            bulk_line,
            line("0", code, price=last_price),
            return_line,
        ]

    lines = [
        *make_product_lines("just enough"),
        *make_product_lines("few orders", orders=19),
        *make_product_lines("few units", quantity=49, last_price="999"),
        *make_product_lines("little revenue", last_price="451"),
        *make_product_lines("none returned", returned=0),
    ]
    risk_df = products.product_return_risk_top20(clean_of(lines))
    assert_rows_equal(
        risk_df.select("stock_code", "sales_revenue"),
        [("just enough", Decimal("500.0001"))],
    )


def test_return_risk_pruning_keeps_products_needing_exact_order_count(clean_of):
    orders_and_returns = {
        "few": (19, 90),
        "barely": (20, 50),
        "sure": (90, 30),
        "safe": (90, 1),
    }
    lines = []
    for code, (orders, returned) in orders_and_returns.items():
        lines += [
            line(str(invoice), code, quantity=3, price="10")
            for invoice in range(orders)
        ]
        lines.append(line("C1", code, quantity=returned))
    clean_df = clean_of(lines)
    for k in (1, 2):
        risk_rows = products.product_return_risk_top20(clean_df, k).collect()
        assert [row.stock_code for row in risk_rows] == ["barely", "sure"][:k]


def test_returned_value_is_null_only_when_all_monthly_lines_are_unpriced_returns(
    clean_of,
):
    unpriced_returns = [
        line("C1", time=f"{month}/1/23 9:00", price=None) for month in (1, 2)
    ]
    monthly_df = revenue.monthly_revenue_returns(
        clean_of([*unpriced_returns, line(quantity=0)])
    )
    expected = [("2023-01", 0), ("2023-02", None)]
    assert_rows_equal(
        monthly_df.select("invoice_month_label", "returned_value"), expected
    )


def test_partial_month_is_compared_with_same_days_of_prior_periods(clean_of):
    days = ["2/10/22", "2/11/22", "1/10/23", "1/10/23", "1/11/23", "2/10/23"]
    growth_df = revenue.like_for_like_monthly_growth(
        clean_of([line(time=f"{day} 9:00", price="1") for day in days])
    )
    assert_rows_equal(
        growth_df.filter("is_partial"), [(date(2023, 2, 1), True, 1, 2, 1, 0.5, 1.0)]
    )


def test_price_outliers_differ_from_lower_median_by_more_than_factor_of_three(clean_of):
    prices = ["0.9999", "1", "3", "4", "9", "9.0001"]
    outliers_df = pricing.price_outlier_lines(
        clean_of([line(price=price) for price in prices])
    )
    expected = [(Decimal("0.9999"), 3), (Decimal("9.0001"), 3)]
    assert_rows_equal(outliers_df.select("price", "median_price"), expected)


def test_top_pairs_includes_ties_at_last_rank(spark):
    counts_df = create_df(
        spark, [(5,), (4,), (4,), (3,)], "times_bought_together bigint"
    )
    assert_rows_equal(baskets.top_pairs(counts_df, k=2), [(5, 1), (4, 2), (4, 2)])


def test_top_pair_of_low_volume_products_is_not_pruned(clean_of):
    single_items = [
        line(f"{code}-{n}", f"LONER {code}") for code in range(10) for n in range(9)
    ]
    rare_pair = [line(f"S{n}", f"LONER {code}") for code in range(2) for n in range(2)]
    renamed_product = [
        line(f"R{n}", "R", name) for name in ("OLD", "NEW") for n in range(20)
    ]
    frequent_pair = [line(f"P{n}", code) for code in "XY" for n in range(3)]
    top_df = baskets.product_pairs(
        clean_of([*single_items, *rare_pair, *renamed_product, *frequent_pair]), k=1
    )
    assert_rows_equal(top_df, [("X", "MUG", "Y", "MUG", 3, 1)])


def test_bundles_have_no_size_limit(clean_of):
    lines = [line(str(invoice), code) for invoice in range(10) for code in "ABCDE"]
    bundles_df = baskets.frequent_bundles(clean_of([*lines, line("0", "RARE")]))
    assert_rows_equal(
        bundles_df.groupBy("bundle_size").count(), [(2, 10), (3, 10), (4, 5), (5, 1)]
    )


def test_centrality_matches_exact_pagerank_solution(spark, messy):
    clean_df = clean_lines(spark, messy)
    basket_ids = defaultdict(set)
    for basket, code in baskets.basket_members(clean_df).collect():
        basket_ids[code].add(basket)
    cooccurrence = np.array(
        [
            [len(basket_ids[a] & basket_ids[b]) * (a != b) for a in basket_ids]
            for b in basket_ids
        ]
    )
    cooccurrence[cooccurrence < 2] = 0
    connected_mask = cooccurrence.any(axis=0)
    weights = cooccurrence[connected_mask][:, connected_mask]
    n = len(weights)
    ranks = np.linalg.solve(
        np.eye(n) - 0.85 * weights / weights.sum(axis=0), np.full(n, 0.15 / n)
    )
    codes = [
        code for code, is_connected in zip(basket_ids, connected_mask) if is_connected
    ]
    expected = zip(codes, (weights > 0).sum(axis=0).tolist(), ranks.tolist())
    assert_rows_equal(catalogue.product_centrality(clean_df), expected)


def test_return_matches_sale_in_same_minute_but_not_later(clean_of):
    lines = [
        line("10", time="1/2/23 9:00", price="9"),
        line("9", time="1/2/23 9:00", price="1"),
        line("9", time="1/2/23 9:00", price="2"),
        line("11", time="1/2/23 9:01"),
        line("C1", time="1/2/23 9:00"),
        line("C2", time="1/2/23 8:59"),
    ]
    matches_df = returns.return_sale_matching(clean_of(lines))
    expected = [("C1", "9", 2), ("C2", None, None)]
    assert_rows_equal(
        matches_df.select("return_invoice", "sale_invoice", "sale_price"), expected
    )


def test_unmatched_return_units_are_not_netted_against_later_purchases(clean_of):
    transactions = [("1", 2), ("C2", -5), ("3", 4), ("4", 4), ("C5", -1)]
    lines = [
        line(invoice, quantity=qty, time=f"1/{invoice[-1]}/23 9:00")
        for invoice, qty in transactions
    ]
    netted_df = returns.return_fifo_netting(clean_of(lines)).drop(
        "customer_id", "stock_code"
    )
    expected = [
        (datetime(2023, 1, 1, 9), "1", 2, 2, 0),
        (datetime(2023, 1, 3, 9), "3", 4, 1, 3),
    ]
    assert_rows_equal(netted_df, expected)


def test_netting_matches_fifo_queue_simulation(spark, messy):
    clean_df = clean_lines(spark, messy)
    rows = clean_df.dropna(subset=[*returns.EVENT_KEY, "quantity"]).collect()
    rows.sort(
        key=lambda row: (
            row.invoice_datetime,
            -row.is_valid_sales_row,
            row.invoice or "",
        )
    )
    sold = defaultdict(int)
    returned = defaultdict(int)
    queues = defaultdict(deque)
    for row in rows:
        queue = queues[row.customer_id, row.stock_code]
        if row.is_valid_sales_row:
            lot = (row.customer_id, row.stock_code, row.invoice_datetime, row.invoice)
            sold[lot] += row.quantity
            queue.extend([lot] * row.quantity)
        elif row.is_cancelled_invoice or row.is_negative_quantity:
            for _ in range(min(abs(row.quantity), len(queue))):
                returned[queue.popleft()] += 1
    expected = [
        (*lot, sold[lot], units, sold[lot] - units) for lot, units in returned.items()
    ]
    assert_rows_equal(returns.return_fifo_netting(clean_df), expected)
