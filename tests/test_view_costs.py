"""Tests that the views minimize the number and width of rows in expensive operations."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from tests.comparison import assert_rows_equal, plan_of
from tests.lines import line, create_raw_df, write_parquet
from tillmart.schema import RAW_SCHEMA
from tillmart.sources import view_definitions
from tillmart.sources.tables import invoice_lines
from tillmart.sources.views import publish_views


def test_product_pairs_view_is_exact_without_invoice_self_join(spark, monkeypatch):
    monkeypatch.setattr(view_definitions, "BLOCK_SIZE", 4)
    monkeypatch.setattr(view_definitions, "FILTER_SLOTS", 64, raising=False)
    rng = random.Random(0)
    products = [(f"P{code:02}", name) for code in range(90) for name in ("MUG", "CUP")]
    weights = [1 / rank for rank in range(1, len(products) + 1)]
    invoices = [
        rng.choices(products, weights, k=rng.randint(1, 25)) for _ in range(300)
    ]
    lines = [
        line(str(n), *product)
        for n, basket in enumerate(invoices)
        for product in basket
    ]
    pairs = (
        pair for basket in invoices for pair in combinations(sorted(set(basket)), 2)
    )
    counts = Counter((*left, *right) for left, right in pairs if left[0] != right[0])
    top_counts = sorted(counts.values(), reverse=True)[:100]
    expected = [
        (*pair, n, top_counts.index(n) + 1)
        for pair, n in counts.items()
        if n in top_counts
    ]

    publish_views(create_raw_df(spark, lines))
    view_df = spark.table("mart_product_pairs")
    assert not re.search(r"Join \[invoice#", plan_of(view_df))
    assert_rows_equal(view_df, expected)


@pytest.mark.parametrize("name", ["monthly_revenue_returns"])
def test_dates_are_parsed_per_invoice_and_not_per_line(spark, messy, name):
    publish_views(invoice_lines(spark, messy))
    plan = plan_of(spark.table(f"mart_{name}"))
    assert re.search(r"HashAggregate\(keys=\[[^\]]*invoice_date_text#", plan)
    assert "regexp_replace" not in plan.rpartition("HashAggregate")[2]


@pytest.fixture(scope="module")
def close_race(tmp_path_factory):
    """Write synthetic products with 15 to 44 orders, tied return shares, duplicates and nulls."""
    sales = [
        line(f"{code}-{order}", f"P{code}", f"MUG {order % 3}", quantity=5, price="9")
        for code in range(120)
        for order in range(15 + code % 30)
    ]
    returns = [
        line(f"C{code}", f"P{code}", quantity=-(15 + code % 30) * (1 + code % 7))
        for code in range(120)
    ]
    edge_cases = [
        *[line(str(order), None, quantity=99, price="99") for order in range(40)],
        line("C1", None, quantity=-9999),
        line(None, "P6", quantity=-3),
        line("C2", "P13", None, quantity=None, price=None),
        line("3", "P20", "ZZZ", customer=None),
    ]
    data_dir = tmp_path_factory.mktemp("close_race")
    write_parquet(
        data_dir / "invoice_lines.parquet",
        [*sales, *sales, *returns, *edge_cases],
        RAW_SCHEMA,
    )
    return str(data_dir)


def test_return_risk_view_includes_product_at_min_order_threshold(spark):
    product_counts = {"SURE": (200, 900), "JUST": (20, 1), "FEW": (19, 900)}
    lines = [
        line("C1", code, quantity=-returned)
        for code, (_, returned) in product_counts.items()
    ]
    for code, (orders, _) in product_counts.items():
        lines += [
            line(str(order), code, quantity=5, price="9") for order in range(orders)
        ] * 2
    publish_views(create_raw_df(spark, lines))
    view_df = spark.table("mart_product_return_risk_top20")
    assert_rows_equal(
        view_df.select("stock_code", "sales_orders"), [("SURE", 200), ("JUST", 20)]
    )
