"""Test that pair counting minimizes scans and shuffles and keeps task sizes bounded."""

import re
from itertools import combinations

import pytest

from tests.comparison import assert_rows_equal, plan_of
from tests.lines import create_df, line
from tillmart.operators.baskets import cross_sell_top5
from tillmart.scale import pairs
from tillmart.scale.staging import materialize


@pytest.mark.parametrize("max_broadcast_items", [0, 100])
def test_partition_count_scales_with_pair_count(
    spark, monkeypatch, max_broadcast_items
):
    monkeypatch.setattr(
        pairs, "MAX_BROADCAST_ITEMS", max_broadcast_items, raising=False
    )
    monkeypatch.setattr(pairs, "PAIRS_PER_TASK", 6)
    monkeypatch.setattr(pairs, "COMMONEST_ITEMS", 3)
    basket_items = [(basket, item) for basket in range(2) for item in range(12)]
    baskets = pairs.Baskets(
        create_df(spark, basket_items, "basket int, item int"), block_size=5
    )
    counts_df = baskets.frequent_pairs(1)
    partition_counts = re.findall(
        r"hashpartitioning\(basket#\d+, low#\d+, high#\d+, (\d+)", plan_of(counts_df)
    )
    assert set(partition_counts) == {"22"}
    assert_rows_equal(counts_df, [(*pair, 2) for pair in combinations(range(12), 2)])


def test_common_and_rare_pairs_share_one_scan_of_basket_items(spark, monkeypatch):
    monkeypatch.setattr(pairs, "COMMONEST_ITEMS", 3)
    basket_items = [(basket, item) for basket in range(2) for item in range(12)]
    staged_df = materialize(create_df(spark, basket_items, "basket int, item int"))
    counts_df = pairs.Baskets(staged_df, block_size=5).frequent_pairs(1)
    assert_rows_equal(counts_df, [(*pair, 2) for pair in combinations(range(12), 2)])
    executed_plan = plan_of(counts_df).partition("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet \[basket#\d+,item#", executed_plan)) == 1


def test_partition_sizing_aggregates_small_baskets_by_size(spark, monkeypatch):
    monkeypatch.setattr(pairs, "PAIRS_PER_TASK", 6)
    sizes = [9, 7, *[3] * 21]
    basket_items = [
        (basket, item)
        for basket, size in enumerate(sizes)
        for item in range(1, size + 1)
    ]
    baskets = pairs.NumberedBaskets(
        create_df(spark, basket_items, "basket int, item int"), block_size=5
    )
    assert_rows_equal(baskets.sizes, [(0, 9, 1), (1, 7, 1), (None, 3, 21)])
    plan = plan_of(baskets.pair_counts(set_aside=baskets.largest(1)))
    assert re.findall(r"hashpartitioning\(second#\d+, (\d+)", plan) == ["14"]


def test_cross_sell_ignores_duplicates_nulls_and_returns(clean_of):
    sales = [line("1", "A"), line("1", "B"), line("2", "A"), line("3", "ALONE")]
    null_key_lines = [
        line("1", None),
        line(None, "A"),
        line(None, "B"),
        line("2", "B", customer=None),
    ]
    returns = [line("C4", "A"), line("C4", "B")]
    result_df = cross_sell_top5(clean_of([*sales, *sales, *null_key_lines, *returns]))
    assert_rows_equal(result_df, [("A", 1, "B", 1, 50), ("B", 1, "A", 1, 100)])
    assert_rows_equal(cross_sell_top5(clean_of([])), [])
