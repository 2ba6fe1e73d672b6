"""Test large-table code paths on small inputs by lowering the task size limits."""

import re

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql, assert_rows_equal, plan_of
from tests.lines import create_df
from tests.test_jobs_against_sql import JOBS, get_job_sql
from tillmart.scale import graphs, joins, pairs, partitions


@pytest.fixture
def tiny_tasks(monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 60)
    monkeypatch.setattr(pairs, "COMMONEST_ITEMS", 3)


def shuffle_keys(*dfs) -> list[tuple[str, ...]]:
    """Return the hash partitioning columns of each shuffle in the query plans."""
    matches = re.findall(
        r"Exchange hashpartitioning\((.*)\)", "\n".join(map(plan_of, dfs))
    )
    return [tuple(re.findall(r"(\w+)#", keys)) for keys in matches]


def is_repartitioned_by(key: str, *dfs) -> bool:
    """Return whether any plan repartitions by ``key`` with an explicit partition count."""
    pattern = rf"Exchange hashpartitioning\({key}#.*REPARTITION_BY_NUM"
    return any(re.search(pattern, plan_of(df)) for df in dfs)


def test_summarize_by_scales_partitions_and_preserves_hot_and_null_keys(
    spark, tiny_tasks
):
    keys = [*[(None,)] * 300, *[(-1,)] * 200, *[(key,) for key in range(700)]]
    keys_df = create_df(spark, keys, "key int")
    counts_df = partitions.summarize_by(
        keys_df, "key", lambda df: df.groupBy("key").count()
    )
    assert_rows_equal(
        counts_df, [(None, 300), (-1, 200), *[(key, 1) for key in range(700)]]
    )
    assert (
        max(
            size
            for _, size in counts_df.groupBy(F.spark_partition_id()).count().collect()
        )
        <= 60
    )


def test_frequent_pairs_counts_pairs_across_basket_blocks(spark, tiny_tasks):
    basket_items = [(size, item) for size in (12, 17) for item in range(size)]
    baskets = pairs.Baskets(
        create_df(spark, basket_items, "basket int, item int"), block_size=5
    )
    expected = [
        (low, high, 1 + (high < 12)) for high in range(17) for low in range(high)
    ]
    assert_rows_equal(baskets.frequent_pairs(1), expected)


def test_pagerank_iterations_do_not_shuffle_edges(spark, as_on_a_cluster, written):
    edges_df = create_df(spark, [(1, 2, 1), (2, 3, 5)], "first int, second int, w int")
    assert sum(
        row.rank for row in graphs.pagerank(edges_df, "w").collect()
    ) == pytest.approx(1)
    iteration_plans = [plan_of(df) for df in written if "effect" in df.columns]
    assert iteration_plans and all(
        "BroadcastHashJoin [source" in plan for plan in iteration_plans
    )


def test_recommendation_scores_are_aggregated_within_customer_partitions(
    spark, messy, as_on_a_cluster
):
    keys = shuffle_keys(JOBS["product_recommendations"](spark, messy))
    assert ("customer_id",) in keys and ("customer_id", "item") not in keys


@pytest.mark.parametrize("how", ["left", "left_semi"])
@pytest.mark.parametrize("words", [1, 1000])
def test_sparse_join_is_exact_regardless_of_filter_saturation(
    spark, as_on_a_cluster, monkeypatch, how, words
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    left_df = create_df(
        spark, [(n, n % 200 or None) for n in range(400)], "id int, key int"
    )
    right_df = create_df(
        spark, [(n * 9 or None, n) for n in range(30)], "key int, value int"
    )
    expected = left_df.join(right_df, "key", how).collect()
    assert_rows_equal(joins.join_sparse(left_df, right_df, ["key"], how), expected)


def test_unreturned_purchases_bypass_join(spark, messy, as_on_a_cluster, written):
    JOBS["return_propensity"](spark, messy)
    (labeled_df,) = [df for df in written if {"invoice", "returned"} <= set(df.columns)]
    assert re.search(r"BroadcastHashJoin .*LeftAnti", plan_of(labeled_df))


def test_duplicate_lines_are_counted_in_bounded_partitions(spark, messy, tiny_tasks):
    result = JOBS["duplicate_lines_report"](spark, messy)
    assert is_repartitioned_by("invoice", result)
    assert assert_matches_sql(result, get_job_sql("duplicate_lines_report"), messy) > 0


def test_baselines_are_computed_and_joined_in_bounded_partitions(
    spark, messy, as_on_a_cluster, written, monkeypatch
):
    def score_invoices():
        return JOBS["unusual_invoice_detection"](spark, messy).select(
            "invoice", "sales_revenue"
        )

    expected = score_invoices().collect()
    written.clear()
    for module in (joins, partitions):
        monkeypatch.setattr(module, "ROWS_PER_TASK", 200)
    assert_rows_equal(score_invoices(), expected)
    baselines = [df for df in written if "price_norm" in df.columns]
    assert is_repartitioned_by("product", baselines[0]) and is_repartitioned_by(
        "customer", baselines[1]
    )
    assert is_repartitioned_by("customer", written[-1])


def test_unrevised_invoice_lines_bypass_merge(spark, messy, as_on_a_cluster):
    result = JOBS["merge_invoice_revisions"](spark, messy)
    assert re.search(r"BroadcastHashJoin .*LeftAnti", plan_of(result))
    assert assert_matches_sql(result, get_job_sql("merge_invoice_revisions"), messy) > 0


def test_invoice_summary_aggregates_without_expand(spark, messy, tiny_tasks):
    result = JOBS["invoice_summary"](spark, messy)
    assert is_repartitioned_by("invoice", result) and "Expand" not in plan_of(result)
    assert assert_matches_sql(result, get_job_sql("invoice_summary"), messy) > 0
