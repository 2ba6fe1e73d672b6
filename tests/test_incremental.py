from datetime import date, datetime

import pytest

from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.lines import create_df, line
from tillmart.incremental.monthly import MonthlyMart
from tillmart.plans import updates, updates_sql
from tillmart.schema import FEED_SCHEMA

NOW = datetime(2024, 1, 1)


def last_commit_values(table, column):
    return table.written_by(table.commits()[-1:]).select(column).distinct()


def test_batch_rewrites_only_affected_months_and_counts_orders_once(
    spark, clean_of, tmp_path, stopped_before_commit
):
    mart = MonthlyMart(spark, str(tmp_path))
    mart.seed(
        clean_of([line("1", price="1"), line("2", time="2/1/23 9:00", price="1")])
    )
    late = (1, NOW, *line("1", price="1"))
    undated = (2, NOW, *line("3", time=None, price="1"))
    first_batch = create_df(spark, [late, late, undated], FEED_SCHEMA)
    with stopped_before_commit("months"):
        mart.apply(first_batch, "first")
    mart.apply(first_batch, "first")
    mart.apply(first_batch, "first")
    assert_rows_equal(
        last_commit_values(mart.months, "invoice_month"), [(date(2023, 1, 1),), (None,)]
    )

    mart.apply(create_df(spark, [late, undated, (3, *late[1:])], FEED_SCHEMA), "second")
    mart.apply(create_df(spark, [], FEED_SCHEMA), "empty")
    metrics_df = mart.read().select(
        "invoice_month_label", "sales_revenue", "sales_orders"
    )
    assert_rows_equal(metrics_df, [("2023-01", 3, 1), ("2023-02", 1, 1), (None, 1, 1)])


def test_compaction_does_not_rewrite_unaffected_months(spark, clean_of, tmp_path):
    def list_february_files():
        return [
            path for path in mart.ledger.read().inputFiles() if "2023-02-01" in path
        ]

    mart = MonthlyMart(spark, str(tmp_path))
    mart.ledger.fold_after = mart.months.fold_after = 2
    mart.seed(
        clean_of([line("1", price="1"), line("2", time="2/1/23 9:00", price="1")])
    )
    files_before = list_february_files()
    for batch_id in range(4):
        mart.apply(
            create_df(spark, [(batch_id, NOW, *line(price="1"))], FEED_SCHEMA),
            f"batch-{batch_id}",
        )
    assert [commit.level for commit in mart.ledger.commits()] == [0, 2]
    assert list_february_files() == files_before != []
    assert_rows_equal(
        last_commit_values(mart.months, "invoice_month_label"), [("2023-01",)]
    )
    metrics_df = mart.read().select("invoice_month_label", "sales_revenue")
    assert_rows_equal(metrics_df, [("2023-01", 5), ("2023-02", 1)])


def test_interrupted_rfm_refresh_can_be_rerun(
    spark, messy, tmp_path, stopped_before_commit
):
    with stopped_before_commit("customer_totals"):
        updates.incremental_rfm_refresh(spark, messy, str(tmp_path))
    for _ in range(2):
        result = updates.incremental_rfm_refresh(spark, messy, str(tmp_path))
        assert_matches_sql(result, updates_sql.INCREMENTAL_RFM_REFRESH_SQL, messy)
