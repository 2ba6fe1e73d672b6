"""Test that marts built together share invoice line scans without changing their results."""

import re

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal, plan_of
from tests.lines import create_df
from tillmart.operators.marts import MAIN_MARTS, build_marts
from tillmart.plans.publishing import export_marts_csv
from tillmart.scale import partitions


def test_main_marts_scan_invoice_lines_three_times(spark, messy, written, monkeypatch):
    fetched, df_class = [], type(spark.range(0))
    original_first = df_class.first
    monkeypatch.setattr(
        df_class, "first", lambda df: fetched.append(df) or original_first(df)
    )
    export_marts_csv(spark, messy)
    plans = "".join(plan_of(df) for df in [*written, *fetched])
    assert len(re.findall(r"FileScan parquet \[invoice#\S*,price#", plans)) == 3


def test_empty_input_produces_empty_marts(clean_of):
    assert all(
        mart.isEmpty() for mart in build_marts(clean_of([]), MAIN_MARTS).values()
    )


@pytest.mark.parametrize("counts", [[], [(1, 40), (1, 40), (None, 70), (9, 1)]])
def test_precomputed_counts_avoid_scan_without_changing_results(
    spark, monkeypatch, counts
):
    def count_by_key(input_df):
        counts_df = create_df(spark, counts, "key int, count bigint")
        return partitions.summarize_by(
            input_df, "key", lambda df: df.groupBy("key").count(), counts_df
        )

    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 60)
    keys_df = create_df(spark, [(1,), (1,), (2,), (None,)], "key int")
    count_by_key(keys_df.filter(F.raise_error("read too early").isNull()))
    assert_rows_equal(count_by_key(keys_df), [(1, 2), (2, 1), (None, 1)])
