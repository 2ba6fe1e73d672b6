"""Tests for publishing the clean transactions and marts as views."""

import pytest
from tests.comparison import assert_rows_equal
from tests.lines import line, create_raw_df, write_parquet
from tillmart.operators.cleaning import clean_transactions
from tillmart.operators.marts import build_marts
from tillmart.plans import publishing, refresh
from tillmart.plans.cleaning import clean_lines
from tillmart.scale.staging import materialize
from tillmart.schema import RAW_SCHEMA
from tillmart.sources import views


@pytest.fixture(scope="module")
def marts(spark, messy):
    mart_dfs = build_marts(clean_lines(spark, messy))
    return {name: materialize(df) for name, df in mart_dfs.items()}


def test_published_views_match_marts(spark, messy, marts):
    view_metadata = {
        row.view_name: tuple(row)
        for row in publishing.publish_views(spark, messy).collect()
    }
    clean_df = clean_lines(spark, messy)
    assert view_metadata == {
        "clean_transactions": (
            "clean",
            "clean_transactions",
            clean_df.count(),
            clean_df.columns,
        ),
        **{name: ("mart", name, df.count(), df.columns) for name, df in marts.items()},
    }
    assert_rows_equal(spark.table("clean.transactions"), clean_df.collect())
    for name, df in marts.items():
        assert spark.table(f"mart.{name}").dtypes == df.dtypes
        assert_rows_equal(spark.sql(f"SELECT * FROM mart.{name}"), df.collect())


def test_strict_views_raise_on_unparseable_date(spark):
    views.publish_views(
        create_raw_df(spark, [line(time="soon")]), strict=True, marts=False
    )
    with pytest.raises(Exception, match="Unreadable invoice date: 'soon'"):
        spark.table("clean_transactions").collect()


def test_views_are_lazy_and_reflect_raw_table_updates(spark, tmp_path):
    write_parquet(tmp_path / "1.parquet", [line(customer="a")], RAW_SCHEMA)
    jobs_before = spark.sparkContext.statusTracker().getJobIdsForGroup()
    views.publish_views(spark.read.schema(RAW_SCHEMA).parquet(str(tmp_path)))
    assert set(spark.sparkContext.statusTracker().getJobIdsForGroup()) <= set(
        jobs_before
    )

    write_parquet(tmp_path / "2.parquet", [line(code="B", customer="b")], RAW_SCHEMA)
    spark.sql("REFRESH TABLE raw_invoice_lines")
    assert_rows_equal(
        spark.sql("SELECT rfm_score FROM mart_rfm_customers"), [("111",), ("222",)]
    )
    assert spark.table("mart_product_pairs").count() == 1
