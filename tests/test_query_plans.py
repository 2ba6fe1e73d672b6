"""Tests for the physical plan properties that the marts rely on to scale."""

import re

import pytest

from tests.comparison import plan_of
from tillmart.cli import discover_jobs
from tillmart.operators import cleaning, products
from tillmart.operators.marts import ALL_MARTS
from tillmart.plans.cleaning import clean_lines
from tillmart.scale.ordering import top_rows_per_group
from tillmart.sources.tables import invoice_lines
from tillmart.sources.views import publish_views


@pytest.fixture(scope="module")
def clean(spark, small_tables):
    return clean_lines(spark, small_tables)


def assert_plan_scales(plan: str) -> None:
    assert not re.search(
        "Python|InPandas|InArrow|CartesianProduct|NestedLoopJoin", plan
    )
    single_partition_sort_keys = re.findall(
        r"Sort \[(\w+).*\n.*Exchange SinglePartition", plan
    )
    assert set(single_partition_sort_keys) <= {
        "_range"
    }, "only the bounded table of ranges may be"


def test_mart_view_plans_avoid_unscalable_operators(spark, small_tables):
    publish_views(invoice_lines(spark, small_tables))
    for name in ALL_MARTS:
        assert_plan_scales(plan_of(spark.table(f"mart_{name}")))


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("validation_report", 2),
    ],
)
def test_jobs_avoid_redundant_invoice_line_scans(
    spark, small_tables, written, name, scans
):
    plans = [
        plan_of(df) for df in [discover_jobs()[name](spark, small_tables), *written]
    ]
    assert (
        len(re.findall(r"FileScan parquet \[invoice#\S*,price#", "".join(plans)))
        == scans
    )


def test_sales_scan_uses_predicate_pushdown_and_column_pruning(clean):
    plan = plan_of(products.product_revenue(clean), "formatted")
    pushed_filters = re.search("PushedFilters: .*", plan).group()
    assert (
        "GreaterThan(quantity,0)" in pushed_filters
        and "GreaterThan(price,0" in pushed_filters
    )
    scanned_columns = re.findall(r"(\w+):", re.search("struct<.*", plan).group())
    assert scanned_columns == [
        "invoice",
        "stock_code",
        "quantity",
        "price",
        "customer_id",
    ]


def test_date_filter_does_not_duplicate_parsing(clean):
    dated_df = cleaning.dated_sales(clean)
    valid_df = cleaning.valid_sales(clean)
    assert plan_of(dated_df).count("regexp_replace") == plan_of(valid_df).count(
        "regexp_replace"
    )


def test_top_rows_per_group_applies_limit_before_shuffle(clean):
    plan = plan_of(top_rows_per_group(clean, ["country"], ["price"], 5, "rank"))
    assert re.search(
        r"Exchange hashpartitioning\(country.*\n.*WindowGroupLimit.*Partial", plan
    )
