"""Test that every job with a SQL equivalent returns the same columns, types and rows as DuckDB."""

import importlib
import importlib.util

import pytest

from tests.comparison import assert_matches_sql
from tillmart.cli import discover_jobs
from tillmart.operators.marts import ALL_MARTS

JOBS = discover_jobs()


def get_job_sql(name: str) -> str | None:
    module = f"{JOBS[name].__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), f"{name.upper()}_SQL", None)


WITH_SQL = [name for name in JOBS if get_job_sql(name)]
CORE_JOBS = [
    "clean_transactions",
    "validation_report",
    "revenue_by_country",
    *ALL_MARTS,
]
JOBS_WITH_LOOKUPS = [
    "merge_invoice_revisions",
    "return_sale_matching",
    "revenue_cube",
]
BASKET_JOBS = [
    name
    for name in WITH_SQL
    if JOBS[name].__module__.endswith("baskets") and name not in ALL_MARTS
]


@pytest.mark.parametrize("name", WITH_SQL)
def test_job_matches_sql_on_messy_tables(spark, messy, name):
    row_count = assert_matches_sql(JOBS[name](spark, messy), get_job_sql(name), messy)
    assert row_count > 0, "the tables give this job nothing to get wrong"
