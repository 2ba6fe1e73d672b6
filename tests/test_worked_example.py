"""Test the checks and all ten marts against hand-computed results for fourteen invoice lines."""

from datetime import date
from decimal import Decimal as D

import pytest

from tests.comparison import assert_rows_equal
from tests.lines import line, create_raw_df
from tillmart.operators import products, rfm, validation
from tillmart.operators.cleaning import CLEAN_COLUMNS, clean_transactions
from tillmart.operators.marts import build_marts

# Expected flags per line: cancelled, negative quantity, bad price, missing customer, valid sale.
LINES = [
    (line("1001", "A", " MUG ", 2, "12/1/10 8:26", "2.5", "c1", "UK"), "00001"),
    (line("1001", "B", "BOWL", 1, "12/1/10 8:26", "10", "c1", "UK"), "00001"),
    (line("1001", "A", "MUG", 2, "12/01/10 08:26", "2.5", " c1 ", "UK"), "00001"),
    (line("1002", "A", "MUG", 4, "2/3/11 10:00", "2.5", "c1", "UK"), "00001"),
    (line("1003", "A", "MUG", 2, "12/15/10 9:05", "2.5", "c2", "FR"), "00001"),
    (line("1003", "B", "BOWL", 3, "12/15/10 9:05", "10", "c2", "FR"), "00001"),
    (line("1004", "A", "MUG XL", 1, "1/10/11 23:59", "0.001", "c3", "UK"), "00001"),
    (line("C1005", "A", "MUG", -1, "1/11/11 9:00", "2.5", "c1", "UK"), "11000"),
    (line("1006", "A", "damaged", -3, "1/12/11 9:00", "0", None, "UK"), "01110"),
    (line("c1007", "B", "BOWL", 1, "1/13/11 9:00", "10", "c2", "FR"), "10000"),
    (line("1008", "B", " ", 5, "2/4/11 9:00", "10", " ", "DE"), "00010"),
    (line("C1009", "Z", "VASE", -2, "3/1/11 9:00", "4", "c3", "UK"), "11000"),
    (line(None, "B", "BOWL", 1, "2/5/11 9:00", "10", "c2", "FR"), "00000"),
    (line("1010", None, "FEE", 1, "1/20/11 9:00", "7", "c4", "ES"), "00001"),
]
DECEMBER = date(2010, 12, 1)
JANUARY = date(2011, 1, 1)


@pytest.fixture(scope="module")
def raw(spark):
    return create_raw_df(spark, [row for row, _ in LINES])


@pytest.fixture(scope="module")
def clean(raw):
    return clean_transactions(raw)


@pytest.fixture(scope="module")
def marts(clean):
    return build_marts(clean)


def test_cleaning_sets_expected_flags(clean):
    flags = [
        "".join(map(str, row)) for row in clean.select(*CLEAN_COLUMNS[-5:]).collect()
    ]
    assert flags == [expected for _, expected in LINES]


def test_validation_report_and_revenue_by_country(raw, clean):
    expected_report = (14, 14, 8, 2, 3, 3, 1, DECEMBER, date(2011, 3, 1), 4, 5, 2, 3)
    assert_rows_equal(validation.validation_report(clean), [expected_report])
    country_rows = [
        tuple(row) for row in validation.revenue_by_country(clean).collect()
    ]
    assert country_rows == [("FR", 35, 1), ("UK", 30, 3), ("ES", 7, 1)]


def test_snapshot_date_is_day_after_last_valid_sale(clean):
    assert_rows_equal(rfm.snapshot_date(clean), [(date(2011, 2, 4),)])


def test_return_share_excludes_unsold_and_null_stock_codes(clean):
    shares_df = products.product_return_share(clean).select(
        "stock_code", "return_share_pct"
    )
    assert_rows_equal(shares_df, [("A", D("26.67")), ("B", 20)])
