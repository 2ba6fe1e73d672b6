from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from tests.comparison import assert_rows_equal
from tests.lines import create_df, line, create_raw_df
from tillmart.functions.numbers import pct
from tillmart.operators.cleaning import CLEAN_COLUMNS, clean_transactions, return_lines

VALID_TIMESTAMPS = {
    "3/7/22 9:05": datetime(2022, 3, 7, 9, 5),
    "03/07/22 09:05": datetime(2022, 3, 7, 9, 5),
    "  3/7/2022 9:5 ": datetime(2022, 3, 7, 9, 5),
    "12/31/69 23:59": datetime(2069, 12, 31, 23, 59),
    "1/1/70 0:00": datetime(1970, 1, 1),
    "1/1/95 0:00": datetime(1995, 1, 1),
    "2/29/00 0:00": datetime(2000, 2, 29),
    "1/5/0010 0:00": datetime(10, 1, 5),
    "3/26/23 2:30": datetime(2023, 3, 26, 2, 30),
}
# Synthetic malformed timestamp strings.
INVALID_TIMESTAMPS = [
    "",
    "2/30/11 8:26",
    "2/29/1900 8:26",
    "13/1/22 8:26",
    "0/1/22 8:26",
    "1/1/22 24:00",
    "1/1/22 8:60",
    "1/1/0000 8:26",
    "1/1/2 8:26",
    "1/1/202 8:26",
    "1/1/22  8:26",
    "1/1/22 8:26:00",
    "1/1/22 8:26\n",
    "\t1/1/22 8:26",
    "1/1/22",
    "2022-01-01 08:26",
    "١/1/22 8:26",
]


def test_parses_invoice_timestamps(clean_of):
    expected = {**VALID_TIMESTAMPS, **dict.fromkeys([*INVALID_TIMESTAMPS, None])}
    clean_df = clean_of([line(time=text) for text in expected])
    assert_rows_equal(
        clean_df.select("invoice_date_text", "invoice_datetime"), expected.items()
    )


def test_strict_mode_raises_on_invalid_date_even_if_column_is_not_selected(spark):
    valid_lines = [line(), line(time=None)]
    assert (
        clean_transactions(create_raw_df(spark, valid_lines), strict=True).count() == 2
    )
    with pytest.raises(
        SparkRuntimeException, match="Unreadable invoice date: '2/30/11 8:26'"
    ):
        clean_transactions(
            create_raw_df(spark, [*valid_lines, line(time="2/30/11 8:26")]), True
        ).count()


@pytest.mark.parametrize("odd", [{"quantity": 0}, {"quantity": None}, {"price": None}])
def test_line_can_be_neither_flagged_nor_valid(clean_of, odd):
    assert_rows_equal(
        clean_of([line(**odd)]).select(*CLEAN_COLUMNS[-5:]), [(0, 0, 0, 0, 0)]
    )


def test_trims_only_spaces_from_description_and_customer_id(clean_of):
    row = clean_of(
        [line(" C1", " a ", " \tMUG ", customer=" \t", country=" UK")]
    ).first()
    assert (row.invoice, row.stock_code, row.country) == (" C1", " a ", " UK")
    assert (row.description, row.customer_id, row.is_valid_sales_row) == (
        "\tMUG",
        "\t",
        1,
    )


def test_negative_quantity_or_cancellation_prefix_marks_return(clean_of):
    lines = [
        line(None, quantity=-1),
        line("c2", quantity=None),
        line(None),
        line(quantity=None),
    ]
    returns_df = return_lines(clean_of(lines))
    assert_rows_equal(
        returns_df.select("invoice", "quantity"), [(None, -1), ("c2", None)]
    )


def test_revenue_is_exact_at_quantity_and_price_type_limits(clean_of):
    row = clean_of([line(quantity=-(2**31), price="99999999.9999")]).first()
    assert row.line_revenue == -(2**31) * Decimal("99999999.9999")


def test_percentages_are_rounded_once(spark):
    cases = [
        (1234496, 10**7, Decimal("12.34")),
        (12344999999999, 10**14, Decimal("12.34")),
        (1, 32, Decimal("3.13")),
        (10**22, 3 * 10**22, Decimal("33.33")),
        (0, 5, 0),
        (1, 0, None),
    ]
    df = create_df(
        spark, [case[:2] for case in cases], "part decimal(33,4), whole decimal(33,4)"
    )
    assert_rows_equal(df.withColumn("share", pct("part", "whole")), cases)
