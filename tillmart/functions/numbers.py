"""Exact arithmetic on monetary amounts and percentages."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillmart.functions.columns import to_column
from tillmart.schema import MONEY, PERCENT, ROUNDED_MONEY


def to_money(amount: Column | str) -> Column:
    """Cast an amount to ``MONEY``, the output type of all unrounded totals."""
    return to_column(amount).cast(MONEY)


def to_money_or_zero(amount: Column | str) -> Column:
    """Cast an amount with :func:`to_money`, replacing null (such as an empty sum) with 0."""
    return to_money(F.coalesce(amount, F.lit(0)))


def round_money(amount: Column | str) -> Column:
    """Round an amount half up to two decimal places."""
    return F.round(amount, 2).cast(ROUNDED_MONEY)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the exact integer quotient as a bigint."""
    return F.call_function("div", dividend, F.lit(divisor))


def bit_mask(position: Column) -> Column:
    """Return a bigint with only the bit at ``position`` (0 to 63) set."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position.cast("int"))


def pct(part: Column | str, total: Column | str) -> Column:
    """Return ``100 * part / total`` rounded half up to two decimals, or null if ``total`` is 0.

    Spark keeps six decimal places when dividing two revenue totals, and rounding again turns
    12.344996 into 12.35. Computing in integer hundredths avoids this double rounding. Both operands
    must be non-negative.
    """
    part, total = to_money(part), to_money(total)
    hundredths = integer_divide(part * 20000 + total, total * 2)
    return F.when(total != 0, hundredths * Decimal("0.01")).cast(PERCENT)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as an unrounded double, or null on division by zero."""
    return F.try_divide(
        to_column(numerator).cast("double"), to_column(denominator).cast("double")
    )


def meets_share_threshold(
    part: Column | str, total: Column | str, threshold_pct: int
) -> Column:
    """Check whether ``part`` is at least ``threshold_pct`` percent of ``total``, without dividing."""
    return to_column(part) * 100 >= to_column(total) * threshold_pct


def tile(row_number: Column | str, row_count: Column | str, num_buckets: int) -> Column:
    """Return the 1-based quantile bucket for a 1-based ``row_number`` among ``row_count`` rows.

    As with ``ntile``, the first ``row_count mod num_buckets`` buckets each hold one extra row.
    """
    row_number = to_column(row_number)
    row_count = to_column(row_count)
    bucket = F.lit(1)
    for i in range(1, num_buckets):
        upper_bound = integer_divide(row_count, num_buckets) * i + F.least(
            row_count % num_buckets, F.lit(i)
        )
        bucket += (row_number > upper_bound).cast("int")
    return bucket
