"""Invoice line classification rules shared by every job.

The predicates apply to both raw and cleaned lines. They are simple comparisons on stored columns,
so filters that use them are pushed down to the Parquet scan.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces (U+0020 only), returning null if the result is empty."""
    return F.when(F.trim(text) != "", F.trim(text))


def is_cancelled() -> Column:
    """Check whether the untrimmed invoice number starts with the cancellation prefix."""
    return F.col("invoice").startswith("C") | F.col("invoice").startswith("c")


def is_valid_sale() -> Column:
    """Check for a non-cancelled line with a customer ID and a positive quantity and price."""
    return (
        ~is_cancelled()
        & (F.col("quantity") > 0)
        & (F.col("price") > 0)
        & (F.trim("customer_id") != "")
    )


def is_return() -> Column:
    """Check whether the line is a return or write-off, regardless of price or customer."""
    return (F.col("quantity") < 0) | is_cancelled()


def units() -> Column:
    """Return the absolute quantity as a bigint, since ``abs`` overflows on the minimum int."""
    return F.abs(F.col("quantity").cast("bigint"))


def to_flag(condition: Column) -> Column:
    """Return 1 if the condition is true and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)
