"""Clean layer: a narrow projection that types and flags raw lines without dropping any."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.functions.columns import pushdown_barrier
from tillmart.functions.dates import invoice_time
from tillmart.functions.lines import (
    to_flag,
    is_cancelled,
    is_return,
    is_valid_sale,
    trim_to_null,
)

CLEAN_COLUMNS = (
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_date_text",
    "invoice_datetime",
    "invoice_date",
    "invoice_month",
    "price",
    "customer_id",
    "country",
    "line_revenue",
    "is_cancelled_invoice",
    "is_negative_quantity",
    "is_zero_or_negative_price",
    "is_missing_customer",
    "is_valid_sales_row",
)


def blank_to_null(
    lines: DataFrame, columns: Sequence[str] = ("description", "customer_id")
) -> DataFrame:
    """Trim the given text columns and replace empty strings with null."""
    return lines.withColumns({name: trim_to_null(name) for name in columns})


def parse_invoice_time(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Add invoice timestamp, date and month columns, which are null if the date cannot be parsed.

    With ``strict``, any query on the result instead raises an error that reports the unparseable
    value. Null input is treated as missing rather than malformed and never raises.
    """
    date_text = F.col("invoice_date_text")
    timestamp = F.col("invoice_datetime")
    parsed = lines.withColumn("invoice_datetime", invoice_time(date_text))
    if strict:
        message = F.format_string("Unreadable invoice date: '%s'", date_text)
        parsed = parsed.filter(
            F.assert_true(date_text.isNull() | timestamp.isNotNull(), message).isNull()
        )
    return _with_day_and_month(parsed)


def line_revenue(lines: DataFrame) -> DataFrame:
    """Add ``line_revenue``, the exact signed quantity times price, or null if either is null."""
    return lines.withColumn("line_revenue", F.col("quantity") * F.col("price"))


def quality_flags(lines: DataFrame) -> DataFrame:
    """Add four 0/1 data quality flags. The flags are not mutually exclusive."""
    return lines.withColumns(
        {
            "is_cancelled_invoice": to_flag(is_cancelled()),
            "is_negative_quantity": to_flag(F.col("quantity") < 0),
            "is_zero_or_negative_price": to_flag(F.col("price") <= 0),
            "is_missing_customer": to_flag(trim_to_null("customer_id").isNull()),
        }
    )


def valid_sale_flag(lines: DataFrame) -> DataFrame:
    """Add a 0/1 flag for valid sales.

    This is not the inverse of the quality flags: a zero quantity or a null price makes a line
    invalid without setting any of them.
    """
    return lines.withColumn("is_valid_sales_row", to_flag(is_valid_sale()))


def clean_transactions(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Clean every raw line. Extra input columns, such as a message id, come first in the output."""
    extra_columns = [name for name in raw.columns if name not in CLEAN_COLUMNS]
    return (
        raw.transform(blank_to_null)
        .transform(parse_invoice_time, strict)
        .transform(line_revenue)
        .transform(quality_flags)
        .transform(valid_sale_flag)
        .select(*extra_columns, *CLEAN_COLUMNS)
    )


def valid_sales(clean: DataFrame) -> DataFrame:
    """Filter to valid sales, the input to every sales measure."""
    return clean.filter(is_valid_sale())


def coded_sales(clean: DataFrame) -> DataFrame:
    """Filter to valid sales with a non-null stock code."""
    return valid_sales(clean).filter(F.col("stock_code").isNotNull())


def dated_sales(clean: DataFrame) -> DataFrame:
    """Filter to valid sales with a successfully parsed invoice date."""
    sales = valid_sales(clean).withColumn(
        "invoice_datetime", pushdown_barrier("invoice_datetime")
    )
    return _with_day_and_month(sales.filter(F.col("invoice_datetime").isNotNull()))


def return_lines(clean: DataFrame) -> DataFrame:
    """Filter to returns, cancellations and write-offs. These never overlap with valid sales."""
    return clean.filter(is_return())


def _with_day_and_month(lines: DataFrame) -> DataFrame:
    invoice_date = F.col("invoice_datetime").cast("date")
    return lines.withColumns(
        {"invoice_date": invoice_date, "invoice_month": F.trunc(invoice_date, "month")}
    )
