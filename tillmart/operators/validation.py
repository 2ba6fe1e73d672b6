"""Data quality checks to review after every load, before using the marts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.functions.numbers import round_money
from tillmart.operators.cleaning import valid_sales

# Maps each status count to the flag column it sums.
STATUS_FLAGS = {
    "valid_sales_rows": "is_valid_sales_row",
    "missing_customer_rows": "is_missing_customer",
    "cancelled_invoice_rows": "is_cancelled_invoice",
    "negative_quantity_rows": "is_negative_quantity",
    "zero_or_negative_price_rows": "is_zero_or_negative_price",
}

# Maps each distinct count to its source column.
ENTITIES = {
    "unique_customers": "customer_id",
    "unique_invoices": "invoice",
    "unique_products": "stock_code",
    "unique_countries": "country",
}

# Maps each check to its columns in the validation report.
REPORT_PARTS = {
    "raw_row_count": ["total_raw_rows"],
    "row_status_counts": ["total_rows", *STATUS_FLAGS],
    "date_range": ["first_invoice_date", "last_invoice_date"],
    "entity_counts": [*ENTITIES],
}


def raw_row_count(raw_df: DataFrame) -> DataFrame:
    """Count the loaded raw lines."""
    return raw_df.agg(F.count("*").alias("total_raw_rows"))


def row_status_counts(clean_df: DataFrame) -> DataFrame:
    """Count the lines with each flag set. Flag counts are null for empty input."""
    return clean_df.agg(*_status_totals())


def date_range(clean_df: DataFrame) -> DataFrame:
    """Return the earliest and latest invoice dates across all lines, including invalid ones."""
    return clean_df.agg(*_date_range())


def entity_counts(clean_df: DataFrame) -> DataFrame:
    """Return exact distinct counts of customers, invoices, products and countries in valid sales."""
    distinct_counts = [
        F.count_distinct(column).alias(name) for name, column in ENTITIES.items()
    ]
    return valid_sales(clean_df).agg(*distinct_counts)


def revenue_by_country(clean_df: DataFrame) -> DataFrame:
    """Compute valid sales revenue and order count per country, highest revenue first.

    Rows are shuffled by both country and invoice, which reduces skew from the domestic market.
    """
    return (
        valid_sales(clean_df)
        .groupBy("country")
        .agg(
            round_money(F.sum("line_revenue")).alias("total_revenue"),
            F.count_distinct("invoice").alias("total_orders"),
        )
        .orderBy(F.desc("total_revenue"), "country")
    )


def validation_report(clean_df: DataFrame) -> DataFrame:
    """Combine the four single-row checks into one row, using two scans.

    Cleaning drops no rows, so the raw row count can be taken from ``clean_df``.
    """
    counts_struct = entity_counts(clean_df).select(F.struct(*ENTITIES)).scalar()
    return (
        clean_df.agg(
            F.count("*").alias("total_raw_rows"), *_status_totals(), *_date_range()
        )
        .withColumn("counts", counts_struct)
        .select("*", "counts.*")
        .drop("counts")
    )


def _status_totals() -> list[Column]:
    flag_totals = [F.sum(flag).alias(name) for name, flag in STATUS_FLAGS.items()]
    return [F.count("*").alias("total_rows"), *flag_totals]


def _date_range() -> list[Column]:
    return [
        F.min("invoice_date").alias("first_invoice_date"),
        F.max("invoice_date").alias("last_invoice_date"),
    ]
