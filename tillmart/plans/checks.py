"""Jobs for load validation, auditing and mart reconciliation."""

from pyspark.sql import DataFrame, SparkSession

from tillmart.operators import audit, validation
from tillmart.operators.marts import build_marts
from tillmart.plans.cleaning import clean_lines
from tillmart.sources.tables import invoice_lines


def raw_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in the raw table."""
    return validation.raw_row_count(invoice_lines(spark, data_dir))


def row_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid sales lines and the lines with each quality flag set."""
    return validation.row_status_counts(clean_lines(spark, data_dir))


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest invoice dates."""
    return validation.date_range(clean_lines(spark, data_dir))


def entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct customers, invoices, products and countries with a valid sale."""
    return validation.entity_counts(clean_lines(spark, data_dir))


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute valid sales revenue and order count per country, highest revenue first."""
    return validation.revenue_by_country(clean_lines(spark, data_dir))


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, flag totals, date range and distinct counts in one row."""
    return validation.validation_report(clean_lines(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column for nulls, blanks, padding, distinct values and maximum length."""
    return audit.raw_column_profile(invoice_lines(spark, data_dir))


def duplicate_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact duplicate lines and the surplus revenue they add."""
    return audit.duplicate_lines_report(invoice_lines(spark, data_dir))


def excluded_revenue_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the lines and revenue excluded from sales metrics by month and reason."""
    return audit.excluded_revenue_breakdown(clean_lines(spark, data_dir))


def invoice_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per invoice, flagging invoices with inconsistent lines."""
    return audit.invoice_summary(clean_lines(spark, data_dir))


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile totals across the marts."""
    marts = build_marts(clean_lines(spark, data_dir), audit.RECONCILED_MARTS)
    return audit.mart_reconciliation(marts)
