"""Jobs that return the full clean layer or the output of a single cleaning step."""

from pyspark.sql import DataFrame, SparkSession

from tillmart.operators import cleaning
from tillmart.sources.tables import invoice_lines
from tillmart.sources.views import publish_views


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned invoice lines used by downstream jobs."""
    return cleaning.clean_transactions(invoice_lines(spark, data_dir))


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cleaned invoice lines as the clean layer, and return them."""
    publish_views(invoice_lines(spark, data_dir), marts=False)
    return spark.table("clean_transactions")


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim descriptions and customer IDs in the raw lines, replacing blanks with null."""
    return cleaning.blank_to_null(invoice_lines(spark, data_dir))


def parse_invoice_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the parsed invoice timestamp, date and month to the raw lines."""
    return cleaning.parse_invoice_time(invoice_lines(spark, data_dir))


def line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add signed revenue to the raw lines."""
    return cleaning.line_revenue(invoice_lines(spark, data_dir))


def quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the four data quality flags to the raw lines."""
    return cleaning.quality_flags(invoice_lines(spark, data_dir))


def valid_sale_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the valid sale flag to the raw lines."""
    return cleaning.valid_sale_flag(invoice_lines(spark, data_dir))


def valid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid sales lines used by all sales metrics."""
    return cleaning.valid_sales(clean_lines(spark, data_dir))


def return_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the cleaned lines to returns and cancellations."""
    return cleaning.return_lines(clean_lines(spark, data_dir))
