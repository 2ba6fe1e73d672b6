"""Jobs that attribute returns to customers and purchases."""

from pyspark.sql import DataFrame, SparkSession

from tillmart.operators import returns
from tillmart.plans.cleaning import clean_lines


def return_sale_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to the customer's latest purchase of that product as of the return time."""
    return returns.return_sale_matching(clean_lines(spark, data_dir))


def return_fifo_netting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net returned units against purchases in FIFO order and return the affected purchases."""
    return returns.return_fifo_netting(clean_lines(spark, data_dir))


def customer_net_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by gross revenue and by revenue net of returns."""
    return returns.customer_net_value(clean_lines(spark, data_dir))
