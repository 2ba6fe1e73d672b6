"""Jobs that aggregate revenue over time and across countries."""

from pyspark.sql import DataFrame, SparkSession

from tillmart.operators import revenue
from tillmart.plans.cleaning import clean_lines


def monthly_revenue_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, orders and returns by month."""
    return revenue.monthly_revenue_returns(clean_lines(spark, data_dir))


def like_for_like_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year growth, adjusted for a partial final month."""
    return revenue.like_for_like_monthly_growth(clean_lines(spark, data_dir))


def monthly_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top 20 products by revenue, with their rank in the previous month."""
    return revenue.monthly_top_products(clean_lines(spark, data_dir))


def country_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each country's revenue concentration by product and by customer."""
    return revenue.country_revenue_concentration(clean_lines(spark, data_dir))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, orders and customers over a cube of month, country and segment."""
    return revenue.revenue_cube(clean_lines(spark, data_dir))
