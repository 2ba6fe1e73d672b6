"""Jobs that train a model on the invoice lines and return its results."""

from pyspark.sql import DataFrame, SparkSession

from tillmart.models import (
    anomalies,
    categories,
    clusters,
    customers,
    demand,
    recommendations,
    returns,
)
from tillmart.plans.cleaning import clean_lines


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five clusters for comparison with the rule-based segments."""
    return clusters.customer_clusters(clean_lines(spark, data_dir))


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's 90-day churn probability, holding out the last 90 days."""
    return customers.churn_prediction(clean_lines(spark, data_dir))


def customer_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each customer's 90-day spend, holding out the last 90 days."""
    return customers.customer_value_forecast(clean_lines(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products each customer has not purchased, holding out the last 90 days."""
    return recommendations.product_recommendations(clean_lines(spark, data_dir))


def return_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recent purchase's 30-day return probability, alongside the actual outcome."""
    return returns.return_propensity(clean_lines(spark, data_dir))


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual units per product for the last three complete months."""
    return demand.product_demand_forecast(clean_lines(spark, data_dir))


def product_category_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and returns by categories learned from descriptions and baskets."""
    return categories.product_category_discovery(clean_lines(spark, data_dir))


def unusual_invoice_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sales invoices by their deviation from product and customer baselines."""
    return anomalies.unusual_invoice_detection(clean_lines(spark, data_dir))
