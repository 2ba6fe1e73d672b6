"""Approximate aggregation jobs that accept a bounded error to reduce shuffling and sorting."""

from pyspark.sql import DataFrame, SparkSession

from tillmart.operators import estimates
from tillmart.plans.cleaning import clean_lines
from tillmart.scale.staging import scratch_folder
from tillmart.sources.stored_table import StoredTable


def approx_entity_counts(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Persist compact monthly sketches and use them to estimate distinct counts per period."""
    sketches_df = estimates.monthly_entity_sketches(clean_lines(spark, data_dir))
    folder = output_folder or scratch_folder(spark, "sketches")
    table = StoredTable(spark, f"{folder}/monthly_sketches", sketches_df.schema)
    table.replace(sketches_df)
    return estimates.approx_entity_counts(table.read())


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers using approximate quintile boundaries. Equal metrics get equal scores."""
    return estimates.approx_rfm_scores(clean_lines(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value quantiles per month."""
    return estimates.approx_order_value_quantiles(clean_lines(spark, data_dir))
