"""Streaming jobs that process all available feed data and return the persisted result.

When rerun with the same ``state_folder``, a job reads only new feed files. If ``state_folder`` is
omitted, the job uses a scratch folder that exists for the lifetime of the application.
"""

from pyspark.sql import DataFrame, SparkSession

from tillmart.plans.cleaning import clean_lines
from tillmart.plans.customers import rfm_customers
from tillmart.scale.staging import scratch_folder
from tillmart.sources.tables import table_path
from tillmart.streaming.baskets import ProductPairs
from tillmart.streaming.customers import CohortRetention, CustomerMetrics
from tillmart.streaming.intake import (
    CleanFeed,
    CsvIngest,
    QualityMonitor,
    read_upload_stream,
)
from tillmart.streaming.job import read_feed
from tillmart.streaming.returns import ReturnMatching, ReturnRiskWindows
from tillmart.streaming.revenue import HourlyRevenue, SegmentRevenue

# Approximate input size per core for each micro-batch when processing a backlog.
BATCH_BYTES_PER_CORE = 128 * 2**20


def ingest_uploads(
    spark: SparkSession, upload_folder: str, state_folder: str
) -> DataFrame:
    """Append new CSV files to the raw table and return a report covering all files so far."""
    uploads_df = read_upload_stream(
        spark, upload_folder, maxBytesPerTrigger=_batch_bytes(spark)
    )
    return CsvIngest(spark, state_folder).catch_up(uploads_df)


def stream_clean_feed(
    spark: SparkSession, data_dir: str, state_folder: str | None = None
) -> DataFrame:
    """Clean the feed and persist each line exactly once."""
    return CleanFeed(spark, _resolve_state_folder(spark, state_folder)).catch_up(
        _read_feed_stream(spark, data_dir)
    )


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, state_folder: str | None = None
) -> DataFrame:
    """Report load checks, redeliveries and late-arriving lines per send date."""
    return QualityMonitor(spark, _resolve_state_folder(spark, state_folder)).catch_up(
        _read_feed_stream(spark, data_dir)
    )


def stream_hourly_revenue(
    spark: SparkSession, data_dir: str, state_folder: str | None = None
) -> DataFrame:
    """Aggregate revenue and orders by invoice hour and country, excluding late-arriving lines."""
    return HourlyRevenue(spark, _resolve_state_folder(spark, state_folder)).catch_up(
        _read_feed_stream(spark, data_dir)
    )


def stream_customer_metrics(
    spark: SparkSession, data_dir: str, state_folder: str | None = None
) -> DataFrame:
    """Compute each customer's RFM metrics from historical data and the feed."""
    job = CustomerMetrics(spark, _resolve_state_folder(spark, state_folder))
    job.seed(clean_lines(spark, data_dir))
    return job.catch_up(_read_feed_stream(spark, data_dir))


def stream_cohort_retention(
    spark: SparkSession, data_dir: str, state_folder: str | None = None
) -> DataFrame:
    """Compute the cohort retention matrix from historical data and the feed."""
    job = CohortRetention(spark, _resolve_state_folder(spark, state_folder))
    job.seed(clean_lines(spark, data_dir))
    return job.catch_up(_read_feed_stream(spark, data_dir))


def stream_segment_revenue(
    spark: SparkSession, data_dir: str, state_folder: str | None = None
) -> DataFrame:
    """Aggregate the feed's daily revenue, orders and buyers by historical RFM segment."""
    job = SegmentRevenue(spark, _resolve_state_folder(spark, state_folder))
    if not job.segments.version():
        job.seed(rfm_customers(spark, data_dir))
    return job.catch_up(_read_feed_stream(spark, data_dir))


def stream_return_risk_windows(
    spark: SparkSession, data_dir: str, state_folder: str | None = None
) -> DataFrame:
    """Compute the return share of each high-volume product over four-week sliding windows."""
    return ReturnRiskWindows(
        spark, _resolve_state_folder(spark, state_folder)
    ).catch_up(_read_feed_stream(spark, data_dir))


def stream_return_matching(
    spark: SparkSession, data_dir: str, state_folder: str | None = None
) -> DataFrame:
    """Match each return in the feed to its original purchase, regardless of arrival order."""
    return ReturnMatching(spark, _resolve_state_folder(spark, state_folder)).catch_up(
        _read_feed_stream(spark, data_dir)
    )


def stream_product_pairs(
    spark: SparkSession, data_dir: str, state_folder: str | None = None
) -> DataFrame:
    """Return the 100 product pairs most often bought together in the feed, including ties."""
    return ProductPairs(spark, _resolve_state_folder(spark, state_folder)).catch_up(
        _read_feed_stream(spark, data_dir)
    )


def _resolve_state_folder(spark: SparkSession, state_folder: str | None) -> str:
    return state_folder or scratch_folder(spark, "stream")


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    path = table_path(data_dir, "invoice_feed")
    return read_feed(spark, path, maxBytesPerTrigger=_batch_bytes(spark))


def _batch_bytes(spark: SparkSession) -> int:
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
