"""Input table readers. Each table is a ``<table>.parquet`` file or folder in one data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillmart.schema import FEED_SCHEMA, RAW_SCHEMA, REVISION_SCHEMA, UPLOAD_SCHEMA


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{table}.parquet"


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw table: one row per invoice line, with no primary key."""
    return spark.read.schema(RAW_SCHEMA).parquet(table_path(data_dir, "invoice_lines"))


def upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read archived CSV uploads: one row per physical line of each file."""
    return spark.read.schema(UPLOAD_SCHEMA).parquet(
        table_path(data_dir, "upload_lines")
    )


def invoice_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the point-of-sale feed. Delivery is at-least-once; duplicates share a ``line_id``."""
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(data_dir, "invoice_feed"))


def invoice_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read invoice revisions: one row per line of each revision, or one tombstone if withdrawn."""
    return spark.read.schema(REVISION_SCHEMA).parquet(
        table_path(data_dir, "invoice_revisions")
    )
