"""SQL views for the raw, clean and mart layers. Publishing stores no data and runs no Spark job.

The clean view references the raw view by name, and the marts reference the clean view, so
replacing the raw view updates every layer.
"""

from pyspark.sql import DataFrame, SparkSession

from tillmart.sources import view_definitions

RAW_VIEW = "raw.invoice_lines"
CLEAN_VIEW = "clean.transactions"


def publish_catalog_views(
    spark: SparkSession, raw_query: str, strict: bool = False, source: str = ""
) -> None:
    """Publish ``raw.invoice_lines``, ``clean.transactions`` and ``mart.*``, replacing earlier ones.

    ``raw_query`` is SQL for the raw lines, and ``source`` says where they lie. Every session that
    shares the catalog sees the views, and with a metastore they outlive the application. For a
    stored raw table use :meth:`tillmart.sources.raw_table.RawTable.publish`.
    """
    for layer in ("raw", "clean", "mart"):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
    replace_raw_view(spark, raw_query, source)
    for name, query in view_definitions.build_view_queries(".", strict).items():
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def replace_raw_view(spark: SparkSession, raw_query: str, source: str) -> None:
    """Redefine the catalog's raw view as ``raw_query``, which also updates downstream views."""
    escaped_source = source.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE OR REPLACE VIEW {RAW_VIEW} COMMENT '{escaped_source}' AS {raw_query}"
    )


def get_published_source(spark: SparkSession) -> str | None:
    """Return the ``source`` of the catalog's raw view, or ``None`` if the view does not exist."""
    catalog = spark.catalog
    return (
        catalog.getTable(RAW_VIEW).description
        if catalog.tableExists(RAW_VIEW)
        else None
    )


def publish_views(raw_df: DataFrame, strict: bool = False, marts: bool = True) -> None:
    """Create the temporary views ``raw_invoice_lines``, ``clean_transactions`` and ``mart_*``."""
    raw_df.createOrReplaceTempView(RAW_VIEW.replace(".", "_"))
    for name, query in view_definitions.build_view_queries("_", strict).items():
        if marts or not name.startswith("mart"):
            raw_df.sparkSession.sql(
                f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}"
            )


def parquet_table_identifier(path: str) -> str:
    """Return the SQL table identifier for the Parquet file or directory at ``path``."""
    return f"parquet.`{path.replace('`', '``')}`"
