"""Streaming ingestion: CSV uploads, the cleaned feed and its data quality metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillmart.functions.dates import hours
from tillmart.functions.lines import to_flag, is_valid_sale
from tillmart.functions.numbers import to_money_or_zero
from tillmart.operators.cleaning import clean_transactions, line_revenue
from tillmart.operators.validation import STATUS_FLAGS
from tillmart.scale.staging import materialize, scratch_scope
from tillmart.schema import FEED_SCHEMA
from tillmart.sources import uploads
from tillmart.sources.raw_table import RawTable
from tillmart.sources.stored_table import StoredTable
from tillmart.streaming.job import StreamingJob
from tillmart.streaming.state import drop_repeats

LATENESS_THRESHOLD_HOURS = 24


def is_late() -> Column:
    """Return whether a line was sent over a day after its invoice time, or null if undated."""
    return F.col("sent_at") > F.col("invoice_datetime") + hours(
        LATENESS_THRESHOLD_HOURS
    )


def read_upload_stream(
    spark: SparkSession, folder: str, encoding: str = uploads.UPLOAD_ENCODING, **options
) -> DataFrame:
    """Stream the lines of CSV files in ``folder``. Files must be complete when they arrive."""
    return uploads.read_file_lines(
        spark.readStream.options(**options), folder, encoding
    )


class CsvIngest(StreamingJob):
    """Loads each file from :func:`read_upload_stream` once into the raw and quarantine tables."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.raw = RawTable(spark, f"{folder}/raw")
        self.quarantine = StoredTable(
            spark, f"{folder}/quarantine", uploads.QUARANTINE_SCHEMA
        )

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        return {"uploads": source.writeStream.foreachBatch(self._load)}

    def result(self) -> DataFrame:
        """Return the loaded and rejected row counts and the valid revenue for each file."""
        loaded = line_revenue(self.raw.lines("file_name")).select(
            "file_name", F.when(is_valid_sale(), F.col("line_revenue")).alias("revenue")
        )
        return (
            loaded.unionByName(self.quarantine.read(), allowMissingColumns=True)
            .groupBy("file_name")
            .agg(
                F.count_if(F.col("reason").isNull()).alias("loaded_rows"),
                F.count("reason").alias("rejected_rows"),
                to_money_or_zero(F.sum("revenue")).alias("valid_revenue"),
            )
        )

    def _load(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            parsed = materialize(uploads.parse_files(batch_df), self.spark)
            self.raw.append(uploads.get_accepted_lines(parsed), f"batch-{batch_id}")
            self.quarantine.append(
                uploads.get_rejected_lines(parsed), f"batch-{batch_id}"
            )


class CleanFeed(StreamingJob):
    """Deduplicates and cleans the feed, appending each line exactly once to a Parquet table."""

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        clean_df = clean_transactions(drop_repeats(source))
        return {
            "clean": clean_df.writeStream.format("parquet").option(
                "path", f"{self.folder}/clean"
            )
        }

    def result(self) -> DataFrame:
        """Return the cleaned transactions."""
        schema = clean_transactions(self.spark.createDataFrame([], FEED_SCHEMA)).schema
        return self.spark.read.schema(schema).parquet(f"{self.folder}/clean")


class QualityMonitor(StreamingJob):
    """Maintains data quality metrics per send date, including duplicate and late deliveries."""

    COUNTS = (
        "delivered_rows",
        "total_rows",
        *STATUS_FLAGS,
        "undated_rows",
        "late_rows",
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = ", ".join(
            ["sent_date date", *[f"{name} bigint" for name in self.COUNTS]]
        )
        self.days = StoredTable(spark, f"{folder}/days", schema, key=["sent_date"])

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        sent_date = F.col("sent_at").cast("date").alias("sent_date")
        deliveries = source.select(sent_date, F.lit(1).alias("delivered_rows"))
        line_flags = clean_transactions(source).select(
            "line_id",
            sent_date,
            F.lit(1).alias("total_rows"),
            *[F.col(flag_col).alias(name) for name, flag_col in STATUS_FLAGS.items()],
            to_flag(F.col("invoice_datetime").isNull()).alias("undated_rows"),
            to_flag(is_late()).alias("late_rows"),
        )
        counts = (
            deliveries.unionByName(drop_repeats(line_flags), allowMissingColumns=True)
            .groupBy("sent_date")
            .agg(*[F.sum(name).alias(name) for name in self.COUNTS])
        )
        return {"days": self.each_batch(counts, self.days.upsert)}

    def result(self) -> DataFrame:
        """Return one row of counts per send date."""
        return self.days.read()
