"""Shared source, checkpoint and lifecycle handling for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillmart.scale.staging import materialize, scratch_scope
from tillmart.schema import FEED_SCHEMA
from tillmart.sources import files

# Without a watermark, state is never evicted and outgrows the heap, so keep it on disk in RocksDB.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read the feed as a stream from a directory of Parquet files or a single file.

    ``options`` are passed to Spark's file source; ``maxBytesPerTrigger`` limits the batch size.
    """
    if files.is_file(spark, path):
        # The file source accepts a directory or a glob pattern, but not a plain file path.
        folder, separator, file_name = path.rpartition("/")
        path = f"{folder}{separator}{{{file_name}}}"
    return spark.readStream.schema(FEED_SCHEMA).options(**options).parquet(path)


class StreamingJob(ABC):
    """Base class for jobs that store all their tables and checkpoints under ``folder``.

    To resume, create the job with the same folder and start it again. Keep or delete the folder
    as a whole: the tables detect replayed batches by their checkpointed batch ID.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(self, source: DataFrame, **trigger) -> list[StreamingQuery]:
        """Start the job's queries; ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        trigger = trigger or {"processingTime": "1 minute"}
        with _use_default_settings(self.spark, STATE_SETTINGS):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=f"{self.folder}/offsets/{name}"
                )
                for name, writer in self.writers(source).items()
            ]

    def catch_up(self, source: DataFrame) -> DataFrame:
        """Process all available data, stop the queries and return the result."""
        queries = self.start(source, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()

    def each_batch(
        self, stream: DataFrame, write_batch: Callable[[DataFrame, str], None]
    ) -> DataStreamWriter:
        """Return a writer that calls ``write_batch(batch_df, label)``. Replays reuse the label.

        Each batch is materialized, so state is updated once even if the batch is read repeatedly.
        It is bound to the job's own session, where adaptive query execution can split skewed keys.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                write_batch(materialize(batch_df, self.spark), f"batch-{batch_id}")

        return stream.writeStream.outputMode("update").foreachBatch(process_batch)


@contextmanager
def _use_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
