"""Streaming revenue aggregations by hour and country, and by day and customer segment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillmart.functions.dates import start_of_hour
from tillmart.functions.numbers import to_money
from tillmart.operators.cleaning import clean_transactions, valid_sales
from tillmart.operators.rfm import UNSEGMENTED
from tillmart.scale.joins import join_staged
from tillmart.scale.partitions import dates_in
from tillmart.schema import FEED_SCHEMA
from tillmart.sources.stored_table import StoredTable
from tillmart.streaming.intake import is_late
from tillmart.streaming.job import StreamingJob
from tillmart.streaming.state import drop_repeats, running_totals


class HourlyRevenue(StreamingJob):
    """Aggregates revenue and orders by invoice hour and country, writing late sales separately.

    Lateness is determined from each line's event time and arrival time. A watermark would depend
    on which other records had arrived, making the results sensitive to micro-batch boundaries.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.hours = StoredTable(
            spark,
            f"{folder}/hours",
            "window_start timestamp_ntz, country string, sales_lines bigint, "
            "sales_revenue decimal(33,4), sales_orders bigint",
            key=["window_start", "country"],
        )

    def writers(self, source_df: DataFrame) -> dict[str, DataStreamWriter]:
        sales_df = valid_sales(clean_transactions(source_df))
        is_on_time = is_late().eqNullSafe(False)
        on_time_df = sales_df.filter(is_on_time).withColumns(
            {
                "window_start": start_of_hour("invoice_datetime"),
                "sales_lines": F.lit(1),
                "sales_revenue": F.col("line_revenue"),
            }
        )
        measures = {"sales_lines": F.sum, "sales_revenue": F.sum}
        totals_df = running_totals(
            on_time_df, self.hours.key, measures, orders="sales_orders"
        )
        late_df = drop_repeats(sales_df.filter(~is_on_time).select(*FEED_SCHEMA.names))
        return {
            "hours": self.each_batch(totals_df, self.hours.upsert),
            "late": late_df.writeStream.format("parquet").option(
                "path", f"{self.folder}/late"
            ),
        }

    def result(self) -> DataFrame:
        """Return one row per hour and country with on-time sales, including incomplete hours."""
        return self.hours.read()

    def late_sales(self) -> DataFrame:
        """Return valid sales excluded from the hourly totals as late or missing a timestamp."""
        return self.spark.read.schema(FEED_SCHEMA).parquet(f"{self.folder}/late")


class SegmentRevenue(StreamingJob):
    """Aggregates daily revenue, orders and distinct customers by segment.

    Segments come from a snapshot published before the stream started. They are joined within each
    micro-batch because a stream-static join cannot split a skewed customer key. Totals for the
    dates in the batch are then recomputed from the stored orders.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        group_schema = "invoice_date date, customer_segment string"
        self.segments = StoredTable(
            spark, f"{folder}/segments", "customer_id string, customer_segment string"
        )
        self.orders = StoredTable(
            spark,
            f"{folder}/orders",
            f"{group_schema}, customer_id string, invoice string, revenue decimal(33,4), month date",
            partition_by=["month"],
        )
        self.days = StoredTable(
            spark,
            f"{folder}/days",
            f"{group_schema}, sales_revenue decimal(33,4), sales_orders bigint, customers bigint",
            key=["invoice_date", "customer_segment"],
        )

    def seed(self, customers_df: DataFrame) -> None:
        """Snapshot the segments of scored customers. Only the first call per folder takes effect."""
        self.segments.replace(customers_df, "seed")

    def writers(self, source_df: DataFrame) -> dict[str, DataStreamWriter]:
        sales_df = valid_sales(clean_transactions(source_df)).select(
            "line_id", "invoice_date", "customer_id", "invoice", "line_revenue"
        )
        return {"days": self.each_batch(drop_repeats(sales_df), self._store)}

    def result(self) -> DataFrame:
        """Return one row per invoice date and segment with at least one sale."""
        return self.days.read()

    def _store(self, sales_df: DataFrame, batch_label: str) -> None:
        sales_df = sales_df.withColumn("month", F.trunc("invoice_date", "month"))
        orders_df = (
            sales_df.groupBy("month", "invoice_date", "customer_id", "invoice")
            .agg(to_money(F.sum("line_revenue")).alias("revenue"))
            .transform(join_staged, self.segments.read(), ["customer_id"], "left")
            .fillna(UNSEGMENTED, "customer_segment")
        )
        self.orders.append(orders_df, batch_label)
        totals_df = (
            self.orders.read()
            .filter(dates_in(sales_df, "month") & dates_in(sales_df, "invoice_date"))
            .groupBy(*self.days.key)
            .agg(
                to_money(F.sum("revenue")).alias("sales_revenue"),
                F.count_distinct("invoice").alias("sales_orders"),
                F.count_distinct("customer_id").alias("customers"),
            )
        )
        self.days.upsert(totals_df, batch_label)
