"""Monthly revenue mart, refreshed only for months with new or late-arriving lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.functions.numbers import to_money
from tillmart.operators.cleaning import clean_transactions
from tillmart.operators.revenue import classified_lines, monthly_totals
from tillmart.scale.partitions import dates_in
from tillmart.sources.stored_table import StoredTable

ORDER = ("invoice_month", "invoice", "kind")


class MonthlyMart:
    """The monthly revenue mart and its source ledger, stored under ``folder``.

    Order counts are not additive across batches, since an invoice may span several. The ledger
    therefore stores historical subtotals per order along with every feed line. It is partitioned by
    month, so a batch reads and rewrites only the affected months.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.ledger = StoredTable(
            spark,
            f"{folder}/ledger",
            "invoice_month date, invoice string, kind string, "
            "line_id bigint, line_revenue decimal(33,4)",
            partition_by=["invoice_month"],
        )
        self.months = StoredTable(
            spark,
            f"{folder}/months",
            "invoice_month date, invoice_month_label string, sales_revenue decimal(33,4), "
            "sales_orders bigint, returned_value decimal(33,4), return_orders bigint",
            key=["invoice_month"],
        )

    def seed(self, clean_df: DataFrame) -> None:
        """Initialize the mart from cleaned history, before any batch. Later calls are no-ops."""
        orders_df = (
            classified_lines(clean_df)
            .groupBy(*ORDER)
            .agg(to_money(F.sum("line_revenue")).alias("line_revenue"))
            .withColumn("line_id", F.lit(None).cast("bigint"))
        )
        self.ledger.replace(orders_df, "seed")
        self.months.replace(monthly_totals(self.ledger.read()), "seed")

    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Apply a batch of feed lines, unless its ``label`` has already been committed.

        Lines with a previously ingested ``line_id`` are skipped. If interrupted, retry the batch.
        """
        if self.months.has(label):
            return
        lines_df = classified_lines(clean_transactions(batch_df)).select(
            *ORDER, "line_id", to_money("line_revenue").alias("line_revenue")
        )
        partition_filter = dates_in(lines_df, "invoice_month")
        existing_df = self.ledger.read().filter(
            partition_filter & F.col("line_id").isNotNull()
        )
        self.ledger.append(
            lines_df.distinct().join(existing_df, "line_id", "left_anti"), label
        )
        self.months.upsert(
            monthly_totals(self.ledger.read().filter(partition_filter)), label
        )

    def read(self) -> DataFrame:
        """Return the mart as of the last applied batch."""
        return self.months.read()
