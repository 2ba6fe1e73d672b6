"""Streaming customer metrics and cohort retention, both seeded from the raw table's history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillmart.functions.numbers import to_money
from tillmart.operators import cohorts, rfm
from tillmart.operators.cleaning import clean_transactions, valid_sales
from tillmart.scale.staging import materialize
from tillmart.sources.stored_table import StoredTable
from tillmart.streaming.job import StreamingJob
from tillmart.streaming.state import running_totals


class CustomerMetrics(StreamingJob):
    """Maintains each customer's last purchase, order count and spend, upserting only changed rows.

    History is loaded into streaming state once, as one total per customer and one row per order.
    After that, a batch's cost depends only on its size, and historical invoices are not recounted.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.history = StoredTable(
            spark,
            f"{folder}/history",
            "line_id string, customer_id string, invoice string, "
            "last_purchase_date date, monetary decimal(33,4)",
        )
        self.totals = StoredTable(
            spark, f"{folder}/totals", rfm.TOTALS_SCHEMA, key=["customer_id"]
        )

    def seed(self, clean_df: DataFrame) -> None:
        """Load the cleaned history before the job first starts. Subsequent calls are no-ops."""
        if self.history.has("seed"):
            return
        orders = materialize(rfm.order_days(clean_df))
        totals = rfm.purchase_totals(orders).withColumn("line_id", F.lit("history"))
        invoices = orders.select("customer_id", "invoice")
        self.history.replace(
            totals.unionByName(invoices, allowMissingColumns=True), "seed"
        )

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        sales = valid_sales(clean_transactions(source)).select(
            F.col("line_id").cast("string"),
            "customer_id",
            "invoice",
            F.col("invoice_date").alias("last_purchase_date"),
            to_money("line_revenue").alias("monetary"),
        )
        for commit in self.history.commits():
            reader = self.spark.readStream.schema(self.history.schema)
            sales = sales.unionByName(reader.parquet(self.history.folder_of(commit)))
        measures = {
            "last_purchase_date": F.max,
            "monetary": lambda name: to_money(F.sum(name)),
        }
        totals = running_totals(sales, ["customer_id"], measures, orders="frequency")
        return {"totals": self.each_batch(totals, self.totals.upsert)}

    def result(self) -> DataFrame:
        """Return the metrics, computing recency on read as it changes daily for every customer."""
        return rfm.with_recency(self.totals.read())


class CohortRetention(StreamingJob):
    """Maintains the retention grid, rewriting only the cohorts that a batch changes.

    Each batch retracts its customers' previous counts and adds their updated counts. This also
    reassigns a customer when a late line predates their cohort. A duplicate line adds no new
    customer-month, so no deduplication state is needed for line IDs.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.months = StoredTable(
            spark,
            f"{folder}/months",
            "customer_id string, purchase_month date",
            cluster_by=["customer_id"],
        )
        self.grid = StoredTable(
            spark,
            f"{folder}/grid",
            "cohort_month date, cohort_month_label string, cohort_month_number int, "
            "cohort_customers bigint, retained_customers bigint, retention_rate_pct decimal(5,2)",
            key=["cohort_month"],
        )

    def seed(self, clean_df: DataFrame) -> None:
        """Load the cleaned history before the job first starts. Subsequent calls are no-ops."""
        self.months.replace(cohorts.customer_months(valid_sales(clean_df)), "seed")
        cells = cohorts.retention_cells(self.months.read())
        self.grid.replace(cohorts.retention_grid(cells), "seed")

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        customer_months = valid_sales(clean_transactions(source)).select(
            "customer_id", F.col("invoice_month").alias("purchase_month")
        )
        return {"grid": self.each_batch(customer_months, self._store)}

    def result(self) -> DataFrame:
        """Return the cohort retention grid."""
        return self.grid.read()

    def _store(self, batch_df: DataFrame, label: str) -> None:
        existing_months = self.months.rows_sharing(batch_df)
        new_months = materialize(batch_df.distinct().subtract(existing_months))
        retained = F.col("retained_customers")
        retractions = cohorts.retention_cells(existing_months).withColumn(
            "retained_customers", -retained
        )
        additions = cohorts.retention_cells(existing_months.unionByName(new_months))
        deltas = materialize(_merge_retention_counts(additions, retractions))
        changed_cohorts = deltas.select("cohort_month").distinct()
        stored = self.grid.read().join(
            F.broadcast(changed_cohorts), "cohort_month", "left_semi"
        )
        cells = _merge_retention_counts(deltas, stored.select(*deltas.columns))
        # Write the grid first: after a failure between writes, a retry must see the months as new.
        self.grid.upsert(
            cohorts.retention_grid(cells), label, stale_keys=changed_cohorts
        )
        self.months.append(new_months, label)


def _merge_retention_counts(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    return (
        left_df.unionByName(right_df)
        .groupBy(*cohorts.CELL)
        .agg(F.sum("retained_customers").alias("retained_customers"))
        .filter(F.col("retained_customers") != 0)
    )
