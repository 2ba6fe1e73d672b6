"""Streaming jobs for windowed product return shares and return-to-sale matching."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillmart.functions.dates import hours, start_of_month
from tillmart.functions.lines import is_return, is_valid_sale, units
from tillmart.operators.cleaning import clean_transactions
from tillmart.operators.products import return_share
from tillmart.operators.returns import (
    CUSTOMER_PRODUCT,
    EVENT_KEY,
    RETURN_WINDOW_HOURS,
    with_latest_sale,
)
from tillmart.scale.partitions import dates_in
from tillmart.scale.staging import materialize
from tillmart.sources.stored_table import StoredTable
from tillmart.streaming.job import StreamingJob
from tillmart.streaming.state import drop_repeats

MIN_WINDOW_QUANTITY = 50


class ReturnRiskWindows(StreamingJob):
    """Maintains units sold and returned per product in 28-day sliding windows starting Mondays."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.windows = StoredTable(
            spark,
            f"{folder}/windows",
            "window_start date, stock_code string, sales_quantity bigint, returned_quantity bigint",
            key=["window_start", "stock_code"],
        )

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        line_quantities = (
            clean_transactions(source)
            .filter(F.col("stock_code").isNotNull() & (is_valid_sale() | is_return()))
            .select(
                "line_id",
                "invoice_datetime",
                "stock_code",
                F.when(is_valid_sale(), units()).otherwise(0).alias("sold"),
                F.when(is_return(), F.zeroifnull(units()))
                .otherwise(0)
                .alias("returned"),
            )
        )
        # Spark aligns windows to 1970-01-01, a Thursday, so offset by four days to start on Monday.
        sliding_window = F.window(
            "invoice_datetime", "28 days", "7 days", startTime="4 days"
        )
        totals = (
            drop_repeats(line_quantities)
            .groupBy(sliding_window, "stock_code")
            .agg(
                F.sum("sold").alias("sales_quantity"),
                F.sum("returned").alias("returned_quantity"),
            )
            .withColumn("window_start", F.col("window.start").cast("date"))
        )
        return {"windows": self.each_batch(totals.drop("window"), self.windows.upsert)}

    def result(self) -> DataFrame:
        """Compute the return share for product windows with returns that meet the sales minimum."""
        return (
            self.windows.read()
            .filter(F.col("sales_quantity") >= MIN_WINDOW_QUANTITY)
            .filter(F.col("returned_quantity") > 0)
            .withColumn("return_share_pct", return_share())
        )


class ReturnMatching(StreamingJob):
    """Matches each return to the customer's latest purchase of the product in the prior 30 days.

    A return is matched on arrival and rematched when another sale arrives for that customer and
    product. A stream-stream join would emit every candidate pair instead of the best one. Matching
    is idempotent, so no deduplication state is needed for line IDs.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        join_key_ddl = "customer_id string, stock_code string"
        self.sales = StoredTable(
            spark,
            f"{folder}/sales",
            f"{join_key_ddl}, invoice_datetime timestamp_ntz, line_id bigint, invoice string, "
            "invoice_month date",
            partition_by=["invoice_month"],
        )
        self.matches = StoredTable(
            spark,
            f"{folder}/matches",
            f"return_line_id bigint, {join_key_ddl}, return_time timestamp_ntz, "
            "sale_line_id bigint, sale_invoice string, sale_time timestamp_ntz, return_month date",
            key=["return_line_id"],
            partition_by=["return_month"],
            cluster_by=CUSTOMER_PRODUCT,
        )

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        lines = (
            clean_transactions(source)
            .filter(is_valid_sale() | is_return())
            .select(*self.sales.schema.names, is_return().alias("is_return"))
        )
        return {"matches": self.each_batch(lines, self._store)}

    def result(self) -> DataFrame:
        """Read the matches: one row per return, with null sale columns if it is still unmatched."""
        return self.matches.read().drop("return_month")

    def _store(self, batch_df: DataFrame, label: str) -> None:
        new_sales = batch_df.filter(~F.col("is_return")).dropna(subset=EVENT_KEY)
        self.sales.append(new_sales.distinct(), label)
        event_time = F.col("invoice_datetime")
        window = hours(RETURN_WINDOW_HOURS)
        return_filter = _in_month_ranges(
            new_sales, event_time, event_time + window, "return_month"
        )
        to_rematch = self.matches.rows_sharing(new_sales, return_filter)
        to_rematch = to_rematch.select(
            "return_line_id", *CUSTOMER_PRODUCT, "return_time"
        )
        new_returns = batch_df.filter(F.col("is_return")).select("line_id", *EVENT_KEY)
        returns = materialize(new_returns.union(to_rematch).distinct())
        sale_filter = _in_month_ranges(
            returns, event_time - window, event_time, "invoice_month"
        )
        sale = F.col("sale")
        matches = (
            with_latest_sale(
                returns, self.sales.read(where=sale_filter), ["line_id", "invoice"]
            )
            .withColumn(
                "sale", F.when(sale.invoice_datetime >= event_time - window, sale)
            )
            .select(*returns.columns, sale.line_id, sale.invoice, sale.invoice_datetime)
            .withColumn("return_month", start_of_month(event_time))
        )
        self.matches.upsert(matches.toDF(*self.matches.schema.names), label)


def _in_month_ranges(
    df: DataFrame, start: Column, end: Column, month_col: str
) -> Column:
    """Build a ``month_col`` filter for months overlapping any row's ``start`` to ``end`` range."""
    months = F.sequence(
        start_of_month(start), start_of_month(end), F.make_ym_interval(months=F.lit(1))
    )
    return dates_in(df.select(F.explode(months).alias(month_col)), month_col)
