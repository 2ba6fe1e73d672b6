"""Jobs that incrementally apply revisions and late-arriving lines to stored tables.

Jobs are idempotent: a rerun with the same ``state_folder`` resumes where the last run stopped.
Without one, state is kept in a scratch folder that lasts as long as the application.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.functions.dates import start_of_month
from tillmart.incremental.customers import CustomerMart
from tillmart.incremental.monthly import MonthlyMart
from tillmart.operators import audit
from tillmart.operators.cleaning import clean_transactions
from tillmart.operators.revisions import apply_revisions, with_arrival_week
from tillmart.plans.cleaning import clean_lines
from tillmart.scale.staging import materialize, scratch_folder
from tillmart.sources.raw_table import RawTable
from tillmart.sources.tables import invoice_feed, invoice_lines, invoice_revisions


def merge_invoice_revisions(
    spark: SparkSession, data_dir: str, state_folder: str | None = None
) -> DataFrame:
    """Merge revisions into the stored raw table, batched by arrival week, and return its lines."""
    raw_table = _init_raw_table(
        spark, data_dir, state_folder or scratch_folder(spark, "merge")
    )
    revisions_df = materialize(with_arrival_week(invoice_revisions(spark, data_dir)))
    for (week,) in (
        revisions_df.select("arrival_week").distinct().orderBy("arrival_week").collect()
    ):
        raw_table.merge(
            revisions_df.filter(F.col("arrival_week").eqNullSafe(week)).drop(
                "arrival_week"
            )
        )
    return raw_table.lines()


def refresh_difference_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the products whose metrics would change if the revisions were applied."""
    original_df = invoice_lines(spark, data_dir)
    revised_df = apply_revisions(original_df, invoice_revisions(spark, data_dir))
    return audit.refresh_difference_report(
        clean_transactions(original_df), clean_transactions(revised_df)
    )


def incremental_monthly_refresh(
    spark: SparkSession, data_dir: str, state_folder: str | None = None
) -> DataFrame:
    """Update and return the stored monthly mart, batching the feed by ``sent_at`` month."""
    mart = MonthlyMart(spark, state_folder or scratch_folder(spark, "monthly"))
    mart.seed(clean_lines(spark, data_dir))
    for batch_id, batch_df in _iter_monthly_batches(invoice_feed(spark, data_dir)):
        mart.apply(batch_df, batch_id)
    return mart.read()


def incremental_rfm_refresh(
    spark: SparkSession, data_dir: str, state_folder: str | None = None
) -> DataFrame:
    """Update the stored metrics of customers affected by revisions, then rescore all customers."""
    folder = state_folder or scratch_folder(spark, "customers")
    raw_table = _init_raw_table(spark, data_dir, folder)
    mart = CustomerMart(spark, f"{folder}/customer_totals", raw_table)
    mart.refresh()
    raw_table.merge(invoice_revisions(spark, data_dir))
    mart.refresh()
    return mart.read()


def _init_raw_table(spark: SparkSession, data_dir: str, folder: str) -> RawTable:
    raw_table = RawTable(spark, f"{folder}/raw")
    if not raw_table.stored.version():
        raw_table.replace(invoice_lines(spark, data_dir))
    return raw_table


def _iter_monthly_batches(feed_df: DataFrame) -> Iterator[tuple[str, DataFrame]]:
    """Yield a batch ID and DataFrame for each month, in order. The ID changes if rows are added.

    Each batch filters on a ``sent_at`` range so predicate pushdown can skip the rest of the feed.
    """
    sent_at = F.col("sent_at")
    for month, row_count in sorted(
        feed_df.groupBy(start_of_month(sent_at)).count().collect()
    ):
        start, end = (
            F.add_months(F.lit(month), n).cast("timestamp_ntz") for n in (0, 1)
        )
        yield f"{month}-{row_count}-rows", feed_df.filter(
            (sent_at >= start) & (sent_at < end)
        )
