"""Incremental customer metrics, recomputed only for customers whose raw invoices changed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.functions.numbers import to_money
from tillmart.operators import rfm
from tillmart.operators.cleaning import clean_transactions, valid_sales
from tillmart.scale.concurrency import map_concurrently
from tillmart.scale.staging import materialize, scratch_scope
from tillmart.sources.raw_table import IS_LINE, RawTable
from tillmart.sources.stored_table import REPLACE, UPSERT, Commit, StoredTable

LABEL_PREFIX = "raw-version-"
ORDER_DAY_KEY = ("customer_id", "invoice", "invoice_date")
LEDGER_SCHEMA = (
    "customer_id string, invoice string, invoice_date date, "
    "line_revenue decimal(33,4), lines bigint"
)


class CustomerMart:
    """Each customer's last purchase, order count and spend, stored under ``path``.

    After the first refresh, only lines written by new raw table commits are read. Everything else
    comes from a ledger of subtotals per order and day. An upserted invoice appends both a reversal
    of its old subtotals and its new subtotals. The ledger is stored twice, clustered by invoice and
    by customer, so that lookups on either key avoid a full scan.

    Every write is labelled with the raw table version it reflects, so an interrupted refresh is
    safe to retry.
    """

    def __init__(self, spark: SparkSession, path: str, raw: RawTable) -> None:
        self.raw = raw
        self.totals = StoredTable(spark, path, rfm.TOTALS_SCHEMA, key=["customer_id"])
        self.by_invoice, self.by_customer = (
            StoredTable(
                spark, f"{path}/_ledger_by_{key}", LEDGER_SCHEMA, cluster_by=[key]
            )
            for key in ("invoice", "customer_id")
        )

    def refresh(self) -> None:
        """Apply pending raw table commits. Only a full reload recomputes all customers."""
        raw_table, pending_commits = self.raw.stored, []
        for version in range(raw_table.version(), self._version_seen(), -1):
            if not (commit := raw_table.commits(version)[-1]).level:
                pending_commits.insert(0, commit)
                if commit.kind == REPLACE:
                    break
        for commit in pending_commits:
            with scratch_scope():
                self._apply(commit)

    def read(self) -> DataFrame:
        """Compute scores and segments on read, as one change can shift any customer's quintile."""
        return rfm.segment_customers(rfm.with_recency(materialize(self.totals.read())))

    def _apply(self, commit: Commit) -> None:
        label = f"{LABEL_PREFIX}{commit.version}"
        lines_df = self.raw.stored.written_by([commit])
        ledgers = self.by_customer, self.by_invoice
        sales_df = valid_sales(clean_transactions(lines_df.filter(IS_LINE)))
        entries_df = sales_df.select(
            *ORDER_DAY_KEY, "line_revenue", F.lit(1).alias("lines")
        )
        if commit.kind == REPLACE:
            orders_df = materialize(_aggregate_ledger(entries_df))
            map_concurrently(
                orders_df.sparkSession,
                ledgers,
                lambda ledger: ledger.replace(orders_df, label),
            )
            self.totals.replace(rfm.purchase_totals(orders_df), label)
            return
        if not self.by_invoice.has(label):
            if commit.kind == UPSERT:
                old_df = self.by_invoice.rows_sharing(lines_df)
                entries_df = entries_df.union(
                    old_df.select(*ORDER_DAY_KEY, -old_df.line_revenue, -old_df.lines)
                )
            deltas_df = materialize(_aggregate_ledger(entries_df))
            # Write the invoice ledger last so that a retry can still read the old subtotals.
            for ledger in ledgers:
                ledger.append(deltas_df, label)
        affected_df = self.by_customer.written_by([self.by_customer.commit_of(label)])
        orders_df = _aggregate_ledger(self.by_customer.rows_sharing(affected_df))
        stale_keys_df = affected_df.select("customer_id").distinct()
        self.totals.upsert(
            rfm.purchase_totals(orders_df), label, stale_keys=stale_keys_df
        )

    def _version_seen(self) -> int:
        for version in range(self.totals.version(), 0, -1):
            if (label := self.totals.commits(version)[-1].label).startswith(
                LABEL_PREFIX
            ):
                return int(label.removeprefix(LABEL_PREFIX))
        return 0


def _aggregate_ledger(entries_df: DataFrame) -> DataFrame:
    """Sum ledger entries per order and day, dropping groups that net to zero."""
    return (
        entries_df.groupBy(*ORDER_DAY_KEY)
        .agg(
            to_money(F.sum("line_revenue")).alias("line_revenue"),
            F.sum("lines").alias("lines"),
        )
        .filter((F.col("lines") != 0) | (F.col("line_revenue") != 0))
    )
