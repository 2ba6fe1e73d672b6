"""Streaming ranking of products bought together, where an invoice can span micro-batches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillmart.operators import baskets
from tillmart.operators.cleaning import clean_transactions
from tillmart.scale.pairs import added_pairs, count_pairs
from tillmart.scale.staging import materialize
from tillmart.sources.stored_table import StoredTable
from tillmart.streaming.job import StreamingJob


class PairCounts(StoredTable):
    """Pair counts stored as append-only increments, summed on read and during compaction."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, "first bigint, second bigint, together bigint")

    def read(
        self, version: int | None = None, where: Column | None = None
    ) -> DataFrame:
        return self.fold(super().read(version, where))

    def fold(self, df: DataFrame) -> DataFrame:
        return df.groupBy("first", "second").agg(F.sum("together").alias("together"))


class ProductPairs(StreamingJob):
    """Maintains the number of invoices containing each product pair.

    Each batch pairs its new basket items with each other and with existing items on the same
    invoice, regardless of basket size. A duplicate line adds no new item, so no deduplication
    state is needed for line IDs.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        item_ddl = "stock_code string, description string"
        member_ddl = "basket string, item bigint"
        self.items = StoredTable(
            spark, f"{folder}/items", item_ddl, cluster_by=["stock_code"]
        )
        self.members = StoredTable(
            spark, f"{folder}/members", member_ddl, cluster_by=["basket"]
        )
        self.counts = PairCounts(spark, f"{folder}/counts")

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        lines = baskets.basket_lines(clean_transactions(source))
        return {"counts": self.each_batch(lines, self._store)}

    def pair_counts(self) -> DataFrame:
        """Return all stored pair counts with their product details."""
        items = materialize(baskets.described_items(self.items.read()))
        return baskets.describe_pairs(self.counts.read(), items)

    def result(self, k: int = baskets.TOP_PAIRS) -> DataFrame:
        """Return the top ``k`` pairs, including ties."""
        return baskets.top_pairs(self.pair_counts(), k)

    def _store(self, batch_df: DataFrame, label: str) -> None:
        items = batch_df.select(*self.items.schema.names)
        self.items.append(
            items.distinct().subtract(self.items.rows_sharing(items)), label
        )

        incoming_members = baskets.described_members(batch_df)
        existing_members = self.members.rows_sharing(incoming_members)
        new_members = materialize(incoming_members.subtract(existing_members))
        # Write counts first: after a failure between writes, the retry must see these items as new.
        self.counts.append(
            count_pairs(added_pairs(new_members, existing_members)), label
        )
        self.members.append(new_members, label)
