"""Stateful operations: cross-batch deduplication and aggregation with exact distinct counts."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Aggregate = Callable[[str], Column]


def drop_repeats(stream: DataFrame, keys: Sequence[str] = ("line_id",)) -> DataFrame:
    """Deduplicate the stream by ``keys``, regardless of how late duplicates arrive."""
    return stream.dropDuplicates(list(keys))


def running_totals(
    lines_df: DataFrame,
    group_by: Sequence[str],
    measures: Mapping[str, Aggregate],
    orders: str,
) -> DataFrame:
    """Aggregate ``measures`` over distinct lines and count distinct invoices, per group.

    Streaming aggregations do not support exact distinct counts, so each line is exploded into two
    rows: a line row carrying its measures and an invoice row recording the invoice in its group.
    Both are deduplicated in one step and then aggregated, with the invoice count aliased as
    ``orders``. If ``line_id`` or ``invoice`` is null, the corresponding row is dropped.
    """
    is_line = F.col("is_line")
    dedup_keys = F.create_map(
        F.lit(True), F.col("line_id").cast("string"), F.lit(False), "invoice"
    )
    return (
        lines_df.select("*", F.explode(dedup_keys).alias("is_line", "subject"))
        .filter(F.col("subject").isNotNull())
        .select(
            *group_by,
            is_line,
            "subject",
            *[F.when(is_line, F.col(name)).alias(name) for name in measures],
        )
        .transform(drop_repeats, [*group_by, "is_line", "subject"])
        .groupBy(*group_by)
        .agg(
            *[agg_func(name).alias(name) for name, agg_func in measures.items()],
            F.count_if(~is_line).alias(orders),
        )
    )
