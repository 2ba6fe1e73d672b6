"""Helpers for repartitioning, task sizing and partition pruning."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 400_000


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys`` into the full number of shuffle partitions before a fan-out step.

    Spark sizes tasks by input bytes, so it would run a small input in only a few tasks, however
    many rows that input expands to.
    """
    return rows.repartition(shuffle_partitions(rows), *keys)


def tasks_for(rows: DataFrame, total: int, max_per_task: int = ROWS_PER_TASK) -> int:
    """Return the task count for ``total`` records, never below the shuffle partition count."""
    return max(shuffle_partitions(rows), math.ceil(total / max_per_task))


def summarize_by(
    rows: DataFrame,
    key: str,
    aggregate: Callable[[DataFrame], DataFrame],
    counted: DataFrame | None = None,
) -> DataFrame:
    """Run ``aggregate(rows)`` in tasks of bounded size. It must treat each ``key`` independently.

    Spark first partially aggregates each input split. With nearly as many groups as rows, that
    buffers or spills the whole split for no benefit, so the rows are shuffled first instead. Only
    keys too large for one task are still aggregated map-side. The keys are counted eagerly.

    To skip that scan of ``rows``, pass subtotals with the ``key`` and a row ``count`` as
    ``counted``. They only affect task sizing, never the result.
    """
    key_hash = F.xxhash64(key)
    row_count = F.col("count")
    source, count_expr = (
        (rows, F.count("*")) if counted is None else (counted, F.sum(row_count))
    )
    key_counts = source.groupBy(key_hash.alias("key")).agg(count_expr.alias("count"))
    hot_keys_expr = F.collect_list(F.when(row_count > ROWS_PER_TASK, F.col("key")))
    total, hot_keys = key_counts.agg(
        F.zeroifnull(F.sum(row_count)), hot_keys_expr
    ).first()
    if total <= ROWS_PER_TASK:
        return aggregate(rows)
    unskewed_df = rows.filter(~key_hash.isin(hot_keys)) if hot_keys else rows
    summary = aggregate(
        unskewed_df.repartition(tasks_for(rows, total, ROWS_PER_TASK), key)
    )
    return (
        summary.unionByName(aggregate(rows.filter(key_hash.isin(hot_keys))))
        if hot_keys
        else summary
    )


def dates_in(rows: DataFrame, name: str) -> Column:
    """Build a predicate matching the values of date column ``name`` in ``rows``, including null.

    Dates have low cardinality, so they are collected to the driver. As literals they enable
    partition pruning, which a null-safe join would not.
    """
    day = F.unix_date(name)
    days, has_null = rows.agg(F.collect_set(day), F.some(day.isNull())).first()
    return day.isin(days) | (day.isNull() & bool(has_null))
