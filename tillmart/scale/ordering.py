"""Exact ranks and running totals without sorting a whole table, or a whole group, in one task.

A window with no partition key moves every row to one task, and a skewed partition key has the same
effect. These helpers first range-partition the sort order into ranges of similar size. Each range
is sorted independently, then offset by the totals of the preceding ranges, held in a small table.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmart.functions.columns import to_column
from tillmart.scale.partitions import shuffle_partitions

RANGES_PER_TASK = 4


def with_running_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    running: Mapping[str, Column],
    totals: Mapping[str, Column] | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add cumulative sums (``running``) and per-group totals (``totals``).

    Rows are sorted by ``order_by`` ascending, nulls first; negate a numeric column to sort
    descending. The sort key must be unique within a group, and the summed values must not be null.
    Summing ``lit(1)`` gives the row number and the group size. ``df`` is read three times, so
    materialize it if it is expensive to compute.
    """
    totals = totals or {}
    keyed_df = df.withColumn("_key", _sort_key([*partition_by, *order_by]))
    ranged_df = _with_range_id(keyed_df, _as_boundaries(_sample_keys(keyed_df)))
    # Use a struct as the join key so that groups with a null key still match in the join below.
    sliced_df = ranged_df.withColumn("_slice", F.struct(*partition_by, "_range"))

    group_window = Window.partitionBy(*partition_by)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        sliced_df.groupBy("_slice")
        .agg(
            *[F.sum(value).alias(name) for name, value in {**running, **totals}.items()]
        )
        .select("*", "_slice.*")
        .select(
            "_slice",
            *[
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in running
            ],
            *[F.sum(name).over(group_window).alias(name) for name in totals],
        )
    )

    slice_window = Window.partitionBy("_slice").orderBy(*order_by)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_sums = sliced_df.withColumns(
        {name: F.sum(value).over(running_window) for name, value in running.items()}
    )
    return local_sums.join(offsets, "_slice").select(
        *df.columns,
        *[
            (F.col(name) + F.zeroifnull(f"_before_{name}")).alias(name)
            for name in running
        ],
        *totals,
    )


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str = "position",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number per group; see :func:`with_running_sums` for the ordering rules."""
    return with_running_sums(
        df, order_by, {output_col: F.lit(1)}, partition_by=partition_by
    )


def with_cyclic_lead(
    df: DataFrame, order_by: Sequence[Column | str], value_col: str, output_col: str
) -> DataFrame:
    """Add the next row's ``value_col`` in ascending order, wrapping from the last row to the first.

    The rows are shuffled once. Each range's lower boundary is the key of its first row, and that
    row is duplicated at the end of the previous range.
    """
    keyed_df = df.withColumn("_key", _sort_key(order_by))
    boundaries = _as_boundaries(
        _sample_keys(keyed_df).union(keyed_df.agg(F.min("_key")))
    )
    is_range_start = F.get(boundaries, F.col("_range") - 1) == F.col("_key")
    range_offset = F.explode(F.sequence(F.lit(0), is_range_start.cast("int")))
    next_value = F.lead(value_col).over(
        Window.partitionBy("_range").orderBy("_back", "_key")
    )
    return (
        _with_range_id(keyed_df, boundaries)
        .withColumn("_back", range_offset)
        .withColumn(
            "_range", F.pmod(F.col("_range") - F.col("_back"), F.size(boundaries))
        )
        .withColumn(output_col, next_value)
        .filter(F.col("_back") == 0)
        .drop("_key", "_range", "_back")
    )


def top_rows(
    df: DataFrame, order_by: Sequence[Column | str], k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows, ranked from 1. Each task emits only its local top ``k``."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return (
        df.orderBy(*order_by).limit(k).withColumn(rank_col, row_number.cast("bigint"))
    )


def kth_highest(df: DataFrame, value: Column, k: int, default: int) -> DataFrame:
    """Return one row with the ``k``-th highest value, or ``default`` if there are too few rows."""
    kth_value = F.when(F.count("*") == k, F.min(value)).otherwise(default)
    return df.orderBy(value.desc()).limit(k).agg(kth_value.alias("kth_highest"))


def top_rows_per_group(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    Spark applies a filter on ``row_number`` both before and after the shuffle, so the task for a
    skewed group receives at most ``k`` of its rows from each map task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def _sort_key(columns: Sequence[Column | str]) -> Column:
    return F.struct(
        *[to_column(column).alias(f"part_{i}") for i, column in enumerate(columns)]
    )


def _max_boundaries(keyed_df: DataFrame) -> int:
    return RANGES_PER_TASK * shuffle_partitions(keyed_df) - 1


def _sample_keys(keyed_df: DataFrame) -> DataFrame:
    """Sample the keys with the smallest hashes, leaving room for one more boundary.

    The sample is uniform, as in ``repartitionByRange``, but depends only on the data, so every
    pass over the rows and every retried task sees the same ranges. It only affects partition
    balance, never the result.
    """
    keys = keyed_df.select("_key")
    return keys.orderBy(F.xxhash64("_key"), "_key").limit(_max_boundaries(keyed_df) - 1)


def _as_boundaries(keys: DataFrame) -> Column:
    return keys.agg(F.sort_array(F.collect_set("_key"))).scalar()


def _with_range_id(keyed_df: DataFrame, boundaries: Column) -> DataFrame:
    """Add ``_range``, the number of boundaries at or below each ``_key``, using binary search."""
    ranged_df, range_id = keyed_df, F.lit(0)
    for bit in reversed(range(_max_boundaries(keyed_df).bit_length())):
        is_at_or_above = F.get(boundaries, range_id + (2**bit - 1)) <= F.col("_key")
        ranged_df = ranged_df.withColumn(
            "_range", range_id + F.when(is_at_or_above, 2**bit).otherwise(0)
        )
        range_id = F.col("_range")
    return ranged_df
