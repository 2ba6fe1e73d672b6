"""Skew-safe joins between a large DataFrame and a lookup table with few rows per key.

The lookup tables have no guaranteed size bound, so each is materialized and measured. Spark
broadcasts those within ``spark.sql.autoBroadcastJoinThreshold``. Larger ones use a shuffle join
with the hot keys salted. Adaptive query execution alone would miss some skew: it measures
compressed bytes, which duplicate rows barely increase, and it does not split a skewed join if the
next step can reuse its partitioning.
"""

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.functions.numbers import bit_mask
from tillmart.scale.partitions import ROWS_PER_TASK, shuffle_partitions, tasks_for
from tillmart.scale.staging import materialize
from tillmart.sources import files

KEY_ROWS = "_key_rows"
"""Lookup table column holding each key's row count on the other side of the join."""

# Each salt bucket of a hot key holds at most this fraction of an average task's rows.
PART_OF_A_TASK = 0.25
# Without row counts, a key is hot if it has at least this fraction of the rows (at most 200 keys).
HOT_SHARE = 0.005
# Maximum size of a sparse join's Bloom filter in 64-bit words, regardless of the number of keys.
FILTER_WORDS = 2**20


def key_row_count() -> Column:
    """Return the aggregate expression for a lookup table's :data:`KEY_ROWS` column."""
    return F.count("*").alias(KEY_ROWS)


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``rows`` to the lookup ``table``; ``how`` must be ``inner`` or a left join type.

    Hot keys are identified from the table's :data:`KEY_ROWS` column, which is dropped from the
    result. A table that was not aggregated from ``rows`` has no such column, and ``rows`` is then
    scanned for hot keys, so only pass such a table when ``rows`` is cheap to read.

    Rows with a hot key are salted by their input partition ID and their ``spread_by`` columns.
    """
    return join_staged(rows, materialize(table), on, how, spread_by)


def staged_semi_join(
    rows: DataFrame, other_df: DataFrame, on: Sequence[str], columns: Sequence[str] = ()
) -> DataFrame:
    """Semi-join ``rows`` to ``other_df`` and materialize the given ``columns`` (default: all)."""
    keys = materialize(other_df.select(*on).dropna().distinct())
    return materialize(
        join_sparse(rows, keys, on, "left_semi").select(*(columns or rows.columns))
    )


def join_sparse(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Run :func:`join_staged` with a prefilter, for rows that are cheap to read and rarely match.

    A Bloom filter of the table's keys is broadcast, and only the rows that pass it are shuffled.
    The rest are guaranteed not to match. False positives increase the shuffle size but never
    change the result.
    """
    key_types_match = rows.select(*on).dtypes == table.select(*on).dtypes
    if _can_be_broadcast(table) or not key_types_match:
        return join_staged(rows, table, on, how)
    key_hash = F.xxhash64(*on)
    bit1, bit2, bit3 = (
        bit_mask(F.pmod(F.shiftright(key_hash, shift), 64)) for shift in (40, 48, 56)
    )
    word_index = F.pmod(key_hash, FILTER_WORDS)
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = F.broadcast(
        table.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    might_match = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    joined = join_staged(
        rows.join(bloom_filter, might_match, "left_semi"), table, on, how
    )
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(
        rows.join(bloom_filter, might_match, "left_anti"), allowMissingColumns=True
    )


def join_staged(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join like :func:`lookup_join`, given an already materialized table or a selection from one."""
    if _can_be_broadcast(table):
        return rows.join(table.drop(KEY_ROWS), list(on), how)
    key_hash = F.xxhash64(*on)
    has_counts = KEY_ROWS in table.columns
    hot_keys = (
        _hot_keys_from_counts(table, key_hash)
        if has_counts
        else _detect_hot_keys(rows, key_hash)
    )
    known_row_count = (
        table.agg(F.zeroifnull(F.sum(KEY_ROWS))).first()[0] if has_counts else 0
    )
    rows, table = (
        side.join(F.broadcast(hot_keys), key_hash == F.col("_hot_key"), "left")
        for side in (rows, table)
    )
    n_salts = F.coalesce("_salts", F.lit(1))
    # The partition ID spreads exact duplicates across salts and, unlike a random number, is stable
    # across task retries.
    salt_base = F.spark_partition_id() + (
        F.pmod(F.xxhash64(*spread_by), n_salts) if spread_by else 0
    )
    salted = rows.withColumn("_salt", salt_base % n_salts).drop(*hot_keys.columns)
    if known_row_count > ROWS_PER_TASK:
        salted = salted.repartition(
            tasks_for(rows, known_row_count, ROWS_PER_TASK), *on, "_salt"
        )
    replicated = table.withColumn("_salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted.join(
        replicated.drop(KEY_ROWS, *hot_keys.columns), [*on, "_salt"], how
    ).drop("_salt")


def _hot_keys_from_counts(table: DataFrame, key: Column) -> DataFrame:
    """Return the keys that need multiple salts. The result has fewer than ``n_buckets`` rows."""
    n_buckets = shuffle_partitions(table) / PART_OF_A_TASK
    row_fraction = F.try_divide(KEY_ROWS, table.agg(F.sum(KEY_ROWS)).scalar())
    salt_counts = table.select(
        key.alias("_hot_key"), F.ceil(row_fraction * n_buckets).alias("_salts")
    )
    return (
        salt_counts.filter(F.col("_salts") > 1)
        .groupBy("_hot_key")
        .agg(F.max("_salts").alias("_salts"))
    )


def _detect_hot_keys(rows: DataFrame, key: Column) -> DataFrame:
    frequent_keys = (
        rows.select(key.alias("key")).freqItems(["key"], HOT_SHARE).first()[0]
    )
    return rows.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(frequent_keys).cast("array<bigint>")).alias("_hot_key"),
        F.lit(shuffle_partitions(rows)).alias("_salts"),
    )


def _can_be_broadcast(materialized_df: DataFrame) -> bool:
    spark = materialized_df.sparkSession
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    folders = {unquote(url).rpartition("/")[0] for url in materialized_df.inputFiles()}
    size_bytes = sum(files.get_folder_size(spark, folder) for folder in folders)
    return size_bytes <= int(number) * 1024 ** " kmgtp".index(unit)
