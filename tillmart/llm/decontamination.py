"""Detect benchmark passages in training documents using suffix arrays.

Each task splits its documents into shards of a few megabytes, builds a suffix array per shard, and
binary searches it for every suffix of every benchmark item. The corpus is not shuffled. The
benchmark is broadcast in blocks of bounded size, with one pass over the corpus per block.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Positions
and lengths are measured in words.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.llm import arrays, tasks
from tillmart.llm.suffix_array import SuffixArray
from tillmart.llm.words import Words
from tillmart.scale.joins import KEY_ROWS, key_row_count, lookup_join

WORD_CHARACTER = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
MIN_WORDS = 10
BLOCK_BYTES = 8 * 2**20

RESULT_SCHEMA = """n_words bigint,
    matches array<struct<start: bigint, length: bigint, item_id: string, item_start: bigint>>"""


def find_benchmark_passages(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    min_words: int = MIN_WORDS,
    text_col: str = "text",
    output_col: str = "overlap",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``(n_words, n_hit, matches)`` with each text's longest verbatim benchmark matches.

    ``benchmark_df`` must have ``item_id`` and ``text`` columns. Each match
    ``(start, length, item_id, item_start)`` is maximal in both directions and covers at least
    ``min_words`` words, or all of a shorter item. ``n_hit`` counts the words covered by any match.
    Null texts and texts without words never match, on either side. Duplicate items are counted
    once, and items with a null ID are reported with a null ``item_id``.

    Long texts are not truncated, each input row produces one output row, and only ``output_col``
    is replaced.
    """
    spark = docs_df.sparkSession
    input_df = docs_df.select(
        F.struct("*").alias("row"), tasks.sanitize_text(text_col).alias("text")
    )
    input_df = input_df.withColumn("digest", F.sha2("text", 256))
    first_block, *remaining_blocks = _blocks(benchmark_df, block_bytes)
    result_df = input_df.withColumn(
        "found", _search(spark, _broadcast_block(first_block), min_words)
    ).drop("text")
    matches = F.col("found.matches")
    if remaining_blocks:
        result_df = lookup_join(
            result_df,
            _matches_by_digest(input_df, remaining_blocks, min_words),
            ["digest"],
            "left",
        )
        matches = F.concat(matches, F.coalesce("more", F.array()))
    matches = F.array_sort(matches)
    overlap = F.struct(
        "found.n_words",
        _count_matched_words(matches).alias("n_hit"),
        matches.alias("matches"),
    )
    return result_df.select(
        F.col("row").withField(output_col, overlap).alias("row")
    ).select("row.*")


def remove_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    min_words: int = MIN_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """Return the original rows for which :func:`find_benchmark_passages` finds no matches."""
    input_df = docs_df.select(F.struct("*").alias("doc"), F.col(text_col).alias("text"))
    overlap_df = find_benchmark_passages(input_df, benchmark_df, min_words)
    return overlap_df.filter(F.size("overlap.matches") == 0).select("doc.*")


def _blocks(benchmark_df: DataFrame, block_bytes: int) -> Iterator[DataFrame]:
    """Deduplicate benchmark items and hash-partition them into blocks targeting ``block_bytes``."""
    items_df = benchmark_df.select(
        F.col("item_id").cast("string"), tasks.sanitize_text("text")
    )
    items_df = items_df.toDF("item_id", "text").distinct()
    total_bytes = (
        items_df.agg(
            F.sum(F.octet_length(F.concat_ws(" ", *items_df.columns)))
        ).first()[0]
        or 0
    )
    num_blocks = total_bytes // block_bytes + 1
    for block_id in range(num_blocks):
        yield items_df.filter(
            F.pmod(F.xxhash64(*items_df.columns), num_blocks) == block_id
        )


def _broadcast_block(block_df: DataFrame) -> Broadcast:
    items = block_df.toArrow().to_pydict()
    return block_df.sparkSession.sparkContext.broadcast(
        (items["item_id"], _split_words(items["text"]))
    )


def _split_words(texts: list[str]) -> Words:
    return Words.split(texts, WORD_CHARACTER).lower(ascii_only=True)


def _search(spark: SparkSession, block_broadcast: Broadcast, min_words: int) -> Column:
    """Search the ``text`` column for one block of items, returning a :data:`RESULT_SCHEMA` struct."""

    def search_shard(texts: list[str]) -> tasks.Columns:
        item_ids, item_words = block_broadcast.value
        words = _split_words(texts)
        matches = SuffixArray(words).longest_matches(item_words, min_words)
        fields = {
            "start": matches["start"],
            "length": matches["length"],
            "item_id": pa.array(item_ids, pa.string()).take(matches["item"]),
            "item_start": matches["item_start"],
        }
        bounds = np.searchsorted(matches["text"], np.arange(len(texts) + 1))
        return words.counts(), arrays.to_list_array(
            pa.record_batch(fields).to_struct_array(), bounds
        )

    return tasks.map_texts(spark, search_shard, RESULT_SCHEMA, "text")


def _matches_by_digest(
    input_df: DataFrame, blocks: list[DataFrame], min_words: int
) -> DataFrame:
    """Search the blocks sequentially and collect their matches into ``more``, per ``digest``."""
    block_results = []
    for block_df in blocks:
        block_broadcast = _broadcast_block(block_df)
        matches = _search(input_df.sparkSession, block_broadcast, min_words)["matches"]
        matched_df = input_df.select("digest", matches.alias("more")).filter(
            F.size("more") > 0
        )
        block_results.append(
            tasks.stage(matched_df.groupBy("digest", "more").agg(key_row_count()))
        )
        block_broadcast.destroy()
    return (
        reduce(DataFrame.union, block_results)
        .groupBy("digest")
        .agg(
            F.flatten(F.collect_list("more")).alias("more"),
            F.max(KEY_ROWS).alias(KEY_ROWS),
        )
    )


def _count_matched_words(matches: Column) -> Column:
    """Count the words covered by at least one match. Matches must be sorted by ``start``."""

    def merge_match(acc: Column, match: Column) -> Column:
        end = F.greatest(acc["end"], match["start"] + match["length"])
        word_count = acc["words"] + end - F.greatest(acc["end"], match["start"])
        return F.struct(word_count.alias("words"), end.alias("end"))

    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        matches, F.struct(zero.alias("words"), zero.alias("end")), merge_match
    )["words"]
