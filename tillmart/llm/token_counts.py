"""Exact token counts without materializing token ids.

A tokenizer first splits a text into pre-tokens, roughly words, and never merges across them. A
text's token count is therefore the sum of frequency times subword count over its distinct
pre-tokens, so the expensive merge step runs only once per distinct pre-token in the corpus.

The most frequent pre-tokens, which include every hot key, are broadcast and joined map-side. Only
the long tail is shuffled.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.llm import arrays, tasks
from tillmart.llm.tokenizing import broadcast_tokenizer

# Work is done once per distinct word in a slice, so larger slices than usual are more efficient.
SLICE_BYTES = 4 * 2**20


def count_tokens(
    docs: DataFrame,
    tokenizer: str,
    keep_cols: Sequence[str] = ("doc_id",),
    text_col: str = "text",
    broadcast_pre_tokens: int = 200_000,
) -> DataFrame:
    """Return ``keep_cols`` and ``n_tokens`` for each row, without adding BOS or EOS tokens.

    A special token's string in the text counts as one token. Null or empty text has zero tokens.
    Each input row produces one output row, including duplicates and rows with null ``keep_cols``.
    An ``n_tokens`` column in ``keep_cols`` is overwritten. Long texts are not truncated, and empty
    input produces empty output.

    ``broadcast_pre_tokens`` caps the lookup table on each executor and does not affect the result.
    """
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer)
    # Equal keys mark duplicate rows within a partition. They are aggregated, then exploded again.
    row_hash = F.xxhash64(tasks.sanitize_text(text_col), F.spark_partition_id())
    key = F.struct(F.struct(*keep_cols).alias("row"), row_hash.alias("tag"))
    texts = docs.select(key.alias("key"), tasks.sanitize_text(text_col).alias("text"))

    piece_counts = tasks.stage(_pieces_per_pre_token(texts, tokenizer_bc))
    most_frequent = piece_counts.orderBy(F.desc("frequency"), "pre_token").limit(
        broadcast_pre_tokens
    )
    lookup_columns = most_frequent.select("pre_token", "pieces").toArrow().to_pydict()
    lookup_bc = docs.sparkSession.sparkContext.broadcast(
        dict(zip(*lookup_columns.values()))
    )
    frequencies = _frequencies(texts, tokenizer_bc, lookup_bc)

    # Salt null pre-tokens with the row hash to avoid skew: they would all land in one partition.
    join_key = F.coalesce("rare_pre_token", F.col("key.tag").cast("string"))
    joined = frequencies.join(
        piece_counts.drop("frequency"), join_key == F.col("pre_token"), "left"
    )
    is_subtotal = F.col("rare_pre_token").isNull()
    token_count = F.col("frequency") * F.when(is_subtotal, 1).otherwise(F.col("pieces"))
    totals = joined.groupBy("key").agg(
        F.sum(token_count).alias("tokens"), F.count_if(is_subtotal).alias("copies")
    )
    output_row = F.col("key.row").withField("n_tokens", F.expr("tokens div copies"))
    exploded = totals.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return exploded.select(output_row.alias("row")).select("row.*")


def _pieces_per_pre_token(texts: DataFrame, tokenizer_bc: Broadcast) -> DataFrame:
    """Return ``(pre_token, frequency, pieces)`` for each distinct pre-token in the corpus."""

    def count_pre_tokens(batch: pa.RecordBatch) -> tasks.Columns:
        vocab, codes, _ = tokenizer_bc.value.pre_tokenize(batch["text"].to_pylist())
        return vocab, np.bincount(codes, minlength=len(vocab))

    def count_pieces(pre_tokens: list[str]) -> tasks.Columns:
        return [list(map(tokenizer_bc.value.pieces, pre_tokens))]

    schema_ddl = "pre_token string, frequency bigint"
    piece_counts = tasks.map_texts(
        texts.sparkSession, count_pieces, "pieces bigint", "pre_token"
    )
    return (
        tasks.map_slices(
            texts.select("text"), count_pre_tokens, schema_ddl, "text", SLICE_BYTES
        )
        .groupBy("pre_token")
        .agg(F.sum("frequency").alias("frequency"))
        .withColumn("pieces", piece_counts["pieces"])
    )


def _frequencies(
    texts: DataFrame, tokenizer_bc: Broadcast, lookup_bc: Broadcast
) -> DataFrame:
    """Return ``(key, rare_pre_token, frequency)`` for each text's pre-tokens not in ``lookup_bc``.

    Each text also gets a subtotal row with a null pre-token, holding the total token count of its
    pre-tokens that are in the lookup.
    """

    def count_pre_tokens(batch: pa.RecordBatch) -> tasks.Columns:
        lookup = lookup_bc.value
        vocab, codes, bounds = tokenizer_bc.value.pre_tokenize(
            batch["text"].to_pylist()
        )
        stride = len(vocab) + 1
        pairs, frequency = np.unique(
            arrays.parent_indices(bounds) * stride + codes, return_counts=True
        )
        doc_idx, vocab_idx = np.divmod(pairs, stride)
        n_pieces = np.array(
            [lookup.get(pre_token, -1) for pre_token in vocab], np.int64
        )[vocab_idx]
        is_rare = n_pieces < 0
        doc_range = np.arange(len(batch) + 1)
        subtotals = arrays.segment_sums(
            frequency * n_pieces * ~is_rare, np.searchsorted(doc_idx, doc_range)
        )
        rare_pre_tokens = pa.array(vocab, pa.string()).take(vocab_idx[is_rare])
        return (
            batch["key"].take(np.concatenate([doc_range[:-1], doc_idx[is_rare]])),
            pa.concat_arrays([pa.nulls(len(batch), pa.string()), rare_pre_tokens]),
            np.concatenate([subtotals, frequency[is_rare]]),
        )

    schema_ddl = (
        f"{texts.select('key').schema.toDDL()}, rare_pre_token string, frequency bigint"
    )
    return tasks.map_slices(texts, count_pre_tokens, schema_ddl, "text", SLICE_BYTES)
