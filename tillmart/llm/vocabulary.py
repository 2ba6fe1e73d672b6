"""Build a frequency-ranked vocabulary and encode a corpus as blocks of word ids.

The vocabulary is unbounded, so it stays in a DataFrame and only the most frequent words are
broadcast. Each block of texts looks up the ids of its remaining distinct words with a join.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.llm import arrays, tasks
from tillmart.llm.words import NOT_SPACE, Words
from tillmart.scale.ordering import with_row_number
from tillmart.scale.staging import scratch_folder, scratch_scope

UNKNOWN, START, END, FIRST_WORD = range(4)
BROADCAST_WORDS = 500_000
BLOCK_BYTES = 4 * 2**20


@dataclass(frozen=True)
class RunLengthCounts:
    """Run-length encoded counts per id, stored in fewer than ``sqrt(2 * tokens) + 3`` runs."""

    run_bounds: np.ndarray
    run_counts: np.ndarray

    def of(self, ids: np.ndarray) -> np.ndarray:
        return self.run_counts[self.run_bounds.searchsorted(ids, "right") - 1]

    @property
    def tokens(self) -> int:
        """Total number of word and ``END`` tokens."""
        return int((self.run_counts * np.diff(self.run_bounds))[END:].sum())

    @property
    def distinct(self) -> int:
        """Number of distinct words, plus one for ``END`` if the corpus has any texts."""
        return int(np.diff(self.run_bounds)[END:] @ (self.run_counts[END:] > 0))

    @property
    def id_type(self) -> np.dtype:
        """Smallest dtype that can hold every id."""
        return np.min_scalar_type(self.run_bounds[-1])


@dataclass(frozen=True)
class Vocabulary:
    ids: DataFrame
    """``(word, id)`` rows, with ids assigned by descending frequency and ties broken by word."""
    counts: RunLengthCounts


@dataclass(frozen=True)
class TokenStream:
    """The concatenated texts of one block, each encoded as ``START START words END START``."""

    ids: np.ndarray
    """Vocabulary id of each distinct token in the block."""
    slots: np.ndarray
    """Index of each token in ``ids``. Unlike ids, these stay small regardless of corpus size."""
    bounds: np.ndarray


def count_words(docs: DataFrame, text: str = "text") -> Vocabulary:
    """Build a vocabulary from all rows, splitting on ASCII whitespace and lowercasing A-Z."""

    def count_batch(batch: pa.RecordBatch) -> tasks.Columns:
        words = _split_words(batch)
        counts = np.bincount(words.codes, minlength=len(words.distinct))
        return [*words.distinct.to_list(), None], np.append(counts, len(batch))

    texts = docs.select(tasks.sanitize_text(text).alias("text"))
    batch_counts = tasks.map_slices(
        texts, count_batch, "word string, count bigint", "text", BLOCK_BYTES
    )
    totals = tasks.stage(
        batch_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    is_word = F.col("word").isNotNull()
    runs = totals.groupBy(is_word, "count").agg(F.count("*")).collect()
    n_texts = sum(count for is_word_run, count, _ in runs if not is_word_run)
    word_runs = sorted(
        ((count, size) for is_word_run, count, size in runs if is_word_run),
        reverse=True,
    )
    counts, sizes = zip((0, 1), (n_texts, 1), (n_texts, 1), *word_runs)

    ranked = with_row_number(totals.filter(is_word), [-F.col("count"), "word"])
    ids = ranked.select("word", (F.col("position") + (FIRST_WORD - 1)).alias("id"))
    return Vocabulary(
        tasks.stage(ids),
        RunLengthCounts(arrays.lengths_to_bounds(sizes), np.array(counts)),
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    keep_cols: Sequence[str],
    text: str = "text",
) -> DataFrame:
    """Encode texts into staged rows, one per few megabytes of text, keyed by ``block``.

    ``rows`` holds each text's ``keep_cols``. Use :func:`decode_token_stream` to read the rest.
    """
    texts = docs.select(
        F.struct(*keep_cols).alias("row"), tasks.sanitize_text(text).alias("text")
    )

    frequent = vocabulary.ids.filter(F.col("id") < BROADCAST_WORDS).toArrow()
    broadcast_ids = docs.sparkSession.sparkContext.broadcast(
        dict(zip(*frequent.to_pydict().values()))
    )

    def encode_batch(batch: pa.RecordBatch) -> tasks.Columns:
        words = _split_words(batch)
        word_to_id = broadcast_ids.value
        distinct = words.distinct.to_list()
        ids = np.array(
            [word_to_id.get(word, BROADCAST_WORDS) for word in distinct], np.int64
        )
        ids, order = arrays.sorted_with_order(ids)
        ids = ids[ids < BROADCAST_WORDS]
        rare_words = pa.array(
            [distinct[code] for code in order[len(ids) :].tolist()], pa.string()
        )
        return (
            arrays.to_list_array(batch["row"], [0, len(batch)]),
            [_compress(words.counts())],
            [_compress(arrays.sorted_with_order(order)[1][words.codes])],
            [_compress(np.diff(ids, prepend=0))],
            arrays.to_list_array(rare_words, [0, len(rare_words)]),
        )

    rows_ddl = texts.select(F.array("row").alias("rows")).schema.toDDL()
    schema = (
        f"{rows_ddl}, sizes binary, slots binary, id_gaps binary, rare array<string>"
    )
    folder = scratch_folder(docs.sparkSession, "blocks")
    with scratch_scope():
        encoded = tasks.map_slices(texts, encode_batch, schema, "text", BLOCK_BYTES)
        blocks = tasks.stage(
            encoded.withColumn("block", F.monotonically_increasing_id())
        )
        word_id = F.coalesce("id", F.lit(UNKNOWN))
        rare_ids = tasks.stage(
            blocks.select("block", F.posexplode("rare").alias("slot", "word"))
            .join(vocabulary.ids, "word", "left")
            .groupBy("block")
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("slot", word_id.alias("id")))
                ).alias("ids")
            )
            .select("block", F.col("ids.id").alias("rare_ids"))
        )
        return tasks.stage(blocks.drop("rare").join(rare_ids, "block", "left"), folder)


def decode_token_stream(block: pa.RecordBatch | pa.Table) -> TokenStream:
    """Decode a block produced by :func:`encode` into a token stream."""
    sizes, slots, id_gaps = (
        _decompress(block[name][0]) for name in ("sizes", "slots", "id_gaps")
    )
    rare_ids = pc.list_flatten(block["rare_ids"]).to_numpy()
    ids = np.concatenate([np.arange(FIRST_WORD), np.cumsum(id_gaps), rare_ids])
    bounds = arrays.lengths_to_bounds(sizes + 4)
    stream = np.full(bounds[-1], START)
    stream[bounds[1:] - 2] = END
    stream[arrays.concat_ranges(bounds[:-1] + 2, sizes)] = slots + FIRST_WORD
    return TokenStream(ids, stream, bounds)


def _split_words(batch: pa.RecordBatch) -> Words:
    return Words.split(batch["text"].to_pylist(), NOT_SPACE).lower(ascii_only=True)


def _compress(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress uint32 values, so high bytes of small values take little space."""
    byte_planes = values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
    return pa.compress(byte_planes, "zstd", asbytes=True)


def _decompress(raw: pa.BinaryScalar) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.input_stream(raw.as_buffer(), "zstd").read(), np.uint8
    )
    return (
        np.ascontiguousarray(byte_planes.reshape(4, -1).T)
        .view("<u4")
        .ravel()
        .astype(np.int64)
    )
