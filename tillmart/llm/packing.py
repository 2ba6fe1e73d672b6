"""Pack tokenized documents into training sequences using best-fit decreasing bin packing.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language
Modeling", 2024). Pieces of equal length are interchangeable, so the packing plan for the whole
corpus is computed from a histogram of piece lengths, whose size depends only on the capacity. Each
piece is then assigned a position from its rank. The result matches a single best-fit decreasing
pass over all pieces, regardless of partitioning.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.llm import arrays, tasks
from tillmart.llm.tokenizing import broadcast_tokenizer
from tillmart.scale.ordering import with_row_number

CAPACITY = 2048


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer: str,
    eos_id: int,
    capacity: int = CAPACITY,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and split it into pieces of up to ``capacity`` tokens.

    Returns ``(doc_id, piece, start, length, ids)``, where ``ids`` holds little-endian uint32
    values. A null or empty text yields one piece containing only ``eos_id``. Every row yields its
    own pieces, including duplicates and rows with a null id. Other columns are ignored, and empty
    input produces no pieces.
    """
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer)

    def tokenize_batch(batch: pa.RecordBatch) -> tasks.Columns:
        ids, bounds = tokenizer_bc.value.encode(batch["text"].to_pylist())
        ids = np.insert(ids, bounds[1:], eos_id)
        doc_lengths = np.diff(bounds) + 1
        piece_bounds = arrays.lengths_to_bounds(-(-doc_lengths // capacity))
        doc_index = arrays.parent_indices(piece_bounds)
        piece_index = np.arange(len(doc_index)) - piece_bounds[doc_index]
        lengths = np.minimum(doc_lengths[doc_index] - piece_index * capacity, capacity)
        id_bytes = arrays.to_bytes(ids, arrays.lengths_to_bounds(lengths))
        return (
            batch["doc_id"].take(doc_index),
            piece_index,
            piece_index * capacity,
            lengths,
            id_bytes,
        )

    texts = docs.select(
        F.col(doc_id).alias("doc_id"), tasks.sanitize_text(text).alias("text")
    )
    schema = f"doc_id {texts.dtypes[0][1]}, piece int, start bigint, length bigint, ids binary"
    return tasks.map_slices(texts, tokenize_batch, schema, "text")


def pack(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    length: str = "length",
    tie_breakers: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in it, both contiguous from 0.

    Existing columns with those names are overwritten. Pieces of equal length are ordered by
    ``tie_breakers``, nulls first. Raises ``ValueError`` if a length is null or outside 1 to
    ``capacity``. Duplicate pieces are placed separately, and empty input produces no rows.
    """
    staged = tasks.stage(
        pieces.select(
            F.struct("*").alias("row"),
            F.col(length).alias("size"),
            F.struct(*tie_breakers).alias("ties"),
        )
    )
    # Map all invalid lengths to null so that at most capacity + 1 rows are collected.
    valid_length = F.when(F.col("size").between(1, capacity), F.col("size"))
    histogram = dict(staged.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}."
        )
    plan = np.array(list(best_fit_decreasing(histogram, capacity)), np.int64)
    placements = staged.sparkSession.createDataFrame(
        pa.table(
            list(plan.reshape(-1, len(Placement._fields)).T), names=Placement._fields
        )
    )

    ranked = with_row_number(staged, [-F.col("size"), "ties"])
    local_index = F.col("position") - 1 - F.col("first_piece")
    join_condition = (F.col("size") == F.col("length")) & local_index.between(
        0, F.col("pieces") - 1
    )
    sequence_id = F.col("first_bin") + F.call_function(
        "div", local_index, F.col("per_bin")
    )
    offset = F.col("filled") + local_index % F.col("per_bin") * F.col("length")
    packed_row = (
        F.col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    joined = ranked.join(F.broadcast(placements), join_condition)
    return joined.select(packed_row.alias("row")).select("row.*")


def build_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into ``(sequence_id, length, offsets, ids)`` training sequences."""
    sorted_parts = F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias(
        "parts"
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_parts
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.col("parts.offset").alias("offsets"),
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
    )


class Placement(NamedTuple):
    """An assignment of consecutive equal-length pieces to consecutive bins, ``per_bin`` each."""

    length: int
    first_piece: int
    pieces: int
    first_bin: int
    per_bin: int
    filled: int


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Assign each piece, longest first, to the best-fitting bin, opening a new bin if none fits.

    A bin that receives a piece remains the best fit for that length until it runs out of space, so
    whole runs of equally full bins are filled in one step. Each length splits at most one run into
    three, and a bin holds fewer than ``sqrt(2 * capacity)`` distinct lengths, so the number of
    placements is bounded regardless of the number of pieces.
    """
    open_bins = OpenBins(capacity)
    n_opened = 0
    n_placed = 0
    for length, n_pending in sorted(histogram.items(), reverse=True):
        while n_pending:
            run = open_bins.take_tightest(length)
            if run is None:
                run = capacity, n_opened, -(-n_pending // (capacity // length))
                n_opened += run[2]
            free_space, first_bin, n_bins = run
            per_bin = free_space // length
            n_assigned = min(n_pending, n_bins * per_bin)
            yield Placement(
                length, n_placed, n_assigned, first_bin, per_bin, capacity - free_space
            )
            n_full, remainder = divmod(n_assigned, per_bin)
            n_used = n_full + (remainder > 0)
            open_bins.add(free_space - per_bin * length, first_bin, n_full)
            open_bins.add(
                free_space - remainder * length, first_bin + n_full, n_used - n_full
            )
            open_bins.add(free_space, first_bin + n_used, n_bins - n_used)
            n_placed = n_placed + n_assigned
            n_pending = n_pending - n_assigned


class OpenBins:
    """Runs of consecutive bins, indexed by free space in a segment tree.

    Leaf ``r`` stores ``r`` while some bin has that much free space, and each internal node stores
    the maximum of its children. Finding the best fit takes one root-to-leaf traversal.
    """

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._runs: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def add(self, free_space: int, first_bin: int, n_bins: int) -> None:
        """Add a run of ``n_bins`` bins starting at ``first_bin``, each with ``free_space`` left."""
        if free_space and n_bins:
            self._runs[free_space].append((first_bin, n_bins))
            self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, int, int] | None:
        """Pop the best-fitting ``(free_space, first_bin, n_bins)`` run for ``length``, if any."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        free_space = node - self._leaves
        first_bin, n_bins = self._runs[free_space].pop()
        self._refresh(free_space)
        return free_space, first_bin, n_bins

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most_room[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._most_room[node] = max(self._most_room[2 * node : 2 * node + 2])
