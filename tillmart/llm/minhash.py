"""b-bit MinHash signatures and their keys for multi-index Hamming search.

A signature has one 12-bit symbol per hash permutation (Li and König, 2010), packed five per
chunk. Two texts differ in a symbol with probability at most one minus their Jaccard similarity.
By the pigeonhole principle, signatures of ``m`` chunks that differ in fewer than ``2 * m`` symbols
have a chunk with at most one mismatch (Norouzi, Punjani and Fleet, 2012). Each chunk is therefore
indexed once per symbol position, with that symbol masked out, which guarantees that such a pair
shares a key.
"""

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillmart.llm import arrays, tasks
from tillmart.llm.words import NOT_SPACE, Words

SYMBOL_BITS = 12
CHUNK_SYMBOLS = 5
SYMBOL_MASK = 2**SYMBOL_BITS - 1
SHIFTS = range(0, SYMBOL_BITS * CHUNK_SYMBOLS, SYMBOL_BITS)
# Adding LOW_BITS carries any difference in a symbol's low bits into its top bit.
TOP_BITS = sum(1 << (shift + SYMBOL_BITS - 1) for shift in SHIFTS)
LOW_BITS = 2**SHIFTS.stop - 1 - TOP_BITS

# Number of shingles hashed at a time, sized so that their permuted values fit in the CPU cache.
SHINGLE_BLOCK = 1024


def max_distance(chunks: int) -> int:
    """Return the maximum Hamming distance, in symbols, that guarantees a shared key."""
    return 2 * chunks - 1


def miss_chance(chunks: int, similarity: float) -> float:
    """Return the probability that texts with this similarity exceed :func:`max_distance`."""
    n_symbols = chunks * CHUNK_SYMBOLS
    return sum(
        math.comb(n_symbols, distance)
        * (1 - similarity) ** distance
        * similarity ** (n_symbols - distance)
        for distance in range(max_distance(chunks) + 1, n_symbols + 1)
    )


def sign(texts: list[str], shingle_words: int, chunks: int) -> tasks.Columns:
    """Return the distinct shingle count and MinHash signature of each text."""
    words = Words.split(texts, NOT_SPACE).lower(ascii_only=True)
    multipliers, increments = (
        row[:, None] for row in arrays.permutation_coefficients(chunks * CHUNK_SYMBOLS)
    )
    shingle_counts = np.zeros(len(texts), np.int64)
    min_hashes = np.full((len(texts), len(multipliers)), 2**32 - 1, np.uint32)
    for text_id, hashes in enumerate(np.split(words.hashes(), words.bounds[1:-1])):
        shingles = np.sort(
            arrays.ngram_hashes(hashes, min(shingle_words, len(hashes)) or 1)
        )
        shingle_counts[text_id] = len(shingles) - np.count_nonzero(
            shingles[1:] == shingles[:-1]
        )
        for start in range(0, len(shingles), SHINGLE_BLOCK):
            permuted = multipliers * shingles[start : start + SHINGLE_BLOCK].astype(
                np.uint32
            )
            permuted += increments
            np.minimum(
                min_hashes[text_id], permuted.min(axis=1), out=min_hashes[text_id]
            )
    symbols = (arrays.mix64(min_hashes).astype(np.int64) & SYMBOL_MASK).reshape(
        -1, CHUNK_SYMBOLS
    )
    packed = (symbols << np.array(SHIFTS)).sum(axis=1)
    return shingle_counts, arrays.to_list_array(
        packed, np.arange(len(texts) + 1) * chunks
    )


def chunk_keys(chunk_index: Column, chunk: Column) -> Column:
    """Return a chunk's index keys, each with one symbol replaced by ``chunk_index``."""
    keys = [
        chunk.bitwiseAND(~(SYMBOL_MASK << shift))
        + F.shiftleft(chunk_index.cast("bigint"), shift)
        + (symbol_index << SHIFTS.stop)
        for symbol_index, shift in enumerate(SHIFTS)
    ]
    return F.array(*keys)


def chunk_index_from_key(key: int) -> int:
    """Extract the chunk index encoded in a key."""
    return (key >> SHIFTS[key >> SHIFTS.stop]) & SYMBOL_MASK


def within_max_distance(left: Column, right: Column, chunks: int) -> Column:
    """Check whether two signatures are within :func:`max_distance` of each other."""

    def count_mismatches(left_chunk: Column, right_chunk: Column) -> Column:
        difference = left_chunk.bitwiseXOR(right_chunk)
        carried = (difference.bitwiseAND(LOW_BITS) + LOW_BITS).bitwiseOR(difference)
        return F.bit_count(carried.bitwiseAND(TOP_BITS))

    distance = F.aggregate(
        F.zip_with(left, right, count_mismatches), F.lit(0), lambda acc, x: acc + x
    )
    return distance <= max_distance(chunks)


def first_matching_chunk(signature: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return the index of each candidate's first chunk that shares a key with ``signature``.

    Candidates beyond :func:`max_distance` get -1.
    """
    difference = candidates ^ signature
    mismatches = np.bitwise_count(
        (((difference & LOW_BITS) + LOW_BITS) | difference) & TOP_BITS
    )
    is_within_distance = mismatches.sum(axis=1) <= max_distance(len(signature))
    return np.where(is_within_distance, (mismatches <= 1).argmax(axis=1), -1)
