"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Every n-gram of ``gram_size`` characters is hashed, and the minimum of each sliding window of
``window_size`` hashes is selected along with its position. Two texts with a common substring of
``gram_size + window_size - 1`` characters are guaranteed to share a selected hash. About
``2 / (window_size + 1)`` of all hashes are selected.
"""

from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.llm import arrays, tasks

GRAM_SIZE = 16
WINDOW_SIZE = 16

FINGERPRINT_DTYPE = np.dtype([("hash", "<u8"), ("position", "<u4")])
"""Record type of one selected hash. A fingerprint packs these records in position order."""

BASE = int(arrays.GOLDEN)
INVERSE_BASE = pow(BASE, -1, 2**64)


def add_fingerprint_hashes(
    docs: DataFrame,
    gram_size: int = GRAM_SIZE,
    window_size: int = WINDOW_SIZE,
    text: str = "text",
    output: str = "marks",
) -> DataFrame:
    """Add an array of each text's selected ``(hash, position)`` pairs, to explode into an index.

    Null and empty texts get an empty array. A text shorter than ``gram_size`` is hashed whole, and
    one with fewer than ``window_size`` hashes keeps only the minimum.

    Long texts are processed in full, the row count is preserved, and only ``output`` is replaced.
    """

    def fingerprint_batch(texts: list[str]) -> tasks.Columns:
        fingerprints = [winnow(doc, gram_size, window_size) for doc in texts]
        entries = np.concatenate(fingerprints)
        fields = [
            entries["hash"].astype(np.int64),
            entries["position"].astype(np.int64),
        ]
        records = pa.StructArray.from_arrays(fields, FINGERPRINT_DTYPE.names)
        return [
            arrays.to_list_array(
                records, arrays.lengths_to_bounds([len(fp) for fp in fingerprints])
            )
        ]

    schema = "marks array<struct<hash: bigint, position: bigint>>"
    return docs.withColumn(
        output,
        tasks.map_texts(docs.sparkSession, fingerprint_batch, schema, text).marks,
    )


def compare_fingerprints(
    docs: DataFrame,
    text_cols: Sequence[str],
    gram_size: int = GRAM_SIZE,
    window_size: int = WINDOW_SIZE,
    output: str = "fingerprints",
) -> DataFrame:
    """Add a struct with a ``(fingerprint, likeness)`` field for each column in ``text_cols``.

    ``likeness`` is the Jaccard similarity between a text's selected hashes and those of the first
    text. Null and empty texts have empty fingerprints, and two empty fingerprints score 1.

    Long texts are processed in full, the row count is preserved, and only ``output`` is replaced.
    """

    def compare_batch(*columns: list[str]) -> tasks.Columns:
        @cache
        def get_fingerprint(text: str) -> tuple[bytes, np.ndarray]:
            entries = winnow(text, gram_size, window_size)
            return entries.tobytes(), np.unique(entries["hash"])

        return [
            [
                (
                    get_fingerprint(text)[0],
                    likeness(get_fingerprint(first)[1], get_fingerprint(text)[1]),
                )
                for first, text in zip(columns[0], column)
            ]
            for column in columns
        ]

    schema = ", ".join(
        f"`{name}` struct<fingerprint: binary, likeness: double>" for name in text_cols
    )
    comparisons = tasks.map_texts(docs.sparkSession, compare_batch, schema, *text_cols)
    return docs.withColumn(output, comparisons)


def fingerprint_size(fingerprint: Column) -> Column:
    """Return the number of hashes in a fingerprint."""
    return (F.octet_length(fingerprint) / FINGERPRINT_DTYPE.itemsize).cast("bigint")


def winnow(text: str, gram_size: int, window_size: int) -> np.ndarray:
    """Return a text's fingerprint records. Ties within a window go to the rightmost hash."""
    hashes = rolling_hashes(text, gram_size)
    minima = hashes
    positions = np.arange(len(hashes), dtype=np.uint32)
    span = 1
    window_size = min(window_size, len(hashes))
    while span < window_size:
        step = min(span, window_size - span)
        right_is_min = minima[step:] <= minima[:-step]
        minima = np.minimum(minima[step:], minima[:-step])
        # For two overlapping windows, the right window's argmin is never before the left window's.
        positions = np.maximum(positions[:-step], positions[step:] * right_is_min)
        span += step
    selected = positions[np.diff(positions, prepend=-1) > 0]
    entries = np.empty(len(selected), FINGERPRINT_DTYPE)
    entries["hash"], entries["position"] = hashes[selected], selected
    return entries


def rolling_hashes(text: str, gram_size: int) -> np.ndarray:
    """Compute the bit-mixed Karp-Rabin hash of every character n-gram, each in constant time.

    An n-gram's polynomial is the difference of two prefix sums, rescaled to start at power 0.
    """
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    gram_size = max(min(gram_size, len(code_points)), 1)
    prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
    np.cumsum(code_points * _powers(BASE, len(code_points)), out=prefix_sums[1:])
    gram_sums = prefix_sums[gram_size:] - prefix_sums[:-gram_size]
    return arrays.mix64(
        gram_sums * _powers(INVERSE_BASE, len(gram_sums)) + np.uint64(gram_size << 32)
    )


def likeness(first: np.ndarray, second: np.ndarray) -> float:
    """Return the Jaccard similarity of two arrays of distinct hashes, or 1 if both are empty."""
    intersection_size = len(np.intersect1d(first, second, assume_unique=True))
    union_size = len(first) + len(second) - intersection_size
    return intersection_size / union_size if union_size else 1.0


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)
