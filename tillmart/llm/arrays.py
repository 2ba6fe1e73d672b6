"""NumPy helpers for ragged arrays: many short lists stored in one flat array.

List ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
MIXERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def lengths_to_bounds(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert list lengths to bounds (cumulative offsets starting at 0)."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=bounds[1:])
    return bounds


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each list along the first axis. Empty lists sum to 0, and booleans sum as integers."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    totals = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype)
    non_empty = bounds[1:] > bounds[:-1]
    totals[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=dtype)
    return totals


def sorted_with_order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative keys and return them with their original indices.

    NumPy's ``sort`` is ten times faster than ``argsort``, so each index is packed into the same
    integer as its key when both fit.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    packed = (keys.astype(np.int64) << index_bits) | np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def batch_binary_search(
    low: np.ndarray,
    high: np.ndarray,
    predicate: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Binary search all ranges at once for the first index where ``predicate`` is false.

    ``predicate(search_ids, indices)`` must be true for a prefix of each range and false after it.
    """
    result = low.copy()
    search_ids = np.arange(len(low))
    while len(active := np.flatnonzero(low < high)):
        search_ids = search_ids[active]
        low = low[active]
        high = high[active]
        middle = (low + high) >> 1
        go_right = predicate(search_ids, middle)
        result[search_ids] = low = np.where(go_right, middle + 1, low)
        high = np.where(go_right, high, middle)
    return result


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers with the bijective SplitMix64 mixer; each bit depends on the whole input."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN
    for shift, multiplier in zip((30, 27), MIXERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash for each n-gram of ``length`` consecutive hashes."""
    num_ngrams = max(len(hashes) - length + 1, 0)
    combined = np.zeros(num_ngrams, np.uint64)
    for offset in range(length):
        combined *= GOLDEN
        combined += hashes[offset : offset + num_ngrams]
    return mix64(combined)


def permutation_coefficients(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return deterministic multipliers and increments for ``count`` permutations of uint32."""
    random_bits = mix64(np.arange(count))
    return random_bits.astype(np.uint32) | np.uint32(1), (
        random_bits >> np.uint64(32)
    ).astype(np.uint32)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Convert values and bounds to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_bytes(values: np.ndarray, bounds: np.ndarray) -> pa.LargeBinaryArray:
    """Serialize each list to bytes, which Spark transfers far more cheaply than numeric arrays."""
    offsets = bounds * (values.itemsize * int(np.prod(values.shape[1:])))
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.ascontiguousarray(values).ravel()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def from_bytes(
    raw: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the output of :func:`to_bytes` into values and bounds."""
    raw = raw.cast(pa.large_binary())
    if isinstance(raw, pa.ChunkedArray):
        raw = raw.combine_chunks()
    _, offsets, data = raw.buffers()
    offsets = np.frombuffer(offsets, np.int64)[raw.offset : raw.offset + len(raw) + 1]
    values = np.frombuffer(data[offsets[0] : offsets[-1]] if data else b"", dtype)
    return values, (offsets - offsets[0]) // np.dtype(dtype).itemsize
