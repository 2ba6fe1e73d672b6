"""Compressed integer sequences with vectorized random access to the encoded data."""

from functools import cached_property

import numpy as np

from tillmart.llm import arrays


class PackedInts:
    """Bit-packed integers of a fixed width (up to 56 bits), with a one-byte width header."""

    def __init__(self, raw: np.ndarray) -> None:
        self.width = int(raw[0])
        self._from_each_byte = np.ndarray(
            len(raw) - 8, "<i8", raw, offset=1, strides=(1,)
        )

    @staticmethod
    def encode(values: np.ndarray, width: int) -> bytes:
        """Pack the lowest ``width`` bits of each value, padding the end to allow 64-bit reads."""
        value_bytes = values.astype("<i8").view(np.uint8).reshape(-1, 8)
        bits = np.unpackbits(value_bytes, axis=1, count=width, bitorder="little")
        return (
            bytes([width]) + np.packbits(bits, bitorder="little").tobytes() + bytes(8)
        )

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.width
        values = self._from_each_byte[bit_offsets >> 3]
        bit_offsets &= 7
        values >>= bit_offsets
        values &= (1 << self.width) - 1
        return values


class EliasFano:
    """Elias-Fano encoding of ``n`` non-decreasing integers below ``u``.

    Each value takes about ``2 + log2(u / n)`` bits. The low bits are bit-packed unchanged. Value
    ``i`` with high bits ``h`` sets bit ``h + i`` of a bit vector, so each one bit represents a
    value and each zero bit terminates the bucket for an ``h``.
    """

    def __init__(self, raw: np.ndarray) -> None:
        self._size, self._highest, high_bytes = (
            int(field) for field in raw[:24].view("<i8")
        )
        self._high = raw[24 : 24 + high_bytes]
        self._low = PackedInts(raw[24 + high_bytes :])

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        max_value = int(values.max(initial=0))
        width = max((max_value // max(len(values), 1)).bit_length() - 1, 0)
        bits = np.zeros((max_value >> width) + len(values) + 2, bool)
        bits[(values >> width) + np.arange(len(values))] = True
        high = np.packbits(bits, bitorder="little").tobytes()
        header = np.array([len(values), max_value >> width, len(high)], "<i8").tobytes()
        return header + high + PackedInts.encode(values, width)

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        high = self._ones[indices] - indices
        return (high << self._low.width) | self._low[indices]

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        high = np.minimum(targets >> self._low.width, self._highest + 1)
        low = targets & ((1 << self._low.width) - 1)
        start = self._values_below[high]
        end = self._values_below[high + 1]
        indices = arrays.batch_binary_search(
            start, end, lambda search_ids, middle: self._low[middle] < low[search_ids]
        )
        return indices, (indices < end) & (self._low[indices] == low)

    @cached_property
    def _ones(self) -> np.ndarray:
        """Positions of the set bits. A single scan is cheaper than searching for each one."""
        return _set_bit_positions(self._high)

    @cached_property
    def _values_below(self) -> np.ndarray:
        """For each ``h``, the number of values whose high bits are less than ``h``."""
        zero_positions = _set_bit_positions(~self._high)
        return np.append(0, zero_positions - np.arange(len(zero_positions)))


def _set_bit_positions(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap, bitorder="little").view(bool))
