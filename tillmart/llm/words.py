"""Split a batch of texts into dictionary-encoded words, so each distinct word is processed once."""

import sys
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash

from tillmart.llm import arrays

NOT_SPACE = r"[^\x20\x09-\x0D]"
"""Character class for words delimited only by ASCII whitespace."""


@cache
def character_classes(*patterns: str) -> np.ndarray:
    """Map every code point to the 1-based index of the first pattern it matches, or 0 if none."""
    all_code_points = np.arange(sys.maxunicode + 1, dtype="<u4").tobytes()
    characters = all_code_points.decode("utf-32-le", "surrogatepass")
    classes = np.zeros(len(characters), np.uint8)
    for class_id, pattern in reversed(list(enumerate(patterns, 1))):
        for match in regex.finditer(f"(?V1){pattern}+", characters):
            classes[match.start() : match.end()] = class_id
    return classes


@dataclass(frozen=True)
class Strings:
    """A batch of strings stored as a flat array of code points with offsets."""

    points: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, strings: Sequence[str]) -> "Strings":
        code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
        return cls(
            code_points, arrays.lengths_to_bounds([len(string) for string in strings])
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def to_list(self) -> list[str]:
        joined = self.points.tobytes().decode("utf-32-le")
        return [joined[start:end] for start, end in pairwise(self.bounds.tolist())]

    def count(self, pattern: str) -> np.ndarray:
        """Count the characters in each string that match a character class."""
        return arrays.segment_sums(
            character_classes(pattern)[self.points] > 0, self.bounds
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each string."""
        raw = self._raw().to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))

    def lower(self, ascii_only: bool = False) -> "Strings":
        """Lowercase each character individually, preserving string lengths."""
        distinct_points = np.flatnonzero(np.bincount(self.points, minlength=1))
        lowercase_map = np.arange(distinct_points.max(initial=0) + 1, dtype="<u4")
        for code_point in (
            distinct_points[distinct_points < 128] if ascii_only else distinct_points
        ):
            lowercase_map[code_point] = ord(chr(code_point).lower()[0])
        return Strings(lowercase_map[self.points], self.bounds)

    def numbered(self) -> tuple["Strings", np.ndarray]:
        """Dictionary-encode the strings, returning the distinct values and each string's index."""
        downcast = self.points.astype(np.min_scalar_type(self.points.max(initial=0)))
        encoded = arrays.to_bytes(downcast, self.bounds).dictionary_encode()
        code_points, bounds = arrays.from_bytes(encoded.dictionary, downcast.dtype)
        return Strings(
            code_points.astype("<u4"), bounds
        ), encoded.indices.to_numpy().astype(np.int64)

    def index_in(self, value_set: "Strings") -> np.ndarray:
        """Return the index of each string in ``value_set``, or -1 if it is not found."""
        return (
            pc.index_in(self._raw(), value_set._raw())
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )

    def _raw(self) -> pa.LargeBinaryArray:
        return arrays.to_bytes(self.points, self.bounds)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, flattened and dictionary-encoded."""

    distinct: Strings
    codes: np.ndarray
    """Index of each word in ``distinct``."""
    bounds: np.ndarray
    """Offsets into ``codes`` that delimit each text's words."""
    starts: np.ndarray
    """Start offset of each word within its text."""

    @classmethod
    def split(cls, texts: Sequence[str], *patterns: str) -> "Words":
        """Split texts into words: maximal runs of characters from one of the given classes."""
        strings = Strings.of(texts)
        classes = character_classes(*patterns)[strings.points]
        return cls.cut(strings, classes[1:] != classes[:-1], classes > 0)

    @classmethod
    def cut(
        cls, texts: Strings, split_mask: np.ndarray, keep_mask: np.ndarray
    ) -> "Words":
        """Split texts at ``split_mask`` boundaries, keeping the ``keep_mask`` segments as words."""
        is_boundary = np.ones(len(keep_mask) + 1, bool)
        is_boundary[1:-1] = split_mask
        is_boundary[texts.bounds] = True
        offsets = np.flatnonzero(is_boundary)
        is_word = keep_mask[offsets[:-1]]
        starts = offsets[:-1][is_word]
        lengths = np.diff(offsets)[is_word]
        distinct, codes = Strings(
            texts.points[keep_mask], arrays.lengths_to_bounds(lengths)
        ).numbered()
        bounds = np.searchsorted(starts, texts.bounds)
        return cls(
            distinct,
            codes,
            bounds,
            starts - np.repeat(texts.bounds[:-1], np.diff(bounds)),
        )

    def lower(self, ascii_only: bool = False) -> "Words":
        distinct, codes = self.distinct.lower(ascii_only).numbered()
        return replace(self, distinct=distinct, codes=codes[self.codes])

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def ends(self) -> np.ndarray:
        """Return the end offset of each word within its text."""
        return self.starts + self.distinct.lengths()[self.codes]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self.distinct.hashes()[self.codes]

    def runs(self, labels: np.ndarray) -> np.ndarray:
        """Return the offsets of maximal runs of words with the same label within each text."""
        changes = np.flatnonzero(labels[1:] != labels[:-1]) + 1
        return np.union1d(changes, self.bounds)
