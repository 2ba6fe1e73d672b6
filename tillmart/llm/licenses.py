"""Licence notice detection: MinHash LSH finds candidates, and shingle containment verifies them.

A notice is a small part of its document, so texts are scanned with sliding windows of roughly the
template's size. Each window spans three strides and advances by one, so any notice of up to two
strides fits entirely in some window. Strides are powers of two, which lets the MinHash values of a
longer stride be computed from those of a shorter one.

A window containing a notice has a known lower bound on its Jaccard similarity to the template. The
number of bands is derived from that bound, so the two share a band with the requested probability.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tillmart.llm import arrays, tasks
from tillmart.llm.license_templates import TEMPLATES
from tillmart.llm.words import Words

WORD_CHARACTER = r"[\p{L}\p{N}]"
SHINGLE_WORDS = 2
WINDOW_STRIDES = 3
# The index is broadcast to every executor, so its size is capped.
MAX_TEMPLATE_WORDS = 5_000_000
# Repeated passes over a slice's shingles are fastest when they fit in the CPU cache.
SLICE_BYTES = 2**20
FILTER_BITS = 16

NOTICES_SCHEMA = "notices array<struct<license: string, start: bigint, end: bigint, containment: double>>"


class Notice(NamedTuple):
    license: str
    start: int
    end: int
    containment: float


@dataclass(frozen=True)
class SearchConfig:
    """The containment threshold for a match, and the LSH false negative rate and band size."""

    min_containment: float = 0.85
    miss_chance: float = 1e-3
    band_rows: int = 2

    def bands(self, n_shingles: int, stride: int) -> int:
        """Return the band count needed for a template with ``n_shingles`` distinct shingles."""
        min_overlap = math.ceil(self.min_containment * n_shingles)
        similarity = min_overlap / (WINDOW_STRIDES * stride + n_shingles - min_overlap)
        return math.ceil(
            math.log(self.miss_chance) / math.log1p(-(similarity**self.band_rows))
        )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    config: SearchConfig = SearchConfig(),
    text_col: str = "text",
    output_col: str = "notices",
) -> DataFrame:
    """Add an array of ``(license, start, end, containment)`` notices per text, sorted by start.

    ``templates`` are ``(license, template_text)`` pairs. Matching ignores case, punctuation and
    line breaks. When notices overlap, only the highest-scoring one is kept. The score is the number
    of matched shingles minus twice the number missing, and ties go to the earlier template. A null
    or empty text has no notices.

    Texts are not truncated, the row count is preserved, and only ``output_col`` is overwritten.
    """
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        TemplateIndex(templates, config)
    )

    def scan_batch(texts: list[str]) -> tasks.Columns:
        return [broadcast_index.value.notices(texts)]

    result = tasks.map_texts(
        docs.sparkSession, scan_batch, NOTICES_SCHEMA, text_col, slice_bytes=SLICE_BYTES
    )
    return docs.withColumn(output_col, result["notices"])


class TemplateIndex:
    """An LSH index of the templates' shingle sets and band keys, grouped by stride."""

    def __init__(
        self, templates: Sequence[tuple[str, str]], config: SearchConfig
    ) -> None:
        words = _split_words([template_text for _, template_text in templates])
        if (words.counts() < SHINGLE_WORDS).any() or len(
            words.codes
        ) > MAX_TEMPLATE_WORDS:
            raise ValueError(
                "A template has too few words, or all together have too many."
            )
        self._search = config
        self._vocabulary = words.distinct
        self._licenses = [license for license, _ in templates]
        spans = [slice(*bounds) for bounds in zip(words.bounds, words.bounds[1:])]
        self._shingles = [set(_shingles(words.codes[span])) for span in spans]
        self._strides = [
            _stride(int(size) - SHINGLE_WORDS + 1) for size in words.counts()
        ]
        # Use the maximum band count per stride; its other templates get those bands at no extra cost.
        band_counts: dict[int, int] = {}
        for shingles, stride in zip(self._shingles, self._strides):
            band_counts[stride] = max(
                band_counts.get(stride, 0), config.bands(len(shingles), stride)
            )

        n_bands = max(band_counts.values(), default=0)
        self._bands: list[dict[int, dict[int, list[int]]]] = [
            {} for _ in range(n_bands)
        ]
        shape = len(self._bands), config.band_rows, 1
        self._permutations = [
            row.reshape(shape)
            for row in arrays.permutation_coefficients(math.prod(shape))
        ]
        hashes = words.hashes()
        for template_id, span in enumerate(spans):
            shingles = _shingle_hashes(hashes[span])
            for band in range(band_counts[self._strides[template_id]]):
                (key,) = _band_keys(
                    self._permuted(shingles, band).min(axis=1, keepdims=True)
                )
                by_key = self._bands[band].setdefault(self._strides[template_id], {})
                by_key.setdefault(int(key), []).append(template_id)

    def notices(self, texts: Sequence[str]) -> list[list[Notice]]:
        """Return the licence notices found in each text."""
        words = _split_words(texts)
        codes = words.distinct.index_in(self._vocabulary)[words.codes]
        ends = words.ends()
        matches = []
        for text_id, template_id, first, last in self._candidates(words):
            template_shingles = self._shingles[template_id]
            window_size = WINDOW_STRIDES * self._strides[template_id]
            for n_matched, start, end in self._contained(
                codes[first:last], template_shingles, window_size
            ):
                span = int(words.starts[first + start]), int(ends[first + end])
                notice = Notice(
                    self._licenses[template_id],
                    *span,
                    n_matched / len(template_shingles),
                )
                score = n_matched - 2 * (len(template_shingles) - n_matched)
                matches.append(
                    (-score, template_id, end - start, first + start, text_id, notice)
                )

        notices: list[list[Notice]] = [[] for _ in texts]
        is_covered = np.zeros(len(codes), bool)
        for _, _, length, start, text_id, notice in sorted(matches):
            if not is_covered[start : start + length + 1].any():
                is_covered[start : start + length + 1] = True
                notices[text_id].append(notice)
        return [
            sorted(text_notices, key=lambda notice: notice.start)
            for text_notices in notices
        ]

    def _candidates(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """Yield a ``(text_id, template_id, start, end)`` word range around each band collision."""
        # Align each text to the longest stride so its windows do not depend on its batch position.
        max_stride = max(self._strides, default=1)
        sizes = np.maximum(words.counts() - SHINGLE_WORDS + 1, 0)
        padded_bounds = arrays.lengths_to_bounds(-(-sizes // max_stride) * max_stride)
        text_ids = arrays.parent_indices(padded_bounds)
        offsets = np.minimum(
            np.arange(len(text_ids)) - padded_bounds[text_ids], sizes[text_ids] - 1
        )
        shingles = _shingle_hashes(words.hashes())[words.bounds[text_ids] + offsets]
        for template_id, pos in set(self._collisions(shingles, padded_bounds)):
            text_id = text_ids[pos]
            stride = self._strides[template_id]
            start = words.bounds[text_id] + pos - padded_bounds[text_id]
            end = start + (WINDOW_STRIDES + 1) * stride + SHINGLE_WORDS - 1
            text_start, text_end = words.bounds[text_id : text_id + 2]
            yield text_id, template_id, max(start - stride, text_start), min(
                end, text_end
            )

    def _collisions(
        self, shingles: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(template_id, first_shingle)`` for each band shared by a template and a window."""
        text_ends = np.unique(bounds)[1:]
        for band, by_stride in enumerate(self._bands):
            min_hashes, stride = self._permuted(shingles, band), 1
            for target_stride, by_key in sorted(by_stride.items()):
                while stride < target_stride:
                    min_hashes, stride = (
                        np.minimum(min_hashes[:, ::2], min_hashes[:, 1::2]),
                        2 * stride,
                    )
                keys = _band_keys(_window_minima(min_hashes, text_ends // stride - 1))
                prefix_filter = np.zeros(2**FILTER_BITS, bool)
                prefix_filter[[key >> (32 - FILTER_BITS) for key in by_key]] = True
                windows = np.flatnonzero(prefix_filter.take(keys >> (32 - FILTER_BITS)))
                for window, key in zip(windows.tolist(), keys[windows].tolist()):
                    yield from (
                        (template_id, window * stride)
                        for template_id in by_key.get(key, ())
                    )

    def _contained(
        self, codes: np.ndarray, template_shingles: set[tuple], window_size: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(n_matched, first_word, last_word)`` per shingle window meeting ``min_containment``."""
        hits = [
            (pos, shingle)
            for pos, shingle in enumerate(_shingles(codes))
            if shingle in template_shingles
        ]
        min_overlap = math.ceil(self._search.min_containment * len(template_shingles))
        for first_hit in range(len(hits) - min_overlap + 1):
            start = hits[first_hit][0]
            window_hits = [
                (shingle, pos)
                for pos, shingle in hits[first_hit:]
                if pos < start + window_size
            ]
            first_positions = dict(reversed(window_hits))
            if len(first_positions) >= min_overlap:
                yield len(first_positions), start, max(
                    first_positions.values()
                ) + SHINGLE_WORDS - 1

    def _permuted(self, shingles: np.ndarray, band: int) -> np.ndarray:
        multipliers, increments = self._permutations
        permuted = multipliers[band] * shingles
        permuted += increments[band]
        return permuted


def _split_words(texts: Sequence[str]) -> Words:
    return Words.split(texts, WORD_CHARACTER).lower()


def _shingles(codes: np.ndarray) -> Iterator[tuple]:
    return zip(*[codes[offset:].tolist() for offset in range(SHINGLE_WORDS)])


def _shingle_hashes(word_hashes: np.ndarray) -> np.ndarray:
    return arrays.ngram_hashes(word_hashes, SHINGLE_WORDS).astype(np.uint32)


def _stride(n_shingles: int) -> int:
    """Return the smallest stride at which ``n_shingles`` shingles fit in a window at any offset."""
    stride = 2
    while (WINDOW_STRIDES - 1) * stride + 1 < n_shingles:
        stride *= 2
    return stride


def _window_minima(
    min_hashes: np.ndarray, last_stride_indices: np.ndarray
) -> np.ndarray:
    """Compute sliding-window minima from per-stride minima, without crossing text boundaries."""
    for _ in range(WINDOW_STRIDES - 1):
        merged = np.empty_like(min_hashes)
        np.minimum(min_hashes[:, :-1], min_hashes[:, 1:], out=merged[:, :-1])
        merged[:, last_stride_indices] = min_hashes[:, last_stride_indices]
        min_hashes = merged
    return min_hashes


def _band_keys(min_hashes: np.ndarray) -> np.ndarray:
    """Hash each column to a 32-bit band key."""
    keys = np.zeros(min_hashes.shape[1], np.uint32)
    for row in min_hashes:
        keys += row
        keys *= arrays.GOLDEN.astype(np.uint32)
    return keys
