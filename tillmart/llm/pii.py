"""Detect and mask personally identifiable information (PII).

Regular expressions detect fixed-format PII. A skip-chain conditional random field (CRF) adds
entities that depend on context, such as names and phone numbers without a country code. Its skip
edges connect a capitalized word to its other capitalized or all-caps mentions, so "Dear Ada" in the
first line also identifies a standalone "ADA" in the last.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tillmart.llm import arrays, skip_chain, tasks
from tillmart.llm.pii_examples import Example
from tillmart.llm.pii_patterns import Span, pattern_spans
from tillmart.llm.words import Strings, Words, character_classes

# A token is a run of letters, digits, line breaks or other non-whitespace characters.
TOKEN_CLASSES = (r"[\p{L}\p{M}]", r"\p{N}", r"[\r\n]", r"\S")
CLOSING, LOWER, NUMBER, LINE_BREAK, SYMBOL, STYLED, CAPITALIZED, UPPER = SHAPES = range(
    8
)

# Context window: relative offsets of the tokens whose word and shape are used as features.
CONTEXT = (-3, -2, -1, 0, 1)
# Less frequent words in the training examples map to a single out-of-vocabulary token.
MIN_WORD_COUNT = 10
# False positives damage the text, so a PII label must be this many times likelier than non-PII.
MIN_ODDS = 4
# Message passing needs several arrays per token, so the tagger uses smaller slices than most steps.
SLICE_BYTES = 2**19

SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"


@dataclass(frozen=True)
class Tagger:
    """A PII tagger fitted by :func:`train`. Label 0 is non-PII; label ``i + 1`` is ``kinds[i]``."""

    kinds: list[str]
    vocabulary: Strings
    potentials: skip_chain.Potentials

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return each text's spans of consecutive tokens confidently tagged as the same kind."""
        tokens = Words.split(texts, *TOKEN_CLASSES)
        graph = _build_graph(tokens, self.vocabulary)
        marginals = skip_chain.marginals(graph, self.potentials)
        marginals[0] *= MIN_ODDS
        labels = np.delete(marginals.argmax(axis=0), graph.closing)
        runs = tokens.runs(labels)
        text_indices = arrays.parent_indices(tokens.bounds)
        ends = tokens.ends()
        spans: list[list[Span]] = [[] for _ in texts]
        for run in np.flatnonzero(labels[runs[:-1]]):
            first, last = runs[run], runs[run + 1] - 1
            kind = self.kinds[labels[first] - 1]
            spans[text_indices[first]].append(
                Span(kind, int(tokens.starts[first]), int(ends[last]))
            )
        return spans


def train(examples: Sequence[Example]) -> Tagger:
    """Train a tagger on a bounded list of annotated texts with arbitrary span kinds.

    If no annotations are available, generate examples with :mod:`tillmart.llm.pii_examples`.
    """
    kinds = sorted({span.kind for _, spans in examples for span in spans})
    tokens = Words.split([text for text, _ in examples], *TOKEN_CLASSES)
    labels = np.zeros(len(tokens.codes), np.int64)
    for (_, spans), first, last in zip(examples, tokens.bounds, tokens.bounds[1:]):
        for span in spans:
            start, end = first + tokens.starts[first:last].searchsorted(
                [span.start, span.end]
            )
            labels[start:end] = kinds.index(span.kind) + 1

    lowercased = tokens.lower()
    word_counts = zip(lowercased.distinct.to_list(), np.bincount(lowercased.codes))
    vocabulary = Strings.of(
        [word for word, count in word_counts if count >= MIN_WORD_COUNT]
    )
    potentials = skip_chain.fit(
        _build_graph(tokens, vocabulary), _pad_texts(labels, tokens), len(kinds) + 1
    )
    return Tagger(kinds, vocabulary, potentials)


def find_personal_data(
    docs: DataFrame, tagger: Tagger, text: str = "text", output: str = "personal_data"
) -> DataFrame:
    """Detect PII and add a ``(pattern_spans, spans, masked_text)`` struct column.

    Spans are ``(kind, start, end)``, sorted by start. ``spans`` contains all pattern spans plus the
    tagger spans that do not overlap them. ``masked_text`` replaces each span with ``<KIND>`` and is
    null if there are no spans, as for null or empty text. Overlapping pattern spans are fully
    masked and each get their own placeholder.

    Long texts are not truncated, the row count is preserved, and only ``output`` is overwritten.
    """
    tagger_bc = docs.sparkSession.sparkContext.broadcast(tagger)

    def detect_and_mask(texts: list[str]) -> tasks.Columns:
        regex_spans = [pattern_spans(doc_text) for doc_text in texts]
        spans = list(map(_merged, regex_spans, tagger_bc.value.spans(texts)))
        return regex_spans, spans, list(map(_mask_spans, texts, spans))

    schema = f"pattern_spans {SPANS_TYPE}, spans {SPANS_TYPE}, masked_text string"
    pii_col = tasks.map_texts(
        docs.sparkSession, detect_and_mask, schema, text, slice_bytes=SLICE_BYTES
    )
    return docs.withColumn(output, pii_col)


def _mask_spans(text: str, spans: list[Span]) -> str | None:
    parts, cursor = [], 0
    for span in spans:
        parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]]) if spans else None


def _merged(certain: list[Span], tagged: list[Span]) -> list[Span]:
    if not tagged:
        return certain
    is_covered = np.zeros(max(span.end for span in certain + tagged), bool)
    for span in certain:
        is_covered[span.start : span.end] = True
    non_overlapping = [
        span for span in tagged if not is_covered[span.start : span.end].any()
    ]
    return sorted(certain + non_overlapping, key=lambda span: span.start)


def _build_graph(tokens: Words, vocabulary: Strings) -> skip_chain.Graph:
    lowercased = tokens.lower()
    shapes = _word_shapes(tokens.distinct)[tokens.codes]
    mention_keys = (
        arrays.parent_indices(tokens.bounds) * len(lowercased.distinct)
        + lowercased.codes
    )
    shapes[_is_emphasis_caps(tokens, shapes, mention_keys)] = STYLED
    is_proper = shapes >= CAPITALIZED
    # Emails and URLs lowercase names too, so only lowercase use in prose indicates a common word.
    prose_keys = mention_keys[(shapes == LOWER) & ~_is_in_email_or_url(tokens)]
    is_common = is_proper.copy()
    is_common[is_proper] = _isin_sorted(mention_keys[is_proper], prose_keys)

    word_ids = _pad_texts(
        (lowercased.distinct.index_in(vocabulary) + 1)[lowercased.codes], tokens
    )
    shapes, is_proper_padded = _pad_texts(shapes, tokens), _pad_texts(is_proper, tokens)
    skip_edges = _skip_edges(np.flatnonzero(is_proper_padded), mention_keys[is_proper])
    # Repeated words are scored two mentions at a time, so each carries only part of the prior.
    mention_type = is_proper_padded.astype(np.int64)
    mention_type[np.concatenate(skip_edges)] = 2
    shape_trigrams = (np.roll(shapes, 1) * len(SHAPES) + shapes) * len(
        SHAPES
    ) + np.roll(shapes, -1)
    templates = [
        *[(np.roll(word_ids, -offset), len(vocabulary) + 1) for offset in CONTEXT],
        *[(np.roll(shapes, -offset), len(SHAPES)) for offset in CONTEXT],
        (shape_trigrams, len(SHAPES) ** 3),
        (mention_type, 3),
        (mention_type * _pad_texts(is_common, tokens), 3),
    ]
    feature_bounds = arrays.lengths_to_bounds([size for _, size in templates])
    return skip_chain.Graph(
        features=[
            start + values for start, (values, _) in zip(feature_bounds, templates)
        ],
        n_features=int(feature_bounds[-1]),
        closing=np.flatnonzero(shapes == CLOSING),
        skips=skip_edges,
    )


def _pad_texts(values: np.ndarray, tokens: Words) -> np.ndarray:
    """Pad ``values`` with zeros after each text so no context window reaches another text."""
    return np.insert(values, np.repeat(tokens.bounds[1:], max(map(abs, CONTEXT))), 0)


def _word_shapes(words: Strings) -> np.ndarray:
    first_chars = words.points[words.bounds[:-1]]
    shapes = character_classes(*TOKEN_CLASSES)[first_chars].astype(np.int64)
    is_capitalized = character_classes(r"\p{Lu}")[first_chars] > 0
    shapes[is_capitalized] = np.where(words.count(r"\p{Ll}") > 0, CAPITALIZED, UPPER)[
        is_capitalized
    ]
    return shapes


def _is_emphasis_caps(
    tokens: Words, shapes: np.ndarray, mention_keys: np.ndarray
) -> np.ndarray:
    """Flag tokens that are capitalized for emphasis.

    These are capitalized words repeated consecutively, and all-caps words in a text where they
    make up at least a third of the all-caps and lowercase words.
    """
    n_upper, n_lower = (
        arrays.segment_sums(shapes == shape, tokens.bounds) for shape in (UPPER, LOWER)
    )
    is_styled = (shapes == UPPER) & np.repeat(2 * n_upper >= n_lower, tokens.counts())
    repeat_indices = np.flatnonzero(
        (np.diff(mention_keys) == 0) & (shapes[1:] >= CAPITALIZED)
    )
    is_styled[repeat_indices] = is_styled[repeat_indices + 1] = True
    return is_styled


def _is_in_email_or_url(tokens: Words) -> np.ndarray:
    """Flag tokens in a whitespace-free run that contains an @ or an interior dot or slash."""
    is_adjacent = np.zeros(len(tokens.codes) + 1, bool)
    is_adjacent[1:-1] = tokens.starts[1:] == tokens.ends()[:-1]
    is_adjacent[tokens.bounds] = False
    has_at, has_separator = (
        tokens.distinct.count(pattern)[tokens.codes] > 0 for pattern in ("@", "[./]")
    )
    is_address_marker = has_at | (has_separator & is_adjacent[:-1] & is_adjacent[1:])
    run_bounds = np.flatnonzero(~is_adjacent)
    return np.repeat(
        arrays.segment_sums(is_address_marker, run_bounds) > 0, np.diff(run_bounds)
    )


def _isin_sorted(values: np.ndarray, test_values: np.ndarray) -> np.ndarray:
    test_values = np.append(np.sort(test_values), -1)
    return test_values[test_values[:-1].searchsorted(values)] == values


def _skip_edges(
    token_indices: np.ndarray, mention_keys: np.ndarray
) -> skip_chain.Edges:
    """Link each token to the next mention of its word, connecting all mentions in linear space."""
    order = np.argsort(mention_keys, kind="stable")
    is_repeat = np.diff(mention_keys[order]) == 0
    return token_indices[order][:-1][is_repeat], token_indices[order][1:][is_repeat]
