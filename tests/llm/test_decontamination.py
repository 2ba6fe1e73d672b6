"""Tests for benchmark decontamination against a brute-force reference matcher."""

import hashlib
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    with_clashing_columns,
    documents,
    generate_text,
)
from tillmart.llm import decontamination, queries
from tillmart.llm.suffix_array import SuffixArray, sort_suffixes
from tillmart.llm.words import NOT_SPACE, Words

PASSAGE = generate_text(1, 30).split()
ITEMS = [
    (9, " ".join(PASSAGE)),
    (9, " ".join(PASSAGE)),
    (10, " ".join(PASSAGE[15:])),
    (11, "ÉTÉ İstanbul"),
    (12, "La, " * 25),
    (13, None),
    (14, "?!"),
    (None, "12345"),
]
ROWS = EDGE_CASE_ROWS + [
    (20, f"Before. {' - '.join(PASSAGE).upper()}; after"),
    (21, " ".join(PASSAGE[:9])),
    (22, " ".join(PASSAGE[9:19])),
    (23, " ".join([*PASSAGE[:12], "gap", *PASSAGE[13:]])),
    (24, "été İstanbul"),
]
TEXT = st.lists(st.sampled_from("aab"), max_size=14).map(" ".join)
TEXTS = st.lists(TEXT, min_size=1, max_size=4)


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_matches(words, item, min_words):
    """Yield ``(start, length, item_start)`` for each maximal match."""
    for start in range(len(words)):
        for item_start in (i for i, word in enumerate(item) if word == words[start]):
            if not (start and item_start and words[start - 1] == item[item_start - 1]):
                is_equal = [
                    a == b
                    for a, b in zip(words[start : start + len(item)], item[item_start:])
                ]
                length = [*is_equal, False].index(False)
                if length >= min(min_words, len(item)):
                    yield start, length, item_start


def expected_matches(text):
    return [
        (start, length, item_id if item_id is None else str(item_id), item_start)
        for item_id, item in set(ITEMS)
        for start, length, item_start in reference_matches(
            split_words(text), split_words(item), 10
        )
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 2), min_size=2))
def test_suffixes_are_sorted(tokens):
    tokens = [*tokens, 0]
    expected = sorted(range(len(tokens)), key=lambda start: tokens[start:])
    assert sort_suffixes(np.array(tokens)).tolist() == expected


@settings(deadline=None, max_examples=300, database=None)
@given(texts=TEXTS, items=TEXTS, min_words=st.integers(1, 5))
def test_finds_longest_matches_and_offsets(texts, items, min_words):
    shard = SuffixArray(Words.split(texts, NOT_SPACE))
    matches = shard.longest_matches(Words.split(items, NOT_SPACE), min_words).tolist()
    assert sorted(matches) == sorted(
        (text_idx, start, length, item_idx, item_start)
        for text_idx in range(len(texts))
        for item_idx in range(len(items))
        for start, length, item_start in reference_matches(
            texts[text_idx].split(), items[item_idx].split(), min_words
        )
    )


def test_benchmark_overlap_handles_edge_cases(spark, tables):
    expected = []
    for doc_id, text in ROWS:
        matches = expected_matches(text)
        covered = {
            pos
            for start, length, _, _ in matches
            for pos in range(start, start + length)
        }
        item_ids = sorted({match[2] for match in matches} - {None})
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        max_length = max((match[1] for match in matches), default=0)
        counts = len(split_words(text)), len(covered), len(item_ids)
        expected.append((doc_id, *counts, digest, bool(covered), max_length))
    assert_rows_equal(queries.benchmark_overlap(spark, tables(ROWS, ITEMS)), expected)


def test_splitting_benchmark_into_blocks_preserves_matches(spark, as_on_a_cluster):
    benchmark = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    docs = documents(spark, ROWS * 2)
    results = decontamination.find_benchmark_passages(
        docs, benchmark, block_bytes=120
    ).collect()
    assert len(results) == 2 * len(ROWS)
    for row in results:
        assert sorted(map(tuple, row.overlap.matches)) == sorted(
            expected_matches(row.text)
        )


def test_removes_only_contaminated_documents(spark):
    benchmark = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    docs = with_clashing_columns(documents(spark, ROWS))
    expected = [row for row in docs.collect() if not expected_matches(row.text)]
    assert_rows_equal(decontamination.remove_contaminated(docs, benchmark), expected)
