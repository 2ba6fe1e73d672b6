"""Tests for winnowing fingerprint selection and its match detection guarantee."""

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    with_clashing_columns,
    documents,
    generate_text,
)
from tillmart.llm import winnowing

TEXT = st.text("abé😀", max_size=60)


@settings(deadline=None, max_examples=300, database=None)
@given(text=TEXT, gram=st.integers(1, 4), window=st.integers(1, 9))
def test_selects_rightmost_minimum_hash_per_window(text, gram, window):
    ngrams = [text[i : i + gram] for i in range(max(len(text) - gram + 1, bool(text)))]
    hashes = [int(winnowing.rolling_hashes(ngram, gram)[0]) for ngram in ngrams]
    selected_positions = {
        min(
            reversed(range(start, min(start + window, len(hashes)))),
            key=hashes.__getitem__,
        )
        for start in range(max(len(hashes) - window + 1, bool(hashes)))
    }
    expected = [(hashes[pos], pos) for pos in sorted(selected_positions)]
    assert winnowing.winnow(text, gram, window).tolist() == expected


@settings(deadline=None, database=None)
@given(
    passage=st.text(min_size=31, max_size=31), padding=st.tuples(TEXT, TEXT, TEXT, TEXT)
)
def test_detects_shared_passage_at_guarantee_threshold(passage, padding):
    def get_aligned_fingerprints(prefix, suffix):
        fingerprints = winnowing.winnow(prefix + passage + suffix, 16, 16).tolist()
        return {(hash_value, pos - len(prefix)) for hash_value, pos in fingerprints}

    assert get_aligned_fingerprints(*padding[:2]) & get_aligned_fingerprints(
        *padding[2:]
    )


def test_fingerprint_positions_locate_shared_passage(spark):
    rows = [
        (1, f"{generate_text(1, 20)} {generate_text(3, 20)}"),
        (2, f"{generate_text(3, 20)} {generate_text(2, 20)}"),
        (3, None),
    ]
    first, second, empty = winnowing.add_fingerprint_hashes(
        documents(spark, rows)
    ).collect()
    positions = dict(second.marks)
    matches = [
        (pos, positions[hash_value])
        for hash_value, pos in first.marks
        if hash_value in positions
    ]
    assert matches and not empty.marks
    assert all(first.text[a : a + 16] == second.text[b : b + 16] for a, b in matches)


def test_compares_each_text_column_with_first_column(spark):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS)).withColumn(
        "tail", F.substr("text", F.lit(41))
    )
    compared_df = winnowing.compare_fingerprints(docs, ["text", "tail"], output="found")
    assert compared_df.columns == docs.columns
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        fingerprints = [
            winnowing.winnow((text or "")[start:], 16, 16) for start in (0, 40)
        ]
        left, right = (set(fingerprint["hash"]) for fingerprint in fingerprints)
        jaccard = len(left & right) / len(left | right) if left | right else 1.0
        expected.append(
            (
                doc_id,
                hashlib.sha256(fingerprints[1].tobytes()).hexdigest(),
                1.0,
                jaccard,
            )
        )
    digest = F.sha2("found.tail.fingerprint", 256)
    actual = compared_df.select(
        "doc_id", digest, "found.text.likeness", "found.tail.likeness"
    )
    assert_rows_equal(actual, expected)
    assert (
        winnowing.compare_fingerprints(docs.limit(0), ["text", "tail"]).collect() == []
    )
