"""Test token counts and packing against the tokenizer library and naive best-fit decreasing."""

import os
import random
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    with_clashing_columns,
    documents,
    generate_text,
)
from tillmart.llm import packing, queries, token_counts
from tillmart.llm.tokenizing import CachingTokenizer

TOKENIZERS = queries.PACKING_TOKENIZER, queries.COUNTING_TOKENIZER
EDGE_CASE_STRINGS = st.sampled_from(
    [*" \n\t \x1c\x85.,!'sAé1", "é", "'ll", "<|endoftext|>"]
)
TEXTS = st.lists(
    st.lists(EDGE_CASE_STRINGS | st.characters(codec="utf-8")).map("".join), min_size=1
)


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


@cache
def by_word(name: str) -> CachingTokenizer:
    return CachingTokenizer(library(name).to_str())


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


def reference_best_fit(lengths: list[int], capacity: int) -> list[int]:
    """Pack ``lengths`` with best-fit decreasing and return the sorted bin loads."""
    bins = []
    for length in sorted(lengths, reverse=True):
        candidates = [load for load in bins if load + length <= capacity]
        if candidates:
            bins[bins.index(max(candidates))] += length
        else:
            bins.append(length)
    return sorted(bins)


def bin_loads(placements) -> list[int]:
    """Return the sorted bin loads for ``(bin, offset, length)`` placements, asserting no gaps."""
    loads = defaultdict(int)
    for bin_id, offset, length in sorted(placements):
        assert offset == loads[bin_id]
        loads[bin_id] += length
    assert sorted(loads) == list(range(len(loads)))
    return sorted(loads.values())


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(deadline=None, max_examples=200, database=None)
@given(texts=TEXTS)
def test_caching_tokenizer_matches_library(name, texts):
    tokenizer = by_word(name)
    ids, bounds = tokenizer.encode(texts)
    pre_tokens, codes, pre_token_bounds = tokenizer.pre_tokenize(texts)
    for i, text in enumerate(texts):
        assert ids[bounds[i] : bounds[i + 1]].tolist() == reference_token_ids(
            name, text
        )
        text_codes = codes[pre_token_bounds[i] : pre_token_bounds[i + 1]]
        assert sum(tokenizer.pieces(pre_tokens[code]) for code in text_codes) == len(
            reference_token_ids(name, text)
        )


def test_rejects_tokenizer_with_cross_word_context():
    prefix_tokenizer = Tokenizer.from_str(library(queries.COUNTING_TOKENIZER).to_str())
    prefix_tokenizer.normalizer = normalizers.Prepend("_")
    with pytest.raises(ValueError, match="across words"):
        CachingTokenizer(prefix_tokenizer.to_str())


@settings(deadline=None, max_examples=300, database=None)
@given(capacity=st.integers(1, 33), draws=st.lists(st.integers(0, 99), max_size=120))
def test_histogram_packing_matches_reference_best_fit(capacity, draws):
    lengths = [draw % capacity + 1 for draw in draws]
    placements = [
        (
            run.first_bin + n // run.per_bin,
            run.filled + n % run.per_bin * run.length,
            run.length,
        )
        for run in packing.best_fit_decreasing(Counter(lengths), capacity)
        for n in range(run.pieces)
    ]
    assert bin_loads(placements) == reference_best_fit(lengths, capacity)


def test_packing_plan_stays_small_for_trillions_of_pieces():
    rng = random.Random(0)
    histogram = {length: rng.randrange(10**10) for length in range(1, 2049)}
    plan = list(packing.best_fit_decreasing(histogram, 2048))
    assert sum(run.pieces for run in plan) == sum(histogram.values())
    assert len(plan) < 20_000


def test_packing_layout_includes_all_pieces(spark, tables, as_on_a_cluster):
    boundary_rows = [(20, "a " * 2047), (21, "a " * 2048)]
    rows = (
        EDGE_CASE_ROWS
        + boundary_rows
        + [(100 + i, generate_text(i, 11 * i)) for i in range(60)]
    )
    layout = queries.packing_layout(spark, tables(rows)).collect()
    expected = []
    for doc_id, text in rows:
        ids = [*reference_token_ids(queries.PACKING_TOKENIZER, text), 0]
        for piece, start in enumerate(range(0, len(ids), 2048)):
            piece_tokens = ids[start : start + 2048]
            checksum = zlib.crc32(struct.pack(f"<{len(piece_tokens)}I", *piece_tokens))
            expected.append((doc_id, piece, start, len(piece_tokens), checksum))
    assert Counter(row[:5] for row in layout) == Counter(expected)
    placements = [(row.sequence_id, row.offset, row.length) for row in layout]
    assert bin_loads(placements) == reference_best_fit(
        [row.length for row in layout], 2048
    )


def test_documents_round_trip_through_packed_sequences(spark):
    texts = {i: generate_text(i, i) for i in range(25)}
    docs = documents(spark, list(texts.items()))
    pieces_df = packing.tokenize_into_pieces(
        docs, queries.COUNTING_TOKENIZER, 50256, capacity=32
    )
    packed_df = packing.pack(with_clashing_columns(pieces_df), capacity=32)
    sequences = {
        row.sequence_id: row.ids for row in packing.build_sequences(packed_df).collect()
    }
    tokens_by_doc = defaultdict(list)
    for row in packed_df.orderBy("piece").collect():
        assert row.position == "extra"
        sequence = sequences[row.sequence_id]
        tokens_by_doc[row.doc_id] += struct.unpack_from(
            f"<{row.length}I", sequence, 4 * row.offset
        )
    decode = library(queries.COUNTING_TOKENIZER).decode
    assert {doc_id: decode(ids) for doc_id, ids in tokens_by_doc.items()} == texts


def test_pack_rejects_oversized_and_null_length_pieces(spark):
    pieces_df = spark.createDataFrame(
        [(1, 0, 9), (2, 0, None)], "doc_id int, piece int, length int"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        packing.pack(pieces_df, capacity=8)


def test_token_counts_for_edge_case_rows(spark, tables):
    rows = EDGE_CASE_ROWS + [(20, " a" * 1024), (21, " a" * 1025)]
    counts = [
        len(reference_token_ids(queries.COUNTING_TOKENIZER, text)) for _, text in rows
    ]
    expected = [
        (doc_id, len((text or "").encode()), count, count > 1024)
        for (doc_id, text), count in zip(rows, counts)
    ]
    assert_rows_equal(queries.document_token_counts(spark, tables(rows)), expected)


@pytest.mark.parametrize(("name", "broadcast"), list(zip(TOKENIZERS, (0, 20))))
def test_token_counts_match_reference_when_pre_tokens_are_shuffled(
    spark, as_on_a_cluster, name, broadcast
):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    keep_columns = ["doc_id", "key", "n_tokens"]
    counts_df = token_counts.count_tokens(
        docs, name, keep_columns, broadcast_pre_tokens=broadcast
    )
    assert_rows_equal(
        counts_df,
        [
            (doc_id, "extra", len(reference_token_ids(name, text)))
            for doc_id, text in EDGE_CASE_ROWS
        ],
    )
