"""Tests for near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    with_clashing_columns,
    documents,
    reference_tokenize,
    generate_text,
)
from tillmart.llm import minhash, near_duplicates, queries


def shingles(text):
    words = reference_tokenize(text)
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_groups(rows):
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    groups = {doc_id: {doc_id} for doc_id, _ in rows}
    for (id_a, a), (id_b, b) in combinations(
        [row for row in shingle_sets if row[0] is not None], 2
    ):
        if a and 100 * len(a & b) >= 75 * (len(a) + len(b) - len(a & b)):
            merged = groups[id_a] | groups[id_b]
            groups |= dict.fromkeys(merged, merged)
    return [
        (i, len(shingle_set), min(groups[i]), i == min(groups[i]))
        for i, shingle_set in shingle_sets
    ]


def numbered_words(start, stop, prefix="w"):
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


def generate_variants(count, edit_counts, prefix):
    """Yield variants of a 120-word text, each with a few words replaced."""
    rng = random.Random(count)
    for i in range(count):
        words = numbered_words(0, 120, prefix).split()
        for pos in rng.sample(range(120), rng.choice(edit_counts)):
            words[pos] = f"edit{i % 7}"
        yield " ".join(words)


def test_groups_match_brute_force(spark, tables, as_on_a_cluster, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_SIDE", 8)
    texts = [
        # A transitive chain whose first and last texts share no shingles.
        *[numbered_words(10 * i, 10 * i + 100) for i in range(14)],
        # Jaccard similarity of exactly 75%, and just below it.
        *[numbered_words(0, size, "at") for size in (79, 104)],
        *[numbered_words(0, size, "under") for size in (78, 104)],
        # A cluster near the threshold, in which no member is similar to all the others.
        *generate_variants(90, (2, 3, 4), "family"),
        *("Two Words", "two\twords ", "two words more", "ÉTÉ", "été", ""),
        # Copies of the edge-case texts that have a duplicate id and a null id.
        *(generate_text(90, 60), generate_text(10, 60)),
    ]
    ids = random.Random(0).sample(range(100, 1000), len(texts))
    rows = EDGE_CASE_ROWS + list(zip(ids, texts))
    assert_rows_equal(
        queries.near_duplicate_groups(spark, tables(rows)), brute_force_groups(rows)
    )


def test_deduplicates_large_group_with_few_comparisons(spark, monkeypatch):
    candidate_counts = []
    original_confirmed = near_duplicates._confirmed

    def spy_confirmed(entries, *args):
        candidate_counts.append(entries.count())
        return original_confirmed(entries, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", spy_confirmed)
    duplicates = [*generate_variants(600, (1, 2), "w"), *[numbered_words(0, 120)] * 600]
    other_rows = [
        (-1, "a"),
        (-1, "b"),
        (-1, "b"),
        (None, "a"),
        (None, "a"),
        (-2, None),
        (-3, None),
    ]
    docs = with_clashing_columns(
        documents(spark, [*enumerate(duplicates), *other_rows])
    )
    deduped_df = near_duplicates.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows_equal(
        deduped_df.select("doc_id", "text"), [(0, duplicates[0]), *other_rows[2:]]
    )
    assert sum(candidate_counts) < 5 * 600


def test_signatures_within_max_distance_share_a_key(spark):
    rng, n_chunks, rows = random.Random(1), 32, []
    for case in range(200):
        # Two mismatches per chunk is the minimum distance at which signatures share no key.
        mismatches = [2] * n_chunks
        mismatches[case % n_chunks] -= case % 2
        first = [rng.getrandbits(60) for _ in mismatches]
        second = [
            chunk
            ^ sum(
                rng.randint(1, 4095) << shift
                for shift in rng.sample(minhash.SHIFTS, count)
            )
            for chunk, count in zip(first, mismatches)
        ]
        rows.append((case, first, second))
    pairs_df = spark.createDataFrame(
        rows, "case int, first array<bigint>, second array<bigint>"
    )
    signatures = F.col("first"), F.col("second")
    keys = [
        F.flatten(F.transform(s, lambda c, i: minhash.chunk_keys(i, c)))
        for s in signatures
    ]
    result_df = pairs_df.select(
        "*",
        minhash.within_max_distance(*signatures, n_chunks),
        F.array_intersect(*keys),
    )
    for case, first, second, is_close, shared_keys in result_df.collect():
        expected_chunks = [case % n_chunks] if case % 2 else []
        assert (
            is_close,
            [minhash.chunk_index_from_key(key) for key in shared_keys],
        ) == (case % 2, expected_chunks)
        matching_chunks = minhash.first_matching_chunk(
            np.array(first), np.array([second])
        )
        assert matching_chunks.tolist() == (expected_chunks or [-1])


def test_rejects_signature_too_short_for_threshold():
    assert minhash.miss_chance(32, 0.75) < 3e-5 and minhash.miss_chance(32, 0.80) < 6e-9
    with pytest.raises(ValueError, match="would miss"):
        near_duplicates.SimilarityConfig(min_percent=60)
