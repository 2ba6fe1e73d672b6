"""Tests that the sharded trie matches a reference trigram model within quantisation error."""

import math
import zlib
from bisect import bisect_left
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    with_clashing_columns,
    documents,
    reference_tokenize,
    generate_text,
)
from tillmart.llm import language_model, queries, vocabulary
from tillmart.llm.elias_fano import EliasFano

# A token's probability uses two quantised factors, each with an error of at most half a step.
ERROR_PER_TOKEN = 1 / 64


class ReferenceModel:
    """Dictionary-based trigram model. Tokens 0 and 1 mark the start and end of a text."""

    def __init__(self, texts):
        self.counts = Counter()
        for text in texts:
            tokens = [0, 0, *reference_tokenize(text), 1]
            self.counts.update([*tokens[1:], *zip(tokens, tokens[1:])])
            self.counts.update(zip(tokens, tokens[1:], tokens[2:]))
        unigram_counts = [
            n
            for token, n in self.counts.items()
            if isinstance(token, str) or token == 1
        ]
        self.tokens = sum(unigram_counts)
        self.distinct = len(unigram_counts)

    def scores(self, text):
        tokens = [0, 0, *reference_tokenize(text), 1]
        base_score = 0.0
        score = 0.0
        for u, v, w in zip(tokens, tokens[1:], tokens[2:]):
            probability = (self.counts[w] + 1) / (self.tokens + self.distinct + 1)
            base_score += math.log10(probability)
            for context, ngram in ((v, (v, w)), ((u, v), (u, v, w))):
                if context_count := self.counts[context]:
                    pseudocount = 4 * context_count**0.75
                    probability = (self.counts[ngram] + pseudocount * probability) / (
                        context_count + pseudocount
                    )
            score += math.log10(probability)
        return (
            len(tokens) - 2,
            sum(self.counts[token] > 0 for token in tokens[2:]),
            base_score,
            score,
        )


def assert_scores(row, expected):
    n_tokens, n_known, base_score, score = expected
    assert (row.n_tokens, row.n_known, row.base_score) == (
        n_tokens,
        n_known,
        pytest.approx(base_score),
    )
    assert row.score == pytest.approx(score, abs=n_tokens * ERROR_PER_TOKEN)


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.sampled_from([3, 300, 2**45]).flatmap(
        lambda limit: st.lists(st.integers(0, limit))
    )
)
def test_elias_fano_round_trip_and_successor_lookup(values):
    values = sorted(values)
    encoded = EliasFano(
        np.frombuffer(EliasFano.encode(np.array(values, np.int64)), np.uint8)
    )
    assert encoded[np.arange(len(encoded))].tolist() == values
    targets = [0, 2**50, *values, *[value + 1 for value in values]]
    indices, is_equal = encoded.successor(np.array(targets))
    assert indices.tolist() == [bisect_left(values, target) for target in targets]
    assert is_equal.tolist() == [target in values for target in targets]


def test_scores_match_reference_on_edge_cases(spark, tables):
    rows = EDGE_CASE_ROWS + [(100 + i, generate_text(i % 20, i)) for i in range(40)]
    held_out = {i: i is None or zlib.crc32(str(i).encode()) % 7 == 2 for i, _ in rows}
    reference = ReferenceModel([text for i, text in rows if not held_out[i]])
    expected = sorted((str(i), reference.scores(text)) for i, text in rows)
    results = queries.language_model_scores(spark, tables(rows)).collect()
    results.sort(
        key=lambda row: (str(row.doc_id), row.n_tokens, row.n_known, row.base_score)
    )
    for row, (_, scores) in zip(results, expected, strict=True):
        assert row.held_out == (None if row.doc_id is None else held_out[row.doc_id])
        assert row.train_tokens == reference.tokens
        assert_scores(row, scores)


def test_sharding_spreads_skewed_bigram_and_preserves_scores(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(vocabulary, "BROADCAST_WORDS", 100)
    texts = [f"hot pair w{i} hot pair {generate_text(i, 2)}" for i in range(1500)]
    model = language_model.train(
        documents(spark, list(enumerate(texts))), shard_tokens=600
    )
    layout = model.layout.value
    word_ids = dict(model.vocabulary.ids.collect())
    next_word_ids = np.array([word_ids[f"w{i}"] for i in range(1500)])
    bigram_ids = (np.full(1500, word_ids[word]) for word in ("hot", "pair"))
    assert np.bincount(layout.shard_of(*bigram_ids, next_word_ids)).max() < 200
    assert model.size_in_bytes < 12 * model.trigrams

    eval_texts = [
        *texts[:300],
        *[f"pair hot pair {generate_text(i, 3, 'de')} w{i}" for i in range(50)],
        None,
    ]
    docs = with_clashing_columns(
        documents(spark, list(enumerate(eval_texts)), partitions=8)
    )
    results = language_model.score(docs, model, ["doc_id", "score", "row"]).collect()
    reference = ReferenceModel(texts)
    assert len(results) == len(eval_texts)
    for row in results:
        assert_scores(row, reference.scores(eval_texts[row.doc_id]))


def test_outperforms_unigram_baseline_on_held_out_texts(spark, medium_tables):
    held_out_df = queries.language_model_scores(spark, medium_tables).filter("held_out")
    score, base_score = held_out_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > 0.9 * base_score
