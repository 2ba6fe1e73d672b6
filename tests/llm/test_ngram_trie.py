"""Tests that n-gram factorization uses the fewest sorts possible for the word id bit width."""

import numpy as np
import pytest

from tillmart.llm import arrays, ngram_trie


@pytest.mark.parametrize(("word_bits", "sorts"), [(10, 1), (20, 2), (32, 3)])
def test_factorizes_trigrams_in_order_with_minimal_sorts(monkeypatch, word_bits, sorts):
    rng = np.random.default_rng(0)
    trigrams = rng.choice(rng.integers(2**word_bits, size=12), (1000, 3))
    calls, sort = [], arrays.sorted_with_order
    monkeypatch.setattr(
        arrays, "sorted_with_order", lambda keys: calls.append(1) or sort(keys)
    )
    unique_indices, codes = ngram_trie.factorize_ngrams(list(trigrams.T))
    assert np.array_equal(trigrams[unique_indices], np.unique(trigrams, axis=0))
    assert np.array_equal(trigrams[unique_indices][codes], trigrams)
    assert len(calls) == sorts
