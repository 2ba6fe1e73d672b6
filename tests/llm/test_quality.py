"""Tests for pairwise feature scoring and training in the factorisation machine quality model."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tillmart.llm import quality, queries


def test_linear_time_score_matches_pairwise_sum():
    features = quality.extract_features(
        [generate_text(1, 30), "", "A a!"], ["size=3", "", "kind=x size=1"]
    )
    params = np.random.default_rng(0).normal(
        size=(4, quality.STATISTICS + quality.HASHED_FEATURES)
    )
    model = quality.FactorisationMachine(
        [], 0, 1, np.array([0.5]), params[0], params[1:]
    )
    for doc_idx, logit in enumerate(model.logits(features)[0]):
        doc_features = features.take(np.array([doc_idx]))
        terms = list(zip(doc_features.ids, doc_features.values.tolist()))
        pairwise_sum = sum(
            a @ b for a, b in combinations([params[1:, i] * x for i, x in terms], 2)
        )
        assert logit == pytest.approx(
            0.5 + sum(params[0, i] * x for i, x in terms) + pairwise_sum
        )


def test_learns_word_metadata_interaction(spark):
    """The label is an XOR of word and site, which a linear model cannot represent."""
    rows = [(i, ("alpha", "gamma")[i % 2], ("x", "y")[i // 2 % 2]) for i in range(200)]
    docs = documents(spark, rows).withColumnRenamed("lang", "site")
    is_good = (F.col("text") == "alpha") == (F.col("site") == "x")
    model = quality.train(docs, docs.withColumn("quality", is_good), metadata=["site"])
    assert (
        quality.score_quality(docs, model)
        .filter((F.col("score") > 0.5) != is_good)
        .isEmpty()
    )


@pytest.mark.parametrize("size", [7, 10_000, 15_001])
def test_training_uses_every_example(size):
    """Each example has a unique feature whose weight is updated only if that example is used."""
    features = quality.extract_features(["word"] * size, [""] * size)
    unique_feature_ids = quality.STATISTICS + np.arange(size)
    features.ids[features.bounds[1:] - 1] = unique_feature_ids
    model = quality.fit(features, np.arange(size) % 2, [], rank=2)
    assert np.count_nonzero(model.weights[unique_feature_ids]) == size


def test_scores_edge_cases_and_ignores_held_out_labels(spark, tables):
    rows = EDGE_CASE_ROWS + [
        (i, generate_text(i, 50) if i % 2 else "BUY!! " * i) for i in range(20, 60)
    ]
    labels = [(i, i % 2) for i in range(60)] + [(None, 1), (8, None), (9, 0), (9, 0)]
    baseline = queries.quality_scores(spark, tables(rows, labels=labels)).collect()
    assert len(baseline) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in baseline
    )
    held_out_ids = {row.doc_id for row in baseline if row.held_out}
    flipped_labels = [
        (i, 1 - (label or 0) if i in held_out_ids else label) for i, label in labels
    ]
    assert (
        queries.quality_scores(spark, tables(rows, labels=flipped_labels)).collect()
        == baseline
    )


def test_scores_default_to_half_without_labels(spark, tables):
    assert {
        row.score
        for row in queries.quality_scores(spark, tables(EDGE_CASE_ROWS)).collect()
    } == {0.5}


def test_held_out_accuracy(spark, medium_tables):
    held_out_df = queries.quality_scores(spark, medium_tables).filter("held_out")
    eval_df = held_out_df.join(
        queries.read_table(spark, medium_tables, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        eval_df.groupBy("quality").agg(F.avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] > 0.97 and positive_rate_by_label[0] < 0.2
