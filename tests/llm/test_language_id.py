"""Tests for language identification, including held-out accuracy and exact Viterbi decoding."""

from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, SYLLABLES, documents, generate_text
from tillmart.llm import arrays, language_id, queries

LABELLED = [
    (100 + i, generate_text(i, 200, lang), lang)
    for i, lang in enumerate(list(SYLLABLES) * 8)
]
WORD_SCORES = st.tuples(*[st.integers(-9, 0)] * 3)


@pytest.fixture(scope="module")
def profiles(spark):
    return language_id.train(
        documents(spark, [*LABELLED, (1, "123", "digits"), (2, "abc", "und")])
    )


@settings(deadline=None, database=None)
@given(
    texts=st.lists(st.lists(WORD_SCORES, max_size=5), max_size=4),
    penalty=st.integers(0, 9),
)
def test_viterbi_finds_optimal_path(texts, penalty):
    def score_path(scores, path):
        switches = sum(a != b for a, b in pairwise(path))
        return (
            sum(word[label] for word, label in zip(scores, path)) - penalty * switches
        )

    bounds = arrays.lengths_to_bounds([len(text) for text in texts])
    decoded = language_id.viterbi(
        np.array(sum(texts, []), float).reshape(-1, 3), bounds, penalty
    )
    for scores, path in zip(texts, np.split(decoded, bounds[1:-1])):
        all_paths = product(range(3), repeat=len(scores))
        assert score_path(scores, path) == max(
            score_path(scores, other) for other in all_paths
        )


def test_labels_spans_in_mixed_language_text(spark, profiles):
    loanword_text = f"{generate_text(4, 9)} schkeit {generate_text(5, 9)}"
    parts = (
        generate_text(1, 30),
        generate_text(2, 60, "de"),
        generate_text(3, 1, "ru"),
        loanword_text,
    )
    text = " ".join(parts)
    result = (
        language_id.identify_language(documents(spark, [(1, text)]), profiles)
        .first()
        .language
    )
    assert profiles.languages == ["de", "en", "ru"]
    assert [(text[span.start : span.end], span.lang) for span in result.spans] == list(
        zip(parts, ("en", "de", "ru", "en"))
    )
    assert result.lang == "de" and 0.4 < result.score < 0.7


def test_unknown_script_has_zero_confidence(spark, profiles):
    result = language_id.identify_language(
        documents(spark, [(1, "日本語")]), profiles
    ).first()
    assert (result.language.lang, result.language.score) == ("de", 0)


def test_drops_unknown_language_in_known_script(spark):
    known_rows = [row for row in LABELLED if row[2] != "de"]
    known_rows += [(size, generate_text(-size, size)) for size in (1, 2, 5, 50)]
    # The gibberish is synthetic test data.
    unknown_rows = [
        (60, generate_text(60, 80, "de")),
        (61, "qxv jjkp wzzt mbq xkcf"),
        (62, "z" * 20_000),
    ]
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, documents(spark, known_rows + unknown_rows), ""
    )
    assert {row.doc_id for row in filtered_df.collect()} == {
        row[0] for row in known_rows
    }


def test_allow_unknown_marks_unmatched_spans_undetermined(spark, profiles):
    # The gibberish is synthetic test data.
    known = generate_text(1, 30)
    unknown = " ".join(["qxv jjkp mbq"] * 10)
    text = f"{known} {unknown}"
    docs = documents(spark, [(1, text), (2, unknown)])
    result_df = language_id.identify_language(docs, profiles, allow_unknown=True)
    mixed_result, unknown_result = (row.language for row in result_df.collect())
    spans = [(text[span.start : span.end], span.lang) for span in mixed_result.spans]
    assert spans == [(known, "en"), (unknown, "und")]
    assert mixed_result.lang == "en" and 0.5 < mixed_result.score < 0.7
    assert (unknown_result.lang, unknown_result.score) == ("und", 0)


def test_only_texts_without_letters_are_undetermined(spark, tables):
    rows = EDGE_CASE_ROWS + LABELLED + [(12, "ा 42")]
    results = queries.document_languages(spark, tables(rows)).collect()
    assert len(results) == len(rows) and all(0 <= row.score <= 1 for row in results)
    assert {row.doc_id for row in results if row.lang_pred == "und"} == {
        1,
        2,
        3,
        7,
        12,
        None,
    }
    assert {row.lang_pred for row in results if row.doc_id in (8, 9, 11)} == {"en"}


def test_held_out_labels_are_excluded_from_training(spark, tables):
    folds = (
        documents(spark, LABELLED).select("doc_id", queries.is_held_out(4, 2)).collect()
    )
    rows = [(i, text, "xx" if dict(folds)[i] else lang) for i, text, lang in LABELLED]
    results = queries.document_languages(spark, tables(rows)).collect()
    assert any(row.held_out for row in results)
    assert {row.doc_id: row.lang_pred for row in results} == {
        i: lang for i, _, lang in LABELLED
    }


def test_held_out_accuracy(spark, medium_tables):
    held_out_df = queries.document_languages(spark, medium_tables).filter("held_out")
    eval_df = held_out_df.join(queries.read_table(spark, medium_tables), "doc_id")
    assert (
        eval_df.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
        > 0.98
    )
