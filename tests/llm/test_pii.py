"""Tests for pattern-based and context-based PII detection. All personal data here is synthetic."""

import hashlib
import re
from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tillmart.llm import arrays, pii, pii_examples, queries, skip_chain
from tillmart.llm.pii_patterns import pattern_spans
from tillmart.llm.words import Words

CARD = "4111 1111-1111 1111"
LETTER_TEXT = (
    "Dear Ada Quillfeather,\nthe engine works. Later that week Quillfeather wrote back. "
    "We went to London. QUILLFEATHER was glad.\nTel: 030 1234567"
)
ADDRESSES = (
    "ada.quillfeather@example.org",
    "https://example.org/quillfeather",
    "quillfeather.test",
)
PARTS = [
    *"a.@+- (1é",
    "0255",
    "256",
    "1.2.3",
    "x@y.z",
    "+49 30 12345",
    CARD,
    "4222222222222",
]


def passes_luhn(digits):
    doubled = "".join(
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
    )
    return sum(map(int, doubled)) % 10 == 0


def reference_spans(text):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    for kind, pattern in patterns.items():
        for match in re.finditer(pattern, text):
            digits = re.findall("[0-9]", match.group())
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match.group().split("."))) <= 255)
                or (kind == "card" and 14 <= len(digits) <= 19 and passes_luhn(digits))
                or (kind == "phone" and 10 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


@pytest.fixture(scope="module")
def tagger():
    texts = [
        f"{generate_text(i, 12).capitalize()}.\n{generate_text(-i, 12).capitalize()}."
        for i in range(300)
    ]
    return pii.train(pii_examples.generate_synthetic_examples(texts))


def extract_entities(tagger, text):
    return [(kind, text[start:end]) for kind, start, end in tagger.spans([text])[0]]


@settings(deadline=None, max_examples=500, database=None)
@given(st.lists(st.sampled_from(PARTS)).map("".join))
def test_linear_time_patterns_match_reference_regexes(text):
    assert pattern_spans(text) == sorted(
        reference_spans(text), key=lambda span: span[1]
    )


def test_patterns_do_not_hang_on_long_character_runs():
    assert not pattern_spans(f"{'a' * 500_000} @ {'9' * 500_000} {'9' * 5000}.1.1.1")


def test_loopy_marginals_approximate_exact_marginals():
    rng = np.random.default_rng(0)
    potentials = skip_chain.Potentials(
        rng.normal(size=(2, 7)), *rng.normal(0, 0.6, (2, 2, 2))
    )
    skip_edges = np.array([0, 1]), np.array([4, 5])
    exact = np.zeros((2, 7))
    for labels in (np.array([*prefix, 0]) for prefix in product(range(2), repeat=6)):
        score = potentials.unary[labels, range(7)].sum()
        score += potentials.chain[labels[:-1], labels[1:]].sum()
        score += potentials.skip[labels[skip_edges[0]], labels[skip_edges[1]]].sum()
        exact[labels, range(7)] += np.exp(score)
    graph = skip_chain.Graph([np.arange(7)], 7, np.array([6]), skip_edges)
    assert skip_chain.marginals(graph, potentials) == pytest.approx(
        exact / exact.sum(0), abs=0.01
    )


def test_skip_edges_propagate_name_label_to_uncued_mentions(tagger):
    cued = [("name", "Ada Quillfeather"), ("phone", "030 1234567")]
    uncued = [("name", "Quillfeather"), ("name", "QUILLFEATHER")]
    assert sorted(extract_entities(tagger, LETTER_TEXT)) == sorted(cued + uncued)
    no_skip_potentials = replace(tagger.potentials, skip=0 * tagger.potentials.skip)
    assert not set(
        extract_entities(replace(tagger, potentials=no_skip_potentials), LETTER_TEXT)
    ) & set(uncued)


@pytest.mark.parametrize("before, after", [(0, 50), (50, 0), (1000, 1000)])
@pytest.mark.parametrize(
    "sentence",
    ["{} wrote back.\n", "It was ({}) again; ", "Later {} went to London.\n"],
)
def test_single_context_cue_propagates_to_all_mentions(tagger, sentence, before, after):
    name = "Quillfeather"
    uncued = sentence.format(name)
    entities = extract_entities(
        tagger, f"{uncued * before}Dear Ada {name},\nthe engine works. {uncued * after}"
    )
    assert entities == [
        ("name", mention)
        for mention in [name] * before + [f"Ada {name}"] + [name] * after
    ]
    assert extract_entities(tagger, uncued * (before + after)) == []


@pytest.mark.parametrize("lower", [*ADDRESSES, "the quillfeather"])
def test_name_label_propagates_despite_lowercase_occurrence(tagger, lower):
    text = f"Dear Ada Quillfeather,\nsee {lower} now. Later that week Quillfeather wrote back."
    assert extract_entities(tagger, text) == [
        ("name", "Ada Quillfeather"),
        ("name", "Quillfeather"),
    ]


@pytest.mark.parametrize("address", ADDRESSES)
def test_distinguishes_emails_and_urls_from_prose(address):
    tokens = Words.split(["Ask her.", "", address, "or not."], *pii.TOKEN_CLASSES)
    address_token_counts = arrays.segment_sums(
        pii._is_in_email_or_url(tokens), tokens.bounds
    )
    assert address_token_counts.tolist() == [0, 0, tokens.counts()[2], 0]


def test_name_label_does_not_propagate_across_documents(tagger):
    assert (
        tagger.spans([LETTER_TEXT, "Later that week Quillfeather wrote back."])[1] == []
    )


def test_held_out_precision_and_recall(tagger):
    examples = pii_examples.generate_synthetic_examples(
        [generate_text(i, 30, "de") for i in range(300)], seed=1
    )
    predictions = tagger.spans([text for text, _ in examples])
    true_positives = sum(
        len(set(spans) & set(gold)) for spans, (_, gold) in zip(predictions, examples)
    )
    assert true_positives / sum(map(len, predictions)) > 0.95
    assert true_positives / sum(len(gold) for _, gold in examples) > 0.85


def test_sampling_covers_all_parts_of_long_texts(spark):
    rows = [(i, generate_text(i, 1000)) for i in range(10)]
    sample = pii_examples.sample_texts(
        documents(spark, [*rows, (10, ""), (11, None)]), 20
    )
    assert len(sample) == 20 and all(0 < len(passage) <= 1000 for passage in sample)
    starts = [max(text.find(passage) for _, text in rows) for passage in sample]
    assert min(starts) >= 0 and max(starts) >= 4000
    assert pii_examples.sample_texts(documents(spark, rows[::-1] * 2, 1), 20) == sample


def test_fully_masks_every_span(spark, tagger):
    rows = [
        (1, f"😀 Dear Ada Quillfeather, pay {CARD} via 10.0.0.1@example.org."),
        (2, "plain"),
    ]
    results = pii.find_personal_data(documents(spark, rows), tagger).collect()
    masked_texts = [row.personal_data.masked_text for row in results]
    assert masked_texts == ["😀 Dear <NAME>, pay <CARD> via <EMAIL><IP>.", None]


def test_pii_summary_handles_edge_cases(spark, tables):
    rows = [
        *EDGE_CASE_ROWS,
        (20, f"é a@b.c, 1.2.3.4; {CARD} or +1 (017) 555-0100\n{LETTER_TEXT}"),
    ]
    *no_pii_rows, pii_row = queries.personal_data(spark, tables(rows)).collect()
    regex_spans = "email:2:7,ip:9:16,card:18:37,phone:41:58"
    assert pii_row[:6] == (
        20,
        1,
        1,
        1,
        1,
        hashlib.sha256(regex_spans.encode()).hexdigest(),
    )
    assert pii_row.spans.startswith(f"{regex_spans},name:64:80,name:")
    empty_summary = 0, 0, 0, 0, hashlib.sha256().hexdigest(), ""
    assert no_pii_rows == [(doc_id, *empty_summary) for doc_id, _ in EDGE_CASE_ROWS]
