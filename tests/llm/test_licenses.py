"""Tests that license notices are detected at any offset and distinguished from similar licenses."""

import random
import re

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, generate_text
from tillmart.llm import queries
from tillmart.llm.license_templates import PARAGRAPHS, TEMPLATES
from tillmart.llm.licenses import SearchConfig, TemplateIndex


@pytest.fixture(scope="module")
def index():
    return TemplateIndex(TEMPLATES, SearchConfig())


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:]))


def test_detects_every_template_at_every_offset(index):
    for license, template in TEMPLATES:
        texts = [
            f"{generate_text(n, n)} {template.upper()} {generate_text(0, n % 3)}"
            for n in range(70)
        ]
        for text, (notice,) in zip(texts, index.notices(texts), strict=True):
            assert (notice.license, notice.containment) == (license, 1)
            assert shingles(text[notice.start : notice.end]) == shingles(template)


def test_edited_notice_detection_follows_containment_threshold(index):
    rng = random.Random(0)
    template_shingles = shingles(PARAGRAPHS["MIT"])
    texts = []
    for case in range(300):
        # Deliberately replace words so that the variants fall on both sides of the threshold.
        words = PARAGRAPHS["MIT"].split()
        for pos in rng.sample(range(len(words)), rng.randint(2, 6)):
            words[pos] = "edited"
        texts.append(
            " ".join([generate_text(case, case), *words, generate_text(case, 40)])
        )
    for text, notices in zip(texts, index.notices(texts)):
        containment = len(shingles(text) & template_shingles) / len(template_shingles)
        expected = [("MIT", containment)] if containment >= 0.85 else []
        assert [(notice.license, notice.containment) for notice in notices] == expected


def test_ignores_scattered_or_split_template_text(index):
    scattered = f"all rights {generate_text(1, 50)} rights reserved"
    assert index.notices([scattered, "all rights", "reserved", ""]) == [[], [], [], []]


@pytest.mark.parametrize(("shingle_count", "stride"), [(2, 2), (6, 4), (66, 64)])
def test_lsh_band_count_bounds_false_negative_rate(shingle_count, stride):
    min_overlap = next(n for n in range(shingle_count + 1) if n >= 0.85 * shingle_count)
    similarity = min_overlap / (3 * stride + shingle_count - min_overlap)
    assert (1 - similarity**2) ** SearchConfig().bands(shingle_count, stride) <= 1e-3


def test_license_notices_handles_edge_cases(spark, tables):
    long_text = f"{generate_text(1, 20_000)}\nAll rights reserved."
    rows = [
        *EDGE_CASE_ROWS,
        (20, "😀 Licensed under CC BY-NC 4.0, or under the MIT License."),
        (21, long_text),
    ]
    *no_notice_rows, dual_license_row, reserved_row = queries.license_notices(
        spark, tables(rows)
    ).collect()
    assert no_notice_rows == [(doc_id, 0, "", None, "") for doc_id, _ in EDGE_CASE_ROWS]
    assert dual_license_row == (
        20,
        2,
        "CC-BY-NC-4.0,MIT",
        1.0,
        "CC-BY-NC-4.0:17:29,MIT:34:55",
    )
    assert reserved_row.notices.endswith(
        f"Reserved:{len(long_text) - 20}:{len(long_text) - 1}"
    )
