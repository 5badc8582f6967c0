"""Tests that license scanning detects embedded notices at any offset without false positives."""

import random

import pyarrow as pa
import pytest

from firmatlas.llm.license_notices import NOTICES
from firmatlas.llm.licenses import TemplateIndex, compute_band_count, scan_licenses
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, replace_words
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def index() -> TemplateIndex:
    return TemplateIndex.of()


def match_licenses(index: TemplateIndex, texts: list[str]) -> list[set[str]]:
    matches_per_text = index.matches(pa.array(texts)).to_pylist()
    return [{match["license"] for match in matches} for matches in matches_per_text]


def test_detects_every_notice_at_any_offset(index):
    rng = random.Random(0)
    embedded_notices = [
        (name, notice) for name, notices in NOTICES.items() for notice in notices
    ] * 4
    texts = [
        f"{generate_text(rng.randrange(70), n)} {notice} {generate_text(rng.randrange(3) * 20, -n)}"
        for n, (_, notice) in enumerate(embedded_notices)
    ]
    assert match_licenses(index, texts) == [{name} for name, _ in embedded_notices]


def test_exact_containment_determines_match(index):
    notice = NOTICES["MIT"][2]
    fragmented_notice = " x ".join(notice.split(", ")).replace(
        " x ", f" {generate_text(70, 0)} "
    )
    texts = [
        replace_words(notice, [8]),
        replace_words(notice, [8, 16]),
        fragmented_notice,
    ]
    (match,), *other_matches = index.matches(pa.array(texts)).to_pylist()
    assert (match["license"], match["containment"]) == ("MIT", 25 / 27)
    assert other_matches == [[], []]


def test_near_misses_and_unrelated_texts_do_not_match(index):
    texts = ["GNU General Public License, version 9", "Apache License"]
    texts += ["rights all reserved", "all rights"]
    assert not any(match_licenses(index, [*texts, "reserved", generate_text(5000, 1)]))


def test_long_custom_template_matches_by_clause():
    terms = generate_text(200, "terms")
    index = TemplateIndex.of({"Own": [terms]})
    assert match_licenses(index, [terms[len(terms) // 2 :], generate_text(200, 0)]) == [
        {"Own"},
        set(),
    ]
    with pytest.raises(ValueError, match="at least 2 words"):
        TemplateIndex.of({"Own": ["word"]})


def test_band_count_bounds_false_negative_probability():
    num_bands = compute_band_count(10, 32, 0.9, 1e-4)
    similarity = 9 / 33
    assert (
        (1 - similarity**2) ** num_bands
        <= 1e-4
        < (1 - similarity**2) ** (num_bands - 1)
    )


def test_edge_case_rows_have_no_licenses_and_matches_report_offsets(spark):
    long_text = f"{generate_text(50_000, 0)} 🙂 İ “ALL rights\nreserved”; the MIT license. All rights reserved"
    rows = scan_licenses(documents(spark, [*EDGE_CASE_ROWS, (0, long_text)])).collect()
    (matched_row,) = (row for row in rows if row.matches)
    assert matched_row.licenses == ["LicenseRef-All-Rights-Reserved", "MIT"]
    passages = [long_text[match.start : match.end] for match in matched_row.matches]
    assert passages == [
        "ALL rights\nreserved",
        "the MIT license",
        "All rights reserved",
    ]
    assert_same_rows([row[:2] for row in rows if row.licenses == []], EDGE_CASE_ROWS)
