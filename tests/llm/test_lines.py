"""Tests for line deduplication against pure-Python counts, including after inserts and deletes."""

import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from firmatlas.llm import lines
from firmatlas.llm.cuckoo import CuckooFilter
from firmatlas.llm.lines import LineIndex, drop_repeated_lines
from firmatlas.llm.words import random_bits
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows


def pages(ids: range, num_common_lines: int) -> list[tuple]:
    def generate_page(rng: random.Random) -> str:
        templates = ["menu {}", " MENU {}\r", "É {}", "é {}", "\xa0menu {}", " "]
        page_lines = (
            rng.choice(templates).format(rng.randrange(num_common_lines))
            for _ in range(6)
        )
        return "\n".join(page_lines)

    return [(doc_id, generate_page(random.Random(doc_id))) for doc_id in ids]


def expected_rows(
    rows: list[tuple], indexed_rows: list[tuple], least_docs: int
) -> list[tuple]:
    def normalize(line: str) -> bytes:
        return line.encode().strip().lower()

    doc_counts = Counter(
        key
        for _, text in indexed_rows
        for key in set(map(normalize, (text or "").split("\n")))
        if key
    )
    result = []
    for doc_id, text in rows:
        doc_lines = (text or "").split("\n")
        retained_lines = [
            line for line in doc_lines if doc_counts[normalize(line)] < least_docs
        ]
        result.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(doc_lines),
                len(doc_lines) - len(retained_lines),
            )
        )
    return result


def assert_drops_expected_lines(
    spark, index: LineIndex, indexed_rows: list[tuple]
) -> None:
    result_df = drop_repeated_lines(documents(spark, EARLY + LATE), index)
    expected = expected_rows(EARLY + LATE, indexed_rows, index.least_docs)
    assert_same_rows(
        result_df.select("doc_id", "text", "n_lines", "n_dropped"), expected
    )


EARLY = pages(range(100, 130), 12)
LATE = pages(range(200, 500), 150)


@pytest.fixture(scope="module")
def early_index(spark) -> LineIndex:
    return LineIndex.empty(spark, least_docs=3).insert(documents(spark, EARLY))


@pytest.fixture(scope="module")
def full_index(spark, early_index) -> LineIndex:
    return early_index.insert(documents(spark, LATE))


def test_cuckoo_filter_supports_insert_lookup_and_delete():
    keys = random_bits(0, 120_000).view(np.int64)
    stored_keys = keys[:8000]
    removed_keys = keys[8000:12_000]
    unseen_keys = keys[12_000:]
    cuckoo = CuckooFilter.of(stored_keys)
    assert cuckoo.add(removed_keys) and cuckoo.contains(removed_keys).all()
    cuckoo.remove(removed_keys)
    cuckoo = CuckooFilter(cuckoo.packed())
    assert cuckoo.contains(stored_keys).all()
    assert (
        cuckoo.contains(removed_keys).sum() <= 3
        and cuckoo.contains(unseen_keys).mean() < 0.0003
    )
    assert not cuckoo.add(unseen_keys)


def test_drops_lines_in_ten_or_more_documents_and_preserves_edge_case_rows(spark):
    rows = [
        (20 + n, f"ten\n\n{'nine' if n else 'x'}\nTEN \nown {n}") for n in range(10)
    ]
    rows += [(40, "once\n" * 20), *[(41, "one row, ten times")] * 10, *EDGE_CASE_ROWS]
    docs_df = documents(spark, rows)
    result_df = drop_repeated_lines(docs_df)
    assert result_df.columns == [*docs_df.columns, "n_lines", "n_dropped"]
    expected = expected_rows(rows, rows, least_docs=10)
    assert expected[1] == (21, "\nnine\nown 1", 5, 2)
    assert_same_rows(
        result_df.select("doc_id", "text", "n_lines", "n_dropped"), expected
    )


def test_incremental_inserts_match_full_recount(spark, full_index):
    assert_drops_expected_lines(spark, full_index, EARLY + LATE)


def test_deleting_from_saved_index_restores_lines(
    spark, full_index, tmp_path, monkeypatch
):
    monkeypatch.setattr(lines, "MOST_COUNT_TABLES", 1)
    full_index.save(str(tmp_path))
    index = LineIndex.load(spark, str(tmp_path)).delete(documents(spark, LATE))
    assert_drops_expected_lines(spark, index, EARLY)
    fingerprint_counts = [
        np.count_nonzero(np.frombuffer(row.packed, "u2"))
        for row in index.filters.collect()
    ]
    assert (
        sum(fingerprint_counts) == index.repeated.count() < full_index.repeated.count()
    )


def test_deleting_unindexed_document_raises(spark, early_index):
    with pytest.raises(ValueError, match="deleted more often"):
        early_index.delete(documents(spark, [(1, "a stranger")]))


def test_exact_lookup_corrects_filter_false_positives(spark, early_index, full_index):
    assert_drops_expected_lines(
        spark, replace(early_index, filters=full_index.filters), EARLY
    )


def test_index_reshards_and_supports_partial_broadcast(
    spark, early_index, monkeypatch, as_if_large
):
    monkeypatch.setattr(lines, "KEYS_PER_SHARD", 16)
    monkeypatch.setattr(lines, "MOST_SHIPPED_BYTES", 200)
    index = early_index.insert(documents(spark, LATE))
    assert index.shards > early_index.shards
    assert_drops_expected_lines(spark, index, EARLY + LATE)


def test_preserves_blank_lines_on_filter_false_positive(spark):
    # Found by search: this line has the same shard and cuckoo fingerprint as a blank line.
    footer = "footer 1186311"
    (high, low), (blank_high, blank_low) = lines._digests_to_keys(
        [lines._hash_lines(f"{footer}\n".encode())]
    )
    assert high % lines.FIRST_SHARDS == blank_high % lines.FIRST_SHARDS
    assert CuckooFilter.of(np.array([low])).contains(np.array([blank_low])).all()

    docs_df = documents(
        spark, [*((n, f"{n}\n\n \n{footer}") for n in range(10)), (10, None)]
    )
    result_df = drop_repeated_lines(docs_df).select(
        "doc_id", "text", "n_lines", "n_dropped"
    )
    assert_same_rows(
        result_df, [*((n, f"{n}\n\n ", 4, 1) for n in range(10)), (10, "", 1, 0)]
    )
