"""Tests that calibrated probabilities satisfy all target marginals and sampling follows them."""

import random

import pandas as pd
import pytest

from firmatlas.llm import mixing
from firmatlas.llm.mixing import Mixture, mix_documents, with_tokens_and_topic
from tests.llm.corpus import EDGE_CASE_ROWS, documents, words_of
from tests.support import assert_same_rows

TARGET_SHARES = {
    "source": {"web": 0.5, "books": 0.3, "code": 0.2},
    "lang": {"en": 0.6, "pt": 0.4},
    "topic": {"0": 0.25, "1": 0.75},
}


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus skewed toward one source, with language and topic dependent on the source."""
    rng, rows = random.Random(0), []
    for doc_id in range(20_000):
        source = rng.choices(["web", "books", "code", None], [70, 20, 9.9, 0.1])[0]
        lang = "pt" if rng.random() < (0.5 if source == "books" else 0.2) else "en"
        topic = int(rng.random() < (0.3 if source == "code" else 0.6))
        rows.append((doc_id, source, lang, topic, rng.randrange(200)))
    pdf = pd.DataFrame(rows, columns=["doc_id", "source", "lang", "topic", "n_tokens"])
    return spark.createDataFrame(pdf).coalesce(2)


def run_mixing(docs_df, mixture: Mixture) -> pd.DataFrame:
    pdf = (
        mix_documents(docs_df, mixture)
        .toArrow()
        .to_pandas()
        .set_index("doc_id")
        .sort_index()
    )
    n_tokens = pdf.n_tokens
    return pdf.assign(expected=n_tokens * pdf.probability, drawn=n_tokens * pdf.sampled)


def token_shares(
    pdf: pd.DataFrame, group_column: str, token_column: str
) -> dict[str, float]:
    totals = pdf.groupby(group_column)[token_column].sum()
    return {str(category): total / totals.sum() for category, total in totals.items()}


def test_expected_and_sampled_shares_match_all_marginals(corpus):
    pdf = run_mixing(corpus, Mixture(TARGET_SHARES, token_share=0.4))
    assert pdf.expected.sum() == pytest.approx(0.4 * pdf.n_tokens.sum())
    assert pdf.probability.max() == 1 and not pdf.sampled[pdf.source.isna()].any()
    for column, target in TARGET_SHARES.items():
        assert token_shares(pdf, column, "expected") == pytest.approx(target, abs=1e-6)
        assert token_shares(pdf, column, "drawn") == pytest.approx(target, abs=0.02)
    assert run_mixing(
        corpus.repartition(3), Mixture(TARGET_SHARES, 0.4)
    ).sampled.equals(pdf.sampled)


def test_sample_shrinks_to_meet_target_share_of_scarce_source(corpus):
    pdf = run_mixing(
        corpus, Mixture({"source": {"web": 1, "code": 1, "absent": 5}}, token_share=1)
    )
    expected = {"web": 0.5, "code": 0.5, "books": 0}
    assert token_shares(pdf, "source", "expected") == pytest.approx(expected)
    assert pdf.sampled[pdf.source == "code"].all()


def test_exponent_flattens_shares_within_available_tokens(corpus):
    pdf = run_mixing(corpus, Mixture({"source": 0.0}, token_share=0.4))
    tokens_by_source = pdf.groupby("source").expected.sum()
    assert pdf.probability[~pdf.source.isin(["web", "books"])].min() == pytest.approx(1)
    assert tokens_by_source["web"] == pytest.approx(tokens_by_source["books"])
    assert pdf.expected.sum() == pytest.approx(0.4 * pdf.n_tokens.sum())


def test_conflicting_targets_are_logged(corpus, caplog):
    targets = {"lang": {"en": 0.9, "pt": 0.1}, "twin": {"en": 0.5, "pt": 0.5}}
    pdf = run_mixing(
        corpus.withColumn("twin", corpus["lang"]), Mixture(targets, token_share=0.2)
    )
    assert "Not all targets can hold" in caplog.text
    assert token_shares(pdf, "twin", "expected") == pytest.approx(targets["twin"])


def test_edge_case_rows_get_valid_probabilities(spark):
    sources = [None, "", "web", "web"] * 4
    docs_df = documents(spark, EDGE_CASE_ROWS, source=sources, lang=sources[::-1])
    rows = mix_documents(with_tokens_and_topic(docs_df)).collect()
    expected = [(doc_id, len(words_of(text))) for doc_id, text in EDGE_CASE_ROWS]
    assert_same_rows([(row.doc_id, row.n_tokens) for row in rows], expected)
    assert all(0 <= row.probability <= 1 and row.sampled is not None for row in rows)
    assert all(row.topic is None for row in rows if row.n_tokens == 0)

    zero_token_df = mix_documents(
        with_tokens_and_topic(docs_df.where("doc_id BETWEEN 1 AND 3"))
    )
    assert_same_rows(zero_token_df.select("probability", "sampled"), [(1.0, True)] * 3)


def test_filter_does_not_duplicate_udf_evaluation(spark, capsys):
    with_tokens_and_topic(documents(spark, EDGE_CASE_ROWS)).where(
        "n_tokens > 0"
    ).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_long_tail_sources_get_individual_targets(spark):
    sizes = {"hot": 100_000} | {f"small{i}": 100 + 200 * (i % 2) for i in range(1000)}
    docs_pdf = pd.DataFrame(
        {"doc_id": range(1001), "source": [*sizes], "n_tokens": sizes.values()}
    )
    pdf = run_mixing(
        spark.createDataFrame(docs_pdf), Mixture({"source": 0.5}, token_share=0.25)
    )
    total = sum(size**0.5 for size in sizes.values())
    expected = {source: size**0.5 / total for source, size in sizes.items()}
    assert token_shares(pdf, "source", "expected") == pytest.approx(expected)


def test_distributed_raking_matches_driver_raking(spark, monkeypatch):
    sizes = [("web", 900), ("books", 300), (None, 10), ("blank", 0)]
    rows = [(source, lang, size) for source, size in sizes for lang in ("en", "pt")]
    docs_df = spark.createDataFrame(
        [(i, *row) for i, row in enumerate(rows)],
        ["doc_id", "source", "lang", "n_tokens"],
    )
    mixture = Mixture({"source": 0.5, "lang": {"en": 1, "pt": 1, "absent": 3}})
    expected = run_mixing(docs_df, mixture).probability.tolist()
    monkeypatch.setattr(mixing, "MOST_DRIVER_CELLS", 0)
    assert run_mixing(docs_df, mixture).probability.tolist() == pytest.approx(expected)
