"""Tests for the models. Classifiers are evaluated on companies held out from training."""

import itertools
import string
from collections import Counter
from statistics import mean

import numpy as np
import pandas as pd
import pytest

from firmatlas.models import classifiers, lookalikes
from firmatlas.models.city_markets import city_market_clusters
from firmatlas.plans.common_sql import CITY_CODE_OR_NULL
from tests.support import (
    FIXED_TIMESTAMP,
    assert_same_rows,
    connect_duckdb,
    write_registry,
)

_KEY = "cnpj_basico, right(cnpj_basico, 1) IN ('0', '1')"
_HEAD_OFFICES = "estabelecimentos WHERE identificador_matriz_filial = '1'"

LABELS = {
    classifiers.inactivity_risk_model: f"""
        SELECT {_KEY}, NOT bool_or(situacao_cadastral = '02')
        FROM {_HEAD_OFFICES} AND situacao_cadastral IS NOT NULL GROUP BY 1
    """,
    classifiers.company_size_model: f"""
        SELECT {_KEY}, min(porte_empresa) FILTER (porte_empresa IN ('01', '03', '05'))
        FROM empresas GROUP BY 1
    """,
    classifiers.activity_from_name: f"""
        SELECT {_KEY}, min(left(cnae_fiscal_principal, 2))
            FILTER (cnae_fiscal_principal IN (SELECT codigo FROM cnaes))
        FROM {_HEAD_OFFICES} GROUP BY 1
    """,
}


def held_out_predictions(spark, job, folder: str) -> list[tuple]:
    """Assert each company has its label and a prediction; return held-out (label, prediction) pairs."""
    rows = job(spark, folder).collect()
    with connect_duckdb(folder) as connection:
        assert_same_rows(
            [row[:3] for row in rows], connection.sql(LABELS[job]).fetchall()
        )
    assert all(row[3] is not None for row in rows)
    return [row[2:] for row in rows if row.held_out and row[2] is not None]


@pytest.mark.parametrize(
    ("job", "least_gain"),
    [(classifiers.activity_from_name, 0.35), (classifiers.company_size_model, 0.10)],
)
def test_classifiers_beat_majority_class_baseline(spark, small_dir, job, least_gain):
    pairs = held_out_predictions(spark, job, small_dir)
    baseline_accuracy = max(Counter(label for label, _ in pairs).values()) / len(pairs)
    assert (
        mean(label == predicted for label, predicted in pairs)
        >= baseline_accuracy + least_gain
    )


def test_risk_model_ranks_inactive_companies_higher_and_is_calibrated(spark, small_dir):
    pairs = held_out_predictions(spark, classifiers.inactivity_risk_model, small_dir)
    is_inactive, risk = map(np.array, zip(*pairs))
    assert np.greater.outer(risk[is_inactive], risk[~is_inactive]).mean() >= 0.75
    assert risk.mean() == pytest.approx(is_inactive.mean(), abs=0.06)
    assert 0 <= risk.min() and risk.max() <= 1


@pytest.mark.parametrize("job", LABELS)
@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
def test_classifiers_handle_edge_case_and_empty_datasets(spark, request, job, folder):
    held_out_predictions(spark, job, request.getfixturevalue(folder))


@pytest.mark.parametrize("job", LABELS)
def test_held_out_labels_do_not_leak_into_training(spark, tmp_path, job):
    fields = (
        "razao_social",
        "porte_empresa",
        "situacao_cadastral",
        "cnae_fiscal_principal",
    )
    train_values = ("bakery", "01", "02", "10")
    held_out_values = ("garage", "05", "08", "45")
    rows = [
        {"cnpj_basico": str(company_id), "identificador_matriz_filial": "1"}
        | dict(zip(fields, held_out_values if company_id % 10 < 2 else train_values))
        for company_id in range(100)
    ]
    codes = [{"codigo": "10"}, {"codigo": "45"}]
    source = write_registry(tmp_path, empresas=rows, estabelecimentos=rows, cnaes=codes)
    for _, predicted in held_out_predictions(spark, job, source):
        assert predicted in train_values or predicted < 0.1


def test_features_include_rare_and_short_tokens_from_every_name(spark, tmp_path):
    tokens = map("".join, itertools.product(string.ascii_lowercase, repeat=3))
    majority_class = [
        (f"{n}5", "10", " ".join(itertools.islice(tokens, 5800))) for n in range(3)
    ]
    companies = [
        *majority_class,
        ("95", "45", "zq"),
        ("10", "45", "unheard"),
        ("20", "45", "unheard"),
    ]
    head_offices = [
        {
            "cnpj_basico": company_id,
            "identificador_matriz_filial": "1",
            "cnae_fiscal_principal": code,
        }
        | {
            "razao_social": name,
            "nome_fantasia": "zzzz" if code == "45" and name != "zq" else None,
        }
        for company_id, code, name in companies
    ]
    source = write_registry(
        tmp_path,
        empresas=[*head_offices, {"cnpj_basico": "10", "razao_social": "- ZQ"}],
        estabelecimentos=[
            *head_offices,
            {"cnpj_basico": "20", "nome_fantasia": "- ZQ"},
        ],
        cnaes=[{"codigo": "10"}, {"codigo": "45"}],
    )
    assert (
        held_out_predictions(spark, classifiers.activity_from_name, source)
        == [("45", "45")] * 2
    )


def test_distinct_codes_do_not_collide_in_feature_encoding(spark, tmp_path):
    code_label_pairs = [("2204", "01"), ("4714", "05")]
    rows = [
        {"cnpj_basico": str(n)}
        | dict(zip(("natureza_juridica", "porte_empresa"), code_label_pairs[n % 2]))
        for n in range(100)
    ]
    source = write_registry(tmp_path, empresas=rows)
    pairs = held_out_predictions(spark, classifiers.company_size_model, source)
    assert set(pairs) == {("01", "01"), ("05", "05")}


def test_cities_are_assigned_to_nearest_centroid(spark, small_dir):
    sql = f"""
        SELECT {CITY_CODE_OR_NULL} AS city, left(cnae_fiscal_principal, 2) AS division
        FROM estabelecimentos
        WHERE situacao_cadastral = '02' AND cnae_fiscal_principal IN (SELECT codigo FROM cnaes)
    """
    with connect_duckdb(small_dir) as connection:
        establishments = connection.sql(sql).df()
    counts = pd.crosstab(establishments["city"], establishments["division"])
    totals = counts.sum(axis=1)[lambda total: total >= 10]
    cities = pd.DataFrame(city_market_clusters(spark, small_dir).collect()).set_index(0)
    assert cities[1].to_dict() == totals.to_dict()

    shares = counts.div(totals, axis=0).loc[cities.index]
    centroids = shares.groupby(cities[2]).mean()
    distances = ((shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == list(range(6))
    assert (distances.argmin(axis=1) == cities[2]).mean() >= 0.95
    assert (
        distances.min(axis=1).sum()
        <= 0.8 * ((shares - shares.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize("sizes", [{}, {"1": 9}, {"1": 10, "2": 30, " ": 50}])
def test_clustering_handles_fewer_distinct_points_than_clusters(spark, tmp_path, sizes):
    active = {"situacao_cadastral": "02", "cnae_fiscal_principal": "10"}
    rows = [active | {"municipio": city} for city in Counter(sizes).elements()]
    source = write_registry(
        tmp_path, estabelecimentos=rows, cnaes=[{"codigo": "10"}] * 2
    )
    expected = [("0001", 10, 0), ("0002", 30, 0)] if len(sizes) > 1 else []
    assert_same_rows(city_market_clusters(spark, source), expected)


def test_lookalikes_share_customer_features_and_exclude_listed_prospects(
    spark, tmp_path
):
    def make_company(company_id: int) -> dict:
        return {
            "cnpj_basico": f"{company_id:03}",
            "situacao_cadastral": "02",
            "cnae_fiscal_principal": "10" if company_id < 300 else "45",
            "uf": "SP" if company_id < 150 else "BA",
            "capital_social": "900000,00" if company_id % 5 == 0 else "1000,00",
        }

    rows = list(map(make_company, range(400)))
    form = {
        "filter_id": 7,
        "form": "prospect",
        "submitted_at": FIXED_TIMESTAMP,
        "limite": 100,
    }
    forms = [
        form | {"cnaes": ["10"], "ufs": ["SP"]},
        form | {"filter_id": 8, "cnaes": ["45"]},
    ]
    source = write_registry(
        tmp_path, empresas=rows, estabelecimentos=rows, saved_filters=forms
    )
    customers_dir = write_registry(tmp_path / "sales", empresas=rows[:155:5])

    rows = lookalikes.lookalike_prospects(
        spark, source, f"{customers_dir}/empresas.parquet"
    ).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(7, str(company_id)) for company_id in range(150, 400)],
    )
    matches = [
        (row.cnpj_basico, row.reason, row.is_customer) for row in rows if row.score > 0
    ]
    assert_same_rows(
        matches, [(str(n), "capital_band", n == 150) for n in range(150, 400, 5)]
    )
