"""Tests that estimates and random samples stay within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from firmatlas.plans import estimates, leads, saved_forms
from firmatlas.plans.common_sql import CAPITAL
from firmatlas.plans.saved_forms_sql import BATCH_LIST_METRICS
from tests.support import (
    FIXED_TIMESTAMP,
    assert_same_rows,
    connect_duckdb,
    read_parquet_rows,
    write_registry,
)

ACTIVE_WITH_STATE_SQL = "estabelecimentos WHERE situacao_cadastral = '02' AND uf <> ''"


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def query_duckdb(sql: str, folder: str) -> list[tuple]:
    with connect_duckdb(folder) as connection:
        return connection.sql(sql).fetchall()


def test_approx_distinct_companies_are_within_tolerance_at_every_rollup_level(
    spark, source
):
    sql = f"""
        SELECT uf, left(cnae_fiscal_principal, 2), count(*), count(DISTINCT cnpj_basico)
        FROM {ACTIVE_WITH_STATE_SQL} AND cnae_fiscal_principal IS NOT NULL
        GROUP BY ROLLUP (1, 2) HAVING count(*) > 0
    """
    exact_counts = {row[:3]: row[3] for row in query_duckdb(sql, source)}
    rows = estimates.approx_companies_per_segment(spark, source).collect()
    assert_same_rows([row[:3] for row in rows], exact_counts)
    for row in rows:
        assert row.companies == pytest.approx(exact_counts[row[:3]], rel=0.05, abs=2)


def test_approx_capital_quantiles_are_observed_values_within_rank_error(spark, source):
    sql = f"""
        SELECT porte_empresa, list({CAPITAL} ORDER BY {CAPITAL})
        FROM empresas WHERE {CAPITAL} IS NOT NULL GROUP BY 1
    """
    capitals = dict(query_duckdb(sql, source))
    rows = estimates.approx_capital_quantiles(spark, source).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 5 * len(capitals)
    for size, percentile, count, capital in rows:
        lower_rank, upper_rank = (
            fn(capitals[size], capital) for fn in (bisect_left, bisect_right)
        )
        assert count == len(capitals[size]) and lower_rank < upper_rank
        assert (
            100 * lower_rank / count - 0.5
            <= percentile
            <= 100 * upper_rank / count + 0.5
        )


def list_sizes(folder: str) -> dict[int, int]:
    sql = (
        f"SELECT filter_id, total FROM ({BATCH_LIST_METRICS}) WHERE status <> 'refused'"
    )
    return dict(query_duckdb(sql, folder))


def test_approx_list_sizes_match_exact_row_counts(spark, source):
    assert dict(saved_forms.approx_list_sizes(spark, source).collect()) == list_sizes(
        source
    )


def test_skewed_company_key_does_not_bias_list_size_estimate(
    spark, tmp_path, as_if_large
):
    companies = [
        {"cnpj_basico": str(n), "cnae_fiscal_principal": "1"} for n in range(10_000)
    ]
    form = {
        "filter_id": 1,
        "form": "prospect",
        "submitted_at": FIXED_TIMESTAMP,
        "limite": 100,
    }
    source = write_registry(
        tmp_path,
        empresas=companies + companies[:1] * 5000,
        estabelecimentos=companies,
        saved_filters=[form | {"cnaes": ["1 - Any"]}],
    )
    assert_same_rows(saved_forms.approx_list_sizes(spark, source), [(1, 15_000)])


def test_stratified_sample_selects_ten_percent_per_state_uniformly(spark, source):
    sql = f"""
        SELECT DISTINCT uf, cnpj_basico, cnpj_ordem
        FROM {ACTIVE_WITH_STATE_SQL} AND cnpj_ordem IS NOT NULL ORDER BY 2, 3
    """
    candidates = query_duckdb(sql, source)
    rows = leads.stratified_prospect_sample(spark, source).collect()
    sampled_keys = {row[:3] for row in rows}
    assert len(sampled_keys) == len(rows) and sampled_keys <= set(candidates)
    stratum_sizes = Counter(state for state, *_ in candidates)
    quotas = {
        (state, size): math.ceil(size / 10) for state, size in stratum_sizes.items()
    }
    assert Counter((row.uf, row.candidates) for row in rows) == quotas
    for start in range(0, len(candidates) - 2000, 2000):
        assert (
            140
            <= len(sampled_keys.intersection(candidates[start : start + 2000]))
            <= 260
        )


def test_sample_depends_on_seed_but_not_row_order_or_duplicates(
    spark, small_dir, tmp_path
):
    rows = read_parquet_rows(small_dir, "estabelecimentos")
    reordered_dir = write_registry(tmp_path, estabelecimentos=rows[::-1] + rows[:999])
    sample = leads.stratified_prospect_sample(spark, small_dir).collect()
    assert_same_rows(leads.stratified_prospect_sample(spark, reordered_dir), sample)
    assert set(
        leads.stratified_prospect_sample(spark, small_dir, seed=1).collect()
    ) != set(sample)
