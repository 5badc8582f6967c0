"""Test reports on small synthetic datasets against manually calculated results."""

from firmatlas import Filters
from firmatlas.plans import prospects, quality, serving
from tests.support import assert_same_rows, read_parquet_rows, write_registry


def make_rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in values]


def test_filter_impact_counts_rows_excluded_solely_by_each_filter(spark, tmp_path):
    source = write_registry(
        tmp_path,
        empresas=make_rows(
            "cnpj_basico porte_empresa", ("1", "01"), ("1", "01"), ("2", "05")
        ),
        estabelecimentos=make_rows(
            "cnpj_basico cnae_fiscal_principal uf",
            (
                "1",
                "10",
                "SP",
            ),  # passes all filters; counted once per matching company row
            ("1", "10", None),  # fails the state filter; counted twice after the join
            ("2", "10", "SP"),  # fails the size filter
            (
                "2",
                "45",
                "SP",
            ),  # fails two filters, so it stays excluded if only one is relaxed
            ("3", "10", "SP"),  # has no matching company
        ),
    )
    filters = Filters(activities=["10"], states=["SP"], sizes=["01"])
    expected = [("activities", 5, 0), ("states", 4, 2), ("sizes", 4, 1)]
    assert_same_rows(prospects.filter_impact(spark, source, filters), expected)


def test_rule_violations_counts_evaluated_and_failing_rows_per_rule(spark, tmp_path):
    source = write_registry(
        tmp_path,
        empresas=make_rows(
            "cnpj_basico porte_empresa capital_social",
            ("1", "01", "-5,00"),
            ("2", "07", "R$ 5"),
            ("3", None, "0"),
        ),
        estabelecimentos=make_rows(
            "cnpj_basico identificador_matriz_filial situacao_cadastral uf"
            " data_inicio_atividade data_situacao_cadastral",
            ("1", "1", "02", "SP", "20250930", "20250930"),
            ("1", "1", "09", "EX", "20251001", "20200101"),
            ("2", "2", None, "sp", "00000000", "20200101"),
            ("3", "1", "08", None, "2005-1-2", None),
        ),
    )
    expected = [
        ("unknown_size", 2, 1),
        ("negative_capital", 2, 1),
        ("unknown_status", 3, 1),
        ("unknown_state", 3, 1),
        ("opened_in_the_future", 3, 1),
        ("status_before_opening", 2, 1),
        ("no_head_office", 3, 1),
        ("several_head_office_rows", 3, 1),
    ]
    assert_same_rows(quality.rule_violations(spark, source), expected)


def test_city_gets_most_frequent_valid_state_with_alphabetical_tiebreak(
    spark, tmp_path
):
    city_state_pairs = [
        ("0001", "SP"),
        (" 1", "SP"),
        ("1", "SP"),
        ("0001", "RJ"),
        ("0001", "EX"),
    ]
    city_state_pairs += [("0002", "RJ"), ("0002", "BA"), ("0003", "sp"), ("0009", "SP")]
    source = write_registry(
        tmp_path,
        estabelecimentos=make_rows("municipio uf", *city_state_pairs),
        municipios=make_rows(
            "codigo descricao", ("0001", "Alta"), ("0002", "Baixa"), ("0003", None)
        ),
    )
    expected = [
        ("0001", "Alta", "SP", 0.75),
        ("0002", "Baixa", "BA", 0.5),
        ("0003", *[None] * 3),
    ]
    assert_same_rows(serving.cities_with_states(spark, source), expected)


def test_curated_establishments_overwrites_previous_output(spark, tmp_path):
    for company_ids in ("123", "4"):
        rows = make_rows(
            "cnpj_basico cnpj_ordem cnpj_dv", *((cid, "1", "9") for cid in company_ids)
        )
        source = write_registry(tmp_path / company_ids, estabelecimentos=rows)
        serving.curated_establishments(spark, source, str(tmp_path))
    written = read_parquet_rows(tmp_path, "curated_establishments")
    assert [row["cnpj_completo"] for row in written] == ["00000004000109"]
