"""Saved form queries in DuckDB SQL, evaluating every form on every company-establishment pair."""

from firmatlas.plans.common_sql import (
    CAPITAL,
    CITY_CODE,
    ESTABLISHMENTS_WITH_COMPANIES,
    HAS_EMAIL,
    HAS_PHONE,
    count_where,
    has_non_space,
)


def _matches_code_filter(codes: str, value: str) -> str:
    return f"(coalesce(len({codes}), 0) = 0 OR list_contains({codes}, {value}))"


_FORMS = """(
    SELECT * REPLACE (
        [split_part(choice, ' - ', 1) FOR choice IN cnaes] AS cnaes,
        [split_part(choice, ' - ', 1) FOR choice IN portes] AS portes,
        [split_part(choice, ' - ', 1) FOR choice IN cidades] AS cidades
    ) FROM saved_filters
)"""
_PARSED_ESTABLISHMENTS = f"(SELECT *, {CAPITAL} AS capital, {CITY_CODE} AS city FROM {ESTABLISHMENTS_WITH_COMPANIES})"
_SHARED_FILTERS = f"""{_matches_code_filter("f.cnaes", "cnae_fiscal_principal")} AND {_matches_code_filter("f.ufs", "uf")}
    AND (coalesce(capital_minimo, 0) <= 0 OR capital >= capital_minimo)"""

PROSPECT_MATCHES = f"""
SELECT filter_id, submitted_at, limite, p.* FROM {_FORMS} f JOIN {_PARSED_ESTABLISHMENTS} p
ON {_SHARED_FILTERS} AND {_matches_code_filter("portes", "porte_empresa")} AND {_matches_code_filter("cidades", "city")}
    AND (apenas_ativos IS NOT TRUE OR situacao_cadastral = '02')
    AND (apenas_com_email IS NOT TRUE OR {has_non_space("correio_eletronico")})
    AND (apenas_com_telefone IS NOT TRUE OR {has_non_space("telefone_1")})
WHERE form = 'prospect' AND len(f.cnaes) > 0
"""

SEARCH_MATCHES = f"""
SELECT filter_id, limite, p.* FROM {_FORMS} f JOIN {_PARSED_ESTABLISHMENTS} p
ON {_SHARED_FILTERS}
    AND (coalesce(f.razao_social, '') = ''
        OR contains(lower(p.razao_social), lower(f.razao_social)))
    AND (coalesce(f.nome_fantasia, '') = ''
        OR contains(lower(p.nome_fantasia), lower(f.nome_fantasia)))
    AND (coalesce(situacao, '') IN ('', 'Todas', 'Todos')
        OR situacao_cadastral = split_part(situacao, ' - ', 1))
    AND (coalesce(porte, '') IN ('', 'Todas', 'Todos')
        OR porte_empresa = split_part(porte, ' - ', 1))
WHERE form = 'search'
"""


def _top_matches_sql(matches_sql: str, output_columns: str) -> str:
    return f"""
    SELECT filter_id,
        (row_number() OVER (
            PARTITION BY filter_id ORDER BY cnpj_basico, cnpj_ordem, cnpj_dv, {output_columns}
        ))::INT AS position,
        cnpj_basico, cnpj_ordem, cnpj_dv, {output_columns}
    FROM ({matches_sql}) QUALIFY position <= limite
    """


BATCH_SEARCHES = _top_matches_sql(SEARCH_MATCHES, "razao_social, nome_fantasia, uf")

BATCH_PROSPECT_LISTS = _top_matches_sql(
    PROSPECT_MATCHES, "razao_social, correio_eletronico, telefone_1"
)

BATCH_LIST_METRICS = f"""
SELECT filter_id,
    CASE WHEN coalesce(len(f.cnaes), 0) = 0 THEN 'refused'
        WHEN count(cnpj_basico) = 0 THEN 'empty'
        WHEN count(cnpj_basico) > f.limite THEN 'cut' ELSE 'complete' END AS status,
    count(cnpj_basico) AS total, count(DISTINCT cnpj_basico) AS companies,
    {count_where(HAS_EMAIL)} AS com_email, {count_where(HAS_PHONE)} AS com_telefone,
    count(DISTINCT uf) AS estados
FROM saved_filters f LEFT JOIN ({PROSPECT_MATCHES}) USING (filter_id)
WHERE form = 'prospect' GROUP BY filter_id, f.cnaes, f.limite
"""

LIST_OVERLAP = f"""
WITH audiences AS (
    SELECT filter_id, cnpj_basico, count(*) OVER (PARTITION BY filter_id) AS size
    FROM ({PROSPECT_MATCHES}) GROUP BY filter_id, cnpj_basico
)
SELECT a.filter_id AS filter_a, b.filter_id AS filter_b, a.size AS size_a, b.size AS size_b,
    count(*) AS shared, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM audiences a JOIN audiences b ON a.cnpj_basico = b.cnpj_basico AND a.filter_id < b.filter_id
GROUP BY 1, 2, 3, 4
"""

EXCLUSIVE_LIST_ASSIGNMENT = f"""
SELECT cnpj_basico, filter_id, count(*) OVER (PARTITION BY cnpj_basico) AS wanted_by,
    count(DISTINCT cnpj_ordem) AS establishments
FROM ({PROSPECT_MATCHES}) GROUP BY cnpj_basico, filter_id, submitted_at
QUALIFY row_number() OVER (PARTITION BY cnpj_basico ORDER BY submitted_at, filter_id) = 1
"""
