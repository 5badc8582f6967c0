"""DuckDB SQL equivalents of the lead jobs."""

from firmatlas.plans.common_sql import (
    CAPITAL,
    CLEAN_PHONE,
    CAMPAIGN_FILTER,
    OPENING_DATE,
    CITY_CODE_OR_NULL,
    TARGET_ACTIVITIES,
    parse_date,
    lookup_description,
    strip_whitespace,
)

ALL_ACTIVITIES = """list_concat(
    [cnae_fiscal_principal], [trim(code, ' ') FOR code IN string_split(cnae_fiscal_secundaria, ',')]
)"""

SECONDARY_ACTIVITY_PROSPECTS = f"""
SELECT cnpj_basico, cnpj_ordem, cnpj_dv, uf, correio_eletronico,
    coalesce(cnae_fiscal_principal IN {TARGET_ACTIVITIES}, false) AS by_main,
    array_to_string(list_sort(list_distinct(matched)), ',') AS matched_codes
FROM (SELECT *, [c FOR c IN {ALL_ACTIVITIES} IF c IN {TARGET_ACTIVITIES}] AS matched FROM estabelecimentos)
WHERE situacao_cadastral = '02' AND uf IN ('SP', 'RJ', 'MG') AND len(matched) > 0
"""

BEST_CONTACT_PER_COMPANY = f"""
SELECT cnpj_basico, cnpj_ordem, nullif({strip_whitespace("correio_eletronico")}, '') AS email,
    {CLEAN_PHONE} AS telefone, count(*) OVER (PARTITION BY cnpj_basico) AS candidates
FROM estabelecimentos WHERE situacao_cadastral = '02'
QUALIFY row_number() OVER (
    PARTITION BY cnpj_basico
    ORDER BY email IS NULL, telefone IS NULL, identificador_matriz_filial IS DISTINCT FROM '1',
        cnpj_ordem, email, telefone
) = 1
"""

PROSPECTS_WITH_PARTNERS = f"""
WITH seniors AS (
    SELECT cnpj_basico, nome_socio, qualificacao_socio, {parse_date("data_entrada_sociedade")} AS since,
        count(DISTINCT nome_socio) OVER (PARTITION BY cnpj_basico) AS people
    FROM socios WHERE identificador_socio = '2' AND nome_socio IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY cnpj_basico ORDER BY since, nome_socio, qualificacao_socio
    ) = 1
)
SELECT cnpj_basico, coalesce(people, 0) AS people, nome_socio,
    {lookup_description("qualificacoes", "qualificacao_socio")} AS role, since
FROM (SELECT DISTINCT cnpj_basico FROM estabelecimentos WHERE {CAMPAIGN_FILTER})
LEFT JOIN seniors USING (cnpj_basico)
"""

PROSPECTS_BY_TAX_REGIME = f"""
SELECT cnpj_basico, cnpj_ordem, cnpj_dv, uf, correio_eletronico,
    CASE WHEN cnpj_basico IN (SELECT cnpj_basico FROM simples WHERE opcao_simples = 'S')
            THEN 'simples'
        WHEN cnpj_basico IN (SELECT cnpj_basico FROM simples) THEN 'former'
        ELSE 'none' END AS regime,
    (
        SELECT min({parse_date("data_opcao_simples")}) FROM simples s
        WHERE s.cnpj_basico = e.cnpj_basico AND opcao_simples = 'S'
    ) AS since
FROM estabelecimentos e
WHERE {CAMPAIGN_FILTER} AND cnpj_basico NOT IN (SELECT cnpj_basico FROM simples WHERE opcao_mei = 'S')
"""

NEW_OPENINGS_LEADS = f"""
SELECT cnpj_basico, cnpj_ordem, cnpj_dv,
    (SELECT min(razao_social) FROM empresas c WHERE c.cnpj_basico = e.cnpj_basico) AS razao_social,
    cnae_fiscal_principal, uf, correio_eletronico, dt_inicio,
    (DATE '2025-09-30' - dt_inicio)::INT AS age_days
FROM (SELECT *, {OPENING_DATE} AS dt_inicio FROM estabelecimentos) e
WHERE situacao_cadastral = '02' AND age_days BETWEEN 0 AND 89
"""

TOP_PROSPECTS_PER_CITY = f"""
WITH presence AS (
    SELECT {CITY_CODE_OR_NULL} AS municipio_codigo, cnpj_basico, count(*) AS establishments
    FROM estabelecimentos WHERE situacao_cadastral = '02' GROUP BY 1, 2
),
capitals AS (SELECT cnpj_basico, max({CAPITAL}) AS capital FROM empresas GROUP BY 1)
SELECT municipio_codigo,
    (row_number() OVER (
        PARTITION BY municipio_codigo ORDER BY capital DESC, cnpj_basico
    ))::INT AS position,
    cnpj_basico, capital, establishments
FROM presence JOIN capitals USING (cnpj_basico)
WHERE municipio_codigo IS NOT NULL AND capital IS NOT NULL QUALIFY position <= 10
"""
