"""DuckDB SQL for the serving views."""

from firmatlas.plans.common_sql import (
    CAPITAL,
    CITY_CODE,
    FULL_CNPJ,
    HAS_VALID_STATE,
    OPENING_DATE,
    PHONE,
    CITY_CODE_OR_NULL,
    lookup_city_name,
    lookup_description,
    format_cnpj,
)

FORMAT_IDS = f"""
SELECT cnpj_basico, cnpj_ordem, cnpj_dv, {FULL_CNPJ} AS cnpj_completo,
    {format_cnpj(FULL_CNPJ)} AS cnpj, {PHONE} AS telefone
FROM estabelecimentos
"""

CURATED_ESTABLISHMENTS = f"""
WITH companies AS (
    SELECT *, {CAPITAL} AS capital FROM empresas
    QUALIFY row_number() OVER (
        PARTITION BY cnpj_basico
        ORDER BY capital DESC NULLS LAST, razao_social DESC NULLS LAST,
            porte_empresa DESC NULLS LAST
    ) = 1
)
SELECT {FULL_CNPJ} AS cnpj_completo, uf, cnae_fiscal_principal,
    CASE situacao_cadastral WHEN '01' THEN 'Nula' WHEN '02' THEN 'Ativa' WHEN '03' THEN 'Suspensa'
        WHEN '04' THEN 'Inapta' WHEN '08' THEN 'Baixada' END AS situacao,
    {OPENING_DATE} AS dt_inicio, razao_social, porte_empresa, capital,
    {lookup_description("cnaes", "cnae_fiscal_principal")} AS cnae_descricao,
    {lookup_city_name(CITY_CODE)} AS municipio_nome
FROM estabelecimentos LEFT JOIN companies USING (cnpj_basico)
"""

COMPANY_PROFILE = f"""
WITH companies AS (
    SELECT cnpj_basico, min(razao_social) AS razao_social, max({CAPITAL}) AS capital
    FROM empresas GROUP BY 1
),
partners AS (SELECT DISTINCT cnpj_basico, nome_socio, cnpj_cpf_socio FROM socios)
SELECT c.cnpj_basico, razao_social, capital, count(DISTINCT cnpj_ordem) AS establishments,
    count(DISTINCT cnpj_ordem) FILTER (WHERE situacao_cadastral = '02') AS active,
    count(DISTINCT nullif(uf, '')) AS states, min({OPENING_DATE}) AS first_opening,
    (SELECT count(*) FROM partners p WHERE p.cnpj_basico = c.cnpj_basico) AS partners,
    c.cnpj_basico IN (SELECT cnpj_basico FROM simples WHERE opcao_simples = 'S') AS in_simples
FROM companies c LEFT JOIN estabelecimentos e ON e.cnpj_basico = c.cnpj_basico
GROUP BY c.cnpj_basico, razao_social, capital
"""

CITIES_WITH_STATES = f"""
SELECT codigo, descricao, uf, agreement
FROM municipios LEFT JOIN (
    SELECT codigo, uf, count(*) / sum(count(*)) OVER (PARTITION BY codigo) AS agreement
    FROM (SELECT {CITY_CODE_OR_NULL} AS codigo, uf FROM estabelecimentos WHERE {HAS_VALID_STATE})
    GROUP BY codigo, uf
    QUALIFY row_number() OVER (PARTITION BY codigo ORDER BY count(*) DESC, uf) = 1
) USING (codigo)
"""
