"""DuckDB SQL for the predefined searches and the search form's filter options."""

from firmatlas.plans.common_sql import (
    CAPITAL,
    ESTABLISHMENTS_WITH_COMPANIES,
    strip_whitespace,
)

_OUTPUT_COLUMNS = """razao_social, nome_fantasia, situacao_cadastral, data_inicio_atividade,
    cnae_fiscal_principal, uf, municipio, bairro, logradouro, numero, cep, ddd_1, telefone_1,
    correio_eletronico, capital_social, porte_empresa"""

UNFILTERED_SEARCH = (
    f"SELECT cnpj_basico, {_OUTPUT_COLUMNS} FROM {ESTABLISHMENTS_WITH_COMPANIES}"
)

COMPANY_SEARCH = f"""
{UNFILTERED_SEARCH}
WHERE contains(lower(razao_social), 'comércio') AND uf IN ('SP', 'RJ', 'MG', 'PR', 'RS')
    AND situacao_cadastral = '02' AND {CAPITAL} >= 5000
"""

SEARCH_BY_PATTERN = f"{UNFILTERED_SEARCH} WHERE lower(razao_social) LIKE '%d''% ltd_%'"

SEARCH_CAPPED = f"""
SELECT (row_number() OVER (ORDER BY cnpj_basico, cnpj_ordem, cnpj_dv, {_OUTPUT_COLUMNS}))::INT AS position,
    cnpj_basico, {_OUTPUT_COLUMNS}
FROM {ESTABLISHMENTS_WITH_COMPANIES} WHERE contains(lower(nome_fantasia), 'a') QUALIFY position <= 1000
"""

FUZZY_NAME_SEARCH = r"""
WITH folded AS (
    SELECT cnpj_basico, razao_social, row_number() OVER () AS company_row,
        strip_accents(lower(razao_social)) AS name
    FROM empresas
),
words AS (SELECT *, unnest(regexp_extract_all(name, '[a-z]+')) AS word FROM folded)
SELECT cnpj_basico, razao_social, word, levenshtein(word, 'confeitaria')::INT AS distance
FROM words WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY company_row ORDER BY distance, word) = 1
"""

FILTER_OPTIONS = f"""
SELECT 'cnae' AS list, codigo, codigo || ' - ' || descricao AS label FROM cnaes
UNION ALL
SELECT 'municipio', codigo, {strip_whitespace("codigo")} || ' - ' || {strip_whitespace("descricao")} FROM municipios
"""
