"""DuckDB SQL equivalents of the preset prospect lists and their metrics."""

from firmatlas.plans.common_sql import (
    CAPITAL,
    CITY_CODE,
    FULL_CNPJ,
    CAMPAIGN_FILTER,
    ESTABLISHMENTS_WITH_COMPANIES,
    PHONE,
    HAS_EMAIL,
    HAS_PHONE,
    TARGET_ACTIVITIES,
    lookup_city_name,
    count_where,
    has_non_space,
    format_cnpj,
)

CAMPAIGN_LIST = f"""
SELECT {FULL_CNPJ} AS cnpj_completo, {format_cnpj(FULL_CNPJ)} AS cnpj, razao_social, nome_fantasia,
    situacao_cadastral, data_inicio_atividade, cnae_fiscal_principal, uf,
    municipio AS municipio_codigo, bairro, logradouro, numero, cep, correio_eletronico AS email,
    {PHONE} AS telefone, capital_social, porte_empresa, {lookup_city_name(CITY_CODE)} AS municipio_nome
FROM {ESTABLISHMENTS_WITH_COMPANIES} WHERE {CAMPAIGN_FILTER}
"""

PROSPECT_LIST = (
    f"{CAMPAIGN_LIST} AND uf IN ('SP', 'RJ', 'MG') AND porte_empresa IN ('01', '03')"
)

_CONTACTABLE_FILTERS = {
    "activities": f"cnae_fiscal_principal IN {TARGET_ACTIVITIES}",
    "statuses": "situacao_cadastral = '02'",
    "cities": f"{CITY_CODE} IN ('0417', '1762', '5860', '3692', '6739', '3148', '8985', '0645')",
    "min_capital": f"{CAPITAL} >= 5000",
    "with_email": has_non_space("correio_eletronico"),
    "with_phone": has_non_space("telefone_1"),
}

PROSPECT_LIST_CONTACTABLE = " AND ".join(
    [CAMPAIGN_LIST, *_CONTACTABLE_FILTERS.values()]
)


def _filter_impact_sql(name: str) -> str:
    other_conditions = " AND ".join(
        condition for key, condition in _CONTACTABLE_FILTERS.items() if key != name
    )
    return f"""
    SELECT '{name}' AS filter, {count_where(_CONTACTABLE_FILTERS[name])} AS passing,
        {count_where(f"{other_conditions} AND ({_CONTACTABLE_FILTERS[name]}) IS NOT TRUE")} AS gained_without
    FROM {ESTABLISHMENTS_WITH_COMPANIES} HAVING count(*) > 0
    """


FILTER_IMPACT = " UNION ALL ".join(map(_filter_impact_sql, _CONTACTABLE_FILTERS))

PROSPECT_LIST_CAPPED = f"""
SELECT (row_number() OVER (
        ORDER BY cnpj_completo, razao_social, nome_fantasia, data_inicio_atividade,
            cnae_fiscal_principal, uf, municipio_codigo, bairro, logradouro, numero, cep, email,
            telefone, capital_social, porte_empresa
    ))::INT AS position, *, position <= 50 AS in_preview
FROM ({CAMPAIGN_LIST}) QUALIFY position <= 5000
"""

PROSPECT_LIST_METRICS = f"""
SELECT count(*) AS total, {count_where(HAS_EMAIL)} AS com_email,
    {count_where(HAS_PHONE)} AS com_telefone, count(DISTINCT uf) AS estados
FROM {ESTABLISHMENTS_WITH_COMPANIES} WHERE {CAMPAIGN_FILTER}
"""

PROSPECT_LIST_BREAKDOWN = f"""
SELECT dimension, value, count(*) AS quantidade,
    (row_number() OVER (PARTITION BY dimension ORDER BY count(*) DESC, value))::INT AS position
FROM (
    SELECT unnest(['uf', 'porte']) AS dimension, unnest([uf, porte_empresa]) AS value
    FROM {ESTABLISHMENTS_WITH_COMPANIES} WHERE {CAMPAIGN_FILTER}
)
WHERE value IS NOT NULL GROUP BY dimension, value
"""
