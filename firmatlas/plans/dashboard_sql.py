"""DuckDB SQL equivalents of the dashboard metrics."""

from firmatlas.plans.common_sql import (
    OPENING_DATE,
    CITY_CODE_OR_NULL,
    lookup_city_name,
    count_where,
)

REGISTRY_TOTALS = f"""
SELECT (SELECT count(*) FROM empresas) AS total_empresas,
    count(*) AS total_estabelecimentos,
    {count_where("situacao_cadastral = '02'")} AS estabelecimentos_ativos
FROM estabelecimentos
"""

ESTABLISHMENTS_BY_STATE = """
SELECT uf, count(*) AS total, (row_number() OVER (ORDER BY count(*) DESC, uf))::INT AS position
FROM estabelecimentos WHERE uf <> '' GROUP BY uf
"""

TOP_ACTIVITIES = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, descricao NULLS LAST))::INT AS position,
    descricao, count(*) AS total
FROM estabelecimentos JOIN cnaes ON codigo = cnae_fiscal_principal
GROUP BY descricao QUALIFY position <= 10
"""

OPENINGS_BY_YEAR = f"""
SELECT ano, count(*) AS total
FROM (SELECT year({OPENING_DATE}) AS ano FROM estabelecimentos)
WHERE ano >= 2000 GROUP BY ano
"""

DASHBOARD_REFRESH = f"""
SELECT 'totals' AS panel, unnest(['empresas', 'estabelecimentos', 'ativos']) AS label,
    unnest([total_empresas, total_estabelecimentos, estabelecimentos_ativos]) AS total
FROM ({REGISTRY_TOTALS})
UNION ALL SELECT 'uf', uf, total FROM ({ESTABLISHMENTS_BY_STATE}) WHERE position <= 10
UNION ALL SELECT 'cnae', descricao, total FROM ({TOP_ACTIVITIES})
UNION ALL SELECT 'ano', ano::VARCHAR, total FROM ({OPENINGS_BY_YEAR})
"""

ESTABLISHMENTS_BY_CITY = f"""
SELECT municipio_codigo, {lookup_city_name("municipio_codigo")} AS municipio_nome, total, ativos
FROM (
    SELECT {CITY_CODE_OR_NULL} AS municipio_codigo, count(*) AS total,
        {count_where("situacao_cadastral = '02'")} AS ativos
    FROM estabelecimentos GROUP BY 1
)
"""
