"""DuckDB SQL equivalents of the ownership jobs."""

from firmatlas.plans.common_sql import (
    connected_components_sql,
    padded,
    strip_whitespace,
)

_OWNERSHIP_EDGES = f"""
SELECT DISTINCT left(cnpj_cpf_socio, 8) AS owner, {padded("cnpj_basico", 8)} AS owned
FROM socios WHERE identificador_socio = '1' AND length(cnpj_cpf_socio) = 14 AND owner <> owned
"""

OWNERSHIP_GROUPS = connected_components_sql(
    _OWNERSHIP_EDGES, "cnpj_basico", "group_id", "group_size"
)

ULTIMATE_OWNERS = f"""
WITH RECURSIVE stakes AS ({_OWNERSHIP_EDGES}),
chains(holder, company, path) AS (
    SELECT owner, owned, [owned] FROM stakes WHERE owner NOT IN (SELECT owned FROM stakes)
    UNION ALL
    SELECT holder, owned, list_append(path, owned)
    FROM chains JOIN stakes ON owner = company WHERE NOT list_contains(path, owned)
)
SELECT company AS cnpj_basico, holder, min(len(path))::INT AS depth FROM chains GROUP BY 1, 2
"""

PARTNER_PORTFOLIOS = f"""
SELECT lower({strip_whitespace("nome_socio")}) AS nome, cnpj_cpf_socio,
    count(DISTINCT s.cnpj_basico) AS companies, count(DISTINCT e.cnpj_basico) AS active_companies,
    count(DISTINCT nullif(uf, '')) AS states
FROM socios s
LEFT JOIN estabelecimentos e ON e.cnpj_basico = s.cnpj_basico AND situacao_cadastral = '02'
WHERE identificador_socio = '2' AND nome_socio IS NOT NULL AND cnpj_cpf_socio IS NOT NULL
GROUP BY 1, 2 HAVING companies >= 2
"""
