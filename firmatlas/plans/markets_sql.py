"""DuckDB SQL equivalents of the market analysis jobs."""

from firmatlas.plans.common_sql import (
    CAPITAL,
    OPENING_DATE,
    ESTABLISHMENTS_WITH_COMPANIES,
    HAS_EMAIL,
    count_where,
    parse_date,
    lookup_description,
)
from firmatlas.plans.leads_sql import ALL_ACTIVITIES

_LIFECYCLE_DATES = f"""(
    SELECT uf, {OPENING_DATE} AS opening, coalesce(situacao_cadastral = '08', false) AS is_closed,
        {parse_date("data_situacao_cadastral")} AS since
    FROM estabelecimentos
)"""

SEGMENT_SIZES = f"""
SELECT grouping(uf, division, porte_empresa)::INT AS level, uf, division, porte_empresa,
    count(*) AS total, count(DISTINCT cnpj_basico) AS companies,
    {count_where(HAS_EMAIL)} AS com_email
FROM (SELECT *, left(cnae_fiscal_principal, 2) AS division FROM {ESTABLISHMENTS_WITH_COMPANIES})
WHERE situacao_cadastral = '02' GROUP BY CUBE (uf, division, porte_empresa) HAVING count(*) > 0
"""

MONTHLY_OPENINGS_CLOSURES = f"""
WITH used AS (SELECT * FROM {_LIFECYCLE_DATES} WHERE uf <> '' AND opening IS NOT NULL),
events AS (
    SELECT uf, date_trunc('month', opening)::DATE AS month, 1 AS change FROM used
    UNION ALL
    SELECT uf, date_trunc('month', greatest(opening, since))::DATE, -1 FROM used
    WHERE is_closed AND since IS NOT NULL
)
SELECT uf, month, {count_where("change > 0")} AS opened, {count_where("change < 0")} AS closed,
    (sum(sum(change)) OVER (PARTITION BY uf ORDER BY month))::BIGINT AS stock
FROM events GROUP BY uf, month
"""

COHORT_SURVIVAL = f"""
SELECT year(opening)::INT AS ano, years, count(*) AS observed,
    {count_where("NOT (is_closed AND since < opening + to_years(years))")} AS survived,
    survived / observed AS rate
FROM (SELECT *, unnest([1, 3, 5]) AS years FROM {_LIFECYCLE_DATES})
WHERE year(opening) >= 2000 AND NOT (is_closed AND since IS NULL)
    AND opening + to_years(years) <= DATE '2025-09-30'
GROUP BY 1, 2
"""

CLOSURE_REASONS = f"""
SELECT situacao_cadastral, motivo_situacao_cadastral,
    {lookup_description("motivos", "motivo_situacao_cadastral")} AS descricao, total,
    total / sum(total) OVER (PARTITION BY situacao_cadastral) AS share
FROM (
    SELECT situacao_cadastral, motivo_situacao_cadastral, count(*) AS total
    FROM estabelecimentos WHERE situacao_cadastral <> '02' GROUP BY 1, 2
)
"""

CAPITAL_BY_LEGAL_FORM = f"""
SELECT natureza_juridica, porte_empresa, descricao, count(*) AS total, count(capital) AS known,
    sum(capital) AS capital_sum, max(capital) AS capital_max, median(capital) AS capital_median
FROM (
    SELECT *, {CAPITAL} AS capital, {lookup_description("naturezas", "natureza_juridica")} AS descricao
    FROM empresas
)
GROUP BY 1, 2, 3
"""

RELATED_ACTIVITIES = f"""
WITH numbered AS (SELECT *, row_number() OVER () AS id FROM estabelecimentos),
held AS MATERIALIZED (
    SELECT id, activity, count(*) OVER (PARTITION BY activity) AS total
    FROM (SELECT id, unnest({ALL_ACTIVITIES}) AS activity FROM numbered)
    WHERE activity IN (SELECT codigo FROM cnaes) GROUP BY id, activity
)
SELECT a.activity AS cnae_a, b.activity AS cnae_b, count(*) AS together,
    a.total AS total_a, b.total AS total_b,
    count(*) * (SELECT count(DISTINCT id) FROM held) / (a.total * b.total) AS lift
FROM held a JOIN held b ON a.id = b.id AND a.activity < b.activity
GROUP BY a.activity, b.activity, a.total, b.total HAVING count(*) >= 5
"""
