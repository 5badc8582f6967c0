"""Fuzzy company name matching in DuckDB SQL, using pairwise comparison within each city."""

from firmatlas.plans.common_sql import CITY_CODE_OR_NULL

# DuckDB computes edit distance in bytes, so first map each distinct character to a single byte.
SIMILAR_COMPANY_NAMES = f"""
WITH names AS (
    SELECT cnpj_basico, min(lower(trim(razao_social, ' '))) AS name FROM empresas GROUP BY 1
),
cities AS (
    SELECT cnpj_basico, min({CITY_CODE_OR_NULL}) AS city
    FROM estabelecimentos WHERE identificador_matriz_filial = '1' GROUP BY 1
),
alphabet AS (
    SELECT sign, chr((row_number() OVER (ORDER BY sign))::INT) AS byte
    FROM (SELECT DISTINCT unnest(string_split(name, '')) AS sign FROM names) WHERE sign <> ''
),
companies AS MATERIALIZED (
    SELECT cnpj_basico, city, length(name) AS size,
        translate(
            name,
            (SELECT string_agg(sign, '' ORDER BY sign) FROM alphabet),
            (SELECT string_agg(byte, '' ORDER BY sign) FROM alphabet)
        ) AS bytes
    FROM names JOIN cities USING (cnpj_basico) WHERE size >= 12
)
SELECT a.cnpj_basico AS cnpj_a, b.cnpj_basico AS cnpj_b, a.city AS municipio_codigo,
    levenshtein(a.bytes, b.bytes)::INT AS distance
FROM companies a JOIN companies b ON a.city = b.city AND a.cnpj_basico < b.cnpj_basico
    AND b.size BETWEEN a.size - 2 AND a.size + 2
WHERE distance <= 2
"""
