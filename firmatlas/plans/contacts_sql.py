"""DuckDB SQL equivalents of the contact jobs."""

from firmatlas.plans.common_sql import (
    CLEAN_PHONE,
    HAS_EMAIL,
    HAS_PHONE,
    connected_components_sql,
    count_where,
    has_non_space,
    strip_whitespace,
)

_CONTACTS = f"""(
    SELECT cnpj_basico, 'email' AS contact_type, lower({strip_whitespace("correio_eletronico")}) AS contact
    FROM estabelecimentos WHERE contains(correio_eletronico, '@')
    UNION ALL
    SELECT cnpj_basico, 'phone', {CLEAN_PHONE} AS contact
    FROM estabelecimentos WHERE contact IS NOT NULL
)"""

CONTACT_COVERAGE = f"""
SELECT uf, count(*) AS total,
    {count_where(has_non_space("correio_eletronico"))} AS email_filter,
    {count_where(has_non_space("telefone_1"))} AS phone_filter,
    {count_where(HAS_EMAIL)} AS email_metric, {count_where(HAS_PHONE)} AS phone_metric
FROM estabelecimentos GROUP BY uf
"""

SHARED_CONTACTS = f"""
SELECT contact_type, contact, count(DISTINCT cnpj_basico) AS companies, count(*) AS total
FROM {_CONTACTS} GROUP BY 1, 2 HAVING companies >= 3
"""

_SHARED_CONTACT_EDGES = f"""
WITH linking AS (
    SELECT * FROM (SELECT DISTINCT * FROM {_CONTACTS})
    QUALIFY count(*) OVER (PARTITION BY contact_type, contact) BETWEEN 2 AND 10
)
SELECT one.cnpj_basico, other.cnpj_basico
FROM linking one JOIN linking other USING (contact_type, contact)
WHERE one.cnpj_basico < other.cnpj_basico
"""

CONTACT_CLUSTERS = connected_components_sql(
    _SHARED_CONTACT_EDGES, "cnpj_basico", "cluster_id", "cluster_size"
)

FREQUENT_EMAIL_DOMAINS = f"""
SELECT regexp_extract(contact, '[^@]*$') AS domain, count(*) AS total
FROM {_CONTACTS} WHERE contact_type = 'email' AND domain <> ''
GROUP BY 1 QUALIFY total >= 0.0075 * sum(count(*)) OVER ()
"""
