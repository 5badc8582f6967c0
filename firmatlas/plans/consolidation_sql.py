"""DuckDB reference query for registry consolidation, deduplicating by ranking each key's rows."""

from firmatlas.plans.common_sql import padded
from firmatlas.sources.schemas import COLUMNS


def _deduplicate_sql(table: str, key: str, **widths: int) -> str:
    ids = ", ".join(
        f"{padded(column, width)} AS {column}" for column, width in widths.items()
    )
    completeness = " + ".join(
        f"({column} IS NOT NULL)::INT" for column in COLUMNS[table]
    )
    order = ", ".join(
        f"{expr} DESC NULLS LAST" for expr in (completeness, *COLUMNS[table])
    )
    return f"""(
        SELECT *, count(*) OVER (PARTITION BY {key}) AS source_rows
        FROM (SELECT * REPLACE ({ids}) FROM {table})
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1
    )"""


_ESTABLISHMENTS = _deduplicate_sql(
    "estabelecimentos",
    "cnpj_basico, cnpj_ordem",
    cnpj_basico=8,
    cnpj_ordem=4,
    cnpj_dv=2,
)

REGISTRY_CONSOLIDATION = f"""
SELECT e.* EXCLUDE (source_rows), c.* EXCLUDE (cnpj_basico, source_rows),
    s.* EXCLUDE (cnpj_basico, source_rows), e.source_rows, coalesce(partners, 0) AS partner_rows
FROM {_ESTABLISHMENTS} e
LEFT JOIN {_deduplicate_sql("empresas", "cnpj_basico", cnpj_basico=8)} c USING (cnpj_basico)
LEFT JOIN {_deduplicate_sql("simples", "cnpj_basico", cnpj_basico=8)} s USING (cnpj_basico)
LEFT JOIN (
    SELECT cnpj_basico, count(*) AS partners
    FROM (SELECT DISTINCT * REPLACE ({padded("cnpj_basico", 8)} AS cnpj_basico) FROM socios)
    GROUP BY cnpj_basico
) USING (cnpj_basico)
WHERE cnpj_ordem IS NOT NULL
"""
