"""DuckDB reference queries for the monitors' output after all input has been processed."""

from firmatlas.plans.common_sql import OPENING_DATE, count_where
from firmatlas.plans.saved_forms_sql import PROSPECT_MATCHES

STREAM_DASHBOARD = f"""
SELECT panel, label, count(*) AS total, {count_where("situacao_cadastral = '02'")} AS ativos
FROM (
    SELECT 'uf' AS panel, uf AS label, situacao_cadastral FROM estabelecimentos WHERE uf <> ''
    UNION ALL
    SELECT 'cnae', descricao, situacao_cadastral
    FROM estabelecimentos JOIN cnaes ON codigo = cnae_fiscal_principal
    UNION ALL
    SELECT 'ano', year({OPENING_DATE})::VARCHAR, situacao_cadastral
    FROM estabelecimentos WHERE year({OPENING_DATE}) >= 2000
)
GROUP BY panel, label
"""

STREAM_PROSPECT_ALERTS = f"""
SELECT DISTINCT filter_id, cnpj_basico, cnpj_ordem FROM ({PROSPECT_MATCHES})
"""
