"""DuckDB SQL version of the default indexed search, run directly against the source tables."""

from firmatlas.plans.common_sql import CAMPAIGN_FILTER
from firmatlas.plans.search_sql import UNFILTERED_SEARCH

INDEXED_SEARCH = f"""
{UNFILTERED_SEARCH}
WHERE {CAMPAIGN_FILTER} AND uf IN ('SP', 'RJ', 'MG') AND porte_empresa IN ('01', '03')
"""
