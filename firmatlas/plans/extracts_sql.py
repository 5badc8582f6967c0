"""DuckDB SQL equivalent of the CSV export."""

from firmatlas.sources.schemas import COLUMNS


def _escape_csv_field(column: str) -> str:
    return rf"""CASE WHEN regexp_matches({column}, '[;"\n\r]')
        THEN '"' || replace({column}, '"', '""') || '"' ELSE coalesce({column}, '') END"""


CSV_EXPORT = f"""
SELECT concat_ws(';', {", ".join(map(_escape_csv_field, COLUMNS["estabelecimentos"]))}) AS record
FROM estabelecimentos
"""
