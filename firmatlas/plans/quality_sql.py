"""DuckDB SQL versions of the data quality checks on the stored tables."""

from firmatlas.plans.common_sql import (
    CAPITAL,
    CITY_CODE,
    FULL_CNPJ,
    HAS_VALID_STATE,
    OPENING_DATE,
    amount,
    count_where,
    parse_date,
    has_text,
)
from firmatlas.sources.schemas import COLUMNS, LARGE_TABLES

PARSE_OPENING_DATES = f"""
SELECT data_inicio_atividade, {OPENING_DATE} AS dt_inicio, count(*) AS total
FROM estabelecimentos GROUP BY 1
"""

PARSE_CAPITAL = f"""
SELECT capital_social, {amount("capital_social", marks=".")} AS strict_amount,
    {CAPITAL} AS amount, count(*) AS total
FROM empresas GROUP BY 1
"""


def _duplicate_keys_sql(table: str, branch_expr: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, cnpj_basico, {branch_expr} AS cnpj_ordem,
        sum(copies)::BIGINT AS total, count(*) AS versions
    FROM (SELECT *, count(*) AS copies FROM {table} GROUP BY ALL) GROUP BY 1, 2, 3 HAVING total > 1
    """


REPEATED_KEYS = " UNION ALL ".join(
    [
        _duplicate_keys_sql("estabelecimentos", "cnpj_ordem"),
        _duplicate_keys_sql("empresas", "NULL::VARCHAR"),
        _duplicate_keys_sql("simples", "NULL::VARCHAR"),
    ]
)


def _orphan_references_sql(
    table: str, column: str, target: str, value: str | None = None
) -> str:
    value = value or column
    is_missing = f"coalesce(trim({column}, ' '), '') = ''"
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS total,
        {count_where("missing")} AS missing, count(orphan) AS orphans,
        count(DISTINCT orphan) AS orphan_values
    FROM (
        SELECT {is_missing} AS missing,
            CASE WHEN NOT missing AND {value} NOT IN (SELECT {COLUMNS[target][0]} FROM {target})
                THEN {value} END AS orphan
        FROM {table}
    )
    """


ORPHAN_REFERENCES = " UNION ALL ".join(
    [
        _orphan_references_sql("estabelecimentos", "cnpj_basico", "empresas"),
        _orphan_references_sql("socios", "cnpj_basico", "empresas"),
        _orphan_references_sql("simples", "cnpj_basico", "empresas"),
        _orphan_references_sql("estabelecimentos", "cnae_fiscal_principal", "cnaes"),
        _orphan_references_sql(
            "estabelecimentos", "municipio", "municipios", value=CITY_CODE
        ),
        _orphan_references_sql(
            "estabelecimentos", "motivo_situacao_cadastral", "motivos"
        ),
        _orphan_references_sql("empresas", "natureza_juridica", "naturezas"),
        _orphan_references_sql("socios", "qualificacao_socio", "qualificacoes"),
    ]
)


def _check_digit_sql(cnpj_expr: str, weights: list[int]) -> str:
    terms = (
        f"(unicode(({cnpj_expr})[{i}]) - 48) * {w}"
        for i, w in enumerate(weights, start=1)
    )
    remainder = f"({' + '.join(terms)}) % 11"
    return f"(CASE WHEN {remainder} < 2 THEN 0 ELSE 11 - {remainder} END)::VARCHAR"


CHECK_DIGIT_AUDIT = f"""
WITH ids AS (SELECT {FULL_CNPJ} AS id, count(*) AS total FROM estabelecimentos GROUP BY 1),
first_digits AS (
    SELECT *, {_check_digit_sql("id", [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2])} AS digit
    FROM ids WHERE regexp_full_match(left(id, 12), '[0-9A-Za-z]+')
)
SELECT id AS cnpj_completo,
    digit || {_check_digit_sql("left(id, 12) || digit", [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2])}
        AS expected_dv,
    total
FROM first_digits WHERE expected_dv <> right(id, 2)
"""


def _column_profile_sql(table: str, column: str) -> str:
    most_frequent = f"""
        FROM (SELECT {column} AS value, count(*) AS uses FROM {table} GROUP BY 1)
        WHERE value IS NOT NULL ORDER BY uses DESC, value LIMIT 1
    """
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS total,
        count(*) - count({column}) AS null_count,
        {count_where(f"NOT {has_text(column)}")} AS blank_count,
        count(DISTINCT {column}) AS distinct_values, max(length({column}))::INT AS max_length,
        (SELECT value {most_frequent}) AS top_value, coalesce((SELECT uses {most_frequent}), 0) AS top_count
    FROM {table}
    """


COLUMN_PROFILE = " UNION ALL ".join(
    _column_profile_sql(table, column)
    for table in LARGE_TABLES
    for column in COLUMNS[table]
)

_HEAD_OFFICE_COUNTS = f"""(
    SELECT {count_where("identificador_matriz_filial = '1'")} AS head_offices
    FROM estabelecimentos GROUP BY cnpj_basico
)"""
_RULES = [
    ("unknown_size", "empresas", "porte_empresa NOT IN ('00', '01', '03', '05')"),
    ("negative_capital", "empresas", f"{CAPITAL} < 0"),
    (
        "unknown_status",
        "estabelecimentos",
        "situacao_cadastral NOT SIMILAR TO '0[12348]'",
    ),
    ("unknown_state", "estabelecimentos", f"NOT ({HAS_VALID_STATE} OR uf = 'EX')"),
    ("opened_in_the_future", "estabelecimentos", f"{OPENING_DATE} > DATE '2025-09-30'"),
    (
        "status_before_opening",
        "estabelecimentos",
        f"{parse_date('data_situacao_cadastral')} < {OPENING_DATE}",
    ),
    ("no_head_office", _HEAD_OFFICE_COUNTS, "head_offices = 0"),
    ("several_head_office_rows", _HEAD_OFFICE_COUNTS, "head_offices > 1"),
]

RULE_VIOLATIONS = " UNION ALL ".join(f"""
    SELECT '{rule}' AS rule, count({is_violation}) AS checked, {count_where(is_violation)} AS violations
    FROM {relation}
    """ for rule, relation, is_violation in _RULES)
