"""SQL fragments shared by the DuckDB reference queries."""

from firmatlas.sources.schemas import STATES

_WHITESPACE = r"\t\n\x0B\f\r\x{85}\p{Z}"

TARGET_ACTIVITIES = "('4410105', '5710105', '4010105', '9810105', '0410105')"
CAMPAIGN_FILTER = (
    f"cnae_fiscal_principal IN {TARGET_ACTIVITIES} AND situacao_cadastral = '02'"
)
HAS_VALID_STATE = f"uf IN {STATES}"
ESTABLISHMENTS_WITH_COMPANIES = "estabelecimentos JOIN empresas USING (cnpj_basico)"
FULL_CNPJ = (
    "lpad(cnpj_basico, 8, '0') || lpad(cnpj_ordem, 4, '0') || lpad(cnpj_dv, 2, '0')"
)
PHONE = "ddd_1 || ' ' || telefone_1"


def strip_whitespace(expr: str) -> str:
    return f"regexp_replace({expr}, '^[{_WHITESPACE}]+|[{_WHITESPACE}]+$', '', 'g')"


def has_text(expr: str) -> str:
    return f"regexp_matches({expr}, '[^{_WHITESPACE}]')"


def has_non_space(expr: str) -> str:
    return rf"regexp_matches({expr}, '[^\p{{Zs}}]')"


def padded(code: str, width: int) -> str:
    return f"(repeat('0', {width} - length({code})) || {code})"


def format_cnpj(full_cnpj: str) -> str:
    return rf"regexp_replace({full_cnpj}, '(..)(...)(...)(....)(..)', '\1.\2.\3/\4-\5', 's')"


def parse_date(expr: str) -> str:
    token = f"split_part(trim({expr}, ' '), ' ', 1)"
    return rf"""CAST(CASE
        WHEN {token} LIKE '0000%' THEN NULL
        WHEN regexp_full_match({token}, '\d{{8}}') THEN try_strptime({token}, '%Y%m%d')
        WHEN regexp_full_match({token}, '\d{{4}}-\d\d?-\d\d?') THEN try_strptime({token}, '%Y-%m-%d')
        WHEN regexp_full_match({token}, '\d{{4}}/\d\d?/\d\d?') THEN try_strptime({token}, '%Y/%m/%d')
    END AS DATE)"""


def amount(expr: str, marks: str = ".,") -> str:
    pattern = rf" *[+-]?(\d+[{marks}]?\d*|[{marks}]\d+)([eE][+-]?\d+)? *"
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}')
        THEN TRY_CAST(replace(trim({expr}, ' '), ',', '.') AS DOUBLE) END"""


def count_where(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def lookup_description(lookup_table: str, code: str) -> str:
    return f"(SELECT min(l.descricao) FROM {lookup_table} l WHERE l.codigo = {code})"


def lookup_city_name(code: str) -> str:
    return f"(SELECT min({strip_whitespace('l.descricao')}) FROM municipios l WHERE l.codigo = {code})"


CAPITAL = amount("capital_social")
OPENING_DATE = parse_date("data_inicio_atividade")
CITY_CODE = padded("trim(municipio, ' ')", 4)
CITY_CODE_OR_NULL = padded("nullif(trim(municipio, ' '), '')", 4)
HAS_EMAIL = has_text("correio_eletronico")
HAS_PHONE = has_text(PHONE)
CLEAN_PHONE = f"nullif({strip_whitespace('ddd_1')}, '') || ' ' || nullif({strip_whitespace('telefone_1')}, '')"


def connected_components_sql(
    edges_sql: str, node_col: str, component_col: str, size_col: str
) -> str:
    """Build connected components SQL for a two-column edge query, using min-label propagation."""
    return f"""
    WITH RECURSIVE links(a, b) AS ({edges_sql}),
    both_ways AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
    reached(node, origin) AS (
        SELECT a, a FROM both_ways GROUP BY a HAVING a < min(b)
        UNION
        SELECT b, origin FROM reached JOIN both_ways ON a = node WHERE origin < b
    )
    SELECT node AS {node_col}, min(origin) AS {component_col},
        count(*) OVER (PARTITION BY min(origin)) AS {size_col}
    FROM reached GROUP BY node
    """
