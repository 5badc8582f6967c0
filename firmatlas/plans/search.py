"""Company search queries and filter options for the search form."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas.functions.lookups import label
from firmatlas.functions.text import strip, words
from firmatlas.operators.filters import Filters
from firmatlas.operators.frames import with_computed_columns
from firmatlas.operators.matching import get_first_pairs, join_matching_pairs
from firmatlas.plans import presets
from firmatlas.sizing import ensure_parallelism
from firmatlas.sources.exports import export_table, write_table
from firmatlas.sources.registry import Registry, table_path
from firmatlas.workspace import resolve_output_folder

RESULT_COLUMNS = (
    "cnpj_basico",
    "razao_social",
    "nome_fantasia",
    "situacao_cadastral",
    "data_inicio_atividade",
    "cnae_fiscal_principal",
    "uf",
    "municipio",
    "bairro",
    "logradouro",
    "numero",
    "cep",
    "ddd_1",
    "telefone_1",
    "correio_eletronico",
    "capital_social",
    "porte_empresa",
)

# IDs are not unique, so sort by every output column. Only identical rows can then tie.
RESULT_ORDER = ("cnpj_basico", "cnpj_ordem", "cnpj_dv", *RESULT_COLUMNS[1:])


def company_search(
    spark: SparkSession,
    source_dir: str,
    filters: Filters = presets.TRADING_COMPANIES,
    target_dir: str | None = None,
    excel: bool = False,
) -> DataFrame:
    """Find the establishments that pass the filters, with their company, and export them.

    ``target_dir`` receives ``result`` as a table, as CSV and, with ``excel``, as workbooks. The
    number of rows found is logged.
    """
    rows = search_rows(Registry(spark, source_dir), filters).select(*RESULT_COLUMNS)
    output_dir = resolve_output_folder(spark, "search", target_dir)
    results = write_table(rows, table_path(output_dir, "result"))
    export_table(results, output_dir, "result", excel)
    return results


def search_by_pattern(
    spark: SparkSession, source_dir: str, filters: Filters = presets.NAME_PATTERN
) -> DataFrame:
    """Search names with LIKE wildcards: ``%`` matches any text and ``_`` matches one character."""
    rows = search_rows(Registry(spark, source_dir), replace(filters, wildcards=True))
    return rows.select(*RESULT_COLUMNS)


def search_capped(
    spark: SparkSession, source_dir: str, filters: Filters = presets.BROAD_SEARCH
) -> DataFrame:
    """Return a deterministic first page of search results, with row numbers."""
    page_filters = replace(filters, limit=filters.limit or presets.SEARCH_PAGE_ROWS)
    return search_rows(Registry(spark, source_dir), page_filters).select(
        "position", *RESULT_COLUMNS
    )


def fuzzy_name_search(
    spark: SparkSession, source_dir: str, word: str = "confeitaria", most_edits: int = 2
) -> DataFrame:
    """Find companies whose legal name has a word within ``most_edits`` edits of ``word``.

    Case and accents are ignored. Each row includes the closest word and its Levenshtein distance.
    """
    if not word.isalpha():
        raise ValueError(f"The search takes one word of letters only, not {word!r}")
    search_term = F.array_join(words(F.lit(word)), "")
    candidates = F.transform(
        words("razao_social", shortest=max(len(word) - most_edits, 1)),
        lambda token: F.struct(
            F.levenshtein(token, search_term).alias("distance"), token.alias("word")
        ),
    )
    names = Registry(spark, source_dir).companies.select("cnpj_basico", "razao_social")
    scored = with_computed_columns(
        ensure_parallelism(names), best=F.array_min(candidates)
    )
    return scored.filter(F.col("best.distance") <= most_edits).select(
        "cnpj_basico", "razao_social", "best.word", "best.distance"
    )


def filter_options(
    spark: SparkSession,
    source_dir: str,
    states: Sequence[str] = presets.SOUTHEAST.states,
) -> DataFrame:
    """List the activity and city options for a form, labelled as ``code - description``.

    Cities are filtered by ``states`` only if the city lookup table has a ``uf`` column.
    """
    registry = Registry(spark, source_dir)
    cities = registry.cities
    if states and "uf" in cities.columns:
        cities = cities.filter(F.col("uf").isin(*states))
    activities = registry.activities.select(
        F.lit("cnae"), "codigo", label("codigo", "descricao")
    )
    cities = cities.select(
        F.lit("municipio"), "codigo", label(strip("codigo"), strip("descricao"))
    )
    return activities.union(cities).toDF("list", "codigo", "label")


def search_rows(registry: Registry, filters: Filters) -> DataFrame:
    """Return all matches with all columns or, given a limit, the top rows with ``position``."""
    tables = registry.companies, registry.establishments
    if filters.limit:
        return get_first_pairs(*tables, filters, RESULT_ORDER, F.col("cnpj_basico"))
    return join_matching_pairs(*tables, filters)
