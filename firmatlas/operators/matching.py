"""Select the establishments and companies that match a request's filters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas.operators.filters import Filters
from firmatlas.operators.joins import join_company
from firmatlas.operators.ranking import ascending, top_n_rows, estimate_key_cutoff
from firmatlas.workspace import materialize, materialize_for_join

COMPANY_FACTS = ("cnpj_basico", "razao_social", "capital_social", "porte_empresa")

# The first attempt at a page over-fetches establishments by this factor: higher when company
# filters still have to be applied, lower when only a missing company can drop a row.
HEADROOM = 32
LEAST_HEADROOM = 2


def join_matching_pairs(
    companies: DataFrame, establishments: DataFrame, filters: Filters
) -> DataFrame:
    """Join each establishment to every row of its company, where both match the filters.

    Ingestion keeps duplicate rows, so the join can fan out. Skew from a company's branches is
    salted, and skew from its duplicates is left to adaptive execution. A name filter usually
    matches so few companies that no shuffle is needed. The caller must apply the limit.
    """
    matched_companies = _filter_companies(companies, filters)
    if filters.legal_name:
        matched_companies = materialize_for_join(matched_companies)
    filtered = establishments.filter(filters.on_establishments())
    return join_company(filtered, matched_companies, keys_like=establishments)


def get_first_pairs(
    companies: DataFrame,
    establishments: DataFrame,
    filters: Filters,
    columns: Sequence[str],
    company_sort_key: Column,
) -> DataFrame:
    """Return the first ``filters.limit`` matching pairs sorted by ``columns``, with ``position``.

    The first column must sort by company, consistently with ``company_sort_key``. If the lowest
    company ids fill the page, higher ids cannot appear on it and neither table is shuffled.
    Otherwise this falls back to joining all matching rows.
    """

    def get_first_page(pairs: DataFrame) -> DataFrame:
        return top_n_rows(pairs.select(*columns), ascending(columns), filters.limit)

    filtered = establishments.filter(filters.on_establishments())
    headroom = HEADROOM if filters.company_conditions() else LEAST_HEADROOM
    cutoff = estimate_key_cutoff(filtered, company_sort_key, filters.limit * headroom)
    if cutoff is not None:
        in_range = company_sort_key <= cutoff
        matched_companies = materialize_for_join(
            _filter_companies(companies.filter(in_range), filters)
        )
        pairs = join_company(
            filtered.filter(in_range), matched_companies, keys_like=establishments
        )
        page = materialize(get_first_page(pairs))
        # Nulls also sort after ids above the cutoff, so a page ending in a null is not final.
        if (
            not page.filter(F.col("position") == filters.limit)
            .dropna(subset=columns[0])
            .isEmpty()
        ):
            return page
    return get_first_page(join_matching_pairs(companies, establishments, filters))


def filter_establishments(
    companies: DataFrame, establishments: DataFrame, filters: Filters
) -> DataFrame:
    """Return the establishments matching the filters as a file scan, without join fan-out.

    Companies are read only if there is a company filter. A company matches if any of its rows does.
    """
    if filters.limit:
        raise ValueError("This job works on a whole audience and takes no limit")
    filtered = establishments.filter(filters.on_establishments())
    if not filters.company_conditions():
        return filtered
    company_ids = _filter_companies(companies, filters).select("cnpj_basico").distinct()
    return materialize(
        join_company(filtered, company_ids, "left_semi", keys_like=establishments)
    )


def _filter_companies(companies: DataFrame, filters: Filters) -> DataFrame:
    return companies.filter(filters.on_companies()).select(*COMPANY_FACTS)
