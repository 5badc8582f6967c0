"""Match the registry against any number of saved forms in one pass.

Forms are joined as a table rather than compiled into SQL. Each is indexed by the codes of one of
its filters, so an equi-join pairs a row only with its candidate forms. The remaining filters make
up the residual join condition, where a null filter is unset. Codes are compared by their 64-bit
hashes: a form can list hundreds, and integers are much faster to search than strings.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas.functions.codes import normalize_city_code
from firmatlas.functions.contacts import email_filled_in, phone_filled_in
from firmatlas.functions.lookups import label_code
from firmatlas.functions.parsing import parse_amount
from firmatlas.functions.text import Text, as_column, empty_to_null
from firmatlas.operators.filters import ANY_CHOICE
from firmatlas.operators.frames import with_computed_columns
from firmatlas.operators.joins import company_versions, join_skewed
from firmatlas.sizing import scan_position
from firmatlas.sources.schemas import ACTIVE, ESTABLISHMENT_KEY

# Establishment columns required for matching against prospect forms.
FILTER_COLUMNS = (
    *ESTABLISHMENT_KEY,
    "cnae_fiscal_principal",
    "uf",
    "municipio",
    "situacao_cadastral",
    "correio_eletronico",
    "telefone_1",
)

# Index key for searches with no code filter on establishments. Every row probes this key.
_MATCH_ALL_KEY = 0


def prepare_prospect_forms(saved_forms: DataFrame) -> DataFrame:
    """Prepare saved prospect forms for matching. Forms with null ``activities`` never match."""
    return saved_forms.filter(F.col("form") == "prospect").select(
        *_shared_fields(),
        _keys_or_null("size", F.transform("portes", label_code)).alias("sizes"),
        _keys_or_null("city", F.transform("cidades", label_code)).alias("cities"),
        F.when(F.col("apenas_ativos"), F.array(_key("status", F.lit(ACTIVE)))).alias(
            "statuses"
        ),
        F.col("apenas_com_email").eqNullSafe(True).alias("needs_email"),
        F.col("apenas_com_telefone").eqNullSafe(True).alias("needs_phone"),
    )


def prepare_search_forms(saved_forms: DataFrame) -> DataFrame:
    """Prepare saved search forms for matching."""

    def hash_selection(field: str, column: str) -> Column:
        return F.when(
            ~F.col(column).isin(*ANY_CHOICE), F.array(_key(field, label_code(column)))
        )

    return saved_forms.filter(F.col("form") == "search").select(
        *_shared_fields(),
        hash_selection("size", "porte").alias("sizes"),
        hash_selection("status", "situacao").alias("statuses"),
        F.lower(empty_to_null("razao_social")).alias("legal_term"),
        F.lower(empty_to_null("nome_fantasia")).alias("trade_term"),
    )


def prospect_matches(
    forms: DataFrame, companies: DataFrame, establishments: DataFrame
) -> DataFrame:
    """Join each establishment to all of its company's rows and to every matching prospect form.

    Establishments that match no form are filtered out before the shuffle, and the fan-out to forms
    happens only after it. ``establishments`` must come directly from a file scan.
    """
    index_df = forms.withColumn("index_key", F.explode("activities")).drop("activities")
    join_condition = (
        (F.col("activity") == F.col("index_key"))
        & _allows_key("statuses", "status")
        & _allows_key("states", "state")
        & (F.col("has_email") | ~F.col("needs_email"))
        & (F.col("has_phone") | ~F.col("needs_phone"))
        & _allows_key("cities", "city")
    )
    keyed_df = _with_keys(
        establishments,
        city=_key("city", normalize_city_code()),
        has_email=email_filled_in(),
        has_phone=phone_filled_in(),
        scan_position=scan_position(),
    )
    joined_df = join_skewed(
        keyed_df.join(index_df, join_condition, "left_semi"),
        _with_size_and_capital(companies),
        "cnpj_basico",
        keys_like=establishments,
        salt_by="scan_position",
    )
    return joined_df.join(index_df, join_condition & _matches_company_filters())


def match_audiences(
    forms: DataFrame, companies: DataFrame, establishments: DataFrame
) -> DataFrame:
    """Return prospect form matches for counting, where each row represents ``copies`` list rows."""
    versions_df = company_versions(companies, "porte_empresa", "capital_social")
    return prospect_matches(forms, versions_df, establishments)


def search_matches(
    forms: DataFrame, companies: DataFrame, establishments: DataFrame
) -> DataFrame:
    """Join each establishment to all of its company's rows and to every matching search form.

    The activity filter is optional in a search, so each form is indexed by its most selective set
    filter. Establishments that match no form are filtered out before the shuffle.
    ``establishments`` must come directly from a file scan.
    """
    index_keys = F.coalesce(
        "activities", "states", "statuses", F.array(F.lit(_MATCH_ALL_KEY))
    )
    index_df = forms.withColumn("index_key", F.explode(index_keys)).drop("activities")
    keyed_df = _with_keys(
        establishments,
        every_row=F.lit(_MATCH_ALL_KEY).cast("bigint"),
        trade_name=F.lower("nome_fantasia"),
        scan_position=scan_position(),
    )

    def build_join_condition(key_col: str, get_col: Callable[[str], Column]) -> Column:
        return (
            (get_col(key_col) == F.col("index_key"))
            & _allows_key("statuses", get_col("status"))
            & _allows_key("states", get_col("state"))
            & (F.isnull("trade_term") | F.contains(get_col("trade_name"), "trade_term"))
        )

    def has_matching_form(key_col: str) -> Column:
        return index_df.filter(
            build_join_condition(key_col, lambda c: F.col(c).outer())
        ).exists()

    key_cols = "activity", "state", "status", "every_row"
    joined_df = join_skewed(
        keyed_df.filter(reduce(or_, map(has_matching_form, key_cols))),
        _with_size_and_capital(companies),
        "cnpj_basico",
        keys_like=establishments,
        salt_by="scan_position",
    )
    joined_df = with_computed_columns(joined_df, legal_name=F.lower("razao_social"))
    return joined_df.withColumn("lookup", F.explode(F.array(*key_cols))).join(
        index_df,
        build_join_condition("lookup", F.col)
        & _matches_company_filters()
        & (F.isnull("legal_term") | F.contains("legal_name", "legal_term")),
    )


def _shared_fields() -> list[Column | str]:
    min_capital = F.nanvl("capital_minimo", F.lit(0.0))
    return [
        "filter_id",
        "submitted_at",
        "limite",
        _keys_or_null("activity", F.transform("cnaes", label_code)).alias("activities"),
        _keys_or_null("state", F.col("ufs")).alias("states"),
        F.when(min_capital > 0, min_capital).alias("min_capital"),
    ]


def _key(field: str, code: Text) -> Column:
    return F.xxhash64(F.lit(field), code)


def _keys_or_null(field: str, codes: Column) -> Column:
    """Hash a form's codes to distinct keys, or null if it has none. A null code matches nothing."""
    keys = F.transform(F.array_compact(codes), lambda code: _key(field, code))
    return F.when(F.size(codes) > 0, F.array_distinct(keys))


def _with_keys(establishments: DataFrame, **extra_cols: Column) -> DataFrame:
    return with_computed_columns(
        establishments,
        activity=_key("activity", "cnae_fiscal_principal"),
        state=_key("state", "uf"),
        status=_key("status", "situacao_cadastral"),
        **extra_cols,
    )


def _with_size_and_capital(companies: DataFrame) -> DataFrame:
    size = _key("size", "porte_empresa")
    capital = parse_amount("capital_social")
    return with_computed_columns(companies, size=size, capital=capital)


def _allows_key(keys_col: str, key: Column | str) -> Column:
    return F.isnull(keys_col) | F.array_contains(keys_col, as_column(key))


def _matches_company_filters() -> Column:
    meets_min_capital = F.isnull("min_capital") | (
        F.col("capital") >= F.col("min_capital")
    )
    return _allows_key("sizes", "size") & meets_min_capital
