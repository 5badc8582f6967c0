"""Filter criteria for company searches and prospect lists, expressed as column predicates."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Any, Self

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmatlas.functions.codes import normalize_city_code
from firmatlas.functions.contacts import email_filled_in, phone_filled_in
from firmatlas.functions.lookups import LABEL_SEPARATOR
from firmatlas.functions.parsing import parse_amount
from firmatlas.functions.text import contains_term
from firmatlas.sources.schemas import ACTIVE

# Values of the search form's status and size fields that mean "no filter".
ANY_CHOICE = ("", "Todas", "Todos")


@dataclass(frozen=True, kw_only=True)
class Filters:
    """Criteria for a search or list. Unset filters match every row; nulls never match a set filter.

    Codes may be given bare (``"01"``) or as the display labels used in the forms
    (``"01 - Micro Empresa"``). They are compared by exact string match.

    Attributes:
        legal_name, trade_name: case-insensitive substrings that the name must contain.
        wildcards: treat ``%`` and ``_`` in those terms as SQL LIKE wildcards.
        activities, states, cities, sizes, statuses: the accepted codes.
        min_capital: the minimum share capital; 0 disables the filter.
        decimal_comma: accept capital written as ``1000,00``.
        with_email, with_phone: require that contact field to be populated.
        limit: the maximum number of rows, or None for no limit.
    """

    legal_name: str = ""
    trade_name: str = ""
    wildcards: bool = False
    activities: Sequence[str] = ()
    states: Sequence[str] = ()
    cities: Sequence[str] = ()
    sizes: Sequence[str] = ()
    statuses: Sequence[str] = ()
    min_capital: float = 0
    decimal_comma: bool = True
    with_email: bool = False
    with_phone: bool = False
    limit: int | None = None

    def __post_init__(self) -> None:
        for field in ("activities", "states", "cities", "sizes", "statuses"):
            if isinstance(getattr(self, field), str):
                raise TypeError(f"{field} takes a sequence of codes, not one text")
        if not self.min_capital >= 0:
            raise ValueError(f"min_capital must be 0 or more, not {self.min_capital}")
        if self.limit is not None and self.limit < 1:
            raise ValueError(f"limit must be at least 1, not {self.limit}")

    @classmethod
    def from_form(cls, form: Mapping[str, Any]) -> Self:
        """Build filters from a submitted form that follows the ``saved_filters`` schema."""

        def get_selection(field: str) -> tuple[str, ...]:
            return () if (form.get(field) or "") in ANY_CHOICE else (form[field],)

        return cls(
            legal_name=form.get("razao_social") or "",
            trade_name=form.get("nome_fantasia") or "",
            activities=tuple(form.get("cnaes") or ()),
            states=tuple(form.get("ufs") or ()),
            cities=tuple(form.get("cidades") or ()),
            sizes=tuple(form.get("portes") or get_selection("porte")),
            statuses=(
                (ACTIVE,) if form.get("apenas_ativos") else get_selection("situacao")
            ),
            min_capital=max(0, form.get("capital_minimo") or 0),
            with_email=bool(form.get("apenas_com_email")),
            with_phone=bool(form.get("apenas_com_telefone")),
            limit=form.get("limite"),
        )

    def require_activity(self) -> None:
        """Reject a prospect request with no activity code, as it would target every company."""
        if not self.activities:
            raise ValueError("A prospect list needs at least one activity code")

    def establishment_conditions(self) -> dict[str, Column]:
        """Return predicates for the establishment-level filters that are set, keyed by name."""
        return self._those_set(
            activities=lambda codes: F.col("cnae_fiscal_principal").isin(
                extract_codes(codes)
            ),
            states=lambda codes: F.col("uf").isin(extract_codes(codes)),
            statuses=lambda codes: F.col("situacao_cadastral").isin(
                extract_codes(codes)
            ),
            cities=lambda codes: normalize_city_code().isin(extract_codes(codes)),
            trade_name=lambda term: contains_term(
                "nome_fantasia", term, self.wildcards
            ),
            with_email=lambda _: email_filled_in(),
            with_phone=lambda _: phone_filled_in(),
        )

    def company_conditions(self) -> dict[str, Column]:
        """Return predicates for the company-level filters that are set, keyed by name."""
        return self._those_set(
            sizes=lambda codes: F.col("porte_empresa").isin(extract_codes(codes)),
            legal_name=lambda term: contains_term("razao_social", term, self.wildcards),
            min_capital=lambda amount: parse_amount(
                "capital_social", self.decimal_comma
            )
            >= amount,
        )

    def on_establishments(self) -> Column:
        """Combine all establishment-level predicates with AND."""
        return reduce(and_, self.establishment_conditions().values(), F.lit(True))

    def on_companies(self) -> Column:
        """Combine all company-level predicates with AND."""
        return reduce(and_, self.company_conditions().values(), F.lit(True))

    def _those_set(self, **builders: Callable[[Any], Column]) -> dict[str, Column]:
        """Apply each predicate builder to the field of the same name, skipping unset fields."""
        fields = vars(self)
        return {
            name: build(fields[name])
            for name, build in builders.items()
            if fields[name]
        }


def extract_codes(choices: Iterable[str | None]) -> list[str]:
    """Return the sorted, distinct codes from display labels or bare codes."""
    return sorted(
        {text.partition(LABEL_SEPARATOR)[0] for text in choices if text is not None}
    )
