"""Column expressions for company ids (CNPJ) and status, city and activity codes."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmatlas.functions.text import Text, empty_to_null
from firmatlas.sources.schemas import ACTIVE, CLOSED, HEAD_OFFICE

# Weights for the two CNPJ check digits.
FIRST_DIGIT_WEIGHTS = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
SECOND_DIGIT_WEIGHTS = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)


def zero_pad(code: Text, width: int) -> Column:
    """Left-pad a code with zeros. Unlike ``lpad``, this never truncates a longer code."""
    return F.lpad(code, F.greatest(F.length(code), F.lit(width)), F.lit("0"))


def padded_company_id() -> Column:
    """Return the company id as a CNPJ prefix of exactly eight characters."""
    return F.lpad("cnpj_basico", 8, "0")


def full_id() -> Column:
    """Return the establishment's 14-character CNPJ, or null if any component is null."""
    return F.concat(
        padded_company_id(), F.lpad("cnpj_ordem", 4, "0"), F.lpad("cnpj_dv", 2, "0")
    )


def format_full_id(cnpj: Text) -> Column:
    """Format a CNPJ as 00.000.000/0000-00."""
    return F.concat(
        F.substring(cnpj, 1, 2),
        F.lit("."),
        F.substring(cnpj, 3, 3),
        F.lit("."),
        F.substring(cnpj, 6, 3),
        F.lit("/"),
        F.substring(cnpj, 9, 4),
        F.lit("-"),
        F.substring(cnpj, 13, 2),
    )


def compute_check_digits(cnpj: Text) -> Column:
    """Compute the two CNPJ check digits. A letter's value is its code point minus 48."""
    values = [F.ascii(F.substring(cnpj, position, 1)) - 48 for position in range(1, 13)]
    first_digit = _modulo_11_digit(values, FIRST_DIGIT_WEIGHTS)
    second_digit = _modulo_11_digit([*values, first_digit], SECOND_DIGIT_WEIGHTS)
    return F.concat(first_digit.cast("string"), second_digit.cast("string"))


def is_active() -> Column:
    return F.col("situacao_cadastral") == ACTIVE


def is_closed() -> Column:
    return F.col("situacao_cadastral") == CLOSED


def is_head_office() -> Column:
    return F.col("identificador_matriz_filial") == HEAD_OFFICE


def normalize_city_code(city: Text = "municipio") -> Column:
    """Trim a city code and zero-pad it to at least four characters to match the city lookup."""
    return zero_pad(F.trim(city), 4)


def city_code_or_null(city: Text = "municipio") -> Column:
    """Return the normalized city code, or null if it is blank."""
    return zero_pad(empty_to_null(F.trim(city)), 4)


def division(activity: Text = "cnae_fiscal_principal") -> Column:
    """The branch of the economy that an activity code belongs to: its first two characters."""
    return F.substring(activity, 1, 2)


def activity_sort_key() -> Column:
    """Cast the main activity to int. Spark sorts a single numeric key much faster than a string."""
    return F.col("cnae_fiscal_principal").try_cast("int")


def all_activities(
    main: Text = "cnae_fiscal_principal", secondary: Text = "cnae_fiscal_secundaria"
) -> Column:
    """The distinct main and secondary activity codes of an establishment, ascending."""
    secondary_codes = F.coalesce(F.split(F.trim(secondary), " *, *"), F.array())
    return F.sort_array(
        F.array_distinct(F.array_compact(F.concat(F.array(main), secondary_codes)))
    )


def _modulo_11_digit(values: list[Column], weights: tuple[int, ...]) -> Column:
    """Compute the check digit ``11 - (weighted sum mod 11)``, mapping 10 and 11 to 0."""
    total = reduce(
        add, (value * weight for value, weight in zip(values, weights, strict=True))
    )
    return total * 10 % 11 % 10
