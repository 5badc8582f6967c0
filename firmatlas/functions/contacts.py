"""Column expressions for establishment email addresses and phone numbers.

Filters use ``*_filled_in`` (the field is populated), while list metrics use ``shows_*`` (the
displayed value is non-blank). They differ for a tab-only value and a number with a null area code.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmatlas.functions.text import empty_to_null, has_non_space, has_text, strip


def phone() -> Column:
    """Concatenate the untrimmed area code and number for display. Null if either is null."""
    return F.concat("ddd_1", F.lit(" "), "telefone_1")


def email_filled_in() -> Column:
    return has_non_space("correio_eletronico")


def phone_filled_in() -> Column:
    return has_non_space("telefone_1")


def shows_email() -> Column:
    return has_text("correio_eletronico")


def shows_phone() -> Column:
    both_not_null = F.isnotnull("ddd_1") & F.isnotnull("telefone_1")
    return both_not_null & (has_text("telefone_1") | has_text("ddd_1"))


def clean_phone() -> Column:
    """Concatenate the trimmed area code and number. Null if either is null or blank."""
    return F.concat(
        empty_to_null(strip("ddd_1")), F.lit(" "), empty_to_null(strip("telefone_1"))
    )


def clean_email() -> Column:
    """Trim and lowercase the email address for comparison. Null if it has no @."""
    return F.when(
        F.col("correio_eletronico").contains("@"), F.lower(strip("correio_eletronico"))
    )


def email_domain() -> Column:
    """Return the domain after the email address's last @, or null if there is none."""
    return empty_to_null(F.substring_index(clean_email(), "@", -1))
