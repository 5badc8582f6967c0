"""Parse dates and amounts from registry strings. Malformed input returns null and never raises.

The format is validated before casting because Spark's casts are too permissive: they accept
``2005`` as a date and ``12d`` as a number.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmatlas.functions.text import Text

_COMPACT_DATE_PATTERN = r"^(?!0000)\d{8}\z"
_DATE_PATTERN = (
    r"(?s)^ *(?!0000)(\d{4})(?:(\d\d)(\d\d)|([-/])(\d\d?)\4(\d\d?))(?: .*)?\z"
)

_NUMBER_PATTERN = r"^ *[+-]?(?:\d+{mark}?\d*|{mark}\d+)(?:[eE][+-]?\d+)? *\z"


def parse_date(text: Text) -> Column:
    """Parse the first token as yyyyMMdd, yyyy-M-d or yyyy/M/d. Invalid dates return null."""
    parts = F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2)
    return (
        F.when(F.rlike(text, F.lit(_COMPACT_DATE_PATTERN)), F.concat_ws("-", *parts))
        .when(
            F.rlike(text, F.lit(_DATE_PATTERN)),
            F.regexp_replace(text, _DATE_PATTERN, "$1-$2$5-$3$6"),
        )
        .try_cast("date")
    )


def parse_amount(text: Text, decimal_comma: bool = True) -> Column:
    """Parse a number with an optional sign, decimal mark and exponent, but no thousands separators.

    Registry amounts usually look like ``1000,00``. These return null if ``decimal_comma`` is False.
    """
    pattern = _NUMBER_PATTERN.format(mark="[.,]" if decimal_comma else r"\.")
    normalized = F.replace(text, F.lit(","), F.lit("."))
    return F.when(F.rlike(text, F.lit(pattern)), normalized.try_cast("double"))
