"""Small static lookups, and the display labels that forms use for their codes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmatlas.functions.text import Text, as_column

LABEL_SEPARATOR = " - "


def label(code: Text, description: Text) -> Column:
    """Build a form label such as ``01 - Micro Empresa``. Null if either input is null."""
    return F.concat(code, F.lit(LABEL_SEPARATOR), description)


def label_code(choice: Text) -> Column:
    """Extract the code from a label. A bare code is returned unchanged."""
    return F.substring_index(choice, LABEL_SEPARATOR, 1)


def decode(code: Text, mapping: Mapping[str, object]) -> Column:
    """Look up a code in a small static mapping. Unknown codes return null."""
    entries = [F.lit(item) for entry in mapping.items() for item in entry]
    return F.try_element_at(F.create_map(*entries), code)


def value_at(values: Sequence[object], index: Column | str) -> Column:
    """Return the element of a small static list at a zero-based index, or null if out of range."""
    return F.get(F.lit(list(values)), as_column(index).cast("int"))


def index_of(values: Sequence[object], column: str) -> Column:
    """Return a value's zero-based index in a small list, or null. Inverse of ``value_at``."""
    return decode(column, {value: index for index, value in enumerate(values)})
