"""Column expressions for trimming, matching and normalizing strings.

Blank has three definitions here. *Spaces* are U+0020 only, as in ``F.trim``. *Space separators* are
Unicode category Zs, including the no-break space. *Whitespace* also covers tabs and line breaks.
"""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

Text = Column | str

# Every character with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def as_column(text: Text) -> Column:
    return F.col(text) if isinstance(text, str) else text


def empty_to_null(text: Text) -> Column:
    return F.nullif(text, F.lit(""))


def strip(text: Text) -> Column:
    """Remove leading and trailing whitespace."""
    is_trimmed = _starts_with_visible_ascii(text) & _starts_with_visible_ascii(
        F.substring(text, -1, 1)
    )
    return F.when(is_trimmed, as_column(text)).otherwise(
        F.btrim(text, F.lit(WHITE_SPACE))
    )


def has_text(text: Text) -> Column:
    """Check whether the string contains a non-whitespace character. Never null."""
    return (
        _starts_with_visible_ascii(text) | F.rlike(text, F.lit(r"\P{IsWhite_Space}"))
    ).eqNullSafe(True)


def has_non_space(text: Text) -> Column:
    """Check for any character that is not a space separator, so a tab counts. Never null."""
    return (
        _starts_with_visible_ascii(text) | F.rlike(text, F.lit(r"\P{Zs}"))
    ).eqNullSafe(True)


def contains_term(text: Text, term: str, wildcards: bool = False) -> Column:
    """Check whether the string contains a user-supplied search term, ignoring case.

    The term is passed as a literal, never interpolated into SQL. With ``wildcards``, ``%`` matches
    any sequence of characters and ``_`` matches one. Backslashes always match literally.
    """
    if not wildcards:
        return F.contains(F.lower(text), F.lower(F.lit(term)))
    pattern = "%" + term.replace("\\", "\\\\") + "%"
    return F.like(F.lower(text), F.lower(F.lit(pattern)))


def fold(text: Text) -> Column:
    """Lowercase the string and strip accents from Latin letters."""
    accented, base_letters = _build_accent_mapping()
    unaccented = F.translate(
        F.regexp_replace(F.lower(text), r"\p{M}+", ""), accented, base_letters
    )
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        unaccented
    )


def words(text: Text, shortest: int = 1) -> Column:
    """Extract a-z tokens of at least ``shortest`` letters after case and accent folding."""
    return F.regexp_extract_all(fold(text), F.lit(f"[a-z]{{{shortest},}}"), 0)


def _starts_with_visible_ascii(text: Text) -> Column:
    """Return true only if the first character is visible ASCII. A fast path for most values."""
    return as_column(text).between("!", "~")


@cache
def _build_accent_mapping() -> tuple[str, str]:
    """Return the characters whose NFD decomposition starts with a-z, and their base letters."""
    bases = {
        char: unicodedata.normalize("NFD", char)[0]
        for char in map(chr, range(128, 0x2000))
    }
    mapping = {accented: base for accented, base in bases.items() if "a" <= base <= "z"}
    return "".join(mapping), "".join(mapping.values())
