"""Hash and sort keys for comparing rows in a single aggregation, avoiding a window sort."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmatlas.functions.text import Text


def fingerprint(columns: Sequence[str]) -> list[Column]:
    """Return two 64-bit hashes of the string columns as a cheap grouping key for wide rows.

    ``xxhash64`` skips nulls, so each hash uses its name as a null sentinel. No value equals both.
    """
    return [
        F.xxhash64(F.lit(name), *(F.coalesce(c, F.lit(name)) for c in columns)).alias(
            name
        )
        for name in ("hash_1", "hash_2")
    ]


def descending_sort_key(text: Text) -> Column:
    """Build a key that reverses a string's sort order, for a ``max`` with mixed sort directions.

    Each hex digit of the string's bytes is complemented. The trailing G is greater than any hex
    digit, so a prefix sorts after the longer strings that start with it.
    """
    return F.concat(
        F.translate(F.hex(text), "0123456789ABCDEF", "FEDCBA9876543210"), F.lit("G")
    )


def nulls_last(*columns: str) -> list[Column]:
    """Return struct fields that order by these columns with nulls last, for use in ``min``."""
    return [
        key
        for name in columns
        for key in (F.isnull(name).alias(f"no_{name}"), F.col(name))
    ]
