"""Helpers for combining DataFrames and adding computed columns."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_computed_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    With ``withColumns``, Spark would inline the expression into every downstream filter that
    references the column and re-evaluate it for every candidate in a join condition. The optimizer
    pushes neither below a generator, so the columns are emitted through ``inline``.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    computed_df = rows.withColumn("_values", values)
    return computed_df.select("*", F.inline(F.array("_values"))).drop("_values")
