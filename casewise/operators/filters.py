"""Row filters with the feeds' exact-text semantics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def not_in(df: DataFrame, column: str, values: list[str]) -> DataFrame:
    """SQL ``NOT IN``: drops the listed values and, with them, NULLs. Case-sensitive."""
    return df.where(~F.col(column).isin(values))


def between(df: DataFrame, column: str, low, high) -> DataFrame:
    """Both bounds included; NULL never passes."""
    return df.where(F.col(column).between(low, high))


def at_least(df: DataFrame, column: str, threshold) -> DataFrame:
    """Rows with ``column >= threshold``; NULL never passes."""
    return df.where(F.col(column) >= threshold)


def starts_with_any(column: str | Column, letters) -> Column:
    """True when the first character is one of ``letters`` (exact, case-sensitive)."""
    c = F.col(column) if isinstance(column, str) else column
    return F.substring(c, 1, 1).isin(list(letters))


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """The rows ``DELETE ... WHERE predicate`` would keep: rows where it is NULL stay."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def rows_at_max(df: DataFrame, column: str) -> DataFrame:
    """Every row holding the column's maximum, ties included.

    The maximum is a one-row aggregate (partial per task, then final), joined back
    as a broadcast; no single-partition window is used.
    """
    top = df.agg(F.max(column).alias("__max"))
    return df.join(F.broadcast(top), F.col(column) == F.col("__max"), "left_semi")
