"""Key and NOT NULL checks. File tables do not enforce constraints, so jobs run these before publishing.

Each check returns the offending rows; an empty result means the rule holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def primary_key_violations(df: DataFrame, key: list[str], count_name: str = "n") -> DataFrame:
    """Key groups that are repeated or hold a NULL part, with their row count.

    Grouping treats NULL as a value; the aggregate is partial per task first, so a
    hot key costs one row per task in the shuffle.
    """
    counted = df.groupBy(*key).agg(F.count(F.lit(1)).alias(count_name))
    has_null = F.lit(False)
    for k in key:
        has_null = has_null | F.col(k).isNull()
    return counted.where(has_null | (F.col(count_name) >= 2))


def foreign_key_violations(child: DataFrame, parent: DataFrame, child_key: list[str], parent_key: list[str],
                           count_name: str = "n") -> DataFrame:
    """Distinct child keys (no NULL part) with no equal parent key, with how many child rows hold each.

    Both sides are reduced to distinct keys first (aggregated per task, so a key
    repeated a million times costs one row per task), then anti-joined.
    """
    counted = child.dropna(subset=child_key).groupBy(*child_key).agg(F.count(F.lit(1)).alias(count_name))
    keys = parent.select(*[F.col(p).alias(f"__p{i}") for i, p in enumerate(parent_key)]).distinct()
    cond = None
    for i, c in enumerate(child_key):
        part = F.col(c) == F.col(f"__p{i}")
        cond = part if cond is None else cond & part
    return counted.join(keys, cond, "left_anti")


def not_null_reason(required: dict[str, Column]) -> Column:
    """A text naming the required columns that are NULL, or NULL when the row is fine."""
    parts = [F.when(c.isNull(), F.lit(f"{name} is NULL")) for name, c in required.items()]
    return F.nullif(F.concat_ws("; ", *parts), F.lit(""))


def split_by_required(df: DataFrame, required: dict[str, Column]) -> tuple[DataFrame, DataFrame]:
    """Rows whose required values are all present, and the others with a ``reason`` column."""
    reason = not_null_reason(required)
    tagged = df.withColumn("reason", reason)
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())
