"""A keyed item store as a DataFrame unique on its key.

Writes arrive as rows carrying an ordering (a sequence); the newest row per key
wins and replaces the item whole. All operations are joins and aggregates over
whole batches, never one request at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def newest_per_key(df: DataFrame, key: str, order: list[str | Column], columns: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (compared left to right).

    ``max_by`` aggregates partially per task, so a key holding a third of all rows
    sends one row per task through the shuffle, not all of them.
    """
    order_struct = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    value_struct = F.struct(*[F.col(c) for c in columns if c != key])
    picked = df.groupBy(key).agg(F.max_by(value_struct, order_struct).alias("__row"))
    return picked.select(key, *[F.col(f"__row.{c}").alias(c) for c in columns if c != key]).select(*columns)


def upsert(store: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Replace or insert the items in ``changes`` (unique on key) whole."""
    kept = store.join(changes.select(key), key, "left_anti")
    return kept.unionByName(changes.select(*store.columns))


def delete_keys(store: DataFrame, keys: DataFrame, key: str, key_column: str | None = None) -> DataFrame:
    """Remove every item whose key equals one in ``keys``; absent keys change nothing.

    The keys are made distinct first, so many deletes of one item do not skew the join.
    """
    names = keys.select(F.col(key_column or key).alias(key)).where(F.col(key).isNotNull()).distinct()
    return store.join(names, key, "left_anti")


def lookup(requests: DataFrame, store: DataFrame, request_key: str, key: str) -> DataFrame:
    """Each request joined to the item it names; requests naming no item give no row."""
    return requests.join(store, requests[request_key] == store[key], "inner")


def merge_newest(prior: DataFrame, changes: DataFrame, key: str, order: list[str], pick_max: bool = True) -> DataFrame:
    """Merge ``changes`` into ``prior`` (both unique on ``key``) keeping, per key, the row with the greater order.

    With ``pick_max=False`` the lesser order wins. On equal order the prior row
    stays, so merging the same changes twice changes nothing. Only the changes'
    keys and orders meet the prior table: it is joined with them (a small side,
    which adaptive execution broadcasts), never grouped or shuffled as a whole.
    """
    def order_of(df: DataFrame) -> Column:
        return F.struct(*[F.col(c) for c in order])

    new = changes.select(F.col(key).alias("__key"), order_of(changes).alias("__new"))
    joined = prior.join(new, prior[key] == new["__key"], "left").withColumn("__old", order_of(prior))
    beaten = (F.col("__new") > F.col("__old")) if pick_max else (F.col("__new") < F.col("__old"))
    kept = joined.where(F.col("__new").isNull() | ~beaten).select(*prior.columns)
    prior_wins = joined.where(F.col("__new").isNotNull() & ~beaten).select(F.col(key).alias("__key"))
    added = changes.join(prior_wins, changes[key] == prior_wins["__key"], "left_anti")
    return kept.unionByName(added.select(*prior.columns))
