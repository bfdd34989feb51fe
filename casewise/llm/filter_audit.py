"""What each document filter removes, under every order in which the filters could run.

A document falls at the first filter of an order that it fails. The orders, sorted, are
numbered by their Lehmer ranks, so those that begin alike have consecutive ranks: all
orders in which a document with given failures falls at a given step are a few intervals.
Counts are added where an interval begins and taken off where it ends; a running sum over
the ranks then gives every order's counts at once. Documents are only counted by what they
fail, never once per order.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from casewise.llm.storage import stored
from casewise.llm.words import texts

FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 2
SYMBOLS = b"#$%&*|"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_CONTINUATION = bytes(range(0x80, 0xC0))
_COPY = 1 << FILTERS.index("E")
_AUDIT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
          "good_lost long, toxic_lost long, shapley long")


def text_failures(text: bytes) -> int:
    """Which of the filters A to D a text fails, as the bits 1, 2, 4 and 8.

    A: too few words. B: too few of them distinct. C: too many characters are capitals A-Z.
    D: a character of ``SYMBOLS`` occurs.
    """
    words = text.split()
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    characters = len(text.translate(None, _CONTINUATION))
    return ((len(words) < MIN_WORDS)
            | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
            | (100 * capitals > MAX_CAPITAL_PERCENT * characters) << 2
            | (len(text) != len(text.translate(None, SYMBOLS))) << 3)


def intervals(filters: int = len(FILTERS)) -> np.ndarray:
    """Rows (filter, step, first rank, end rank, filters before as bits).

    Each is a run of orders that share their first ``step`` filters, the last of which is ``filter``.
    """
    found = []
    for step in range(1, filters + 1):
        width = factorial(filters - step)
        for place, prefix in enumerate(permutations(range(filters), step)):
            found.append((prefix[-1], step, place * width, (place + 1) * width, sum(1 << f for f in prefix[:-1])))
    return np.array(found)


def audit_counts(failures: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For every order (by rank), step and column of ``counts``, how many fall at that step.

    ``counts[i]`` are the documents whose failed filters are the bits of ``failures[i]``.
    """
    runs = intervals()
    edges = np.zeros((factorial(len(FILTERS)) + 1, len(FILTERS), counts.shape[1]), np.int64)
    for failed, many in zip(failures, counts):
        falls = runs[(failed >> runs[:, 0] & 1).astype(bool) & (failed & runs[:, 4] == 0)]
        np.add.at(edges, (falls[:, 2], falls[:, 1] - 1), many)
        np.add.at(edges, (falls[:, 3], falls[:, 1] - 1), -many)
    return edges.cumsum(0)[:-1]


def _audit_part(rows: pd.DataFrame) -> pd.DataFrame:
    """The audit of one part from its at most 32 rows (part, failed, documents, good, toxic)."""
    failed, counts = rows["failed"].to_numpy(), rows[["documents", "good", "toxic"]].to_numpy()
    fallen = audit_counts(failed, counts)
    orders = np.array(list(permutations(range(len(FILTERS)))))
    removed = fallen[:, :, 0]
    failing = np.array([counts[failed >> f & 1 == 1, 0].sum() for f in range(len(FILTERS))])
    alone = np.array([counts[failed == 1 << f, 0].sum() for f in range(len(FILTERS))])
    shapley = np.bincount(orders.ravel(), removed.ravel(), len(FILTERS)).astype(np.int64)
    return pd.DataFrame({
        "part": rows["part"].iloc[0],
        "filter_order": np.repeat(["".join(FILTERS[f] for f in order) for order in orders], len(FILTERS)),
        "step": np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(orders)),
        "kept": (counts[:, 0].sum() - removed.cumsum(1)).ravel(), "removed": removed.ravel(),
        "redundant": (failing[orders] - removed).ravel(), "unique_fails": alone[orders].ravel(),
        "good_lost": fallen[:, :, 1].ravel(), "toxic_lost": fallen[:, :, 2].ravel(), "shapley": shapley[orders].ravel()})


def count_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, failed, documents, good, toxic): the documents of each source by the set of filters they fail.

    Copies are counted without bringing them together: all documents are taken to fail E,
    and the first one of each text is then moved to those that don't. Both are sums that
    tasks combine before they shuffle, however many copies a text has.
    """
    def examine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies = texts(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), pa.array(map(text_failures, bodies), pa.int32()),
                 pa.array(map(xxh3_128_digest, bodies), pa.binary())], ["doc_id", "part", "failed", "copy_key"])

    judged = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("long")).alias("good"),
                                          F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    part = F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part")
    examined = (docs.select("doc_id", part, "text").mapInArrow(
        examine, docs.select("doc_id", part).withColumns({"failed": F.lit(0), "copy_key": F.lit(b"")}).schema)
        .join(judged, "doc_id", "left").fillna(0, ["good", "toxic"]))
    # Both sums read this table, so that the texts are examined once.
    by_text = stored(examined.groupBy("copy_key", "part", "failed").agg(
        F.count(F.lit(1)).alias("documents"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"),
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "part", "failed", "good", "toxic")).alias("first")),
        "failures")
    per_text = by_text.groupBy("copy_key").agg(F.min("first").alias("first")).select("first.*")
    groups = by_text.select("part", (F.col("failed") + _COPY).alias("failed"), "documents", "good", "toxic")
    firsts = per_text.select("part", "failed", F.lit(1).alias("documents"), "good", "toxic")
    moved = per_text.select("part", (F.col("failed") + _COPY).alias("failed"), F.lit(-1).alias("documents"),
                            (-F.col("good")).alias("good"), (-F.col("toxic")).alias("toxic"))
    return (groups.unionByName(firsts).unionByName(moved).groupBy("part", "failed")
            .agg(*[F.sum(c).alias(c) for c in ("documents", "good", "toxic")]))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Count, for each source and order of the five filters, what every step removes.

    ``docs`` has (doc_id, text, source), ``labels`` (doc_id, quality, toxic). The filters are those of
    :func:`text_failures` and E: the text is that of a document with a smaller doc_id, of
    any source. Returned per part (source; NULL and the empty source are one), filter_order and step:
    ``kept`` after the step, ``removed`` by it, ``redundant`` (fail its filter, gone before), ``unique_fails``
    (fail no other filter), ``good_lost`` and ``toxic_lost`` (removed here and labelled so), and ``shapley``, what its
    filter removes in all orders together.

    A NULL text counts as empty. Documents without an id come after all others; of rows that
    repeat id and text one is the first and the rest are copies. Labels that repeat an id count if any row
    says so. No documents give no rows. Other columns are ignored.
    """
    return count_failures(docs, labels).groupBy("part").applyInPandas(_audit_part, _AUDIT)


def audit_filters_query(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the filters over all documents and their labels."""
    return audit_filters(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
