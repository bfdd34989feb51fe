"""Connected components of a graph given as pairs of node ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewise.llm.storage import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.min("low").alias("least"))
    least = least.select("high", F.least("high", "least").alias("least"))
    return (both.join(least, "high").where("low > high")
            .select(F.col("low").alias("high"), F.col("least").alias("low")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    others = edges.join(least, "high").where("low > least").select(F.col("low").alias("high"), "least")
    return others.unionByName(least).select("high", F.col("least").alias("low")).distinct()


def _contracted(pairs: DataFrame) -> DataFrame:
    """(high, low): the pairs of each partition as stars around the smallest node they connect."""
    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.stack([b.column("a").to_numpy(), b.column("b").to_numpy()]) for b in batches]
        if not parts:
            return
        nodes, ends = np.unique(np.concatenate(parts, axis=1), return_inverse=True)
        left, right = ends.reshape(2, -1)
        label, before = np.arange(len(nodes)), None
        while before is None or (label != before).any():
            before = label.copy()
            least = np.minimum(label[left], label[right])
            np.minimum.at(label, before[left], least)
            np.minimum.at(label, before[right], least)
            label = label[label]
        moved = label != np.arange(len(nodes))
        yield pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(nodes[label[moved]])], ["high", "low"])

    return pairs.mapInArrow(contract, "high long, low long")


def components(pairs: DataFrame) -> DataFrame:
    """Return (id, component) for every node of ``pairs`` (a, b): the smallest id reachable from it.

    Each partition first reduces its own pairs; alternating star operations then turn
    every component into a star around its smallest node. A hub costs one pre-aggregated row per task and a join that Spark can split.
    Nodes without a pair to another node are not returned.
    """
    def state(edges: DataFrame) -> tuple:
        return edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()

    edges = stored(_contracted(pairs.select("a", "b")), "stars")
    before, now = None, state(edges)
    while now != before:
        # Neither operation adds edges.
        edges = stored(_small_star(_large_star(edges)), "stars", now[0])
        before, now = now, state(edges)
    return edges.select(F.col("high").alias("id"), F.col("low").alias("component")).unionByName(
        edges.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct())
