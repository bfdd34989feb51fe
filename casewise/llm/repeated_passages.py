"""Removal of passages that repeat within or across documents.

Every window of ``k`` consecutive words is an edge of a De Bruijn graph. Runs of adjacent
edges that share an anchor (their smallest shorter word run) form a path without
branches, and travel as one record instead of one per edge. Equal paths are found by
grouping on their content; only the first occurrence stays. Of the paths that are first
of their kind, those whose anchor also occurs in another path may still share single
edges with it, at the ends of a repeated passage; a join finds them and their edges are
compared one by one. All repeated edges carry source coordinates (document, first word),
from which the texts are cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewise.llm.storage import stored
from casewise.llm.words import mix, ngram_hashes, texts, word_hashes

_STEP = np.uint64(0xD6E8FEB86659FD93)


def paths(words: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(key, anchor, first edge, number of edges) of every path of a text with at least ``k`` words."""
    size = max(1, 2 * k // 5)
    edges, anchors = ngram_hashes(words, k), ngram_hashes(words, size)
    at = np.arange(len(edges))
    least = at.copy()
    for shift in range(1, k - size + 1):
        least = np.where(anchors[at + shift] < anchors[least], at + shift, least)
    starts = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    counts = np.diff(np.r_[starts, len(edges)])
    place = (at - np.repeat(starts, counts)).astype(np.uint64)
    key = mix(np.add.reduceat(mix(edges + place * _STEP), starts))
    return key.view(np.int64), anchors[least[starts]].astype(np.uint32).view(np.int32), starts, counts


def _paths(docs: DataFrame, k: int) -> DataFrame:
    """(key, anchor, doc_id, start, edges, again): ``again`` marks repeats within one batch of rows.

    Such repeats get a key of their own, so a passage that is everywhere reaches the
    shuffle once per batch and not once per document.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, text in enumerate(texts(batch)):
                words = text.split()
                if len(words) >= k:
                    key, anchor, start, count = paths(word_hashes(words), k)
                    found.append((key, anchor, np.full(len(key), row), start, count))
            if not found:
                continue
            key, anchor, row, start, count = map(np.concatenate, zip(*found))
            doc = batch.column("doc_id").to_numpy()[row]
            order = np.lexsort([start, doc, key])
            again = np.zeros(len(key), bool)
            late, early = order[1:], order[:-1]
            again[late] = (key[late] == key[early]) & ((doc[late] != doc[early]) | (start[late] != start[early]))
            own = mix(doc.view(np.uint64) * _STEP + start.astype(np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.where(again, own, key)), pa.array(anchor), pa.array(doc), pa.array(start.astype(np.int32)),
                 pa.array(count.astype(np.int32)), pa.array(again)],
                ["key", "anchor", "doc_id", "start", "edges", "again"])

    return docs.mapInArrow(cut, "key long, anchor int, doc_id long, start int, edges int, again boolean")


def _single_edges(docs: DataFrame, spans: DataFrame, k: int) -> DataFrame:
    """(edge, doc_id, start) for every edge of the given paths."""
    def unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))]
            for doc, text, wanted in zip(batch.column("doc_id").to_pylist(), texts(batch),
                                         batch.column("spans").to_pylist()):
                edges = ngram_hashes(word_hashes(text.split()), k)
                at = np.concatenate([np.arange(s["start"], s["start"] + s["edges"]) for s in wanted])
                at = at[at < len(edges)]
                found.append((edges[at], np.full(len(at), doc), at))
            edge, doc, at = map(np.concatenate, zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(edge.view(np.int64)), pa.array(doc),
                                              pa.array(at.astype(np.int32))], ["edge", "doc_id", "start"])

    by_doc = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "edges")).alias("spans"))
    return docs.join(by_doc, "doc_id").select("doc_id", "text", "spans").mapInArrow(
        unfold, "edge long, doc_id long, start int")


def repeated_spans(docs: DataFrame, k: int) -> DataFrame:
    """(doc_id, start, edges): runs of windows that also start earlier in the corpus."""
    place = F.struct("doc_id", "start")
    found = stored(_paths(docs, k).withColumn("first", F.min(place).over(Window.partitionBy("key")))
                   .select("anchor", "doc_id", "start", "edges", (F.col("again") | (place > F.col("first"))).alias("again")),
                   "paths")
    firsts = found.where("not again").drop("again")
    shared = firsts.groupBy("anchor").count().where("count > 1").select("anchor")
    edges = stored(_single_edges(docs, firsts.join(shared, "anchor", "left_semi"), k), "edges")
    first = edges.groupBy("edge").agg(F.min(place).alias("first"), F.count("*").alias("count")).where("count > 1")
    single = edges.join(first, "edge").where(place > F.col("first")).select("doc_id", "start", F.lit(1).alias("edges"))
    return found.where("again").select("doc_id", "start", "edges").unionByName(single)


def remove_repeated_passages(docs: DataFrame, k: int = 20) -> DataFrame:
    """Return (doc_id, n_words, n_removed, kept_text) for every row of ``docs`` (doc_id, text).

    Words are runs of anything but ASCII white space. A word goes when a window of ``k``
    words covers it whose words also start earlier: in a document of smaller doc_id, or
    earlier in the same one. Windows are judged on the input. ``kept_text`` joins the
    kept words by one space; NULL and empty texts have no words. Rows without a doc_id take
    no part and keep all words. Rows that repeat a doc_id count as one document: equal rows
    keep the same words, and what goes from one place goes from that place in all of them.
    Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    named = docs.where("doc_id is not null")
    spans = (repeated_spans(named, k).groupBy("doc_id")
             .agg(F.collect_list(F.struct("start", "edges")).alias("spans")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, spans in zip(texts(batch), batch.column("spans").to_pylist()):
                words = text.split()
                counts.append(len(words))
                if spans:
                    edge = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edge, [min(s["start"], len(words)) for s in spans], 1)
                    np.add.at(edge, [min(s["start"] + s["edges"] + k - 1, len(words)) for s in spans], -1)
                    stays = np.cumsum(edge[:-1]) == 0
                    words = [words[i] for i in np.flatnonzero(stays)]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])

    return docs.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept_text string")


def remove_repeated_passages_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the whole table: words, words removed, and the SHA-256 of what is left."""
    cleaned = remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
