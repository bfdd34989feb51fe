"""Mixing sources to target weights, in fixed-length blocks dealt out over output shards.

A source's documents form one stream of words, cut into blocks. Its target says how many
words the mix takes: whole passes over all blocks, then part of another. Each pass visits
the blocks in a pseudorandom order of its own, computed per index, so no list of blocks
is ever shuffled as a whole. How many of a source's slots an output shard gets is a
multinomial draw.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewise.llm.storage import stored
from casewise.llm.words import mix, texts

BLOCK_WORDS = 1024
SHARD_WORDS = 1 << 22
_WORD = re.compile(rb"[^ \t-\r]+")


def permuted(index: np.ndarray, count: int, seed: int) -> np.ndarray:
    """Where a pseudorandom permutation of ``range(count)`` takes each index.

    A four-round Feistel network permutes the next power of four; results outside the
    range are sent through it again until they fall inside.
    """
    half = np.uint64(max(1, (max(count - 1, 1).bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)
    at, todo = index.astype(np.uint64), np.ones(len(index), bool)
    while todo.any():
        left, right = at[todo] >> half, at[todo] & low
        for step in range(4):
            key = np.uint64((seed * 4 + step) & (2**64 - 1))
            left, right = right, left ^ (mix(mix(right + np.uint64(1)) ^ mix(np.full(1, key))) & low)
        at[todo] = (left << half) | right
        todo = at >= np.uint64(count)
    return at.astype(np.int64)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Return (stream, source_size, target) from ``sizes`` (stream, source_size), one row per source.

    Sources by name, NULL last, take the weights in turn and divide ``share`` times all
    words by weight. No target exceeds ``most`` times its source; what is above goes to
    the others by weight, until none is above.
    """
    turn = F.row_number().over(Window.orderBy(F.col("stream") == "", "stream")) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    weighed = sizes.withColumn("weight", weight)
    # Sources reach their ceiling in the order of ceiling / weight; the others share what those leave.
    everything = Window.orderBy(F.col("source_size") / F.col("weight"), "stream").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    onward = Window.orderBy(F.col("source_size") / F.col("weight"), "stream").rowsBetween(
        Window.currentRow, Window.unboundedFollowing)
    full = F.sum("source_size").over(everything) - F.sum("source_size").over(onward)
    left = share * F.sum("source_size").over(everything) - most * full
    levels = weighed.withColumn("level", left / F.sum("weight").over(onward))
    ceiling = most * F.col("source_size")
    open_level = F.max(F.when(F.col("level") * F.col("weight") < ceiling, F.col("level"))).over(Window.partitionBy())
    return (levels.withColumn("open_level", F.coalesce(open_level, F.lit(float("inf"))))
            .select("stream", "source_size", F.least(F.col("open_level") * F.col("weight"), ceiling).alias("target")))


def _placed(docs: DataFrame, rows: int) -> DataFrame:
    """``docs`` with ``offset``, the words of its source's stream before it, and a row key (chunk, place).

    Rows are dealt to about sqrt(rows) chunks by hash; running sums within chunks and
    over the chunks of a source replace one running sum over a whole source.
    """
    cut = docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "mark"), F.lit(int(rows ** 0.5) + 1)).cast("int"))
    order = Window.partitionBy("stream", "chunk").orderBy("doc_id", "mark")
    earlier = Window.partitionBy("stream").orderBy("chunk")
    bases = cut.groupBy("stream", "chunk").agg(F.sum("size").alias("part"))
    bases = bases.select("stream", "chunk", (F.sum("part").over(earlier) - F.col("part")).alias("base"))
    within = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    return (cut.withColumns({"within": within, "place": F.row_number().over(order)})
            .join(bases, ["stream", "chunk"]).withColumn("offset", F.col("within") + F.col("base"))
            .drop("within", "base"))


def block_slots(targets: DataFrame, block_words: int, shards: int, seed: int) -> DataFrame:
    """(stream, block, lap, shard, slot, take): every block the mix takes in each pass, and how many of its words.

    Slots fill whole passes over a source's blocks, then a last pass cut at the target.
    A pass starts with the stream's short last block; the full ones follow in
    pseudorandom order. Each source's slots fall on the shards by a multinomial draw.
    """
    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                draw = np.random.default_rng([seed, row.key]).multinomial(row.slots, np.full(shards, 1 / shards))
                ends = np.cumsum(draw)
                dealt = pd.DataFrame({"stream": row.stream, "key": row.key, "source_size": row.source_size,
                                      "words": row.words, "shard": np.arange(shards), "first": ends - draw,
                                      "count": draw})
                yield dealt[dealt["count"] > 0]

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                blocks = -(-row.source_size // block_words)
                short = row.source_size - (blocks - 1) * block_words
                end = row.first + row.count
                for start in range(row.first, end, 1 << 16):
                    slot = np.arange(start, min(start + (1 << 16), end))
                    lap, step = slot // blocks, slot % blocks
                    block = np.full(len(slot), blocks - 1)
                    for each in np.unique(lap):
                        full = (lap == each) & (step > 0)
                        block[full] = permuted(step[full] - 1, blocks - 1, seed + 31 * row.key + int(each))
                    before = lap * row.source_size + np.where(step > 0, short + (step - 1) * block_words, 0)
                    take = np.minimum(np.where(step > 0, block_words, short), row.words - before)
                    yield pd.DataFrame({"stream": row.stream, "block": block, "lap": lap, "shard": row.shard,
                                        "slot": slot, "take": take})

    size, words = F.col("source_size"), F.round("target").cast("long")
    blocks, rest = F.ceil(size / block_words), words % size
    last_lap = F.when(rest == 0, 0).otherwise(
        1 + F.greatest(F.lit(0), F.ceil((rest - size + (blocks - 1) * block_words) / block_words)))
    counted = (targets.where("source_size > 0 and round(target) > 0")
               .select("stream", F.pmod(F.xxhash64("stream"), F.lit(1 << 31)).alias("key"), "source_size",
                       words.alias("words"), (F.floor(words / size) * blocks + last_lap).cast("long").alias("slots")))
    dealt = counted.mapInPandas(deal, "stream string, key long, source_size long, words long, shard int, "
                                      "first long, count long")
    # Without a number of its own, adaptive execution would merge this short list into one task.
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return dealt.repartition(tasks, "stream", "shard").mapInPandas(
        place, "stream string, block long, lap long, shard int, slot long, take long")


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size`` (words), ``mark`` (a hash of the text) and ``stream`` (a name for its source, never NULL)."""
    return docs.withColumns({
        "size": F.coalesce(F.regexp_count("text", F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long"),
        "mark": F.xxhash64("text"),
        "stream": F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))})


def _plan(measured: DataFrame, weights: tuple[float, ...], share: float, most: float, block_words: int,
          seed: int) -> tuple[DataFrame, DataFrame, int]:
    """The targets, the slots and the number of rows."""
    rows, words = measured.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    targets = source_targets(measured.groupBy("stream").agg(F.sum("size").alias("source_size")), weights, share, most)
    return targets, block_slots(targets, block_words, int(share * words) // SHARD_WORDS + 1, seed), rows


def mixed_words(docs: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0), share: float = 1.5, most: float = 2.0,
                block_words: int = BLOCK_WORDS, seed: int = 17) -> DataFrame:
    """Return (doc_id, size, source_size, target, taken) for every row of ``docs`` (doc_id, text, source).

    ``taken`` counts the document's words in the mix, repeats included; over a source they
    add up to its rounded target. Texts that are NULL or have no word take no part and
    have 0. NULL is a source like any other. Rows that repeat a doc_id are separate
    documents of the stream. Other columns are ignored. Reruns over the same rows agree.
    """
    measured = stored(_measured(docs.select("doc_id", "source", "text")).drop("text", "source"), "sizes")
    targets, slots, rows = _plan(measured, weights, share, most, block_words, seed)
    start, end = F.col("offset"), F.col("offset") + F.col("size")
    blocks = F.sequence(F.floor(start / block_words), F.floor((end - 1) / block_words))
    pieces = _placed(measured, rows).select(
        "stream", "chunk", "place", "doc_id", "size", "offset", F.explode_outer(F.when(F.col("size") > 0, blocks)).alias("block"))
    origin = F.col("block") * block_words
    overlap = F.greatest(F.least(end, origin + F.coalesce("take", F.lit(0))) - F.greatest(start, origin), F.lit(0))
    taken = (pieces.join(slots, ["stream", "block"], "left").groupBy("stream", "chunk", "place", "doc_id", "size")
             .agg(F.coalesce(F.sum(overlap), F.lit(0)).alias("taken")))
    return taken.join(targets, "stream").select("doc_id", "size", "source_size", "target", "taken")


def _taken_parts(docs: DataFrame, weights: tuple[float, ...], share: float, most: float, block_words: int,
                 seed: int) -> DataFrame:
    """Every document part the mix takes, with its block, pass (``lap``) and slot.

    ``document`` holds the other columns of ``docs``; (stream, offset) names the row it
    came from. ``start`` and ``end`` count words within the block, of which ``take`` are taken.
    """
    names = [c for c in docs.columns if c != "text"]
    measured = _measured(docs.select(F.struct(*names).alias("document"), "doc_id", "source", "text"))
    sizes = stored(measured.select("stream", "size"), "sizes")
    _, slots, rows = _plan(sizes, weights, share, most, block_words, seed)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, (text, offset, size) in enumerate(zip(
                    texts(batch), batch.column("offset").to_pylist(), batch.column("size").to_pylist())):
                first, last = offset // block_words, (offset + size - 1) // block_words
                at = [m.start() for m in _WORD.finditer(text)] if last > first else []
                for block in range(first, last + 1):
                    start, end = max(offset, block * block_words), min(offset + size, (block + 1) * block_words)
                    part = text[at[start - offset] if start > offset else 0:
                                at[end - offset] if end < offset + size else None]
                    found.append((row, block, start - block * block_words, end - block * block_words, part))
            rows, blocks, starts, ends, parts = list(zip(*found)) or [[]] * 5
            kept = batch.select(["stream", "document", "offset"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, *(pa.array(c, pa.int64()) for c in (blocks, starts, ends)),
                 pa.array(parts, pa.binary()).cast(pa.string())],
                ["stream", "document", "offset", "block", "start", "end", "text"])

    placed = (_placed(measured.where("size > 0").drop("source"), rows)
              .select("stream", "document", "offset", "size", "text"))
    kind = placed.schema["document"].dataType.simpleString()
    parts = placed.mapInArrow(
        cut, f"stream string, document {kind}, offset long, block long, start long, end long, text string")
    words = F.array_remove(F.split("text", "[\\x20\\x09-\\x0D]+"), "")
    text = F.when(F.col("take") < F.col("end"), F.array_join(
        F.slice(words, 1, (F.col("take") - F.col("start")).cast("int")), " ")).otherwise(F.col("text"))
    return parts.join(slots, ["stream", "block"]).where("start < take").withColumn("text", text)


def _original(names: list[str]) -> list[Column]:
    """The named columns of the documents, from ``document`` and ``text``."""
    return [F.col("text") if name == "text" else F.col("document")[name].alias(name) for name in names]


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0), share: float = 1.5,
                  most: float = 2.0, block_words: int = BLOCK_WORDS, seed: int = 17) -> DataFrame:
    """The mix itself: the columns of ``docs`` with one row per document part, and (shard, slot, start).

    Blocks are joined to their slots by index. A document inside one block comes whole,
    its text unchanged; a longer one comes in the parts its blocks cut it into. Order by
    (shard, slot, start) to read the blocks as mixed. Where a target cuts a block, the
    last part's words are joined by single spaces. Columns of ``docs`` named like those
    added are replaced. NULLs, empty texts and repeated rows count as in :func:`mixed_words`.
    """
    names = [c for c in docs.columns if c not in ("shard", "slot", "start")]
    return _taken_parts(docs, weights, share, most, block_words, seed).select(
        *_original(names), "shard", "slot", "start")


def mix_whole_documents(docs: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0), share: float = 1.5,
                        most: float = 2.0, block_words: int = BLOCK_WORDS, seed: int = 17) -> DataFrame:
    """The same mix by document: the columns of ``docs``, one row per document and pass that takes words of it.

    The parts a pass takes are joined in the document's own order, so a document taken in
    full has its text unchanged. The last pass may leave out blocks; the text then goes on
    with the next part it takes.
    """
    # A part that others follow ends in white space, except where the target cut it.
    part = F.when(F.col("take") < F.col("end"), F.concat("text", F.lit(" "))).otherwise(F.col("text"))
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", part.alias("text")))),
                                      lambda p: p["text"]), "")
    mixed = (_taken_parts(docs, weights, share, most, block_words, seed).groupBy("stream", "offset", "lap")
             .agg(F.first("document").alias("document"), joined.alias("text")))
    return mixed.select(*_original(docs.columns))


def mixed_words_query(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document go into the mix of all sources."""
    return mixed_words(spark.read.parquet(f"{folder}/documents.parquet"))
