"""Quality rules: plain counts per text, and how much a text resembles trusted documents.

Two multinomials over hashed byte n-grams are counted, one over trusted documents and
one over the whole corpus. A document's score is the mean log ratio of its n-grams'
probabilities under the two, so length does not matter, and a fixed threshold decides
about every document alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.llm.storage import row_mark
from casewise.llm.words import ngram_hashes, texts, word_hashes

BUCKETS = 1 << 16
ID_SLOTS = 1 << 26
PRIOR = 4096
THRESHOLD = -0.7
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
_SYMBOLS = b"#*$%&|<>"
_PRIMES = np.array([2654435761, 2246822519, 3266489917, 668265263], np.uint32)


def buckets(text: bytes) -> np.ndarray:
    """The bucket of every run of ``len(_PRIMES)`` bytes, white space and digits included."""
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    count = len(data) - len(_PRIMES) + 1
    if count <= 0:
        return np.empty(0, np.uint32)
    total = np.zeros(count, np.uint32)
    for shift, prime in enumerate(_PRIMES):
        total = (total ^ data[shift:shift + count]) * prime
    return total >> np.uint32(16)


def likely_rows(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``ids`` (doc_id), and a few others.

    Ids are hashed to ``ID_SLOTS`` bits, so what is broadcast stays at a few MB however many
    there are. An exact join afterwards then shuffles few texts that it does not keep.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(ID_SLOTS))
    sets = (ids.groupBy(F.bitmap_bucket_number(slot).alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")))
    at = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("long")
    return (docs.withColumn("part", F.bitmap_bucket_number(slot)).join(F.broadcast(sets), "part")
            .where(F.getbit(byte, (at % 8).cast("int")) == 1).select(docs.columns))


def bucket_counts(docs: DataFrame, name: str) -> np.ndarray:
    """How many n-grams of all texts of ``docs`` fall into each bucket; ``name`` is the count's column in the plan.

    Counts are summed per task before they are shuffled, and one row per bucket reaches the driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in texts(batch):
                np.add.at(found, buckets(text), 1)
        seen = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(found[seen])], ["bucket", name])

    rows = (docs.select("text").mapInArrow(count, f"bucket int, {name} long")
            .groupBy("bucket").agg(F.sum(name).alias(name)).toPandas())
    total = np.zeros(BUCKETS, np.int64)
    total[rows.bucket] = rows[name]
    return total


def log_ratios(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Per bucket, the log of its probability in trusted documents over that in all ``docs``.

    The trusted counts are smoothed with ``PRIOR`` n-grams dealt out as in all documents.
    Every document of ``trusted`` (doc_id) counts. Only texts that are likely trusted are
    shuffled, and the join holds the ids in memory, so it sorts and spills no texts.
    """
    docs, ids = docs.select("doc_id", "text"), trusted.select("doc_id").where("doc_id is not null").distinct()
    # An inner join: Spark would move a semi join ahead of the other one and shuffle all texts.
    good = bucket_counts(likely_rows(docs, ids).join(ids.hint("shuffle_hash"), "doc_id"), "good")
    ratios = np.zeros(BUCKETS, np.float32)
    if good.sum():
        whole = bucket_counts(docs, "whole")
        seen = np.flatnonzero(whole)
        share = whole[seen] / whole.sum()
        ratios[seen] = np.log((good[seen] + PRIOR * share) / (good.sum() + PRIOR) / share)
    return ratios


def counts(text: bytes) -> tuple[int, ...]:
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) of a text.

    Characters are code points. A duplicate line has a word and equals an earlier line.
    Repeated words lie in a window of three words that the text holds twice or more.
    """
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    windows = ngram_hashes(word_hashes(words), 3)
    repeated = np.zeros(len(words) + 1, bool)
    if len(windows):
        order = np.argsort(windows, kind="stable")
        same = windows[order[1:]] == windows[order[:-1]]
        at = np.concatenate([order[1:][same], order[:-1][same]])
        for shift in range(3):
            repeated[at + shift] = True
    return (len(words), len(b"".join(words).decode()), len(text) - len(text.translate(None, _SYMBOLS)),
            len(lines) - len(set(lines)), int(repeated.sum()))


def judge(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return one row per row of ``docs`` (doc_id, text): counts, ``score``, ``mark``, ``base_failed``, ``kept``.

    ``base_failed``: fewer than 50 words, or more than half of them repeated. ``kept``: not
    failed and a score of at least ``threshold``. A NULL text counts as empty. Without
    trusted documents every score is 0. Rows are judged by their text alone, so NULL or
    repeated ids do no harm; ``mark`` (see ``row_mark``) tells such rows apart. Other columns are ignored.
    """
    ratios = log_ratios(docs, trusted)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(*counts(text), float(ratios[buckets(text)].mean()) if len(text) >= len(_PRIMES) else 0.0)
                     for text in texts(batch)]
            columns = list(zip(*found)) or [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:5]),
                 pa.array(columns[5], pa.float64()), batch.column("mark")],
                ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score", "mark"])

    rated = docs.select("doc_id", "text", row_mark()).mapInArrow(
        rate, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
              "n_repeat_words long, score double, mark long")
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (rated.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold)))


def trusted_documents(labels: DataFrame) -> DataFrame:
    """The ids of all documents labelled good and not toxic."""
    return labels.where("quality = 1 and toxic = 0 and doc_id is not null").select("doc_id").distinct()


def quality_rules_query(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document, trusting those that labels call good."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return judge(spark.read.parquet(f"{folder}/documents.parquet"), trusted_documents(labels))
