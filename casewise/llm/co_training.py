"""A quality classifier trained from two views of a document that teach each other.

One classifier sees the words, the other metadata: source, language, length and layout. In
each round both score every document without a label; what one is sure of becomes
training data for the other. In the end both are calibrated on labels kept aside and
their log odds are combined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from casewise.llm.storage import stored
from casewise.llm.words import texts

LABELLED_DOCUMENTS = 8_000
TAUGHT_DOCUMENTS = 1_000
ROUNDS = 2
SURE = 0.97
WORDS = 1 << 18
MARKED = 1 << 16
TELLING = 4.0
TRAITS = 1 << 10
_MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum())
_NO_MARKS = bytes.maketrans(_MARKS, b" " * len(_MARKS))


def word_view(text: bytes) -> np.ndarray:
    """Buckets of the distinct words, lower-cased and without punctuation, and of the distinct byte triples."""
    words = set(text.lower().translate(_NO_MARKS).split())
    found = np.unique(np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)) % np.uint64(WORDS))
    data, triples = np.frombuffer(text, np.uint8).astype(np.uint32), np.zeros(MARKED, bool)
    triples[((data[:-2] * np.uint32(65599) + data[1:-1]) * np.uint32(65599) + data[2:]) * np.uint32(2654435761) >> np.uint32(16)] = True
    return np.concatenate([found.astype(np.int64), WORDS + np.flatnonzero(triples)])


def trait_view(text: bytes, source: str | None, lang: str | None) -> np.ndarray:
    """Buckets of the metadata: source, language, and ranges of length, variety and layout shares."""
    size, words = max(1, len(text)), text.split()
    upper = size - len(text.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    shares = {"marks": len(text) - len(text.translate(None, _MARKS)), "upper": upper, "lines": text.count(b"\n"),
              "variety": size * len(set(words)) / max(1, len(words)) / 2, "digits": len(text) - len(text.translate(None, b"0123456789"))}
    traits = [f"source={source}", f"lang={lang}", f"length={size.bit_length()}",
              *(f"{name}={int(40 * count / size)}" for name, count in shares.items())]
    return np.unique([xxh3_64_intdigest(t) % TRAITS for t in traits])


def fit(rows: list[np.ndarray], good: np.ndarray, size: int, steps: int = 150, decay: float = 1e-4) -> np.ndarray:
    """Logistic regression over present buckets by adaptive gradient steps; the last weight is the bias.

    Only buckets take part whose share of good documents is ``TELLING`` standard errors or
    more from the share among all, so rare words are not learned by heart.
    """
    at, row = np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    seen, share = np.bincount(at, minlength=size), good.mean()
    offset = np.abs(np.bincount(at, good[row], size) - seen * share)
    told = (offset >= TELLING * np.sqrt(seen * share * (1 - share) * (1 - seen / len(rows)) + 0.5))[at]
    at, row = at[told], row[told]
    weights, speed = np.zeros(size + 1), np.full(size + 1, 1e-6)
    for _ in range(steps):
        odds = np.bincount(row, weights[at], len(rows)) + weights[-1]
        error = (1 / (1 + np.exp(-odds)) - good) / len(rows)
        slope = np.append(np.bincount(at, error[row], size), error.sum()) + decay * weights
        speed += slope ** 2
        weights -= 0.3 * slope / np.sqrt(speed)
    return weights


def calibrate(odds: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Weights and bias that turn the columns of ``odds`` into calibrated log odds.

    Steps use an upper bound of the curvature, so they never overshoot, even where a view
    parts the verdicts without error.
    """
    inputs = np.column_stack([odds, np.ones(len(odds))])
    steps = np.linalg.inv(inputs.T @ inputs / 4 + 0.1 * np.eye(inputs.shape[1]))
    weights = np.zeros(inputs.shape[1])
    for _ in range(1000):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        weights -= steps @ (inputs.T @ (p - good) + 0.1 * weights)
    return weights


def _views(docs: DataFrame, chosen: DataFrame) -> tuple[list, list, np.ndarray, np.ndarray]:
    """The two views, the verdicts and a quarter to keep aside of the documents in ``chosen`` (doc_id, good)."""
    rows = docs.join(F.broadcast(chosen), "doc_id").select("text", "source", "lang", "good").toArrow()
    data = [t or b"" for t in rows.column("text").cast(pa.large_binary()).to_pylist()]
    traits = [trait_view(*r) for r in zip(data, rows.column("source").to_pylist(), rows.column("lang").to_pylist())]
    return [word_view(t) for t in data], traits, np.array(rows.column("good").to_pylist(), float), np.array(
        [xxh3_64_intdigest(t) % 4 == 0 for t in data], bool)


def _scored(docs: DataFrame, words: np.ndarray, traits: np.ndarray) -> DataFrame:
    """(doc_id, by_words, by_traits): the log odds of either view for every row."""
    words, traits = words.astype(np.float32), traits.astype(np.float32)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = texts(batch)
            by_words = [float(words[word_view(t)].sum() + words[-1]) for t in found]
            by_traits = [float(traits[trait_view(*r)].sum() + traits[-1]) for r in zip(
                found, batch.column("source").to_pylist(), batch.column("lang").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(by_words, pa.float64()),
                                              pa.array(by_traits, pa.float64())], ["doc_id", "by_words", "by_traits"])

    return docs.select("doc_id", "text", "source", "lang").mapInArrow(
        score, "doc_id long, by_words double, by_traits double")


def classify(docs: DataFrame, labels: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Return (doc_id, by_words, by_traits, score, kept) for every row of ``docs`` (doc_id, text, source, lang).

    ``labels`` (doc_id, quality, toxic) call a document good when its quality is 1 and it is
    not toxic; labels with a NULL take no part. ``score`` is the probability of being good
    and ``kept`` means at least one half. Training uses at most ``LABELLED_DOCUMENTS``
    labels, by hash order, a quarter of them for calibration, and ``TAUGHT_DOCUMENTS`` pseudo-labels per
    view, verdict and round, chosen among all documents. NULL texts count as empty. Without labels of
    both kinds every score is 0.5. Rows that repeat a doc_id are scored each by its text.
    """
    good = ((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("int")
    known = labels.select("doc_id", good.alias("good")).dropna().groupBy("doc_id").agg(F.min("good").alias("good"))
    chosen = stored(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_DOCUMENTS), "labels")
    words, traits, verdicts, aside = _views(docs, chosen)
    if len(set(verdicts[aside])) < 2 or len(set(verdicts[~aside])) < 2:
        return docs.select("doc_id", *(F.lit(v).alias(n) for n, v in (("by_words", 0.0), ("by_traits", 0.0), ("score", 0.5))),
                           F.lit(True).alias("kept"))
    for_words = [[w for w, a in zip(words, aside) if not a], verdicts[~aside]]
    for_traits = [[t for t, a in zip(traits, aside) if not a], verdicts[~aside]]
    unlabelled = docs.join(chosen.select("doc_id").hint("broadcast"), "doc_id", "left_anti")
    for turn in range(rounds + 1):
        by_words, by_traits = fit(*for_words, WORDS + MARKED), fit(*for_traits, TRAITS)
        odds = np.array([[by_words[w].sum() + by_words[-1], by_traits[t].sum() + by_traits[-1]]
                         for w, t, a in zip(words, traits, aside) if a])
        if turn == rounds:
            break
        scored = stored(_scored(unlabelled, by_words, by_traits), "scores")
        for column, view, pupil in (("by_words", 0, for_traits), ("by_traits", 1, for_words)):
            slope, bias = calibrate(odds[:, [view]], verdicts[aside])
            sure = 1 / (1 + F.exp(-(F.col(column) * float(slope) + float(bias))))
            for verdict, chance in ((1, sure), (0, 1 - sure)):
                taught = (scored.select("doc_id", chance.alias("chance")).where(F.col("chance") >= SURE)
                          .orderBy(F.desc("chance"), F.xxhash64("doc_id")).limit(TAUGHT_DOCUMENTS)
                          .select("doc_id", F.lit(verdict).alias("good")).distinct())
                new = _views(docs, taught)
                pupil[0] = pupil[0] + new[1 - view]
                pupil[1] = np.append(pupil[1], new[2])
    first, second, bias = map(float, calibrate(odds, verdicts[aside]))
    total = F.col("by_words") * first + F.col("by_traits") * second + bias
    return (_scored(docs, by_words, by_traits).withColumn("score", 1 / (1 + F.exp(-total)))
            .withColumn("kept", F.col("score") >= 0.5))


def classify_query(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document."""
    return classify(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
