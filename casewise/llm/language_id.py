"""The language of a text, from the average of its hashed subword embeddings.

Every run of three or four bytes within a word has an embedding, found by its hash. A
linear softmax over a text's average embedding gives the languages' probabilities. Both are
trained together by stochastic gradient descent on a bounded sample of labelled documents,
whose subword counts are taken where the documents lie. Since all of it is linear, a
subword's embedding and the softmax weights multiply to one small table of scores, which is
all that prediction needs.

A part of the sample is held back to calibrate the model: a temperature makes its scores honest
probabilities, and predictions less certain than a threshold are marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.llm.words import texts

UNDETERMINED = "und"
BUCKETS = 1 << 13
DIMENSIONS = 16
#: At most so many labelled documents are learned from, dealt evenly to the languages.
TRAINING_DOCUMENTS = 2_000
PASSES = 30
BATCH = 32
RATE = 40.0
ACCEPTED_ACCURACY = 0.99
_LETTER = regex.compile(r"\p{L}")
_WORD_BYTES = bytes(b if chr(b).isalpha() or b >= 0x80 else 0x20 for b in range(256))
_PRIMES = np.array([2654435761, 2246822519, 3266489917, 668265263], np.uint32)


def subwords(text: bytes) -> np.ndarray:
    """How often each bucket's subwords occur in a text; words are lower-cased and begin and end with a space."""
    words = text.decode().lower().encode().translate(_WORD_BYTES).split()
    data = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8)
    inner = data != 0x20
    total, found = np.zeros(len(data), np.uint32), []
    for place, prime in enumerate(_PRIMES):
        end = len(data) - place
        if end <= 0:
            break
        total = (total[:end] ^ data[place:]) * prime
        if place >= 2:
            within = inner[1:end + 1] if place == 2 else inner[1:end + 1] & inner[2:end + 2]
            found.append((total >> np.uint32(19))[within])
    return np.bincount(np.concatenate(found), minlength=BUCKETS) if found else np.zeros(BUCKETS, np.int64)


def _average(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(-1, keepdims=True), 1)


def _softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(-1, keepdims=True))
    return raised / raised.sum(-1, keepdims=True)


@dataclass
class LanguageModel:
    """Scores of every subword bucket for each language, and how sure a prediction must be."""

    languages: list[str]
    table: np.ndarray
    least: float

    def predict(self, text: bytes) -> tuple[str, float, bool]:
        """(language, probability, accepted); a text without a letter is undetermined."""
        if not self.languages or not _LETTER.search(text.decode()):
            return UNDETERMINED, 0.0, False
        chances = _softmax(_average(subwords(text)) @ self.table)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best]), bool(chances[best] >= self.least)


def _calibrate(scores: np.ndarray, wanted: np.ndarray) -> tuple[float, float]:
    """The factor that makes held-back scores fit their languages best, and the least certainty to accept.

    Among held-back documents at least that certain, a share of ``ACCEPTED_ACCURACY`` is right.
    """
    factors = np.geomspace(0.05, 20, 60)
    losses = [-np.log(_softmax(f * scores)[np.arange(len(wanted)), wanted] + 1e-12).mean() for f in factors]
    factor = float(factors[int(np.argmin(losses))])
    chances = _softmax(factor * scores)
    sure = chances.max(1)
    order = np.argsort(-sure, kind="stable")
    right = (chances.argmax(1) == wanted)[order].cumsum() / np.arange(1, len(order) + 1)
    good = np.flatnonzero(right >= ACCEPTED_ACCURACY)
    return factor, float(sure[order[good[-1]]]) if len(good) else 1.0


def fit(counts: np.ndarray, langs: list[str], seed: int = 1) -> LanguageModel:
    """Train on subword counts (a row for each document) and their languages; a fifth only calibrates."""
    languages = sorted(set(langs))
    wanted = np.searchsorted(languages, langs)
    shares = _average(counts).astype(np.float32)
    held = np.arange(len(langs)) % 5 == 4
    dice = np.random.default_rng(seed)
    embeddings = dice.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = np.zeros((DIMENSIONS, len(languages)), np.float32)
    rows = np.flatnonzero(~held)
    for turn in range(PASSES):
        rate = np.float32(RATE * (1 - turn / PASSES))
        dice.shuffle(rows)
        for start in range(0, len(rows), BATCH):
            at = rows[start:start + BATCH]
            averages = shares[at] @ embeddings
            wrong = _softmax(averages @ weights)
            wrong[np.arange(len(at)), wanted[at]] -= 1
            wrong /= len(at)
            back = wrong @ weights.T
            weights -= np.float32(0.1) * rate * averages.T @ wrong
            embeddings -= rate * shares[at].T @ back
    table = (embeddings @ weights).astype(np.float64)
    factor, least = _calibrate(shares[held] @ table, wanted[held]) if held.any() else (1.0, 0.0)
    return LanguageModel(languages, factor * table, least)


def _sample(labelled: DataFrame, documents: int) -> DataFrame:
    """At most ``documents`` rows (doc_id, lang), as evenly from the languages as their numbers allow.

    Each language has numbered places; of the documents whose hash gives the same place, the
    one with the least hash takes it. So no language's documents have to be sorted.
    """
    named = labelled.where("lang is not null and doc_id is not null").select("doc_id", "lang")
    places = max(1, documents // max(1, named.select("lang").distinct().count()))
    return (named.groupBy("lang", F.pmod(F.xxhash64("doc_id"), F.lit(places)).alias("place"))
            .agg(F.min(F.struct(F.xxhash64("doc_id", F.lit(1)), "doc_id")).alias("least"))
            .select("least.doc_id", "lang").orderBy(F.xxhash64("doc_id"), "lang").limit(documents))


def train(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn from (doc_id, text, lang); at most ``documents`` rows are used, and only their subword counts fetched."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.minimum(subwords(text), 65535).astype(np.uint16) for text in texts(batch)]
            places = [np.flatnonzero(f).astype(np.uint16) for f in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("lang"), pa.array([p.tobytes() for p in places], pa.binary()),
                 pa.array([f[p].tobytes() for f, p in zip(found, places)], pa.binary())], ["doc_id", "lang", "places", "counts"])

    chosen = F.broadcast(_sample(labelled, documents))
    rows = (labelled.select("doc_id", "text", "lang").join(chosen, ["doc_id", "lang"], "left_semi").dropDuplicates(["doc_id", "lang"])
            .mapInArrow(count, "doc_id long, lang string, places binary, counts binary").toArrow().sort_by(
                [("doc_id", "ascending"), ("lang", "ascending")]).to_pylist())
    counts = np.zeros((len(rows), BUCKETS), np.float32)
    for row, into in zip(rows, counts):
        into[np.frombuffer(row["places"], np.uint16)] = np.frombuffer(row["counts"], np.uint16)
    return fit(counts, [row["lang"] for row in rows]) if rows else LanguageModel([], np.zeros((BUCKETS, 0)), 1.0)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return (doc_id, lang_pred, score, accepted) for every row of ``docs`` (doc_id, text), judged by its whole text.

    ``score`` is the calibrated probability of ``lang_pred``; ``accepted`` is false where it is too
    low to rely on. A text that is NULL or has no letter is ``und`` with score 0. A model that saw no
    language calls every text ``und``. NULL and repeated ids do no harm; other columns are ignored.
    """
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores, accepted = zip(*map(model.predict, texts(batch))) if batch.num_rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())],
                ["doc_id", "lang_pred", "score", "accepted"])

    return docs.select("doc_id", "text").mapInArrow(label, "doc_id long, lang_pred string, score double, accepted boolean")


def identify_query(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language; a quarter of the documents, chosen by their ids, is never learned from."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return identify(docs, train(docs.where(~held_out))).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
