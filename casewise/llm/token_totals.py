"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A batch of changes is summed to one row per group and stored once under its number, so
repeating a batch changes nothing. Totals are the sum over all stored batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.llm.storage import stored
from casewise.llm.token_files import tokenizer_definition, word_encoder
from casewise.llm.words import texts
from casewise.operators.snapshots import SnapshotTable
from casewise.session import run_folder

KEYS = ["source", "lang", "tokenizer"]


def count_tokens(docs: DataFrame, definition: str, tokenizer: str) -> DataFrame:
    """(doc_id, source, lang, tokenizer, mark, n_tokens) for every row of ``docs``; NULL texts have 0 tokens.

    ``mark`` is a hash of the text and ``tokenizer`` names the version that counted.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["doc_id", "source", "lang", "mark"]).columns,
                 pa.array([len(ids) for ids in encoder.encode(texts(batch))], pa.int64())],
                ["doc_id", "source", "lang", "mark", "n_tokens"])

    return (docs.select("doc_id", "source", "lang", F.xxhash64("text").alias("mark"), "text")
            .mapInArrow(count, "doc_id long, source string, lang string, mark long, n_tokens long")
            .withColumn("tokenizer", F.lit(tokenizer)))


class TokenTotals:
    """The totals kept under ``root``, a shared folder with one writer."""

    def __init__(self, spark: SparkSession, root: str):
        self._batches = SnapshotTable(spark, root)

    def commit(self, number: int, changes: DataFrame) -> None:
        """Add the changes of batch ``number`` unless it is already stored.

        ``changes`` has the keys, ``before`` and ``after``: a document's tokens until now and from
        now on. An insert has no ``before``, a delete no ``after``. NULL keys form groups
        of their own, and a change with neither count has no effect.
        """
        if self._batches.has_version(number):
            return
        here, gone = F.col("after").isNotNull().cast("long"), F.col("before").isNotNull().cast("long")
        tokens = F.coalesce("after", F.lit(0)) - F.coalesce("before", F.lit(0))
        self._batches.publish(changes.groupBy(*KEYS).agg(
            F.sum(here - gone).alias("documents"), F.sum(tokens).alias("tokens")), number)

    def read(self) -> DataFrame:
        """(source, lang, tokenizer, documents, tokens) of every group that still has documents."""
        return (self._batches.read_all().groupBy(*KEYS)
                .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0"))


def maintain_totals(docs: DataFrame, root: str, tokenizer_path: str | None = None) -> DataFrame:
    """Totals of a corpus after its usual changes: load, removal of exact copies, end tokens.

    The first batch inserts every document of ``docs`` (doc_id, text, source, lang), the
    second deletes texts that a smaller doc_id also has, the third revises what is left
    by the end token that packing adds. Rows with a NULL doc_id or a NULL text are never
    copies. Repeated rows of one doc_id are all kept.
    """
    counted = stored(count_tokens(docs, tokenizer_definition(tokenizer_path), "word-bpe-49k"), "counts")
    first = counted.groupBy("mark").agg(F.min("doc_id").alias("first"))
    marked = counted.join(first, "mark").withColumn(
        "copy", F.coalesce((F.col("doc_id") > F.col("first")) & (F.col("mark") != F.xxhash64(F.lit(None).cast("string"))),
                           F.lit(False)))
    totals, nothing = TokenTotals(docs.sparkSession, root), F.lit(None).cast("long")
    now, packed = F.col("n_tokens"), F.col("n_tokens") + 1
    totals.commit(1, counted.select(*KEYS, nothing.alias("before"), now.alias("after")))
    totals.commit(2, marked.where("copy").select(*KEYS, now.alias("before"), nothing.alias("after")))
    totals.commit(3, marked.where("not copy").select(*KEYS, now.alias("before"), packed.alias("after")))
    return totals.read()


def token_totals_query(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals of all documents after load, clean-up and packing."""
    return maintain_totals(spark.read.parquet(f"{folder}/documents.parquet"), run_folder(spark, "totals"))
