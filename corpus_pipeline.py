"""A corpus pipeline: from raw documents to token files, each stage over all that the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.llm.decontamination import remove_contaminated
from casewise.llm.near_duplicates import near_duplicates
from casewise.llm.quality_rules import judge, trusted_documents
from casewise.llm.source_mix import mix_whole_documents
from casewise.llm.storage import row_mark, stored
from casewise.llm.token_files import token_files


def _without(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judged`` does not reject; every row is judged for itself, with or without an id of its own."""
    rejected = judged.where(~F.col("kept")).select("mark").distinct()
    return docs.withColumn("mark", row_mark()).join(rejected, "mark", "left_anti")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that the quality rules reject."""
    trusted = trusted_documents(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _without(docs, judge(docs, trusted)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, and one of the rows that repeat its id and text."""
    return _without(docs, near_duplicates(docs)).dropDuplicates(["mark"]).select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold passages of the benchmark."""
    return remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take the sources' words by weight; a document comes once for each pass of the mix that takes words of it."""
    return mix_whole_documents(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and describe every document in them."""
    return token_files(docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; each result is written and read back."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "stage")
    return docs
