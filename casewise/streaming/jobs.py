"""The streaming jobs run over stored tables: each reads its input as a stream, runs to the end and returns its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casewise import session
from casewise.streaming import messages, uploads
from casewise.streaming.topics import stored_table_source


def stream_reshape_to_topic(spark: SparkSession, folder: str) -> DataFrame:
    root = session.run_folder(spark, "reshape_to_topic")
    records = stored_table_source(spark, folder, "feed_messages")
    return messages.run_reshape(records, f"{root}/topic", f"{root}/checkpoint")


def stream_latest_by_region(spark: SparkSession, folder: str) -> DataFrame:
    root = session.run_folder(spark, "latest_by_region")
    records = stored_table_source(spark, folder, "feed_messages")
    return messages.latest_by_province(records, f"{root}/table", f"{root}/checkpoint")


def stream_dedup_messages(spark: SparkSession, folder: str) -> DataFrame:
    root = session.run_folder(spark, "dedup_messages")
    records = stored_table_source(spark, folder, "feed_messages")
    return messages.deduplicate(records, f"{root}/distinct", f"{root}/emitted", f"{root}/checkpoint")


def stream_file_upsert(spark: SparkSession, folder: str) -> DataFrame:
    root = session.run_folder(spark, "file_upsert")
    files = stored_table_source(spark, folder, "upload_files")
    return uploads.file_upsert(files, root)
