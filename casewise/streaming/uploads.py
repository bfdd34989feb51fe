"""Upsert newly arrived upload files into the keyed item store, as a stream.

Files are picked up as they arrive: from a folder with a ``*.csv`` glob (the
binary-file source), or from a stored listing of files. Each micro-batch splits its
files into lines, writes rejected lines, reduces the accepted lines to the newest
per id and merges them with the previous store snapshot, comparing (arrived_at,
path, line number), so a late file still wins when it arrived last. The snapshot is
numbered after the batch, which makes a replayed batch a no-op. The merge joins the
stored items with the batch's ids only, so the store is rewritten but not shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.functions.records import ITEM_FIELDS
from casewise.operators import keyed
from casewise.operators.snapshots import SnapshotTable
from casewise.plans.items import LINE_ORDER
from casewise.sources.uploads import split_upload_files
from casewise.streaming.topics import run_to_end

STORE_COLUMNS = ITEM_FIELDS + LINE_ORDER
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def upload_folder_source(spark: SparkSession, folder: str, glob: str = "*.csv",
                         files_per_batch: int | None = None) -> DataFrame:
    """New files under ``folder`` whose names match ``glob``, as (path, arrived_at, size, body)."""
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("pathGlobFilter", glob)
              .option("recursiveFileLookup", "true"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    raw = reader.load(folder)
    return raw.select("path", F.col("modificationTime").alias("arrived_at"), F.col("length").alias("size"),
                      F.col("content").alias("body"))


def upsert_batch(store: SnapshotTable, rejects: SnapshotTable):
    """The ``foreachBatch`` function applying one batch of files to the store."""

    def apply(files: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if store.has_version(version):
            return
        accepted, rejected = split_upload_files(files)
        if not rejects.has_version(version):
            rejects.publish(rejected, version)
        newest = keyed.newest_per_key(accepted, "id", LINE_ORDER, STORE_COLUMNS)
        if store.latest_version() is not None:
            newest = keyed.merge_newest(store.read(), newest, "id", LINE_ORDER)
        store.publish(newest, version)

    return apply


def file_upsert(files: DataFrame, root: str, name: str = "file_upsert") -> DataFrame:
    """Run the upsert stream over ``files`` to the end and return the store (items only)."""
    spark = files.sparkSession
    store = SnapshotTable(spark, f"{root}/store")
    rejects = SnapshotTable(spark, f"{root}/rejects")
    run_to_end(files.writeStream.foreachBatch(upsert_batch(store, rejects)), name, f"{root}/checkpoint")
    empty = spark.createDataFrame([], ", ".join(f"{c} string" for c in ITEM_FIELDS))
    return store.read_or(empty).select(*ITEM_FIELDS)
