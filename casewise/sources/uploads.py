"""Upload files: CSV bodies split into numbered lines and named fields.

A file body is UTF-8 text split at line feeds, a trailing carriage return removed,
lines numbered from 1. Blank lines and header lines are skipped. A line is accepted
when it has at least eleven comma-separated fields (no quoting) and a non-empty
first field; every other line is rejected with a reason. Each file is one row of the
input, so a file's lines are produced by one task; upload files are small batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.functions.records import ITEM_FIELDS, UPLOAD_HEADER, split_line

LINE_KEYS = ["path", "arrived_at", "line_no"]


def csv_files(files: DataFrame, suffix: str = ".csv") -> DataFrame:
    """Only files whose path ends exactly in ``suffix`` (``.csv.tmp`` and ``.txt`` stay out)."""
    return files.where(F.col("path").endswith(suffix))


def file_lines(files: DataFrame) -> DataFrame:
    """One row per line of each file: path, arrived_at, line_no and the line without its CR."""
    exploded = files.select("path", "arrived_at",
                            F.posexplode(F.split(F.col("body").cast("string"), "\n", -1)).alias("pos", "raw"))
    return exploded.select("path", "arrived_at", (F.col("pos") + 1).cast("int").alias("line_no"),
                           F.regexp_replace("raw", r"\r\z", "").alias("line"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``status`` (skipped, accepted, rejected), ``reason`` and the eleven named fields."""
    parts = F.split(F.col("line"), ",", -1)
    status = (F.when((F.col("line") == "") | (F.col("line") == UPLOAD_HEADER), "skipped")
              .when((F.size(parts) >= len(ITEM_FIELDS)) & (F.get(parts, 0) != ""), "accepted")
              .otherwise("rejected"))
    reason = (F.when(status != "rejected", F.lit(None).cast("string"))
              .when(F.size(parts) < len(ITEM_FIELDS), F.format_string("%d fields, %d needed", F.size(parts),
                                                                      F.lit(len(ITEM_FIELDS))))
              .otherwise(F.lit("empty id")))
    return lines.select(*LINE_KEYS, "line", status.alias("status"), reason.alias("reason"),
                        *split_line("line", ITEM_FIELDS))


def split_upload_files(files: DataFrame, suffix: str | None = ".csv") -> tuple[DataFrame, DataFrame]:
    """Accepted lines (path, arrived_at, line_no and the eleven fields) and rejected lines.

    Rejects carry path, arrived_at, line_no, the line and the reason.
    """
    chosen = csv_files(files, suffix) if suffix else files
    classified = classify_lines(file_lines(chosen))
    accepted = classified.where(F.col("status") == "accepted").select(*LINE_KEYS, *ITEM_FIELDS)
    rejected = classified.where(F.col("status") == "rejected").select(*LINE_KEYS, "line", "reason")
    return accepted, rejected


def read_upload_folder(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """Files under ``folder`` as (path, arrived_at, size, body) rows, the shape of an upload listing."""
    raw = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
           .option("recursiveFileLookup", "true").load(folder))
    return raw.select("path", F.col("modificationTime").alias("arrived_at"), F.col("length").alias("size"),
                      F.col("content").alias("body"))


def load_manifest(files: DataFrame, manifest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split exactly the files a manifest lists (column ``path``).

    Fails when a listed path is not among ``files``; the check reads only the paths.
    Returns accepted lines (path, line_no, the eleven fields) and rejected lines.
    """
    listed = manifest.select(F.col("path")).distinct()
    missing = listed.join(files.select("path"), "path", "left_anti").limit(20).collect()
    if missing:
        raise FileNotFoundError(f"manifest lists files that do not exist: {[r.path for r in missing]}")
    chosen = files.join(listed, "path", "left_semi")
    accepted, rejected = split_upload_files(chosen, suffix=None)
    return accepted.drop("arrived_at"), rejected.drop("arrived_at")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """A manifest file: one path per line; blank lines ignored."""
    return spark.read.text(path).select(F.trim("value").alias("path")).where(F.col("path") != "")
