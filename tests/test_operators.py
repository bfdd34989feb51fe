"""Library operators on small rows built here. Names and counts are made up for the tests."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F
from casewise.operators.snapshots import SnapshotTable
from casewise.plans import analysis, items
from casewise.sources import  uploads
from casewise.sources.feeds import GLOBAL_SCHEMA, NATIONAL_SCHEMA


def fresh(tmp_root: str, label: str) -> str:
    return os.path.join(tmp_root, f"{label}-{uuid.uuid4().hex[:8]}")


def write_text(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_series_folders_split_by_region(spark, tmp_root):
    rows = [(1, "A", "a", f"{d:02d}-03-2020", d, 0, None, None, 1.0, 1, 0, None, None) for d in range(1, 11)]
    rows += [(2, "B", "b", "01-03-2020", 5, 0, None, None, 1.0, 1, 0, None, None)]
    national = spark.createDataFrame(rows, NATIONAL_SCHEMA)
    out = fresh(tmp_root, "series")
    analysis.write_region_series(national, out)
    assert sorted(n for n in os.listdir(out) if n.startswith("region=")) == ["region=A", "region=B"]
    back = spark.read.parquet(out)
    assert back.where("prname = 'A'").count() == 10
    series = {r.prname: [e.numconf for e in r.series] for r in analysis.region_series(national).collect()}
    assert series["A"] == list(range(1, 11))


def test_manifest_fails_on_missing_file_and_reads_listed_files(spark, tmp_root):
    listed = write_text(fresh(tmp_root, "manifest") + "/manifest.txt", "incoming/a.csv\n\nincoming/b.csv\n")
    manifest = uploads.read_manifest(spark, listed)
    body = bytearray(b"1-20200308,P,08-03-2020,1,0,,,1,0,,\nshort,line\n")
    stored = spark.createDataFrame([("incoming/a.csv", None, 1, body)],
                                   "path string, arrived_at timestamp, size bigint, body binary")
    with pytest.raises(FileNotFoundError, match="incoming/b.csv"):
        uploads.load_manifest(stored, manifest)
    accepted, rejected = uploads.load_manifest(stored, manifest.where(F.col("path") != "incoming/b.csv"))
    assert [r.id for r in accepted.collect()] == ["1-20200308"]
    assert [(r.line_no, r.reason) for r in rejected.collect()] == [(2, "2 fields, 11 needed")]


def test_date_to_timestamp_snapshot_reports_losses(spark, tmp_root):
    rows = [(1, "A", "a", d, 1, 0, None, None, 1.0, 1, 0, None, None) for d in ["08-03-2020", "8-3-2020", None]]
    national = spark.createDataFrame(rows, NATIONAL_SCHEMA)
    snapshot, lost = analysis.alter_date_to_timestamp(national, SnapshotTable(spark, fresh(tmp_root, "alter")))
    assert lost == 1
    assert snapshot.schema["date"].dataType.simpleString() == "timestamp_ntz"
    assert snapshot.columns == national.columns


def test_case_database_twice_gives_the_same_counts(spark, tmp_root):
    national = spark.createDataFrame([(1, "A", "a", "08-03-2020", 1, 0, None, None, 1.0, 1, 0, None, None)] * 3,
                                     NATIONAL_SCHEMA)
    world = spark.createDataFrame([("2020-03-08", "X", None, None, None, None, None, 0)], GLOBAL_SCHEMA)
    tables = {"region_reports": national, "world_reports": world}
    first = sorted(tuple(r) for r in analysis.create_case_database(spark, tables, "case_twice",
                                                                    fresh(tmp_root, "db1")).collect())
    second = sorted(tuple(r) for r in analysis.create_case_database(spark, tables, "case_twice",
                                                                     fresh(tmp_root, "db2")).collect())
    assert first == second == [("region_reports", 3), ("world_reports", 1)]
    assert spark.table("case_twice.region_reports").columns == national.columns


def test_upload_folder_reads_as_a_file_listing(spark, tmp_root):
    folder = fresh(tmp_root, "uploads-batch")
    write_text(f"{folder}/2020/03/09/batch-1.csv", "a,P,d,1,,,,,,,\r\nb,P,d,2,,,,,,,\n")
    write_text(f"{folder}/2020/03/09/batch-2.csv.tmp", "z,P,d,1,,,,,,,\n")
    listing = uploads.read_upload_folder(spark, folder)
    assert listing.columns == ["path", "arrived_at", "size", "body"] and listing.count() == 1
    store, _ = items.upload_store(listing)
    assert sorted((r.id, r.numconf) for r in store.collect()) == [("a", "1"), ("b", "2")]
