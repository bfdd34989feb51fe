"""Report delivery, the report's table, and CSV profiles, on rows made up for the tests."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from casewise import session
from casewise.plans import reconcile
from casewise.sources import feeds
from tests.conftest import data_root

TEXTS = [None, "", " ", " a ", "a,b", 'a "quoted" b', '"', '""', "\\", 'a\\"b', "éß", "NULL", "null", "\\N", "#x", "1", "'", "\t", "a\\,b"]


def test_table_shows_the_newest_complete_report(spark, tmp_path, monkeypatch):
    folder, out, table = f"{data_root()}/sf0.001", str(tmp_path / "report"), session.unique_name("report")
    early = str(tmp_path / "early.parquet")
    feeds.national(spark, folder).limit(50).write.parquet(early)

    def run(national):
        return reconcile.reconcile_feeds(spark, national, feeds.world_path(folder), out, "parquet", table)

    for national in (early, feeds.national_path(folder), feeds.national_path(folder)):
        expected = run(national)
        assert spark.table(table).exceptAll(expected).isEmpty() and expected.exceptAll(spark.table(table)).isEmpty()
    whole = spark.table(table).count()
    cut = reconcile.build_report
    monkeypatch.setattr(reconcile, "build_report", lambda *feeds_: cut(*feeds_).withColumn("Deaths", F.raise_error(F.lit("made up")).cast("long")))
    with pytest.raises(Exception, match="made up"):
        run(early)
    assert spark.table(table).count() == whole == reconcile.report_output(spark, out).read().count()
