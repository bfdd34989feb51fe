"""The command-line jobs run end to end on small files built here (made-up regions and counts)."""

from __future__ import annotations

import os
import uuid

from casewise import cli
from casewise.plans import reconcile
from casewise.sources.feeds import GLOBAL_SCHEMA, NATIONAL_SCHEMA


def fresh(tmp_root: str, label: str) -> str:
    return os.path.join(tmp_root, f"{label}-{uuid.uuid4().hex[:8]}")


def test_daily_catalog_and_warehouse_jobs(spark, tmp_root):
    n_path, g_path = fresh(tmp_root, "n"), fresh(tmp_root, "g")
    spark.createDataFrame([(1, "Ostmark", "o", "08-03-2020", 7, 0, None, None, 1.0, 1, 0, None, None),
                           (2, "Nordhavik", "n", "08-03-2020", 3, 0, None, None, 1.0, 1, 0, None, None)],
                          NATIONAL_SCHEMA).write.option("header", "true").csv(n_path)
    spark.createDataFrame([("2020-03-08", "Arvenia", "Ostmark", 1.0, 2.0, 9, "4", 1),
                           ("3/8/20", "Arvenia", "Nordhavik", None, None, 2, "N/A", 0)],
                          GLOBAL_SCHEMA).write.option("header", "true").csv(g_path)
    out = fresh(tmp_root, "report")
    summary = cli.main(["reconcile-feeds", n_path, g_path, out], spark=spark)
    assert summary["version"] == 1
    assert reconcile.report_output(spark, out).read().count() == 2

    spark.sql("CREATE DATABASE IF NOT EXISTS cli_feeds")
    for name, path in [("region_reports", n_path), ("world_reports", g_path)]:
        spark.sql(f"DROP TABLE IF EXISTS cli_feeds.{name}")
        spark.catalog.createTable(f"cli_feeds.{name}", path=path, source="csv", header="true",
                                  schema=NATIONAL_SCHEMA if name == "region_reports" else GLOBAL_SCHEMA)
    appended = fresh(tmp_root, "appended")
    cli.main(["reconcile-from-catalog", "daily-catalog", appended, "--database", "cli_feeds"], spark=spark)
    cli.main(["reconcile-from-catalog", "daily-catalog", appended, "--database", "cli_feeds"], spark=spark)
    rows = spark.read.option("header", "true").csv(appended).collect()
    assert [r.Province for r in rows] == ["Ostmark", "Ostmark"]

    url = f"jdbc:derby:memory:cli_{uuid.uuid4().hex[:8]};create=true"
    summary = cli.main(["load-warehouse", "load", fresh(tmp_root, "tmp"), g_path, url, "--create"], spark=spark)
    assert summary["lost_in_conversion"]["jh_date"] == 1 and summary["lost_in_conversion"]["jh_recovered"] == 1


def test_stream_jobs_pick_up_only_new_input(spark, tmp_root):
    folder, root = fresh(tmp_root, "incoming"), fresh(tmp_root, "store")
    os.makedirs(f"{folder}/2020/03/09")
    with open(f"{folder}/2020/03/09/batch-1.csv", "w") as f:
        f.write("a,P,d,1,,,,,,,\n")
    assert cli.main(["upsert-uploads", folder, root], spark=spark)["items"] == 1
    with open(f"{folder}/2020/03/09/batch-2.csv", "w") as f:
        f.write("b,P,d,1,,,,,,,\n")
    assert cli.main(["upsert-uploads", folder, root, "--files-per-batch", "1"], spark=spark)["items"] == 2

    source = os.environ["TEST_DATA_DIR"] + "/sf0.001"
    latest = cli.main(["latest-by-province", fresh(tmp_root, "latest"), "--stored", source, "feed_messages"],
                      spark=spark)
    assert latest["provinces"] > 0
