"""Hand-built rows for the edge cases of each operator. All names and counts here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from casewise.functions.dates import strict_day
from casewise.functions.records import TYPED_ITEM_SCHEMA
from casewise.operators import constraints, filters, keyed
from casewise.operators.snapshots import SnapshotTable
from casewise.plans import dashboard, items, reconcile
from casewise.sources.feeds import GLOBAL_SCHEMA, NATIONAL_SCHEMA, MissingColumnsError, read_feed
from casewise.sources.uploads import split_upload_files
from casewise.streaming import uploads

D = dt.date


def fresh(tmp_root: str, label: str) -> str:
    return os.path.join(tmp_root, f"{label}-{uuid.uuid4().hex[:8]}")


def national_rows(spark, rows):
    """rows: (prname, date, numconf, numtoday); other columns filled with small constants."""
    full = [(1, p, p.lower() if p else None, d, c, 0, None, None, 1.5, t, 0, None, None) for p, d, c, t in rows]
    return spark.createDataFrame(full, NATIONAL_SCHEMA)


def world_rows(spark, rows):
    """rows: (date, country, province, lat, confirmed, recovered, deaths)."""
    full = [(d, c, p, lat, -lat if lat is not None else None, conf, rec, dth) for d, c, p, lat, conf, rec, dth in rows]
    return spark.createDataFrame(full, GLOBAL_SCHEMA)


def test_strict_day_rejects_loose_and_impossible_dates(spark):
    texts = ["31-02-2020", "2020-03-08", "8-3-2020", "", " 08-03-2020", "08-03-2020", None, "29-02-2020"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(strict_day("t").alias("d")).collect()]
    assert got == [None, None, None, None, None, D(2020, 3, 8), None, D(2020, 2, 29)]
    iso = [r.d for r in df.select(strict_day("t", "yyyy-MM-dd").alias("d")).collect()]
    assert iso == [None, D(2020, 3, 8), None, None, None, None, None, None]


def test_drifted_header_fails_naming_missing_columns(spark, tmp_root):
    path = fresh(tmp_root, "drifted")
    world = world_rows(spark, [("2020-03-08", "Arvenia", "Ostmark", 50.0, 10, "1", 0)]).drop("lat", "long")
    world.write.option("header", "true").csv(path)
    with pytest.raises(MissingColumnsError, match=r"\['lat', 'long'\]"):
        read_feed(spark, path, GLOBAL_SCHEMA, "csv")


def test_a_later_drifted_file_fails_the_read(spark, tmp_root):
    path = fresh(tmp_root, "two-files")
    good = world_rows(spark, [("2020-03-08", "Arvenia", "Ostmark", 50.0, 10, "1", 0)])
    good.coalesce(1).write.option("header", "true").csv(f"{path}/a")
    good.drop("lat", "long").coalesce(1).write.option("header", "true").csv(f"{path}/b")
    with pytest.raises(Exception, match="(?i)header|schema|column"):
        read_feed(spark, f"{path}/*/*.csv", GLOBAL_SCHEMA, "csv").collect()


def test_csv_feeds_bind_by_name_even_when_reordered(spark, tmp_root):
    n_path, g_path, out = fresh(tmp_root, "n"), fresh(tmp_root, "g"), fresh(tmp_root, "out")
    national = national_rows(spark, [("Ostmark", "08-03-2020", 7, 1), ("Quellin", "09-03-2020", 3, 1)])
    national.select(*reversed(national.columns)).write.option("header", "true").csv(n_path)
    world_rows(spark, [("2020-03-08", "Arvenia", "Ostmark", 50.0, 10, "4", 2)]).write.option("header", "true").csv(g_path)
    result = reconcile.reconcile_feeds(spark, n_path, g_path, out).collect()
    assert [tuple(r) for r in result] == [("2020-03-08", "Arvenia", "Ostmark", 50.0, -50.0, 7, 4, 2),
                                          ("2020-03-09", None, "Quellin", None, None, 3, None, None)]
    written = reconcile.report_output(spark, out).read().collect()
    assert sorted(map(tuple, written), key=str) == sorted(map(tuple, result), key=str)
    reconcile.reconcile_feeds(spark, n_path, g_path, out)
    assert reconcile.report_output(spark, out).versions() == [1, 2]
    assert sorted(map(tuple, reconcile.report_output(spark, out).read().collect()), key=str) == sorted(
        map(tuple, result), key=str)


def test_report_keeps_unmatched_rows_and_fans_out_repeats(spark):
    national = national_rows(spark, [("Ostmark", "08-03-2020", 7, 1), ("Quellin", "08-03-2020", 3, 1),
                                     (None, "08-03-2020", 1, 1), ("ostmark", "08-03-2020", 2, 1),
                                     ("Arvenia", "08-03-2020", 99, 9)])
    world = world_rows(spark, [("2020-03-08", "Arvenia", "Ostmark", 50.0, 10, "4", 2),
                               ("2020-03-08", "Arvenia", "Ostmark", 50.0, 11, "153.0", 3),
                               ("2020-03-08", "Elsewhere", "Quellin", 1.0, 1, "1", 1),
                               ("2020-03-08", "Arvenia", "Aurora Crest", 1.0, 1, "1", 1)])
    rows = {tuple(r) for r in reconcile.build_report(national, world).collect()}
    assert rows == {("2020-03-08", "Arvenia", "Ostmark", 50.0, -50.0, 7, 4, 2),
                    ("2020-03-08", "Arvenia", "Ostmark", 50.0, -50.0, 7, None, 3),
                    ("2020-03-08", None, "Quellin", None, None, 3, None, None),
                    ("2020-03-08", None, "ostmark", None, None, 2, None, None)}
    keyed_world = world.select(strict_day("date", "yyyy-MM-dd").alias("day"), "province_state")
    violations = constraints.primary_key_violations(keyed_world, ["day", "province_state"]).collect()
    assert [(r.province_state, r.n) for r in violations] == [("Ostmark", 2)]


def test_not_in_drops_nulls_and_is_case_sensitive(spark):
    df = spark.createDataFrame([("A",), (None,), ("a",), ("B",)], "k string")
    assert sorted(r.k for r in filters.not_in(df, "k", ["A"]).collect()) == ["B", "a"]
    assert sorted(r.k or "" for r in filters.delete_where(df, F.col("k") == "A").collect()) == ["", "B", "a"]


def test_rows_at_max_returns_ties_and_bounds_are_inclusive(spark):
    df = spark.createDataFrame([(v,) for v in [899, 900, 1400, 1401, 4800, 4800, None]], "n bigint")
    assert [r.n for r in filters.rows_at_max(df, "n").collect()] == [4800, 4800]
    assert sorted(r.n for r in filters.between(df, "n", 900, 1400).collect()) == [900, 1400]
    assert [r.n for r in filters.at_least(df, "n", 4800).collect()] == [4800, 4800]


def test_sum_of_all_null_group_is_null_and_latest_is_not_max(spark):
    report = spark.createDataFrame(
        [("2020-03-01", "Ostmark", 10, None), ("2020-03-02", "Ostmark", 12, None), ("2020-03-03", "Ostmark", 11, None),
         ("2020-03-01", "Quellin", 5, 2), ("2020-03-02", "Quellin", 6, None)],
        "Date string, Province string, Confirmed bigint, Deaths bigint")
    by_day = {r.day: r.Deaths for r in dashboard.total_by_day(report, "Deaths").collect()}
    assert by_day == {D(2020, 3, 1): 2, D(2020, 3, 2): None, D(2020, 3, 3): None}
    latest = {r.Province: r.Confirmed for r in dashboard.latest_by_region(report, "Confirmed").collect()}
    assert latest == {"Ostmark": 11, "Quellin": 6}
    assert dashboard.total_to_date(report, "Confirmed").first()[0] == 17
    assert {r.Province: r.Deaths for r in dashboard.latest_by_region(report, "Deaths").collect()} == {
        "Ostmark": None, "Quellin": 2}


def upload_file(path, when, text):
    return (path, when, len(text.encode()), bytearray(text.encode()))


def test_upload_lines_skip_header_and_blanks_reject_short_and_keep_last(spark):
    header = "id,prname,date,numconf,numdeaths,numtested,numrecover,numtoday,numdeathstoday,numtestedtoday,numrecoveredtoday"
    # A made-up upload batch: header, CRLF endings, a repeated id, a short line, a blank line and a trailing newline.
    body = (header + "\r\n1-20200308,Ostmark,08-03-2020,5,0,,,1,0,,\r\n1-20200308,Ostmark,08-03-2020,6,0,,,2,0,,\r\n"
            "2-20200308,Quellin,08-03\r\n\r\n,Nameless,08-03-2020,1,0,,,1,0,,\n")
    files = spark.createDataFrame([upload_file("incoming/2020/03/09/batch-000000001.csv", dt.datetime(2020, 3, 9), body),
                                   upload_file("incoming/2020/03/09/batch-000000002.csv.tmp", dt.datetime(2020, 3, 9),
                                               "3-20200308,X,08-03-2020,1,1,1,1,1,1,1,1")],
                                  "path string, arrived_at timestamp, size bigint, body binary")
    accepted, rejected = split_upload_files(files)
    assert [(r.line_no, r.numconf) for r in accepted.orderBy("line_no").collect()] == [(2, "5"), (3, "6")]
    assert [(r.line_no, r.reason) for r in rejected.orderBy("line_no").collect()] == [
        (4, "3 fields, 11 needed"), (6, "empty id")]
    store, _ = items.upload_store(files)
    rows = store.collect()
    assert len(rows) == 1 and rows[0].numconf == "6" and rows[0].numtested is None


def store_df(spark, ids):
    return spark.createDataFrame([(i, "P", "d") + (None,) * 8 for i in ids], ", ".join(
        f"{c} string" for c in ["id", "prname", "date", "numconf", "numdeaths", "numtested", "numrecover",
                                "numtoday", "numdeathstoday", "numtestedtoday", "numrecoveredtoday"]))


REQUEST_SCHEMA = "request_id bigint, sent_at timestamp, method string, path string, item_id string, body string"


def test_absent_keys_count_zero_and_change_nothing(spark):
    store = store_df(spark, ["a", "b"])
    reqs = spark.createDataFrame([(1, dt.datetime(2020, 1, 1), "GET", "/items/zz", "zz", None),
                                  (2, dt.datetime(2020, 1, 1), "GET", "/items/a", "a", None),
                                  (3, dt.datetime(2020, 1, 1), "DELETE", "/items/zz", "zz", None),
                                  (4, dt.datetime(2020, 1, 1), "GET", "/items/", "", None)], REQUEST_SCHEMA)
    env = {r.request_id: (r.Count, r.Items, r.ScannedCount) for r in items.lookup_envelope(store, reqs).collect()}
    assert env[1] == (0, "[]", 0) and env[4] == (0, "[]", 0)
    assert env[2] == (1, '[{"id":{"S":"a"},"prname":{"S":"P"},"date":{"S":"d"}}]', 1)
    assert sorted(r.id for r in items.delete_by_key(store, reqs).collect()) == ["a", "b"]
    assert [r.request_id for r in items.lookup_by_key(store, reqs).collect()] == [2]


def test_typed_items_round_trip(spark):
    store = store_df(spark, ["a", "b"]).withColumn("numconf", F.lit("Ö 5"))
    typed = items.items_to_typed_json(store)
    back = typed.select("id", F.from_json("item", TYPED_ITEM_SCHEMA).alias("m"))
    for r in back.collect():
        assert r.m["id"]["S"] == r.id and r.m["numconf"]["S"] == "Ö 5" and "numtested" not in r.m


def test_puts_replace_whole_items_and_upsert_is_idempotent(spark):
    # Made-up put bodies: a good one, one without id, one with a numeric id, a retry of the first.
    reqs = spark.createDataFrame(
        [(1, dt.datetime(2020, 1, 1), "PUT", "/items", None, '{"id": "a", "prname": "Q", "numconf": 7}'),
         (2, dt.datetime(2020, 1, 2), "PUT", "/items", None, '{"prname": "Q"}'),
         (3, dt.datetime(2020, 1, 2), "PUT", "/items", None, '{"id": 5, "prname": "Q"}'),
         (4, dt.datetime(2020, 1, 3), "PUT", "/items", None, '{"id": "a", "prname": "Q", "numconf": 7}'),
         (5, dt.datetime(2020, 1, 3), "PUT", "/items", None, '{"id": "c", "prname": "R"')], REQUEST_SCHEMA)
    state, rejected = items.put_items(store_df(spark, ["a", "b"]), reqs)
    rows = {r.id: r for r in state.collect()}
    assert set(rows) == {"a", "b"} and rows["a"].numconf == "7" and rows["a"].date is None
    assert sorted(r.request_id for r in rejected.collect()) == [2, 3, 5]
    again, _ = items.put_items(state, reqs)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, state.collect()))


def test_replay_orders_lines_before_requests_and_deletes_win_last(spark):
    files = spark.createDataFrame([upload_file("incoming/a.csv", dt.datetime(2020, 1, 2),
                                               "a,P,d,1,,,,,,,\nb,P,d,1,,,,,,,\n")],
                                  "path string, arrived_at timestamp, size bigint, body binary")
    reqs = spark.createDataFrame(
        [(1, dt.datetime(2020, 1, 1), "DELETE", "/items/a", "a", None),
         (2, dt.datetime(2020, 1, 2), "PUT", "/items", None, '{"id": "b", "numconf": "9"}'),
         (3, dt.datetime(2020, 1, 3), "DELETE", "/items/b", "b", None),
         (4, dt.datetime(2020, 1, 4), "PUT", "/items", None, '{"id": "c", "numconf": "3"}')], REQUEST_SCHEMA)
    state, _ = items.replay(files, reqs)
    assert {r.id: r.numconf for r in state.collect()} == {"a": "1", "c": "3"}


def test_newest_per_key_with_one_hot_key(spark):
    rows = [("hot", i, f"v{i}") for i in range(3000)] + [("cold", 1, "only")]
    df = spark.createDataFrame(rows, "k string, seq int, v string").repartition(8)
    got = {r.k: r.v for r in keyed.newest_per_key(df, "k", ["seq"], ["k", "v"]).collect()}
    assert got == {"hot": "v2999", "cold": "only"}


def test_snapshot_failed_write_leaves_previous_state(spark, tmp_root):
    store = SnapshotTable(spark, fresh(tmp_root, "snap"))
    store.publish(spark.createDataFrame([(1,)], "x int"))
    bad = spark.createDataFrame([(0,)], "x int").select(F.raise_error(F.lit("boom")).cast("int").alias("x"))
    with pytest.raises(Exception):
        store.publish(bad)
    assert [r.x for r in store.read().collect()] == [1]
    store.publish(spark.createDataFrame([(2,)], "x int"))
    assert [r.x for r in store.read().collect()] == [2] and len(store.versions()) == 2
    replayed = store.publish(spark.createDataFrame([(3,)], "x int"), version=store.latest_version())
    assert [r.x for r in replayed.collect()] == [2] and len(store.versions()) == 2


def test_publish_twice_gives_the_same_rows(spark, tmp_root):
    report = spark.createDataFrame([("2020-03-08", "Arvenia", "Ostmark", 1.0, 2.0, 3, "4", 5)],
                                   "Date string, Country string, Province string, Latitude double, Longitude double, "
                                   "Confirmed bigint, Recovered string, Deaths bigint")
    path = fresh(tmp_root, "published")
    first = [tuple(r) for r in reconcile.publish_report_table(spark, report, "report_test", path).collect()]
    second = [tuple(r) for r in reconcile.publish_report_table(spark, report, "report_test", path).collect()]
    assert first == second == [("2020-03-08", "Arvenia", "Ostmark", 1.0, 2.0, 3, 4, 5)]


def test_upload_stream_restart_and_replay_add_nothing(spark, tmp_root):
    folder, root = fresh(tmp_root, "incoming"), fresh(tmp_root, "upsert")
    os.makedirs(folder)
    with open(os.path.join(folder, "batch-1.csv"), "w") as f:
        f.write("a,P,d,1,,,,,,,\nb,P,d,1,,,,,,,\n")
    with open(os.path.join(folder, "batch-1.csv.tmp"), "w") as f:
        f.write("z,P,d,1,,,,,,,\n")
    first = uploads.file_upsert(uploads.upload_folder_source(spark, folder), root)
    assert sorted(r.id for r in first.collect()) == ["a", "b"]
    again = uploads.file_upsert(uploads.upload_folder_source(spark, folder), root)
    assert sorted((r.id, r.numconf) for r in again.collect()) == [("a", "1"), ("b", "1")]
    later = os.path.join(folder, "batch-2.csv")
    with open(later, "w") as f:
        f.write("a,P,d,2,,,,,,,\n")
    os.utime(later, (os.path.getmtime(later) + 60, os.path.getmtime(later) + 60))
    third = uploads.file_upsert(uploads.upload_folder_source(spark, folder), root)
    assert sorted((r.id, r.numconf) for r in third.collect()) == [("a", "2"), ("b", "1")]
    store = SnapshotTable(spark, f"{root}/store")
    assert len(store.versions()) == 2


def test_report_plan_has_one_sort_pushed_filters_and_no_python(spark):
    root = os.environ["TEST_DATA_DIR"] + "/sf0.01"
    paths = f"{root}/region_reports.parquet", f"{root}/world_reports.parquet"
    plan = reconcile.sorted_report(spark, *paths, "parquet")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1 or "TakeOrderedAndProject" in plan
    assert "PushedFilters: [IsNotNull(country_region), EqualTo(country_region,Arvenia)" in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    # The job returns what it wrote; it does not join the feeds again.
    returned = reconcile.reconcile_feeds(spark, *paths, fresh("/tmp", "plan"), "parquet")
    assert "Join" not in returned._jdf.queryExecution().executedPlan().toString()


def test_written_report_files_keep_the_sort_order(spark, tmp_root):
    import csv as pycsv
    import glob

    root = os.environ["TEST_DATA_DIR"] + "/sf0.01"
    out = fresh(tmp_root, "sorted")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        reconcile.reconcile_feeds(spark, f"{root}/region_reports.parquet", f"{root}/world_reports.parquet", out,
                                  "parquet")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    folder = reconcile.report_output(spark, out).folder()
    parts = sorted(glob.glob(f"{folder}/part-*.csv"))
    assert len(parts) > 1
    keys = []
    for part in parts:
        with open(part, newline="", encoding="utf-8") as f:
            for row in pycsv.reader(f):
                keys.append((row[2], row[0] or "", int(row[5])))
    assert keys == sorted(keys)
    assert len(keys) == reconcile.report(spark, root).count()


def test_merge_newest_keeps_the_greater_order_and_is_idempotent(spark):
    prior = spark.createDataFrame([("a", 1, "old"), ("b", 5, "old"), ("c", 2, "old")], "k string, seq int, v string")
    changes = spark.createDataFrame([("a", 2, "new"), ("b", 4, "new"), ("d", 1, "new"), ("c", 2, "tie")],
                                    "k string, seq int, v string")
    merged = keyed.merge_newest(prior, changes, "k", ["seq"])
    assert sorted(map(tuple, merged.collect())) == [("a", 2, "new"), ("b", 5, "old"), ("c", 2, "old"),
                                                    ("d", 1, "new")]
    again = keyed.merge_newest(merged, changes, "k", ["seq"])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))
    least = keyed.merge_newest(prior, changes, "k", ["seq"], pick_max=False)
    assert sorted(map(tuple, least.collect())) == [("a", 1, "old"), ("b", 4, "new"), ("c", 2, "old"),
                                                   ("d", 1, "new")]
