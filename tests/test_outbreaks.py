"""Outbreaks compared between countries, and waves of cases, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from casewise.plans.outbreaks import compare_country_outbreaks, find_waves, measure_reporting_delay

WORLD = "country_region string, province_state string, date string, confirmed long"


def test_provinces_that_skip_a_day_keep_their_count(spark):
    rows = [("A", "x", "1/1/21", 60), ("A", None, "1/1/21", 30), ("A", "x", "1/3/21", 80), ("A", None, "1/4/21", 10), ("A", "x", "1/4/21", None),
            ("A", "x", "never", 900), ("A", "x", "1/3/21", 70), ("B", "x", "1/1/21", 99), ("C", None, "1/1/21", 100)]
    day = lambda d: dt.date(2021, 1, d)
    for times in (1, 2):
        found = compare_country_outbreaks(spark.createDataFrame(rows * times, WORLD)).collect()
        assert sorted(map(tuple, found)) == [("A", day(3), 0, 110, 20), ("A", day(4), 1, 90, -20), ("C", day(1), 0, 100, None)]


def test_waves_end_after_a_long_quiet_time(spark):
    start = dt.date(2021, 1, 1)
    # The week's sum stays at 50 until day 6; the next high day is 14 days later in "near" and 15 in "far".
    rows = [(name, start + dt.timedelta(d), n) for name, second in (("near", 20), ("far", 21))
            for d, n in ((0, 50), (6, 0), (10, -3), (second, 10), (second + 1, 5))]
    rows += [("none", start, 0), ("none", start + dt.timedelta(1), -4)]
    found = {(r.Province, r.wave): ((r.first_day - start).days, (r.last_day - start).days, (r.peak_day - start).days, r.peak_7d, r.cases)
             for r in find_waves(spark.createDataFrame(rows, "Province string, day date, NumberToday long")).collect()}
    assert found == {("near", 1): (0, 21, 0, 50, 62), ("far", 1): (0, 6, 0, 50, 50), ("far", 2): (21, 22, 22, 15, 15)}


def test_counts_complete_with_later_files(spark):
    line = lambda day, count, name="n": f"i,{name},{day},,,,,{count},,,"
    # Files made up for the test: one before its day, a correction after three days, and one after the days followed.
    files = [("a.csv", "2021-01-01 23:59:00", [line("02-01-2021", 5), line("01-01-2021", 1), line("01-01-2021", 2)]),
             ("b.csv", "2021-01-04 00:00:00", [line("01-01-2021", 6), line("31-02-2021", 9), line("01-01-2021", "x")]),
             ("c.csv", "2021-02-04 00:00:00", [line("01-01-2021", 10), line("03-01-2021", 5), line("01-01-2021", -1, "m")]),
             ("c.csv.tmp", "2021-02-05 00:00:00", [line("01-01-2021", 99)])]
    table = spark.createDataFrame([(p, t, bytearray("\r\n".join(b).encode())) for p, t, b in files], "path string, arrived_at string, body binary")
    found = {(r.prname, r.age): (r.reported, r.known, r.final_total, r.completeness)
             for r in measure_reporting_delay(table.withColumn("arrived_at", F.col("arrived_at").cast("timestamp"))).collect()}
    assert len(found) == 28 and found["m", 14] == (0, 0, -1, None)
    assert [found["n", a] for a in (1, 2, 3, 14)] == [(2, 7, 20, 0.35)] * 2 + [(2, 11, 20, 0.55)] * 2
