"""The curated table, trends, forecasts and in-order answers on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from casewise.functions.dates import any_day
from casewise.functions.records import ITEM_FIELDS
from casewise.plans import curated
from casewise.plans.items import answer_gets_in_order
from casewise.plans.quality import compare_topic_with_feed
from tests.conftest import data_root

NATIONAL = "date string, prname string, numconf long, numdeaths long, numtoday long"
WORLD = "country_region string, province_state string, date string, confirmed long, deaths long"
CURATED = "day date, Province string, NumberToday long"


def test_spellings_of_a_day(spark):
    day = dt.date(2020, 3, 8)
    texts = {"8-3-2020": day, " 08-03-2020 ": day, "2020-3-8": day, "3/8/20": day, "03/08/20": day, "31-04-2020": None, "2/30/20": None,
             "8-3-20": None, "3/8/2020": None, "2020/3/8": None, "8-3/2020": None, "8-3-2020\n": None, "": None, None: None, "29-2-2021": None}
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(any_day("t")).collect()
    assert [r[0] for r in found] == list(texts.values())


def test_curated_rows_take_each_figure_by_itself_and_match_names_loosely(spark):
    national = [("8-3-2020", "Élan", 5, 1, 9), ("2020-03-08", "Élan", 7, 0, 2), ("8-3-2020", "élan ", 1, 1, 1), ("x", "Élan", 1, 1, 1),
                (" ", "Élan", 1, 1, 1), (None, "Élan", 1, 1, 1), ("8-3-2020", "Arvenia", 99, 99, 99)]
    world = [("Arvenia", " ÉLAN", "3/8/20", 6, None), ("Arvenia", "élan", "2020-03-08", None, 3), ("Other", "élan", "2020-03-08", 50, 50)]
    for times in (1, 3):
        rows, aside = curated.curate_daily_cases(spark.createDataFrame(national * times, NATIONAL), spark.createDataFrame(world * times, WORLD))
        day = dt.date(2020, 3, 8)
        assert sorted(map(tuple, rows.collect())) == [(day, "Élan", 7, 1, 9, 6, 3), (day, "élan ", 1, 1, 1, 6, 3)]
        assert aside.count() == 3 * times and {r.reason for r in aside.collect()} == {"no date", "empty date", "not a date that can be read"}


def test_trend_counts_calendar_days(spark):
    rows = [(dt.date(2021, 1, d), name, n) for name, n in (("a", 10), ("b", -1)) for d in (1, 2, 9, 20)]
    found = {(r.Province, r.day.day): (r.cases_7d, r.cases_before, r.growth)
             for r in curated.weekly_trend(spark.createDataFrame(rows, CURATED)).collect()}
    assert found == {("a", 1): (10, None, None), ("a", 2): (20, None, None), ("a", 9): (10, 20, 0.5), ("a", 20): (10, 10, 1.0),
                     ("b", 1): (-1, None, None), ("b", 2): (-2, None, None), ("b", 9): (-1, -2, None), ("b", 20): (-1, -1, None)}


def wave(day: int) -> int:
    return round(500 * np.exp(-((day - 40) / 20) ** 2))


def test_forecast_follows_a_wave_as_least_squares_does(spark):
    start, last = dt.date(2021, 1, 1), dt.date(2021, 2, 19)
    rows = [(start + dt.timedelta(d), "wave", wave(d)) for d in range(64)] + [(last, "new", 7), (start, "gone", 7)]
    rows += [(start + dt.timedelta(d), "odd", n) for d, n in zip(range(30, 50), [None, -5, 0, 2**62] * 5)]
    found = curated.forecast_new_cases(spark.createDataFrame(rows, CURATED), last).toPandas()
    assert set(found.Province) == {"wave", "new", "odd"} and len(found) == 42 and (found.predicted >= 0).all() and np.isfinite(found.predicted).all()
    assert np.allclose(found[found.Province == "new"].predicted, 7)
    ahead = found[found.Province == "wave"].sort_values("day")
    days = np.arange(22, 50)
    cases = np.array([wave(d) for d in days])
    fit = np.polyfit((days - 49) / 7, np.log(cases + 0.5), 2, w=np.sqrt(cases + 1))
    assert np.allclose(ahead.predicted, np.exp(np.polyval(fit, np.arange(1, 15) / 7)) - 0.5)
    assert list(ahead.actual) == [wave(d) for d in range(50, 64)]


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecast_beats_the_last_weeks_mean_and_never_looks_ahead(spark, folder):
    rows = curated.curated(spark, f"{data_root()}/{folder}").cache()
    last = F.lit(curated.LAST_TRAINING_DAY)
    mean = rows.where(F.datediff(last, "day").between(0, 6)).groupBy("Province").agg(F.avg("NumberToday").alias("mean"))
    found = curated.forecast_new_cases(rows)
    ours, flat = found.join(mean, "Province").agg(F.sum(F.abs(F.col("predicted") - F.col("actual"))), F.sum(F.abs(F.col("mean") - F.col("actual")))).first()
    assert ours <= 0.7 * flat
    later = rows.withColumn("NumberToday", F.when(F.col("day") > last, F.lit(3)).otherwise(F.col("NumberToday")))
    keys = ["Province", "day", "predicted"]
    assert curated.forecast_new_cases(later).select(keys).exceptAll(found.select(keys)).isEmpty()


def test_topic_and_feed_agree_when_they_share_a_count(spark):
    national = [("08-03-2020", name, n, 0, 0) for name, n in [("same", 1), ("same", 2), ("feed", 3), ("other", 4), ("unread", None)]]
    topic = [("same", 2), ("same", 9), ("topic", 5), ("other", 6), ("other", None), ("unread", None)]
    records = [(json.dumps({"Date": "08-03-2020", "Province": name, "Confirmed": n}).encode(),) for name, n in topic]
    for times in (1, 2):
        found = compare_topic_with_feed(spark.createDataFrame(national * times, NATIONAL), spark.createDataFrame(records * times, "value binary"))
        assert sorted(tuple(r)[1:] for r in found.collect()) == [
            ("feed", "not on topic", 3, None), ("other", "count differs", 4, 6), ("topic", "not in feed", None, 5), ("unread", "count differs", None, None)]


@pytest.mark.parametrize("span_seconds", [1, 7, 10**6])
def test_gets_are_answered_as_a_plain_replay_answers_them(spark, span_seconds):
    dice, clock = random.Random(span_seconds), dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)
    files, requests, events = [], [], []
    for n in range(60):
        at, name = dice.randrange(30), dice.choice(["hot", "hot", "b"])
        path, lines = f"{dice.randrange(10**6)}.csv", [f"{name},{n}-{k}" + "," * 9 for k in range(2)]
        files.append((path, clock + dt.timedelta(seconds=at), "\n".join(lines).encode()))
        events += [((at, 0, path, k), "put", [name, f"{n}-{k}"] + [None] * 9) for k in range(2)]
    for n in range(200):
        at, method, name = dice.randrange(32), dice.choice(["GET", "GET", "PUT", "DELETE"]), dice.choice(["hot", "hot", "b", "none", "", None])
        body = json.dumps({"id": name, "prname": f"put {n}"}) if method == "PUT" else None
        requests.append((n, clock + dt.timedelta(seconds=at), method, None if method == "PUT" else name, body))
        events.append(((at, 1, "", n), {"GET": "get", "PUT": "put" if name else "skip", "DELETE": "delete"}[method],
                       name if method != "PUT" else [name, f"put {n}"] + [None] * 9))
    store, answers = {}, {}
    for (_, _, _, number), kind, what in sorted(events, key=lambda e: e[0]):
        if kind == "put":
            store[what[0]] = what
        elif kind == "delete":
            store.pop(what, None)
        elif kind == "get":
            answers[number] = (what in store, *store.get(what, [None] * len(ITEM_FIELDS)))
    found = answer_gets_in_order(spark.createDataFrame(files, "path string, arrived_at timestamp, body binary"),
                                 spark.createDataFrame(requests, "request_id long, sent_at timestamp, method string, item_id string, body string"),
                                 span_seconds)
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == answers
