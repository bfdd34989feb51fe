"""Column functions against plain-Python versions on generated inputs (one Spark job per batch)."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from casewise.functions.dates import strict_day
from casewise.functions.numbers import digits_to, finite_decimal, whole_number
from casewise.functions.records import TYPED_ITEM_SCHEMA, message_columns, split_line, typed_item_json
from casewise.operators import keyed

DATE_TEXT = st.one_of(
    st.dates(min_value=dt.date(1, 1, 1), max_value=dt.date(9999, 12, 31)).map(lambda d: d.strftime("%d-%m-%Y")),
    st.tuples(st.integers(0, 39), st.integers(0, 19), st.integers(0, 9999)).map(lambda t: f"{t[0]:02d}-{t[1]:02d}-{t[2]:04d}"),
    st.tuples(st.integers(0, 39), st.integers(0, 19), st.integers(0, 9999)).map(lambda t: f"{t[0]}-{t[1]}-{t[2]}"),
    st.text(alphabet="0123456789- /", max_size=12),
)


def python_day(text):
    """ISO text of the day, proleptic Gregorian calendar (year 0000 included), or None."""
    if text is None or not re.fullmatch(r"[0-9]{2}-[0-9]{2}-[0-9]{4}", text):
        return None
    d, m, y = int(text[:2]), int(text[3:5]), int(text[6:])
    leap = y % 4 == 0 and (y % 100 != 0 or y % 400 == 0)
    days = [31, 29 if leap else 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31]
    if not (1 <= m <= 12 and 1 <= d <= days[m - 1]):
        return None
    return f"{y:04d}-{m:02d}-{d:02d}"


@settings(max_examples=5, deadline=None)
@given(st.lists(DATE_TEXT, min_size=50, max_size=200))
def test_strict_day_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(F.date_format(strict_day("t"), "yyyy-MM-dd").alias("d")).collect()]
    assert got == [python_day(t) for t in texts]


NUMBER_TEXT = st.one_of(
    st.integers(-(2**70), 2**70).map(str),
    st.floats(allow_nan=True, allow_infinity=True).map(repr),
    st.text(alphabet="0123456789-+.eE aN/", max_size=10),
)


def python_whole(text):
    if text is None or not re.fullmatch(r"-?[0-9]+", text):
        return None
    v = int(text)
    return v if -(2**63) <= v < 2**63 else None


def python_decimal(text):
    if text is None or not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return None
    v = float(text)
    return v if math.isfinite(v) else None


@settings(max_examples=5, deadline=None)
@given(st.lists(NUMBER_TEXT, min_size=50, max_size=200))
def test_number_readers_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(whole_number("t").alias("w"), digits_to("t").alias("d"), finite_decimal("t").alias("f")).collect()
    for t, r in zip(texts, rows):
        assert r.w == python_whole(t)
        assert r.d == (python_whole(t) if re.fullmatch(r"[0-9]+", t) else None)
        expected = python_decimal(t)
        assert (r.f is None and expected is None) or math.isclose(r.f, expected, rel_tol=1e-15)


FIELD = st.text(alphabet=st.characters(blacklist_categories=["Cs"], blacklist_characters=",\n"), max_size=6)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(FIELD, min_size=0, max_size=14), min_size=20, max_size=80))
def test_split_line_matches_python(spark, lines):
    names = [f"f{i}" for i in range(11)]
    texts = [",".join(parts) for parts in lines]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(*split_line("t", names)).collect()
    for t, r in zip(texts, rows):
        parts = t.split(",")
        assert list(r) == [(parts[i] or None) if i < len(parts) else None for i in range(11)]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.text(min_size=1, max_size=8), st.one_of(st.none(), st.text(max_size=8))),
                min_size=10, max_size=60))
def test_typed_items_round_trip_and_match_python(spark, rows):
    # Made-up ids and names, including quotes, backslashes and non-ASCII letters.
    df = spark.createDataFrame(rows, "id string, prname string")
    out = df.select("id", "prname", typed_item_json(["id", "prname"]).alias("j")).collect()
    for r in out:
        expected = {"id": {"S": r.id}}
        if r.prname is not None:
            expected["prname"] = {"S": r.prname}
        assert json.loads(r.j) == expected
        if not any(ord(ch) < 32 for ch in r.id + (r.prname or "")):
            assert r.j == json.dumps(expected, ensure_ascii=False, separators=(",", ":"))
    back = df.select(F.from_json(typed_item_json(["id", "prname"]), TYPED_ITEM_SCHEMA).alias("m")).collect()
    assert [(m.m["id"]["S"], m.m["prname"]["S"] if "prname" in m.m else None) for m in back] == rows


JSON_VALUE = st.one_of(st.none(), st.booleans(), st.integers(-(2**40), 2**40), st.floats(allow_nan=False,
                       allow_infinity=False), st.text(max_size=6), st.lists(st.integers(), max_size=2))


def python_message(text):
    try:
        obj = json.loads(text)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return [None] * 6
    out = []
    for name in ["Date", "Province"]:
        v = obj.get(name)
        out.append(v if isinstance(v, str) else None)
    for name in ["Confirmed", "Recovered", "Deaths", "NumberToday"]:
        v = obj.get(name)
        ok = isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31
        out.append(v if ok else None)
    return out


@settings(max_examples=5, deadline=None)
@given(st.lists(st.dictionaries(st.sampled_from(["Date", "Province", "Confirmed", "Recovered", "Deaths",
                                                 "NumberToday", "x"]), JSON_VALUE), min_size=20, max_size=80))
def test_message_fields_match_python(spark, objects):
    texts = [json.dumps(o) for o in objects] + ["[1]", "5", '{"Date": "x"', ""]
    df = spark.createDataFrame([(bytearray(t.encode()),) for t in texts], "value binary")
    rows = df.select(*message_columns("value")).collect()
    for t, r in zip(texts, rows):
        assert list(r) == python_message(t), t


ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.one_of(st.none(), st.integers(0, 5)),
                          st.one_of(st.none(), st.integers(-3, 3))), min_size=1, max_size=60)


def python_latest(rows):
    out = {}
    for k in {r[0] for r in rows}:
        dated = [(d, m) for kk, d, m in rows if kk == k and d is not None and m is not None]
        if not dated:
            out[k] = None
        else:
            last = max(d for d, _ in dated)
            out[k] = max(m for d, m in dated if d == last)
    return out


WRITES = st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "x", "y"]), st.integers(0, 20),
                            st.integers(0, 3), st.text(max_size=3)), min_size=1, max_size=80)


def python_newest(rows):
    best = {}
    for k, a, b, v in rows:
        if k not in best or (a, b, v) > best[k]:
            best[k] = (a, b, v)
    return best


@settings(max_examples=10, deadline=None)
@given(WRITES)
def test_newest_per_key_matches_python(spark, rows):
    df = spark.createDataFrame(rows, "k string, a int, b int, v string").repartition(4)
    got = {r.k: (r.a, r.b, r.v) for r in keyed.newest_per_key(df, "k", ["a", "b", "v"], ["k", "a", "b", "v"]).collect()}
    assert got == python_newest(rows)


@settings(max_examples=10, deadline=None)
@given(WRITES, WRITES)
def test_merge_newest_matches_newest_of_both(spark, first, second):
    prior = keyed.newest_per_key(spark.createDataFrame(first, "k string, a int, b int, v string"), "k",
                                 ["a", "b", "v"], ["k", "a", "b", "v"])
    changes = keyed.newest_per_key(spark.createDataFrame(second, "k string, a int, b int, v string"), "k",
                                   ["a", "b", "v"], ["k", "a", "b", "v"])
    merged = keyed.merge_newest(prior, changes, "k", ["a", "b", "v"])
    got = {r.k: (r.a, r.b, r.v) for r in merged.collect()}
    assert merged.count() == len(got)
    assert got == python_newest(first + second)


ISO_TEXT = st.one_of(
    st.tuples(st.integers(0, 9999), st.integers(0, 19), st.integers(0, 39)).map(lambda t: f"{t[0]:04d}-{t[1]:02d}-{t[2]:02d}"),
    st.tuples(st.integers(0, 99), st.integers(1, 12), st.integers(1, 31)).map(lambda t: f"{t[1]}/{t[2]}/{t[0]:02d}"),
    st.text(alphabet="0123456789-/ T:", max_size=14),
)


def python_iso(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    return python_day(f"{text[8:10]}-{text[5:7]}-{text[0:4]}")


@settings(max_examples=5, deadline=None)
@given(st.lists(ISO_TEXT, min_size=50, max_size=200))
def test_strict_iso_day_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(F.date_format(strict_day("t", "yyyy-MM-dd"), "yyyy-MM-dd").alias("d")).collect()]
    assert got == [python_iso(t) for t in texts]
