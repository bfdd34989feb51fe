"""Input that almost reads: all of it is made up to look like real values."""

from __future__ import annotations

import pytest

from casewise.functions.dates import strict_day
from casewise.functions.numbers import digits_to, finite_decimal, whole_number
from casewise.functions.records import json_object, json_scalar_texts, message_columns
from casewise.plans.items import put_requests
from casewise.sources.uploads import file_lines


@pytest.mark.parametrize("ending", ["\n", "\r", "\r\n", "\u2028", "\u0085", " "])
def test_values_with_a_line_ending_do_not_read(spark, ending):
    row = spark.createDataFrame([("08-03-2020" + ending, "153" + ending)], "day string, n string")
    assert tuple(row.select(strict_day("day"), digits_to("n"), whole_number("n"), finite_decimal("n")).first()) == (None,) * 4


def test_one_carriage_return_is_removed(spark):
    files = spark.createDataFrame([("a.csv", None, bytearray(b"x\r\r\ny\r"))], "path string, arrived_at timestamp, body binary")
    assert [r.line for r in file_lines(files).orderBy("line_no").collect()] == ["x\r", "y"]


def test_only_one_json_object_is_accepted(spark):
    bad = ['{"Date":"a"} junk', '{"Date":"a"}{"Date":"b"}', '{"Date":"a"}, {"Date":"b"}', "{'Date':'a'}", '{"Date":NaN}', "[]",
           '"x"', "", "1", "null", '{"Date":"a"}, "w":{}', '{"Date":"a"}],[{"Date":"b"}', '[{"Date":"a"}]', None]
    good = ['{"Date":"a"}', ' {"Date": "a", "x": {"y": [1]}} \n']
    table = spark.createDataFrame([(t,) for t in bad + good], "t string")
    found = table.select(json_object("t", ["Date"]).isNotNull(), message_columns("t")[0].isNotNull()).collect()
    assert [tuple(r) for r in found] == [(False, False)] * len(bad) + [(True, True)] * len(good)


def test_numbers_keep_their_spelling(spark):
    texts = {'{"n":12.0}': "12.0", '{"n": 1.50}': "1.50", '{"n":1e3}': "1e3", '{"n":12345678901234567890}': "12345678901234567890",
             '{"n":1.5,"x":{"n":1.50}}': "1.5", '{"n":7,"n":8.0}': "8.0", '{"s":"\\"n\\":5, 6","n":-0.0}': "-0.0",
             '{"n":"1.50"}': "1.50", '{"m":{"n":2},"n":3}': "3", '{"n":null}': None, '{"n":[1]}': None}
    table = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in table.select(json_scalar_texts("t", ["n"])["n"]).collect()] == list(texts.values())


def test_the_last_of_repeated_fields_counts(spark):
    texts = {'{"x":{"a":1,"a":2},"Date":"b"}': ("b", None), '{"Date":"a","Confirmed":1,"Confirmed":2}': ("a", 2),
             '{"Date":"a","Date":5,"Confirmed":3}': (None, 3), '{"Date":{"a":1,"a":2},"Confirmed":4}': (None, 4),
             '{"Date":"a","Confirmed":153.0}': ("a", None), '{"Confirmed":1e2,"Date":"a"}': ("a", None), '{"Confirmed":2147483648}': (None, None)}
    columns = message_columns("t")
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(columns[0], columns[2]).collect()
    assert [tuple(r) for r in found] == list(texts.values())


def test_a_put_that_repeats_a_field_is_accepted(spark):
    rows = [(1, None, "PUT", '{"id":"b","numconf":7,"numconf":8}'), (2, None, "PUT", '{"id":"a","numconf":1.5,"x":{"numconf":1.50}}')]
    accepted, rejected = put_requests(spark.createDataFrame(rows, "request_id long, sent_at timestamp, method string, body string"))
    assert {r.id: r.numconf for r in accepted.collect()} == {"a": "1.5", "b": "8"} and rejected.count() == 0
