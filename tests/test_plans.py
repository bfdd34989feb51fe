"""Physical plans keep the properties that matter on large inputs."""

from __future__ import annotations

import pytest

from casewise.plans import analysis, dashboard, items, quality, reconcile
from casewise.sources import feeds
from tests.conftest import data_root


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def folder() -> str:
    return f"{data_root()}/sf0.01"


def test_report_scans_read_only_needed_columns_with_pushed_filters(spark):
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = plan_of(reconcile.report(spark, folder()))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)
    assert "ReadSchema: struct<prname:string,date:string,numconf:bigint>" in plan
    assert "Not(In(prname, [Arvenia,Repatriated travellers]))" in plan
    assert "EqualTo(country_region,Arvenia)" in plan and "IsNotNull(province_state)" in plan
    assert "ReadSchema: struct<date:string,country_region:string,province_state:string,lat:double,long:double," \
           "recovered:string,deaths:bigint>" in plan


def test_latest_values_use_hash_aggregates_only(spark):
    for df in [dashboard.map_points_query(spark, folder()), dashboard.confirmed_by_country_query(spark, folder())]:
        plan = plan_of(df)
        assert "SortAggregate" not in plan and "HashAggregate" in plan
        assert "Window" not in plan


def test_rows_at_max_broadcasts_one_row_and_uses_no_window(spark):
    plan = plan_of(analysis.days_at_max_query(spark, folder()))
    assert "BroadcastExchange" in plan and "Window" not in plan
    assert "max(numtoday" in plan


def test_quality_report_reads_each_feed_in_one_linear_plan(spark):
    plan = plan_of(quality.feed_quality_report_query(spark, folder()))
    assert plan.count("FileScan parquet") == 3
    # Rows are told apart by a hash: columns that are no key are not shuffled.
    assert not [line for line in plan.splitlines() if "Exchange" in line and ("numtested" in line or "recovered" in line)]


def test_quality_report_tells_rows_apart_by_where_they_are_null(spark):
    region = {"prname": "North", "date": "01-03-2020"}
    national = [region | {"numtested": 3}, region | {"numrecover": 3}, region | {"numrecover": 3}, {"prname": None, "date": "1-3-2020"}]
    home = {"country_region": analysis.HOME, "province_state": "North", "date": "2020-03-01"}
    world = [home | {"lat": 1.0}, home | {"long": 1.0}, {"country_region": None, "date": "x"}, {"country_region": "B", "date": None},
             {"country_region": "B", "date": "2020-03-01"}, {"country_region": "B", "date": "2020-03-01"}]
    frames = [spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)
              for rows, schema in ((national, feeds.NATIONAL_SCHEMA), (world, feeds.GLOBAL_SCHEMA))]
    found = {(r.feed, r.check): r.n for r in quality.feed_quality_report(*frames).collect()}
    checks = ["rows", "repeated_rows", "bad_date", "repeated_keys"]
    assert [found["national", c] for c in [*checks, "unmatched_keys"]] == [4, 1, 1, 1, 0]
    assert [found["global", c] for c in checks] == [6, 1, 2, 1]


BATCH_QUERIES = [
    analysis.region_history_desc_query, analysis.check_world_primary_key_query,
    analysis.check_national_foreign_key_query, analysis.join_daily_measures_query, analysis.region_series_query,
    analysis.top_days_by_cases_query, analysis.cases_by_region_query, dashboard.map_points_query,
    dashboard.confirmed_by_day_query, dashboard.confirmed_to_date_query, quality.rollup_consistency_query,
     items.lookup_envelope_query,
    items.items_to_typed_json_query, items.lookup_by_key_query, items.upload_rejects_query, items.put_rejects_query,
]


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=lambda q: q.__name__)
def test_no_python_evaluation(spark, query):
    plan = plan_of(query(spark, folder()))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_newest_item_per_id_aggregates_partially_before_the_shuffle(spark):
    store, _ = items.upload_store(spark.read.parquet(f"{folder()}/upload_files.parquet"))
    plan = plan_of(store)
    assert "partial_max_by" in plan
