"""Tables behind the case dashboard, built from the reconciled report.

Measures in the report are cumulative, so a region's value "to date" is its latest
value, never a sum over days; a series may fall, so the latest value is not the
maximum. Day totals sum the report rows of that day and fill no gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.functions.dates import ISO, strict_day
from casewise.operators.aggregates import latest_values
from casewise.plans.reconcile import REPORT_SQL, report
from casewise.sources import feeds


def _with_day(report_df: DataFrame) -> DataFrame:
    return report_df if "day" in report_df.columns else report_df.withColumn("day", F.to_date("Date"))


def map_points(report_df: DataFrame) -> DataFrame:
    """Each region's latest coordinates and latest confirmed; regions without coordinates are left out."""
    per_region = latest_values(_with_day(report_df), ["Province"], "day", ["Latitude", "Longitude", "Confirmed"])
    return per_region.where(F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull())


def total_by_day(report_df: DataFrame, measure: str) -> DataFrame:
    """The measure summed over each day's report rows (repeats counted, NULLs ignored)."""
    return (_with_day(report_df).where(F.col("day").isNotNull()).groupBy("day")
            .agg(F.sum(measure).alias(measure)))


def latest_by_region(report_df: DataFrame, measure: str) -> DataFrame:
    """Regions ranked by their latest value of the measure, largest first, NULLs last."""
    return (latest_values(_with_day(report_df), ["Province"], "day", [measure])
            .orderBy(F.col(measure).desc_nulls_last()))


def total_to_date(report_df: DataFrame, measure: str) -> DataFrame:
    """One row: the sum over regions of each region's latest value."""
    per_region = latest_values(_with_day(report_df), ["Province"], "day", [measure])
    return per_region.agg(F.sum(measure).alias(measure))


def confirmed_by_country(world: DataFrame) -> DataFrame:
    """Countries ranked by the sum of their series' latest confirmed counts.

    A series is one (country, province) pair, a NULL province being its own series.
    """
    dated = world.select("country_region", "province_state", strict_day("date", ISO).alias("day"), "confirmed")
    per_series = latest_values(dated, ["country_region", "province_state"], "day", ["confirmed"])
    return (per_series.groupBy(F.col("country_region").alias("country"))
            .agg(F.sum("confirmed").alias("confirmed"), F.count(F.lit(1)).alias("series"))
            .orderBy(F.col("confirmed").desc_nulls_last()))


def map_points_query(spark: SparkSession, folder: str) -> DataFrame:
    return map_points(report(spark, folder, with_day=True))


def confirmed_by_day_query(spark: SparkSession, folder: str) -> DataFrame:
    return total_by_day(report(spark, folder, with_day=True), "Confirmed")


def deaths_by_day_query(spark: SparkSession, folder: str) -> DataFrame:
    return total_by_day(report(spark, folder, with_day=True), "Deaths")


def confirmed_by_region_query(spark: SparkSession, folder: str) -> DataFrame:
    return latest_by_region(report(spark, folder, with_day=True), "Confirmed")


def deaths_by_region_query(spark: SparkSession, folder: str) -> DataFrame:
    return latest_by_region(report(spark, folder, with_day=True), "Deaths")


def confirmed_to_date_query(spark: SparkSession, folder: str) -> DataFrame:
    return total_to_date(report(spark, folder, with_day=True), "Confirmed")


def deaths_to_date_query(spark: SparkSession, folder: str) -> DataFrame:
    return total_to_date(report(spark, folder, with_day=True), "Deaths")


def confirmed_by_country_query(spark: SparkSession, folder: str) -> DataFrame:
    return confirmed_by_country(feeds.world(spark, folder))


# Reference statements (DuckDB) for the dashboard tables, over the report.

def _latest_sql(measure: str) -> str:
    return f"""
SELECT Province, max({measure}) AS {measure} FROM (
  SELECT Province, {measure}, CAST(Date AS DATE) AS day,
         max(CAST(Date AS DATE)) OVER (PARTITION BY Province) AS last_day
  FROM ({REPORT_SQL}) r WHERE Date IS NOT NULL AND {measure} IS NOT NULL) x
WHERE day = last_day GROUP BY Province"""


def _regions_sql(measure: str) -> str:
    return f"""
SELECT p.Province, l.{measure} FROM (SELECT DISTINCT Province FROM ({REPORT_SQL}) r) p
LEFT JOIN ({_latest_sql(measure)}) l ON p.Province = l.Province"""


MAP_POINTS_SQL = f"""
SELECT a.Province, a.Latitude, o.Longitude, c.Confirmed
FROM ({_latest_sql('Latitude')}) a JOIN ({_latest_sql('Longitude')}) o ON a.Province = o.Province
LEFT JOIN ({_latest_sql('Confirmed')}) c ON a.Province = c.Province"""
CONFIRMED_BY_DAY_SQL = f"""
SELECT CAST(Date AS DATE) AS day, CAST(sum(Confirmed) AS BIGINT) AS Confirmed
FROM ({REPORT_SQL}) r WHERE Date IS NOT NULL GROUP BY 1"""
DEATHS_BY_DAY_SQL = f"""
SELECT CAST(Date AS DATE) AS day, CAST(sum(Deaths) AS BIGINT) AS Deaths
FROM ({REPORT_SQL}) r WHERE Date IS NOT NULL GROUP BY 1"""
CONFIRMED_BY_REGION_SQL = _regions_sql("Confirmed") + " ORDER BY 2 DESC NULLS LAST"
DEATHS_BY_REGION_SQL = _regions_sql("Deaths") + " ORDER BY 2 DESC NULLS LAST"
CONFIRMED_TO_DATE_SQL = f"SELECT CAST(sum(Confirmed) AS BIGINT) AS Confirmed FROM ({_regions_sql('Confirmed')}) x"
DEATHS_TO_DATE_SQL = f"SELECT CAST(sum(Deaths) AS BIGINT) AS Deaths FROM ({_regions_sql('Deaths')}) x"
CONFIRMED_BY_COUNTRY_SQL = """
WITH w AS (SELECT country_region, province_state, confirmed,
                  CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day FROM world_reports),
s AS (SELECT DISTINCT country_region, province_state FROM w),
v AS (SELECT country_region, province_state, day, confirmed,
             max(day) OVER (PARTITION BY country_region, province_state) AS last_day
      FROM w WHERE day IS NOT NULL AND confirmed IS NOT NULL),
l AS (SELECT country_region, province_state, max(confirmed) AS latest FROM v WHERE day = last_day GROUP BY 1, 2)
SELECT s.country_region AS country, CAST(sum(l.latest) AS BIGINT) AS confirmed, count(*) AS series
FROM s LEFT JOIN l ON s.country_region = l.country_region
  AND s.province_state IS NOT DISTINCT FROM l.province_state
GROUP BY 1 ORDER BY 2 DESC NULLS LAST"""
