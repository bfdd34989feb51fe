"""Hot spots for the dashboard map: each region's recent cases together with those of the regions near it."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.plans.curated import CURATE_DAILY_CASES_SQL, curated
from casewise.plans.dashboard import MAP_POINTS_SQL, map_points_query

EARTH_KM = 6371.0
NEAR_KM = 500.0
LAST_DAY = dt.date(2021, 1, 24)


def near_pairs(points: DataFrame, km: float) -> DataFrame:
    """(Province, near): every ordered pair of different regions at most ``km`` apart along the earth's surface.

    Regions are put into cubes in space, as wide as the straight line between points ``km`` apart. A region's
    neighbours lie in its own cube or one that touches it, so the join is by cube. Since cubes know no
    longitude, poles and the 180th meridian need no care.
    """
    half = math.sin(min(km / (2 * EARTH_KM), math.pi / 2))
    side = max(2 * EARTH_KM * half * 1.000001, 1.0)
    lat, lon = F.radians("Latitude"), F.radians("Longitude")
    place = points.select("Province", lat.alias("lat"), lon.alias("lon"), *(F.floor(EARTH_KM * at / side).alias(name) for name, at in (
        ("x", F.cos(lat) * F.cos(lon)), ("y", F.cos(lat) * F.sin(lon)), ("z", F.sin(lat)))))
    around = place
    for name in ("x", "y", "z"):
        around = around.withColumn(name, F.explode(F.array(*(F.col(name) + step for step in (-1, 0, 1)))))
    others = place.select(F.col("Province").alias("near"), F.col("lat").alias("near_lat"), F.col("lon").alias("near_lon"), "x", "y", "z")
    square = lambda angle: F.pow(F.sin(angle / 2), F.lit(2.0))
    apart = (square(F.col("lat") - F.col("near_lat"))
             + F.cos("lat") * F.cos("near_lat") * square(F.col("lon") - F.col("near_lon")))
    return around.join(others, ["x", "y", "z"]).where((F.col("Province") != F.col("near")) & (apart <= half * half)).select("Province", "near")


def cases_around_regions(points: DataFrame, curated: DataFrame, last_day: dt.date = LAST_DAY, km: float = NEAR_KM) -> DataFrame:
    """Per region on the map, the new cases of the seven days up to ``last_day``, its neighbours and all their cases.

    ``points`` has (Province, Latitude, Longitude), one row per region; points that are not on the earth are left
    out. A region without rows in those days has 0 cases, and one without neighbours stands alone.
    """
    age = F.datediff(F.lit(last_day), "day")
    week = curated.where(age.between(0, 6)).groupBy("Province").agg(F.sum("NumberToday").alias("cases"))
    known = (points.where(F.col("Latitude").between(-90, 90) & F.col("Longitude").between(-180, 180))
             .join(week, "Province", "left")
             .select("Province", "Latitude", "Longitude", F.coalesce("cases", F.lit(0)).cast("long").alias("recent_cases")))
    nearby = (near_pairs(known, km).join(known.select(F.col("Province").alias("near"), "recent_cases"), "near")
              .groupBy("Province").agg(F.count("*").alias("neighbours"), F.sum("recent_cases").alias("near_cases")))
    return known.join(nearby, "Province", "left").select(
        "Province", "Latitude", "Longitude", "recent_cases", F.coalesce("neighbours", F.lit(0)).alias("neighbours"),
        (F.col("recent_cases") + F.coalesce("near_cases", F.lit(0))).alias("area_cases"))


def cases_around_regions_query(spark: SparkSession, folder: str) -> DataFrame:
    return cases_around_regions(map_points_query(spark, folder), curated(spark, folder))


# Reference statement (DuckDB, over the stored tables as views).

CASES_AROUND_REGIONS_SQL = f"""
WITH week AS (SELECT Province, sum(NumberToday) AS cases FROM ({CURATE_DAILY_CASES_SQL}) c
              WHERE day BETWEEN DATE '{LAST_DAY}' - 6 AND DATE '{LAST_DAY}' GROUP BY Province),
known AS (SELECT p.Province, Latitude, Longitude, CAST(coalesce(cases, 0) AS BIGINT) AS recent_cases
          FROM ({MAP_POINTS_SQL}) p LEFT JOIN week w ON w.Province = p.Province
          WHERE Latitude BETWEEN -90 AND 90 AND Longitude BETWEEN -180 AND 180),
near AS (SELECT a.Province, count(*) AS neighbours, sum(b.recent_cases) AS cases FROM known a JOIN known b
           ON a.Province <> b.Province AND {2 * EARTH_KM} * asin(least(1, sqrt(
              pow(sin(radians(a.Latitude - b.Latitude) / 2), 2) + cos(radians(a.Latitude)) * cos(radians(b.Latitude))
              * pow(sin(radians(a.Longitude - b.Longitude) / 2), 2)))) <= {NEAR_KM} GROUP BY a.Province)
SELECT k.*, coalesce(n.neighbours, 0) AS neighbours, CAST(k.recent_cases + coalesce(n.cases, 0) AS BIGINT) AS area_cases
FROM known k LEFT JOIN near n ON n.Province = k.Province"""
