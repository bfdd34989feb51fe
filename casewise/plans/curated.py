"""The curated table of daily cases, and what analysts derive from it: weekly trends and a forecast.

The curated table has one row per region and day with both feeds' figures side by side. Each
feed is first reduced to its keys, with partial sums per task, so the join meets one row per
region and day on either side, whatever is repeated in the feeds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewise import session
from casewise.functions.dates import any_day, sql_any_day
from casewise.plans.reconcile import HOME, NATIONAL_EXCLUDED
from casewise.sources import feeds

CURATED_COLUMNS = ["day", "Province", "Confirmed", "Deaths", "NumberToday", "GlobalConfirmed", "GlobalDeaths"]

LAST_TRAINING_DAY = dt.date(2021, 2, 14)
HORIZON_DAYS = 14
#: A region's forecast is fitted to so many days, and to its level alone when fewer than ``LEAST_DAYS`` have a row.
TRAINING_DAYS = 28
LEAST_DAYS = 10


def region_key(name: str | Column) -> Column:
    """A region's name as the feeds are matched by: without outer spaces, in lower case."""
    return F.lower(F.trim(name))


def curate_daily_cases(national: DataFrame, world: DataFrame, excluded: list[str] = NATIONAL_EXCLUDED,
                       country: str = HOME) -> tuple[DataFrame, DataFrame]:
    """The curated rows (see ``CURATED_COLUMNS``), and the national rows set aside with a ``reason``.

    Each national figure is the largest reported for the region and day, taken by itself, and so is
    each figure of the global feed's rows for the same day and name; these are NULL without such a row.
    """
    read = national.where(~F.col("prname").isin(excluded)).withColumn("day", any_day("date"))
    aside = read.where(F.col("day").isNull()).drop("day").withColumn(
        "reason", F.when(F.col("date").isNull(), "no date").when(F.trim("date") == "", "empty date").otherwise("not a date that can be read"))
    regions = read.where(F.col("day").isNotNull()).groupBy("day", F.col("prname").alias("Province")).agg(
        F.max("numconf").alias("Confirmed"), F.max("numdeaths").alias("Deaths"), F.max("numtoday").alias("NumberToday"))
    lines = (world.where(F.col("country_region") == country)
             .groupBy(any_day("date").alias("global_day"), region_key("province_state").alias("key"))
             .agg(F.max("confirmed").alias("GlobalConfirmed"), F.max("deaths").alias("GlobalDeaths")))
    matches = (F.col("day") == F.col("global_day")) & (region_key("Province") == F.col("key"))
    return regions.join(lines, matches, "left").select(CURATED_COLUMNS), aside


def weekly_trend(curated: DataFrame) -> DataFrame:
    """Per region and day, the new cases of the seven days up to it, those of the seven days before, and their ratio.

    Days are counted on the calendar, with or without a row. ``cases_before`` is NULL when none of its
    days has a row; ``growth`` is NULL unless ``cases_before`` is positive.
    """
    days = Window.partitionBy("Province").orderBy(F.unix_date("day"))
    cases, before = F.sum("NumberToday").over(days.rangeBetween(-6, 0)), F.sum("NumberToday").over(days.rangeBetween(-13, -7))
    sums = curated.select("day", "Province", cases.alias("cases_7d"), before.alias("cases_before"))
    return sums.withColumn("growth", F.when(F.col("cases_before") > 0, F.col("cases_7d") / F.col("cases_before")))


def _fitted_curves(curated: DataFrame, last_day: dt.date) -> DataFrame:
    """Per region reporting in the last week, the curve ``level + slope * t + bend * t * t`` of its log daily cases.

    ``t`` counts weeks after ``last_day``. Least squares need only sums over a region's days, which
    tasks combine before the shuffle. Days weigh as much as they have cases, since small counts are noisy. Waves bend
    downwards; where the days bend upwards a straight line is fitted.
    """
    age = F.datediff(F.lit(last_day), F.col("day"))
    cases = F.greatest(F.col("NumberToday"), F.lit(0)).cast("double")
    t, log, weight = -age / 7.0, F.log(cases + 0.5), cases + 1
    sums = [F.sum(weight * F.pow(t, F.lit(k))).alias(f"s{k}") for k in range(5)]
    sums += [F.sum(weight * log * F.pow(t, F.lit(k))).alias(f"r{k}") for k in range(3)]
    totals = (curated.where(age.between(0, TRAINING_DAYS - 1)).groupBy("Province")
              .agg(*sums, F.count("NumberToday").alias("days"), F.max(cases).alias("most"), F.min(age).alias("newest")).where("newest < 7"))
    s0, s1, s2, s3, s4, r0, r1, r2 = (F.col(c) for c in ("s0", "s1", "s2", "s3", "s4", "r0", "r1", "r2"))

    def determinant(a, b, c, d, e, f, g, h, i) -> Column:
        return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)

    whole = determinant(s0, s1, s2, s1, s2, s3, s2, s3, s4)
    bend = F.try_divide(determinant(s0, s1, r0, s1, s2, r1, s2, s3, r2), whole)
    bent = totals.withColumn("bend", F.when(F.col("days") >= LEAST_DAYS, F.least(F.coalesce(bend, F.lit(0.0)), F.lit(0.0))).otherwise(0.0))
    # With the bend known, the other two terms are a straight line through what it leaves.
    q0, q1 = r0 - F.col("bend") * s2, r1 - F.col("bend") * s3
    slope = F.when(F.col("days") >= LEAST_DAYS, F.coalesce(F.try_divide(s0 * q1 - s1 * q0, s0 * s2 - s1 * s1), F.lit(0.0))).otherwise(0.0)
    sloped = bent.withColumn("slope", slope)
    return sloped.select("Province", F.try_divide(q0 - F.col("slope") * s1, s0).alias("level"), "slope", "bend", "most")


def forecast_new_cases(curated: DataFrame, last_day: dt.date = LAST_TRAINING_DAY, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Expected new cases on each of the ``horizon`` days after ``last_day``, beside those then reported.

    Every region with a row in the week up to ``last_day`` is forecast from its own last weeks.
    ``predicted`` is never negative and at most twice the most cases of a day in those weeks; ``actual`` is NULL without a row.
    """
    ahead = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("ahead")
    t = F.col("ahead") / 7.0
    curve = F.col("level") + F.col("slope") * t + F.col("bend") * t * t
    expected = F.exp(F.least(curve, F.log(2 * F.col("most") + 1))) - 0.5
    predicted = F.when(expected > 0, F.nanvl(expected, F.lit(0.0))).otherwise(0.0)
    forecast = (_fitted_curves(curated, last_day).select("*", ahead)
                .select("Province", F.date_add(F.lit(last_day), F.col("ahead")).alias("day"), predicted.alias("predicted")))
    reported = curated.where(F.datediff("day", F.lit(last_day)).between(1, horizon)).select("Province", "day", F.col("NumberToday").alias("actual"))
    return forecast.join(reported, ["Province", "day"], "left").select("Province", "day", "predicted", "actual")


def curated(spark: SparkSession, folder: str) -> DataFrame:
    return curate_daily_cases(feeds.national(spark, folder), feeds.world(spark, folder))[0]


def curate_daily_cases_query(spark: SparkSession, folder: str) -> DataFrame:
    """Curate the stored feeds; national rows without a readable date are written to the run's ``set_aside`` folder."""
    rows, aside = curate_daily_cases(feeds.national(spark, folder), feeds.world(spark, folder))
    aside.write.mode("errorifexists").parquet(f"{session.run_folder(spark, 'curate_daily_cases')}/set_aside")
    return rows


def weekly_trend_query(spark: SparkSession, folder: str) -> DataFrame:
    return weekly_trend(curated(spark, folder))


def forecast_new_cases_query(spark: SparkSession, folder: str) -> DataFrame:
    return forecast_new_cases(curated(spark, folder))


# Reference statements (DuckDB, over the stored tables as views).

CURATE_DAILY_CASES_SQL = f"""
SELECT n.day, n.Province, n.Confirmed, n.Deaths, n.NumberToday, g.confirmed AS GlobalConfirmed, g.deaths AS GlobalDeaths
FROM (SELECT {sql_any_day('date')} AS day, prname AS Province, max(numconf) AS Confirmed, max(numdeaths) AS Deaths,
             max(numtoday) AS NumberToday
      FROM region_reports WHERE prname NOT IN ({", ".join(f"'{name}'" for name in NATIONAL_EXCLUDED)}) GROUP BY ALL) n
LEFT JOIN (SELECT {sql_any_day('date')} AS day, lower(trim(province_state, ' ')) AS province, max(confirmed) AS confirmed,
                  max(deaths) AS deaths
           FROM world_reports WHERE country_region = '{HOME}' GROUP BY ALL) g
  ON n.day = g.day AND lower(trim(n.Province, ' ')) = g.province
WHERE n.day IS NOT NULL"""

WEEKLY_TREND_SQL = f"""
WITH c AS ({CURATE_DAILY_CASES_SQL}),
sums AS (
  SELECT a.day, a.Province, CAST(sum(b.NumberToday) FILTER (a.day - b.day BETWEEN 0 AND 6) AS BIGINT) AS cases_7d,
         CAST(sum(b.NumberToday) FILTER (a.day - b.day BETWEEN 7 AND 13) AS BIGINT) AS cases_before
  FROM c a JOIN c b ON a.Province = b.Province AND a.day - b.day BETWEEN 0 AND 13 GROUP BY a.day, a.Province)
SELECT *, CASE WHEN cases_before > 0 THEN cases_7d / cases_before END AS growth FROM sums"""
