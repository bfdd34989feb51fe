"""How outbreaks run and how soon their figures can be trusted.

Countries compared from a common starting count, each region's waves, and the delay of uploaded counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewise.functions.dates import any_day, sql_any_day, sql_day_first, strict_day
from casewise.functions.numbers import whole_number
from casewise.plans.curated import CURATE_DAILY_CASES_SQL, WEEKLY_TREND_SQL, curated
from casewise.plans.items import LINE_ORDER, UPLOAD_LINES_SQL
from casewise.sources import feeds
from casewise.sources.uploads import split_upload_files

#: Countries are counted from the day they reach so many confirmed cases.
OUTBREAK_CASES = 100
#: A day belongs to a wave when its week has at least one such part of the region's highest week.
HIGH_PART = 5
#: High days further apart than this belong to different waves.
WAVE_GAP_DAYS = 14
#: Uploaded counts are followed for so many days.
FOLLOWED_DAYS = 14


def compare_country_outbreaks(world: DataFrame, least: int = OUTBREAK_CASES) -> DataFrame:
    """Per country and reporting day from its first with ``least`` confirmed cases on: the total and its growth.

    Each province counts with its newest figure up to the day, so one that skips a day is not missed in
    the total. Instead of filling such gaps, every figure is turned into its change from the province's
    one before; a country's total is the running sum of these. ``new_cases`` is NULL on a country's very first
    reporting day, and negative where counts were corrected downwards. Rows without a count or a readable date take no part.
    """
    series = (world.withColumn("day", any_day("date")).where("day is not null and confirmed is not null")
              .groupBy(F.col("country_region").alias("country"), "province_state", "day").agg(F.max("confirmed").alias("count")))
    before = F.lag("count", 1, 0).over(Window.partitionBy("country", "province_state").orderBy("day"))
    changes = series.withColumn("change", F.col("count") - before).groupBy("country", "day").agg(F.sum("change").alias("change"))
    days = Window.partitionBy("country").orderBy("day")
    totals = changes.select("country", "day", F.sum("change").over(days).alias("confirmed"),
                            F.when(F.row_number().over(days) > 1, F.col("change")).alias("new_cases"))
    first = F.min(F.when(F.col("confirmed") >= least, F.col("day"))).over(Window.partitionBy("country"))
    return (totals.withColumn("first", first).where("day >= first")
            .select("country", "day", F.datediff("day", "first").alias("days_since"), "confirmed", "new_cases"))


def find_waves(curated: DataFrame, part: int = HIGH_PART, gap: int = WAVE_GAP_DAYS) -> DataFrame:
    """Per region and wave, numbered from the oldest: its first and last day, its peak and its cases.

    A day is high when the week up to it has new cases, and at least one ``part``-th of those of the region's highest
    week. High days at most ``gap`` calendar days apart make one wave. ``cases`` counts all days from
    the first to the last, high or not, as the difference of two running totals.
    """
    region = Window.partitionBy("Province")
    days = region.orderBy(F.unix_date("day"))
    weeks = curated.select("Province", "day", F.sum("NumberToday").over(days.rangeBetween(-6, 0)).alias("week"),
                           F.coalesce("NumberToday", F.lit(0)).alias("today"),
                           F.coalesce(F.sum("NumberToday").over(days), F.lit(0)).alias("so_far"))
    high = weeks.withColumn("highest", F.max("week").over(region)).where((F.col("week") > 0) & (F.col("week") * part >= F.col("highest")))
    starts = F.coalesce(F.datediff("day", F.lag("day").over(days)) > gap, F.lit(True)).cast("int")
    return (high.withColumn("starts", starts).withColumn("wave", F.sum("starts").over(days).cast("int"))
            .groupBy("Province", "wave")
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                 F.max_by("day", F.struct("week", -F.unix_date("day"))).alias("peak_day"), F.max("week").alias("peak_7d"),
                 (F.max_by("so_far", "day") - F.min_by(F.col("so_far") - F.col("today"), "day")).alias("cases")))


def measure_reporting_delay(files: DataFrame, ages: int = FOLLOWED_DAYS) -> DataFrame:
    """Per region and age from 1 to ``ages`` days, how much of its final daily counts the uploads had brought by then.

    A count's value at an age is that of its newest line among files that arrived, by UTC days, at most that long after
    the day it is for. ``reported`` is how many of the region's counts have one and ``known`` their sum;
    ``completeness`` is its share of ``final_total``, NULL unless that is positive. Lines without a region, a day or a whole number take no part.
    """
    counts = (split_upload_files(files)[0].withColumns({"day": strict_day("date"), "count": whole_number("numtoday")})
              .where("prname is not null and day is not null and count is not null"))
    delay = F.floor(F.unix_seconds("arrived_at") / 86400) - F.unix_date("day")
    # Early lines count from the first age on, and late ones only for the final value.
    age = F.greatest(F.lit(1), F.least(F.lit(ages + 1), delay)).cast("int")
    newest = counts.groupBy("prname", "day", age.alias("since")).agg(F.max_by("count", F.struct(*LINE_ORDER)).alias("count"))
    figure = Window.partitionBy("prname", "day").orderBy("since")
    changes = newest.select("prname", "since", (F.row_number().over(figure) == 1).alias("first"),
                            (F.col("count") - F.lag("count", 1, 0).over(figure)).alias("change"))
    by_age = F.array(*(F.struct(F.lit(a).alias("age"), F.count_if(F.col("first") & (F.col("since") <= a)).alias("reported"),
                                F.coalesce(F.sum(F.when(F.col("since") <= a, F.col("change"))), F.lit(0)).alias("known"))
                       for a in range(1, ages + 1)))
    totals = changes.groupBy("prname").agg(by_age.alias("ages"), F.sum("change").alias("final_total"))
    return (totals.select("prname", "final_total", F.inline("ages"))
            .select("prname", "age", "reported", "known", "final_total",
                    F.when(F.col("final_total") > 0, F.col("known") / F.col("final_total")).alias("completeness")))


def compare_country_outbreaks_query(spark: SparkSession, folder: str) -> DataFrame:
    return compare_country_outbreaks(feeds.world(spark, folder))


def find_waves_query(spark: SparkSession, folder: str) -> DataFrame:
    return find_waves(curated(spark, folder))


def measure_reporting_delay_query(spark: SparkSession, folder: str) -> DataFrame:
    return measure_reporting_delay(feeds.table(spark, folder, "upload_files"))


# Reference statements (DuckDB, over the stored tables as views).

COMPARE_COUNTRY_OUTBREAKS_SQL = f"""
WITH series AS (SELECT country_region AS country, province_state AS province, {sql_any_day('date')} AS day, max(confirmed) AS confirmed
                FROM world_reports WHERE confirmed IS NOT NULL GROUP BY ALL),
days AS (SELECT DISTINCT country, day FROM series WHERE day IS NOT NULL),
newest AS (SELECT d.country, d.day, s.province, arg_max(s.confirmed, s.day) AS confirmed
           FROM days d JOIN series s ON s.country = d.country AND s.day <= d.day GROUP BY ALL),
totals AS (SELECT country, day, CAST(sum(confirmed) AS BIGINT) AS confirmed FROM newest GROUP BY ALL),
grown AS (SELECT *, confirmed - lag(confirmed) OVER (PARTITION BY country ORDER BY day) AS new_cases,
                 min(CASE WHEN confirmed >= {OUTBREAK_CASES} THEN day END) OVER (PARTITION BY country) AS first FROM totals)
SELECT country, day, CAST(day - first AS INTEGER) AS days_since, confirmed, new_cases FROM grown WHERE day >= first"""

FIND_WAVES_SQL = f"""
WITH rows_by_day AS ({CURATE_DAILY_CASES_SQL}), trend AS ({WEEKLY_TREND_SQL}),
high AS (SELECT Province, day, cases_7d FROM trend t
         WHERE cases_7d > 0 AND cases_7d * {HIGH_PART} >= (SELECT max(cases_7d) FROM trend u WHERE u.Province = t.Province)),
firsts AS (SELECT Province, day FROM high a WHERE NOT EXISTS (
             SELECT 1 FROM high b WHERE b.Province = a.Province AND a.day - b.day BETWEEN 1 AND {WAVE_GAP_DAYS})),
numbered AS (SELECT h.Province, h.day, h.cases_7d, CAST(count(*) AS INTEGER) AS wave
             FROM high h JOIN firsts f ON f.Province = h.Province AND f.day <= h.day GROUP BY ALL),
waves AS (SELECT Province, wave, min(day) AS first_day, max(day) AS last_day, max(cases_7d) AS peak_7d FROM numbered GROUP BY ALL)
SELECT w.Province, w.wave, w.first_day, w.last_day,
       (SELECT min(day) FROM numbered n WHERE n.Province = w.Province AND n.wave = w.wave AND n.cases_7d = w.peak_7d) AS peak_day, w.peak_7d,
       (SELECT CAST(sum(NumberToday) AS BIGINT) FROM rows_by_day r
        WHERE r.Province = w.Province AND r.day BETWEEN w.first_day AND w.last_day) AS cases
FROM waves w"""


MEASURE_REPORTING_DELAY_SQL = f"""
WITH lines AS (
  SELECT parts[2] AS prname, {sql_day_first('parts[3]')} AS day, TRY_CAST(parts[8] AS BIGINT) AS value, arrived_at, path, line_no,
         CAST(floor(epoch(arrived_at) / 86400) AS BIGINT) AS arrival
  FROM ({UPLOAD_LINES_SQL}) u WHERE status = 'accepted' AND parts[2] <> '' AND regexp_full_match(parts[8], '-?[0-9]+')),
usable AS (SELECT * FROM lines WHERE day IS NOT NULL AND value IS NOT NULL),
ages AS (SELECT CAST(range AS INTEGER) AS age FROM range(1, {FOLLOWED_DAYS + 1})),
final AS (SELECT prname, sum(value) AS final_total FROM (
            SELECT *, row_number() OVER (PARTITION BY prname, day ORDER BY arrived_at DESC, path DESC, line_no DESC) AS rn FROM usable)
          WHERE rn = 1 GROUP BY prname),
known AS (SELECT prname, age, count(*) AS reported, sum(value) AS known FROM (
            SELECT *, row_number() OVER (PARTITION BY prname, day, age ORDER BY arrived_at DESC, path DESC, line_no DESC) AS rn
            FROM usable JOIN ages ON arrival - (day - DATE '1970-01-01') <= age)
          WHERE rn = 1 GROUP BY prname, age)
SELECT f.prname, a.age, coalesce(k.reported, 0) AS reported, CAST(coalesce(k.known, 0) AS BIGINT) AS known,
       CAST(f.final_total AS BIGINT) AS final_total, CASE WHEN f.final_total > 0 THEN coalesce(k.known, 0) / f.final_total END AS completeness
FROM final f CROSS JOIN ages a LEFT JOIN known k ON k.prname = f.prname AND k.age = a.age"""
