"""Data-quality counts for the two feeds and the national roll-up check."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.functions.dates import DAY_FIRST, ISO, sql_day_first, sql_iso, strict_day
from casewise.functions.records import with_message_fields
from casewise.plans.analysis import HOME
from casewise.sources import feeds
from casewise.streaming.messages import PARSED_MESSAGES_SQL

ROLLUP = "Arvenia"
NOT_A_REGION = ["Repatriated travellers"]


def _as_check_rows(one_row: DataFrame, feed: str, checks: list[str]) -> DataFrame:
    """Turn a one-row aggregate with one column per check into (feed, check, n) rows."""
    pairs = ", ".join(f"'{c}', CAST(coalesce(`{c}`, 0) AS BIGINT)" for c in checks)
    return one_row.select(F.lit(feed).alias("feed"), F.expr(f"stack({len(checks)}, {pairs}) AS (check, n)"))


def _per_key(df: DataFrame, day, keys: list[str], only=None) -> DataFrame:
    """One row per (keys..., day): whether it is ``dated``, how many rows and how many distinct rows it holds.

    The first aggregate groups by the whole row, so it spreads a hot key over many tasks
    and combines exact repeats per task; the second works on distinct rows only. For both,
    128 bits of hash stand for the row's other columns. Rows that do not fulfil ``only`` are
    counted together, with NULL for keys and day.
    """
    # xxhash64 passes over NULLs, so it is also told where they are.
    row = [*df.columns, *[F.isnull(c) for c in df.columns]]
    keep = (lambda c: c) if only is None else (lambda c: F.when(only, c))
    slim = df.select(*[keep(F.col(k)).alias(k) for k in keys], keep(day).alias("__day"), day.isNotNull().alias("dated"),
                     F.xxhash64(*row).alias("__row"), F.xxhash64(F.lit(1), *row).alias("__row_again"))
    distinct = slim.groupBy(*slim.columns).agg(F.count(F.lit(1)).alias("__copies"))
    return distinct.groupBy(*keys, "__day", "dated").agg(F.sum("__copies").alias("copies"),
                                                         F.count(F.lit(1)).alias("distinct"))


def feed_quality_report(national: DataFrame, world: DataFrame) -> DataFrame:
    """One row per (feed, check): repeats, unreadable days, repeated keys and unmatched national keys.

    Each feed is one linear plan ending in a single aggregate row, which ``stack``
    turns into one row per check; no count re-reads the feed.
    """
    parent = (world.where(F.col("country_region") == HOME)
              .select(strict_day("date", ISO).alias("__day"), F.col("province_state").alias("prname"))
              .distinct().withColumn("__parent", F.lit(True)))
    n_keys = _per_key(national, strict_day("date", DAY_FIRST), ["prname"]).join(parent, ["__day", "prname"], "left")
    dated = F.col("dated")
    n_counts = n_keys.agg(
        F.sum("copies").alias("rows"),
        (F.sum("copies") - F.sum("distinct")).alias("repeated_rows"),
        F.sum(F.when(~dated, F.col("copies"))).alias("bad_date"),
        F.count(F.when(dated & (F.col("distinct") >= 2), 1)).alias("repeated_keys"),
        F.count(F.when(dated & F.col("__parent").isNull(), 1)).alias("unmatched_keys"),
    )
    home = F.col("country_region") == HOME
    g_keys = _per_key(world, strict_day("date", ISO), ["country_region", "province_state"], only=home)
    home_key = dated & home
    g_counts = g_keys.agg(
        F.sum("copies").alias("rows"),
        (F.sum("copies") - F.sum("distinct")).alias("repeated_rows"),
        F.sum(F.when(~dated, F.col("copies"))).alias("bad_date"),
        F.count(F.when(home_key & (F.col("distinct") >= 2), 1)).alias("repeated_keys"),
    )
    checks = ["rows", "repeated_rows", "bad_date", "repeated_keys"]
    return reduce(DataFrame.unionByName, [_as_check_rows(n_counts, "national", checks + ["unmatched_keys"]),
                                          _as_check_rows(g_counts, "global", checks)])


def rollup_consistency(national: DataFrame) -> DataFrame:
    """Per day, the roll-up row's new cases and deaths against the sums over regions."""
    rows = (national.distinct().withColumn("day", strict_day("date", DAY_FIRST))
            .where(F.col("day").isNotNull() & ~F.col("prname").isin(NOT_A_REGION)))
    is_rollup = F.col("prname") == ROLLUP
    per_day = rows.groupBy("day").agg(
        F.sum(F.when(is_rollup, F.col("numtoday"))).alias("rollup_cases"),
        F.sum(F.when(~is_rollup, F.col("numtoday"))).alias("region_cases"),
        F.sum(F.when(is_rollup, F.col("numdeathstoday"))).alias("rollup_deaths"),
        F.sum(F.when(~is_rollup, F.col("numdeathstoday"))).alias("region_deaths"),
    )
    return per_day.withColumn("diff_cases", F.col("rollup_cases") - F.col("region_cases"))


def compare_topic_with_feed(national: DataFrame, records: DataFrame) -> DataFrame:
    """The regions' days on which the message topic and the national feed disagree, with a ``status``.

    A day and region that only one side has is 'not on topic' or 'not in feed'; 'count differs' when both have it but
    share no confirmed count. Every distinct count of a day and region is first marked with the
    sides that report it, so no side's counts are gathered in sets and repeats change nothing.
    """
    feed = national.where(~F.col("prname").isin(ROLLUP, *NOT_A_REGION)).select(
        strict_day("date", DAY_FIRST).alias("day"), F.col("prname").alias("Province"), F.col("numconf").alias("count"),
        F.lit(True).alias("in_feed"), F.lit(False).alias("on_topic"))
    topic = with_message_fields(records).select(
        strict_day("Date", DAY_FIRST).alias("day"), "Province", F.col("Confirmed").cast("bigint").alias("count"),
        F.lit(False).alias("in_feed"), F.lit(True).alias("on_topic"))
    counts = (feed.unionByName(topic).where(F.col("day").isNotNull() & F.col("Province").isNotNull())
              .groupBy("day", "Province", "count").agg(F.max("in_feed").alias("in_feed"), F.max("on_topic").alias("on_topic")))
    pairs = counts.groupBy("day", "Province").agg(
        F.max("in_feed").alias("in_feed"), F.max("on_topic").alias("on_topic"),
        F.max(F.col("in_feed") & F.col("on_topic") & F.col("count").isNotNull()).alias("agree"),
        F.max(F.when(F.col("in_feed"), F.col("count"))).alias("feed_confirmed"),
        F.max(F.when(F.col("on_topic"), F.col("count"))).alias("topic_confirmed"))
    status = (F.when(~F.col("on_topic"), "not on topic").when(~F.col("in_feed"), "not in feed").otherwise("count differs"))
    return pairs.where(~F.col("agree")).select("day", "Province", status.alias("status"), "feed_confirmed", "topic_confirmed")


def compare_topic_with_feed_query(spark: SparkSession, folder: str) -> DataFrame:
    return compare_topic_with_feed(feeds.national(spark, folder), feeds.table(spark, folder, "feed_messages"))


def feed_quality_report_query(spark: SparkSession, folder: str) -> DataFrame:
    return feed_quality_report(feeds.national(spark, folder), feeds.world(spark, folder))


def rollup_consistency_query(spark: SparkSession, folder: str) -> DataFrame:
    return rollup_consistency(feeds.national(spark, folder))


# Reference statements (DuckDB).

FEED_QUALITY_REPORT_SQL = f"""
WITH n AS (SELECT DISTINCT *, {sql_day_first('date')} AS day FROM region_reports),
g AS (SELECT DISTINCT *, {sql_iso('date')} AS day FROM world_reports),
parent AS (SELECT DISTINCT day, province_state FROM g WHERE country_region = 'Arvenia')
SELECT 'national' AS feed, 'rows' AS "check", count(*) AS n FROM region_reports
UNION ALL SELECT 'national', 'repeated_rows', (SELECT count(*) FROM region_reports) - (SELECT count(*) FROM n)
UNION ALL SELECT 'national', 'bad_date', count(*) FROM region_reports WHERE {sql_day_first('date')} IS NULL
UNION ALL SELECT 'national', 'repeated_keys', count(*) FROM (
  SELECT day, prname FROM n WHERE day IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2) k
UNION ALL SELECT 'national', 'unmatched_keys', count(*) FROM (
  SELECT DISTINCT day, prname FROM n WHERE day IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM parent p WHERE p.day = n.day AND p.province_state = n.prname)) u
UNION ALL SELECT 'global', 'rows', count(*) FROM world_reports
UNION ALL SELECT 'global', 'repeated_rows', (SELECT count(*) FROM world_reports) - (SELECT count(*) FROM g)
UNION ALL SELECT 'global', 'bad_date', count(*) FROM world_reports WHERE {sql_iso('date')} IS NULL
UNION ALL SELECT 'global', 'repeated_keys', count(*) FROM (
  SELECT day, province_state FROM g WHERE day IS NOT NULL AND country_region = 'Arvenia'
  GROUP BY 1, 2 HAVING count(*) >= 2) k"""

ROLLUP_CONSISTENCY_SQL = f"""
SELECT day,
  CAST(sum(CASE WHEN prname = 'Arvenia' THEN numtoday END) AS BIGINT) AS rollup_cases,
  CAST(sum(CASE WHEN prname <> 'Arvenia' THEN numtoday END) AS BIGINT) AS region_cases,
  CAST(sum(CASE WHEN prname = 'Arvenia' THEN numdeathstoday END) AS BIGINT) AS rollup_deaths,
  CAST(sum(CASE WHEN prname <> 'Arvenia' THEN numdeathstoday END) AS BIGINT) AS region_deaths,
  CAST(sum(CASE WHEN prname = 'Arvenia' THEN numtoday END) - sum(CASE WHEN prname <> 'Arvenia' THEN numtoday END)
       AS BIGINT) AS diff_cases
FROM (SELECT DISTINCT *, {sql_day_first('date')} AS day FROM region_reports) r
WHERE day IS NOT NULL AND prname <> 'Repatriated travellers' GROUP BY day"""


COMPARE_TOPIC_WITH_FEED_SQL = f"""
WITH f AS (SELECT {sql_day_first('date')} AS day, prname AS Province, numconf AS n FROM region_reports
           WHERE prname NOT IN ('Arvenia', 'Repatriated travellers') AND day IS NOT NULL),
t AS (SELECT {sql_day_first('Date')} AS day, Province, CAST(Confirmed AS BIGINT) AS n FROM ({PARSED_MESSAGES_SQL}) p
      WHERE Province IS NOT NULL AND {sql_day_first('Date')} IS NOT NULL),
fk AS (SELECT day, Province, list(DISTINCT n) AS counts, max(n) AS feed_confirmed FROM f GROUP BY ALL),
tk AS (SELECT day, Province, list(DISTINCT n) AS counts, max(n) AS topic_confirmed FROM t GROUP BY ALL)
SELECT day, Province, CASE WHEN tk.found IS NULL THEN 'not on topic'
                           WHEN fk.found IS NULL THEN 'not in feed' ELSE 'count differs' END AS status,
       feed_confirmed, topic_confirmed
FROM (SELECT *, true AS found FROM fk) fk FULL JOIN (SELECT *, true AS found FROM tk) tk USING (day, Province)
WHERE fk.found IS NULL OR tk.found IS NULL OR NOT coalesce(list_has_any(fk.counts, tk.counts), false)"""
