"""Analysis queries over the national and global feeds: lookups, listings, checks, reshapes.

Names compare as exact text throughout: case, spaces and accents make values differ.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise import session
from casewise.functions.dates import DAY_FIRST, ISO, sql_day_first, sql_iso, strict_day, strict_midnight
from casewise.operators import aggregates, constraints, filters
from casewise.operators.schema import cast_column, fill_nulls
from casewise.operators.snapshots import SnapshotTable
from casewise.sources import catalog, feeds
from casewise.sources.csv import create_csv_table

log = logging.getLogger(__name__)

HOME = "Arvenia"
COUNT_COLUMNS = ["numconf", "numdeaths", "numtested", "numrecover", "numtoday", "numdeathstoday",
                 "numtestedtoday", "numrecoveredtoday"]


def home_rows(world: DataFrame, country: str = HOME) -> DataFrame:
    return world.where(F.col("country_region") == country)


def region_history_desc(national: DataFrame, region: str) -> DataFrame:
    """One region's cumulative counts, newest day first; unreadable days last."""
    return (national.where(F.col("prname") == region)
            .select(strict_midnight("date").alias("date"), "numconf", "numdeaths", "numtested", "numrecover")
            .orderBy(F.col("date").desc_nulls_last()))


def region_daily_in_range(national: DataFrame, region: str, low: int, high: int) -> DataFrame:
    """Days on which one region's new cases lay within [low, high], oldest first."""
    rows = filters.between(national.where(F.col("prname") == region), "numtoday", low, high)
    return rows.select("prname", strict_midnight("date").alias("date"), "numtoday").orderBy(F.col("date").asc_nulls_first())


def delete_and_publish(df: DataFrame, predicate, store: SnapshotTable) -> DataFrame:
    """``DELETE ... WHERE predicate`` as the table's next complete snapshot, read back."""
    return store.publish(filters.delete_where(df, predicate))


def distinct_values(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    return df.select(F.col(column).alias(alias or column)).distinct()


def regions_by_initial(national: DataFrame, letters) -> DataFrame:
    names = national.select("prname").distinct()
    return names.where(filters.starts_with_any("prname", letters))


def world_key_violations(world: DataFrame) -> DataFrame:
    """Home-country (day, province) keys that repeat or hold a NULL part, with their row count."""
    keyed = home_rows(world).select(strict_day("date", ISO).alias("day"), F.col("province_state").alias("province"))
    return constraints.primary_key_violations(keyed, ["day", "province"])


def national_key_orphans(national: DataFrame, world: DataFrame) -> DataFrame:
    """National (day, region) pairs with no home-country global row of that day and province."""
    child = national.select(strict_day("date", DAY_FIRST).alias("day"), "prname")
    parent = home_rows(world).select(strict_day("date", ISO).alias("day"), "province_state")
    return constraints.foreign_key_violations(child, parent, ["day", "prname"], ["day", "province_state"])


def join_daily_measures(national: DataFrame, world: DataFrame) -> DataFrame:
    """National daily counts paired with each same-day, same-province home global row."""
    n = national.select(strict_day("date", DAY_FIRST).alias("Date"), F.col("prname").alias("Province"),
                        "numtoday", "numdeathstoday", "numtestedtoday", "numrecoveredtoday")
    g = home_rows(world).select(strict_day("date", ISO).alias("g_day"), "province_state")
    joined = n.join(g, (F.col("Date") == F.col("g_day")) & (F.col("Province") == F.col("province_state")), "inner")
    return joined.select("Date", "Province", "numtoday", "numdeathstoday", "numtestedtoday",
                         "numrecoveredtoday").orderBy("Province", "Date")


TEXT_NULL = "\\N"


def text_table_by_date_desc(spark: SparkSession, csv_path: str, table: str) -> DataFrame:
    """Declare the national CSV as a table of text columns and list it newest day first.

    The order is by calendar day read strictly from the text, not by the text; rows
    whose day does not read come last. The CSV writes NULL as ``\\N``.
    """
    text = create_csv_table(spark, table, csv_path, nullValue=TEXT_NULL)
    rest = [c for c in text.columns if c != "date"]
    return text.orderBy(strict_day("date", DAY_FIRST).desc_nulls_last(), "prname", *[c for c in rest if c != "prname"])


def describe_feed_tables(spark: SparkSession, folder: str) -> DataFrame:
    names = ["region_reports", "world_reports", "feed_messages", "upload_files", "item_requests"]
    return catalog.describe({n: feeds.table(spark, folder, n) for n in names})


def create_case_database(spark: SparkSession, tables: dict[str, DataFrame], namespace: str,
                         location: str) -> DataFrame:
    """Create the namespace if absent and save each feed in it, replacing earlier copies."""
    catalog.create_database(spark, namespace, location)
    return catalog.import_tables(spark, namespace, tables, location)


def alter_date_to_timestamp(national: DataFrame, store: SnapshotTable) -> tuple[DataFrame, int]:
    """Store the national feed with ``date`` as a timestamp (midnight of a strict day, else NULL).

    Returns the new snapshot and how many non-NULL texts became NULL.
    """
    converted = strict_midnight("date")
    snapshot = store.publish(cast_column(national, "date", converted))
    lost = national.agg(F.count(F.when(F.col("date").isNotNull() & converted.isNull(), 1))).first()[0]
    log.info("date to timestamp: %d non-NULL texts became NULL", lost)
    return snapshot, lost


def drop_and_fill(national: DataFrame) -> DataFrame:
    """Drop the unused columns and read missing test and recovery counts as zero."""
    fills = {c: 0 for c in ["numtested", "numrecover", "numtestedtoday", "numrecoveredtoday"]}
    return fill_nulls(national.drop("pruid", "prnamefr", "percentactive"), fills)


def max_daily_cases(national: DataFrame) -> DataFrame:
    return national.agg(F.max("numtoday").alias("max_numtoday"))


def region_series(national: DataFrame) -> DataFrame:
    """One row per region with all its rows as a day-ordered array (NULL days first).

    A region's series grows with the days reported, not with the number of regions.
    :func:`write_region_series` writes regions that are too large for one row.
    """
    elements = [strict_day("date", DAY_FIRST).alias("day")] + COUNT_COLUMNS
    return aggregates.series(national, "prname", elements)


def write_region_series(national: DataFrame, path: str) -> None:
    """The same series as one folder per region, for regions too large for one row."""
    rows = national.select("prname", strict_day("date", DAY_FIRST).alias("day"), *COUNT_COLUMNS)
    aggregates.write_series_folders(rows, "prname", ["day"] + COUNT_COLUMNS, path)


def pivot_confirmed_wide(national: DataFrame, on_conflict: str = "max") -> DataFrame:
    """One row per readable day, one column per region, cumulative confirmed in the cells.

    A (day, region) pair reported twice with different counts is a revision; the
    feed carries no sequence to order revisions, so by default the larger count is
    kept. ``on_conflict='error'`` fails on such a cell instead.
    """
    cells = national.select(strict_day("date", DAY_FIRST).alias("day"), "prname", "numconf").where(
        F.col("day").isNotNull())
    return aggregates.pivot_wide(cells, "day", "prname", "numconf", on_conflict=on_conflict).orderBy("day")


def cases_by_region(national: DataFrame) -> DataFrame:
    """New cases summed per region name, largest total first; the roll-up row is a name like any other."""
    return aggregates.group_sum(national, "prname", "numtoday", "Province/Territory", "Confirmed Cases")


def recoveries_sorted(national: DataFrame) -> DataFrame:
    """Daily recoveries listed by region ascending, then by recoveries descending (missing counts last)."""
    return (national.select(F.col("prname").alias("Province/Territory"), strict_day("date", DAY_FIRST).alias("Date"),
                            F.col("numrecoveredtoday").alias("Number of Recoveries"))
            .orderBy(F.col("Province/Territory").asc(), F.col("Number of Recoveries").desc_nulls_last()))


def top_days_by_cases(national: DataFrame, k: int) -> DataFrame:
    order = [F.col("numtoday").desc(), F.col("prname").asc(), F.col("date").asc_nulls_first()]
    top = aggregates.top_k(national.where(F.col("numtoday").isNotNull()), k, order)
    return top.select("rank", "prname", "date", "numtoday")


# Queries over the stored feeds, taking the folder that holds them.

def region_history_desc_query(spark: SparkSession, folder: str, region: str = "Ostmark") -> DataFrame:
    return region_history_desc(feeds.national(spark, folder), region)


def region_daily_in_range_query(spark: SparkSession, folder: str, region: str = "Ostmark", low: int = 900,
                                high: int = 1400) -> DataFrame:
    return region_daily_in_range(feeds.national(spark, folder), region, low, high)


def delete_region_query(spark: SparkSession, folder: str, region: str = "Nordhavik") -> DataFrame:
    store = SnapshotTable(spark, session.run_folder(spark, "region_reports"))
    return delete_and_publish(feeds.national(spark, folder), F.col("prname") == region, store)


def delete_world_province_query(spark: SparkSession, folder: str, province: str = "Aurora Crest") -> DataFrame:
    store = SnapshotTable(spark, session.run_folder(spark, "world_reports"))
    return delete_and_publish(feeds.world(spark, folder), F.col("province_state") == province, store)


def distinct_regions_query(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_values(feeds.national(spark, folder), "prname")


def distinct_world_provinces_query(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_values(home_rows(feeds.world(spark, folder)), "province_state", "Province")


def regions_by_initial_query(spark: SparkSession, folder: str, letters: str = "OBQ") -> DataFrame:
    return regions_by_initial(feeds.national(spark, folder), letters)


def check_world_primary_key_query(spark: SparkSession, folder: str) -> DataFrame:
    return world_key_violations(feeds.world(spark, folder))


def check_national_foreign_key_query(spark: SparkSession, folder: str) -> DataFrame:
    return national_key_orphans(feeds.national(spark, folder), feeds.world(spark, folder))


def join_daily_measures_query(spark: SparkSession, folder: str) -> DataFrame:
    return join_daily_measures(feeds.national(spark, folder), feeds.world(spark, folder))


def describe_feed_tables_query(spark: SparkSession, folder: str) -> DataFrame:
    return describe_feed_tables(spark, folder)


def create_case_database_query(spark: SparkSession, folder: str, namespace: str = "case_data") -> DataFrame:
    tables = {"region_reports": feeds.national(spark, folder), "world_reports": feeds.world(spark, folder)}
    return create_case_database(spark, tables, namespace, session.run_folder(spark, namespace))


def alter_date_to_timestamp_query(spark: SparkSession, folder: str) -> DataFrame:
    store = SnapshotTable(spark, session.run_folder(spark, "region_reports"))
    snapshot, _ = alter_date_to_timestamp(feeds.national(spark, folder), store)
    return snapshot


def table_shape_query(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.table_shape(feeds.national(spark, folder))


def drop_and_fill_query(spark: SparkSession, folder: str) -> DataFrame:
    return drop_and_fill(feeds.national(spark, folder))


def max_daily_cases_query(spark: SparkSession, folder: str) -> DataFrame:
    return max_daily_cases(feeds.national(spark, folder))


def days_at_max_query(spark: SparkSession, folder: str) -> DataFrame:
    return filters.rows_at_max(feeds.national(spark, folder), "numtoday")


def days_over_threshold_query(spark: SparkSession, folder: str, threshold: int = 4800) -> DataFrame:
    return filters.at_least(feeds.national(spark, folder), "numtoday", threshold)


def region_series_query(spark: SparkSession, folder: str) -> DataFrame:
    """Write one folder per region, complete at any size, and return the series as arrays."""
    national = feeds.national(spark, folder)
    write_region_series(national, f"{session.run_folder(spark, 'region_series')}/series")
    return region_series(national)


def missing_report_days(national: DataFrame) -> DataFrame:
    """Per region, each day between its first and last readable report day that has no national row.

    The expected days come from ``sequence`` over each region's span, so their
    number is bounded by the calendar, not by the data; the present days are made
    distinct before the anti-join.
    """
    days = national.select("prname", strict_day("date", DAY_FIRST).alias("day")).where(F.col("day").isNotNull())
    spans = days.groupBy("prname").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    expected = spans.select("prname", F.explode(F.sequence("first", "last")).alias("day"))
    return expected.join(days.distinct(), ["prname", "day"], "left_anti")


def missing_report_days_query(spark: SparkSession, folder: str) -> DataFrame:
    return missing_report_days(feeds.national(spark, folder))


def world_rows_by_date(world: DataFrame) -> DataFrame:
    """Every global-feed row, oldest day first by calendar day (unreadable days first), as stored."""
    return world.orderBy(strict_day("date", ISO).asc_nulls_first(), "country_region", "province_state", "confirmed")


def world_rows_by_date_query(spark: SparkSession, folder: str) -> DataFrame:
    return world_rows_by_date(feeds.world(spark, folder))


def cases_by_region_query(spark: SparkSession, folder: str) -> DataFrame:
    return cases_by_region(feeds.national(spark, folder))


def recoveries_sorted_query(spark: SparkSession, folder: str) -> DataFrame:
    return recoveries_sorted(feeds.national(spark, folder))


def region_series_folders_query(spark: SparkSession, folder: str) -> DataFrame:
    """Write the per-region series as one folder per region and return the rows read back."""
    out = f"{session.run_folder(spark, 'region_series')}/series"
    write_region_series(feeds.national(spark, folder), out)
    return spark.read.parquet(out).drop("region").select("prname", "day", *COUNT_COLUMNS)


def pivot_confirmed_wide_query(spark: SparkSession, folder: str) -> DataFrame:
    return pivot_confirmed_wide(feeds.national(spark, folder))


def top_days_by_cases_query(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return top_days_by_cases(feeds.national(spark, folder), k)


# Reference statements (DuckDB, over the stored tables as views) for the default parameters.

NATIONAL_COLUMNS_SQL = ("pruid, prname, prnamefr, date, numconf, numdeaths, numtested, numrecover, percentactive, "
                        "numtoday, numdeathstoday, numtestedtoday, numrecoveredtoday")

REGION_HISTORY_DESC_SQL = f"""
SELECT CAST({sql_day_first('date')} AS TIMESTAMP) AS date, numconf, numdeaths, numtested, numrecover
FROM region_reports WHERE prname = 'Ostmark' ORDER BY 1 DESC NULLS LAST"""
REGION_DAILY_IN_RANGE_SQL = f"""
SELECT prname, CAST({sql_day_first('date')} AS TIMESTAMP) AS date, numtoday
FROM region_reports WHERE prname = 'Ostmark' AND numtoday BETWEEN 900 AND 1400 ORDER BY 2 NULLS FIRST"""
DELETE_REGION_SQL = "SELECT * FROM region_reports WHERE prname IS DISTINCT FROM 'Nordhavik'"
DELETE_WORLD_PROVINCE_SQL = "SELECT * FROM world_reports WHERE province_state IS DISTINCT FROM 'Aurora Crest'"
DISTINCT_REGIONS_SQL = "SELECT DISTINCT prname FROM region_reports"
DISTINCT_WORLD_PROVINCES_SQL = "SELECT DISTINCT province_state AS Province FROM world_reports WHERE country_region = 'Arvenia'"
REGIONS_BY_INITIAL_SQL = "SELECT DISTINCT prname FROM region_reports WHERE substr(prname, 1, 1) IN ('O', 'B', 'Q')"
CHECK_WORLD_PRIMARY_KEY_SQL = f"""
SELECT {sql_iso('date')} AS day, province_state AS province, count(*) AS n
FROM world_reports WHERE country_region = 'Arvenia' GROUP BY 1, 2
HAVING day IS NULL OR province IS NULL OR count(*) >= 2"""
CHECK_NATIONAL_FOREIGN_KEY_SQL = f"""
SELECT day, prname, count(*) AS n FROM (SELECT {sql_day_first('date')} AS day, prname FROM region_reports) c
WHERE day IS NOT NULL AND prname IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM world_reports w WHERE w.country_region = 'Arvenia'
    AND {sql_iso('w.date')} = c.day AND w.province_state = c.prname)
GROUP BY 1, 2"""
JOIN_DAILY_MEASURES_SQL = f"""
SELECT n.day AS Date, n.prname AS Province, n.numtoday, n.numdeathstoday, n.numtestedtoday, n.numrecoveredtoday
FROM (SELECT {sql_day_first('date')} AS day, * FROM region_reports) n
JOIN (SELECT {sql_iso('date')} AS day, province_state FROM world_reports WHERE country_region = 'Arvenia') g
  ON n.day = g.day AND n.prname = g.province_state
ORDER BY Province, Date"""
CREATE_CASE_DATABASE_SQL = """
SELECT 'region_reports' AS table_name, count(*) AS n_rows FROM region_reports
UNION ALL SELECT 'world_reports', count(*) FROM world_reports"""
ALTER_DATE_TO_TIMESTAMP_SQL = f"""
SELECT pruid, prname, prnamefr, CAST({sql_day_first('date')} AS TIMESTAMP) AS date, numconf, numdeaths, numtested,
       numrecover, percentactive, numtoday, numdeathstoday, numtestedtoday, numrecoveredtoday FROM region_reports"""
TABLE_SHAPE_SQL = "SELECT count(*) AS n_rows, CAST(13 AS INTEGER) AS n_columns FROM region_reports"
DROP_AND_FILL_SQL = """
SELECT prname, date, numconf, numdeaths, coalesce(numtested, 0) AS numtested, coalesce(numrecover, 0) AS numrecover,
       numtoday, numdeathstoday, coalesce(numtestedtoday, 0) AS numtestedtoday,
       coalesce(numrecoveredtoday, 0) AS numrecoveredtoday FROM region_reports"""
MAX_DAILY_CASES_SQL = "SELECT max(numtoday) AS max_numtoday FROM region_reports"
DAYS_AT_MAX_SQL = "SELECT * FROM region_reports WHERE numtoday = (SELECT max(numtoday) FROM region_reports)"
DAYS_OVER_THRESHOLD_SQL = "SELECT * FROM region_reports WHERE numtoday >= 4800"
TOP_DAYS_BY_CASES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY numtoday DESC, prname, date NULLS FIRST) AS INTEGER) AS rank,
       prname, date, numtoday
FROM region_reports WHERE numtoday IS NOT NULL ORDER BY numtoday DESC, prname, date NULLS FIRST LIMIT 10"""
REGION_SERIES_SQL = f"""
SELECT prname, list({{'day': day, 'numconf': numconf, 'numdeaths': numdeaths, 'numtested': numtested,
                    'numrecover': numrecover, 'numtoday': numtoday, 'numdeathstoday': numdeathstoday,
                    'numtestedtoday': numtestedtoday, 'numrecoveredtoday': numrecoveredtoday}}
                   ORDER BY day NULLS FIRST, numconf NULLS FIRST, numdeaths NULLS FIRST, numtested NULLS FIRST,
                   numrecover NULLS FIRST, numtoday NULLS FIRST, numdeathstoday NULLS FIRST,
                   numtestedtoday NULLS FIRST, numrecoveredtoday NULLS FIRST) AS series
FROM (SELECT {sql_day_first('date')} AS day, * FROM region_reports) r GROUP BY prname"""
REGION_SERIES_FOLDERS_SQL = f"""
SELECT prname, {sql_day_first('date')} AS day, numconf, numdeaths, numtested, numrecover, numtoday, numdeathstoday,
       numtestedtoday, numrecoveredtoday FROM region_reports"""
CASES_BY_REGION_SQL = """
SELECT prname AS "Province/Territory", CAST(sum(numtoday) AS BIGINT) AS "Confirmed Cases"
FROM region_reports GROUP BY prname ORDER BY 2 DESC NULLS LAST"""
RECOVERIES_SORTED_SQL = f"""
SELECT prname AS "Province/Territory", {sql_day_first('date')} AS "Date", numrecoveredtoday AS "Number of Recoveries"
FROM region_reports ORDER BY 1 ASC, 3 DESC NULLS LAST"""
DESCRIBE_FEED_TABLES_SQL = """
SELECT table_name, CAST(ordinal_position AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                      WHEN 'DOUBLE' THEN 'double' WHEN 'BLOB' THEN 'binary'
                      WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(data_type) END AS data_type
FROM information_schema.columns
WHERE table_name IN ('region_reports', 'world_reports', 'feed_messages', 'upload_files', 'item_requests')"""
PIVOT_CONFIRMED_WIDE_SQL = f"""
PIVOT (SELECT DISTINCT {sql_day_first('date')} AS day, prname, numconf FROM region_reports
       WHERE {sql_day_first('date')} IS NOT NULL) p
ON prname USING max(numconf) GROUP BY day ORDER BY day"""
WORLD_ROWS_BY_DATE_SQL = f"""
SELECT * FROM world_reports ORDER BY {sql_iso('date')} NULLS FIRST"""
MISSING_REPORT_DAYS_SQL = f"""
WITH d AS (SELECT DISTINCT prname, {sql_day_first('date')} AS day FROM region_reports
           WHERE {sql_day_first('date')} IS NOT NULL),
s AS (SELECT prname, min(day) AS first_day, max(day) AS last_day FROM d GROUP BY prname),
e AS (SELECT prname, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day FROM s)
SELECT prname, day FROM e EXCEPT SELECT prname, day FROM d"""
