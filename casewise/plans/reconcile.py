"""Reconcile the national and global daily feeds into the eight-column per-region report.

The national feed gives the day, the region and its cumulative confirmed count;
the global feed gives the country, coordinates, recoveries and deaths for the same
day and province. A left join keeps every national row; an unmatched one gets
NULL global columns, and repeats on either side repeat output rows.

Both inputs grow with the number of regions, so the join is left to Spark: a
broadcast hash join while the global side is small, a sort-merge join beyond,
with adaptive execution coalescing or splitting partitions at run time.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casewise import session
from casewise.functions.dates import DAY_FIRST, ISO, iso_text, sql_day_first, sql_iso, strict_day
from casewise.functions.numbers import digits_to
from casewise.operators.schema import rename_slashed
from casewise.operators.snapshots import SnapshotTable
from casewise.sinks import files
from casewise.sources import catalog, feeds, storage

log = logging.getLogger(__name__)

HOME = "Arvenia"

# Region names the daily job leaves out of the national feed: travellers and the national roll-up row.
NATIONAL_EXCLUDED = ["Repatriated travellers", "Arvenia"]
# Home-country lines of the global feed that are not regions: travellers and two ships.
GLOBAL_EXCLUDED = ["Repatriated Travellers", "Aurora Crest", "Meridian Star"]

# The catalog job's lists: it also drops one region and keeps the travellers line of the global feed.
CATALOG_NATIONAL_EXCLUDED = ["Nordhavik", "Repatriated travellers", "Arvenia"]
CATALOG_GLOBAL_EXCLUDED = ["Aurora Crest", "Meridian Star"]

REPORT_COLUMNS = ["Date", "Country", "Province", "Latitude", "Longitude", "Confirmed", "Recovered", "Deaths"]
REPORT_SCHEMA = ("Date string, Country string, Province string, Latitude double, Longitude double, "
                 "Confirmed bigint, Recovered bigint, Deaths bigint")


def national_side(national: DataFrame, excluded: list[str]) -> DataFrame:
    """Day (strict ``dd-MM-yyyy``), region and cumulative confirmed of the national rows kept."""
    return (national.where(~F.col("prname").isin(excluded))
            .select(strict_day("date", DAY_FIRST).alias("n_day"), F.col("prname").alias("n_prname"),
                    F.col("numconf").alias("n_numconf")))


def global_side(world: DataFrame, excluded: list[str], country: str = HOME) -> DataFrame:
    """The home country's province lines (no NULL province, none excluded) with a strict ISO day."""
    return (world.where((F.col("country_region") == country) & F.col("province_state").isNotNull()
                        & ~F.col("province_state").isin(excluded))
            .select(strict_day("date", ISO).alias("g_day"), "country_region", "province_state", "lat", "long",
                    "recovered", "deaths"))


def build_report(national: DataFrame, world: DataFrame, national_excluded: list[str] = NATIONAL_EXCLUDED,
                 global_excluded: list[str] = GLOBAL_EXCLUDED, recovered: Column | None = None,
                 country: str = HOME) -> DataFrame:
    """The unsorted report: one row per national row and matching global row.

    ``recovered`` converts the global ``recovered`` text; by default only digits
    read as a number and anything else is NULL.
    """
    return report_with_day(national, world, national_excluded, global_excluded, recovered, country).drop("day")


def report_with_day(national: DataFrame, world: DataFrame, national_excluded: list[str] = NATIONAL_EXCLUDED,
                    global_excluded: list[str] = GLOBAL_EXCLUDED, recovered: Column | None = None,
                    country: str = HOME) -> DataFrame:
    """:func:`build_report` with the national day also kept as a DateType column ``day``."""
    n = national_side(national, national_excluded)
    g = global_side(world, global_excluded, country)
    joined = n.join(g, (F.col("n_day") == F.col("g_day")) & (F.col("n_prname") == F.col("province_state")), "left")
    rec = digits_to(F.col("recovered")) if recovered is None else recovered
    return joined.select(
        iso_text("n_day").alias("Date"),
        F.col("country_region").alias("Country"),
        F.col("n_prname").alias("Province"),
        F.col("lat").alias("Latitude"),
        F.col("long").alias("Longitude"),
        F.col("n_numconf").alias("Confirmed"),
        rec.alias("Recovered"),
        F.col("deaths").alias("Deaths"),
        F.col("n_day").alias("day"),
    )


def report(spark: SparkSession, folder: str, with_day: bool = False) -> DataFrame:
    """The daily report over the feeds stored as ``<folder>/region_reports.parquet`` and ``world_reports.parquet``."""
    full = report_with_day(feeds.national(spark, folder), feeds.world(spark, folder))
    return full if with_day else full.drop("day")


def report_output(spark: SparkSession, output_path: str) -> SnapshotTable:
    """The report's output folder: each run adds a complete headerless-CSV version; readers take the newest."""
    return SnapshotTable(spark, output_path, fmt="csv", options={"header": "false", **files.EXACT_CSV},
                         schema=REPORT_SCHEMA, read_options={"header": "false", **files.EXACT_CSV_READ})


def point_to_newest(spark: SparkSession, output_path: str, table: str) -> DataFrame:
    """Let the catalog table ``table`` show the newest complete report in ``output_path``.

    Readers of the table need not know about versions. Its location moves in one step and only to a complete report,
    so they see the report before or the new one, also while a run is writing or after one that broke off.
    """
    newest = report_output(spark, output_path)
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(table, path=newest.folder(), source="csv", schema=StructType.fromDDL(REPORT_SCHEMA), **newest.read_options)
    else:
        spark.sql(f"ALTER TABLE {table} SET LOCATION {catalog.sql_text(newest.folder())}")
        spark.catalog.refreshTable(table)
    return spark.table(table)


REPORT_ORDER = ["Province", "Date", "Confirmed"]


def sorted_report(spark: SparkSession, national_path: str, global_path: str, fmt: str = "csv") -> DataFrame:
    """The report as the daily job writes it, from both feeds with their columns checked."""
    national = feeds.read_feed(spark, national_path, feeds.NATIONAL_SCHEMA, fmt)
    world = feeds.read_feed(spark, global_path, feeds.GLOBAL_SCHEMA, fmt)
    return build_report(national, world).orderBy(REPORT_ORDER)


def reconcile_feeds(spark: SparkSession, national_path: str, global_path: str, output_path: str,
                    fmt: str = "csv", table: str | None = None) -> DataFrame:
    """The daily job: read both feeds, check their columns, write the sorted report as headerless CSV.

    Each run replaces the report in ``output_path`` by adding a new complete
    version folder (the previous one stays, nothing is deleted); see
    :func:`report_output`. The sort is one range-partitioned exchange, so part
    files follow one another in report order. With ``table``, that catalog table then shows the
    new report (:func:`point_to_newest`). Returns the sorted report as read back from its files.
    """
    written = report_output(spark, output_path).publish(sorted_report(spark, national_path, global_path, fmt))
    if table:
        point_to_newest(spark, output_path, table)
    return written.orderBy(REPORT_ORDER)


def reconcile_feeds_query(spark: SparkSession, folder: str) -> DataFrame:
    """The daily job over the stored feeds, writing its CSV under the session's work folder."""
    out = session.run_folder(spark, "reconcile_feeds")
    return reconcile_feeds(spark, feeds.national_path(folder), feeds.world_path(folder), f"{out}/report", "parquet")


def catalog_report(national: DataFrame, world: DataFrame) -> DataFrame:
    """The catalog variant: its exclusions, the global ``recovered`` text kept as it is."""
    world = rename_slashed(world)
    return build_report(national, world, CATALOG_NATIONAL_EXCLUDED, CATALOG_GLOBAL_EXCLUDED,
                        recovered=F.col("recovered"))


def staged_report(report_df: DataFrame, label: str) -> DataFrame:
    """The report written once to the work folder, for jobs that use it more than once."""
    return SnapshotTable(report_df.sparkSession, session.run_folder(report_df.sparkSession, f"{label}-report")).publish(report_df)


def reconcile_from_catalog(spark: SparkSession, job_name: str, database: str, output_path: str,
                           national_table: str = "region_reports", global_table: str = "world_reports") -> DataFrame:
    """The catalog job: read both feeds by catalog name, sort by Date, Country, Province and append CSV with a header.

    The feeds are joined once, into a table of the run's work folder; the output folder also holds earlier reports.
    """
    spark.sparkContext.setJobDescription(job_name)
    try:
        national = catalog.scan_catalog_table(spark, database, national_table)
        world = catalog.scan_catalog_table(spark, database, global_table)
        joined = staged_report(catalog_report(national, world), job_name)
        result = joined.orderBy("Date", "Country", "Province")
        files.write_csv(result, output_path, header=True, mode="append")
        log.info("%s appended the report to %s", job_name, output_path)
        return result
    finally:
        spark.sparkContext.setJobDescription(None)


def reconcile_from_catalog_query(spark: SparkSession, folder: str) -> DataFrame:
    """Register the stored feeds in a catalog namespace, then run the catalog job on them."""
    database = "feeds"
    catalog.register_tables(spark, database, {"region_reports": feeds.national_path(folder),
                                              "world_reports": feeds.world_path(folder)})
    out = session.run_folder(spark, "reconcile_from_catalog")
    return reconcile_from_catalog(spark, "reconcile_from_catalog", database, f"{out}/report")


PUBLISHED_SCHEMA = ("FinalDate STRING, Country STRING, Province STRING, Latitude DOUBLE, Longitude DOUBLE, "
                    "Confirmed INT, Recovered INT, Deaths INT")


def publish_report_table(spark: SparkSession, report_df: DataFrame, table: str, path: str) -> DataFrame:
    """Publish a report as a typed, CSV-backed SQL table under ``path`` and read it back.

    The table is dropped (an external table: its files stay) and declared again
    over a new, empty version folder under ``path``, then filled from the report
    view; so publishing twice leaves the same rows and no file is deleted.
    """
    view = f"{table}_source"
    catalog.temp_view_sql(report_df.withColumn("Recovered", digits_to("Recovered", "int")), view, f"SELECT * FROM {view}")
    versions = [int(n[1:].split(".")[0]) for n in storage.list_children(spark, path)
                if n.startswith("v") and n[1:].split(".")[0].isdigit()]
    location = f"{path.rstrip('/')}/v{max(versions, default=0) + 1:010d}.{uuid.uuid4().hex[:8]}"
    catalog.drop_table(spark, table)
    spark.sql(
        f"CREATE TABLE {table} ({PUBLISHED_SCHEMA}) USING CSV "
        f"OPTIONS (path {catalog.sql_text(location)}, header 'true', ignoreLeadingWhiteSpace 'false', "
        f"ignoreTrailingWhiteSpace 'false')"
    )
    spark.sql(
        f"INSERT INTO TABLE {table} "
        f"SELECT Date, Country, Province, Latitude, Longitude, CAST(Confirmed AS INT), "
        f"Recovered, CAST(Deaths AS INT) FROM {view} ORDER BY Province, Confirmed, Date"
    )
    spark.catalog.dropTempView(view)
    return spark.table(table)


def publish_report_table_query(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the catalog-variant report of the stored feeds as the table ``report``."""
    report_df = catalog_report(feeds.national(spark, folder), feeds.world(spark, folder))
    out = session.run_folder(spark, "publish_report_table")
    return publish_report_table(spark, report_df, "report", f"{out}/report")


def export_report_parquet(report_df: DataFrame, path: str) -> DataFrame:
    """Export a report's full contents as Parquet files to ``path`` and return them as read back."""
    files.export_parquet(report_df, path)
    return report_df.sparkSession.read.parquet(path)


def export_report_parquet_query(spark: SparkSession, folder: str) -> DataFrame:
    out = session.run_folder(spark, "export_report_parquet")
    return export_report_parquet(report(spark, folder), f"{out}/report")


def deliver_report_query(spark: SparkSession, folder: str) -> DataFrame:
    """Deliver the catalog-variant report of the stored feeds as CSV with a header line, JSON lines and Parquet."""
    report_df = staged_report(catalog_report(feeds.national(spark, folder), feeds.world(spark, folder)), "deliver_report")
    out = session.run_folder(spark, "deliver_report")
    return files.deliver(report_df, [files.Target("csv", "csv", {"path": f"{out}/csv", "header": "true"}),
                                     files.Target("json", "json", {"path": f"{out}/json"}),
                                     files.Target("parquet", "parquet", {"path": f"{out}/parquet"})])


# Reference statements (DuckDB, over the stored tables as views) stating what the report queries return.

def _report_sql(national_excluded: list[str], global_excluded: list[str], recovered: str) -> str:
    n_ex = ", ".join("'" + v + "'" for v in national_excluded)
    g_ex = ", ".join("'" + v + "'" for v in global_excluded)
    return f"""
SELECT strftime(n.day, '%Y-%m-%d') AS Date, g.country_region AS Country, n.prname AS Province,
       g.lat AS Latitude, g.long AS Longitude, n.numconf AS Confirmed, {recovered} AS Recovered, g.deaths AS Deaths
FROM (SELECT {sql_day_first('date')} AS day, prname, numconf FROM region_reports
      WHERE prname NOT IN ({n_ex})) n
LEFT JOIN (SELECT {sql_iso('date')} AS day, country_region, province_state, lat, long, recovered, deaths
           FROM world_reports
           WHERE country_region = 'Arvenia' AND province_state IS NOT NULL
             AND province_state NOT IN ({g_ex})) g
  ON n.day = g.day AND n.prname = g.province_state"""


REPORT_SQL = _report_sql(NATIONAL_EXCLUDED, GLOBAL_EXCLUDED,
                         "CASE WHEN regexp_full_match(g.recovered, '[0-9]+') THEN TRY_CAST(g.recovered AS BIGINT) END")
CATALOG_REPORT_SQL = _report_sql(CATALOG_NATIONAL_EXCLUDED, CATALOG_GLOBAL_EXCLUDED, "g.recovered")
PUBLISHED_REPORT_SQL = f"""
SELECT Date AS FinalDate, Country, Province, Latitude, Longitude, CAST(Confirmed AS INTEGER) AS Confirmed,
       CASE WHEN regexp_full_match(Recovered, '[0-9]+') THEN TRY_CAST(Recovered AS INTEGER) END AS Recovered,
       CAST(Deaths AS INTEGER) AS Deaths
FROM ({CATALOG_REPORT_SQL}) r"""

DELIVER_REPORT_SQL = f"""
SELECT target, r.* FROM ({CATALOG_REPORT_SQL}) r CROSS JOIN (VALUES ('csv'), ('json'), ('parquet')) t(target)"""
