"""casewise: daily per-region case statistics from several feeds, on Spark.

The library reconciles a national and a global daily feed into one report, builds
the tables behind a dashboard, checks keys, loads catalog and JDBC tables, keeps a
keyed item store up to date from uploaded files and API requests, and reshapes a
JSON message stream. Every job is a Spark DataFrame plan; paths and names are
arguments.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
