"""The two daily feeds: their expected columns and a reader that binds columns by name.

A positional schema over a file that lost a column silently shifts every later
value into the wrong column. These readers compare the header (or the stored
schema) with the expected names, fail naming what is missing, and select by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, DateType, DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

_TYPES = {"bigint": LongType(), "int": IntegerType(), "string": StringType(), "double": DoubleType(),
          "date": DateType(), "timestamp": TimestampType(), "binary": BinaryType()}


def simple_schema(ddl: str) -> StructType:
    """A schema from ``"name type, ..."`` with simple type names; needs no running session."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(StructField(name.strip("`"), _TYPES[type_name.lower()], True))
    return StructType(fields)


NATIONAL_SCHEMA = simple_schema(
    "pruid bigint, prname string, prnamefr string, date string, numconf bigint, numdeaths bigint, "
    "numtested bigint, numrecover bigint, percentactive double, numtoday bigint, numdeathstoday bigint, "
    "numtestedtoday bigint, numrecoveredtoday bigint"
)

GLOBAL_SCHEMA = simple_schema(
    "date string, country_region string, province_state string, lat double, long double, "
    "confirmed bigint, recovered string, deaths bigint"
)

# CSV options that keep text exactly as written: no trimming of leading or trailing spaces.
KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


class MissingColumnsError(ValueError):
    """An input lacks columns that a job binds by name."""


def check_columns(found: list[str], expected: list[str], source: str) -> None:
    missing = [c for c in expected if c not in found]
    if missing:
        raise MissingColumnsError(f"{source} lacks expected columns {missing}; found {found}")


def read_csv_header(spark: SparkSession, path: str, sep: str = ",") -> list[str]:
    """Column names from the header line of the CSV at ``path`` (reads one line)."""
    return spark.read.options(header="true", sep=sep, **KEEP_SPACES).csv(path).columns


def read_feed(spark: SparkSession, path: str, schema: StructType, fmt: str = "csv", **options: str) -> DataFrame:
    """Read a feed, check its columns by name and return exactly ``schema``'s columns and types.

    CSV is read as text with its header and each column is cast by name with
    ``try_cast``, so a missing or reordered column is caught, never shifted. With
    ``enforceSchema`` off, Spark also checks the header of every file against the
    first one, so a later file whose columns drifted fails the read instead of
    being bound by position.
    """
    names = schema.fieldNames()
    if fmt == "csv":
        raw = spark.read.options(header="true", enforceSchema="false", **KEEP_SPACES, **options).csv(path)
    else:
        raw = spark.read.options(**options).format(fmt).load(path)
    check_columns(raw.columns, names, path)
    return raw.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name)
                        if raw.schema[f.name].dataType != f.dataType else F.col(f"`{f.name}`")
                        for f in schema.fields])


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def national(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "region_reports")


def world(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "world_reports")


def national_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/region_reports.parquet"


def world_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/world_reports.parquet"
