"""Intermediate tables in the shared folder of a run, and a name for every row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewise.session import run_folder


#: Rows of a few numbers each that are worth a file of their own.
ROWS_A_FILE = 1 << 19


def stored(df: DataFrame, label: str, most_rows: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and return it read back.

    Later steps then start from files that every executor can read, so the loss of an
    executor repeats only the step at hand, and an iteration's plan stays short.

    A table of a few numbers a row that has ``most_rows`` rows at most is first gathered
    into as few files as these fill. Else every task writes one, however few rows it has,
    and on a local disk each file can cost the start of a process that sets its permissions.
    """
    if most_rows is not None:
        df = df.repartition(most_rows // ROWS_A_FILE + 1)
    folder = run_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def row_mark() -> Column:
    """A hash of a document's id and text, which names a row also where ids are missing or repeated."""
    return F.xxhash64("doc_id", "text").alias("mark")
