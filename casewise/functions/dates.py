"""Strict day parsing.

The feeds mix date spellings (``08-03-2020``, ``8-3-2020``, `` 08-03-2020``,
``2020-03-08``, ``31-04-2020``). A day is read only when the text has exactly the
expected shape and names a real calendar day; anything else becomes NULL and no
row fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FIRST = "dd-MM-yyyy"
ISO = "yyyy-MM-dd"

# The exact text shape each pattern accepts: two-digit day and month, four-digit year.
_SHAPES = {
    DAY_FIRST: r"\A[0-9]{2}-[0-9]{2}-[0-9]{4}\z",
    ISO: r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}


# The spellings that :func:`any_day` reads, spaces around them aside.
_DAY_MONTH_YEAR = r"\A[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}\z"
_YEAR_MONTH_DAY = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_MONTH_DAY_SHORT_YEAR = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_day(c: str | Column, pattern: str = DAY_FIRST) -> Column:
    """DateType value of ``c`` when it reads strictly as ``pattern``, else NULL.

    Once the shape is checked, the text is rearranged to ISO order and cast; the
    cast rejects days that do not exist (``31-04-2020``). This is cheaper per row
    than a pattern-driven parser and accepts exactly the same texts.
    """
    text = _col(c)
    if pattern == ISO:
        iso = text
    elif pattern == DAY_FIRST:
        iso = F.concat(F.substring(text, 7, 4), F.lit("-"), F.substring(text, 4, 2), F.lit("-"),
                       F.substring(text, 1, 2))
    else:
        raise ValueError(f"unsupported day pattern {pattern!r}")
    return F.when(text.rlike(_SHAPES[pattern]), iso.try_cast("date"))


def any_day(c: str | Column) -> Column:
    """DateType value of ``8-3-2020``, ``2020-3-8`` or ``3/8/20``, spaces around it ignored; else NULL.

    Days and months have one or two digits; a year of two digits is one of this century.
    """
    text = F.trim(_col(c))
    parts = F.split(text, "[-/]")
    first, second, third = (F.get(parts, i) for i in range(3))
    return (F.when(text.rlike(_DAY_MONTH_YEAR), F.concat_ws("-", third, second, first).try_cast("date"))
            .when(text.rlike(_YEAR_MONTH_DAY), text.try_cast("date"))
            .when(text.rlike(_MONTH_DAY_SHORT_YEAR), F.concat(F.lit("20"), F.concat_ws("-", third, first, second)).try_cast("date")))


def strict_midnight(c: str | Column, pattern: str = DAY_FIRST) -> Column:
    """Midnight (``timestamp_ntz``) of :func:`strict_day`, else NULL."""
    return strict_day(c, pattern).cast("timestamp_ntz")


def iso_text(day: str | Column) -> Column:
    """A DateType column rendered as ``yyyy-MM-dd`` text."""
    return F.date_format(_col(day), ISO)


# SQL (DuckDB dialect) spellings of the strict day readers, for reference statements.
def sql_day_first(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match({expr}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') "
            f"THEN CAST(try_strptime({expr}, '%d-%m-%Y') AS DATE) END")


def sql_iso(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({expr}, '%Y-%m-%d') AS DATE) END")


def sql_any_day(expr: str) -> str:
    text = f"trim({expr}, ' ')"
    return (f"CASE WHEN regexp_full_match({text}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') "
            f"THEN CAST(try_strptime({text}, '%d-%m-%Y') AS DATE) "
            f"WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
            f"THEN CAST(try_strptime({text}, '%Y-%m-%d') AS DATE) "
            f"WHEN regexp_full_match({text}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{2}}') "
            f"THEN CAST(try_strptime(regexp_replace({text}, '/([0-9]+)$', '/20\\1'), '%m/%d/%Y') AS DATE) END")
