"""Strict number parsing for text columns such as the global feed's ``recovered``.

Spark's own casts trim spaces and accept forms such as ``1.5d``; these helpers
read a value only when the whole text has the stated shape.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS = r"\A[0-9]+\z"
SIGNED_DIGITS = r"\A-?[0-9]+\z"
DECIMAL = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
NOT_FINITE = r"\A(NaN|[+-]?Inf(inity)?)\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_to(c: str | Column, type_name: str = "bigint") -> Column:
    """The integer when the text is only ASCII digits and fits ``type_name``, else NULL."""
    text = _col(c)
    return F.when(text.rlike(DIGITS), text.try_cast(type_name))


def whole_number(c: str | Column, type_name: str = "bigint") -> Column:
    """The integer when the text is digits with an optional leading minus and fits, else NULL."""
    text = _col(c)
    return F.when(text.rlike(SIGNED_DIGITS), text.try_cast(type_name))


def finite_decimal(c: str | Column) -> Column:
    """The double when the text is a plain decimal number with a finite value, else NULL."""
    text = _col(c)
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL) & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def any_double(c: str | Column) -> Column:
    """The double when the text is a decimal number, ``NaN`` or an infinity, else NULL."""
    text = _col(c)
    return F.when(text.rlike(DECIMAL) | text.rlike(NOT_FINITE), text.try_cast("double"))
