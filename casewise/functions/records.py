"""JSON messages, typed-attribute items and delimited upload lines as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fields of a daily-count message and the Spark type each is read as.
MESSAGE_FIELDS = [
    ("Date", "string"),
    ("Province", "string"),
    ("Confirmed", "int"),
    ("Recovered", "int"),
    ("Deaths", "int"),
    ("NumberToday", "int"),
]

# Fields of one upload line, in file order; they are also the attributes of a stored item.
ITEM_FIELDS = [
    "id",
    "prname",
    "date",
    "numconf",
    "numdeaths",
    "numtested",
    "numrecover",
    "numtoday",
    "numdeathstoday",
    "numtestedtoday",
    "numrecoveredtoday",
]

# Attributes a JSON put request may set; the daily fields are left NULL by a put.
PUT_FIELDS = ["prname", "date", "numconf", "numdeaths", "numtested", "numrecover"]

UPLOAD_HEADER = ",".join(ITEM_FIELDS)

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Readings of JSON that its standard does not allow.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Everything up to a number outside any string, and the number.
_NUMBER = r'\G([^"0-9-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"0-9-]*+)*+)(-?[0-9][0-9.eE+-]*+)'


def json_object(text: str | Column, fields: list[str]) -> Column:
    """The named fields of a text as a struct of VARIANTs; NULL unless the text is exactly one JSON object.

    Of a field that is given twice the last value counts; other fields are ignored. The parser stops
    at the end of the first value, so the text is parsed inside a list that a mark closes: with
    anything before or after the object, the list isn't just the object and the mark.
    """
    text = _col(text)
    mark = F.xxhash64(text)
    schema = ", ".join([f"`{f}`: variant" for f in fields] + ["__mark: bigint"])
    listed = F.from_json(F.concat(F.lit("["), text, F.lit(',{"__mark":'), mark.cast("string"), F.lit("}]")),
                         f"array<struct<{schema}>>", _STRICT)
    # One element to transform, so that the parsed list is named once and the text parsed once.
    return F.get(F.transform(F.array(listed), lambda found: F.when(
        (F.size(found) == 2) & (F.get(found, 1)["__mark"] == mark), F.get(found, 0))), 0)


def json_string(value: Column) -> Column:
    """The text of a VARIANT that is a JSON string, else NULL."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def json_int32(value: Column) -> Column:
    """The number of a VARIANT that is a JSON integer of at most 32 bits, else NULL."""
    as_long = F.try_variant_get(value, "$", "bigint")
    return F.when((F.schema_of_variant(value) == "BIGINT") & as_long.between(_INT_MIN, _INT_MAX), as_long.cast("int"))


def json_scalar_texts(text: str | Column, fields: list[str]) -> Column:
    """The named fields of a JSON object as a struct of text: strings as given, numbers as the text spells them.

    A field that is absent, null or nested is NULL. A parsed number has lost its spelling
    (``1.50``, ``1e3``), so numbers are put in quotes before the text is parsed.
    """
    quoted = json_object(F.regexp_replace(_col(text), _NUMBER, '$1"$2"'), fields)
    return F.get(F.transform(F.array(quoted), lambda found: F.struct(*[
        F.when(F.schema_of_variant(found[f]).isin("STRING", "BOOLEAN"), F.try_variant_get(found[f], "$", "string")).alias(f)
        for f in fields])), 0)


def message_columns(value: str | Column) -> list[Column]:
    """The six typed fields of a daily-count message held as UTF-8 JSON bytes or text.

    Strings must be JSON strings and counts JSON integers fitting 32 bits; any other
    kind, a missing field or JSON null gives NULL. Extra fields are ignored, and a
    value that is not one JSON object gives NULL in all six; of a repeated field
    the last value counts. The text is parsed once into a struct holding each
    field as a VARIANT, whose kind is then checked, so even where Spark repeats the
    expression (a filter pushed below the projection) a field costs one parse.
    """
    return _fields_of(_message_struct(_col(value)))


def _message_struct(value: Column) -> Column:
    return json_object(value.cast("string"), [name for name, _ in MESSAGE_FIELDS])


def _fields_of(parsed: Column) -> list[Column]:
    return [(json_string if kind == "string" else json_int32)(parsed[name]).alias(name) for name, kind in MESSAGE_FIELDS]


def with_message_fields(df: DataFrame, value: str = "value", keep: list[str | Column] | None = None) -> DataFrame:
    """``keep`` and the six message fields of :func:`message_columns`, parsing each message once.

    The parsed struct is its own projection; Spark does not merge an expensive
    expression into a projection that uses it many times, so each row is parsed
    once rather than once per field.
    """
    keep = keep or []
    kept = [F.col(k) if isinstance(k, str) else k for k in keep]
    parsed = df.select(*kept, _message_struct(F.col(value)).alias("__message"))
    names = [c for c in parsed.columns if c != "__message"]
    return parsed.select(*names, *_fields_of(F.col("__message")))


def typed_item(columns: list[str]) -> Column:
    """A struct mapping each non-NULL attribute to ``{"S": value}``; NULL attributes are left out by ``to_json``."""
    return F.struct(*[F.when(F.col(c).isNotNull(), F.struct(F.col(c).alias("S"))).alias(c) for c in columns])


def typed_item_json(columns: list[str]) -> Column:
    """Compact JSON text of :func:`typed_item`, e.g. ``{"id":{"S":"1000-20200320"}}``."""
    return F.to_json(typed_item(columns))


TYPED_ITEM_SCHEMA = "map<string,struct<S:string>>"


def split_line(line: str | Column, names: list[str]) -> list[Column]:
    """Comma-split a line without quoting and name fields by position; empty or absent fields are NULL."""
    parts = F.split(_col(line), ",", -1)
    return [F.nullif(F.get(parts, i), F.lit("")).alias(n) for i, n in enumerate(names)]
