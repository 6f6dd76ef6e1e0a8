"""JSON value types, for validating change messages and insert requests.

``from_json`` quietly turns a value of the wrong type into null, which is
right for decoding but hides the fault.  Validation needs the JSON type
of each field, which Spark's VARIANT type keeps: ``schema_of_variant``
names it (BIGINT for integers, DECIMAL or DOUBLE for other numbers,
STRING, BOOLEAN, OBJECT<...>, ARRAY<...>, VOID for null).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER = "integer"
NUMBER = "number"
STRING = "string"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# JSON has neither single-quoted strings nor NaN; Spark's reader accepts both unless told otherwise.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_one(text: Column | str, schema: T.DataType | str) -> Column:
    """The value of a text that is exactly one JSON value of the given type, else null.

    Spark's reader stops after the first value.  Read as the only element
    of an array, a text with anything behind that value does not parse.
    """
    kind = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    whole = F.from_json(F.concat(F.lit("["), _c(text), F.lit("]")), T.ArrayType(kind), STRICT)
    # Bound to a name, so that the text is read once for both uses.
    return F.transform(F.array(whole), lambda values: F.when(F.size(values) == 1, F.get(values, F.lit(0))))[0]


def is_json_object(text: Column | str) -> Column:
    """True when the text is one well-formed JSON object; false for null."""
    return parse_one(text, T.MapType(T.StringType(), T.StringType())).isNotNull()


def parse_variant(text: Column | str) -> Column:
    """JSON text as a VARIANT, null when it does not parse."""
    return F.try_parse_json(_c(text))


def field(v: Column, name: str) -> Column:
    """Sub-value ``name`` of a VARIANT object (SQL null when absent)."""
    return F.variant_get(v, f"$.{name}", "variant")


def type_name(v: Column) -> Column:
    """JSON type of a VARIANT as Spark names it; null for SQL null."""
    return F.schema_of_variant(v)


def is_json_null(v: Column) -> Column:
    """True for an absent value or a JSON null."""
    return is_null_type_name(type_name(v))


def is_null_type_name(t: Column) -> Column:
    """True for the type name of an absent value or a JSON null."""
    return t.isNull() | (t == "VOID")


def has_type(v: Column, kind: str) -> Column:
    """True when a present, non-null value has JSON type ``kind``."""
    return has_type_name(type_name(v), kind)


def wrong_type_name(t: Column, kind: str) -> Column:
    """True when a type name is of a present, non-null value not of JSON type ``kind``."""
    return ~is_null_type_name(t) & ~has_type_name(t, kind)


def is_fraction(text: Column) -> Column:
    """True for the text of a JSON number written with a point or an exponent, such as 72.0.

    A VARIANT keeps such a number as an integer where its value is one.
    """
    return F.coalesce(text.rlike("[.eE]"), F.lit(False))


def has_type_name(t: Column, kind: str) -> Column:
    """True when type name ``t`` is JSON type ``kind``."""
    if kind == INTEGER:
        return (t == "BIGINT") | t.rlike(r"^DECIMAL\(\d+,0\)$")
    if kind == NUMBER:
        return (t == "BIGINT") | t.startswith("DECIMAL") | (t == "DOUBLE") | (t == "FLOAT")
    if kind == STRING:
        return t == "STRING"
    raise ValueError(f"unknown JSON type {kind!r}")
