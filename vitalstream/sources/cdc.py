"""Decoding of change-capture messages into typed rows.

A broker record carries a UTF-8 JSON envelope in ``value``: ``before`` and
``after`` row images, ``op`` (``r`` snapshot, ``c``, ``u``, ``d``) and
capture times.  A null value is a tombstone.  Parsing uses ``from_json``
with a fixed schema, so unknown fields are skipped, a field of the wrong
JSON type becomes null while its siblings survive, and broken text gives
nulls instead of failing the job.  Only the fields a job reads are in the
schema; the ``source`` metadata, most of each message, is never
materialised.

All functions take and return DataFrames and work the same on batch and
streaming inputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalstream import schemas as S
from vitalstream.functions.json_types import is_json_object, parse_one, type_name
from vitalstream.functions.time import micros_to_ts

_ENV = "_env"


def project_once(df: DataFrame, keep: list[str], computed: list[Column]) -> DataFrame:
    """Selects ``keep`` and ``computed``, evaluating each computed column once per row.

    Catalyst pushes a filter through projections by substituting the
    projected expressions, so a later filter on a decoded field would parse
    the JSON again (once per reference) below the projection.  Emitting
    the computed columns through a one-row ``inline`` generator stops
    that: filters on generated columns stay above it, while filters on the
    kept record columns still reach the Parquet scan.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*computed))))


def decode_value(df: DataFrame, value: str = "value", out: str = "json_str") -> DataFrame:
    """Message bytes as UTF-8 text, next to the record's other columns."""
    return df.withColumn(out, F.col(value).cast("string"))


def parse_envelope(text: Column, row: T.StructType, before_key: str | None = None) -> Column:
    """Typed change envelope parsed from JSON text."""
    return parse_one(text, S.envelope(row, before_key=before_key))


def strict_text(row: T.StructType) -> T.StructType:
    """The schema with text fields as VARIANT, which keeps a number apart from a text."""
    return T.StructType(
        [T.StructField(f.name, T.VariantType() if isinstance(f.dataType, T.StringType) else f.dataType) for f in row.fields]
    )


def typed_field(parsed: Column, field: T.StructField) -> Column:
    """A field of a row parsed with :func:`strict_text`; null where a text field holds no JSON string."""
    if not isinstance(field.dataType, T.StringType):
        return parsed
    return F.when(type_name(parsed) == "STRING", F.variant_get(parsed, "$", "string"))


def parse_flat(text: Column, schema: T.StructType = S.VITALS_FLAT) -> Column:
    """A flat record parsed against ``schema``, top-level names only."""
    return parse_one(text, schema)


def after_image(df: DataFrame, row: T.StructType, keep: list[str] | None = None) -> DataFrame:
    """One typed row per message from its ``after`` image, whatever ``op`` is.

    Deletes, tombstones, broken text and envelopes without ``after`` give
    an all-null row.  ``keep`` lists record columns to carry along.
    """
    keep = list(keep or [])
    env = parse_envelope(F.col("value").cast("string"), strict_text(row))
    staged = df.select(*keep, env.alias(_ENV))
    return project_once(
        staged,
        keep,
        [
            F.col(f"{_ENV}.op").alias("op"),
            *[typed_field(F.col(f"{_ENV}.after.{f.name}"), f).alias(f.name) for f in row.fields],
        ],
    )


def decode_alert_readings(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Alerts records as typed readings with ``op`` and ``last_updated_ts``."""
    out = after_image(records, S.ALERT_ROW, keep)
    return out.withColumn("last_updated_ts", micros_to_ts("last_updated"))


def decode_with_raw_after(
    records: DataFrame,
    row: T.StructType,
    keep: list[str] | None = None,
    before_key: str | None = None,
    message_key: bool = False,
    with_parsed: bool = False,
) -> DataFrame:
    """Decodes envelopes keeping enough of ``after`` to tell its shape.

    Adds ``after_keys`` (number of keys of ``after`` when it is an object,
    else null), ``op``, the typed ``after`` fields,
    ``before_<before_key>`` and, with ``message_key``, ``key_<first row
    field>`` from the record key; with ``with_parsed``, ``parsed`` (the
    value is one JSON object).  ``after`` is read once with its types and
    once as a map, which a text that merely holds JSON is not.
    """
    keep = list(keep or [])
    text = F.col("value").cast("string")
    keys = F.size(parse_one(text, "struct<after: map<string, string>>")["after"])
    cols = [
        *keep,
        parse_envelope(text, strict_text(row), before_key).alias(_ENV),
        F.when(keys >= 0, keys).alias("after_keys"),
    ]
    if with_parsed:
        cols.append(is_json_object(text).alias("parsed"))
    first = row.fields[0]
    if message_key:
        key_schema = strict_text(T.StructType([first]))
        key_json = parse_one(F.col("key").cast("string"), key_schema)
        cols.append(key_json[first.name].alias(f"key_{first.name}"))
    staged = records.select(*cols)
    out = [
        *([F.col("parsed").alias("parsed")] if with_parsed else []),
        F.col("after_keys").alias("after_keys"),
        F.col(f"{_ENV}.op").alias("op"),
        *[typed_field(F.col(f"{_ENV}.after.{f.name}"), f).alias(f.name) for f in row.fields],
    ]
    if before_key is not None:
        out.append(typed_field(F.col(f"{_ENV}.before.{before_key}"), row[before_key]).alias(f"before_{before_key}"))
    if message_key:
        out.append(typed_field(F.col(f"key_{first.name}"), first).alias(f"key_{first.name}"))
    return project_once(staged, keep, out)


def has_object_after(after_keys: Column | str = "after_keys") -> Column:
    """True when ``after`` is a JSON object with at least one key."""
    c = F.col(after_keys) if isinstance(after_keys, str) else after_keys
    return F.coalesce(c > 0, F.lit(False))


def after_present(df: DataFrame) -> DataFrame:
    """Keeps messages whose ``after`` is a non-empty object; drops all others."""
    return df.where(has_object_after())


def key_present(df: DataFrame, key: str = "patient_id") -> DataFrame:
    """Drops rows whose key is falsy: null, and also 0 for an integer key."""
    c = F.col(key)
    dtype = df.schema[key].dataType
    if isinstance(dtype, T.StringType):
        return df.where(c.isNotNull() & (c != ""))
    return df.where(c.isNotNull() & (c != 0))
