"""The capture side of a change feed: snapshots and topic routing.

``cdc_snapshot`` publishes a table's rows as snapshot change messages
(``op`` 'r'), as a capture connector does on its initial snapshot.
``route_changes`` keeps the changes of the included tables and names their
topics ``<prefix>.<schema>.<table>``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalstream.functions.time import ntz_to_micros, ts_to_micros

TRUNCATE_OP = "t"


def _micros(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampNTZType):
        return ntz_to_micros(c)
    if isinstance(dtype, T.TimestampType):
        return ts_to_micros(c)
    return c


def cdc_snapshot(
    df: DataFrame,
    key: str,
    topic: str,
    captured_at_ms: Column | int | None = None,
    op: str = "r",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Each row as a snapshot message: topic, JSON key and JSON envelope value.

    The key is ``{"<key>": <value>}``; the value holds ``before`` null,
    ``after`` with every column under its own name (times as integer
    microseconds since 1970-01-01 of their wall clock), ``op`` 'r' and
    ``ts_ms``.  Nulls are written as null.  ``captured_at_ms`` defaults to
    the query's current time.  With another ``op`` the messages tell of
    single changes; columns in ``carry`` stay beside the message.
    """
    if captured_at_ms is None:
        ts_ms = F.unix_millis(F.current_timestamp())
    elif isinstance(captured_at_ms, int):
        ts_ms = F.lit(captured_at_ms).cast("long")
    else:
        ts_ms = captured_at_ms
    after = F.struct(
        *[_micros(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields if f.name not in carry]
    )
    envelope = F.struct(
        F.lit(None).cast("string").alias("before"),
        after.alias("after"),
        F.lit(op).alias("op"),
        ts_ms.alias("ts_ms"),
    )
    keep_nulls = {"ignoreNullFields": "false"}
    return df.select(
        *carry,
        F.lit(topic).alias("topic"),
        F.to_json(F.struct(F.col(key).alias(key)), keep_nulls).alias("key"),
        F.to_json(envelope, keep_nulls).alias("value"),
    )


def included_table(schema_col: str, table_col: str, include: Sequence[str]) -> Column:
    """True when '<schema>.<table>' equals an include entry exactly.

    Each entry is expanded into (schema, table) equality pairs, one per dot
    it contains, so the test is exact and Parquet can push it down.
    """
    cond = F.lit(False)
    for entry in include:
        for i, ch in enumerate(entry):
            if ch == ".":
                pair = (F.col(schema_col) == entry[:i]) & (F.col(table_col) == entry[i + 1 :])
                cond = cond | pair
    return cond


def route_changes(changes: DataFrame, include: Sequence[str], prefix: str) -> DataFrame:
    """Changes of the included tables, truncates excluded, with their topic names."""
    kept = changes.where(
        included_table("schema_name", "table_name", include) & (F.col("op") != TRUNCATE_OP)
    )
    return kept.withColumn("topic", F.concat_ws(".", F.lit(prefix), "schema_name", "table_name"))
