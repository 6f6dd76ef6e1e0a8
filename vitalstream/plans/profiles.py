"""What change messages really hold, whatever their declared schemas say."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstream import schemas as S
from vitalstream.plans.common import alert_records, vitals_records

JSON_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "fraction"}


def _no_number(text: str) -> None:
    raise ValueError(f"{text} is not JSON")


def field_types(message: bytes) -> set[tuple[str, str]]:
    """Path and JSON type of every member at every depth; none if the message is not one JSON object.

    A number written with a point or an exponent is a fraction, also 72.0.
    """
    try:
        whole = json.loads(message.decode(errors="replace"), parse_constant=_no_number)
    except (ValueError, RecursionError):
        return set()
    found, objects = set(), [("", whole)] if isinstance(whole, dict) else []
    while objects:
        prefix, members = objects.pop()
        for name, value in members.items():
            found.add((prefix + name, JSON_TYPES[type(value)]))
            if isinstance(value, dict):
                objects.append((f"{prefix}{name}.", value))
    return found


def field_profile(records: DataFrame) -> DataFrame:
    """Per topic, path and JSON type: how many records hold it, and the first and last broker time.

    Each task adds its messages up, so that only one row for each path and
    type leaves it, however many messages it read.
    """
    distinct = records.select(*S.RECORD_ID, F.unix_micros("timestamp").alias("us"), "value").where(
        F.col("value").isNotNull()
    ).dropDuplicates(S.RECORD_ID)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple[str, str, str], list[int]] = {}
        for batch in batches:
            for topic, us, value in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                for path, kind in field_types(value):
                    entry = seen.setdefault((topic, path, kind), [0, us, us])
                    entry[:] = entry[0] + 1, min(entry[1], us), max(entry[2], us)
        rows = [(*key, *entry) for key, entry in seen.items()]
        names = ["topic", "path", "json_type", "records", "first", "last"]
        types = [pa.string()] * 3 + [pa.int64()] * 3
        columns = list(zip(*rows, strict=True)) or [[]] * 6
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    counted = distinct.select("topic", "us", "value").mapInArrow(
        count, "topic string, path string, json_type string, records long, first long, last long"
    )
    return counted.groupBy("topic", "path", "json_type").agg(
        F.sum("records").alias("records"),
        F.timestamp_micros(F.min("first")).alias("first_seen"),
        F.timestamp_micros(F.max("last")).alias("last_seen"),
    )


def message_field_profile(spark: SparkSession, base: str) -> DataFrame:
    """Fields and JSON types of the change messages of both topics."""
    return field_profile(alert_records(spark, base).unionByName(vitals_records(spark, base)))
