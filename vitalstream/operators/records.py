"""Operators on broker records: copies, redeliveries and partition ranges.

A record is identified by (topic, partition, offset); rows equal on those
three are copies of one record.  Redelivered messages are different
records carrying the same key and value bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalstream.schemas import ARRIVAL_ORDER, RECORD_ID


def distinct_records(df: DataFrame, record_id: list[str] | None = None) -> DataFrame:
    """Keeps one row per record.

    Copies of a record are equal in every column, and decoding is
    deterministic, so grouping by all columns keeps exactly one row per
    record id.  That groups on the values themselves and runs as a hash
    aggregate combined map-side; keeping "any row per id" instead would
    carry the other columns through ``first()``, which for text columns
    falls back to a sort-based aggregate.  Pass ``record_id`` to keep one
    row per id when rows of one id may differ.  Apply it after decoding:
    the shuffle then moves narrow typed rows instead of the raw JSON bytes.
    """
    if record_id is not None:
        return df.dropDuplicates(record_id)
    return df.distinct()


def content_digest(c: str) -> F.Column:
    """SHA-256 of a binary column as hex text; null stays null.

    Grouping on digests moves 64 bytes per record through the shuffle
    instead of the whole message, and SHA-256 keeps messages that differ
    in any byte apart.
    """
    return F.sha2(F.col(c), 256)


def redelivery_groups(records: DataFrame) -> DataFrame:
    """Groups non-tombstone records by (topic, key bytes, value bytes).

    One row per group: topic, ``key`` (bytes of the group's key),
    ``copies`` (distinct records) and ``first`` (struct of timestamp,
    partition, offset of the first record by arrival).  A null key groups
    with null keys.  Copies of one record are removed on narrow rows
    before grouping.
    """
    narrow = records.where(F.col("value").isNotNull()).select(
        *RECORD_ID,
        "timestamp",
        "key",
        content_digest("key").alias("key_digest"),
        content_digest("value").alias("value_digest"),
    )
    live = distinct_records(narrow)
    return live.groupBy("topic", "key_digest", "value_digest").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct(*ARRIVAL_ORDER)).alias("first"),
        F.first("key").alias("key"),
    )


def first_of_each_message(records: DataFrame) -> DataFrame:
    """Keeps every tombstone once and, per (topic, key, value), the earliest record.

    The first position of each message comes from narrow rows (record id,
    arrival time and content digests) through an aggregate that combines
    map-side, so a message redelivered very often never lands in one
    task, and copies need no removal first.  All raw records, tombstones
    too, are then joined with those positions by record id; copies of a
    kept record are removed on the join's partitioning by record id, so
    the message bytes are read once more and move through a single shuffle.
    """
    live = records.where(F.col("value").isNotNull())
    firsts = (
        live.groupBy("topic", content_digest("key"), content_digest("value"))
        .agg(F.min(F.struct(*ARRIVAL_ORDER)).alias("first"))
        .select("topic", "first.partition", "first.offset", F.lit(True).alias("_is_first"))
    )
    # A merge join leaves the records partitioned and sorted by record id,
    # which is exactly what removing copies needs: no further shuffle or sort.
    # That holds for a left join; Spark moves a semi-join below a union of
    # topics, whose rows are no longer sorted.
    marked = records.join(firsts.hint("merge"), RECORD_ID, "left")
    kept = marked.where(F.col("value").isNull() | F.col("_is_first"))
    return kept.dropDuplicates(RECORD_ID).select(*records.columns)


def partition_offsets(records: DataFrame) -> DataFrame:
    """Per (topic, partition): offset range, record count, gaps, tombstones, newest time."""
    distinct = distinct_records(records.select(*RECORD_ID, "value", "timestamp").withColumn(
        "tomb", F.col("value").isNull()).drop("value"))
    agg = distinct.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("records"),
        F.count_if("tomb").alias("tombstones"),
        F.max("timestamp").alias("latest_ts"),
    )
    return agg.select(
        "topic",
        "partition",
        "first_offset",
        "last_offset",
        "records",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing"),
        "tombstones",
        "latest_ts",
    )
