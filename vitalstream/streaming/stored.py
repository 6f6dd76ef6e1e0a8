"""Streaming jobs run over the stored topics up to their end, and the tables they keep.

Each function replays a stored topic as a stream, waits until all of it is
read and returns what the job has stored.  State lies in the session's
checkpoint folder.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstream import schemas as S
from vitalstream.functions.time import micros_to_ts
from vitalstream.operators.ordering import first_n_by_key, global_position
from vitalstream.operators.state import BOARD_COLUMNS
from vitalstream.plans.vitals import MSG_ARRIVAL, TAIL_START, VITALS_MEASURES
from vitalstream.session import scratch_path
from vitalstream.sinks.snapshots import read_batches, read_snapshot
from vitalstream.streaming import jobs


def _delivered_board(spark: SparkSession, base: str, endpoint: str | None) -> DataFrame:
    root = scratch_path(spark, "delivered-board")
    records = jobs.table_stream(spark, base, "alert_messages")
    query = jobs.start_delivered_board(records, endpoint, f"{root}/table", f"{root}/checkpoint", available_now=True)
    query.awaitTermination()
    return read_snapshot(spark, f"{root}/table")


def peak_alert_board(spark: SparkSession, base: str, endpoint: str | None = None) -> DataFrame:
    """The last delivered board: all-time peak vitals per patient with their labels.

    Every micro-batch stores the whole board and posts its rows to
    ``endpoint``, if there is one.
    """
    return _delivered_board(spark, base, endpoint).select(*BOARD_COLUMNS)


def peak_board_payloads(spark: SparkSession, base: str, endpoint: str | None = None) -> DataFrame:
    """The JSON text of each patient's row as the last micro-batch delivered it."""
    return _delivered_board(spark, base, endpoint).select("patient_id", "payload")


def event_alert_relay(spark: SparkSession, base: str, endpoint: str | None = None) -> DataFrame:
    """The relayed readings: every alerts record once, labelled, posted to ``endpoint`` if there is one, and printed."""
    root = scratch_path(spark, "event-relay")
    records = jobs.table_stream(spark, base, "alert_messages")
    for query in jobs.start_event_relay(records, endpoint, f"{root}/checkpoint", available_now=True, table=f"{root}/table"):
        query.awaitTermination()
    return read_batches(spark, f"{root}/table")


def vitals_console_tail(spark: SparkSession, base: str, start: datetime.datetime = TAIL_START) -> DataFrame:
    """Vitals records arriving at or after ``start``, as typed new-row images: printed, stored and returned."""
    root = scratch_path(spark, "console-tail")
    records = jobs.table_stream(spark, base, "vitals_messages").where(F.col("timestamp") >= F.lit(start))
    printed = jobs.start_console_tail(records, f"{root}/console", available_now=True)
    kept = jobs.start_append(
        jobs.tail_rows(records), f"{root}/checkpoint", fmt="parquet", path=f"{root}/table", available_now=True
    )
    for query in (printed, kept):
        query.awaitTermination()
    return spark.read.parquet(f"{root}/table")


def live_vitals_feed(spark: SparkSession, base: str) -> DataFrame:
    """The stored live feed, newest line first: every kept vitals change once, with its status."""
    root = scratch_path(spark, "live-feed")
    records = jobs.table_stream(spark, base, "vitals_messages")
    jobs.start_live_feed(records, f"{root}/table", f"{root}/checkpoint", available_now=True).awaitTermination()
    newest_first = [F.col(c).desc() for c in MSG_ARRIVAL]
    ranked = global_position(spark.read.parquet(f"{root}/table"), newest_first, "feed_position")
    return ranked.select("feed_position", "patient_id", *VITALS_MEASURES, "status")


def latest_vitals_status(spark: SparkSession, base: str) -> DataFrame:
    """The stored board of the last arrived vitals per patient, with their status."""
    root = scratch_path(spark, "latest-vitals")
    records = jobs.table_stream(spark, base, "vitals_messages")
    jobs.start_latest_vitals_store(records, f"{root}/table", f"{root}/checkpoint", available_now=True).awaitTermination()
    return read_snapshot(spark, f"{root}/table")


def latest_ten_board(spark: SparkSession, base: str) -> DataFrame:
    """The ten lowest patient ids of the stored table of last received readings."""
    root = scratch_path(spark, "latest-readings")
    records = jobs.table_stream(spark, base, "alert_messages")
    jobs.start_latest_readings_store(records, f"{root}/table", f"{root}/checkpoint", available_now=True).awaitTermination()
    board = first_n_by_key(read_snapshot(spark, f"{root}/table"), "patient_id", 10)
    return board.select("position", *S.ALERT_FIELDS, "last_updated_ts", "alert", "battery_status")


def vitals_table_mirror(spark: SparkSession, base: str) -> DataFrame:
    """The vitals table as its stored changes leave it."""
    root = scratch_path(spark, "vitals-mirror")
    records = jobs.table_stream(spark, base, "vitals_messages")
    jobs.start_vitals_mirror(records, f"{root}/changes", f"{root}/checkpoint", available_now=True).awaitTermination()
    mirror = jobs.read_mirror(spark, f"{root}/changes")
    return mirror.select("patient_id", micros_to_ts("timestamp").alias("timestamp"), *VITALS_MEASURES)


def alert_table_mirror(spark: SparkSession, base: str) -> DataFrame:
    """The alerts table as its stored changes leave it."""
    root = scratch_path(spark, "alert-mirror")
    records = jobs.table_stream(spark, base, "alert_messages")
    jobs.start_alert_mirror(records, f"{root}/changes", f"{root}/checkpoint", available_now=True).awaitTermination()
    mirror = jobs.read_mirror(spark, f"{root}/changes")
    return mirror.withColumn("last_updated", micros_to_ts("last_updated")).withColumnRenamed("last_updated", "last_updated_ts")
