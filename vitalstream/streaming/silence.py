"""Alarms for patients whose device has gone silent."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from vitalstream.plans.common import ALERT_READINGS_SQL, alert_readings
from vitalstream.session import scratch_path
from vitalstream.streaming.jobs import start_append, table_stream

SILENT_AFTER_MS = 30 * 60 * 1000


def silence_events(records: DataFrame, silent_after_ms: int = SILENT_AFTER_MS) -> DataFrame:
    """Alarms raised and cleared: patient_id, last_heard_ms, cleared_ms (null while the patient is silent).

    Only the broker times of a patient's readings count.  Each patient's
    state is the time of the last reading, and a timer raises the alarm
    when the topic's time, that of any record, has gone on for longer than
    ``silent_after_ms``.  A silence that ends gives a second row.  A reading
    that comes in a later micro-batch than a newer one of the patient
    changes nothing.
    """
    timed = records.withWatermark("timestamp", "0 seconds")
    heard = alert_readings(timed, distinct=False, keep=["timestamp"], fields=["patient_id"]).where(
        F.col("patient_id").isNotNull()
    )

    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last = state.get[0] if state.exists else None
        events = []
        if state.hasTimedOut:
            events.append((key[0], last, None))
        else:
            now = state.getCurrentWatermarkMs()
            for time in sorted({int(t) for batch in batches for t in batch["heard_ms"]}):
                if last is not None and time - last > silent_after_ms:
                    events.append((key[0], last, time))
                last = time if last is None else max(last, time)
            state.update((last,))
            if last + silent_after_ms < now:
                events.append((key[0], last, None))
            else:
                state.setTimeoutTimestamp(last + silent_after_ms)
        if events:
            # Plain objects hold whole numbers beside nulls, and cost far less for a few rows than a nullable type.
            yield pd.DataFrame(events, columns=["patient_id", "last_heard_ms", "cleared_ms"], dtype=object)

    return (
        heard.select("patient_id", "timestamp", F.unix_millis("timestamp").alias("heard_ms"))
        .groupBy("patient_id")
        .applyInPandasWithState(
            follow,
            "patient_id int, last_heard_ms long, cleared_ms long",
            "last_ms long",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )


def start_silence_alarms(records: DataFrame, path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Appends alarms raised and cleared to the Parquet table that ``read_alarms`` reads."""
    return start_append(silence_events(records), checkpoint, fmt="parquet", path=path, available_now=available_now)


def read_alarms(spark: SparkSession, path: str, silent_after_ms: int = SILENT_AFTER_MS) -> DataFrame:
    """One row for each silence, with cleared_at null while it lasts."""
    events = spark.read.schema("patient_id int, last_heard_ms long, cleared_ms long").parquet(path)
    return events.groupBy("patient_id", "last_heard_ms").agg(F.max("cleared_ms").alias("cleared_ms")).select(
        "patient_id",
        F.timestamp_millis("last_heard_ms").alias("last_heard"),
        F.timestamp_millis(F.col("last_heard_ms") + silent_after_ms).alias("raised_at"),
        F.timestamp_millis("cleared_ms").alias("cleared_at"),
    )


def silence_alarms(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Silences of all patients in the stored records, replayed as a stream."""
    root = root or scratch_path(spark, "silence-alarms")
    records = table_stream(spark, base, "alert_messages")
    start_silence_alarms(records, f"{root}/events", f"{root}/checkpoint", available_now=True).awaitTermination()
    return read_alarms(spark, f"{root}/events")


# Reference SQL (DuckDB, tables as views under their names).
SILENCE_ALARMS_SQL = f"""
SELECT patient_id, heard AS last_heard, heard + INTERVAL 30 MINUTE AS raised_at, next AS cleared_at
FROM (
  SELECT patient_id, "timestamp" AS heard, lead("timestamp") OVER (PARTITION BY patient_id ORDER BY "timestamp") AS next
  FROM (SELECT DISTINCT patient_id, "timestamp" FROM ({ALERT_READINGS_SQL}) WHERE patient_id IS NOT NULL)
)
WHERE coalesce(next, (SELECT max("timestamp") FROM alert_messages)) > heard + INTERVAL 30 MINUTE"""
