"""Alert notifications that don't repeat themselves."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from vitalstream import schemas as S
from vitalstream.functions.rules import NORMAL
from vitalstream.functions.time import MICROS_PER_MINUTE, micros_to_ts, ts_to_micros
from vitalstream.plans.common import alert_readings, labelled
from vitalstream.session import scratch_path
from vitalstream.streaming.jobs import each_record_once, start_append, table_stream

QUIET_US = 30 * MICROS_PER_MINUTE


def notification_events(records: DataFrame, quiet_us: int = QUIET_US) -> DataFrame:
    """Notifications of alerting readings, and readings held back by them.

    A notification of a patient's label holds back that patient's further
    readings with the label for ``quiet_us``.  Each row names a
    notification and how many readings of the micro-batch it held back, so
    one that holds readings back in several batches has several rows.
    Labels don't affect each other: state is the last notification of a
    patient and label.  A reading that comes in a later micro-batch than
    the notification after it is held back.
    """
    record = [*S.RECORD_ID, "timestamp"]
    readings = labelled(alert_readings(records, distinct=False, keep=record)).where(
        F.col("patient_id").isNotNull() & (F.col("alert") != NORMAL)
    )
    alerting = each_record_once(readings.select(*record, "patient_id", "alert"))

    def notify(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        # Most groups have a few readings, for which arrays are far cheaper than operations on data frames.
        columns = zip(*([batch[c].to_numpy() for c in ("at_us", "partition", "offset")] for batch in batches), strict=True)
        times, partitions, offsets = map(np.concatenate, columns)
        order = np.lexsort((offsets, partitions, times))
        times = times[order]

        def events(partition: Sequence, offset: Sequence, notified_us: Sequence, held_back: Sequence) -> pd.DataFrame:
            return pd.DataFrame(
                {"partition": partition, "offset": offset, "patient_id": key[0], "alert": key[1], "notified_us": notified_us, "held_back": held_back}
            )

        sent, at = [], 0
        if state.exists:
            partition, offset, notified_us = state.get
            at = int(times.searchsorted(notified_us + quiet_us))
            if at:
                yield events([partition], [offset], [notified_us], [at])
        while at < len(times):
            sent.append(at)
            at = int(times.searchsorted(times[at] + quiet_us))
        if sent:
            rows = order[sent]
            state.update((int(partitions[rows[-1]]), int(offsets[rows[-1]]), int(times[sent[-1]])))
            yield events(partitions[rows], offsets[rows], times[sent], np.diff(sent, append=len(times)) - 1)

    return (
        alerting.select("patient_id", "alert", "partition", "offset", ts_to_micros("timestamp").alias("at_us"))
        .groupBy("patient_id", "alert")
        .applyInPandasWithState(
            notify,
            "partition int, offset long, patient_id int, alert string, notified_us long, held_back long",
            "partition int, offset long, notified_us long",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )


def start_notifications(records: DataFrame, path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Appends notifications to the Parquet table that ``read_notifications`` reads."""
    return start_append(notification_events(records), checkpoint, fmt="parquet", path=path, available_now=available_now)


def read_notifications(spark: SparkSession, path: str) -> DataFrame:
    """One row per notification, with all readings that it held back so far."""
    events = spark.read.parquet(path)
    sent = events.groupBy("partition", "offset", "patient_id", "alert", "notified_us").agg(F.sum("held_back").alias("held_back"))
    return sent.select("partition", "offset", "patient_id", "alert", micros_to_ts("notified_us").alias("notified_at"), "held_back")


def alert_notifications(spark: SparkSession, base: str) -> DataFrame:
    """Notifications of all stored alerts records, replayed as a stream."""
    root = scratch_path(spark, "notifications")
    records = table_stream(spark, base, "alert_messages")
    start_notifications(records, f"{root}/table", f"{root}/checkpoint", available_now=True).awaitTermination()
    return read_notifications(spark, f"{root}/table")
