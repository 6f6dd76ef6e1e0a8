"""Per-key state: all-time peaks and the last arrived row.

Both are plain aggregates, so Spark combines them map-side before the
shuffle: a patient holding a third of all readings still sends one
partial row per map task, never its whole history to one task.  The same
definitions serve a batch table and a streaming query's running state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalstream.functions.rules import alert_label, battery_status

# Board columns in delivery order.
BOARD_MEASURES = [
    "last_updated_ts",
    "temperature",
    "systolic_bp",
    "diastolic_bp",
    "heart_rate",
    "oxygen_saturation",
    "device_battery_level",
]
BOARD_COLUMNS = ["patient_id", *BOARD_MEASURES, "alert", "battery_status"]


def peak_by_key(df: DataFrame, key: str | Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Independent maximum of each column per key, nulls skipped.

    A row may mix values of different readings.  A null key is one group.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(*[F.max(c).alias(c) for c in cols])


def peak_alerts(df: DataFrame, key: str = "patient_id") -> DataFrame:
    """The peak board: per-key maxima, then alert and battery labels on the maxima.

    Labels are computed after the aggregate and never aggregated
    themselves, which keeps the aggregate numeric (hash-based) and lets
    Catalyst drop any label column computed upstream.
    """
    peaks = peak_by_key(df, key, BOARD_MEASURES)
    return peaks.withColumns(
        {"alert": alert_label(), "battery_status": battery_status()}
    ).select(key, *BOARD_MEASURES, "alert", "battery_status")


def latest_by_key(
    df: DataFrame, key: str | Sequence[str], order: Sequence[str], cols: Sequence[str]
) -> DataFrame:
    """The whole row with the largest ``order`` per key.

    ``max_by`` over a struct keeps the row whole, so nulls in the last row
    stay null instead of being filled from earlier rows.
    """
    keys = [key] if isinstance(key, str) else list(key)
    last = F.max_by(F.struct(*[F.col(c) for c in cols]), order_struct(order))
    return df.groupBy(*keys).agg(last.alias("_last")).select(*keys, "_last.*")


def order_struct(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])
