"""Patient boards built from the alerts change feed.

Each function takes a SparkSession and the folder holding the stored
tables and returns a DataFrame; nothing is collected.  The peak board
keeps all-time maxima per patient (so an alert, once raised, never
clears); the latest board keeps the whole last-arrived reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstream import schemas as S
from vitalstream.functions.rules import (
    ALERT_LABELS,
    BATTERY_LABELS,
    LOW_BATTERY,
    NORMAL,
    alert_label,
    alert_severity,
    battery_band,
    battery_status,
)
from vitalstream.functions.text import format_vitals, row_to_json
from vitalstream.operators.ordering import first_n_by_key, global_position
from vitalstream.operators.state import BOARD_COLUMNS, latest_by_key, order_struct, peak_alerts, peak_by_key
from vitalstream.plans.common import (
    ALERT_LABEL_SQL,
    ALERT_READINGS_SQL,
    BATTERY_STATUS_SQL,
    LABELLED_READINGS_SQL,
    LATEST_COLUMNS,
    READING_COLUMNS,
    alert_readings,
    alert_records,
    labelled,
)
from vitalstream.session import materialize, scratch_path
from vitalstream.sinks.snapshots import read_snapshot
from vitalstream.sources.cdc import key_present
from vitalstream.streaming.jobs import start_board_store, start_recorded_delivery, table_stream


def peak_board(records: DataFrame) -> DataFrame:
    """Peak board of a DataFrame of alerts records, batch or streaming.

    Maxima ignore repeats, so copies of a record need no removal and the
    only shuffle is the aggregate's, after map-side combining.
    """
    readings = alert_readings(records, distinct=False, keep=[])
    return peak_alerts(readings.select(*READING_COLUMNS))


def peak_alert_board(spark: SparkSession, base: str) -> DataFrame:
    """Per patient, all-time peak vitals labelled with alert and battery rules."""
    return peak_board(alert_records(spark, base))


def _label_rank(label: F.Column, labels: list[str]) -> F.Column:
    """Position of a label in code-point order of the fixed label set."""
    ordered = sorted(labels)
    return F.array_position(F.array(*[F.lit(x) for x in ordered]), label)


def _label_of_rank(rank: F.Column, labels: list[str]) -> F.Column:
    ordered = sorted(labels)
    return F.element_at(F.array(*[F.lit(x) for x in ordered]), rank.cast("int"))


def peak_by_patient(spark: SparkSession, base: str) -> DataFrame:
    """Per patient, nine independent maxima including the per-reading labels' maxima.

    The label maxima are taken in code-point order.  Labels come from a
    fixed set, so their maxima are taken over their positions in that
    order and mapped back, which keeps the aggregate hash-based.
    """
    readings = alert_readings(alert_records(spark, base), distinct=False, keep=[])
    ranked = readings.withColumns(
        {
            "alert": _label_rank(alert_label(), ALERT_LABELS),
            "battery_status": _label_rank(battery_status(), BATTERY_LABELS),
        }
    )
    cols = [c for c in BOARD_COLUMNS if c != "patient_id"]
    peaks = peak_by_key(ranked, "patient_id", cols)
    return peaks.withColumns(
        {
            "alert": _label_of_rank(F.col("alert"), ALERT_LABELS),
            "battery_status": _label_of_rank(F.col("battery_status"), BATTERY_LABELS),
        }
    ).select(*BOARD_COLUMNS)


def latest_readings(records: DataFrame, key_filter=None) -> DataFrame:
    """Whole last-arrived reading per patient, labelled on that reading.

    Arrival is ascending (timestamp, partition, offset).  Copies of a
    record tie on that order and carry equal values, so they need no
    removal before ``max_by``.
    """
    readings = alert_readings(records, distinct=False, keep=list(S.ARRIVAL_ORDER))
    if key_filter is not None:
        readings = readings.where(key_filter)
    cols = [c for c in LATEST_COLUMNS if c != "patient_id"]
    last = latest_by_key(readings, "patient_id", S.ARRIVAL_ORDER, cols)
    return labelled(last)


def alert_peak_clearing(spark: SparkSession, base: str) -> DataFrame:
    """Per patient, peaks over the open readings, whose alert clears once a reading is normal.

    Open are the readings that arrived after the last normal one, and
    always the latest reading.  Where each patient's open readings begin
    is stored before it is joined back, so that adaptive execution can
    split a busy patient.  Null is a patient of its own.
    """
    readings = alert_readings(alert_records(spark, base), distinct=False, keep=list(S.ARRIVAL_ORDER))
    readings = materialize(readings.select(*READING_COLUMNS, order_struct(S.ARRIVAL_ORDER).alias("arrival")))
    known = F.col("patient_id").isNotNull().alias("known")
    key = F.coalesce("patient_id", F.lit(0)).alias("patient_key")
    normal = F.when(alert_label() == NORMAL, F.col("arrival"))
    marks = materialize(
        readings.groupBy(known, key).agg(F.max(normal).alias("last_normal"), F.max("arrival").alias("latest"))
    )
    is_open = F.col("last_normal").isNull() | (F.col("arrival") > F.col("last_normal"))
    open_readings = (
        readings.select("*", known, key)
        .join(marks, ["known", "patient_key"])
        .where(is_open | (F.col("arrival") == F.col("latest")))
    )
    clearing = peak_alerts(open_readings)
    peaks = peak_alerts(readings).select(F.col("patient_id").alias("peak_id"), F.col("alert").alias("peak_alert"))
    cleared = (F.col("alert") == NORMAL) & (F.col("peak_alert") != NORMAL)
    return clearing.join(peaks, F.col("patient_id").eqNullSafe(F.col("peak_id"))).select(
        *BOARD_COLUMNS, "peak_alert", cleared.alias("cleared")
    )


def latest_by_patient(spark: SparkSession, base: str) -> DataFrame:
    """Per patient, the whole last-arrived reading, its labels and record position."""
    return latest_readings(alert_records(spark, base)).select(
        "patient_id",
        "partition",
        "offset",
        "last_updated_ts",
        "temperature",
        "systolic_bp",
        "diastolic_bp",
        "heart_rate",
        "oxygen_saturation",
        "device_battery_level",
        "alert",
        "battery_status",
    )


def active_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Patients whose last-arrived reading alerts or reports a low battery."""
    latest = latest_readings(alert_records(spark, base), F.col("patient_id").isNotNull())
    return latest.where(
        (F.col("alert") != NORMAL) | (F.col("battery_status") == LOW_BATTERY)
    ).select(
        "patient_id",
        "last_updated_ts",
        "alert",
        "battery_status",
        "systolic_bp",
        "diastolic_bp",
        "heart_rate",
        "temperature",
        "device_battery_level",
    )


def peak_vs_latest_labels(spark: SparkSession, base: str) -> DataFrame:
    """Per patient, the alert on peak vitals next to the alert on the last reading.

    Peaks and the last reading come from one aggregate over one scan.
    """
    readings = alert_readings(
        alert_records(spark, base), distinct=False, keep=list(S.ARRIVAL_ORDER)
    ).where(F.col("patient_id").isNotNull())
    measures = ["systolic_bp", "diastolic_bp", "heart_rate", "temperature"]
    agg = readings.groupBy("patient_id").agg(
        *[F.max(c).alias(f"peak_{c}") for c in measures],
        F.max_by(
            F.struct(*measures), F.struct(*[F.col(c) for c in S.ARRIVAL_ORDER])
        ).alias("last"),
    )
    out = agg.select(
        "patient_id",
        alert_label(*[F.col(f"peak_{c}") for c in measures]).alias("peak_alert"),
        alert_label(*[F.col(f"last.{c}") for c in measures]).alias("latest_alert"),
    )
    return out.withColumn("differs", F.col("peak_alert") != F.col("latest_alert"))


def alert_label_counts(spark: SparkSession, base: str) -> DataFrame:
    """Number of peak-board patients per (alert, battery status)."""
    board = peak_alert_board(spark, base)
    return board.groupBy("alert", "battery_status").agg(F.count(F.lit(1)).alias("patients"))


def peak_board_payloads(spark: SparkSession, base: str) -> DataFrame:
    """Each peak-board row as the JSON object posted to the board endpoint."""
    board = peak_alert_board(spark, base)
    return board.select(
        "patient_id", row_to_json(BOARD_COLUMNS, ts_cols=["last_updated_ts"]).alias("payload")
    )


def patient_board_report(spark: SparkSession, base: str) -> DataFrame:
    """The rendered board: peak rows by patient with display texts, band and severity."""
    board = format_vitals(peak_alert_board(spark, base)).withColumns(
        {"severity": alert_severity(), "battery_band": battery_band()}
    )
    ranked = global_position(board, [F.col("patient_id").asc_nulls_first()])
    return ranked.select(
        F.col("position").cast("int").alias("position"),
        "patient_id",
        "alert",
        "battery_status",
        "severity",
        "temperature_text",
        "bp_text",
        "hr_text",
        "oxygen_text",
        "battery_text",
        "battery_band",
    )


def latest_ten_board(spark: SparkSession, base: str) -> DataFrame:
    """Last received labelled reading of the ten lowest non-falsy patient ids."""
    pid = F.col("patient_id")
    latest = key_present(latest_readings(alert_records(spark, base), pid.isNotNull() & (pid != 0)))
    top = first_n_by_key(latest, "patient_id", 10)
    return top.select(
        "position",
        "patient_id",
        "last_updated",
        "temperature",
        "systolic_bp",
        "diastolic_bp",
        "heart_rate",
        "oxygen_saturation",
        "device_battery_level",
        "last_updated_ts",
        "alert",
        "battery_status",
    )


def patient_board_store(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The served board kept as a stored table, replaced by every delivered batch.

    The alerts table is replayed as a stream; every micro-batch delivers
    the whole running peak board, so no patient ever leaves it.  The table
    lies under ``root``, or the session's checkpoint folder, and is
    returned once the replay is done.
    """
    root = root or scratch_path(spark, "patient-board-store")
    records = table_stream(spark, base, "alert_messages")
    start_board_store(records, f"{root}/table", f"{root}/checkpoint", available_now=True).awaitTermination()
    return read_snapshot(spark, f"{root}/table").select(*BOARD_COLUMNS)


def board_delivery_record(
    spark: SparkSession, base: str, endpoint: str | None = None, root: str | None = None
) -> DataFrame:
    """What became of the last post of every patient's board row.

    The alerts table is replayed as a stream, and every micro-batch posts
    the whole board to ``endpoint``.  Without one, every row has an error.
    """
    root = root or scratch_path(spark, "board-delivery")
    records = table_stream(spark, base, "alert_messages")
    query = start_recorded_delivery(records, endpoint, f"{root}/posts", f"{root}/checkpoint", available_now=True)
    query.awaitTermination()
    return read_snapshot(spark, f"{root}/posts").withColumn("delivered", F.col("status").isNotNull())


# Reference SQL (DuckDB, tables as views under their names) for the board jobs.

PEAK_ALERT_BOARD_SQL = f"""
SELECT patient_id, last_updated_ts, temperature, systolic_bp, diastolic_bp, heart_rate,
       oxygen_saturation, device_battery_level,
       {ALERT_LABEL_SQL} AS alert, {BATTERY_STATUS_SQL} AS battery_status
FROM (
  SELECT patient_id, max(last_updated_ts) AS last_updated_ts, max(temperature) AS temperature,
         max(systolic_bp) AS systolic_bp, max(diastolic_bp) AS diastolic_bp,
         max(heart_rate) AS heart_rate, max(oxygen_saturation) AS oxygen_saturation,
         max(device_battery_level) AS device_battery_level
  FROM ({ALERT_READINGS_SQL}) GROUP BY patient_id
)"""

PEAK_BY_PATIENT_SQL = f"""
SELECT patient_id, max(last_updated_ts) AS last_updated_ts, max(temperature) AS temperature,
       max(systolic_bp) AS systolic_bp, max(diastolic_bp) AS diastolic_bp,
       max(heart_rate) AS heart_rate, max(oxygen_saturation) AS oxygen_saturation,
       max(device_battery_level) AS device_battery_level,
       max(alert) AS alert, max(battery_status) AS battery_status
FROM ({LABELLED_READINGS_SQL}) GROUP BY patient_id"""

LATEST_READINGS_SQL = f"""
SELECT * FROM ({LABELLED_READINGS_SQL})
QUALIFY row_number() OVER (
  PARTITION BY patient_id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1"""

LATEST_BY_PATIENT_SQL = f"""
SELECT patient_id, "partition", "offset", last_updated_ts, temperature, systolic_bp,
       diastolic_bp, heart_rate, oxygen_saturation, device_battery_level, alert, battery_status
FROM ({LATEST_READINGS_SQL})"""

ACTIVE_ALERTS_SQL = f"""
SELECT patient_id, last_updated_ts, alert, battery_status, systolic_bp, diastolic_bp,
       heart_rate, temperature, device_battery_level
FROM ({LATEST_READINGS_SQL})
WHERE patient_id IS NOT NULL AND (alert <> 'Normal' OR battery_status = 'Low Battery')"""

PEAK_VS_LATEST_LABELS_SQL = f"""
SELECT p.patient_id, p.alert AS peak_alert, l.alert AS latest_alert, p.alert <> l.alert AS differs
FROM ({PEAK_ALERT_BOARD_SQL}) p JOIN ({LATEST_READINGS_SQL}) l ON p.patient_id = l.patient_id"""

ALERT_PEAK_CLEARING_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (
    PARTITION BY patient_id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS age
  FROM ({LABELLED_READINGS_SQL})
), since AS (
  SELECT *, min(CASE WHEN alert = 'Normal' THEN age END) OVER (PARTITION BY patient_id) AS normal_age FROM r
), peaks AS (
  SELECT patient_id, max(last_updated_ts) AS last_updated_ts, max(temperature) AS temperature,
         max(systolic_bp) AS systolic_bp, max(diastolic_bp) AS diastolic_bp,
         max(heart_rate) AS heart_rate, max(oxygen_saturation) AS oxygen_saturation,
         max(device_battery_level) AS device_battery_level
  FROM since WHERE age = 1 OR normal_age IS NULL OR age < normal_age GROUP BY patient_id
), board AS (SELECT *, {ALERT_LABEL_SQL} AS alert, {BATTERY_STATUS_SQL} AS battery_status FROM peaks)
SELECT b.*, p.alert AS peak_alert, b.alert = 'Normal' AND p.alert <> 'Normal' AS cleared
FROM board b JOIN ({PEAK_ALERT_BOARD_SQL}) p ON b.patient_id IS NOT DISTINCT FROM p.patient_id"""

ALERT_LABEL_COUNTS_SQL = f"""
SELECT alert, battery_status, count(*) AS patients
FROM ({PEAK_ALERT_BOARD_SQL}) GROUP BY alert, battery_status"""

LATEST_TEN_BOARD_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY patient_id) AS INTEGER) AS position, patient_id,
       last_updated, temperature, systolic_bp, diastolic_bp, heart_rate, oxygen_saturation,
       device_battery_level, last_updated_ts, alert, battery_status
FROM (
  SELECT * FROM ({LABELLED_READINGS_SQL})
  WHERE patient_id IS NOT NULL AND patient_id <> 0
  QUALIFY row_number() OVER (
    PARTITION BY patient_id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
)
ORDER BY patient_id LIMIT 10"""
