"""Shared inputs of the alerts and vitals jobs, read from stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstream import schemas as S
from vitalstream.functions.rules import alert_label, battery_status
from vitalstream.operators.records import distinct_records
from vitalstream.sources.cdc import decode_alert_readings
from vitalstream.sources.tables import read_table

READING_COLUMNS = [*S.ALERT_FIELDS, "last_updated_ts"]
# Columns of a last-arrived reading: the reading and its record position.
LATEST_COLUMNS = [
    "patient_id",
    "partition",
    "offset",
    "last_updated",
    "last_updated_ts",
    "temperature",
    "systolic_bp",
    "diastolic_bp",
    "heart_rate",
    "oxygen_saturation",
    "device_battery_level",
]


def alert_records(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "alert_messages")


def vitals_records(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "vitals_messages")


def labelled(df: DataFrame) -> DataFrame:
    """Adds the per-reading alert and battery labels."""
    return df.withColumns({"alert": alert_label(), "battery_status": battery_status()})


def alert_readings(
    records: DataFrame,
    *,
    distinct: bool = True,
    keep: list[str] | None = None,
    fields: list[str] | None = None,
) -> DataFrame:
    """Typed alerts readings with their record position and broker time.

    ``distinct`` removes copies of one record after decoding, when the
    rows are narrow.  Aggregates that ignore repeats (max, min, last by
    arrival) pass ``distinct=False`` and save that shuffle.  ``fields``
    names the reading's columns to go on with: Spark cannot prune the
    columns that copies are compared by, so name them for a narrow shuffle.
    """
    if keep is None:
        keep = ["topic", "partition", "offset", "timestamp"]
    if distinct and not set(S.RECORD_ID) <= set(keep):
        raise ValueError("removing copies needs the record id columns in keep")
    out = decode_alert_readings(records, keep)
    if fields is not None:
        out = out.select(*keep, *fields)
    return distinct_records(out) if distinct else out


def labelled_alert_readings(records: DataFrame, *, distinct: bool = True) -> DataFrame:
    return labelled(alert_readings(records, distinct=distinct))


def timed_readings(records: DataFrame, *fields: str) -> DataFrame:
    """Distinct labelled readings with a patient and a reading time.

    Only the record id and ``fields`` are kept, and shuffled to remove
    copies; without ``fields``, all columns are.
    """
    readings = labelled_alert_readings(records, distinct=False).where(
        F.col("patient_id").isNotNull() & F.col("last_updated").isNotNull()
    )
    if fields:
        readings = readings.select(*dict.fromkeys([*S.RECORD_ID, *fields]))
    return distinct_records(readings)


# DuckDB statements of the decoding rules, used as reference SQL for the
# jobs' results.  A field takes a value only when its JSON type fits the
# column; anything else (text for a number, a fraction for an integer) is
# null, and a value that is not a JSON object gives an all-null row.


def _sql_int(obj: str, name: str, sql_type: str = "INTEGER") -> str:
    return (
        f"CASE WHEN json_type({obj}, '$.{name}') IN ('UBIGINT', 'BIGINT') "
        f"THEN TRY_CAST(json_extract({obj}, '$.{name}') AS {sql_type}) END"
    )


def _sql_float(obj: str, name: str) -> str:
    return (
        f"CASE WHEN json_type({obj}, '$.{name}') IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
        f"THEN CAST(CAST(json_extract({obj}, '$.{name}') AS DOUBLE) AS FLOAT) END"
    )


def _sql_text(obj: str, name: str) -> str:
    return (
        f"CASE WHEN json_type({obj}, '$.{name}') = 'VARCHAR' "
        f"THEN json_extract_string({obj}, '$.{name}') END"
    )


def _decoded_sql(table: str, fields: str) -> str:
    return f"""
SELECT topic, "partition", "offset", "timestamp", key, o AS envelope, op, after_keys, {fields}
FROM (
  SELECT *,
    CASE WHEN json_type(o, '$.after') = 'OBJECT' THEN json_extract(o, '$.after') END AS a,
    CASE WHEN json_type(o, '$.after') = 'OBJECT'
         THEN len(json_keys(json_extract(o, '$.after'))) END AS after_keys,
    CASE WHEN json_type(o, '$.op') NOT IN ('NULL', 'OBJECT', 'ARRAY')
         THEN json_extract_string(o, '$.op') END AS op
  FROM (
    SELECT *, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS o
    FROM (
      SELECT *, CASE WHEN value IS NOT NULL AND json_valid(decode(value))
                     THEN decode(value)::JSON END AS j
      FROM (SELECT DISTINCT * FROM {table})
    )
  )
)"""


# Distinct alerts records with their typed 'after' fields.
ALERT_READINGS_SQL = _decoded_sql(
    "alert_messages",
    ", ".join(
        [
            _sql_int("a", "patient_id") + " AS patient_id",
            _sql_int("a", "last_updated", "BIGINT") + " AS last_updated",
            _sql_float("a", "temperature") + " AS temperature",
            _sql_int("a", "systolic_bp") + " AS systolic_bp",
            _sql_int("a", "diastolic_bp") + " AS diastolic_bp",
            _sql_int("a", "heart_rate") + " AS heart_rate",
            _sql_float("a", "oxygen_saturation") + " AS oxygen_saturation",
            _sql_int("a", "device_battery_level") + " AS device_battery_level",
            "make_timestamp(" + _sql_int("a", "last_updated", "BIGINT") + ") AS last_updated_ts",
        ]
    ),
)

# Board alert label and battery status of a row, as SQL.
ALERT_LABEL_SQL = (
    "CASE WHEN systolic_bp > 140 OR diastolic_bp > 90 THEN 'High BP' "
    "WHEN heart_rate > 120 THEN 'Tachycardia' WHEN temperature > 38 THEN 'Fever' "
    "ELSE 'Normal' END"
)
BATTERY_STATUS_SQL = "CASE WHEN device_battery_level < 20 THEN 'Low Battery' ELSE 'OK' END"

# Distinct alerts records, labelled per reading.
LABELLED_READINGS_SQL = f"""
SELECT *, {ALERT_LABEL_SQL} AS alert, {BATTERY_STATUS_SQL} AS battery_status
FROM ({ALERT_READINGS_SQL})"""

# Distinct vitals records with their typed 'after' fields.
VITALS_READINGS_SQL = _decoded_sql(
    "vitals_messages",
    ", ".join(
        [
            _sql_text("a", "patient_id") + " AS patient_id",
            _sql_int("a", "timestamp", "BIGINT") + " AS reading_us",
            _sql_int("a", "heart_rate") + " AS heart_rate",
            _sql_int("a", "blood_pressure_systolic") + " AS blood_pressure_systolic",
            _sql_int("a", "blood_pressure_diastolic") + " AS blood_pressure_diastolic",
            _sql_int("a", "oxygen_saturation") + " AS oxygen_saturation",
        ]
    ),
)

# Feed status of a vitals row, as SQL.
FEED_STATUS_SQL = (
    "CASE WHEN heart_rate > 100 OR coalesce(oxygen_saturation, 0) < 90 "
    "THEN '⚠️ ALERT' ELSE 'OK' END"
)
