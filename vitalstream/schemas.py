"""Row and envelope schemas of the two monitored tables and of the raw feeds.

Two presets exist because the two source tables disagree: the alerts
table keys patients by integer and stores float oxygen, the vitals table
keys them by text and stores integer vitals under other column names.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Topic names the capture connector gives the two monitored tables.
ALERTS_TOPIC = "medical_server.public.patient_alerts"
VITALS_TOPIC = "dbserver1.public.patient_vitals"

# Row image of the alerts table (last_updated is epoch microseconds).
ALERT_ROW = T.StructType(
    [
        T.StructField("patient_id", T.IntegerType()),
        T.StructField("last_updated", T.LongType()),
        T.StructField("temperature", T.FloatType()),
        T.StructField("systolic_bp", T.IntegerType()),
        T.StructField("diastolic_bp", T.IntegerType()),
        T.StructField("heart_rate", T.IntegerType()),
        T.StructField("oxygen_saturation", T.FloatType()),
        T.StructField("device_battery_level", T.IntegerType()),
    ]
)
ALERT_FIELDS = [f.name for f in ALERT_ROW.fields]

# Row image of the vitals table (timestamp is epoch microseconds on the feed).
VITALS_ROW = T.StructType(
    [
        T.StructField("patient_id", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("heart_rate", T.IntegerType()),
        T.StructField("blood_pressure_systolic", T.IntegerType()),
        T.StructField("blood_pressure_diastolic", T.IntegerType()),
        T.StructField("oxygen_saturation", T.IntegerType()),
    ]
)
VITALS_FIELDS = [f.name for f in VITALS_ROW.fields]

# The flat vitals schema a plain consumer applies to the whole message.
VITALS_FLAT = T.StructType(
    [
        T.StructField("patient_id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("heart_rate", T.IntegerType()),
        T.StructField("blood_pressure_systolic", T.IntegerType()),
        T.StructField("blood_pressure_diastolic", T.IntegerType()),
        T.StructField("oxygen_saturation", T.IntegerType()),
    ]
)

# Broker record as a Kafka source returns it.
KAFKA_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
RECORD_ID = ["topic", "partition", "offset"]
ARRIVAL_ORDER = ["timestamp", "partition", "offset"]

# Rows the bedside sensors append.
SENSOR_ROW = T.StructType(
    [
        T.StructField("patient_id", T.IntegerType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("sensor_id", T.IntegerType()),
        T.StructField("sensor_type", T.StringType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("systolic_bp", T.DoubleType()),
        T.StructField("diastolic_bp", T.DoubleType()),
        T.StructField("heart_rate", T.IntegerType()),
        T.StructField("device_battery_level", T.IntegerType()),
        T.StructField("target_blood_pressure", T.StringType()),
        T.StructField("target_heart_rate", T.IntegerType()),
        T.StructField("target_health_status", T.StringType()),
        T.StructField("battery_level", T.IntegerType()),
    ]
)
SENSOR_FIELDS = [f.name for f in SENSOR_ROW.fields]


def envelope(row: T.StructType, *, before_key: str | None = None) -> T.StructType:
    """Change envelope holding only what the jobs read.

    Only ``after`` and ``op`` are parsed by default; the capture metadata
    in ``source`` is skipped by the JSON reader, which is the bulk of each
    message.  ``before_key`` adds ``before.<before_key>`` for delete
    routing.
    """
    fields = [T.StructField("after", row), T.StructField("op", T.StringType())]
    if before_key is not None:
        key_type = next(f.dataType for f in row.fields if f.name == before_key)
        fields.append(
            T.StructField("before", T.StructType([T.StructField(before_key, key_type)]))
        )
    return T.StructType(fields)
