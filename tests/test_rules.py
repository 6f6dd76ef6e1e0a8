"""Hand-derived cases for the label rules and for decoding unusual messages."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from vitalstream import schemas as S
from vitalstream.functions.rules import (
    alert_label,
    alert_severity,
    battery_band,
    battery_status,
    vitals_status,
)
from vitalstream.functions.text import format_vitals, one_decimal, row_to_json, ts_to_text
from vitalstream.sources.cdc import after_image, decode_with_raw_after, has_object_after


def test_alert_label_first_match(spark):
    rows = [
        (140, 90, 120, 38.0, "Normal"),
        (141, 90, 130, 39.0, "High BP"),
        (None, 91, 70, 36.5, "High BP"),
        (140, None, 121, 39.0, "Tachycardia"),
        (120, 80, None, 38.1, "Fever"),
        (None, None, None, None, "Normal"),
    ]
    df = spark.createDataFrame(
        rows, "systolic_bp int, diastolic_bp int, heart_rate int, temperature float, want string"
    )
    got = df.select(alert_label().alias("got"), "want").collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_battery_status_and_band(spark):
    rows = [
        (19, "Low Battery", "battery-low"),
        (20, "OK", "battery-low"),
        (21, "OK", "battery-medium"),
        (50, "OK", "battery-medium"),
        (51, "OK", "battery-high"),
        (None, "OK", "battery-low"),
    ]
    df = spark.createDataFrame(rows, "device_battery_level int, status string, band string")
    got = df.select(
        battery_status().alias("s"), battery_band().alias("b"), "status", "band"
    ).collect()
    for r in got:
        assert (r.s, r.b) == (r.status, r.band)


def test_feed_status_null_oxygen_alerts(spark):
    rows = [
        (100, 90, "OK"),
        (101, 90, "⚠️ ALERT"),
        (100, 89, "⚠️ ALERT"),
        (None, 95, "OK"),
        (80, None, "⚠️ ALERT"),
    ]
    df = spark.createDataFrame(rows, "heart_rate int, oxygen_saturation int, want string")
    got = df.select(vitals_status().alias("got"), "want").collect()
    assert [r.got for r in got] == [r.want for r in got]
    assert got[1].got.startswith("⚠️")


def test_severity(spark):
    df = spark.createDataFrame([("Normal",), ("Fever",), (None,)], "alert string")
    assert [r.s for r in df.select(alert_severity().alias("s")).collect()] == [
        "success",
        "danger",
        "danger",
    ]


# Change messages below are made up for the test.
UNUSUAL = [
    ('{"after":null,"op":"d"}', None),
    (None, None),
    ("{bad", None),
    ('{"after":{}}', None),
    ('{"payload":{"after":{"patient_id":1}}}', None),
    ('{"after":{"patient_id":1,"systolic_bp":150.5}}', 1),
]


def _records(spark, values):
    rows = [(None if v is None else v.encode(), "t", 0, i) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "value binary, topic string, partition int, offset long")


def test_after_image_gives_null_rows_for_unusual_messages(spark):
    df = after_image(_records(spark, [v for v, _ in UNUSUAL]), S.ALERT_ROW, keep=["offset"])
    got = {r.offset: r for r in df.collect()}
    for i, (_, pid) in enumerate(UNUSUAL):
        assert got[i].patient_id == pid
        assert got[i].systolic_bp is None


def test_feed_keeps_only_non_empty_after(spark):
    values = [v for v, _ in UNUSUAL] + ['{"after":{"patient_id":null},"op":"u"}']
    df = decode_with_raw_after(_records(spark, values), S.VITALS_ROW, ["offset"])
    kept = sorted(r.offset for r in df.where(has_object_after()).collect())
    assert kept == [5, 6]


def test_wrong_typed_field_is_null_and_siblings_survive(spark):
    value = json.dumps({"after": {"patient_id": 7, "systolic_bp": "115", "heart_rate": 99, "temperature": 37}})
    row = after_image(_records(spark, [value]), S.ALERT_ROW).collect()[0]
    assert (row.patient_id, row.systolic_bp, row.heart_rate, row.temperature) == (7, None, 99, 37.0)


def test_texts_and_payload(spark):
    df = spark.createDataFrame(
        [(1, 36.25, 120, 80, 75, 97.0, 80), (2, 36.6, None, 80, 75, None, None)],
        "patient_id int, temperature float, systolic_bp int, diastolic_bp int, heart_rate int, "
        "oxygen_saturation float, device_battery_level int",
    )
    rows = {r.patient_id: r for r in format_vitals(df).collect()}
    assert rows[1].temperature_text == "36.2°C"
    assert rows[1].bp_text == "120/80 mmHg"
    assert rows[1].hr_text == "75 bpm"
    assert rows[1].oxygen_text == "97.0%"
    assert rows[1].battery_text == "80%"
    assert rows[2].temperature_text == "36.6°C"
    assert rows[2].bp_text is None and rows[2].oxygen_text is None
    assert one_decimal(F.lit(None).cast("float")) is not None

    payload = df.select(row_to_json(df.columns).alias("p")).collect()[1].p
    parsed = json.loads(payload)
    assert parsed["temperature"] == 36.6 and parsed["systolic_bp"] is None
    assert set(parsed) == set(df.columns)


def test_timestamp_text(spark):
    df = spark.createDataFrame(
        [(1770113472123456,), (1770113472000000,)], "m long"
    ).select(F.timestamp_micros("m").alias("ts"))
    got = [r.t for r in df.select(ts_to_text("ts").alias("t")).collect()]
    assert got == ["2026-02-03T10:11:12.123456", "2026-02-03T10:11:12"]
    spaced = df.select(ts_to_text("ts", " ").alias("t")).collect()[1].t
    assert spaced == "2026-02-03 10:11:12"


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_hour_and_day_buckets_ignore_session_zone(spark, zone):
    from vitalstream.functions.time import utc_date, utc_hour_start

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        row = spark.createDataFrame([(1770113472123456,)], "m long").select(
            F.unix_micros(utc_hour_start("m")).alias("h"), utc_date("m").cast("string").alias("d")
        ).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row.h == 1770112800000000 and row.d == "2026-02-03"


# Change messages and insert bodies below are made up for the test.
QUARANTINE_CASES = [
    (None, None),
    ("{bad", "unparsable"),
    ("[1, 2]", "unparsable"),
    ('{"op":"d","before":{"patient_id":1},"after":null}', None),
    ('{"op":"u","after":null}', "no_after"),
    ('{"op":"u","after":{}}', "no_after"),
    ('{"op":"u","after":[1]}', "no_after"),
    ('{"schema":{},"payload":{"after":{"patient_id":1},"op":"u"}}', "no_after"),
    ('{"op":"u","after":{"patient_id":null,"heart_rate":70}}', "missing_key"),
    ('{"op":"u","after":{"heart_rate":70}}', "missing_key"),
    ('{"op":"u","after":{"patient_id":1,"systolic_bp":"115"}}', "bad_type"),
    ('{"op":"u","after":{"patient_id":1,"systolic_bp":104.5}}', "bad_type"),
    ('{"op":"u","after":{"patient_id":1,"temperature":37}}', None),
    ('{"op":"u","after":{"patient_id":1,"temperature":"37"}}', "bad_type"),
    ('{"op":"c","after":{"patient_id":1,"note":"free text"}}', None),
]


def test_insert_validation_rules(spark):
    import datetime

    from vitalstream.plans.tables import load_inserts

    t0 = datetime.datetime(2026, 2, 3, 10, 0)
    bodies = [
        '{"patient_id":"A","timestamp":"2026-02-03 09:00:00.5","heart_rate":70}',
        '{"patient_id":"A","heart_rate":71}',
        '{"patient_id":"B","timestamp":null}',
        '{"patient_id":"C","timestamp":"2026-02-30 09:00:00"}',
        '{"patient_id":"D","oxygen_saturation":"95%"}',
        '{"heart_rate":60}',
        '{"patient_id":"","timestamp":"2026-02-03 09:00:00"}',
        '{"patient_id":"E","timestamp":"2026-02-03T09:00:00"}',
        "not json",
        '{"patient_id":"F","timestamp":"2026-02-03 09:00:00.1234567"}',
    ]
    rows = [(i, t0 + datetime.timedelta(minutes=i), b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "request_id long, received_at timestamp_ntz, body string")
    got = {r.request_id: r for r in load_inserts(df).collect()}
    assert got[0].accepted and got[0].timestamp == datetime.datetime(2026, 2, 3, 9, 0, 0, 500000)
    assert got[1].reason == "duplicate_key"
    assert got[2].reason == "null_timestamp"
    assert got[3].reason == "malformed"
    assert got[4].reason == "malformed"
    assert got[5].reason == "null_key"
    assert got[6].accepted and got[6].patient_id == ""
    assert got[7].reason == "malformed"
    assert got[8].reason == "malformed"
    assert got[9].reason == "malformed"
    absent = load_inserts(
        spark.createDataFrame([(1, t0, '{"patient_id":"Z"}')], "request_id long, received_at timestamp_ntz, body string")
    ).first()
    assert absent.accepted and absent.timestamp == t0


def test_one_decimal_rounds_the_exact_binary_value_ties_to_even(spark):
    import decimal
    import random

    import numpy as np

    rng = random.Random(3)
    values = [float(np.float32(rng.uniform(30, 110))) for _ in range(4000)]
    values += [float(np.float32(x / 100)) for x in range(3000, 11000, 5)]
    values += [36.25, 36.75, 99.95, 37.05, 0.125]
    df = spark.createDataFrame([(v,) for v in values], "v float")
    got = [r.t for r in df.select(one_decimal("v").alias("t")).collect()]
    for v, t in zip(values, got):
        exact = decimal.Decimal(float(np.float32(v)))
        want = str(exact.quantize(decimal.Decimal("0.1"), rounding=decimal.ROUND_HALF_EVEN))
        assert t == want, (v, t, want)
