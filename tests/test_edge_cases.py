"""Cases that real feeds hold and the stored tables don't.  All rows are made up."""

import datetime
import io
import urllib.error
import urllib.request
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from vitalstream import session
from vitalstream.functions.json_types import is_json_object
from vitalstream.operators.records import first_of_each_message
from vitalstream.plans import tables
from vitalstream.plans.readings import FORECAST_ORIGIN_MICROS, battery_forecast
from vitalstream.sinks import http
from vitalstream.sources.cdc import after_present, decode_alert_readings, decode_with_raw_after
from vitalstream.schemas import ALERT_ROW, KAFKA_RECORD

HOUR = 3_600_000_000


def test_forecast_of_constant_and_very_slow_batteries(spark):
    rows = [(1, FORECAST_ORIGIN_MICROS + i * HOUR, 50) for i in range(4)]
    # Down by one level in a span that reaches 20 in the year 9950 or so.
    span = 260_000 * HOUR * 9
    rows += [(2, FORECAST_ORIGIN_MICROS + i * span // 2, 50 - i) for i in range(3)]
    frame = spark.createDataFrame(rows, "patient_id int, last_updated long, device_battery_level int")
    found = {r.patient_id: r for r in battery_forecast(frame).withColumn("year", F.year("empty_at")).collect()}
    assert (found[1].slope_per_hour, found[1].empty_at is None) == (0.0, True)
    assert found[2].year is not None and 2100 < found[2].year <= 9999


BROKEN = [
    "{'after':{'patient_id':1}}",
    '{"after":{"patient_id":1}} more',
    '{"after":{"patient_id":1}},{"after":{"patient_id":1}}',
    '[{"after":{"patient_id":1}}]',
    '{"after":{"patient_id":1}',
    "",
    None,
]


def test_only_one_whole_json_object_counts(spark):
    values = [*BROKEN, '{"after":{"patient_id":1}}', ' {"after":{"patient_id":1,"temperature":"NaN"}} ']
    frame = spark.createDataFrame(list(enumerate(values)), "n int, value string")
    assert [r.n for r in frame.where(is_json_object("value")).collect()] == [7, 8]
    decoded = decode_alert_readings(frame.withColumn("value", F.encode("value", "utf-8")), ["n"]).orderBy("n").collect()
    assert [r.patient_id for r in decoded] == [None] * len(BROKEN) + [1, 1]
    assert decoded[8].temperature is None


def test_text_that_holds_json_is_no_row_image(spark):
    values = ['{"after":"{\\"patient_id\\":1}"}', '{"after":{"patient_id":2}}', '{"after":{}}', '{"after":null}']
    frame = spark.createDataFrame([(v.encode(),) for v in values], "value binary")
    assert [r.patient_id for r in after_present(decode_with_raw_after(frame, ALERT_ROW)).collect()] == [2]


def test_an_answer_of_500_is_posted_once(monkeypatch):
    seen = []

    def answer(request, timeout):
        seen.append(request.data)
        raise urllib.error.HTTPError(request.full_url, 500, "made up", {}, io.BytesIO(b""))

    monkeypatch.setattr(urllib.request, "urlopen", answer)
    assert http.send_payloads(["{}"], "http://endpoint.invalid", attempts=3, pause=0) == (1, 0)
    assert len(seen) == 1


def test_a_cluster_needs_a_shared_checkpoint_folder():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="spark://cluster:7077")
    settings = SimpleNamespace(get=lambda key, default: default)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.ensure_checkpoint_dir(SimpleNamespace(conf=settings, sparkContext=context))


def test_a_fraction_is_no_stored_integer(spark):
    bodies = ['{"patient_id":"P1","heart_rate":72.0}', '{"patient_id":"P1","heart_rate":72}', '{"patient_id":1}']
    rows = [(i, datetime.datetime(2026, 2, 1), body) for i, body in enumerate(bodies)]
    frame = spark.createDataFrame(rows, "request_id long, received_at timestamp_ntz, body string")
    found = tables.validate_inserts(frame).orderBy("request_id").collect()
    assert [r.reason for r in found] == ["malformed", None, "malformed"]


def test_first_of_each_message_with_null_keys_copies_and_tombstones(spark):
    # Made-up records: (key, value, topic, offset, minute).
    rows = [
        (b"k", b"v", "a", 1, 5),
        (b"k", b"v", "a", 2, 4),
        (b"k", b"v", "a", 2, 4),
        (b"k", b"v", "b", 1, 9),
        (None, b"v", "a", 3, 6),
        (None, b"v", "a", 4, 7),
        (b"", b"v", "a", 5, 8),
        (b"k", b"", "a", 6, 8),
        (b"k", None, "a", 7, 9),
        (b"k", None, "a", 7, 9),
        (b"k", None, "a", 8, 9),
        (None, None, "b", 2, 9),
    ]
    full = [(k, v, topic, 0, offset, datetime.datetime(2026, 2, 3, 0, minute), 0) for k, v, topic, offset, minute in rows]
    records = spark.createDataFrame(full, KAFKA_RECORD)
    kept = first_of_each_message(records)
    assert kept.columns == records.columns
    assert sorted((r.topic, r.offset) for r in kept.collect()) == [("a", 2), ("a", 3), ("a", 5), ("a", 6), ("a", 7), ("a", 8), ("b", 1), ("b", 2)]
    assert first_of_each_message(records.limit(0)).count() == 0
