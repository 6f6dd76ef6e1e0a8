"""Silence alarms against reference SQL and across a restart.  Single records are made up."""

import datetime
import os

import pytest

from tests.oracle import compare, duck
from vitalstream import schemas as S
from vitalstream.streaming import silence
from vitalstream.streaming.jobs import record_file_stream

T0 = datetime.datetime(2026, 2, 3, tzinfo=datetime.timezone.utc)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_alarms_match_reference_sql(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    n, only_spark, only_sql = compare(silence.silence_alarms(spark, base), duck(base), silence.SILENCE_ALARMS_SQL)
    assert n and not only_spark and not only_sql, (only_spark, only_sql)


def test_an_open_alarm_is_cleared_after_a_restart(spark, tmp_path):
    live, events, checkpoint = (str(tmp_path / x) for x in ("live", "events", "checkpoint"))
    offsets = iter(range(99))

    def publish(*heard):
        rows = [
            (None, patient and b'{"after":{"patient_id":%d}}' % patient, S.ALERTS_TOPIC, 0, next(offsets),
             T0 + datetime.timedelta(minutes=minute), 0)
            for patient, minute in heard
        ]
        spark.createDataFrame(rows, S.KAFKA_RECORD).coalesce(1).write.mode("append").parquet(live)
        stream = record_file_stream(spark, live)
        silence.start_silence_alarms(stream, events, checkpoint, available_now=True).awaitTermination()
        rows = silence.read_alarms(spark, events).collect()
        minutes = [[t and (t - T0.replace(tzinfo=None)).total_seconds() / 60 for t in r[1:]] for r in rows]
        return sorted((r.patient_id, *m) for r, m in zip(rows, minutes, strict=True))

    # Patient 2 is heard again after exactly half an hour; the last record is a tombstone.
    assert publish((1, 0), (2, 0), (2, 30), (None, 31)) == [(1, 0, 30, None)]
    assert publish((2, 50), (None, 60)) == [(1, 0, 30, None)]
    assert publish((1, 70), (2, 70)) == [(1, 0, 30, 70)]
    assert publish((None, 101)) == [(1, 0, 30, 70), (1, 70, 100, None), (2, 70, 100, None)]


def test_late_and_repeated_readings_and_those_without_a_patient(spark, tmp_path):
    live, events, checkpoint = (str(tmp_path / x) for x in ("live", "events", "checkpoint"))
    first = [(b'{"after":{"patient_id":%s}}' % patient, minute) for patient, minute in [(b"3", 40), (b"3", 0), (b"3", 0), (b"4", 40), (b"null", 0)]]
    for offset, batch in enumerate([[*first, (b"{", 5), (None, 45)], [(b'{"after":{"patient_id":3}}', 20), (b'{"after":{"patient_id":4}}', 71)]]):
        rows = [(None, value, S.ALERTS_TOPIC, offset, i, T0 + datetime.timedelta(minutes=minute), 0) for i, (value, minute) in enumerate(batch)]
        spark.createDataFrame(rows, S.KAFKA_RECORD).coalesce(1).write.mode("append").parquet(live)
        stream = record_file_stream(spark, live)
        silence.start_silence_alarms(stream, events, checkpoint, available_now=True).awaitTermination()
    stored = spark.read.parquet(events)
    assert stored.dtypes == [("patient_id", "int"), ("last_heard_ms", "bigint"), ("cleared_ms", "bigint")]
    start = int(T0.timestamp() * 1000)
    minutes = [(r[0], *(t and (t - start) / 60_000 for t in r[1:])) for r in stored.collect()]
    assert sorted(minutes, key=str) == [(3, 0, 40), (3, 40, None), (4, 40, 71)]
