"""Notifications against a plain loop, published vitals and replayed inserts against reference SQL.  Single records are made up."""

import datetime
import json
import os

import pytest

from tests.oracle import compare, duck
from vitalstream import schemas as S
from vitalstream.plans import replay
from vitalstream.plans.common import alert_records, labelled_alert_readings
from vitalstream.streaming import notify, publish
from vitalstream.streaming.jobs import record_file_stream

T0 = datetime.datetime(2026, 2, 3, tzinfo=datetime.timezone.utc)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_notifications_agree_with_a_loop_over_the_readings(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    readings = labelled_alert_readings(alert_records(spark, base)).where("patient_id IS NOT NULL AND alert <> 'Normal'").collect()
    last, want = {}, {}
    for r in sorted(readings, key=lambda r: (r.timestamp, r.partition, r.offset)):
        sent = last.get((r.patient_id, r.alert))
        if sent is None or r.timestamp - want[sent][2] >= datetime.timedelta(minutes=30):
            sent = last[r.patient_id, r.alert] = (r.partition, r.offset)
            want[sent] = [r.patient_id, r.alert, r.timestamp, 0]
        else:
            want[sent][3] += 1
    got = {(r.partition, r.offset): list(r)[2:] for r in notify.alert_notifications(spark, base).collect()}
    assert got == want and want


def records(spark, path, rows):
    """Appends made-up records (value, minute, offset) to a folder that is read as a stream."""
    full = [(b"k", v.encode(), "t", 0, offset, T0 + datetime.timedelta(minutes=minute), 0) for v, minute, offset in rows]
    spark.createDataFrame(full, S.KAFKA_RECORD).coalesce(1).write.mode("append").parquet(path)
    return record_file_stream(spark, path)


def test_a_restart_neither_loses_nor_repeats_notifications(spark, tmp_path):
    live, table, checkpoint = (str(tmp_path / x) for x in ("live", "table", "checkpoint"))
    high, hot = '{"after":{"patient_id":0,"systolic_bp":150}}', '{"after":{"patient_id":0,"temperature":39}}'
    for rows, want in [
        ([(high, 0, 1), (high, 29, 2), (hot, 5, 3)], [(1, 1), (3, 0)]),
        ([(high, 29, 2), (high, 29.9, 4), (high, 30, 5), (hot, 36, 6)], [(1, 2), (3, 0), (5, 0), (6, 0)]),
    ]:
        notify.start_notifications(records(spark, live, rows), table, checkpoint, available_now=True).awaitTermination()
        sent = notify.read_notifications(spark, table).collect()
        assert sorted((r.offset, r.held_back) for r in sent) == want


def test_late_and_simultaneous_readings_and_those_without_a_patient(spark, tmp_path):
    live, table, checkpoint = (str(tmp_path / x) for x in ("live", "table", "checkpoint"))
    high, nobody = '{"after":{"patient_id":7,"systolic_bp":150}}', '{"after":{"patient_id":null,"systolic_bp":150}}'
    for rows, want in [
        ([(high, 60, 9), (high, 60, 8), (nobody, 60, 7), ("{", 60, 6)], [(8, 1)]),
        ([(high, 10, 10), (high, 89, 11)], [(8, 3)]),
        ([(high, 20, 12), (high, 90, 14), (high, 90, 13), (high, 200, 15)], [(8, 4), (13, 1), (15, 0)]),
    ]:
        notify.start_notifications(records(spark, live, rows), table, checkpoint, available_now=True).awaitTermination()
        sent = notify.read_notifications(spark, table).collect()
        assert sorted((r.offset, r.held_back) for r in sent) == want
        assert {(r.patient_id, r.alert) for r in sent} == {(7, "High BP")}


def test_redeliveries_are_known_for_an_hour_across_restarts(spark, tmp_path):
    live, table, checkpoint = (str(tmp_path / x) for x in ("live", "table", "checkpoint"))
    value = '{"after":{"patient_id":"P"}}'
    for rows, want in [([(value, 0, 1), (value, 60, 2)], [1]), ([(value, 60, 2), (value, 120, 3), (value, 180.1, 4)], [1, 4])]:
        publish.start_processed_vitals(records(spark, live, rows), table, checkpoint, available_now=True).awaitTermination()
        assert sorted(r.offset for r in spark.read.parquet(table).collect()) == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_replayed_inserts_match_reference_sql(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    checked = replay.vitals_insert_replay(spark, base).cache()
    n, only_spark, only_sql = compare(checked.drop("message_key", "message_value"), duck(base), replay.VITALS_INSERT_REPLAY_SQL)
    assert n and not only_spark and not only_sql, (only_spark, only_sql)
    for r in checked.limit(50).collect():
        value = json.loads(r.message_value)
        assert json.loads(r.message_key) == {"patient_id": r.patient_id}
        assert (value["before"], value["op"]) == (None, "c") and sorted(value["after"]) == sorted(S.VITALS_FIELDS)


def test_memory_of_published_messages_is_shared_by_many_contents(spark, tmp_path):
    live, table, checkpoint = (str(tmp_path / x) for x in ("live", "table", "checkpoint"))
    rows = [(f'{{"after":{{"patient_id":"P{i}"}}}}', i % 50, i) for i in range(2 * publish.MEMORIES)]
    query = publish.start_processed_vitals(records(spark, live, rows), table, checkpoint, available_now=True)
    query.awaitTermination()
    assert 0 < query.recentProgress[0]["stateOperators"][0]["numRowsTotal"] <= publish.MEMORIES
    assert spark.read.parquet(table).count() == len(rows)
