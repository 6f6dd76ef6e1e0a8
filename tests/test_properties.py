"""Properties of the board aggregates over generated change messages."""

from __future__ import annotations

import datetime
import json
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from vitalstream import schemas as S
from vitalstream.plans.boards import latest_readings, peak_board

T0 = datetime.datetime(2026, 2, 3, tzinfo=datetime.timezone.utc)

reading = st.fixed_dictionaries(
    {
        "patient_id": st.sampled_from([1, 2, 3, None]),
        "last_updated": st.integers(1_769_904_000_000_000, 1_771_113_600_000_000),
        "systolic_bp": st.one_of(st.none(), st.integers(90, 180), st.just("150")),
        "diastolic_bp": st.one_of(st.none(), st.integers(50, 110)),
        "heart_rate": st.one_of(st.none(), st.integers(50, 160)),
        "temperature": st.one_of(st.none(), st.floats(35, 41, width=32)),
        "device_battery_level": st.one_of(st.none(), st.integers(0, 100)),
    }
)


def _records(readings, copies, seed):
    """Kafka-shaped rows for generated readings (made up for the test), some copied."""
    rows = []
    for i, r in enumerate(readings):
        value = json.dumps({"op": "u", "after": r}).encode()
        rows.append((None, value, S.ALERTS_TOPIC, 0, i, T0 + datetime.timedelta(seconds=i), 0))
    rows += [rows[i % len(rows)] for i in range(copies)]
    random.Random(seed).shuffle(rows)
    return rows


@settings(max_examples=8, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(reading, min_size=1, max_size=25), st.integers(0, 5), st.integers(0, 1000))
def test_peak_board_ignores_order_and_repeats(spark, readings, copies, seed):
    df = spark.createDataFrame(_records(readings, copies, seed), S.KAFKA_RECORD)
    got = {r.patient_id: r for r in peak_board(df).collect()}

    def peak(pid, field):
        vals = [
            r[field] for r in readings
            if r["patient_id"] == pid and isinstance(r[field], (int, float)) and r[field] is not None
        ]
        return max(vals) if vals else None

    for pid in {r["patient_id"] for r in readings}:
        row = got[pid]
        assert row.systolic_bp == peak(pid, "systolic_bp")
        assert row.heart_rate == peak(pid, "heart_rate")
        assert row.device_battery_level == peak(pid, "device_battery_level")


@settings(max_examples=8, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(reading, min_size=1, max_size=25), st.integers(0, 5), st.integers(0, 1000))
def test_latest_row_is_the_last_arrived_input_row(spark, readings, copies, seed):
    df = spark.createDataFrame(_records(readings, copies, seed), S.KAFKA_RECORD)
    got = {r.patient_id: r for r in latest_readings(df).collect()}
    for pid in {r["patient_id"] for r in readings}:
        last = max(i for i, r in enumerate(readings) if r["patient_id"] == pid)
        row = got[pid]
        assert row.offset == last
        assert row.last_updated == readings[last]["last_updated"]
        want_hr = readings[last]["heart_rate"]
        assert row.heart_rate == want_hr


change = st.tuples(
    st.sampled_from(["r", "c", "u", "d", "x"]),
    st.sampled_from(["P1", "P2", "P3"]),
    st.integers(40, 180),
)
