"""Jobs without reference SQL: approximate answers against exact ones, the model against
held-out rows, round trips, and operators against their plain-window equivalents."""

from __future__ import annotations

import json
import math
import os
import random
import uuid

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.oracle import duck
from vitalstream import schemas as S
from vitalstream.operators.ordering import global_position
from vitalstream.operators.sequence import fill_forward, runs, with_previous
from vitalstream.plans import boards, readings, tables
from vitalstream.plans.common import ALERT_READINGS_SQL
from vitalstream.sinks.http import send_payloads


def test_approx_distinct_patients_within_five_percent(spark, sf001):
    got = {r.hour_start: r for r in readings.approx_distinct_patients_hourly(spark, sf001).collect()}
    exact = duck(sf001).execute(
        f"""SELECT time_bucket(INTERVAL 1 HOUR, "timestamp") AS h, count(*), count(DISTINCT patient_id)
            FROM ({ALERT_READINGS_SQL}) WHERE patient_id IS NOT NULL GROUP BY 1"""
    ).fetchall()
    assert len(got) == len(exact)
    for h, messages, patients in exact:
        row = got[h.replace(tzinfo=None)]
        assert row.messages == messages
        assert abs(row.patients - patients) <= 0.05 * patients


def test_approx_quantiles_within_rank_bounds(spark, sf001):
    got = {r.day: r for r in readings.approx_vital_quantiles_daily(spark, sf001).collect()}
    con = duck(sf001)
    rows = con.execute(
        f"""SELECT CAST(last_updated_ts AS DATE), count(*),
                   list_sort(list(heart_rate) FILTER (WHERE heart_rate IS NOT NULL)),
                   list_sort(list(oxygen_saturation) FILTER (WHERE oxygen_saturation IS NOT NULL))
            FROM ({ALERT_READINGS_SQL}) WHERE last_updated IS NOT NULL GROUP BY 1"""
    ).fetchall()
    assert len(rows) == len(got)

    def within(values, q, v):
        n = len(values)
        lo = values[max(0, math.ceil((q - 0.01) * n) - 1)]
        hi = values[min(n - 1, math.ceil((q + 0.01) * n) - 1)]
        return lo - 1e-4 <= v <= hi + 1e-4

    for day, count, hr, spo2 in rows:
        row = got[day]
        assert row.readings == count
        assert within(hr, 0.5, row.hr_p50) and within(hr, 0.95, row.hr_p95)
        assert within(spo2, 0.05, row.spo2_p05)


def test_battery_forecast_matches_least_squares(spark, sf001):
    got = {r.patient_id: r for r in readings.battery_depletion_forecast(spark, sf001).collect()}
    df = duck(sf001).execute(
        f"""SELECT DISTINCT "partition", "offset", patient_id, last_updated, device_battery_level
            FROM ({ALERT_READINGS_SQL})
            WHERE patient_id IS NOT NULL AND last_updated IS NOT NULL
              AND device_battery_level IS NOT NULL"""
    ).df()
    origin = readings.FORECAST_ORIGIN_MICROS
    checked = 0
    for pid, g in df.groupby("patient_id"):
        if len(g) < 3 or g.last_updated.nunique() < 2:
            assert pid not in got
            continue
        h = (g.last_updated.astype("float64") - origin) / 3.6e9
        slope, intercept = np.polyfit(h, g.device_battery_level.astype("float64"), 1)
        row = got[pid]
        assert row.points == len(g)
        assert row.slope_per_hour == pytest.approx(slope, rel=1e-6, abs=1e-9)
        assert row.intercept == pytest.approx(intercept, rel=1e-6, abs=1e-6)
        empty_h = (20 - intercept) / slope if slope < 0 else None
        newest = g.last_updated.max()
        if empty_h is not None and origin + empty_h * 3.6e9 > newest:
            at = pd.Timestamp(row.empty_at).value // 1000
            assert abs(at - (origin + empty_h * 3.6e9)) <= 1_000_000
        else:
            assert row.empty_at is None
        checked += 1
    assert checked > 10


def test_payloads_carry_every_board_column(spark, sf001):
    board = {r.patient_id: r for r in boards.peak_alert_board(spark, sf001).collect()}
    for row in boards.peak_board_payloads(spark, sf001).collect():
        payload = json.loads(row.payload)
        want = board[row.patient_id]
        assert set(payload) == set(want.asDict())
        assert payload["systolic_bp"] == want.systolic_bp
        if want.temperature is not None:
            assert np.float32(payload["temperature"]) == np.float32(want.temperature)
        if want.last_updated_ts is not None:
            text = payload["last_updated_ts"]
            assert "T" in text and "+" not in text and not text.endswith("Z")
        else:
            assert payload["last_updated_ts"] is None


def test_board_report_positions_and_texts(spark, sf001):
    rows = sorted(boards.patient_board_report(spark, sf001).collect(), key=lambda r: r.position)
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    assert rows[0].patient_id is None
    ids = [r.patient_id for r in rows[1:]]
    assert ids == sorted(ids)
    for r in rows:
        assert r.severity == ("success" if r.alert == "Normal" else "danger")
        if r.temperature_text is not None:
            assert r.temperature_text.endswith("°C")


def _skewed(spark, n=3000, seed=1):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = 7 if i % 3 == 0 else rng.randrange(20)
        t = rng.randrange(0, 6 * 3_600_000_000)
        rows.append((key, t, i, rng.choice(["a", "b", "c"]), rng.choice([None, rng.randrange(9)])))
    return spark.createDataFrame(rows, "k int, t long, o long, label string, v int")


@pytest.mark.parametrize("bucket", [60_000_000, 600_000_000, 10**15])
def test_bucketed_scans_equal_plain_windows(spark, bucket):
    df = _skewed(spark)
    w = Window.partitionBy("k").orderBy("t", "o")
    plain = df.select(
        "o",
        F.lag("label").over(w).alias("prev_label"),
        F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("fill"),
    ).collect()
    prev = with_previous(df, "k", ["t", "o"], ["label"], "prev", bucket)
    filled = fill_forward(prev, "k", ["t", "o"], "v", "fill", bucket)
    got = {r.o: (r.prev.label if r.prev else None, r.fill) for r in filled.collect()}
    assert got == {r.o: (r.prev_label, r.fill) for r in plain}

    starts = F.col("prev").isNull() | (F.col("prev.label") != F.col("label"))
    with_runs = runs(prev, "k", ["t", "o"], starts, "run", bucket)
    sizes = sorted(r["count"] for r in with_runs.groupBy("k", "run").count().collect())
    plain_runs = df.withColumn("p", F.lag("label").over(w)).withColumn(
        "s", F.sum(F.when(F.col("p").isNull() | (F.col("p") != F.col("label")), 1).otherwise(0)).over(
            w.rowsBetween(Window.unboundedPreceding, 0))
    )
    assert sizes == sorted(r["count"] for r in plain_runs.groupBy("k", "s").count().collect())


def test_global_position_equals_row_number(spark):
    df = _skewed(spark, 2000)
    got = global_position(df, [F.col("t").desc(), F.col("o").desc()], "pos", partitions=7)
    want = df.withColumn("want", F.row_number().over(Window.orderBy(F.col("t").desc(), F.col("o").desc())))
    joined = got.join(want, "o").where(F.col("pos") != F.col("want"))
    assert joined.count() == 0 and got.count() == df.count()


def test_http_delivery_retries_then_counts_failures():
    calls = []

    def flaky(url, body, timeout):
        calls.append(body)
        if body == "bad" or (body == "late" and calls.count("late") < 2):
            raise OSError("made-up failure for the test")
        return 500

    delivered, failed = send_payloads(["ok", "late", "bad"], "u", flaky, attempts=3, pause=0)
    assert (delivered, failed) == (2, 1)
    assert calls.count("bad") == 3 and calls.count("late") == 2
    with pytest.raises(OSError):
        send_payloads(["bad"], "u", flaky, attempts=1, pause=0, on_error="raise")
    calls.clear()
    bodies = [f"b{i}" for i in range(40)] + ["bad"]
    assert send_payloads(bodies, "u", flaky, attempts=2, pause=0, in_flight=4) == (40, 1)
    assert sorted(set(calls)) == sorted(bodies)


def test_global_position_on_shuffled_input_with_many_rows(spark):
    # Enough rows that range boundaries come from sampling over shuffled input.
    base = spark.range(0, 120_000).select(
        (F.col("id") * 7919 % 120_000).alias("t"), F.col("id").alias("o")
    ).repartition(11).distinct()
    got = global_position(base, [F.col("t").desc(), F.col("o")], "pos", partitions=8)
    bad = got.where(F.col("pos") != F.lit(120_000) - F.col("t"))
    assert bad.count() == 0


def test_zscore_flags_an_outlier(spark, tmp_path):
    import datetime

    # Made-up readings for the test: one patient steady at 70 bpm with a single 200 bpm reading.
    t0 = datetime.datetime(2026, 2, 3, tzinfo=datetime.timezone.utc)
    rates = [70 + (i % 3) for i in range(30)] + [200]
    rows = [
        (None, json.dumps({"op": "u", "after": {"patient_id": 5, "last_updated": 1_770_000_000_000_000 + i,
                                                "heart_rate": hr}}).encode(),
         S.ALERTS_TOPIC, 0, i, t0, 0)
        for i, hr in enumerate(rates)
    ]
    base = tmp_path / "tables"
    base.mkdir()
    spark.createDataFrame(rows, S.KAFKA_RECORD).write.parquet(str(base / "alert_messages.parquet"))
    got = readings.heart_rate_zscore_flags(spark, str(base)).collect()
    mean, sd = float(np.mean(rates)), float(np.std(rates))
    assert [(r.offset, r.heart_rate) for r in got] == [(30, 200)]
    assert got[0].zscore == pytest.approx((200 - mean) / sd)


@pytest.mark.parametrize("bucket", [60_000_000, 600_000_000, 10**15])
def test_single_scan_runs_equal_plain_windows(spark, bucket):
    from vitalstream.operators.sequence import runs_by_boundary

    df = _skewed(spark)
    w = Window.partitionBy("k").orderBy("t", "o")
    plain = df.withColumn("p", F.lag("label").over(w)).withColumn(
        "s", F.sum(F.when(F.col("p").isNull() | (F.col("p") != F.col("label")), 1).otherwise(0)).over(
            w.rowsBetween(Window.unboundedPreceding, 0))
    )
    want = sorted(r["count"] for r in plain.groupBy("k", "s").count().collect())
    got_df = runs_by_boundary(
        df, "k", ["t", "o"], ["label"], lambda prev, cur: prev["label"] != cur("label"), "run",
        prev_out="prev", bucket_micros=bucket,
    )
    got = sorted(r["count"] for r in got_df.groupBy("k", "run").count().collect())
    assert got == want
    prev = {r.o: (r.prev.label if r.prev else None) for r in got_df.collect()}
    assert prev == {r.o: r.p for r in plain.collect()}


def test_transitions_and_episodes_break_time_ties_by_position(spark, tmp_path):
    import datetime

    # Made-up readings for the test: three share one reading time; partition then offset order them.
    t0 = datetime.datetime(2026, 2, 3, tzinfo=datetime.timezone.utc)
    us = 1_770_000_000_000_000
    readings_in = [
        (1, 5, us, 150),   # High BP
        (0, 9, us, 120),   # Normal (partition 0 comes first)
        (1, 2, us, 150),   # High BP (offset 2 before offset 5)
        (0, 1, us + 60_000_000, 150),
    ]
    rows = [
        (None, json.dumps({"op": "u", "after": {"patient_id": 9, "last_updated": t, "systolic_bp": s}}).encode(),
         S.ALERTS_TOPIC, p, o, t0, 0)
        for p, o, t, s in readings_in
    ]
    base = tmp_path / "tables"
    base.mkdir()
    spark.createDataFrame(rows, S.KAFKA_RECORD).write.parquet(str(base / "alert_messages.parquet"))
    changes = [(r.partition, r.offset, r.from_alert, r.to_alert) for r in readings.alert_transitions(spark, str(base)).collect()]
    assert changes == [(1, 2, "Normal", "High BP")]
    episodes = [(r.alert, r.readings) for r in readings.alert_episodes(spark, str(base)).collect()]
    assert episodes == [("High BP", 3)]


def test_window_and_lateness_boundaries(spark, tmp_path):
    import datetime

    # Made-up readings for the test.
    hour = 3_600_000_000
    t = 1_770_000_000_000_000 - 1_770_000_000_000_000 % (15 * 60_000_000)
    msg = datetime.datetime.fromtimestamp((t + hour) / 1e6, tz=datetime.timezone.utc)
    rows = [
        (None, json.dumps({"op": "u", "after": {"patient_id": 3, "last_updated": t}}).encode(),
         S.ALERTS_TOPIC, 0, 0, msg, 0),
        (None, json.dumps({"op": "u", "after": {"patient_id": 3, "last_updated": t - 1}}).encode(),
         S.ALERTS_TOPIC, 0, 1, msg, 0),
    ]
    base = tmp_path / "tables"
    base.mkdir()
    spark.createDataFrame(rows, S.KAFKA_RECORD).write.parquet(str(base / "alert_messages.parquet"))
    windows = {r.window_start.timestamp(): r.readings for r in readings.sliding_alert_counts(spark, str(base)).collect()}
    on_mark = [s for s, n in windows.items() if s * 1e6 <= t < s * 1e6 + hour]
    assert len(on_mark) == 4
    late = [(r.offset, r.lateness_us) for r in readings.late_reading_report(spark, str(base)).collect()]
    assert late == [(1, hour + 1)]


def test_session_gap_of_exactly_thirty_minutes_stays_in_the_session(spark, tmp_path):
    import datetime

    # Made-up readings for the test: gaps of exactly 30 minutes, then 30 minutes and one microsecond.
    t0 = datetime.datetime(2026, 2, 3, tzinfo=datetime.timezone.utc)
    gap = 30 * 60_000_000
    times = [1_770_000_000_000_000, 1_770_000_000_000_000 + gap]
    times.append(times[-1] + gap + 1)
    rows = [
        (None, json.dumps({"op": "u", "after": {"patient_id": 4, "last_updated": t, "heart_rate": 130}}).encode(),
         S.ALERTS_TOPIC, 0, i, t0, 0)
        for i, t in enumerate(times)
    ]
    base = tmp_path / "tables"
    base.mkdir()
    spark.createDataFrame(rows, S.KAFKA_RECORD).write.parquet(str(base / "alert_messages.parquet"))
    sessions = sorted(
        (r.readings, r.alerting, r.peak_alert) for r in readings.monitoring_sessions(spark, str(base)).collect()
    )
    assert sessions == [(1, 1, "Tachycardia"), (2, 2, "Tachycardia")]
