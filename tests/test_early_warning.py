"""Early warnings: what a score may depend on, and how well it ranks."""

import datetime
import os

import pytest
from pyspark.ml import PipelineModel

from vitalstream.plans import early_warning

DAY = 86_400_000_000


def ranked_pairs(rows):
    """Share of pairs in which the row with an alert next has the higher risk; ties count half."""
    scores = sorted((r.risk, r.next_alerting) for r in rows if r.next_alerting is not None)
    won = calm = i = 0
    while i < len(scores):
        j = i
        while j < len(scores) and scores[j][0] == scores[i][0]:
            j += 1
        alerts = sum(a for _, a in scores[i:j])
        won += alerts * (calm + (j - i - alerts) / 2)
        calm += j - i - alerts
        i = j
    return won / (calm * (len(scores) - calm))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_risks_rank_readings_and_the_model_is_saved(spark, data_root, tmp_path, scale):
    path = str(tmp_path / "model")
    rows = early_warning.next_alert_risk(spark, os.path.join(data_root, scale), model_path=path).collect()
    assert len(rows) > 500 and all(0 <= r.risk <= 1 for r in rows)
    assert ranked_pairs(rows) >= 0.75
    assert PipelineModel.load(path).stages


def readings(spark, rows):
    made = [(1, i, p, t, label, 37.0, 120, 80, rate, 97.0) for i, (p, t, label, rate) in enumerate(rows)]
    names = "partition int, offset long, patient_id int, last_updated long, alert string, temperature float, "
    return spark.createDataFrame(made, names + "systolic_bp int, diastolic_bp int, heart_rate int, oxygen_saturation float")


def test_later_readings_change_no_feature(spark):
    rows = [(p, t * DAY // 5, "Fever" if t % (2 + p) == 0 else "Normal", 60 + t) for p in (1, 2) for t in range(30)]
    whole = {(r.patient_id, r.last_updated): r for r in early_warning.patient_past(readings(spark, rows)).collect()}
    early = early_warning.patient_past(readings(spark, [r for r in rows if r[1] < 3 * DAY])).collect()
    assert 0 < len(early) < len(rows)
    for r in early:
        assert [r[f] for f in early_warning.FEATURES] == [whole[r.patient_id, r.last_updated][f] for f in early_warning.FEATURES]


def test_next_reading_is_that_of_the_same_patient(spark):
    rows = [(1, 5, "Normal", 1), (1, 3 * DAY, "Fever", 1), (2, 7, "Fever", 1), (1, 3 * DAY, "Normal", 1)]
    past = early_warning.patient_past(readings(spark, rows))
    found = {r.offset: r.next_alerting for r in early_warning.with_next_alerting(past).collect()}
    assert found == {0: True, 1: False, 2: None, 3: None}


def test_nothing_to_learn_from_gives_no_risk(spark, sf0001):
    start = datetime.datetime(2020, 1, 1, tzinfo=datetime.timezone.utc)
    assert {r.risk for r in early_warning.next_alert_risk(spark, sf0001, cutoff=start).collect()} == {0.0}
