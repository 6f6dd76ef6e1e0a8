"""Ward load, sensor agreement and threshold accuracy against reference SQL, and on made-up rows."""

import os

import pytest

from tests.oracle import compare, duck
from vitalstream.plans import calibration, wards

CASES = {
    "ward_alert_load": (wards.ward_alert_load, wards.WARD_ALERT_LOAD_SQL),
    "sensor_agreement": (calibration.sensor_agreement, calibration.SENSOR_AGREEMENT_SQL),
    "alert_rule_accuracy": (calibration.alert_rule_accuracy, calibration.ALERT_RULE_ACCURACY_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, name, scale):
    base = os.path.join(data_root, scale)
    con = duck(base)
    con.execute(f"CREATE VIEW ward_assignments AS SELECT * FROM read_parquet('{base}/ward_assignments.parquet')")
    job, sql = CASES[name]
    n, only_spark, only_sql = compare(job(spark, base), con, sql)
    assert n and not only_spark and not only_sql, (only_spark, only_sql)


def test_nearest_row_within_reach(spark):
    left = spark.createDataFrame([(1, 100, "a"), (1, 110, "b"), (1, 0, "c"), (2, 100, "d"), (None, 1, "e"), (1, 96, "f")], "k long, t long, name string")
    right = spark.createDataFrame([(1, 90, 1), (1, 110, 2), (1, 110, 3), (1, 11, 4), (None, 1, 5)], "k long, at long, n long")
    found = calibration.nearest_join(left, right, "k", "t", "at", ["n"], ["n"], 10).collect()
    assert {r.name: r.nearest and r.nearest.n for r in found} == {"a": 1, "b": 3, "c": None, "d": None, "e": None, "f": 1}


def test_thresholds_without_both_kinds_of_rows(spark):
    rows = spark.createDataFrame([(True, 1.5, None), (True, float("nan"), None)], "ill boolean, x double, y double")
    found = {r.measure: tuple(r)[1:] for r in calibration.threshold_accuracy(rows, {"x": 1, "y": 2}).collect()}
    assert found == {"x": (1, 1.0, *[None] * 6), "y": (0, 2.0, *[None] * 6)}
