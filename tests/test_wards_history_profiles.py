"""As-of joins, row versions and field profiles on hand-made rows, and laws on the stored tables."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import compare, duck
from vitalstream import schemas as S
from vitalstream.functions.time import MICROS_PER_HOUR
from vitalstream.operators.sequence import asof_join, running_sum
from vitalstream.plans import profiles, wards

T0 = datetime.datetime(2026, 2, 1, tzinfo=datetime.timezone.utc)


def at(minutes):
    return T0 + datetime.timedelta(minutes=minutes)


def test_newest_match_at_or_before_each_row(spark):
    left = spark.createDataFrame(
        [(1, 5, "a"), (1, 10, "b"), (1, 10**9, "c"), (2, 10, "d"), (None, 10, "e"), (1, None, "f"), (3, 10, "g")],
        "key long, time long, name string",
    )
    right = spark.createDataFrame(
        [(1, 10, 1, 70), (1, 10, 2, None), (1, 6, 9, 71), (1, 11, 3, 72), (2, 11, 4, 73), (None, 1, 5, 74), (3, 2, 6, 75), (3, 2, 6, 75)],
        "key long, since long, entry long, ward long",
    )
    for bucket in (1, 7, MICROS_PER_HOUR):
        found = asof_join(left, right, "key", "time", "since", ["entry"], ["ward", "entry"], "hit", bucket).collect()
        assert {r.name: r.hit and tuple(r.hit) for r in found} == {
            "a": None, "b": (None, 2), "c": (72, 3), "d": None, "e": None, "f": None, "g": (75, 6),
        }
        assert len(found) == 7


def test_running_sum_crosses_buckets(spark):
    rows = spark.createDataFrame([(k, t, t % 3) for k in (1, 2) for t in range(50)], "key long, time long, n long")
    found = running_sum(rows, "key", ["time"], "n", "total", 7).collect()
    assert all(r.total == sum(t % 3 for t in range(r.time + 1)) for r in found) and len(found) == 100


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ward_census_matches_reference_sql(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    con = duck(base)
    con.execute(f"CREATE VIEW ward_assignments AS SELECT * FROM read_parquet('{base}/ward_assignments.parquet')")
    n, only_spark, only_sql = compare(wards.ward_census(spark, base), con, wards.WARD_CENSUS_SQL)
    assert n and not only_spark and not only_sql, (only_spark, only_sql)


def vitals_change(offset, minutes, value, key=None, partition=0):
    return (key and key.encode(), value and value.encode(), S.VITALS_TOPIC, partition, offset, at(minutes), 0)


def after(patient, rate, op="u"):
    return f'{{"before":null,"after":{{"patient_id":{patient},"timestamp":1,"heart_rate":{rate}}},"op":"{op}"}}'


def test_fields_of_any_depth_and_type_are_profiled(spark):
    deep = '{"a":' * 300 + "1" + "}" * 300
    values = [
        '{"x":72.0,"X":72,"y":{"z":[{"w":1}],"e":{}},"t":"{\\"u\\":1}","n":null,"b":true,"big":' + "9" * 30 + ',"p":1e3}',
        '{"x":1} {"x":1}', "{'x':1}", '{"x":NaN}', "[1]", '{"x":', "", None, deep,
    ]
    rows = [(None, None if v is None else v.encode(), "t", 0, i, at(i), 0) for i, v in enumerate(values)]
    rows += [rows[0], (None, b'{"x":2.5}', "t", 1, 0, at(90), 0)]
    found = profiles.field_profile(spark.createDataFrame(rows, S.KAFKA_RECORD)).collect()
    types = {(r.path, r.json_type): (r.records, r.first_seen, r.last_seen) for r in found if not r.path.startswith("a")}
    once = (1, at(0).replace(tzinfo=None), at(0).replace(tzinfo=None))
    assert types == {
        ("x", "fraction"): (2, once[1], at(90).replace(tzinfo=None)),
        **{(p, k): once for p, k in [
            ("X", "integer"), ("y", "object"), ("y.z", "array"), ("y.e", "object"), ("t", "string"), ("n", "null"),
            ("b", "boolean"), ("big", "integer"), ("p", "fraction"),
        ]},
    }
    assert sum(r.path.startswith("a") for r in found) == 300


def test_profile_of_stored_tables_counts_every_object(spark, sf0001):
    top = {r.path: r.n for r in profiles.message_field_profile(spark, sf0001).groupBy("path").agg(F.sum("records").alias("n")).collect()}
    assert top["after.patient_id"] <= top["after"] and top["source.lsn"] > 0
