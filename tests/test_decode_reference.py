"""The Spark decoder against a plain-Python decoding of every alerts record."""

from __future__ import annotations

import datetime
import json
import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from vitalstream.plans import readings

INT32 = (-(2**31), 2**31 - 1)
INT64 = (-(2**63), 2**63 - 1)
INTS = ["patient_id", "systolic_bp", "diastolic_bp", "heart_rate", "device_battery_level"]
FLOATS = ["temperature", "oxygen_saturation"]


def _int(v, bounds):
    if isinstance(v, int) and not isinstance(v, bool) and bounds[0] <= v <= bounds[1]:
        return v
    return None


def _float(v):
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return float(np.float32(v))
    return None


def decode(value: bytes | None) -> dict:
    """Decodes one record by the rules, with Python's JSON reader."""
    out = {f: None for f in ["op", *INTS, "last_updated", *FLOATS]}
    if value is None:
        return out
    try:
        obj = json.loads(value.decode("utf-8"))
    except ValueError:
        return out
    if not isinstance(obj, dict):
        return out
    op = obj.get("op")
    out["op"] = op if isinstance(op, str) else None
    after = obj.get("after")
    if not isinstance(after, dict):
        return out
    for f in INTS:
        out[f] = _int(after.get(f), INT32)
    out["last_updated"] = _int(after.get("last_updated"), INT64)
    for f in FLOATS:
        out[f] = _float(after.get(f))
    return out


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_decoder_matches_python_reference(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    table = pq.read_table(os.path.join(base, "alert_messages.parquet")).to_pylist()
    want = {}
    for rec in table:
        want[(rec["partition"], rec["offset"])] = decode(rec["value"])
    got = readings.decoded_alert_readings(spark, base).collect()
    assert len(got) == len(want)
    epoch = datetime.datetime(1970, 1, 1)
    for row in got:
        w = want[(row.partition, row.offset)]
        for f in ["op", *INTS, "last_updated"]:
            assert getattr(row, f) == w[f], (row.partition, row.offset, f)
        for f in FLOATS:
            g = getattr(row, f)
            assert (g is None and w[f] is None) or np.float32(g) == np.float32(w[f]), (row, f)
        if w["last_updated"] is None:
            assert row.last_updated_ts is None
        else:
            ts = row.last_updated_ts.replace(tzinfo=None)
            assert ts == epoch + datetime.timedelta(microseconds=w["last_updated"])
