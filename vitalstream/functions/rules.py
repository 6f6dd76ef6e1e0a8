"""Ordered threshold rules that label readings.

Every label is a first-match rule list turned into one flat CASE
expression, so Catalyst folds the literals and the whole expression stays
inside whole-stage code generation.  A comparison with a null value is
null, which never matches, so a null measure falls through to the next
rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Alert labels of the patient board, in the order the rules are tried.
HIGH_BP = "High BP"
TACHYCARDIA = "Tachycardia"
FEVER = "Fever"
NORMAL = "Normal"
ALERT_LABELS = [HIGH_BP, TACHYCARDIA, FEVER, NORMAL]

LOW_BATTERY = "Low Battery"
BATTERY_OK = "OK"
BATTERY_LABELS = [LOW_BATTERY, BATTERY_OK]

# Status texts of the live vitals feed; the alert text starts with U+26A0 U+FE0F.
FEED_ALERT = "⚠️ ALERT"
FEED_OK = "OK"

# Board thresholds: systolic, diastolic, heart rate, temperature, battery.
SYSTOLIC_LIMIT = 140
DIASTOLIC_LIMIT = 90
HEART_RATE_LIMIT = 120
TEMPERATURE_LIMIT = 38
LOW_BATTERY_BELOW = 20
# Feed thresholds: heart rate above, oxygen below.
FEED_HEART_RATE_LIMIT = 100
FEED_OXYGEN_FLOOR = 90


def first_match(rules: Sequence[tuple[Column, str]], default: str) -> Column:
    """Label of the first rule whose condition is true, else ``default``."""
    if not rules:
        return F.lit(default)
    cond, label = rules[0]
    out = F.when(cond, label)
    for cond, label in rules[1:]:
        out = out.when(cond, label)
    return out.otherwise(default)


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def alert_label(
    systolic: Column | str = "systolic_bp",
    diastolic: Column | str = "diastolic_bp",
    heart_rate: Column | str = "heart_rate",
    temperature: Column | str = "temperature",
) -> Column:
    """Board alert: high pressure, then tachycardia, then fever, else normal."""
    s, d, h, t = _c(systolic), _c(diastolic), _c(heart_rate), _c(temperature)
    return first_match(
        [
            ((s > SYSTOLIC_LIMIT) | (d > DIASTOLIC_LIMIT), HIGH_BP),
            (h > HEART_RATE_LIMIT, TACHYCARDIA),
            (t > TEMPERATURE_LIMIT, FEVER),
        ],
        NORMAL,
    )


def battery_status(level: Column | str = "device_battery_level") -> Column:
    """'Low Battery' below 20; everything else, null included, is 'OK'."""
    return first_match([(_c(level) < LOW_BATTERY_BELOW, LOW_BATTERY)], BATTERY_OK)


def vitals_status(
    heart_rate: Column | str = "heart_rate", oxygen: Column | str = "oxygen_saturation"
) -> Column:
    """Feed status: a null oxygen counts as 0 and alerts; a null heart rate never does."""
    h, o = _c(heart_rate), _c(oxygen)
    return first_match(
        [((h > FEED_HEART_RATE_LIMIT) | (F.coalesce(o, F.lit(0)) < FEED_OXYGEN_FLOOR), FEED_ALERT)],
        FEED_OK,
    )


def battery_band(level: Column | str = "device_battery_level") -> Column:
    """Display band of the battery level; null falls into the low band."""
    lv = _c(level)
    return first_match([(lv > 50, "battery-high"), (lv > 20, "battery-medium")], "battery-low")


def alert_severity(alert: Column | str = "alert") -> Column:
    """'success' for a normal reading, 'danger' for anything else, null included."""
    return first_match([(_c(alert) == NORMAL, "success")], "danger")
