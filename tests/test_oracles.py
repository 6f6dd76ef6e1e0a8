"""Each job against its reference SQL, on the sf0.01 tables and on the odd tables
(nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from tests.oracle import compare, duck
from vitalstream.plans import boards, readings, tables

CASES = {
    "peak_alert_board": (boards.peak_alert_board, boards.PEAK_ALERT_BOARD_SQL),
    "peak_by_patient": (boards.peak_by_patient, boards.PEAK_BY_PATIENT_SQL),
    "alert_peak_clearing": (boards.alert_peak_clearing, boards.ALERT_PEAK_CLEARING_SQL),
    "latest_by_patient": (boards.latest_by_patient, boards.LATEST_BY_PATIENT_SQL),
    "active_alerts": (boards.active_alerts, boards.ACTIVE_ALERTS_SQL),
    "peak_vs_latest_labels": (boards.peak_vs_latest_labels, boards.PEAK_VS_LATEST_LABELS_SQL),
    "alert_label_counts": (boards.alert_label_counts, boards.ALERT_LABEL_COUNTS_SQL),
    "latest_ten_board": (boards.latest_ten_board, boards.LATEST_TEN_BOARD_SQL),
    "patient_board_store": (boards.patient_board_store, boards.PEAK_ALERT_BOARD_SQL),
    "decoded_alert_readings": (readings.decoded_alert_readings, readings.DECODED_ALERT_READINGS_SQL),
    "event_alert_relay": (readings.event_alert_relay, readings.EVENT_ALERT_RELAY_SQL),
    "hourly_alert_counts": (readings.hourly_alert_counts, readings.HOURLY_ALERT_COUNTS_SQL),
    "hourly_peak_board": (readings.hourly_peak_board, readings.HOURLY_PEAK_BOARD_SQL),
    "alert_transitions": (readings.alert_transitions, readings.ALERT_TRANSITIONS_SQL),
    "alert_episodes": (readings.alert_episodes, readings.ALERT_EPISODES_SQL),
    "monitoring_sessions": (readings.monitoring_sessions, readings.MONITORING_SESSIONS_SQL),
    "first_alert_times": (readings.first_alert_times, readings.FIRST_ALERT_TIMES_SQL),
    "patient_alert_mix": (readings.patient_alert_mix, readings.PATIENT_ALERT_MIX_SQL),
    "late_reading_report": (readings.late_reading_report, readings.LATE_READING_REPORT_SQL),
    "out_of_order_patients": (readings.out_of_order_patients, readings.OUT_OF_ORDER_PATIENTS_SQL),
    "sliding_alert_counts": (readings.sliding_alert_counts, readings.SLIDING_ALERT_COUNTS_SQL),
    "reading_gaps": (readings.reading_gaps, readings.READING_GAPS_SQL),
    "patient_daily_vitals": (readings.patient_daily_vitals, readings.PATIENT_DAILY_VITALS_SQL),
    "heart_rate_zscore_flags": (readings.heart_rate_zscore_flags, readings.HEART_RATE_ZSCORE_FLAGS_SQL),
    "top_patients_by_messages": (readings.top_patients_by_messages, readings.TOP_PATIENTS_BY_MESSAGES_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, name, scale):
    import os

    base = os.path.join(data_root, scale)
    fn, sql = CASES[name]
    n, only_spark, only_sql = compare(fn(spark, base), duck(base), sql)
    assert not only_spark and not only_sql, (n, only_spark, only_sql)

