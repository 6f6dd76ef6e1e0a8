"""Reports over the individual alerts readings.

Readings are decoded from the alerts change feed once per job.  Counting
reports remove copies of a record (on narrow decoded rows); reports that
only take maxima or the last row by arrival skip that shuffle, since
repeats cannot change them.  Sequence reports (episodes, transitions,
sessions, gaps) use the bucketed scans of ``operators.sequence`` so a
very busy patient is split over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalstream import schemas as S
from vitalstream.functions.rules import LOW_BATTERY, NORMAL, alert_label, battery_status
from vitalstream.functions.time import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    floor_micros,
    micros_to_ts,
    ts_to_micros,
    utc_date,
    utc_hour_start,
)
from vitalstream.operators.records import distinct_records
from vitalstream.operators.sequence import runs_by_boundary, with_previous
from vitalstream.operators.state import BOARD_MEASURES
from vitalstream.plans.common import (
    ALERT_LABEL_SQL,
    ALERT_READINGS_SQL,
    BATTERY_STATUS_SQL,
    LABELLED_READINGS_SQL,
    alert_readings,
    alert_records,
    labelled,
    timed_readings,
)
from vitalstream.session import materialize

READING_ORDER = ["last_updated", "partition", "offset"]


def decoded_alert_readings(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct alerts record as a typed reading with op and position."""
    readings = alert_readings(alert_records(spark, base))
    return readings.select(
        "partition", "offset", "op", *S.ALERT_FIELDS, "last_updated_ts"
    )


def event_alert_relay(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct alerts record's reading with its alert and battery labels."""
    return labelled(alert_readings(alert_records(spark, base))).select(
        *S.ALERT_FIELDS, "last_updated_ts", "alert", "battery_status"
    )


def hourly_alert_counts(spark: SparkSession, base: str) -> DataFrame:
    """Readings and distinct patients per UTC hour of reading time and label."""
    r = timed_readings(alert_records(spark, base), "patient_id", "last_updated", "alert")
    hour = utc_hour_start("last_updated")
    agg = r.groupBy(hour.alias("window_start"), "alert").agg(
        F.count(F.lit(1)).alias("readings"),
        F.countDistinct("patient_id").alias("patients"),
    )
    return agg.select(
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "alert",
        "readings",
        "patients",
    )


def hourly_peak_board(spark: SparkSession, base: str) -> DataFrame:
    """Peak vitals per patient and UTC hour of reading, labelled on the peaks."""
    r = alert_readings(alert_records(spark, base), distinct=False, keep=[]).where(
        F.col("patient_id").isNotNull() & F.col("last_updated").isNotNull()
    )
    agg = r.groupBy("patient_id", utc_hour_start("last_updated").alias("window_start")).agg(
        *[F.max(c).alias(c) for c in BOARD_MEASURES]
    )
    return agg.withColumns(
        {"alert": alert_label(), "battery_status": battery_status()}
    ).select("patient_id", "window_start", *BOARD_MEASURES, "alert", "battery_status")


def _previous_alerts(records: DataFrame, keep_bucket: bool = False) -> DataFrame:
    r = timed_readings(records).select(
        "patient_id", *READING_ORDER, "last_updated_ts", "alert"
    )
    return with_previous(
        materialize(r), "patient_id", READING_ORDER, ["alert", "last_updated"], "prev",
        keep_bucket=keep_bucket,
    )


def alert_transitions(spark: SparkSession, base: str) -> DataFrame:
    """Every change of a patient's alert label between consecutive readings."""
    r = _previous_alerts(alert_records(spark, base))
    changed = r.where(F.col("prev").isNotNull() & (F.col("prev.alert") != F.col("alert")))
    return changed.select(
        "patient_id",
        "partition",
        "offset",
        F.col("last_updated_ts").alias("changed_at"),
        F.col("prev.alert").alias("from_alert"),
        F.col("alert").alias("to_alert"),
    )


def alert_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Maximal runs of consecutive readings carrying the same non-normal label."""
    r = materialize(
        timed_readings(alert_records(spark, base), "patient_id", *READING_ORDER, "alert").select(
            "patient_id", *READING_ORDER, "alert"
        )
    )
    with_runs = runs_by_boundary(
        r, "patient_id", READING_ORDER, ["alert"],
        lambda prev, cur: prev["alert"] != cur("alert"), "run",
    )
    episodes = with_runs.where(F.col("alert") != NORMAL).groupBy("patient_id", "run", "alert").agg(
        F.min("last_updated").alias("first_us"),
        F.max("last_updated").alias("last_us"),
        F.count(F.lit(1)).alias("readings"),
    )
    return episodes.select(
        "patient_id",
        "alert",
        micros_to_ts("first_us").alias("started_at"),
        micros_to_ts("last_us").alias("ended_at"),
        "readings",
    )


SESSION_GAP_MICROS = 30 * MICROS_PER_MINUTE


def monitoring_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Per patient, runs of readings separated by more than 30 minutes of silence."""
    peaks = ["systolic_bp", "diastolic_bp", "heart_rate", "temperature"]
    r = materialize(
        timed_readings(alert_records(spark, base), "patient_id", *READING_ORDER, "alert", *peaks)
    )
    with_runs = runs_by_boundary(
        r, "patient_id", READING_ORDER, ["last_updated"],
        lambda prev, cur: cur("last_updated") - prev["last_updated"] > SESSION_GAP_MICROS,
        "session",
    )
    sessions = with_runs.groupBy("patient_id", "session").agg(
        F.min("last_updated").alias("first_us"),
        F.max("last_updated").alias("last_us"),
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("alert") != NORMAL).alias("alerting"),
        *[F.max(c).alias(c) for c in peaks],
    )
    return sessions.select(
        "patient_id",
        micros_to_ts("first_us").alias("session_start"),
        micros_to_ts("last_us").alias("session_end"),
        "readings",
        "alerting",
        alert_label().alias("peak_alert"),
    )


def first_alert_times(spark: SparkSession, base: str) -> DataFrame:
    """Per patient and non-normal label, when it was first seen and how often."""
    r = timed_readings(alert_records(spark, base), "patient_id", "last_updated_ts", "alert").where(F.col("alert") != NORMAL)
    return r.groupBy("patient_id", "alert").agg(
        F.min("last_updated_ts").alias("first_at"),
        F.count(F.lit(1)).alias("readings"),
    )


def patient_alert_mix(spark: SparkSession, base: str) -> DataFrame:
    """Per patient, readings under each alert label and low-battery readings."""
    r = labelled(alert_readings(alert_records(spark, base))).where(
        F.col("patient_id").isNotNull()
    )
    a = F.col("alert")
    return r.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(a == "High BP").alias("high_bp"),
        F.count_if(a == "Tachycardia").alias("tachycardia"),
        F.count_if(a == "Fever").alias("fever"),
        F.count_if(a == NORMAL).alias("normal"),
        F.count_if(F.col("battery_status") == LOW_BATTERY).alias("low_battery"),
    )


LATE_AFTER_MICROS = MICROS_PER_HOUR


def late_reading_report(spark: SparkSession, base: str) -> DataFrame:
    """Records whose reading time lies more than one hour before their broker time."""
    r = alert_readings(alert_records(spark, base), distinct=False)
    lateness = ts_to_micros("timestamp") - F.col("last_updated")
    late = r.where(F.col("last_updated").isNotNull() & (lateness > LATE_AFTER_MICROS))
    late = distinct_records(late)
    return late.select(
        "partition",
        "offset",
        "patient_id",
        "last_updated_ts",
        F.col("timestamp").alias("message_ts"),
        (ts_to_micros("timestamp") - F.col("last_updated")).alias("lateness_us"),
    )


def out_of_order_patients(spark: SparkSession, base: str) -> DataFrame:
    """Patients whose last-arrived reading is older than their newest reading."""
    r = alert_readings(alert_records(spark, base), distinct=False).where(
        F.col("patient_id").isNotNull() & F.col("last_updated").isNotNull()
    )
    agg = r.groupBy("patient_id").agg(
        F.max_by("last_updated", F.struct(*[F.col(c) for c in S.ARRIVAL_ORDER])).alias("arrived_us"),
        F.max("last_updated").alias("newest_us"),
    )
    late = agg.where(F.col("arrived_us") < F.col("newest_us"))
    return late.select(
        "patient_id",
        micros_to_ts("arrived_us").alias("last_arrival_ts"),
        micros_to_ts("newest_us").alias("newest_ts"),
        (F.col("newest_us") - F.col("arrived_us")).alias("lag_us"),
    )


SLIDE_MICROS = 15 * MICROS_PER_MINUTE
WINDOW_MICROS = MICROS_PER_HOUR


def sliding_alert_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per patient, readings and alerting readings in 1-hour windows sliding every 15 minutes.

    Readings are counted per quarter of an hour first, and each count then
    goes to the four windows that hold the quarter.
    """
    r = timed_readings(alert_records(spark, base), "patient_id", "last_updated", "alert")
    quarters = r.groupBy("patient_id", floor_micros("last_updated", SLIDE_MICROS).alias("quarter_us")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("alert") != NORMAL).alias("alerting"),
    )
    steps = range(WINDOW_MICROS // SLIDE_MICROS)
    starts = F.array(*[F.col("quarter_us") - F.lit(k * SLIDE_MICROS) for k in steps])
    agg = (
        quarters.select("patient_id", F.explode(starts).alias("start_us"), "readings", "alerting")
        .groupBy("patient_id", "start_us")
        .agg(F.sum("readings").alias("readings"), F.sum("alerting").alias("alerting"))
    )
    return agg.select(
        "patient_id",
        micros_to_ts("start_us").alias("window_start"),
        micros_to_ts(F.col("start_us") + WINDOW_MICROS).alias("window_end"),
        "readings",
        "alerting",
    )


def reading_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Per patient, the longest silence between consecutive distinct reading times."""
    r = alert_readings(alert_records(spark, base), distinct=False, keep=[]).where(
        F.col("patient_id").isNotNull() & F.col("last_updated").isNotNull()
    )
    times = materialize(r.select("patient_id", "last_updated").distinct())
    seq = with_previous(times, "patient_id", ["last_updated"], ["last_updated"], "prev")
    gap = F.col("last_updated") - F.col("prev.last_updated")
    agg = seq.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.max(F.when(gap.isNotNull(), F.struct(gap.alias("g"), (-F.col("prev.last_updated")).alias("s")))).alias("best"),
    )
    return agg.where(F.col("readings") >= 2).select(
        "patient_id",
        "readings",
        F.col("best.g").alias("max_gap_us"),
        micros_to_ts(-F.col("best.s")).alias("gap_start"),
    )


def patient_daily_vitals(spark: SparkSession, base: str) -> DataFrame:
    """Per patient and UTC day of reading: counts, ranges and means of the vitals."""
    r = alert_readings(alert_records(spark, base)).where(
        F.col("patient_id").isNotNull() & F.col("last_updated").isNotNull()
    )
    return r.groupBy("patient_id", utc_date("last_updated").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("heart_rate").alias("hr_min"),
        F.max("heart_rate").alias("hr_max"),
        F.avg("heart_rate").alias("hr_mean"),
        F.min("systolic_bp").alias("sys_min"),
        F.max("systolic_bp").alias("sys_max"),
        F.avg("systolic_bp").alias("sys_mean"),
        F.min("diastolic_bp").alias("dia_min"),
        F.max("diastolic_bp").alias("dia_max"),
        F.avg("diastolic_bp").alias("dia_mean"),
        F.max("temperature").alias("temp_max"),
        F.min("oxygen_saturation").alias("spo2_min"),
        F.min("device_battery_level").alias("battery_min"),
    )


ZSCORE_LIMIT = 3.0


def heart_rate_zscore_flags(spark: SparkSession, base: str) -> DataFrame:
    """Readings whose heart rate lies over three standard deviations from the patient's mean.

    Statistics come from a map-side-combined aggregate and are stored before
    they are joined back on the patient: adaptive execution splits a busy
    patient's partition only if no aggregate stands below the join.
    """
    r = alert_readings(
        alert_records(spark, base), fields=["patient_id", "heart_rate"]
    ).where(
        F.col("patient_id").isNotNull() & F.col("heart_rate").isNotNull()
    ).select("partition", "offset", "patient_id", "heart_rate")
    r = materialize(r)
    stats = r.groupBy("patient_id").agg(
        F.avg("heart_rate").alias("mean"), F.stddev_pop("heart_rate").alias("sd")
    ).where(F.col("sd") > 0)
    joined = r.join(materialize(stats), "patient_id")
    dev = F.col("heart_rate") - F.col("mean")
    return joined.where(F.abs(dev) > ZSCORE_LIMIT * F.col("sd")).select(
        "partition", "offset", "patient_id", "heart_rate", (dev / F.col("sd")).alias("zscore")
    )


def top_patients_by_messages(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The patients with the most alerts records, ties to the lower id."""
    r = alert_readings(alert_records(spark, base), keep=S.RECORD_ID, fields=["patient_id"]).where(
        F.col("patient_id").isNotNull()
    )
    counts = r.groupBy("patient_id").agg(F.count(F.lit(1)).alias("messages"))
    top = counts.orderBy(F.desc("messages"), F.asc("patient_id")).limit(n)
    w = Window.orderBy(F.desc("messages"), F.asc("patient_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "patient_id", "messages")


def approx_distinct_patients_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC hour of broker time, exact record count and estimated distinct patients."""
    r = alert_readings(alert_records(spark, base), fields=["patient_id"]).where(
        F.col("patient_id").isNotNull()
    )
    hour = utc_hour_start(ts_to_micros("timestamp"))
    return r.groupBy(hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.approx_count_distinct("patient_id", 0.01).cast("double").alias("patients"),
    )


def approx_vital_quantiles_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day of reading, approximate heart-rate median and 95th and oxygen 5th percentiles."""
    needed = ["last_updated", "heart_rate", "oxygen_saturation"]
    r = alert_readings(alert_records(spark, base), keep=S.RECORD_ID, fields=needed).where(F.col("last_updated").isNotNull())
    return r.groupBy(utc_date("last_updated").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("heart_rate", 0.5, 10000).cast("double").alias("hr_p50"),
        F.percentile_approx("heart_rate", 0.95, 10000).cast("double").alias("hr_p95"),
        F.percentile_approx("oxygen_saturation", 0.05, 10000).cast("double").alias("spo2_p05"),
    )


# Origin of the fitted time axis, 2026-02-01 00:00 UTC, in epoch microseconds.
FORECAST_ORIGIN_MICROS = 1_769_904_000_000_000
LOW_BATTERY_LEVEL = 20.0
# The last instant that a timestamp can hold, 9999-12-31 23:59:59.999999 UTC, in epoch microseconds.
LAST_INSTANT_MICROS = 253_402_300_799_999_999


def battery_depletion_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Per patient, a least-squares battery trend and when it reaches 20.

    The fit uses moment aggregates (covariance and variance), which combine
    map-side, so no patient's readings are gathered in one place.  A level
    that doesn't fall never reaches 20.
    """
    needed = ["patient_id", "last_updated", "device_battery_level"]
    return battery_forecast(alert_readings(alert_records(spark, base), keep=S.RECORD_ID, fields=needed))


def battery_forecast(readings: DataFrame) -> DataFrame:
    """The forecast for typed alerts readings."""
    r = readings.where(
        F.col("patient_id").isNotNull()
        & F.col("last_updated").isNotNull()
        & F.col("device_battery_level").isNotNull()
    )
    h = (F.col("last_updated") - F.lit(FORECAST_ORIGIN_MICROS)) / F.lit(float(MICROS_PER_HOUR))
    y = F.col("device_battery_level").cast("double")
    fit = r.select("patient_id", "last_updated", h.alias("h"), y.alias("y")).groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("points"),
        F.min("last_updated").alias("oldest_us"),
        F.max("last_updated").alias("newest_us"),
        F.covar_pop("h", "y").alias("cov"),
        F.var_pop("h").alias("var"),
        F.avg("h").alias("mean_h"),
        F.avg("y").alias("mean_y"),
    )
    fit = fit.where((F.col("points") >= 3) & (F.col("oldest_us") < F.col("newest_us")))
    slope = F.col("cov") / F.col("var")
    fit = fit.withColumn("slope_per_hour", slope).withColumn(
        "intercept", F.col("mean_y") - F.col("slope_per_hour") * F.col("mean_h")
    )
    hours = F.try_divide(F.lit(LOW_BATTERY_LEVEL) - F.col("intercept"), F.col("slope_per_hour"))
    # Null where the line never reaches the level, or only after the last instant there is.
    at_us = (hours * F.lit(float(MICROS_PER_HOUR))).try_cast("long")
    at_us = F.try_add(F.lit(FORECAST_ORIGIN_MICROS), at_us)
    empty_at = F.when(
        (F.col("slope_per_hour") < 0) & (at_us > F.col("newest_us")) & (at_us <= F.lit(LAST_INSTANT_MICROS)),
        micros_to_ts(at_us),
    )
    return fit.select("patient_id", "points", "slope_per_hour", "intercept", empty_at.alias("empty_at"))


# Reference SQL (DuckDB, tables as views under their names) for the reading reports.

TIMED_READINGS_SQL = f"""
SELECT * FROM ({LABELLED_READINGS_SQL})
WHERE patient_id IS NOT NULL AND last_updated IS NOT NULL"""

DECODED_ALERT_READINGS_SQL = f"""
SELECT "partition", "offset", op, patient_id, last_updated, temperature, systolic_bp,
       diastolic_bp, heart_rate, oxygen_saturation, device_battery_level, last_updated_ts
FROM ({ALERT_READINGS_SQL})"""

EVENT_ALERT_RELAY_SQL = f"""
SELECT patient_id, last_updated, temperature, systolic_bp, diastolic_bp, heart_rate,
       oxygen_saturation, device_battery_level, last_updated_ts, alert, battery_status
FROM ({LABELLED_READINGS_SQL})"""

HOURLY_ALERT_COUNTS_SQL = f"""
SELECT make_timestamp(h) AS window_start, make_timestamp(h + 3600000000) AS window_end,
       alert, count(*) AS readings, count(DISTINCT patient_id) AS patients
FROM (SELECT *, (last_updated // 3600000000) * 3600000000 AS h FROM ({TIMED_READINGS_SQL}))
GROUP BY h, alert"""

HOURLY_PEAK_BOARD_SQL = f"""
SELECT patient_id, window_start, last_updated_ts, temperature, systolic_bp, diastolic_bp,
       heart_rate, oxygen_saturation, device_battery_level,
       {ALERT_LABEL_SQL} AS alert, {BATTERY_STATUS_SQL} AS battery_status
FROM (
  SELECT patient_id, make_timestamp((last_updated // 3600000000) * 3600000000) AS window_start,
         max(last_updated_ts) AS last_updated_ts, max(temperature) AS temperature,
         max(systolic_bp) AS systolic_bp, max(diastolic_bp) AS diastolic_bp,
         max(heart_rate) AS heart_rate, max(oxygen_saturation) AS oxygen_saturation,
         max(device_battery_level) AS device_battery_level
  FROM ({TIMED_READINGS_SQL}) GROUP BY 1, 2
)"""

ORDERED_READINGS_SQL = f"""
SELECT *,
  lag(alert) OVER w AS prev_alert,
  lag(last_updated) OVER w AS prev_us
FROM ({TIMED_READINGS_SQL})
WINDOW w AS (PARTITION BY patient_id ORDER BY last_updated, "partition", "offset")"""

ALERT_TRANSITIONS_SQL = f"""
SELECT patient_id, "partition", "offset", last_updated_ts AS changed_at,
       prev_alert AS from_alert, alert AS to_alert
FROM ({ORDERED_READINGS_SQL})
WHERE prev_alert IS NOT NULL AND prev_alert <> alert"""

ALERT_EPISODES_SQL = f"""
SELECT patient_id, alert, make_timestamp(min(last_updated)) AS started_at,
       make_timestamp(max(last_updated)) AS ended_at, count(*) AS readings
FROM (
  SELECT *, sum(CASE WHEN prev_alert IS NULL OR prev_alert <> alert THEN 1 ELSE 0 END)
            OVER (PARTITION BY patient_id ORDER BY last_updated, "partition", "offset"
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM ({ORDERED_READINGS_SQL})
)
WHERE alert <> 'Normal'
GROUP BY patient_id, run, alert"""

MONITORING_SESSIONS_SQL = f"""
SELECT patient_id, make_timestamp(min(last_updated)) AS session_start,
       make_timestamp(max(last_updated)) AS session_end, count(*) AS readings,
       count(*) FILTER (WHERE alert <> 'Normal') AS alerting,
       CASE WHEN max(systolic_bp) > 140 OR max(diastolic_bp) > 90 THEN 'High BP'
            WHEN max(heart_rate) > 120 THEN 'Tachycardia'
            WHEN max(temperature) > 38 THEN 'Fever' ELSE 'Normal' END AS peak_alert
FROM (
  SELECT *, sum(CASE WHEN prev_us IS NULL OR last_updated - prev_us > 1800000000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY patient_id ORDER BY last_updated, "partition", "offset"
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM ({ORDERED_READINGS_SQL})
)
GROUP BY patient_id, session"""

FIRST_ALERT_TIMES_SQL = f"""
SELECT patient_id, alert, min(last_updated_ts) AS first_at, count(*) AS readings
FROM ({TIMED_READINGS_SQL}) WHERE alert <> 'Normal' GROUP BY patient_id, alert"""

PATIENT_ALERT_MIX_SQL = f"""
SELECT patient_id, count(*) AS readings,
       count(*) FILTER (WHERE alert = 'High BP') AS high_bp,
       count(*) FILTER (WHERE alert = 'Tachycardia') AS tachycardia,
       count(*) FILTER (WHERE alert = 'Fever') AS fever,
       count(*) FILTER (WHERE alert = 'Normal') AS normal,
       count(*) FILTER (WHERE battery_status = 'Low Battery') AS low_battery
FROM ({LABELLED_READINGS_SQL}) WHERE patient_id IS NOT NULL GROUP BY patient_id"""

LATE_READING_REPORT_SQL = f"""
SELECT "partition", "offset", patient_id, last_updated_ts, "timestamp" AS message_ts,
       epoch_us("timestamp") - last_updated AS lateness_us
FROM ({ALERT_READINGS_SQL})
WHERE last_updated IS NOT NULL AND epoch_us("timestamp") - last_updated > 3600000000"""

OUT_OF_ORDER_PATIENTS_SQL = f"""
SELECT patient_id, make_timestamp(arrived) AS last_arrival_ts, make_timestamp(newest) AS newest_ts,
       newest - arrived AS lag_us
FROM (
  SELECT patient_id, arg_max(last_updated, ("timestamp", "partition", "offset")) AS arrived,
         max(last_updated) AS newest
  FROM ({ALERT_READINGS_SQL})
  WHERE patient_id IS NOT NULL AND last_updated IS NOT NULL
  GROUP BY patient_id
)
WHERE arrived < newest"""

SLIDING_ALERT_COUNTS_SQL = f"""
SELECT patient_id, make_timestamp(s) AS window_start, make_timestamp(s + 3600000000) AS window_end,
       count(*) AS readings, count(*) FILTER (WHERE alert <> 'Normal') AS alerting
FROM (
  SELECT patient_id, alert,
         unnest([b, b - 900000000, b - 1800000000, b - 2700000000]) AS s
  FROM (SELECT *, (last_updated // 900000000) * 900000000 AS b FROM ({TIMED_READINGS_SQL}))
)
GROUP BY patient_id, s"""

READING_GAPS_SQL = f"""
SELECT patient_id, count(*) AS readings, max(gap) AS max_gap_us,
       make_timestamp(arg_min(prev, (-gap, prev))) AS gap_start
FROM (
  SELECT patient_id, t, t - lag(t) OVER (PARTITION BY patient_id ORDER BY t) AS gap,
         lag(t) OVER (PARTITION BY patient_id ORDER BY t) AS prev
  FROM (SELECT DISTINCT patient_id, last_updated AS t FROM ({ALERT_READINGS_SQL})
        WHERE patient_id IS NOT NULL AND last_updated IS NOT NULL)
)
GROUP BY patient_id HAVING count(*) >= 2"""

PATIENT_DAILY_VITALS_SQL = f"""
SELECT patient_id, CAST(last_updated_ts AS DATE) AS day, count(*) AS readings,
       min(heart_rate) AS hr_min, max(heart_rate) AS hr_max, avg(heart_rate) AS hr_mean,
       min(systolic_bp) AS sys_min, max(systolic_bp) AS sys_max, avg(systolic_bp) AS sys_mean,
       min(diastolic_bp) AS dia_min, max(diastolic_bp) AS dia_max, avg(diastolic_bp) AS dia_mean,
       max(temperature) AS temp_max, min(oxygen_saturation) AS spo2_min,
       min(device_battery_level) AS battery_min
FROM ({ALERT_READINGS_SQL})
WHERE patient_id IS NOT NULL AND last_updated IS NOT NULL
GROUP BY 1, 2"""

HEART_RATE_ZSCORE_FLAGS_SQL = f"""
SELECT "partition", "offset", patient_id, heart_rate, (heart_rate - m) / sd AS zscore
FROM (
  SELECT *, avg(heart_rate) OVER (PARTITION BY patient_id) AS m,
         stddev_pop(heart_rate) OVER (PARTITION BY patient_id) AS sd
  FROM ({ALERT_READINGS_SQL}) WHERE patient_id IS NOT NULL AND heart_rate IS NOT NULL
)
WHERE sd > 0 AND abs(heart_rate - m) > 3 * sd"""

TOP_PATIENTS_BY_MESSAGES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY messages DESC, patient_id) AS INTEGER) AS rank,
       patient_id, messages
FROM (SELECT patient_id, count(*) AS messages FROM ({ALERT_READINGS_SQL})
      WHERE patient_id IS NOT NULL GROUP BY patient_id)
ORDER BY messages DESC, patient_id LIMIT 10"""
