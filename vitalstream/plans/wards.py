"""Jobs that look at the patients of each ward."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstream.functions.rules import NORMAL
from vitalstream.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, micros_to_ts, ts_to_micros, utc_date
from vitalstream.operators.sequence import asof_join, fill_forward, running_sum, with_previous
from vitalstream.plans.common import LABELLED_READINGS_SQL, alert_records, timed_readings
from vitalstream.session import materialize
from vitalstream.sources.tables import read_table


def with_ward(readings: DataFrame, assignments: DataFrame) -> DataFrame:
    """Adds the ward that each reading's patient lay in; null for none.

    It is that of the patient's newest assignment at or before the reading;
    of several entered for one time the last entry counts.
    """
    entries = assignments.select(
        "patient_id", ts_to_micros("assigned_at").alias("assigned_us"), "assignment_id", "ward_id"
    )
    found = asof_join(
        readings.withColumn("patient_id", F.col("patient_id").cast("long")),
        entries, "patient_id", "last_updated", "assigned_us", ["assignment_id"], ["ward_id"], "assignment",
    )
    return found.withColumn("ward_id", F.col("assignment.ward_id")).drop("assignment")


def ward_census(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day and ward, the patients with readings and those of them with an alert.

    A patient who moves counts in every ward where a reading was taken.
    """
    readings = timed_readings(alert_records(spark, base), "patient_id", "last_updated", "alert")
    placed = with_ward(readings, read_table(spark, base, "ward_assignments"))
    # One row for each patient of a day and ward first, so that busy patients shrink before the shuffle.
    patients = placed.groupBy(utc_date("last_updated").alias("day"), "ward_id", "patient_id").agg(
        F.max((F.col("alert") != "Normal").cast("int")).alias("alerting")
    )
    return patients.groupBy("day", "ward_id").agg(
        F.count("*").alias("patients"), F.sum("alerting").cast("long").alias("alerting")
    )


def alert_stays(readings: DataFrame, assignments: DataFrame, longest_us: int = MICROS_PER_DAY) -> DataFrame:
    """Periods in which a patient was in alert in one ward: patient_id, ward_id, start_us, end_us.

    A reading's label holds until the patient's next reading, but at most
    for ``longest_us``.  Readings and changes of ward are laid on one time
    line per patient; between two of its points neither label nor ward
    change.
    """
    readings = materialize(readings)
    # After a patient's last reading, one more point ends the period that it started.
    closing = readings.groupBy("patient_id").agg((F.max("last_updated") + longest_us).alias("at"))
    no_reading, no_place = F.expr("CAST(NULL AS struct<since: bigint, alert: string>)"), F.expr("CAST(NULL AS struct<ward_id: bigint>)")

    def points(rows: DataFrame, at: str, side: int, ties: tuple, reading, place) -> DataFrame:
        first, second = (t if not isinstance(t, str) else F.col(t) for t in ties)
        return rows.select(
            F.col("patient_id").cast("long").alias("patient_id"), F.col(at).alias("at"), F.lit(side).alias("side"),
            first.cast("long").alias("tie"), second.cast("long").alias("last_tie"), reading.alias("reading"), place.alias("place"),
        )

    zero = F.lit(0)
    moves = assignments.where("patient_id IS NOT NULL AND assigned_at IS NOT NULL").withColumn("at", ts_to_micros("assigned_at"))
    line = (
        points(readings, "last_updated", 0, ("partition", "offset"), F.struct(F.col("last_updated").alias("since"), "alert"), no_place)
        .union(points(moves, "at", 1, ("assignment_id", zero), no_reading, F.struct(F.col("ward_id").cast("long").alias("ward_id"))))
        .union(points(closing, "at", 2, (zero, zero), no_reading, no_place))
    )
    order = ["at", "side", "tie", "last_tie"]
    known = fill_forward(line, "patient_id", order, "reading", "label", keep_bucket=True).drop("reading")
    known = fill_forward(known, "patient_id", order, "place", "ward", keep_bucket=True).drop("place")
    stays = with_previous(known, "patient_id", order, ["at", "label", "ward"], out="before").select(
        "patient_id",
        F.col("before.ward.ward_id").alias("ward_id"),
        F.col("before.label.alert").alias("alert"),
        F.col("before.at").alias("start_us"),
        F.least("at", F.col("before.label.since") + longest_us).alias("end_us"),
    )
    return stays.where((F.col("alert") != NORMAL) & (F.col("end_us") > F.col("start_us"))).drop("alert")


def ward_alert_load(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day and ward, the most patients in alert at one time, since when, and the hours spent in alert."""
    readings = timed_readings(alert_records(spark, base), "patient_id", "last_updated", "alert")
    stays = alert_stays(readings, read_table(spark, base, "ward_assignments"))
    days = stays.select(
        "*",
        F.explode(F.sequence(F.floor(F.col("start_us") / MICROS_PER_DAY), F.floor((F.col("end_us") - 1) / MICROS_PER_DAY))).alias("day_no"),
    ).withColumn("midnight", F.col("day_no") * MICROS_PER_DAY)
    came = F.struct(F.greatest("start_us", "midnight").alias("at"), F.lit(1).alias("n"))
    left = F.struct(F.least("end_us", F.col("midnight") + MICROS_PER_DAY).alias("at"), F.lit(-1).alias("n"))
    steps = days.select("day_no", "midnight", "ward_id", F.inline(F.array(came, left)))
    # The scan needs a key without nulls.
    steps = steps.groupBy("day_no", "midnight", "ward_id", "at").agg(F.sum("n").alias("n")).withColumn(
        "ward", F.coalesce(F.col("ward_id").cast("string"), F.lit("none"))
    )
    counted = running_sum(steps, ["day_no", "ward"], ["at"], "n", "alerting")
    return counted.groupBy("day_no", "ward_id").agg(
        F.max("alerting").alias("peak_alerting"),
        F.min_by("at", F.struct(-F.col("alerting"), "at")).alias("peak_us"),
        # Every stay adds the time it ended and takes away the time it began.
        (-F.sum(F.col("n") * (F.col("at") - F.col("midnight"))) / MICROS_PER_HOUR).alias("alert_hours"),
    ).select(
        F.date_from_unix_date(F.col("day_no").cast("int")).alias("day"),
        "ward_id", "peak_alerting", micros_to_ts("peak_us").alias("peak_at"), "alert_hours",
    )


# Reference SQL (DuckDB, tables as views under their names).
WARD_ALERT_LOAD_SQL = f"""
WITH r AS (
  SELECT patient_id, alert, last_updated AS a,
         least(last_updated + 86400000000, coalesce(lead(last_updated) OVER (
           PARTITION BY patient_id ORDER BY last_updated, "partition", "offset"), last_updated + 86400000000)) AS b
  FROM ({LABELLED_READINGS_SQL}) WHERE patient_id IS NOT NULL AND last_updated IS NOT NULL
), m AS (
  SELECT patient_id, ward_id, epoch_us(assigned_at) AS s FROM ward_assignments
  QUALIFY row_number() OVER (PARTITION BY patient_id, assigned_at ORDER BY assignment_id DESC) = 1
  UNION ALL SELECT DISTINCT patient_id, NULL, -1 FROM r
), w AS (
  SELECT *, lead(s, 1, 9000000000000000000) OVER (PARTITION BY patient_id ORDER BY s) AS e FROM m
), x AS (
  SELECT ward_id, greatest(a, s) AS a, least(b, e) AS b FROM r JOIN w USING (patient_id)
  WHERE alert <> 'Normal' AND greatest(a, s) < least(b, e)
), d AS (
  SELECT ward_id, day, greatest(a, day * 86400000000) AS a, least(b, (day + 1) * 86400000000) AS b
  FROM (SELECT *, unnest(range(a // 86400000000, (b - 1) // 86400000000 + 1)) AS day FROM x)
), p AS (
  SELECT day, ward_id, a, (SELECT count(*) FROM d e WHERE e.day = d.day AND e.ward_id IS NOT DISTINCT FROM d.ward_id
                           AND e.a <= d.a AND d.a < e.b) AS n, b - a AS us
  FROM d
)
SELECT DATE '1970-01-01' + CAST(day AS INTEGER) AS day, ward_id, max(n) AS peak_alerting,
       make_timestamp(min(a) FILTER (n = top)) AS peak_at, sum(us) / 3600000000 AS alert_hours
FROM (SELECT *, max(n) OVER (PARTITION BY day, ward_id) AS top FROM p) GROUP BY ALL"""

WARD_CENSUS_SQL = f"""
WITH r AS (
  SELECT row_number() OVER () AS n, patient_id, last_updated_ts, alert FROM ({LABELLED_READINGS_SQL})
  WHERE patient_id IS NOT NULL AND last_updated IS NOT NULL
), placed AS (
  SELECT r.*, w.ward_id
  FROM r LEFT JOIN ward_assignments w
    ON w.patient_id = r.patient_id AND w.assigned_at AT TIME ZONE 'UTC' <= r.last_updated_ts
  QUALIFY row_number() OVER (PARTITION BY r.n ORDER BY w.assigned_at DESC NULLS LAST, w.assignment_id DESC) = 1
)
SELECT CAST(last_updated_ts AS DATE) AS day, ward_id, count(DISTINCT patient_id) AS patients,
       count(DISTINCT patient_id) FILTER (alert <> 'Normal') AS alerting
FROM placed GROUP BY ALL"""
