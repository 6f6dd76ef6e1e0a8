"""How well bedside sensors agree with the monitor, and alert thresholds with the clinicians."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstream.functions.rules import DIASTOLIC_LIMIT, HEART_RATE_LIMIT, SYSTOLIC_LIMIT, TEMPERATURE_LIMIT
from vitalstream.functions.time import MICROS_PER_MINUTE, ntz_to_micros
from vitalstream.operators.sequence import asof_join, running_sum
from vitalstream.plans.common import ALERT_READINGS_SQL, alert_records, timed_readings
from vitalstream.plans.sensors import sensor_readings_dedup
from vitalstream.session import materialize

# Measures that sensors and monitor share, with the alert threshold of each.
LIMITS = {
    "systolic_bp": SYSTOLIC_LIMIT,
    "diastolic_bp": DIASTOLIC_LIMIT,
    "heart_rate": HEART_RATE_LIMIT,
    "temperature": TEMPERATURE_LIMIT,
}
HEALTHY = "Healthy"


def nearest_join(
    left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str, ties: list[str], cols: list[str], within_us: int
) -> DataFrame:
    """Adds ``nearest`` to ``left``: ``cols`` of the ``right`` row of the same key nearest in time.

    It is null where none lies within ``within_us``.  Of two equally near
    rows the earlier counts, and of those of one time the highest by
    ``ties``.  The next row is found as the newest one on a reversed time
    line, so both scans share busy keys among tasks.
    """
    cols = list(dict.fromkeys([right_time, *cols]))
    right = materialize(right.withColumn("_back", -F.col(right_time)))
    both = asof_join(left, right, key, left_time, right_time, ties, cols, "_before")
    both = asof_join(both.withColumn("_back", -F.col(left_time)), right, key, "_back", "_back", ties, cols, "_after")
    since, until = F.col(left_time) - F.col(f"_before.{right_time}"), F.col(f"_after.{right_time}") - F.col(left_time)
    nearest = (
        F.when((since <= within_us) & (until.isNull() | (since <= until)), F.col("_before"))
        .when(until <= within_us, F.col("_after"))
    )
    return both.withColumn("nearest", nearest).drop("_before", "_after", "_back")


def sensor_agreement(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor and measure, how far its values lie from the monitor's within five minutes.

    bias is the mean difference, sensor minus monitor, and spread its
    standard deviation.
    """
    sensors = sensor_readings_dedup(spark, base).select(
        "patient_id", "sensor_id", ntz_to_micros("timestamp").alias("sensor_us"), *LIMITS
    )
    monitor = timed_readings(alert_records(spark, base), "patient_id", "last_updated", *LIMITS)
    paired = nearest_join(
        sensors, monitor, "patient_id", "sensor_us", "last_updated", ["partition", "offset"], list(LIMITS), 5 * MICROS_PER_MINUTE
    )
    values = [
        F.struct(
            F.lit(m).alias("measure"), F.col(m).cast("double").alias("sensor"), F.col(f"nearest.{m}").cast("double").alias("monitor")
        )
        for m in LIMITS
    ]
    pairs = paired.where("nearest IS NOT NULL").select("sensor_id", F.inline(F.array(*values)))
    difference = F.col("sensor") - F.col("monitor")
    return pairs.where("sensor IS NOT NULL AND monitor IS NOT NULL AND NOT isnan(sensor) AND NOT isnan(monitor)").groupBy(
        "sensor_id", "measure"
    ).agg(F.count("*").alias("pairs"), F.avg(difference).alias("bias"), F.stddev_pop(difference).alias("spread"))


def threshold_accuracy(rows: DataFrame, limits: dict[str, float]) -> DataFrame:
    """How well each measure's limit, and the best possible one, tell ill rows from others.

    ``rows`` has the boolean ill and the measures.  Rows of one value are
    counted first; the rows above a value then come from a running sum
    over the values, in ranges of one unit, so no task sees all of them.
    """
    values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in limits])
    counts = materialize(
        rows.select("ill", F.inline(values))
        .where("value IS NOT NULL AND NOT isnan(value)")
        .groupBy("measure", "value")
        .agg(F.count_if("ill").alias("ill"), F.count_if(~F.col("ill")).alias("well"))
        .withColumn("down", -F.col("value"))
    )
    summed = running_sum(counts, "measure", ["down"], "ill", "ill_from", 1)
    summed = running_sum(summed, "measure", ["down"], "well", "well_from", 1)
    totals = counts.groupBy("measure").agg(F.sum("ill").alias("all_ill"), F.sum("well").alias("all_well"))
    wide = {c: F.col(c).cast("decimal(19,0)") for c in ("ill", "well", "all_ill", "all_well")}
    ill_above, well_above = F.col("ill_from") - F.col("ill"), F.col("well_from") - F.col("well")
    gain = ill_above.cast("decimal(19,0)") * wide["all_well"] - well_above.cast("decimal(19,0)") * wide["all_ill"]
    best = F.struct(gain.alias("gain"), "down", ill_above.alias("ill"), well_above.alias("well"))
    # Twice the healthy rows below a value, those of the same value counting half.
    below = 2 * (wide["all_well"] - well_above.cast("decimal(19,0)")) - wide["well"]
    limit = F.create_map(*[F.lit(x) for m, value in limits.items() for x in (m, float(value))])
    found = (
        summed.join(totals, "measure")
        .withColumn("over", F.col("value") > limit[F.col("measure")])
        .groupBy("measure", "all_ill", "all_well")
        .agg(
            F.sum(F.when(F.col("over"), F.col("ill")).otherwise(0)).alias("ill_over"),
            F.sum(F.when(F.col("over"), F.col("well")).otherwise(0)).alias("well_over"),
            F.max(best).alias("best"),
            F.sum(wide["ill"] * below.cast("decimal(19,0)")).cast("double").alias("wins"),
        )
    )
    listed = rows.sparkSession.createDataFrame([(m, float(v)) for m, v in limits.items()], "measure string, rule_threshold double")
    both = (F.col("all_ill") > 0) & (F.col("all_well") > 0)

    def rate(part: str, whole: str):
        return F.when(both, F.col(part) / F.col(whole))

    return listed.join(found, "measure", "left").select(
        "measure",
        F.coalesce(F.col("all_ill") + F.col("all_well"), F.lit(0)).alias("readings"),
        "rule_threshold",
        rate("ill_over", "all_ill").alias("rule_hits"),
        rate("well_over", "all_well").alias("rule_false"),
        F.when(both, -F.col("best.down")).alias("best_threshold"),
        rate("best.ill", "all_ill").alias("best_hits"),
        rate("best.well", "all_well").alias("best_false"),
        F.when(both, F.col("wins") / (2 * F.col("all_ill").cast("double") * F.col("all_well"))).alias("auc"),
    )


def alert_rule_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """The alert thresholds against the clinicians' status of the sensor rows."""
    rows = sensor_readings_dedup(spark, base).where("target_health_status IS NOT NULL")
    return threshold_accuracy(rows.withColumn("ill", F.col("target_health_status") != HEALTHY), LIMITS)


# Reference SQL (DuckDB, tables as views under their names).

_PAIR_SQL = " UNION ALL ".join(
    f"SELECT sensor_id, '{m}' AS measure, CAST({m} AS DOUBLE) AS s, CAST(m_{m} AS DOUBLE) AS m FROM paired" for m in LIMITS
)
SENSOR_AGREEMENT_SQL = f"""
WITH rows AS (SELECT row_number() OVER () AS n, * FROM (SELECT DISTINCT * FROM sensor_readings)),
paired AS (
  SELECT rows.*, {", ".join(f"a.{m} AS m_{m}" for m in LIMITS)}
  FROM rows JOIN ({ALERT_READINGS_SQL}) a
    ON a.patient_id = rows.patient_id AND abs(epoch_us(rows."timestamp") - a.last_updated) <= 300000000
  QUALIFY row_number() OVER (PARTITION BY n ORDER BY abs(epoch_us(rows."timestamp") - a.last_updated), a.last_updated,
                             a."partition" DESC, a."offset" DESC) = 1
)
SELECT sensor_id, measure, count(*) AS pairs, avg(s - m) AS bias, stddev_pop(s - m) AS spread
FROM ({_PAIR_SQL}) WHERE s IS NOT NULL AND m IS NOT NULL AND NOT isnan(s) AND NOT isnan(m) GROUP BY ALL"""

_VALUE_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS measure, {float(limit)} AS t, CAST({m} AS DOUBLE) AS v, target_health_status <> 'Healthy' AS ill FROM rows"
    for m, limit in LIMITS.items()
)
ALERT_RULE_ACCURACY_SQL = f"""
WITH rows AS (SELECT DISTINCT * FROM sensor_readings WHERE target_health_status IS NOT NULL),
v AS (SELECT * FROM ({_VALUE_SQL}) WHERE v IS NOT NULL AND NOT isnan(v)),
g AS (SELECT measure, count(*) AS n, count(*) FILTER (ill) AS i, count(*) FILTER (NOT ill) AS h,
             count(*) FILTER (ill AND v > t) AS it, count(*) FILTER (NOT ill AND v > t) AS ht FROM v GROUP BY 1),
c AS (SELECT a.measure, a.v, count(*) FILTER (b.ill AND b.v > a.v) AS i, count(*) FILTER (NOT b.ill AND b.v > a.v) AS h
      FROM (SELECT DISTINCT measure, v FROM v) a JOIN v b USING (measure) GROUP BY 1, 2),
best AS (SELECT c.measure, c.v, c.i, c.h FROM c JOIN g USING (measure)
         QUALIFY row_number() OVER (PARTITION BY c.measure ORDER BY c.i * g.h - c.h * g.i DESC, c.v) = 1),
auc AS (SELECT a.measure, avg(CASE WHEN a.v > b.v THEN 1 WHEN a.v = b.v THEN 0.5 ELSE 0 END) AS auc
        FROM v a JOIN v b ON a.measure = b.measure AND a.ill AND NOT b.ill GROUP BY 1),
l(measure, t) AS (VALUES {", ".join(f"('{m}', {float(v)})" for m, v in LIMITS.items())})
SELECT l.measure, coalesce(g.n, 0) AS readings, CAST(l.t AS DOUBLE) AS rule_threshold,
       CASE WHEN g.i > 0 AND g.h > 0 THEN g.it / g.i END AS rule_hits, CASE WHEN g.i > 0 AND g.h > 0 THEN g.ht / g.h END AS rule_false,
       CASE WHEN g.i > 0 AND g.h > 0 THEN best.v END AS best_threshold,
       CASE WHEN g.i > 0 AND g.h > 0 THEN best.i / g.i END AS best_hits, CASE WHEN g.i > 0 AND g.h > 0 THEN best.h / g.h END AS best_false,
       auc.auc
FROM l LEFT JOIN g USING (measure) LEFT JOIN best USING (measure) LEFT JOIN auc USING (measure)"""
