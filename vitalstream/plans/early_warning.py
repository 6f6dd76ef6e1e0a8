"""Early warning: how likely a patient's next reading raises an alert."""

from __future__ import annotations

import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstream.functions.time import MICROS_PER_DAY
from vitalstream.operators.classify import feature_columns, save_model
from vitalstream.operators.sequence import running_sum, with_previous
from vitalstream.plans.common import alert_records, timed_readings
from vitalstream.session import materialize, scratch_path

# Readings before this instant train the model, later ones are scored: 2026-02-12 00:00:00 UTC.
CUTOFF = datetime.datetime(2026, 2, 12, tzinfo=datetime.timezone.utc)

VITALS = ["temperature", "systolic_bp", "diastolic_bp", "heart_rate", "oxygen_saturation"]
# What is known of a patient at a reading; the last three tell of the readings before it.
FEATURES = [*VITALS, "alerting", "previous_alerting", "gap_minutes", "alert_share"]
ORDER = ["last_updated", "partition", "offset"]


def patient_past(readings: DataFrame) -> DataFrame:
    """Adds what each reading and its patient's earlier ones tell, and never a later one.

    alerting (1 or 0); previous_alerting and gap_minutes, null for a first
    reading; alert_share, the share of alerts among the readings so far,
    drawn towards 0.2 while they are few.
    """
    rows = readings.withColumns({"alerting": (F.col("alert") != "Normal").cast("int"), "one": F.lit(1)})
    rows = with_previous(rows, "patient_id", ORDER, ["alerting", "last_updated"], "previous", MICROS_PER_DAY)
    rows = running_sum(rows, "patient_id", ORDER, "alerting", "alerts", MICROS_PER_DAY)
    rows = running_sum(rows, "patient_id", ORDER, "one", "readings", MICROS_PER_DAY)
    return rows.withColumns(
        {
            "previous_alerting": F.col("previous.alerting"),
            "gap_minutes": (F.col("last_updated") - F.col("previous.last_updated")) / 60_000_000,
            "alert_share": (F.col("alerts") + 1) / (F.col("readings") + 5),
        }
    ).drop("previous", "alerts", "readings", "one")


def with_next_alerting(rows: DataFrame) -> DataFrame:
    """Adds whether the patient's next reading is alerting, and its time; null for the last one."""
    backwards = rows.withColumns({f"back_{c}": -F.col(c) for c in ORDER})
    order = [f"back_{c}" for c in ORDER]
    found = with_previous(backwards, "patient_id", order, ["alerting", "last_updated"], "next", MICROS_PER_DAY)
    return found.withColumns(
        {"next_alerting": F.col("next.alerting") == 1, "next_updated": F.col("next.last_updated")}
    ).drop("next", *order)


def fit_risk(rows: DataFrame, trees: int = 30, depth: int = 7, seed: int = 7) -> PipelineModel:
    """Learns ``next_alerting`` from the features; rows without a next reading don't count."""
    train = feature_columns(rows.where("next_alerting IS NOT NULL"), FEATURES).withColumn(
        "label", F.col("next_alerting").cast("double")
    )
    inputs = [f"{kind}_{name}" for kind in ("f", "null") for name in FEATURES]
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featuresCol="features")
    return Pipeline(stages=[VectorAssembler(inputCols=inputs, outputCol="features"), forest]).fit(train)


def with_risk(model: PipelineModel | None, rows: DataFrame) -> DataFrame:
    """Adds ``risk``, the probability of an alert at the next reading."""
    if model is None:
        return rows.withColumn("risk", F.lit(0.0))
    scored = model.transform(feature_columns(rows, FEATURES))
    # A model that has only seen readings without alerts knows a single class.
    return scored.select(*rows.columns, F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0)).alias("risk"))


def next_alert_risk(
    spark: SparkSession, base: str, cutoff: datetime.datetime = CUTOFF, model_path: str | None = None
) -> DataFrame:
    """Scores every reading from ``cutoff`` on by a model of the readings before it.

    The model is saved to ``model_path``, or in the session's checkpoint
    folder.  Without readings to learn from the risk is 0.
    """
    readings = timed_readings(alert_records(spark, base), "patient_id", "last_updated", "alert", *VITALS)
    rows = materialize(with_next_alerting(patient_past(readings)))
    at = int(cutoff.timestamp()) * 1_000_000
    # The next reading is the answer to learn, so it has to lie before the cut-off too.
    train = rows.where((F.col("last_updated") < at) & (F.col("next_updated") < at))
    model = None
    if not train.isEmpty():
        model = fit_risk(train)
        save_model(model, model_path or scratch_path(spark, "next-alert-risk"))
    scored = with_risk(model, rows.where(F.col("last_updated") >= at))
    return scored.select("partition", "offset", "patient_id", "next_alerting", "risk")
