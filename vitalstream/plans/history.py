"""The vitals table as it was at any time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstream.functions.time import micros_to_ts, ts_to_micros
from vitalstream.operators.sequence import with_previous
from vitalstream.plans.common import vitals_records
from vitalstream.plans.vitals import MSG_ARRIVAL, VITALS_MEASURES, vitals_change_actions
from vitalstream.session import materialize, scratch_path

ORDER = ["msg_us", "partition", "offset"]


def row_versions(actions: DataFrame) -> DataFrame:
    """Versions of each key's row with their periods of validity, from set and delete actions.

    Adds to the key and image of a version: partition and offset of the
    record that opened it; valid_from and valid_to, the broker times of the
    records that opened and closed it, the latter null while it is open.  A
    set that repeats the open version's values changes nothing.
    """
    timed = actions.withColumn("msg_us", ts_to_micros("msg_ts"))
    before = with_previous(timed, "_target", ORDER, ["_is_set", "_image"], out="_before")
    was_set = F.coalesce(F.col("_before._is_set"), F.lit(False))
    same = was_set & F.col("_before._image").eqNullSafe(F.col("_image"))
    changes = materialize(before.where(F.when(F.col("_is_set"), ~same).otherwise(was_set)).drop("_before"))
    # Each change closes the version that the change before it opened, and a key's last one stays open.
    opened = ["_is_set", "_image", *MSG_ARRIVAL]
    closed = with_previous(changes, "_target", ORDER, opened, out="_opened").where("_opened._is_set").select(
        "_target", "_opened", F.col("msg_ts").alias("valid_to")
    )
    last = changes.groupBy("_target").agg(F.max_by(F.struct(*opened), F.struct(*ORDER)).alias("_opened"))
    still_open = last.where("_opened._is_set").withColumn("valid_to", F.lit(None).cast("timestamp"))
    return closed.unionByName(still_open).select(
        "_opened.partition", "_opened.offset", "_target", "_opened._image.*", F.col("_opened.msg_ts").alias("valid_from"), "valid_to"
    )


def write_vitals_history(records: DataFrame, path: str) -> None:
    """Stores every version of every vitals row under ``path``, which must not exist."""
    versions = row_versions(vitals_change_actions(records)).select(
        "partition",
        "offset",
        F.col("_target").alias("patient_id"),
        micros_to_ts("timestamp").alias("timestamp"),
        *VITALS_MEASURES,
        "valid_from",
        "valid_to",
    )
    versions.write.parquet(path)


def table_as_of(versions: DataFrame, instant) -> DataFrame:
    """The stored table's rows as they were at an instant."""
    at = F.lit(instant)
    held = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return versions.where(held).drop("partition", "offset", "valid_from", "valid_to")


def vitals_row_history(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Every version of each vitals row with its period of validity, stored and read back."""
    path = path or scratch_path(spark, "vitals-history")
    write_vitals_history(vitals_records(spark, base), path)
    return spark.read.parquet(path)
