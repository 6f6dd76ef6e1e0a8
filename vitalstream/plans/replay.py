"""Accepted inserts replayed as change messages and checked against the change feed's table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstream import schemas as S
from vitalstream.plans.common import vitals_records
from vitalstream.plans.tables import VITALS_COLUMNS, VITALS_INSERT_LOAD_SQL, load_inserts
from vitalstream.plans.vitals import VITALS_MIRROR_SQL, vitals_mirror
from vitalstream.session import scratch_path
from vitalstream.sources.capture import cdc_snapshot
from vitalstream.sources.cdc import decode_with_raw_after
from vitalstream.sources.tables import read_table


def insert_messages(inserts: DataFrame) -> DataFrame:
    """One change record per accepted insert, its offset being the request's id."""
    rows = inserts.where("accepted").select("request_id", *VITALS_COLUMNS)
    messages = cdc_snapshot(rows, "patient_id", S.VITALS_TOPIC, op="c", carry=["request_id"])
    return messages.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        "topic",
        F.lit(0).alias("partition"),
        F.col("request_id").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def check_against(replayed: DataFrame, table: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Adds status and differing: whether ``table`` holds each row, by its exact key, and which columns differ.

    status is 'missing', 'match' or 'differs'; differing is in ascending
    order, and null where the row is missing.
    """
    stored = table.select(F.col(key), F.struct(*columns).alias("_stored"))
    unequal = F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_stored.{c}")), F.lit(c)) for c in sorted(columns)])
    differing = F.when(F.col("_stored").isNotNull(), F.array_compact(unequal))
    status = F.when(F.col("differing").isNull(), "missing").when(F.size("differing") == 0, "match").otherwise("differs")
    return replayed.join(stored, key, "left").withColumn("differing", differing).withColumn("status", status).drop("_stored")


def vitals_insert_replay(spark: SparkSession, base: str) -> DataFrame:
    """Writes a change message for every accepted insert and checks the rows read back from them."""
    path = scratch_path(spark, "insert-messages")
    insert_messages(load_inserts(read_table(spark, base, "vitals_inserts"))).write.parquet(path)
    replayed = decode_with_raw_after(spark.read.parquet(path), S.VITALS_ROW, ["offset", "key", "value"])
    checked = check_against(replayed, vitals_mirror(vitals_records(spark, base)), "patient_id", VITALS_COLUMNS)
    return checked.select(
        F.col("offset").alias("request_id"),
        "patient_id",
        F.col("key").cast("string").alias("message_key"),
        F.col("value").cast("string").alias("message_value"),
        "status",
        "differing",
    )


_DIFFERING_SQL = ", ".join(
    f"CASE WHEN {new} IS DISTINCT FROM m.{old} THEN '{c}' END"
    for c in sorted(VITALS_COLUMNS)
    for new, old in [('epoch_us(i."timestamp")', "reading_us") if c == "timestamp" else (f"i.{c}", c)]
)
# Reference SQL (DuckDB, tables as views under their names), without the messages' texts.
VITALS_INSERT_REPLAY_SQL = f"""
SELECT request_id, patient_id, differing,
       CASE WHEN differing IS NULL THEN 'missing' WHEN len(differing) = 0 THEN 'match' ELSE 'differs' END AS status
FROM (
  SELECT i.request_id, i.patient_id,
         CASE WHEN m.patient_id IS NOT NULL THEN list_filter([{_DIFFERING_SQL}], lambda x: x IS NOT NULL) END AS differing
  FROM ({VITALS_INSERT_LOAD_SQL}) i LEFT JOIN ({VITALS_MIRROR_SQL}) m ON i.patient_id = m.patient_id
  WHERE i.accepted
)"""
