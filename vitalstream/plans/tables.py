"""Jobs over the vitals table: its constraints, snapshot publishing and loading.

The table's key is ``patient_id`` (exact text) and its ``timestamp`` may
not be null; an omitted timestamp defaults to the time the insert was
received.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstream import schemas as S
from vitalstream.functions import json_types as J
from vitalstream.sources.capture import cdc_snapshot
from vitalstream.sources.cdc import project_once
from vitalstream.session import materialize, scratch_path
from vitalstream.sources.tables import read_table

VITALS_COLUMNS = S.VITALS_FIELDS


def vitals_extract(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "vitals_extract")


def check_constraints(df: DataFrame, key: str = "patient_id", time_col: str = "timestamp") -> DataFrame:
    """Rows breaking the key or not-null time rule, with their faults in a fixed order.

    Key counts are aggregated, stored and joined back on the key.  Stored,
    they let adaptive execution split a key held by many rows, which it
    doesn't do with an aggregate below the join.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    joined = df.join(materialize(counts), key, "left")
    faults = F.array(
        F.when(F.col(key).isNull(), F.lit("null_key")),
        F.when(F.col("_n") > 1, F.lit("duplicate_key")),
        F.when(F.col(time_col).isNull(), F.lit("null_timestamp")),
    )
    flagged = joined.withColumn("violations", F.filter(faults, lambda x: x.isNotNull()))
    return flagged.where(F.size("violations") > 0).select(*df.columns, "violations")


def vitals_constraint_violations(spark: SparkSession, base: str) -> DataFrame:
    """Vitals extract rows that break the primary key or the not-null time rule."""
    return check_constraints(vitals_extract(spark, base))


def vitals_snapshot_publish(spark: SparkSession, base: str) -> DataFrame:
    """Every vitals table row as a snapshot change message keyed by patient."""
    return cdc_snapshot(vitals_extract(spark, base), "patient_id", S.VITALS_TOPIC)


# Time text accepted in insert requests: date, time, optional 1-6 digit fraction.
TIME_TEXT = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?$"
INSERT_INTEGERS = [
    "heart_rate",
    "blood_pressure_systolic",
    "blood_pressure_diastolic",
    "oxygen_saturation",
]


def _parse_time_text(text):
    def part(i: int):
        return F.regexp_extract(text, TIME_TEXT, i)

    frac = F.rpad(F.coalesce(F.nullif(part(7), F.lit("")), F.lit("0")), 6, "0")
    seconds = F.concat(part(6), F.lit("."), frac).cast("decimal(8,6)")
    return F.when(
        text.rlike(TIME_TEXT),
        F.try_make_timestamp_ntz(
            part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
            part(4).cast("int"), part(5).cast("int"), seconds,
        ),
    )


def fill_defaults(value, absent, default):
    """A column's default applies when the field is absent; an explicit null stays null."""
    return F.when(absent, default).otherwise(value)


def validate_inserts(requests: DataFrame) -> DataFrame:
    """Typed insert values and the first reason a request breaks a row rule.

    Reasons checked here, in order: 'malformed' (body not an object, a
    present field of the wrong type, unreadable time text), 'null_key',
    'null_timestamp'.  Duplicate keys depend on order and are decided by
    :func:`load_inserts`.  The body is parsed once into a VARIANT; field
    types and values are read from it in later projections.
    """
    fields = ["patient_id", "timestamp", *INSERT_INTEGERS]
    staged = requests.select(
        "request_id",
        "received_at",
        "body",
        J.parse_one("body", "map<string, string>").alias("_texts"),
        J.parse_variant("body").alias("_v"),
    )
    staged = staged.select(
        "*",
        *[J.type_name(J.field(F.col("_v"), n)).alias(f"_t_{n}") for n in fields],
        F.try_variant_get("_v", "$.timestamp", "string").alias("_ts_text"),
    )
    staged = staged.select("*", _parse_time_text(F.col("_ts_text")).alias("_ts"))
    bad = J.wrong_type_name(F.col("_t_patient_id"), J.STRING)
    bad = bad | J.wrong_type_name(F.col("_t_timestamp"), J.STRING)
    bad = bad | (~J.is_null_type_name(F.col("_t_timestamp")) & F.col("_ts").isNull())
    for name in INSERT_INTEGERS:
        bad = bad | J.wrong_type_name(F.col(f"_t_{name}"), J.INTEGER) | J.is_fraction(F.col("_texts")[name])
    malformed = F.col("_texts").isNull() | F.col("_v").isNull() | bad
    stored_ts = fill_defaults(F.col("_ts"), F.col("_t_timestamp").isNull(), F.col("received_at"))
    reason = (
        F.when(malformed, "malformed")
        .when(J.is_null_type_name(F.col("_t_patient_id")), "null_key")
        .when(stored_ts.isNull(), "null_timestamp")
    )
    return project_once(
        staged,
        ["request_id", "received_at", "body"],
        [
            reason.alias("reason"),
            F.try_variant_get("_v", "$.patient_id", "string").alias("patient_id"),
            stored_ts.alias("timestamp"),
            *[F.try_variant_get("_v", f"$.{c}", "int").alias(c) for c in INSERT_INTEGERS],
        ],
    )


def load_inserts(requests: DataFrame) -> DataFrame:
    """Applies insert requests in (received_at, request_id) order under the key rule.

    A valid request is accepted when it is the first valid request of its
    key; every later valid request of that key is a 'duplicate_key'.  The
    first valid request per key comes from an aggregate combined map-side;
    the accepted ids are joined back on the request id, so a key sent
    many times never lands in one task.
    """
    checked = materialize(validate_inserts(requests))
    valid = checked.where(F.col("reason").isNull())
    first = valid.groupBy("patient_id").agg(
        F.min(F.struct("received_at", "request_id")).alias("_first")
    ).select(F.col("_first.request_id").alias("request_id"), F.lit(True).alias("_first_of_key"))
    joined = checked.join(first, "request_id", "left")
    accepted = F.col("reason").isNull() & F.coalesce(F.col("_first_of_key"), F.lit(False))
    reason = F.when(accepted, None).otherwise(F.coalesce(F.col("reason"), F.lit("duplicate_key")))
    stored = [F.when(accepted, F.col(c)).alias(c) for c in VITALS_COLUMNS]
    return joined.select(
        "request_id", accepted.alias("accepted"), reason.alias("reason"), *stored, "body"
    )


def vitals_insert_load(spark: SparkSession, base: str) -> DataFrame:
    """Outcome of every insert request: accepted with stored values, or rejected with a reason."""
    loaded = load_inserts(read_table(spark, base, "vitals_inserts"))
    return loaded.drop("body")


# Reference SQL (DuckDB, tables as views under their names) for the table jobs.

VITALS_CONSTRAINT_VIOLATIONS_SQL = """
SELECT * FROM (
  SELECT patient_id, "timestamp", heart_rate, blood_pressure_systolic, blood_pressure_diastolic,
         oxygen_saturation,
         list_filter([CASE WHEN patient_id IS NULL THEN 'null_key' END,
                      CASE WHEN n > 1 THEN 'duplicate_key' END,
                      CASE WHEN "timestamp" IS NULL THEN 'null_timestamp' END],
                     lambda x: x IS NOT NULL) AS violations
  FROM (SELECT *, CASE WHEN patient_id IS NOT NULL
                       THEN count(*) OVER (PARTITION BY patient_id) END AS n
        FROM vitals_extract)
) WHERE len(violations) > 0"""


def _insert_load_sql() -> str:
    integer = "('NULL', 'UBIGINT', 'BIGINT')"
    ints_bad = " OR ".join(f"json_type(o, '$.{c}') NOT IN {integer}" for c in INSERT_INTEGERS)
    ints = ", ".join(
        f"CASE WHEN accepted THEN TRY_CAST(json_extract(o, '$.{c}') AS INTEGER) END AS {c}"
        for c in INSERT_INTEGERS
    )
    return f"""
WITH r AS (
  SELECT request_id, received_at,
         CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS o
  FROM vitals_inserts
), c AS (
  SELECT *, json_type(o, '$.timestamp') AS tt,
         CASE WHEN json_type(o, '$.timestamp') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(o, '$.timestamp'),
                                    '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?')
              THEN TRY_CAST(json_extract_string(o, '$.timestamp') AS TIMESTAMP) END AS ts_parsed
  FROM r
), v AS (
  SELECT *,
    CASE WHEN o IS NULL THEN 'malformed'
         WHEN json_type(o, '$.patient_id') NOT IN ('NULL', 'VARCHAR') THEN 'malformed'
         WHEN tt NOT IN ('NULL', 'VARCHAR') THEN 'malformed'
         WHEN tt = 'VARCHAR' AND ts_parsed IS NULL THEN 'malformed'
         WHEN {ints_bad} THEN 'malformed'
         WHEN coalesce(json_type(o, '$.patient_id'), 'NULL') = 'NULL' THEN 'null_key'
         WHEN tt = 'NULL' THEN 'null_timestamp' END AS reason0,
    CASE WHEN tt IS NULL THEN received_at ELSE ts_parsed END AS ts,
    json_extract_string(o, '$.patient_id') AS pid
  FROM c
), a AS (
  SELECT *, reason0 IS NULL AND row_number() OVER (
              PARTITION BY reason0 IS NULL, pid ORDER BY received_at, request_id) = 1 AS accepted
  FROM v
)
SELECT request_id, accepted,
       CASE WHEN accepted THEN NULL ELSE coalesce(reason0, 'duplicate_key') END AS reason,
       CASE WHEN accepted THEN pid END AS patient_id,
       CASE WHEN accepted THEN ts END AS "timestamp", {ints}
FROM a"""


VITALS_INSERT_LOAD_SQL = _insert_load_sql()


def write_insert_load(spark: SparkSession, base: str, table_path: str, quarantine_path: str) -> DataFrame:
    """Writes accepted inserts to the vitals table (one row per key) and rejected ones,
    with raw body and reason, to a quarantine table.  Both paths must not exist yet.
    Returns the outcome of every request."""
    loaded = materialize(load_inserts(read_table(spark, base, "vitals_inserts")))
    loaded.where("accepted").select(*VITALS_COLUMNS).write.parquet(table_path)
    loaded.where(~F.col("accepted")).select("request_id", "body", "reason").write.parquet(
        quarantine_path
    )
    return loaded.drop("body")


def stored_insert_load(spark: SparkSession, base: str) -> DataFrame:
    """Loads the inserts into tables in the session's checkpoint folder: the outcome of every request."""
    root = scratch_path(spark, "insert-load")
    return write_insert_load(spark, base, f"{root}/vitals", f"{root}/rejected")
