"""Processed vitals as flat messages for live dashboards."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from vitalstream import schemas as S
from vitalstream.functions.rules import vitals_status
from vitalstream.functions.text import row_to_json
from vitalstream.functions.time import MICROS_PER_HOUR, micros_to_ts, ts_to_micros
from vitalstream.operators.records import content_digest
from vitalstream.plans.common import FEED_STATUS_SQL, VITALS_READINGS_SQL
from vitalstream.plans.vitals import VITALS_MEASURES
from vitalstream.session import scratch_path
from vitalstream.sources.cdc import decode_with_raw_after, has_object_after
from vitalstream.streaming.jobs import start_append, table_stream

PROCESSED_TOPIC = "processed_vitals"
# Groups of contents that share one memory of past messages.
MEMORIES = 1024
DIGEST_BYTES = 32


def processed_messages(records: DataFrame, memory_us: int = MICROS_PER_HOUR, lateness: str = "1 day") -> DataFrame:
    """One flat message for each vitals change: topic, partition, offset, key, value.

    A record is left out if one with the same key and value came at most
    ``memory_us`` before it, left out or not.  The time of the last one is
    remembered for that long after broker times are ``lateness`` past it;
    records that come later than ``lateness`` are dropped.

    Contents are dealt by their digest to ``MEMORIES`` groups, each with
    one memory, so that Python runs once for many contents.
    """
    content = F.unhex(F.sha2(F.concat(F.coalesce(content_digest("key"), F.lit("")), content_digest("value")), 256))
    staged = records.withColumns({"content": content, "at_us": ts_to_micros("timestamp")}).withColumnRenamed("timestamp", "msg_ts")
    keep = ["partition", "offset", "msg_ts", "at_us", "key", "content"]
    rows = decode_with_raw_after(staged, S.VITALS_ROW, keep).where(has_object_after()).withColumns(
        {"timestamp": micros_to_ts("timestamp"), "status": vitals_status()}
    )
    value = row_to_json(["patient_id", "timestamp", *VITALS_MEASURES, "status"], ts_cols=["timestamp"])
    memory = F.pmod(F.xxhash64("content"), F.lit(MEMORIES))
    messages = rows.select(*keep, value.alias("value"), memory.alias("memory")).withWatermark("msg_ts", lateness)

    def new_ones(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last = _unpack(*state.get) if state.exists else {}
        if not state.hasTimedOut:
            found = pd.concat(list(batches)).sort_values(["at_us", "partition", "offset"])
            new, seen = [], {}
            for content, at in zip(found["content"], found["at_us"].tolist(), strict=True):
                before = seen.get(content, last.get(content))
                new.append(before is None or abs(at - before) > memory_us)
                seen[content] = at
            last |= {content: max(at, last.get(content, at)) for content, at in seen.items()}
            yield found.loc[new, ["partition", "offset", "key", "value"]]
        # The first millisecond at which a content may be forgotten.
        now = state.getCurrentWatermarkMs()
        last = {content: at for content, at in last.items() if (at + memory_us) // 1000 + 1 > now}
        if last:
            state.update(_pack(last))
            state.setTimeoutTimestamp((min(last.values()) + memory_us) // 1000 + 1)
        else:
            state.remove()

    once = messages.groupBy("memory").applyInPandasWithState(
        new_ones,
        "partition int, offset long, key binary, value string",
        "contents binary, last_us binary",
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    return once.select(F.lit(PROCESSED_TOPIC).alias("topic"), "partition", "offset", "key", "value")


def _pack(last: dict[bytes, int]) -> tuple[bytes, bytes]:
    """Digests side by side, and their times."""
    return b"".join(last), np.fromiter(last.values(), "<i8", len(last)).tobytes()


def _unpack(contents: bytes, last_us: bytes) -> dict[bytes, int]:
    digests = (bytes(contents[at : at + DIGEST_BYTES]) for at in range(0, len(contents), DIGEST_BYTES))
    return dict(zip(digests, np.frombuffer(last_us, "<i8").tolist(), strict=True))


def start_processed_vitals(records: DataFrame, path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Appends the messages to a Parquet table of the topic."""
    return start_append(processed_messages(records), checkpoint, fmt="parquet", path=path, available_now=available_now)


def processed_vitals_publish(spark: SparkSession, base: str) -> DataFrame:
    """Messages published for all stored vitals records, replayed as a stream."""
    root = scratch_path(spark, "processed-vitals")
    records = table_stream(spark, base, "vitals_messages")
    start_processed_vitals(records, f"{root}/table", f"{root}/checkpoint", available_now=True).awaitTermination()
    return spark.read.parquet(f"{root}/table")


# Reference SQL (DuckDB, tables as views under their names): the messages with their members as columns.
PROCESSED_VITALS_SQL = f"""
SELECT "partition", "offset", key, patient_id, make_timestamp(reading_us) AS "timestamp", {", ".join(VITALS_MEASURES)}, status
FROM (
  SELECT f.*, {FEED_STATUS_SQL} AS status,
         lag("timestamp") OVER (PARTITION BY key, m.value ORDER BY "timestamp", "partition", "offset") AS before
  FROM ({VITALS_READINGS_SQL}) f
  JOIN (SELECT DISTINCT topic, "partition", "offset", value FROM vitals_messages) m USING (topic, "partition", "offset")
  WHERE after_keys > 0
)
WHERE before IS NULL OR "timestamp" - before > INTERVAL 1 HOUR"""
