"""Going on reading change topics where a consumer stopped.

A position is the last offset read of a topic's partition.  Positions are
a table of topic, partition and offset, one row for each partition.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitalstream import schemas as S
from vitalstream.streaming.jobs import each_record_once, start_append


def kafka_starting_offsets(positions: DataFrame, partitions: dict[str, int]) -> str:
    """The option ``startingOffsets`` of a Kafka source that reads on after the positions.

    ``partitions`` says how many partitions each topic has.  One without a
    position is read from its first retained record.
    """
    offsets = {topic: {str(p): -2 for p in range(n)} for topic, n in partitions.items()}
    for row in positions.collect():  # one row for each partition
        offsets.setdefault(row.topic, {})[str(row.partition)] = row.offset + 1
    return json.dumps(offsets)


def after_positions(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Records that lie behind their partition's position, or whose partition has none."""
    read = positions.select("topic", "partition", F.col("offset").alias("_read"))
    # One row for each partition of a topic, so small enough for every task.
    return records.join(F.broadcast(read), ["topic", "partition"], "left").where(
        F.col("_read").isNull() | (F.col("offset") > F.col("_read"))
    ).select(records.columns)


def start_resumed(
    records: DataFrame, positions: DataFrame, path: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Appends every record behind the positions once to the Parquet table ``path``."""
    rows = each_record_once(after_positions(records, positions))
    return start_append(rows, checkpoint, fmt="parquet", path=path, available_now=available_now)


def new_positions(positions: DataFrame, records: DataFrame) -> DataFrame:
    """Positions after the stored records of :func:`start_resumed` have been read too.

    They follow from what is stored, so a stop at any moment neither skips
    nor repeats a record.
    """
    columns = [*S.RECORD_ID]
    return positions.select(columns).unionByName(records.select(columns)).groupBy("topic", "partition").agg(
        F.max("offset").alias("offset")
    )
