"""Hourly alert counts finalised by an event-time watermark.

Readings are grouped into UTC hours of reading time.  An hour is emitted
once, when the watermark (the largest reading time seen in earlier
micro-batches, minus one hour) passes its end; readings that arrive for it
later are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitalstream.plans.common import alert_readings, labelled
from vitalstream.session import scratch_path
from vitalstream.streaming.jobs import start_append, table_stream


def watermarked_hourly_stream(records: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Streaming hourly (window, alert) counts finalised by the watermark.

    Exact distinct counts are not available on streams, so ``patients``
    is an estimate (HyperLogLog, 1% relative error).
    """
    r = labelled(alert_readings(records, distinct=False)).where(
        F.col("patient_id").isNotNull() & F.col("last_updated").isNotNull()
    )
    agg = r.withWatermark("last_updated_ts", delay).groupBy(F.window("last_updated_ts", "1 hour"), "alert").agg(
        F.count(F.lit(1)).alias("readings"),
        F.approx_count_distinct("patient_id", 0.01).alias("patients"),
    )
    return agg.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "alert",
        "readings",
        "patients",
    )


def start_watermarked_hourly(
    records: DataFrame, checkpoint: str, *, sink=None, path: str | None = None, available_now: bool = False
) -> StreamingQuery:
    """Emits each hour's counts once, to a callback or appended to the Parquet table ``path``."""
    return start_append(
        watermarked_hourly_stream(records), checkpoint, sink=sink, fmt="parquet", path=path, available_now=available_now
    )


def hourly_alert_counts_watermarked(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Hourly alert counts of the stored records, replayed as a stream into a stored table.

    Hours that the watermark has not passed at the end are still open and
    are not in the table.
    """
    root = root or scratch_path(spark, "hourly-alerts")
    records = table_stream(spark, base, "alert_messages")
    start_watermarked_hourly(records, f"{root}/checkpoint", path=f"{root}/table", available_now=True).awaitTermination()
    return spark.read.schema(watermarked_hourly_stream(records).schema).parquet(f"{root}/table")
