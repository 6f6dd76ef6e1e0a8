"""Structured Streaming jobs over change feeds.

Sources are a Kafka topic (from its earliest retained record, or only
records arriving after start) or a folder of Kafka-shaped Parquet files
replayed as a stream.  The transforms are the same DataFrame functions
the batch jobs use.  Every query has its own checkpoint folder, from
which it resumes offsets and aggregate state after a stop.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitalstream import schemas as S
from vitalstream.functions.rules import vitals_status
from vitalstream.functions.text import row_to_json
from vitalstream.functions.time import micros_to_ts
from vitalstream.operators.mirror import apply_changes
from vitalstream.operators.state import BOARD_COLUMNS, latest_by_key, peak_alerts
from vitalstream.plans.common import LATEST_COLUMNS, READING_COLUMNS, alert_readings, labelled
from vitalstream.plans.vitals import (
    MSG_ARRIVAL,
    VITALS_MEASURES,
    alert_change_actions,
    console_rows,
    feed_rows,
    vitals_change_actions,
)
from vitalstream.sources.cdc import key_present
from vitalstream.sources.tables import is_directory, table_path
from vitalstream.sinks.http import (
    Transport,
    http_batch_sink,
    post_payloads,
    post_rows,
    urllib_transport,
    with_answers,
)
from vitalstream.sinks.snapshots import read_snapshot, snapshot_sink, write_snapshot

BatchSink = Callable[[DataFrame, int], None]


def kafka_stream(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Records of ``topic``; "earliest" replays the retained log, "latest" tails it."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def replay_topic(spark: SparkSession, servers: str, topic: str, **options) -> DataFrame:
    """All retained records of ``topic`` from the first, then new ones as they arrive."""
    return kafka_stream(spark, servers, topic, starting_offsets="earliest", **options)


def tail_topic(spark: SparkSession, servers: str, topic: str, **options) -> DataFrame:
    """Only records of ``topic`` that arrive after the query starts."""
    return kafka_stream(spark, servers, topic, starting_offsets="latest", **options)


def record_file_stream(
    spark: SparkSession,
    folder: str,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Kafka-shaped records stored as Parquet files in ``folder``, read as a stream.

    ``file_glob`` restricts the stream to matching file names, so one table
    of a folder holding several can be replayed.  New files are taken in
    modification-time order, so jobs whose result depends on arrival order
    (mirrors, latest rows) need files written in arrival order.
    """
    reader = spark.readStream.schema(S.KAFKA_RECORD).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.load(folder)


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keeps streaming aggregate state in RocksDB instead of the JVM heap.

    A board over many patients holds one state row per patient forever;
    RocksDB keeps that state on local disk with a bounded memory footprint.
    Takes effect for queries started afterwards with a new checkpoint.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def table_stream(
    spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Replays stored table ``name`` under ``base`` as a stream of Kafka-shaped records.

    A table stored as a folder of files is streamed from that folder; a
    table stored as a single file is picked out of ``base`` by its name.
    """
    path = table_path(base, name)
    if is_directory(spark, path):
        return record_file_stream(spark, path, max_files_per_trigger)
    return record_file_stream(spark, base, max_files_per_trigger, file_glob=f"{name}.parquet")


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def peak_board_stream(records: DataFrame, watermark: str | None = "1 hour") -> DataFrame:
    """The running peak board of a record stream.

    The watermark declares event time; with no time key in the grouping
    and complete output it expires nothing, so late readings still count.
    """
    readings = alert_readings(records, distinct=False, keep=[])
    if watermark:
        readings = readings.withWatermark("last_updated_ts", watermark)
    return peak_board_from_readings(readings)


def peak_board_from_readings(readings: DataFrame) -> DataFrame:
    return peak_alerts(readings.select(*READING_COLUMNS))


def start_complete(
    board: DataFrame,
    sink: BatchSink,
    checkpoint: str,
    name: str | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
    output_mode: str = "complete",
) -> StreamingQuery:
    """Emits the running aggregate to ``sink`` every micro-batch.

    "complete" delivers every key each batch; "update" delivers only the
    keys whose row changed, which is far less when there are many keys.
    """
    writer = board.writeStream.outputMode(output_mode).foreachBatch(sink)
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, available_now, processing_time).start()


def start_peak_board_http(
    records: DataFrame, url: str, checkpoint: str, transport=None, **kwargs
) -> StreamingQuery:
    """Posts every board row of every micro-batch, once, 5 s timeout, errors logged."""
    options = {"ts_cols": ["last_updated_ts"], "attempts": 1, "timeout": 5.0}
    if transport is not None:
        options["transport"] = transport
    sink = http_batch_sink(url, **options)
    return start_complete(peak_board_stream(records), sink, checkpoint, **kwargs)


def start_board_store(records: DataFrame, root: str, checkpoint: str, **kwargs) -> StreamingQuery:
    """Keeps the board as a table under ``root``, replaced whole by every micro-batch."""
    return start_complete(peak_board_stream(records), snapshot_sink(root), checkpoint, **kwargs)


def start_delivered_board(
    records: DataFrame, url: str | None, root: str, checkpoint: str, transport: Transport = urllib_transport, **kwargs
) -> StreamingQuery:
    """Stores the board of every micro-batch under ``root``, then posts each of its rows once.

    The stored column payload holds the JSON text that is posted.  Failures
    are logged and not raised.  Without ``url`` the board is only stored.
    """
    payload = row_to_json(BOARD_COLUMNS, ts_cols=["last_updated_ts"])
    store = snapshot_sink(root, lambda board: board.withColumn("payload", payload))

    def deliver(board: DataFrame, batch_id: int) -> None:
        store(board, batch_id)
        if url:
            post_payloads(read_snapshot(board.sparkSession, root), url, transport=transport)

    return start_complete(peak_board_stream(records), deliver, checkpoint, **kwargs)


def start_recorded_delivery(
    records: DataFrame, url: str | None, root: str, checkpoint: str, transport: Transport = urllib_transport, **kwargs
) -> StreamingQuery:
    """Posts every board row of every micro-batch once, and keeps what became of each patient's last post.

    The table under ``root`` has patient_id and last_updated_ts as posted,
    and the answer: status or error.  Every batch posts the whole board, so
    a restart leaves no patient out.
    """

    def posted(board: DataFrame) -> DataFrame:
        return with_answers(board, url, ["patient_id", "last_updated_ts"], ["last_updated_ts"], transport)

    return start_complete(peak_board_stream(records), snapshot_sink(root, posted), checkpoint, **kwargs)


def start_append(
    rows: DataFrame,
    checkpoint: str,
    *,
    sink: BatchSink | None = None,
    fmt: str | None = None,
    path: str | None = None,
    options: dict[str, str] | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Stateless append of every new row to a callback, a file sink or the console."""
    writer = rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if sink is not None:
        writer = writer.foreachBatch(sink)
    else:
        writer = writer.format(fmt or "console")
        if path:
            writer = writer.option("path", path)
    return _trigger(writer, available_now, processing_time).start()


def each_record_once(records: DataFrame, time: str = "timestamp", lateness: str = "7 days") -> DataFrame:
    """Drops further copies of a record from a stream.

    A record is remembered until broker times are ``lateness`` past its
    own, which bounds the state; a record that comes later than that is
    dropped as well.
    """
    return records.withWatermark(time, lateness).dropDuplicatesWithinWatermark(S.RECORD_ID)


def relay_rows(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every record's reading with alert and battery labels, and the record columns ``keep``."""
    return labelled(alert_readings(records, distinct=False, keep=list(keep))).select(
        *keep, *S.ALERT_FIELDS, "last_updated_ts", "alert", "battery_status"
    )


def print_batch(batch: DataFrame, batch_id: int) -> None:
    """Prints a micro-batch as Spark's console sink does: its number and 20 rows, here those read last.

    The console sink brings all rows to the driver first.  The sort reads
    them where they are, as stored stream state needs, and brings only the
    rows to print.
    """
    print(f"{'-' * 43}\nBatch: {batch_id}\n{'-' * 43}")
    batch.orderBy(F.col("last_updated_ts").desc()).show(20, truncate=False)


def start_event_relay(
    records: DataFrame,
    url: str | None,
    checkpoint_root: str,
    transport=None,
    available_now: bool = False,
    table: str | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Two independent queries over one stream: HTTP with retries, and the console.

    Each has its own checkpoint, so one failing or restarting never
    blocks the other.  Copies of a record are relayed once.  With ``table``
    the first query stores the rows of each batch under that folder before
    it posts them (see ``read_batches``); without ``url`` it posts none.
    """
    record = [*S.RECORD_ID, "timestamp"]
    rows = each_record_once(relay_rows(records, record)).drop(*record)
    options = {"ts_cols": ["last_updated_ts"], "sep": " ", "attempts": 3, "pause": 1.0}
    if transport is not None:
        options["transport"] = transport

    def to_http(batch: DataFrame, batch_id: int) -> None:
        if table:
            write_snapshot(batch, table, batch_id)
            batch = read_snapshot(batch.sparkSession, table)
        if url:
            post_rows(batch, url, **options)

    http = start_append(
        rows, f"{checkpoint_root}/http", sink=to_http, available_now=available_now
    )
    console = start_append(
        rows, f"{checkpoint_root}/console", sink=print_batch, available_now=available_now
    )
    return http, console


def start_live_feed(
    records: DataFrame, table_path: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Appends feed lines (kept vitals changes with status) to a Parquet feed table, each record once.

    Readers order the table newest first by (msg_ts, partition, offset).
    """
    rows = each_record_once(feed_rows(records, distinct=False), "msg_ts").select(
        "msg_ts", "partition", "offset", "patient_id", *VITALS_MEASURES, "status"
    )
    return start_append(rows, checkpoint, fmt="parquet", path=table_path, available_now=available_now)


def tail_rows(records: DataFrame) -> DataFrame:
    """The typed new-row image of every vitals record, copies of a record once."""
    record = [*S.RECORD_ID, "msg_ts"]
    rows = console_rows(records.withColumnRenamed("timestamp", "msg_ts"), record)
    return each_record_once(rows, "msg_ts").drop(*record)


def start_console_tail(
    records: DataFrame, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Prints the typed new-row image of every vitals record, in append mode."""
    return start_append(tail_rows(records), checkpoint, fmt="console", available_now=available_now)


def _start_mirror(actions: DataFrame, path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    return start_append(actions, checkpoint, fmt="parquet", path=path, available_now=available_now)


def start_vitals_mirror(records: DataFrame, path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Appends the sets and deletes of vitals rows to the table of changes that ``read_mirror`` reads."""
    return _start_mirror(vitals_change_actions(records), path, checkpoint, available_now)


def start_alert_mirror(records: DataFrame, path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Appends the sets and deletes of alerts rows to the table of changes that ``read_mirror`` reads."""
    return _start_mirror(alert_change_actions(records), path, checkpoint, available_now)


def read_mirror(spark: SparkSession, path: str) -> DataFrame:
    """The mirrored table: each patient's row as its last change left it.

    Changes count in the order of their arrival at the broker, whichever
    micro-batch brought them.
    """
    return apply_changes(spark.read.parquet(path), "patient_id", MSG_ARRIVAL)


def latest_vitals_stream(records: DataFrame) -> DataFrame:
    """Running last-arrived feed row per exact vitals key, with its status."""
    rows = feed_rows(records, distinct=False)
    last = latest_by_key(rows, "patient_id", MSG_ARRIVAL, ["timestamp", *VITALS_MEASURES])
    return last.select(
        "patient_id",
        micros_to_ts("timestamp").alias("reading_ts"),
        *VITALS_MEASURES,
        vitals_status().alias("status"),
    )


def start_latest_vitals_store(
    records: DataFrame, root: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Keeps the latest vitals per patient as a table under ``root``; deletes never remove a patient."""
    return start_complete(latest_vitals_stream(records), snapshot_sink(root), checkpoint, available_now=available_now)


def latest_readings_stream(records: DataFrame) -> DataFrame:
    """Running last-received labelled reading per non-falsy patient id."""
    readings = alert_readings(records, distinct=False, keep=list(S.ARRIVAL_ORDER))
    readings = key_present(readings)
    cols = [c for c in LATEST_COLUMNS if c not in ("patient_id", "partition", "offset")]
    return labelled(latest_by_key(readings, "patient_id", S.ARRIVAL_ORDER, cols))


def start_latest_readings_store(
    records: DataFrame, root: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Keeps the last received reading per patient as a table under ``root``.

    Its ten lowest ids make the latest-ten board.
    """
    return start_complete(latest_readings_stream(records), snapshot_sink(root), checkpoint, available_now=available_now)
