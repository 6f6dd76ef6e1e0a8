"""Streaming jobs give the batch answer across micro-batches and restarts."""

from __future__ import annotations

import datetime
import json
import os
import shutil
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.oracle import rows_of, spark_rows
from vitalstream import schemas as S
from vitalstream.plans.boards import board_delivery_record, peak_board
from vitalstream.sinks.snapshots import read_batches, read_snapshot, write_snapshot
from vitalstream.streaming import jobs
from vitalstream.streaming.positions import after_positions, kafka_starting_offsets, new_positions, start_resumed
from vitalstream.streaming.watermark import (
    hourly_alert_counts_watermarked,
    start_watermarked_hourly,
    watermarked_hourly_stream,
)


def _split(src: str, folder: str, parts: int) -> list[str]:
    """Writes the table's rows in offset order as ``parts`` Parquet files (not yet in ``folder``).

    The file stream takes files in modification-time order; files written
    within the same millisecond would tie, so each gets its own time.
    """
    table = pq.read_table(src).sort_by([("timestamp", "ascending"), ("offset", "ascending")])
    step = -(-table.num_rows // parts)
    staged = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i}.parquet.staged")
        pq.write_table(table.slice(i * step, step), path)
        _stamp(path, i)
        staged.append(path)
    return staged


def _stamp(path: str, i: int) -> None:
    """Gives the i-th stream file a modification time one second after the previous one."""
    t = 1_700_000_000 + i
    os.utime(path, (t, t))


def _publish(staged: str, folder: str) -> None:
    os.rename(staged, os.path.join(folder, os.path.basename(staged).removesuffix(".staged")))


@pytest.fixture()
def feed_folder(tmp_path, sf0001):
    stage = tmp_path / "stage"
    live = tmp_path / "live"
    stage.mkdir()
    live.mkdir()
    staged = _split(os.path.join(sf0001, "alert_messages.parquet"), str(stage), 3)
    return str(live), staged


def test_board_store_equals_batch_board_across_restart(spark, tmp_path, feed_folder, sf0001):
    live, staged = feed_folder
    store = str(tmp_path / "store")
    checkpoint = str(tmp_path / "ckpt")
    for path in staged[:2]:
        _publish(path, live)
    q = jobs.start_board_store(
        jobs.record_file_stream(spark, live, max_files_per_trigger=1), store, checkpoint,
        available_now=True,
    )
    q.awaitTermination()
    first = read_snapshot(spark, store)
    assert first is not None
    patients = first.count()

    _publish(staged[2], live)
    q = jobs.start_board_store(
        jobs.record_file_stream(spark, live, max_files_per_trigger=1), store, checkpoint,
        available_now=True,
    )
    q.awaitTermination()
    assert first.count() == patients  # readers of an earlier board are not disturbed

    want = peak_board(spark.read.parquet(os.path.join(sf0001, "alert_messages.parquet")))
    cols = want.columns
    assert rows_of(spark_rows(read_snapshot(spark, store).select(*cols)), cols) == rows_of(spark_rows(want), cols)

    # Replaying an applied batch, or one that broke off, changes nothing.
    write_snapshot(want.limit(0), store, 2)
    os.mkdir(os.path.join(store, "batch-000000000009-broken"))
    assert rows_of(spark_rows(read_snapshot(spark, store)), cols) == rows_of(spark_rows(want), cols)


class FolderTransport:
    """Writes each posted body to a file instead of sending it.

    The first attempt fails for rows whose reading time is a multiple of
    ``fail_every`` microseconds, so retries are exercised on a few rows.
    """

    def __init__(self, folder: str, fail_every: int = 0):
        self.folder = folder
        self.fail_every = fail_every

    def __call__(self, url: str, body: str, timeout: float) -> int:
        import hashlib

        key = json.loads(body)
        name = hashlib.sha256(body.encode()).hexdigest()
        marker = os.path.join(self.folder, name + ".try")
        tries = int(open(marker).read()) if os.path.exists(marker) else 0
        with open(marker, "w") as fh:
            fh.write(str(tries + 1))
        flaky = self.fail_every and (key["last_updated"] or 0) % self.fail_every == 0
        if flaky and tries == 0:
            raise ConnectionError("made-up failure for the test")
        with open(os.path.join(self.folder, name + ".json"), "w") as fh:
            fh.write(body)
        return 200


def test_event_relay_fans_out_with_retries(spark, tmp_path, feed_folder, capsys):
    live, staged = feed_folder
    for path in staged:
        _publish(path, live)
    out = tmp_path / "posted"
    out.mkdir()
    transport = FolderTransport(str(out), fail_every=97)
    records = jobs.record_file_stream(spark, live, max_files_per_trigger=1)
    http, console = jobs.start_event_relay(
        records, "http://receiver.invalid/update", str(tmp_path / "relay"), transport,
        available_now=True,
    )
    http.awaitTermination()
    console.awaitTermination()
    bodies = [json.load(open(out / f)) for f in os.listdir(out) if f.endswith(".json")]
    tries = [int(open(out / f).read()) for f in os.listdir(out) if f.endswith(".try")]
    distinct = jobs.relay_rows(spark.read.parquet(live)).distinct().count()
    assert len(bodies) == distinct
    assert len(tries) == len(bodies)
    assert max(tries) >= 2
    with_time = [b for b in bodies if b["last_updated_ts"] is not None]
    assert with_time and " " in with_time[0]["last_updated_ts"]
    assert set(bodies[0]) == {*S.ALERT_FIELDS, "last_updated_ts", "alert", "battery_status"}


def test_reading_goes_on_after_stored_positions(spark, tmp_path, feed_folder):
    live, staged = feed_folder
    for path in staged:
        _publish(path, live)
    whole = spark.read.parquet(live)
    # Made-up positions; partition 1 has none.
    middle = whole.where("partition <> 1").groupBy("topic", "partition").agg(F.floor(F.avg("offset"))).collect()
    positions = spark.createDataFrame([tuple(r) for r in middle], "topic string, partition int, offset long")
    for start in range(2):
        table = str(tmp_path / f"records-{start}")
        stream = jobs.record_file_stream(spark, live, max_files_per_trigger=1)
        start_resumed(stream, positions, table, str(tmp_path / f"ckpt-{start}"), available_now=True).awaitTermination()
        got = spark.read.schema(S.KAFKA_RECORD).parquet(table)
        if start == 0:
            want = after_positions(whole, positions).distinct()
            assert got.count() == want.count() > 0 and got.exceptAll(want).count() == 0
            read = {r.partition: r.offset for r in positions.collect()}
            assert {r.partition for r in got.collect() if r.offset <= read.get(r.partition, r.offset)} == {1}
            positions = new_positions(positions, got)
        else:
            assert got.count() == 0
    offsets = json.loads(kafka_starting_offsets(positions, {S.ALERTS_TOPIC: 99}))[S.ALERTS_TOPIC]
    assert offsets["98"] == -2 and offsets["1"] == whole.where("partition = 1").agg(F.max("offset")).first()[0] + 1


def test_watermark_drops_readings_for_finalised_hours(spark, tmp_path):
    folder = tmp_path / "late"
    folder.mkdir()
    base = datetime.datetime(2026, 2, 3, 10, 0, tzinfo=datetime.timezone.utc)

    def record(offset, reading, arrival):
        # A made-up alerts change message for the test.
        value = json.dumps({"after": {"patient_id": 1, "last_updated": int(reading.timestamp() * 1e6),
                                      "systolic_bp": 150}, "op": "u"}).encode()
        return (None, value, S.ALERTS_TOPIC, 0, offset, arrival, 0)

    hours = datetime.timedelta(hours=3)
    batches = [
        [record(0, base, base)],
        [record(1, base + hours, base + hours)],
        [record(2, base + hours + datetime.timedelta(minutes=5), base + hours)],
        [record(3, base + datetime.timedelta(minutes=30), base + hours)],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, S.KAFKA_RECORD).coalesce(1).write.parquet(str(folder / f"b{i}"))
    flat = tmp_path / "flat"
    flat.mkdir()
    for i in range(len(batches)):
        src = [f for f in os.listdir(folder / f"b{i}") if f.endswith(".parquet")][0]
        os.rename(folder / f"b{i}" / src, flat / f"part-{i}.parquet")
        _stamp(str(flat / f"part-{i}.parquet"), i)

    got = []

    def collect(batch, batch_id):
        got.extend(batch.collect())

    q = start_watermarked_hourly(
        jobs.record_file_stream(spark, str(flat), max_files_per_trigger=1), str(tmp_path / "wm-ckpt"), sink=collect,
        available_now=True,
    )
    q.awaitTermination()
    ten = [r for r in got if r.window_start.hour == 10]
    assert len(ten) == 1 and ten[0].readings == 1


def test_latest_vitals_store_equals_batch(spark, tmp_path, sf0001):
    live = tmp_path / "live"
    live.mkdir()
    for path in _split(os.path.join(sf0001, "vitals_messages.parquet"), str(live), 2):
        _publish(path, str(live))
    store = str(tmp_path / "latest")
    q = jobs.start_latest_vitals_store(
        jobs.record_file_stream(spark, str(live), max_files_per_trigger=1), store,
        str(tmp_path / "latest-ckpt"), available_now=True,
    )
    q.awaitTermination()
    want = jobs.latest_vitals_stream(spark.read.parquet(str(live)))
    cols = want.columns
    assert rows_of(spark_rows(read_snapshot(spark, store).select(*cols)), cols) == rows_of(spark_rows(want), cols)


def test_board_store_with_rocksdb_state(spark, tmp_path, feed_folder, sf0001):
    live, staged = feed_folder
    for path in staged:
        _publish(path, live)
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    jobs.use_rocksdb_state(spark)
    try:
        store = str(tmp_path / "store")
        q = jobs.start_board_store(
            jobs.record_file_stream(spark, live, max_files_per_trigger=1), store,
            str(tmp_path / "ckpt"), available_now=True,
        )
        q.awaitTermination()
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
    want = peak_board(spark.read.parquet(os.path.join(sf0001, "alert_messages.parquet")))
    cols = want.columns
    assert rows_of(spark_rows(read_snapshot(spark, store).select(*cols)), cols) == rows_of(spark_rows(want), cols)


def test_stored_hourly_counts_are_those_of_all_finalised_hours(spark, sf0001):
    got = hourly_alert_counts_watermarked(spark, sf0001).collect()
    # All records come in one micro-batch here, so no reading is late.
    records = spark.read.parquet(os.path.join(sf0001, "alert_messages.parquet"))
    rows = watermarked_hourly_stream(records).collect()
    newest = relay_newest(records)
    want = {tuple(r) for r in rows if r.window_end <= newest - datetime.timedelta(hours=1)}
    assert len(got) == len(want) > 0 and {tuple(r) for r in got} == want


def relay_newest(records):
    """The newest reading time of a patient's reading."""
    return jobs.relay_rows(records).where("patient_id IS NOT NULL").agg({"last_updated_ts": "max"}).first()[0]


def test_outcome_of_every_post_is_recorded(spark, tmp_path, feed_folder, sf0001):
    live, staged = feed_folder
    root, checkpoint = str(tmp_path / "posts"), str(tmp_path / "ckpt")

    def endpoint(url, body, timeout):
        patient = json.loads(body)["patient_id"]
        if patient is None or patient % 3 == 0:
            raise TimeoutError("made-up failure for the test")
        return 500 if patient % 3 == 1 else 200

    for paths in (staged[:2], staged[2:]):  # the second start goes on from the first one's checkpoint
        for path in paths:
            _publish(path, live)
        records = jobs.record_file_stream(spark, live, max_files_per_trigger=1)
        jobs.start_recorded_delivery(
            records, "http://receiver.invalid", root, checkpoint, endpoint, available_now=True
        ).awaitTermination()
    board = peak_board(spark.read.parquet(os.path.join(sf0001, "alert_messages.parquet")))
    posts = {r.patient_id: r for r in read_snapshot(spark, root).collect()}
    assert {p: r.last_updated_ts for p, r in posts.items()} == {r.patient_id: r.last_updated_ts for r in board.collect()}
    for patient, post in posts.items():
        if patient is None or patient % 3 == 0:
            assert (post.status, post.error) == (None, "TimeoutError: made-up failure for the test")
        else:
            assert (post.status, post.error) == (500 if patient % 3 == 1 else 200, None)


def test_without_an_endpoint_every_row_has_an_error(spark, sf0001):
    rows = board_delivery_record(spark, sf0001).collect()
    assert rows and all(r.error and r.status is None and r.delivered is False for r in rows)


def test_delivered_board_posts_what_it_stores(spark, tmp_path, feed_folder):
    live, staged = feed_folder
    for path in staged:
        _publish(path, live)
    out, table = tmp_path / "posted", str(tmp_path / "board")
    out.mkdir()

    def receive(url: str, body: str, timeout: float) -> int:
        (out / f"{uuid.uuid4().hex}.json").write_text(body)
        return 200

    jobs.start_delivered_board(
        jobs.record_file_stream(spark, live), "http://receiver.invalid/update", table, str(tmp_path / "ckpt"),
        receive, available_now=True,
    ).awaitTermination()
    stored = read_snapshot(spark, table)
    posted = [json.loads(f.read_text()) for f in out.iterdir()]
    want = [json.loads(r.payload) for r in stored.collect()]
    assert posted and sorted(posted, key=str) == sorted(want, key=str)
    assert set(posted[0]) == set(stored.columns) - {"payload"}


def test_relay_keeps_the_rows_of_all_batches(spark, tmp_path, feed_folder):
    live, staged = feed_folder
    for path in staged:
        _publish(path, live)
    table = str(tmp_path / "relayed")
    # A batch that is delivered again after a stop isn't stored twice.
    for _ in range(2):
        records = jobs.record_file_stream(spark, live, max_files_per_trigger=1)
        for query in jobs.start_event_relay(records, None, str(tmp_path / "relay"), available_now=True, table=table):
            query.awaitTermination()
    want = jobs.relay_rows(spark.read.parquet(live).dropDuplicates(S.RECORD_ID))
    got = read_batches(spark, table)
    assert got.count() == want.count() > 0 and got.exceptAll(want).count() == 0


def test_relay_prints_some_whole_rows_of_every_batch(spark, tmp_path, feed_folder, capsys):
    live, staged = feed_folder
    for path in staged:
        _publish(path, live)
    records = jobs.record_file_stream(spark, live, max_files_per_trigger=1)
    table = str(tmp_path / "relayed")
    for query in jobs.start_event_relay(records, None, str(tmp_path / "relay"), available_now=True, table=table):
        query.awaitTermination()
    batches = capsys.readouterr().out.split("Batch: ")[1:]
    assert len(batches) >= len(staged)
    rows = [[line for line in batch.splitlines() if line.startswith("|")][1:] for batch in batches]
    assert len(rows[0]) == 20 and all(len(some) <= 20 for some in rows)
    assert "..." not in "".join(rows[0])
