"""Stored outputs and the remaining streaming jobs, read back and compared with the batch jobs."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F
from tests.test_streaming import FolderTransport, _publish, _split
from vitalstream.operators.classify import load_model, predict_health, save_model, train_health_model
from vitalstream.operators.ordering import sort_by_key
from vitalstream.plans import boards, tables
from vitalstream.sinks.snapshots import read_snapshot
from vitalstream.sources.cdc import decode_value
from vitalstream.streaming import jobs


def test_insert_load_writes_one_row_per_key_and_quarantines_the_rest(spark, sf001, tmp_path):
    table, rejected = str(tmp_path / "vitals"), str(tmp_path / "rejected")
    tables.write_insert_load(spark, sf001, table, rejected)
    stored = spark.read.parquet(table)
    outcome = tables.vitals_insert_load(spark, sf001)
    assert stored.count() == outcome.where("accepted").count()
    assert stored.count() == stored.select("patient_id").distinct().count()
    assert stored.where(F.col("timestamp").isNull()).count() == 0
    bad = spark.read.parquet(rejected)
    assert bad.count() == outcome.where(~F.col("accepted")).count()
    assert bad.where(F.col("reason").isNull() | F.col("body").isNull()).count() == 0


def test_decode_value_and_sort_by_key(spark):
    df = spark.createDataFrame([(b'{"a":1}', 3), (None, None), (b"x", 1)], "value binary, k int")
    assert [r.json_str for r in decode_value(df).collect()] == ['{"a":1}', None, "x"]
    assert [r.k for r in sort_by_key(df, "k").collect()] == [None, 1, 3]


def test_saved_model_scores_like_the_fitted_one(spark, sf001, tmp_path):
    rows = spark.read.parquet(os.path.join(sf001, "sensor_readings.parquet"))
    train = rows.where(F.col("target_health_status").isNotNull()).limit(1500)
    model = train_health_model(train, trees=5, depth=4)
    path = save_model(model, str(tmp_path / "m"))
    sample = rows.limit(200)
    a = [r.predicted for r in predict_health(model, sample).collect()]
    b = [r.predicted for r in predict_health(load_model(path), sample).collect()]
    assert a == b


def test_peak_board_is_posted_every_batch(spark, tmp_path, sf0001):
    live = tmp_path / "live"
    live.mkdir()
    for path in _split(os.path.join(sf0001, "alert_messages.parquet"), str(live), 1):
        _publish(path, str(live))
    out = tmp_path / "posted"
    out.mkdir()
    q = jobs.start_peak_board_http(
        jobs.record_file_stream(spark, str(live)), "http://receiver.invalid/update",
        str(tmp_path / "ckpt"), transport=FolderTransport(str(out)), available_now=True,
    )
    q.awaitTermination()
    posted = [json.load(open(out / f)) for f in os.listdir(out) if f.endswith(".json")]
    board = boards.peak_board(spark.read.parquet(str(live)))
    assert len(posted) == board.count()
    assert {p["patient_id"] for p in posted} == {r.patient_id for r in board.collect()}


def test_console_tail_prints_every_record(spark, tmp_path, sf0001):
    live = tmp_path / "live"
    live.mkdir()
    for path in _split(os.path.join(sf0001, "vitals_messages.parquet"), str(live), 2):
        _publish(path, str(live))
    q = jobs.start_console_tail(
        jobs.record_file_stream(spark, str(live), max_files_per_trigger=1), str(tmp_path / "ckpt"),
        available_now=True,
    )
    q.awaitTermination()
    printed = sum(p["numInputRows"] for p in q.recentProgress)
    assert printed == spark.read.parquet(str(live)).count()


def test_latest_readings_store_gives_the_latest_ten_board(spark, tmp_path, sf0001):
    live = tmp_path / "live"
    live.mkdir()
    for path in _split(os.path.join(sf0001, "alert_messages.parquet"), str(live), 3):
        _publish(path, str(live))
    store = str(tmp_path / "latest")
    q = jobs.start_latest_readings_store(
        jobs.record_file_stream(spark, str(live), max_files_per_trigger=1), store,
        str(tmp_path / "ckpt"), available_now=True,
    )
    q.awaitTermination()
    ten = [r.patient_id for r in read_snapshot(spark, store).orderBy("patient_id").limit(10).collect()]
    want = [r.patient_id for r in boards.latest_ten_board(spark, sf0001).orderBy("position").collect()]
    assert ten == want


def test_command_line_runs_a_job(spark, sf0001, tmp_path, capsys):
    from vitalstream.__main__ import main

    out = str(tmp_path / "board")
    main(["boards.peak_alert_board", sf0001, "--out", out])
    assert spark.read.parquet(out).count() == boards.peak_alert_board(spark, sf0001).count()


def test_board_store_reads_a_table_stored_as_a_folder(spark, sf0001, tmp_path):
    base = tmp_path / "tables"
    base.mkdir()
    spark.read.parquet(os.path.join(sf0001, "alert_messages.parquet")).repartition(3).write.parquet(
        str(base / "alert_messages.parquet")
    )
    got = boards.patient_board_store(spark, str(base))
    assert got.count() == boards.peak_alert_board(spark, sf0001).count()
