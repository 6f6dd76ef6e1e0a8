"""Tables kept by streaming jobs against reference SQL."""

import os

import pytest
from vitalstream import schemas as S
from vitalstream.plans import readings, tables
from vitalstream.streaming.__main__ import JOBS, main


def test_streaming_jobs_start_from_the_command_line_and_go_on(spark, sf0001, tmp_path):
    for topic in ("alert_messages", "vitals_messages"):
        spark.read.parquet(os.path.join(sf0001, f"{topic}.parquet")).write.parquet(str(tmp_path / topic))
    for job in ("board", "delivery", "hourly", "alarms", "notifications", "feed", "processed-vitals", "vitals-mirror", "alert-mirror", "console"):
        topic = "vitals_messages" if JOBS[job][0] == S.VITALS_TOPIC else "alert_messages"
        root = str(tmp_path / job)
        main([job, "--folder", str(tmp_path / topic), "--root", root, "--until-end"])
        assert os.path.isdir(f"{root}/checkpoint")
        assert job == "console" or os.path.isdir(f"{root}/table")
    rows = spark.read.parquet(str(tmp_path / "feed" / "table")).count()
    main(["feed", "--folder", str(tmp_path / "vitals_messages"), "--root", str(tmp_path / "feed"), "--until-end"])
    assert spark.read.parquet(str(tmp_path / "feed" / "table")).count() == rows > 0
