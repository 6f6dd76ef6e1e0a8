"""Starts a streaming job and keeps it running.

    python -m vitalstream.streaming board --servers broker:9092 --root /data/board
    python -m vitalstream.streaming delivery --servers broker:9092 --root /data/posts --url http://board/update
    python -m vitalstream.streaming feed --folder /data/vitals --root /data/feed --until-end

The job reads its topic from the first retained record, or Kafka-shaped
Parquet files from a folder.  Its table and checkpoint lie under
``--root``; started again with the same one, it goes on where it stopped.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from vitalstream import schemas as S
from vitalstream.session import local_session
from vitalstream.streaming import jobs
from vitalstream.streaming.notify import start_notifications
from vitalstream.streaming.publish import start_processed_vitals
from vitalstream.streaming.silence import start_silence_alarms
from vitalstream.streaming.watermark import start_watermarked_hourly

# Topic of each job, and how it starts: from records, table folder, checkpoint folder and further options.
JOBS = {
    "board": (S.ALERTS_TOPIC, lambda r, table, state, url, **o: jobs.start_board_store(r, table, state, **o)),
    "delivery": (S.ALERTS_TOPIC, lambda r, table, state, url, **o: jobs.start_recorded_delivery(r, url, table, state, **o)),
    "relay": (S.ALERTS_TOPIC, lambda r, table, state, url, **o: jobs.start_event_relay(r, url, state, **o)),
    "hourly": (S.ALERTS_TOPIC, lambda r, table, state, url, **o: start_watermarked_hourly(r, state, path=table, **o)),
    "alarms": (S.ALERTS_TOPIC, lambda r, table, state, url, **o: start_silence_alarms(r, table, state, **o)),
    "notifications": (S.ALERTS_TOPIC, lambda r, table, state, url, **o: start_notifications(r, table, state, **o)),
    "alert-mirror": (S.ALERTS_TOPIC, lambda r, table, state, url, **o: jobs.start_alert_mirror(r, table, state, **o)),
    "vitals-mirror": (S.VITALS_TOPIC, lambda r, table, state, url, **o: jobs.start_vitals_mirror(r, table, state, **o)),
    "feed": (S.VITALS_TOPIC, lambda r, table, state, url, **o: jobs.start_live_feed(r, table, state, **o)),
    "processed-vitals": (S.VITALS_TOPIC, lambda r, table, state, url, **o: start_processed_vitals(r, table, state, **o)),
    "console": (S.VITALS_TOPIC, lambda r, table, state, url, **o: jobs.start_console_tail(r, state, **o)),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="vitalstream.streaming", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--servers", help="Kafka brokers, as host:port with commas between them")
    source.add_argument("--folder", help="folder of Kafka-shaped Parquet files")
    parser.add_argument("--topic", help="topic to read, by default the job's own")
    parser.add_argument("--root", required=True, help="folder for the job's table and checkpoint")
    parser.add_argument("--url", help="endpoint that rows are posted to (delivery, relay)")
    parser.add_argument("--until-end", action="store_true", help="stop when all there is has been read")
    parser.add_argument("--local", action="store_true", help="run on a local session")
    args = parser.parse_args(argv)
    if args.job == "relay" and not args.url:
        parser.error("relay needs --url")

    spark = local_session() if args.local else SparkSession.builder.getOrCreate()
    topic, start = JOBS[args.job]
    if args.folder:
        records = jobs.record_file_stream(spark, args.folder)
    else:
        records = jobs.replay_topic(spark, args.servers, args.topic or topic)
    started = start(records, f"{args.root}/table", f"{args.root}/checkpoint", args.url, available_now=args.until_end)
    queries = started if isinstance(started, tuple) else (started,)
    if args.until_end:
        for query in queries:
            query.awaitTermination()
    else:
        spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
