"""Delivery of rows to an HTTP endpoint, one JSON object per row.

Payloads are serialised in the JVM (``to_json``) next to the query; the
Python side of each partition only sends the prepared text.  One sender
is created per partition.  Any HTTP status counts as delivered; transport
errors are retried up to ``attempts`` times, then logged and counted, or
raised with ``on_error="raise"``.  A retried task sends its rows again,
so receivers must accept repeats.
"""

from __future__ import annotations

import itertools
import logging
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from vitalstream.functions.text import row_to_json

log = logging.getLogger("vitalstream.http")

Transport = Callable[[str, str, float], int]


def urllib_transport(url: str, body: str, timeout: float) -> int:
    """POSTs ``body`` as JSON and returns the status code."""
    req = urllib.request.Request(
        url, data=body.encode("utf-8"), headers={"Content-Type": "application/json"}, method="POST"
    )
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status
    except urllib.error.HTTPError as answer:  # the endpoint did answer, with a status of 400 or more
        with answer:
            return answer.code


def _send_one(body, url, transport, timeout, attempts, pause, on_error) -> bool:
    for attempt in range(1, attempts + 1):
        try:
            transport(url, body, timeout)
            return True
        except Exception as exc:
            if attempt < attempts:
                time.sleep(pause)
                continue
            if on_error == "raise":
                raise
            log.warning("delivery to %s failed after %d attempt(s): %s", url, attempts, exc)
    return False


def send_payloads(
    payloads: Iterable[str],
    url: str,
    transport: Transport = urllib_transport,
    timeout: float = 5.0,
    attempts: int = 1,
    pause: float = 1.0,
    on_error: str = "log",
    in_flight: int = 1,
) -> tuple[int, int]:
    """Sends each payload; returns (delivered, failed).

    ``in_flight`` bounds the requests one partition keeps open at once;
    with more than one, payloads are sent from a small thread pool and a
    slow endpoint no longer serialises the whole partition.
    """
    args = (url, transport, timeout, attempts, pause, on_error)
    delivered = failed = 0
    if in_flight <= 1:
        for body in payloads:
            ok = _send_one(body, *args)
            delivered += ok
            failed += not ok
        return delivered, failed
    rows = iter(payloads)
    with ThreadPoolExecutor(max_workers=in_flight) as pool:
        # Payloads are handed to the pool a few at a time, never the whole partition.
        while chunk := list(itertools.islice(rows, in_flight * 8)):
            for ok in pool.map(lambda body: _send_one(body, *args), chunk):
                delivered += ok
                failed += not ok
    return delivered, failed


def post_rows(
    df: DataFrame,
    url: str,
    ts_cols: list[str] = (),
    sep: str = "T",
    transport: Transport = urllib_transport,
    timeout: float = 5.0,
    attempts: int = 1,
    pause: float = 1.0,
    on_error: str = "log",
    in_flight: int = 1,
) -> None:
    """POSTs every row of ``df`` as one JSON object, nulls included.

    Instants in ``ts_cols`` are written as UTC ISO text with ``sep``
    between date and time.
    """
    payloads = df.select(row_to_json(df.columns, list(ts_cols), sep).alias("payload"))
    options = {"timeout": timeout, "attempts": attempts, "pause": pause, "on_error": on_error, "in_flight": in_flight}
    post_payloads(payloads, url, transport=transport, **options)


def post_payloads(df: DataFrame, url: str, **options) -> None:
    """POSTs the text in column ``payload`` of every row, with the options of :func:`send_payloads`."""

    def send_partition(rows):
        send_payloads((r.payload for r in rows), url, **options)

    df.select("payload").foreachPartition(send_partition)


def answers(
    bodies: Iterable[str], url: str | None, transport: Transport, timeout: float, in_flight: int
) -> list[tuple[int | None, str | None]]:
    """Sends each text once: the status answered, or why no answer came."""

    def send(body: str) -> tuple[int | None, str | None]:
        if not url:
            return None, "no endpoint is set"
        try:
            return int(transport(url, body, timeout)), None
        except Exception as exc:
            return None, f"{type(exc).__name__}: {exc}"

    with ThreadPoolExecutor(max_workers=in_flight) as pool:
        return list(pool.map(send, bodies))


def with_answers(
    df: DataFrame,
    url: str | None,
    keep: list[str],
    ts_cols: list[str] = (),
    transport: Transport = urllib_transport,
    timeout: float = 5.0,
    in_flight: int = 8,
) -> DataFrame:
    """POSTs every row once, as :func:`post_rows` does, when the result is read.

    Returns per row the columns ``keep``; status, the HTTP status answered;
    error, why no answer came.  One of the two is null.  Failures never stop
    the job.  Reading the result again sends the rows again, so store it.
    """
    payloads = df.select(*keep, row_to_json(df.columns, list(ts_cols)).alias("payload"))
    schema = T.StructType([*payloads.schema.fields[:-1], *T.StructType.fromDDL("status int, error string").fields])
    arrow = to_arrow_schema(schema)

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = answers(batch.column(len(keep)).to_pylist(), url, transport, timeout, in_flight)
            kept = [batch.column(i).cast(arrow[i].type) for i in range(len(keep))]
            status, error = (pa.array([f[i] for f in found], arrow[len(keep) + i].type) for i in range(2))
            yield pa.RecordBatch.from_arrays([*kept, status, error], schema=arrow)

    return payloads.mapInArrow(send, schema)


def http_batch_sink(url: str, **options) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` callback posting each micro-batch with :func:`post_rows`."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        post_rows(batch, url, **options)

    return sink
