"""Writing web pages as WARC archives, and reading archives of any size in parallel.

An archive is a row of gzip members, one for each record, so it has no
places that are known beforehand to be safe to start from.  The reader
cuts files into byte ranges.  A task looks for the magic number of gzip in
its range, takes a place for a record only if what it decompresses to
begins with a WARC header, and owns all records that start in its range,
also a last one that ends beyond it.

Pages with equal contents are stored once: further ones are written as
revisits, which refer to the record that holds the content.
"""

from __future__ import annotations

import datetime
import io
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstream.session import materialize, scratch_path
from vitalstream.sources.tables import read_table

# Bytes of an archive that one task reads, and bytes of records it hands on at once.
RANGE_BYTES = 64 << 20
BATCH_BYTES = 8 << 20

_MAGIC = b"\x1f\x8b\x08"
_IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = "file string, place long, headers map<string,string>, http_headers map<string,string>, payload binary"


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path there."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[5:].lstrip("/")
    return fs.FileSystem.from_uri(uri)


def header_text(value: str) -> str:
    """A value that fits on one header line."""
    return "".join(f"%{ord(c):02X}" if c < " " or c == "\x7f" else c for c in value)


def record_bytes(headers: dict[str, str | None], content: bytes | None, size: int) -> bytes:
    """One record with an HTTP response: a whole one, or without its content for a revisit."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % size
    block += content or b""
    headers = headers | {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    lines = [f"{name}: {header_text(value)}" for name, value in headers.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, *, min_revisit: int = 100, date: str | None = None) -> None:
    """Writes pages into ``folder``, which must not exist, as one archive per task.

    ``pages`` has page_id, url and html.  Of pages whose html is equal and
    has ``min_revisit`` bytes or more, that with the smallest page_id is a
    response record and the others are revisits of it; rows that share this
    page_id are all responses.  Shorter pages are all responses.  Null html
    is empty, a null url gives no target address, and a page without id is
    never the one referred to.  ``date`` is the time of capture, by default
    now.
    """
    files, path = open_folder(folder)
    if files.get_file_info(path).type != fs.FileType.NotFound:
        raise FileExistsError(folder)
    files.create_dir(path)
    date = date or datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    content = F.coalesce("html", F.lit("")).cast("binary")
    hashed = pages.select(
        "page_id", F.col("url").cast("string"), content.alias("content"), F.sha2(content, 256).alias("digest")
    ).withColumn("size", F.octet_length("content"))
    # One short row for each content that recurs.  It is stored, so that Spark can split a join with very many copies.
    recurring = materialize(
        hashed.where(F.col("size") >= min_revisit)
        .groupBy(F.col("digest").alias("same"))
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("pages"))
        .where("pages > 1 AND first_id IS NOT NULL")
        .drop("pages")
    )
    revisits = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    records = hashed.join(recurring, F.col("digest") == F.col("same"), "left").select(
        F.col("page_id").cast("string"),
        "url",
        "digest",
        F.col("size").cast("long"),
        F.when(revisits, F.col("first_id").cast("string")).alias("refers_to"),
        F.when(~revisits, F.col("content")).alias("content"),
    )

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        task = TaskContext.get()
        name = f"{path}/part-{task.partitionId():06d}"
        # A task may run twice: each run has a file of its own, and the last one to end gives it the final name.
        partial, out, n = f"{name}.{task.taskAttemptId()}", None, 0
        for batch in batches:
            for row in batch.to_pylist():
                out = out or files.open_output_stream(partial, compression=None)
                headers = {
                    "WARC-Type": "revisit" if row["refers_to"] else "response",
                    "WARC-Record-ID": f"<urn:page:{row['page_id'] or ''}>",
                    "WARC-Date": date,
                    "WARC-Target-URI": row["url"],
                    "WARC-Payload-Digest": f"sha256:{row['digest']}",
                    "WARC-Refers-To": f"<urn:page:{row['refers_to']}>" if row["refers_to"] else None,
                    "WARC-Profile": _IDENTICAL if row["refers_to"] else None,
                }
                member = zlib.compressobj(6, zlib.DEFLATED, 31)
                out.write(member.compress(record_bytes(headers, row["content"], row["size"])) + member.flush())
                n += 1
        if out:
            out.close()
            files.move(partial, f"{name}.warc.gz")
        yield pa.RecordBatch.from_arrays([pa.array([n], pa.int64())], names=["records"])

    records.mapInArrow(write, "records long").agg(F.sum("records")).collect()


def next_member(file: io.BufferedReader, at: int, end: int) -> int | None:
    """Where the next gzip member may start, from ``at`` on and before ``end``."""
    while at < end:
        file.seek(at)
        chunk = file.read(1 << 12)
        found = chunk.find(_MAGIC)
        if found >= 0:
            return at + found if at + found < end else None
        if len(chunk) < len(_MAGIC):
            return None
        at += len(chunk) - len(_MAGIC) + 1
    return None


def read_member(file: io.BufferedReader, at: int) -> tuple[bytes, int] | None:
    """The record that starts at a place of the file, and where it ends; None if there is none."""
    file.seek(at)
    member, parts, size = zlib.decompressobj(31), [], 0
    begin = b""
    while not member.eof:
        piece = file.read(1 << 14)
        try:
            part = member.decompress(piece)
        except zlib.error as error:
            if begin == b"WARC/":
                raise ValueError(f"the record at byte {at} is damaged") from error
            return None
        begin = (begin + part[:5])[:5]
        if not b"WARC/".startswith(begin):
            return None
        if not piece and not member.eof:
            if begin == b"WARC/":
                raise ValueError(f"the record at byte {at} is cut off")
            return None
        parts.append(part)
        size += len(piece)
    return (b"".join(parts), at + size - len(member.unused_data)) if begin == b"WARC/" else None


def header_fields(lines: bytes) -> dict[str, str]:
    """Names and values of header lines below the first; names in lower case."""
    fields = (line.partition(":") for line in lines.decode(errors="replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields if name.strip()}


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """A record's headers, those of its HTTP message, and its payload."""
    head, _, block = record.partition(b"\r\n\r\n")
    headers = header_fields(head)
    block = block[: int(headers.get("content-length", len(block)))]
    if not headers.get("content-type", "").startswith("application/http"):
        return headers, {}, block
    http, _, payload = block.partition(b"\r\n\r\n")
    return headers, header_fields(http), payload


def read_archives(spark: SparkSession, folder: str, *, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of the files ``*.warc.gz`` in a folder: file, place, headers, http_headers, payload.

    ``place`` is the byte where the record's gzip member starts.  Names of
    headers are in lower case.  Every record must be a member of its own,
    as is usual.  Bytes between records that are none are passed over; a
    record that is damaged or cut off raises an error.  An archive that a
    record holds uncompressed is taken for records where a range starts
    in it.
    """
    found = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder).select("path", "length")
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long")))
    ranges = found.where("length > 0").select("path", starts.alias("start"))
    # A range is a short row, so Spark wouldn't spread them over tasks by their size.
    ranges = ranges.repartition(max(1, ranges.count()))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("file", pa.string()), ("place", pa.int64())]
            + [(name, pa.map_(pa.string(), pa.string())) for name in ("headers", "http_headers")]
            + [("payload", pa.binary())]
        )
        for batch in batches:
            for path, start in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                files, name = open_folder(path)
                rows, size, at = [], 0, start
                with io.BufferedReader(files.open_input_file(name), 1 << 20) as file:
                    while (at := next_member(file, at, start + range_bytes)) is not None:
                        record = read_member(file, at)
                        if record is None:
                            at += 1
                            continue
                        headers, http, payload = parse_record(record[0])
                        rows.append((path, at, list(headers.items()), list(http.items()), payload))
                        at, size = record[1], size + len(payload)
                        if size > BATCH_BYTES or len(rows) >= 5000:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    return ranges.mapInArrow(read, _RECORD)


def page_of(record_id: Column) -> Column:
    """The page_id that an address made by ``write_archives`` stands for."""
    return F.regexp_extract(record_id, "^<urn:page:(.+)>$", 1).try_cast("long")


def page_digests(records: DataFrame) -> DataFrame:
    """Per page record: size and digest of the whole content, which a revisit states without holding it."""
    revisit = F.col("headers")["warc-type"] == "revisit"
    return records.select(
        page_of(F.col("headers")["warc-record-id"]).alias("page_id"),
        F.when(revisit, F.col("http_headers")["content-length"].cast("long"))
        .otherwise(F.octet_length("payload").cast("long"))
        .alias("payload_bytes"),
        F.when(revisit, F.substring_index(F.col("headers")["warc-payload-digest"], ":", -1))
        .otherwise(F.sha2("payload", 256))
        .alias("payload_digest"),
        F.col("headers")["warc-type"].alias("record_type"),
        page_of(F.col("headers")["warc-refers-to"]).alias("refers_to"),
    )


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archives the stored pages and reads the archives back.

    The archives lie in the session's checkpoint folder and stay there.
    """
    folder = scratch_path(spark, "warc")
    write_archives(read_table(spark, tables, "pages"), folder)
    return page_digests(read_archives(spark, folder))
