"""Removing long passages that occur more than once in a corpus.

Every window of a fixed number of consecutive words gets a Rabin-Karp
hash.  Hashes are dealt to buckets, where windows that occur anywhere else
are found, and repeated windows of a document merge into maximal intervals
of words to remove.

Texts are handled in shards.  A shard sends each distinct hash to its
bucket once, however often the window occurs in it, and gets one bit back
for it: so a passage that a large part of the corpus shares loads no
bucket, and no row is made for each window.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from vitalstream.llm.texts import free_worker
from vitalstream.sources.tables import read_table

# Characters of text in a shard, and hashes in a bucket, on average.
SHARD_CHARS = 6_000_000
BUCKET_HASHES = 1_000_000

# Bases of the two hashes of a window: one is compared, the other chooses the
# bucket, so that windows only count as equal if both are.
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n-1), modulo 2**64."""
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


class WindowHashes:
    """Rolling hashes of all windows of a text's words."""

    def __init__(self, window: int, longest: int):
        self.window = window
        self.powers = [(_powers(b, longest + 1), _powers(pow(b, -1, 1 << 64), longest + 1)) for b in _BASES]

    def __call__(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        n = len(words) - self.window + 1
        if n <= 0:
            return np.empty(0, np.uint64), np.empty(0, np.uint64)
        each = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        out = []
        for up, down in self.powers:
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(each * up[: len(words)], dtype=np.uint64)])
            out.append((sums[self.window :] - sums[:n]) * down[:n])
        return out[0], out[1]


class Shard:
    """The windows of some texts: distinct hashes in bucket order, and each window's place among them."""

    def __init__(self, texts: list[bytes], window: int, n_buckets: int):
        # Half as many words as characters at most.  The words themselves take much memory, so one text has them at a time.
        hashes = WindowHashes(window, max(map(len, texts), default=0) // 2 + 1)
        pairs = [hashes(text.split()) for text in texts]
        self.windows = [len(a) for a, _ in pairs]
        first = np.concatenate([a for a, _ in pairs]) if pairs else np.empty(0, np.uint64)
        second = np.concatenate([b for _, b in pairs]) if pairs else np.empty(0, np.uint64)
        del pairs
        buckets = ((second >> np.uint64(32)) % np.uint64(n_buckets)).astype(np.uint32)
        del second
        order = np.lexsort((first, buckets))
        first, buckets = first[order], buckets[order]
        new = np.ones(len(order), bool)
        new[1:] = (first[1:] != first[:-1]) | (buckets[1:] != buckets[:-1])
        starts = np.flatnonzero(new)
        self.hashes, self.buckets = first[starts], buckets[starts]
        self.repeated_here = np.diff(np.append(starts, len(order))) > 1
        self.place = np.empty(len(order), np.int64)
        self.place[order] = np.cumsum(new) - 1


def covered_intervals(repeated: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Maximal intervals of words that repeated windows cover, from the first to before the second number."""
    starts = np.flatnonzero(repeated)
    if not len(starts):
        return []
    gap = np.flatnonzero(np.diff(starts) > window)
    firsts = starts[np.concatenate([[0], gap + 1])]
    lasts = starts[np.concatenate([gap, [len(starts) - 1]])]
    return list(zip(firsts.tolist(), (lasts + window).tolist(), strict=True))


def cut_words(text: bytes, intervals: list[tuple[int, int]]) -> bytes:
    """The text without the given intervals of words; white space between kept words stays as it is."""
    if not intervals:
        return text
    places = [m.span() for m in _WORD.finditer(text)]
    kept, at = [], 0
    for first, end in intervals:
        kept.append(text[at : places[first][0]])
        at = places[end][0] if end < len(places) else len(text)
    kept.append(text[at:])
    return b"".join(kept)


def remove_repeated_windows(docs: DataFrame, *, window: int = 35, text_col: str = "text") -> DataFrame:
    """Removes every word that a repeated window of ``window`` words covers.

    A window is repeated if its word sequence starts anywhere else in the
    corpus, the same text included; all occurrences go.  Windows are
    judged on the input.  Words are separated by ASCII white space and
    compared unchanged.

    Returns one row per row of ``docs``: row, a struct of its columns as
    they were; n_words; removed, the intervals of words removed, as
    structs of first and end; kept_text, what remains.  Null and empty
    texts have no words, and their kept text is as it was.
    """
    size = docs.agg(F.coalesce(F.sum(F.length(text_col)), F.lit(0)).alias("chars")).first().chars
    n_shards = max(1, math.ceil(size / SHARD_CHARS))
    n_buckets = max(1, math.ceil(size / 6 / BUCKET_HASHES))
    others = [docs[c] for c in docs.columns if c != text_col]
    # Only rows that agree in everything are sure to meet in one shard.
    key = F.xxhash64(*others, docs[text_col])
    shards = docs.select(
        F.pmod(key, F.lit(n_shards)).cast("int").alias("shard"),
        key.alias("key"),
        (F.struct(*others) if others else F.struct(F.lit(None).alias("none"))).alias("row"),
        docs[text_col].cast("binary").alias("text"),
    )
    kept_fields = T.StructType(
        [
            T.StructField("row", docs.schema),
            *T.StructType.fromDDL(
                "n_words long, removed array<struct<first: int, end: int>>, kept_text string"
            ).fields,
        ]
    )
    arrow = to_arrow_schema(kept_fields)

    def in_order(table: pa.Table) -> pa.Table:
        """The same order of texts whenever a shard is read."""
        return table.take(pc.sort_indices(table, sort_keys=[("key", "ascending"), ("text", "ascending")]))

    def whole_rows(table: pa.Table) -> pa.StructArray:
        """The rows with the text back in its place; it travels once, beside the other columns."""
        row = arrow.field("row").type
        rest = iter(table["row"].combine_chunks().flatten())
        text = table["text"].combine_chunks()
        columns = [text if field.name == text_col else next(rest) for field in row]
        return pa.StructArray.from_arrays([c.cast(f.type) for c, f in zip(columns, row, strict=True)], fields=list(row))

    def texts_of(table: pa.Table) -> list[bytes]:
        return [text or b"" for text in table["text"].to_pylist()]

    def send(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        free_worker()
        shard = Shard(texts_of(in_order(table)), window, n_buckets)
        ends = np.searchsorted(shard.buckets, np.arange(n_buckets + 1))
        used = np.flatnonzero(np.diff(ends))
        return pa.table(
            {
                "bucket": pa.array(used, pa.int32()),
                "shard": pa.array(np.full(len(used), key[0].as_py()), pa.int32()),
                "hashes": pa.array([shard.hashes[ends[b] : ends[b + 1]].tobytes() for b in used], pa.binary()),
            }
        )

    def find(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x, np.uint64) for x in table["hashes"].to_pylist()]
        hashes = np.concatenate(parts)
        order = np.argsort(hashes, kind="stable")
        same = hashes[order[1:]] == hashes[order[:-1]]
        elsewhere = np.zeros(len(hashes), bool)
        elsewhere[order[1:][same]] = elsewhere[order[:-1][same]] = True
        flags = np.split(elsewhere, np.cumsum([len(p) for p in parts])[:-1])
        return pa.table(
            {
                "shard": table["shard"],
                "bucket": table["bucket"],
                "flags": pa.array([np.packbits(f).tobytes() for f in flags], pa.binary()),
            }
        )

    def remove(texts: pa.Table, flags: pa.Table) -> pa.Table:
        free_worker()
        if not texts.num_rows:
            return arrow.empty_table()
        texts = in_order(texts)
        raw = texts_of(texts)
        shard = Shard(raw, window, n_buckets)
        repeated = shard.repeated_here.copy()
        for bucket, bits in zip(flags["bucket"].to_pylist(), flags["flags"].to_pylist(), strict=True):
            a, b = np.searchsorted(shard.buckets, [bucket, bucket + 1])
            repeated[a:b] |= np.unpackbits(np.frombuffer(bits, np.uint8), count=b - a).astype(bool)
        by_window = np.split(repeated[shard.place], np.cumsum(shard.windows)[:-1])
        intervals = [covered_intervals(x, window) for x in by_window]
        kept = [
            None if whole is None else cut_words(text, some)
            for whole, text, some in zip(texts["text"].to_pylist(), raw, intervals, strict=True)
        ]
        removed = [[{"first": a, "end": b} for a, b in some] for some in intervals]
        return pa.table(
            [
                whole_rows(texts),
                pa.array([len(text.split()) for text in raw], pa.int64()),
                pa.array(removed, arrow.field("removed").type),
                pa.array(kept, pa.binary()).cast(pa.string()),
            ],
            schema=arrow,
        )

    sent = shards.select("shard", "key", "row", "text").groupBy("shard").applyInArrow(
        send, "bucket int, shard int, hashes binary"
    )
    found = sent.groupBy("bucket").applyInArrow(find, "shard int, bucket int, flags binary")
    return shards.groupBy("shard").cogroup(found.groupBy("shard")).applyInArrow(remove, kept_fields)


def joined_words(text: Column) -> Column:
    """The words of a text with one space between them; empty for a null text."""
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, how many words repeated passages take and a digest of what is kept."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    cleaned = remove_repeated_windows(docs)
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x.end - x.first)
    return cleaned.select(
        "row.doc_id", "n_words", n_removed.alias("n_removed"), F.sha2(joined_words(F.col("kept_text")), 256).alias("kept_sha256")
    )
