"""Finding and collapsing passages that repeat one phrase over and over.

A run is a maximal stretch of words that recur every ``period`` words.
Periods are searched octave by octave: for the periods from P to 2P a text
is cut into overlapping tiles around boundaries P words apart, so that
every run has a boundary near its start and reaches far beyond it.  Each
tile is solved on its own.  The Z-function from its boundary says how far
the words repeat themselves at every distance, forwards, and a second one
does so backwards.  What a tile sees of a run is a fragment; fragments are
shuffled by document and period and stitched together in Spark.

Hashes of P words, made by doubling, tell beforehand which boundaries can
start such a repetition at all, so most tiles are never looked into.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from vitalstream.llm.repeated_windows import cut_words, joined_words

# Periods below twice this many words share the finest tiles.
FINEST = 8
# Characters of text that a task looks at together; a longer text is looked at alone.
SLICE_CHARS = 1_000_000

_MIX = np.uint64(0x9E3779B97F4A7C15)


def z_function(words: list[int]) -> list[int]:
    """For each place, how many words from there on equal those at the beginning."""
    n = len(words)
    z = [0] * n
    left = right = 0
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and words[k] == words[i + k]:
            k += 1
        z[i] = k
        if i + k > right:
            left, right = i, i + k
    return z


def prime_factors(n: int) -> list[int]:
    """The distinct prime factors of a number."""
    found, p = [], 2
    while p * p <= n:
        if n % p == 0:
            found.append(p)
            while n % p == 0:
                n //= p
        p += 1
    return [*found, n] if n > 1 else found


def solve_tile(tile: list[int], boundary: int, periods: range) -> list[tuple[int, int, int]]:
    """Stretches around the boundary that repeat with one of the periods: (period, first word, end).

    A stretch counts if it holds two whole periods from the boundary on
    and no shorter period; it is cut off where the tile ends.
    """
    forwards = z_function(tile[boundary:])
    if any(d + forwards[d] >= 2 * periods[-1] for d in range(1, min(periods.start, len(forwards)))):
        return []  # a shorter period rules here, and all of these are its multiples
    found = [q for q in periods if q < len(forwards) and forwards[q] >= q]
    found = [q for q in found if all(forwards[q // p] < 2 * q - q // p for p in prime_factors(q))]
    if not found:
        return []
    before = tile[:boundary][::-1]
    backwards = z_function([*before, -1 << 62, *tile[: boundary + found[-1]][::-1]])
    out = []
    for q in found:
        back = backwards[boundary + 1 + found[-1] - q] if boundary else 0
        out.append((q, boundary - back, boundary + q + forwards[q]))
    return out


def fragments(texts: list[list[bytes]], min_words: int, min_repeats: int) -> Iterator[tuple[int, int, int, int]]:
    """What tiles see of the texts' runs: (text, period, first word, end)."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    order = [i for i in order if len(texts[i]) >= min_words]
    lengths = np.array([len(texts[i]) for i in order], np.int64)
    starts = np.concatenate([[0], np.cumsum(lengths + 1)])
    numbers: dict[bytes, int] = {}
    codes = np.empty(starts[-1], np.int64)
    for k, i in enumerate(order):
        codes[starts[k] : starts[k + 1] - 1] = [numbers.setdefault(w, len(numbers)) for w in texts[i]]
    codes[starts[1:] - 1] = -1 - np.arange(len(order))  # no two borders between texts are equal
    hashes, width = (codes.astype(np.uint64) + np.uint64(1)) * _MIX, 1
    step = FINEST
    while True:
        # Long texts come first, so those that can hold such periods are a beginning of the whole.
        n = int(starts[np.searchsorted(-lengths, -max(min_words, min_repeats * (step if step > FINEST else 1)), "right")])
        if not n:
            return
        hashes = hashes[:n]
        while width < step:
            hashes = (hashes[:-width] ^ (hashes[:-width] >> np.uint64(29))) * _MIX + hashes[width:]
            width *= 2
        periods = range(1 if step == FINEST else step, 2 * step)
        padded = np.append(hashes, np.zeros(3 * step, np.uint64))
        around = np.lib.stride_tricks.sliding_window_view(padded, 2 * step)[: len(hashes) : step]
        for k in np.flatnonzero((around[:, periods.start :] == around[:, :1]).any(1)).tolist():
            at = k * step
            low = max(0, at - step)
            text = int(np.searchsorted(starts, at, "right")) - 1
            for period, first, end in solve_tile(codes[low : min(n, at + 5 * step)].tolist(), at - low, periods):
                shift = low - int(starts[text])
                yield order[text], period, first + shift, end + shift
        step *= 2


def _slices(texts: pa.Array) -> Iterator[tuple[int, list[list[bytes]]]]:
    """The words of texts, some texts at a time, with the place of the first."""
    first, size, words = 0, 0, []
    for i, text in enumerate(texts):
        text = text.as_py()
        if words and size + len(text) > SLICE_CHARS:
            yield first, words
            first, size, words = i, 0, []
        size += len(text)
        words.append(text.split())
    if words:
        yield first, words


def find_runs(docs: DataFrame, *, min_words: int = 24, min_repeats: int = 3) -> DataFrame:
    """Runs of repeated words: doc_id, text_hash, start, length, period.

    A run has at least ``min_words`` words (24 or more) and ``min_repeats``
    times its period (3 or more), which is its smallest; no neighbouring
    word extends it.  Words are separated by ASCII white space, compared
    unchanged and numbered from 0.  Runs may overlap.  Null and empty
    texts have none.  Rows that are equal in doc_id and text give their
    runs once; text_hash tells texts of one doc_id apart.
    """
    if min_words < 3 * FINEST or min_repeats < 3:
        raise ValueError("runs have at least 24 words and three periods")
    keys = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))
    schema = T.StructType(
        [*keys.schema.fields[:2], *T.StructType.fromDDL("period long, start long, end long").fields]
    )
    arrow = to_arrow_schema(schema)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, words in _slices(batch.column(2)):
                found = np.array([*fragments(words, min_words, min_repeats)], np.int64).reshape(-1, 4)
                rows = pa.array(found[:, 0] + at)
                ids = [batch.column(i).take(rows).cast(arrow[i].type) for i in range(2)]
                yield pa.RecordBatch.from_arrays([*ids, *(pa.array(found[:, i]) for i in range(1, 4))], schema=arrow)

    pieces = keys.where(F.length("text") >= 2 * min_words - 1).mapInArrow(search, schema)
    # Two different runs of one period share fewer words than the period, fragments of one run as many or more.
    group = ["doc_id", "text_hash", "period"]
    in_order = Window.partitionBy(group).orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("start") + F.col("period") > reached, F.lit(True)).cast("int")
    return (
        pieces.withColumn("begins", begins)
        .withColumn("run", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*group, "run")
        .agg(F.min("start").alias("start"), (F.max("end") - F.min("start")).alias("length"))
        .where(F.col("length") >= F.greatest(F.lit(min_words), F.col("period") * min_repeats))
        .select("doc_id", "text_hash", "start", "length", "period")
    )


def repeated_parts(runs: list[dict]) -> list[tuple[int, int]]:
    """Intervals of words that any run covers after its first period, in order and apart from each other."""
    out: list[tuple[int, int]] = []
    for first, end in sorted((r["start"] + r["period"], r["start"] + r["length"]) for r in runs):
        if out and first <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((first, end))
    return out


def collapse_runs(docs: DataFrame, *, min_words: int = 24, min_repeats: int = 3) -> DataFrame:
    """Keeps of every run its first period only.

    Returns one row per row of ``docs``: doc_id; runs, structs of start,
    period and length in that order, as ``find_runs`` finds them;
    kept_text, the text without the words that any run covers after its
    first period.  Texts without runs stay as they are, null ones null.
    """
    found = find_runs(docs, min_words=min_words, min_repeats=min_repeats)
    runs = found.groupBy(F.col("doc_id").alias("run_id"), F.col("text_hash").alias("run_hash")).agg(
        F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs")
    )
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    same = keyed.doc_id.eqNullSafe(runs.run_id) & (keyed.text_hash == runs.run_hash)
    joined = keyed.join(runs, same, "left").select(
        "doc_id", F.coalesce("runs", F.array().cast(runs.schema["runs"].dataType)).alias("runs"), F.col("text").cast("binary").alias("text")
    )
    schema = T.StructType([*joined.schema.fields[:2], T.StructField("kept_text", T.StringType())])
    arrow = to_arrow_schema(schema)

    def collapse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2)
            some = np.flatnonzero(batch.column(1).value_lengths().to_numpy(zero_copy_only=False))
            kept = [
                cut_words(texts[i].as_py(), repeated_parts(batch.column(1)[i].as_py())) for i in some.tolist()
            ]
            mask = np.zeros(batch.num_rows, bool)
            mask[some] = True
            changed = pc.replace_with_mask(texts, pa.array(mask), pa.array(kept, texts.type))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(arrow[0].type), batch.column(1).cast(arrow[1].type), changed.cast(pa.string())], schema=arrow
            )

    return joined.mapInArrow(collapse, schema)


def run_digests(collapsed: DataFrame) -> DataFrame:
    """Per row of ``collapse_runs``: its most often repeated run, and digests of all runs and of the kept words.

    Of runs repeated equally often, the first one counts, then that of the
    shorter period.  A text without runs has null in their place.
    """
    order = F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("repeats"), r.alias("run")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapsed.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.array_min(order)["run"].alias("best"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"),
        F.sha2(joined_words(F.col("kept_text")), 256).alias("collapsed_sha256"),
    ).select(
        "doc_id",
        "n_runs",
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )
