"""Drawing documents so that the sample reads like a target collection.

Words and runs of words are hashed into a fixed number of buckets.  How
much more frequent a bucket is in the target than in the corpus is the
gain of its features; documents are drawn without replacement by their
mean gain plus Gumbel noise that depends on the id alone.

Corpora repeat many lines.  Texts are cut into lines, each distinct line's
features are counted once and multiplied by how often it occurs; runs of
words that go on across a line break are added separately.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstream.llm.texts import SLICE, map_texts
from vitalstream.operators.ordering import global_position
from vitalstream.session import materialize
from vitalstream.sources.tables import read_table

BUCKETS = 10_000

# Lower-cases A-Z, keeps a-z, digits and all that is not ASCII, and makes a space of the rest.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


def word_runs(words: list[bytes], longest: int) -> list[bytes]:
    """All runs of up to ``longest`` words, joined by one space."""
    return [b" ".join(words[i : i + n]) if n > 1 else words[i] for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def runs_in_line(line: bytes, longest: int) -> list[bytes]:
    return word_runs(words_of(line), longest)


def runs_across_lines(text: bytes, longest: int) -> list[bytes]:
    """Runs of up to ``longest`` words that don't lie in one line."""
    lines = [words_of(line) for line in text.split(b"\n")]
    words = [w for line in lines for w in line]
    line_of = [i for i, line in enumerate(lines) for _ in line]
    return [
        b" ".join(words[i : i + n])
        for n in range(2, longest + 1)
        for i in range(len(words) - n + 1)
        if line_of[i] != line_of[i + n - 1]
    ]


def buckets_of(features: list[bytes], buckets: int) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, features), np.int64, len(features)) % buckets


def feature_counts(docs: DataFrame, *, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    lines = docs.select(F.explode(F.split("text", "\n")).alias("line")).where("line <> ''").groupBy("line").count()

    def counted(features: Callable[[bytes, int], list[bytes]]) -> Callable:
        """Adds up the features of texts, each multiplied by the number beside it."""

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(buckets, np.int64)
            for batch in batches:
                for at in range(0, batch.num_rows, SLICE):
                    texts, times = (column.slice(at, SLICE) for column in batch.columns)
                    found = [buckets_of(features(text, longest), buckets) for text in texts.to_pylist()]
                    np.add.at(total, np.concatenate(found), np.repeat(times.to_numpy(), [len(f) for f in found]))
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

        return run

    counts = lines.select(F.col("line").cast("binary"), "count").mapInArrow(counted(runs_in_line), "bucket long, n long")
    if longest > 1:
        several = docs.where(F.contains("text", F.lit("\n"))).select(F.col("text").cast("binary"), F.lit(1).cast("long"))
        counts = counts.unionByName(several.mapInArrow(counted(runs_across_lines), "bucket long, n long"))
    out = np.zeros(buckets, np.int64)
    for row in counts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row per bucket
        out[row.bucket] = row.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the logarithm of its share in the target over that in the corpus, rounded down.

    One feature is added to each bucket, so that no share is 0.
    """
    s, t = corpus.astype(np.float64), target.astype(np.float64)
    share = (t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t)))
    return np.floor(1000 * np.log(share)).astype(np.int64)


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """1000 times a Gumbel variate that follows from the id, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.ln(-F.ln(uniform)))


def importance_sample(
    docs: DataFrame,
    target: DataFrame,
    *,
    percent: int = 10,
    min_words: int = 20,
    longest: int = 1,
    buckets: int = BUCKETS,
    seed: int = 2024,
) -> DataFrame:
    """Draws ``percent`` of the documents of at least ``min_words`` words, those like ``target`` more likely.

    Returns one row per row of ``docs``: doc_id; n_features, its runs of up
    to ``longest`` words; weight, their mean gain rounded down, 0 without
    any; score, the weight plus noise; rank, from 1 by falling score and
    then rising doc_id, null if not drawn.  Both tables have a text column.
    Null and empty texts have no features.  Rows of one doc_id get the same
    noise, and null ids count as one; ties between them are broken at
    random.  An empty target favours features that are rare in the corpus.
    """
    gains = bucket_gains(
        feature_counts(docs, longest=longest, buckets=buckets), feature_counts(target, longest=longest, buckets=buckets)
    )

    def columns(texts: list[bytes]) -> list:
        n_words, n_features, weights = [], [], []
        for text in texts:
            words = words_of(text)
            found = gains[buckets_of(word_runs(words, longest), buckets)]
            n_words.append(len(words))
            n_features.append(len(found))
            weights.append(int(found.sum()) // len(found) if len(found) else 0)
        return [n_words, n_features, weights]

    scored = map_texts(docs, columns, "n_words long, n_features long, weight long")
    scored = materialize(scored.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)))
    enough = F.col("n_words") >= min_words
    drawn = scored.where(enough).count() * percent // 100
    # The last column keeps many equal rows from ending up in one partition.
    order = [F.when(enough, F.col("score")).desc_nulls_last(), F.col("doc_id").asc_nulls_last(), F.col("row")]
    placed = global_position(scored.withColumn("row", F.monotonically_increasing_id()), order)
    rank = F.when(F.col("position") <= drawn, F.col("position").cast("long"))
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))


def benchmark_like_sample(spark: SparkSession, tables: str) -> DataFrame:
    """A tenth of the stored documents, drawn to read like the stored benchmark."""
    return importance_sample(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
