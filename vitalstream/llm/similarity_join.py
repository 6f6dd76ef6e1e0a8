"""Finding all pairs of texts with similar word n-grams, and the groups they form.

The join follows chosen paths.  Each run splits all texts by a shared
token that is sampled from their sets of n-grams (the one of smallest
hash); buckets that stay large are split again by further sampled tokens,
and small ones are compared by brute force.  A pair of Jaccard similarity
s takes the same path in a run with a probability of at least about s, so
a few runs find nearly all pairs over the threshold; the number of runs
follows from the recall asked for.

Texts with equal sets are compared once, as one text.  Pairs are counted
where they are found, in the first bucket that both texts share, and never
written out: a bucket reports for each text its number of links and one
text that it is connected to.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstream.llm.texts import free_worker
from vitalstream.session import materialize
from vitalstream.sources.tables import read_table

# Levels of splitting below a run's first one, and tokens sampled for each split.
DEPTH, BRANCHES = 2, 2
# Buckets of up to so many texts are compared by brute force at once.
SMALL_BUCKET = 1000
# Texts and n-grams that one side of a comparison holds at most, on average.
TILE_TEXTS, TILE_GRAMS = 1000, 600_000

_ODD = [int(x) | 1 for x in np.random.default_rng(5).integers(1 << 62, 1 << 63, 512)]


def word_ngrams(text: bytes, n: int) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of ``n`` words.

    A text of fewer words has a single one, of all its words; an empty
    text has none.
    """
    words = text.split()
    if not words:
        return np.empty(0, np.uint64)
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = min(n, len(words))
    grams = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        grams = grams * np.uint64(_ODD[0]) + each[i : len(words) - n + 1 + i]
    return np.unique(grams ^ (grams >> np.uint64(29)))


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of the sets (of distinct elements) have in common."""
    g = len(sets)
    common = np.zeros((g, g), np.float32)
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(g), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    token = np.cumsum(new) - 1
    several = np.bincount(token, minlength=1)[token] > 1 if len(token) else np.zeros(0, bool)
    if not several.any():
        return common
    owner, token = owner[several], np.unique(token[several], return_inverse=True)[1]
    width = max(64, 8_000_000 // g)
    for at in range(0, int(token[-1]) + 1, width):
        a, b = np.searchsorted(token, [at, at + width])
        has = np.zeros((g, min(width, int(token[-1]) + 1 - at)), np.float32)
        has[owner[a:b], token[a:b] - at] = 1
        common += has @ has.T
    return common


def similar_sets(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which two sets have a Jaccard similarity of at least ``threshold``."""
    common = shared_counts(sets)
    sizes = np.array([len(s) for s in sets], np.float64)
    similar = np.empty(common.shape, bool)
    for i, row in enumerate(common):
        similar[i] = row / np.maximum(1, sizes[i] + sizes - row) >= threshold
    np.fill_diagonal(similar, False)
    return similar


def connected(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix, the first row it is connected to."""
    first = np.arange(len(linked))
    done = ~linked.any(1)
    for i in range(len(linked)):
        if done[i]:
            continue
        group = linked[i].copy()
        group[i] = True
        while True:
            grown = group | linked[group].any(0)
            if (grown == group).all():
                break
            group = grown
        first[group] = i
        done |= group
    return first


def runs_needed(threshold: float, recall: float) -> int:
    """Runs after which a pair at the threshold is found with a probability of ``recall``."""
    split = 1 - (1 - threshold) ** BRANCHES
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold * split**DEPTH))


def _sketches(docs: DataFrame, words: int, runs: int) -> DataFrame:
    """Per document: doc_id, key, fingerprint of its set (null: empty), grams, sampled tokens."""
    id_field = docs.schema["doc_id"].dataType.simpleString()
    factors = np.array(_ODD[1 : 1 + runs * (1 + DEPTH * BRANCHES)], np.uint64)

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker()
        for batch in batches:
            rows = []
            for text in batch.column(2).to_pylist():
                grams = word_ngrams(text, words)
                if len(grams):
                    tokens = np.array([(grams * f).min() for f in factors])
                    rows.append((xxhash.xxh3_128_digest(grams.tobytes()), len(grams), tokens.view(np.int64)))
                else:
                    rows.append((None, 0, None))
            prints, counts, tokens = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array(prints, pa.binary()),
                    pa.array(counts, pa.int32()),
                    pa.array(tokens, pa.list_(pa.int64())),
                ],
                names=["doc_id", "key", "text_id", "grams", "tokens"],
            )

    return docs.select("doc_id", "key", "text").mapInArrow(
        sketch, f"doc_id {id_field}, key long, text_id binary, grams int, tokens array<long>"
    )


def _buckets(texts: DataFrame, runs: int) -> DataFrame:
    """Where texts are compared: text_id, grams, bucket, members, load (the n-grams of all members)."""
    per_run = 1 + DEPTH * BRANCHES
    run = F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias("run")
    nodes = texts.select("text_id", "grams", "tokens", run).select(
        "text_id",
        "grams",
        "run",
        F.xxhash64("run", F.element_at("tokens", F.col("run") * per_run + 1)).alias("bucket"),
    )
    found = []
    for depth in range(DEPTH + 1):
        sizes = nodes.groupBy("bucket").agg(F.count("*").alias("members"), F.sum("grams").alias("load"))
        nodes = materialize(nodes.join(sizes.where("members > 1"), "bucket"))
        if depth == DEPTH:
            found.append(nodes)
            break
        found.append(nodes.where(F.col("members") <= SMALL_BUCKET))
        branch = F.explode(F.sequence(F.lit(0), F.lit(BRANCHES - 1))).alias("branch")
        place = F.col("run") * per_run + 2 + depth * BRANCHES + F.col("branch")
        nodes = (
            nodes.where(F.col("members") > SMALL_BUCKET)
            .join(texts.select("text_id", "tokens"), "text_id")
            .select("text_id", "grams", "run", "bucket", "tokens", branch)
            .select(
                "text_id", "grams", "run", F.xxhash64("bucket", "branch", F.element_at("tokens", place)).alias("bucket")
            )
        )
    columns = ["text_id", "grams", "bucket", "members", "load"]
    return reduce(DataFrame.unionByName, (f.select(columns) for f in found))


def _links(docs: DataFrame, texts: DataFrame, buckets: DataFrame, words: int, threshold: float) -> DataFrame:
    """Compares the texts of each bucket: text_id, other (a text it is connected to), links."""
    placed = buckets.groupBy("text_id").agg(
        F.sort_array(F.collect_set("bucket")).alias("buckets"),
        F.collect_set(F.struct("bucket", "members", "load")).alias("places"),
    )
    tiles = F.ceil(F.greatest(F.col("place.members") / TILE_TEXTS, F.col("place.load") / TILE_GRAMS)).cast("int")
    work = buckets.select("bucket", "members", "load").distinct().select(
        F.sum(F.col("load") * F.ceil(F.greatest(F.col("members") / TILE_TEXTS, F.col("load") / TILE_GRAMS)))
    )
    n_bins = max(1, math.ceil((work.first()[0] or 0) / TILE_GRAMS))
    # Only texts that share a bucket are fetched.  A large bucket is cut into tiles, and each two tiles meet.
    # Rows that are repeated as they are share a key, and one of their texts is enough.
    rows = (
        texts.select("text_id", "key", "copies")
        .join(placed, "text_id")
        .join(docs.groupBy("key").agg(F.first("text").alias("text")), "key")
        .select("text_id", "copies", "buckets", "text", F.explode("places").alias("place"))
        .withColumn("tiles", tiles)
        .withColumn("tile", F.pmod(F.xxhash64("text_id"), F.col("tiles")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select(
            "text_id",
            "copies",
            "buckets",
            "text",
            "tile",
            F.col("place.bucket").alias("bucket"),
            F.least("tile", "other").alias("low"),
            F.greatest("tile", "other").alias("high"),
            "tiles",
        )
        # Full tiles are handled on their own, small buckets together.
        .withColumn("bin", F.xxhash64("bucket", "low", "high"))
        .withColumn("bin", F.when(F.col("tiles") > 1, F.col("bin")).otherwise(F.pmod("bin", F.lit(n_bins))))
    )

    def compare(table: pa.Table) -> pa.Table:
        free_worker()
        table = table.sort_by([(c, "ascending") for c in ("bucket", "low", "high", "text_id")])
        ids = table["text_id"].to_pylist()
        bucket, low, high, tile, copies = (
            table[c].to_numpy() for c in ("bucket", "low", "high", "tile", "copies")
        )
        place = np.stack([bucket, low, high])
        cuts = np.flatnonzero((place[:, 1:] != place[:, :-1]).any(0)) + 1
        out: tuple[list, list, list] = ([], [], [])
        for a, b in zip([0, *cuts], [*cuts, len(ids)], strict=True):
            if b - a < 2:
                continue
            rows = np.arange(a, b)
            part = table.slice(a, b - a)
            similar = similar_sets([word_ngrams(t, words) for t in part["text"].to_pylist()], threshold)
            if low[a] != high[a]:
                similar &= tile[rows][:, None] != tile[rows]
            linked = np.flatnonzero(similar.any(1))
            if not len(linked):
                continue
            similar = similar[np.ix_(linked, linked)]
            earlier = [np.array([x for x in part["buckets"][int(i)].as_py() if x < bucket[a]], np.int64) for i in linked]
            fresh = similar & (shared_counts(earlier) == 0)
            links = fresh @ copies[rows][linked]
            for i, first, n in zip(linked, connected(similar), links, strict=True):
                out[0].append(ids[rows[i]])
                out[1].append(ids[rows[linked[first]]])
                out[2].append(int(n))
        return pa.table(
            {"text_id": pa.array(out[0], pa.binary()), "other": pa.array(out[1], pa.binary()), "links": pa.array(out[2], pa.int64())}
        )

    return rows.groupBy("bin").applyInArrow(compare, "text_id binary, other binary, links long")


def connected_components(edges: DataFrame) -> DataFrame:
    """For each node of ``edges`` (a, b): node and root, the smallest node connected to it.

    Each round gives every node the smallest label around it and then
    that label's own label, so chains shorten by more than half.
    """
    both = materialize(edges.union(edges.select("b", "a")).distinct())
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("root"))
    state = None
    while True:
        labels = materialize(labels)
        # The labels only ever fall, so an equal checksum means that none has changed.
        now = labels.agg(F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()[0]
        if now == state:
            return labels
        state = now
        around = both.join(labels, both.b == labels.node).select(F.col("a").alias("node"), "root").union(labels)
        lowest = around.groupBy("node").agg(F.min("root").alias("root"))
        beyond = labels.select(F.col("node").alias("root"), F.col("root").alias("next"))
        labels = lowest.join(beyond, "root").select("node", F.least("root", "next").alias("root"))


def similar_documents(docs: DataFrame, *, words: int = 5, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """Groups documents whose sets of word n-grams are similar.

    Returns per row of ``docs``: doc_id; class_id, the smallest doc_id
    among all documents connected to it by links; n_links, the number of
    other documents with a Jaccard similarity of at least ``threshold``.
    Every pair at the threshold is found with a probability of ``recall``,
    closer ones more surely.  Null and empty texts have no links.
    """
    runs = runs_needed(threshold, recall)
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = docs.select("doc_id", text.alias("text")).withColumn("key", F.xxhash64("doc_id", "text"))
    sketches = materialize(_sketches(docs, words, runs))
    texts = materialize(
        sketches.where(F.col("text_id").isNotNull())
        .groupBy("text_id")
        .agg(
            F.count("*").alias("copies"),
            F.min("key").alias("key"),
            F.min("doc_id").alias("doc_id"),
            F.first("grams").alias("grams"),
            F.first("tokens").alias("tokens"),
        )
    )
    links = materialize(_links(docs, texts, _buckets(texts, runs), words, threshold))
    roots = connected_components(links.where("text_id <> other").select(F.col("text_id").alias("a"), F.col("other").alias("b")))
    counted = links.groupBy("text_id").agg(F.sum("links").alias("links"))
    grouped = (
        texts.select("text_id", "copies", "doc_id")
        .join(roots.withColumnRenamed("node", "text_id"), "text_id", "left")
        .join(counted, "text_id", "left")
        .withColumn("root", F.coalesce("root", "text_id"))
    )
    classes = grouped.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    # Stored, so that Spark can split the join where one text has very many copies.
    found = materialize(
        grouped.join(classes, "root").select(
            "text_id", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
        )
    )
    return sketches.join(found, "text_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate class of every document, and its number of links."""
    return similar_documents(read_table(spark, tables, "documents"))
