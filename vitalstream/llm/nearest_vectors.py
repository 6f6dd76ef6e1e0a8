"""Exact nearest vectors by inner product, as tiled matrix products.

Queries and candidates are packed into blocks.  Every pair of a query
block and a candidate block is one matrix product in one task, which
keeps only the best candidates of each query; lists of the same query are
then merged level by level.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalstream.sources.tables import read_table

QUERY_BLOCK, CANDIDATE_BLOCK = 4096, 8192
# Lists of a query merged at once.
FAN_IN = 32
_LOWEST = np.iinfo(np.int64).min


def usable(vector: Column) -> Column:
    """Vectors without null or non-finite components."""
    return vector.isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )


def inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact integer products, by floating point where it is exact; held within 64 bits."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(candidates).max(initial=0)) * queries.shape[1]
    if largest < 2**53:
        kind = np.float32 if largest < 2**24 else np.float64
        return (queries.astype(kind) @ candidates.astype(kind).T).astype(np.int64)
    exact = queries.astype(object) @ candidates.astype(object).T
    return np.clip(exact, _LOWEST + 1, np.iinfo(np.int64).max).astype(np.int64)


def best_in_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` best candidates but itself, as query ids, candidate ids and scores.

    Of equal scores the smaller ids count as better.
    """
    order = np.argsort(ids, kind="stable")
    ids, candidates = ids[order], candidates[order]
    n = len(ids)
    out = []
    for at in range(0, len(query_ids), 256):
        some = query_ids[at : at + 256]
        scores = inner_products(queries[at : at + 256], candidates)
        own = some[:, None] == ids
        if np.abs(scores).max(initial=0) < 2**62 // max(1, n):
            # Score and place in one number, so that ties are decided by the smaller id.
            keys = scores * n + np.arange(n - 1, -1, -1)
            keys[own] = _LOWEST
            best = np.argpartition(keys, n - k, axis=1)[:, n - k :] if n > k else np.tile(np.arange(n), (len(some), 1))
        else:
            best = np.array([np.lexsort((ids, -row, same))[:k] for row, same in zip(scores, own, strict=True)])
        rows = np.arange(len(some))[:, None]
        valid = ~own[rows, best]
        out.append((np.broadcast_to(some[:, None], best.shape)[valid], ids[best][valid], scores[rows, best][valid]))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def _blocks(rows: DataFrame, count: int, is_query: bool) -> DataFrame:
    """Packs vectors of one length into blocks of rows, dealt by a hash of the id."""

    def pack(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        ids = table["vec_id"].to_numpy()
        values = table["vector"].combine_chunks().flatten().to_numpy()
        low, high = values.min(initial=0), values.max(initial=0)
        kind = next(t for t in ("<i1", "<i2", "<i4", "<i8") if np.iinfo(t).min <= low and high <= np.iinfo(t).max)
        return pa.table(
            {
                "width": pa.array([key[0].as_py()], pa.int32()),
                "block": pa.array([key[1].as_py()], pa.int32()),
                "is_query": [is_query],
                "kind": [kind],
                "ids": [ids.astype("<i8").tobytes()],
                "vectors": [values.astype(kind).tobytes()],
            }
        )

    dealt = rows.withColumns(
        {"width": F.size("vector"), "block": F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")}
    )
    schema = "width int, block int, is_query boolean, kind string, ids binary, vectors binary"
    return dealt.groupBy("width", "block").applyInArrow(pack, schema)


def _best(lists: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_by_product(vectors: DataFrame, is_query: Column, *, k: int) -> DataFrame:
    """The ``k`` candidates of highest inner product for every query.

    ``vectors`` has vec_id and vector, an array of integers; rows for
    which ``is_query`` holds are queries, and all rows are candidates of
    every query but themselves.  Only vectors of equal length are
    compared.  Returns query_id, rank (from 1), vec_id, score; of equal
    scores the smaller vec_id ranks first.

    Rows that repeat a vec_id are candidates of their own, but one query:
    the one with the smallest vector.
    """
    vectors = vectors.select("vec_id", "vector", F.coalesce(is_query, F.lit(False)).alias("is_query"))
    counts = vectors.agg(F.count("*").alias("n"), F.count_if("is_query").alias("queries")).first()
    n_tiles = max(1, math.ceil(counts.queries / QUERY_BLOCK))
    n_shards = max(1, math.ceil(counts.n / CANDIDATE_BLOCK))
    queries = vectors.where("is_query").groupBy("vec_id", F.size("vector").alias("width")).agg(F.min("vector").alias("vector"))
    tiles = _blocks(queries.select("vec_id", "vector"), n_tiles, True)
    shards = _blocks(vectors, n_shards, False)
    # Every query block meets every candidate block: each side goes once to each block of the other.
    all_shards, all_tiles = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (n_shards, n_tiles))
    pairs = tiles.withColumnRenamed("block", "tile").withColumn("shard", all_shards).unionByName(
        shards.withColumnRenamed("block", "shard").withColumn("tile", all_tiles)
    )

    def multiply(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        width, _, shard = (x.as_py() for x in key)
        sides = {}
        for r in table.select(["is_query", "kind", "ids", "vectors"]).to_pylist():
            ids = np.frombuffer(r["ids"], "<i8")
            sides[r["is_query"]] = ids, np.frombuffer(r["vectors"], r["kind"]).reshape(len(ids), width)
        found = best_in_block(*sides[True], *sides[False], k) if len(sides) == 2 else [np.array([], np.int64)] * 3
        return pa.table(
            {
                "query_id": pa.array(found[0], pa.int64()),
                "part": pa.array(np.full(len(found[0]), shard), pa.int32()),
                "vec_id": pa.array(found[1], pa.int64()),
                "score": pa.array(found[2], pa.int64()),
            }
        )

    lists = pairs.groupBy("width", "tile", "shard").applyInArrow(
        multiply, "query_id long, part int, vec_id long, score long"
    )
    while n_shards > FAN_IN:
        n_shards = math.ceil(n_shards / FAN_IN)
        lists = lists.withColumn("part", (F.col("part") / FAN_IN).cast("int"))
        lists = _best(lists, ["query_id", "part"], k).drop("rank")
    return _best(lists, ["query_id"], k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, over components in steps of 1/64."""
    stored = read_table(spark, tables, "embeddings").where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    vectors = stored.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("long")).alias("vector"),
    )
    return nearest_by_product(vectors, F.col("vec_id") % 20 == 0, k=20)
