"""Turns a folder of stored documents into token ids for training a language model.

Stages run in order.  Each takes (session, documents, folder of stored
tables) and returns a DataFrame; all but the last return the columns of
the documents they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstream.llm.decontamination import find_passages
from vitalstream.llm.piece_encoding import default_vocabulary, encode_and_decode
from vitalstream.llm.quality_ranking import fit_quality, good_quality, held_out
from vitalstream.llm.repeated_windows import remove_repeated_windows
from vitalstream.llm.similarity_join import similar_documents
from vitalstream.session import materialize, scratch_path
from vitalstream.sources.tables import read_table


def with_row_key(docs: DataFrame) -> DataFrame:
    """The documents with a key that tells rows apart unless both id and text are equal.

    Keys are in the order of doc_id, with null ones last.
    """
    no_id = F.col("doc_id").isNull().alias("no_id")
    return docs.withColumn("row_key", F.struct(no_id, "doc_id", F.xxhash64("text").alias("text_hash")))


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents that the quality model, learnt from the stored labels, rejects."""
    model = fit_quality(docs, read_table(spark, tables, "labels").where(~held_out()))
    return docs.where(good_quality(F.col("text"), model))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps of each group of near-duplicates one row, of the smallest doc_id.

    Documents without words are no duplicates of each other, and all stay.
    """
    keyed = with_row_key(docs)
    similar = similar_documents(keyed.select(F.col("row_key").alias("doc_id"), "text")).where("n_links > 0")
    linked = materialize(
        similar.groupBy(F.col("doc_id").alias("row_key")).agg(
            F.first(F.col("doc_id") == F.col("class_id")).alias("is_first"), F.count("*").alias("copies")
        )
    )
    single = keyed.join(linked.where("not is_first or copies > 1"), "row_key", "left_anti")
    # Rows that are repeated as they are share a key, so one of them is taken.
    repeated = keyed.join(linked.where("is_first and copies > 1"), "row_key", "left_semi").dropDuplicates(["row_key"])
    return single.unionByName(repeated).select(docs.columns)


def remove_shared_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cuts long passages that occur more than once out of the texts; every document stays."""
    cleaned = remove_repeated_windows(docs)
    changed = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return cleaned.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents that hold a passage of the stored benchmark."""
    keyed = with_row_key(docs)
    by_key = keyed.select(F.col("row_key").alias("doc_id"), "text")
    leaks = find_passages(by_key, read_table(spark, tables, "benchmark")).select(F.col("doc_id").alias("row_key"))
    return keyed.join(leaks.distinct(), "row_key", "left_anti").select(docs.columns)


def to_piece_ids(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Encodes the texts as SentencePiece ids, with a digest of what they decode to."""
    return encode_and_decode(docs, default_vocabulary()).select("doc_id", "ids", F.sha2("text", 256).alias("decoded_sha256"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("substring dedup", remove_shared_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding and decoding", to_piece_ids),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Applies all stages to the stored documents, each result being stored before the next stage reads it."""
    docs = read_table(spark, tables, "documents")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
