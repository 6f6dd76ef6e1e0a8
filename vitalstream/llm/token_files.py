"""Token ids of a corpus in Parquet files that can be read in part.

Documents lie in ascending order of their id, each with its ids as a list
column and its place in the stream of all tokens.  Ids are dictionary
encoded, the other columns as deltas; row groups and pages are small
enough, and indexed, for a reader to fetch some documents or only their
metadata.
"""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalstream.llm.texts import WordMemory, id_lists, kept_in_worker
from vitalstream.session import scratch_path
from vitalstream.sources.tables import read_table

WRITE_OPTIONS = {
    "parquet.writer.version": "v2",  # delta encoding wherever a dictionary doesn't pay
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "compression": "zstd",
}

# Lower-cases A-Z and makes spaces of line feeds; the tokenizer would do both itself.
# Texts that may spell a control token stay as they are, since its capitals count.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else 32 if b == 10 else b for b in range(256))
# Marks that the tokenizer splits from the letters before them, whatever the letters are.
_MARKS = string.punctuation.replace("'", "")
# Texts encoded at once.
_TEXTS = 1000


class WordEncoder:
    """Encodes texts with a tokenizer that lower-cases and never joins what white space separates.

    Ids of words seen before are remembered.  New words of letters only
    are encoded many at a time: each ends in the one token that carries
    the end-of-word mark, which is where their ids are told apart.
    """

    REMEMBERED = 300_000

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.memory = WordMemory(self.REMEMBERED)

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, words: set[str]) -> None:
        known, plain, ending = self.memory.recent, set(), []
        known[""] = b""
        for word in words - {""}:
            if word.isalpha():
                plain.add(word)
                continue
            head = word.rstrip(_MARKS)
            if head.isalpha():
                tail = word[len(head) :]
                ending.append((word, head, tail))
                plain.add(head)
                if tail not in known:
                    known[tail] = self._encode(tail).tobytes()
            else:
                known[word] = self._encode(word).tobytes()
        new = [word for word in plain if word not in known]
        for at in range(0, len(new), 1000):
            some = new[at : at + 1000]
            ids = self._encode(" ".join(some))
            ends = [0, *(4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()]
            if len(ends) == len(some) + 1:
                joined = ids.tobytes()
                pieces = [joined[a:b] for a, b in pairwise(ends)]
            else:  # a letter that the tokenizer takes apart
                pieces = [self._encode(word).tobytes() for word in some]
            known.update(zip(some, pieces, strict=True))
        known.update((word, known[head] + known[tail]) for word, head, tail in ending)

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        """Per text the list of its ids.

        A word is looked up once for all the texts; Arrow then lays the
        ids of the words side by side.
        """
        folded = [(text if b"<|" in text else text.translate(_FOLD)).decode(errors="replace") for text in texts]
        split = pc.split_pattern(pa.array(folded, pa.large_string()), " ")
        words = split.values.dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(self.memory.missing([distinct]))
        ids = id_lists([self.memory.recent[word] for word in distinct]).take(words.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(split.offsets), ids.values)


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, *, end_id: int) -> None:
    """Encodes every whole text and writes the ids to ``path``, ``end_id`` after each document.

    Stored columns: doc_id; part, the number of the file in doc_id order;
    start_in_part, the ids before the document in its file; n_tokens; ids.
    A null text counts as an empty one, of which only ``end_id`` remains.
    Repeated ids stay apart and lie side by side.
    """
    id_field = docs.schema["doc_id"].dataType.simpleString()
    version = xxhash.xxh3_128_hexdigest(tokenizer_json)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_in_worker("word encoder", version, lambda: WordEncoder(tokenizer_json))
        start = 0
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS):
                some = batch.slice(at, _TEXTS)
                ids = encoder.encode(some.column(2).to_pylist())
                ends = ids.offsets.to_numpy()
                offsets = ends + np.arange(len(ends), dtype=np.int32)
                values = pa.array(np.insert(ids.values.to_numpy(), ends[1:], end_id))
                yield pa.RecordBatch.from_arrays(
                    [
                        some.column(0),
                        some.column(1),
                        pa.array(start + offsets[:-1].astype(np.int64)),
                        pa.array(np.diff(offsets).astype(np.int64)),
                        pa.ListArray.from_arrays(pa.array(offsets), values),
                    ],
                    names=["doc_id", "part", "start_in_part", "n_tokens", "ids"],
                )
                start += int(offsets[-1])

    text = F.coalesce("text", F.lit("")).cast("binary")
    # The hash splits the rows of an id, or of none, that many documents share.
    keyed = docs.select("doc_id", text.alias("text")).withColumn("hash", F.xxhash64("text"))
    ordered = keyed.repartitionByRange("doc_id", "hash").sortWithinPartitions("doc_id", "hash", "text")
    rows = ordered.select("doc_id", F.spark_partition_id().alias("part"), "text").mapInArrow(
        encode, f"doc_id {id_field}, part int, start_in_part long, n_tokens long, ids array<int>"
    )
    rows.write.options(**WRITE_OPTIONS).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Stored documents with ``start``, the ids of all documents before them.

    Without the column ids only the small metadata columns are read.
    """
    stored = spark.read.parquet(path)
    files = stored.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    # One row per file, so that its running sum is small at any size of the corpus.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("part_start"))
    return stored.join(F.broadcast(starts), "part").select(
        "doc_id", (F.col("part_start") + F.col("start_in_part")).alias("start"), "n_tokens", "ids"
    )


def token_digests(tokens: DataFrame) -> DataFrame:
    """Per document: doc_id, start, n_tokens and ids_crc32, a checksum of its ids as 32-bit integers."""
    id_field = tokens.schema["doc_id"].dataType.simpleString()

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(2)
            values = np.ascontiguousarray(ids.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False))
            offsets = ids.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.diff(offsets).astype(np.int64)), pa.array(sums, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return tokens.select("doc_id", "start", "ids").mapInArrow(
        digest, f"doc_id {id_field}, start long, n_tokens long, ids_crc32 long"
    )


def token_stream(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes all documents' token ids to the session's shared folder and digests what was stored.

    The tokenizer's file is read where the job starts and travels with
    the tasks; its folder defaults to the environment's TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer_json = file.read()
    path = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, tables, "documents"), path, tokenizer_json, end_id=1)
    return token_digests(read_token_files(spark, path))
