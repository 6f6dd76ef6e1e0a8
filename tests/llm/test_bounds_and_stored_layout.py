"""Long texts, repeated rows, the layout of token files and held-out accuracy.  All rows but the stored tables' are made up."""

import glob
import os
import re
import time

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from vitalstream.llm import license_scan, nearest_vectors, token_files, toxicity
from vitalstream.session import scratch_path

SOURCE = "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
BINARY = (
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
    "disclaimer in the documentation and/or other materials provided with the distribution."
)
ADVERTISING = (
    "All advertising materials mentioning features or use of this software must display the following acknowledgement: "
    "This product includes software developed by the organization."
)
NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)


@pytest.mark.parametrize(
    ("clauses", "label"),
    [((SOURCE, BINARY), "bsd-2-clause"), ((SOURCE, BINARY, NAMES), "bsd-3-clause"), ((SOURCE, BINARY, ADVERTISING, NAMES), "bsd-4-clause")],
)
def test_clauses_of_a_longer_licence_are_not_another_one(clauses, label):
    text = "\n".join(f"{n}. {clause}" for n, clause in enumerate(clauses, 1))
    found = license_scan.Scanner(license_scan.signature_rules()).scan(license_scan.text_words(text.encode()))
    assert {d.label for d in found} == {label}


def test_time_grows_with_the_number_of_statements_only():
    scanner = license_scan.Scanner(license_scan.signature_rules())

    def seconds(n):
        words = b"released under the mit license and ".split() * n
        start = time.perf_counter()
        found = scanner.scan(words)
        assert sum(d.priority == 100 for d in found) == n and found[-1].first == 6 * n - 5
        return time.perf_counter() - start

    assert seconds(40_000) < 20 * max(seconds(4_000), 0.05)


def test_base_phrases_stand_where_a_plain_search_finds_them(spark, sf0001):
    phrases = {tuple(phrase.split()): label for phrase, (label, _) in license_scan.BASE_PHRASES.items()}
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    for r in license_scan.license_statements(spark, sf0001).collect():
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        hits = [(i, label) for i in range(len(words)) for p, label in phrases.items() if tuple(words[i : i + len(p)]) == p]
        starts = [i for i, _ in hits]
        assert (r.n_words, r.n_base) == (len(words), len(hits))
        assert (r.first_word, r.last_word) == (min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in hits}))


def test_repeated_rows_are_one_query_and_several_candidates(spark):
    rows = [(0, [1, 0]), (0, [1, 0]), (1, [5, 0]), (2, [4, 0]), (2, [4, 0]), (3, [3, 0])]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = nearest_vectors.nearest_by_product(frame, F.col("vec_id") == 0, k=4).orderBy("rank").collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in found] == [(0, 1, 1, 5), (0, 2, 2, 4), (0, 3, 2, 4), (0, 4, 3, 3)]
    assert nearest_vectors.nearest_by_product(frame.where("vec_id < 0"), F.lit(True), k=4).count() == 0


def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.fixture
def small_partitions(spark):
    """Keeps Spark from joining small partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_documents_without_id_are_shared_among_files(spark, small_partitions):
    rows = [(None, f"text {i} of many") for i in range(400)] + [(i, None) for i in range(40)]
    path = scratch_path(spark, "shared-ids")
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), path, tokenizer_json(), end_id=1)
    stored = token_files.read_token_files(spark, path)
    assert spark.read.parquet(path).where("doc_id IS NULL").select("part").distinct().count() > 2
    placed = sorted((r.start, r.n_tokens, -1 if r.doc_id is None else r.doc_id) for r in stored.collect())
    assert [p[2] for p in placed] == [-1] * 400 + list(range(40))
    assert [p[0] for p in placed] == [0, *np.cumsum([p[1] for p in placed])[:-1]]


def test_token_files_can_be_read_in_part(spark):
    rows = [(i, "some words that come again " * 40) for i in range(9000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    path = scratch_path(spark, "token-layout")
    token_files.write_token_files(docs, path, tokenizer_json(), end_id=1)
    for name in glob.glob(f"{path.removeprefix('file:')}/*.parquet"):
        group = pq.ParquetFile(name).metadata.row_group(0)
        columns = {group.column(i).path_in_schema.split(".")[0]: group.column(i) for i in range(group.num_columns)}
        assert "RLE_DICTIONARY" in columns["ids"].encodings
        assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings
        assert columns["ids"].has_offset_index and columns["doc_id"].has_column_index
    metadata = token_files.read_token_files(spark, path).where("doc_id = 7").select("doc_id", "start", "n_tokens")
    plan = metadata._jdf.queryExecution().executedPlan().toString()
    assert "ids" not in plan and "EqualTo(doc_id,7)" in plan
    assert metadata.count() == 1


def test_toxicity_of_held_out_documents(spark, data_root):
    base = os.path.join(data_root, "sf0.1")  # smaller tables hold out a handful of toxic documents
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{base}/labels.parquet").collect()}
    rows = toxicity.toxicity_scores(spark, base).collect()
    assert len(rows) == spark.read.parquet(f"{base}/documents.parquet").count()
    held = [(r.predicted, labels[r.doc_id]) for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    toxic = [p for p, label in held if label]
    assert toxic and np.mean(toxic) > 0.85 and np.mean([p == label for p, label in held]) > 0.97
