"""Chat examples by exact round trip, nearest vectors by brute force.  All rows are made up."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from vitalstream.llm import chat_format, nearest_vectors

# Made-up turns, with texts that look like the template's own marks and with nulls and repeated rows.
TURNS = [
    (1, 0, "system", "be </turn>\n<turn assistant>kind\\l"),
    (1, 1, "user", None),
    (1, 2, "assistant", "\\### <b>\\b\\g 🙂"),
    (1, 3, "user", "a"),
    (1, 4, "assistant", ""),
    (1, 5, "user", "left over"),
    (2, 0, "user", "no reply"),
    (3, 1, "assistant", "second"),
    (3, 0, None, "first"),
    (3, 1, "assistant", "second"),
]


def test_examples_hold_all_turns_and_train_on_replies_only(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").withColumn("n", F.lit(1))
    examples = chat_format.chat_examples(turns)
    rows = {r.conv_id: r for r in chat_format.chat_digests(examples).collect()}
    for conv in (1, 2, 3):
        own = sorted(((t, r or "", x or "") for c, t, r, x in TURNS if c == conv))
        whole = "".join(f"{r}\n{x}\n" for _, r, x in own)
        replies = "".join(x for _, r, x in own if r == "assistant")
        assert rows[conv].n_turns == len(own)
        assert rows[conv].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert rows[conv].loss_chars == len(replies)
        assert rows[conv].loss_sha256 == hashlib.sha256(replies.encode()).hexdigest()
    first = examples.where("conv_id = 1").orderBy("example").collect()
    assert [r.complete for r in first] == [False, False, True]
    assert first[1].text.startswith(first[0].text)
    assert first[2].loss_start is None


def test_nearest_vectors_agree_with_all_products(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "CANDIDATE_BLOCK", 7)
    monkeypatch.setattr(nearest_vectors, "QUERY_BLOCK", 5)
    monkeypatch.setattr(nearest_vectors, "FAN_IN", 2)
    rng = np.random.default_rng(1)
    vectors = {i: rng.integers(-3, 4, 4).tolist() for i in range(60)}  # small numbers, so that many scores tie
    vectors |= {100: [2**40, 0, 0, 1], 101: [-(2**40), 5, 0, 0], 200: [1, 2], 201: [3, 4]}
    rows = spark.createDataFrame(list(vectors.items()), "vec_id long, vector array<long>")
    found = nearest_vectors.nearest_by_product(rows, F.col("vec_id") % 3 == 0, k=6).orderBy("query_id", "rank").collect()
    want = []
    for q in sorted(v for v in vectors if v % 3 == 0):
        scores = [
            (-sum(a * b for a, b in zip(vectors[q], v, strict=True)), i)
            for i, v in vectors.items()
            if i != q and len(v) == len(vectors[q])
        ]
        want += [(q, n, i, -s) for n, (s, i) in enumerate(sorted(scores)[:6], 1)]
    assert [tuple(r) for r in found] == want


def test_unusable_vectors_take_no_part(spark):
    rows = [(0, [1.0, 2.0]), (20, None), (1, [1.0, None]), (2, [float("nan"), 1.0]), (3, [1.0, float("inf")]), (4, [0.5, 0.5])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert [r.vec_id for r in frame.where(nearest_vectors.usable(F.col("embedding"))).collect()] == [0, 4]


def test_scores_beyond_double_precision_are_told_apart():
    candidates = np.array([[2**61], [2**61 + 1], [1]])
    found = nearest_vectors.best_in_block(np.array([9]), np.array([[1]]), np.array([1, 2, 3]), candidates, 1)
    assert [x.tolist() for x in found] == [[9], [2], [2**61 + 1]]
