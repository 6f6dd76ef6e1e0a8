"""Operators on texts against brute force, the tokenizer libraries and held-out labels.  All rows are made up."""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

from vitalstream.llm import (
    decontamination,
    license_scan,
    piece_encoding,
    quality_ranking,
    repeated_windows,
    similarity_join,
    token_files,
    toxicity,
)
from vitalstream.session import scratch_path

SYLLABLES = "ba co di fu ge ha ki lo mu ne po ra si tu ve".split()


def sentence(rng, n):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n))


def frame(spark, texts):
    """Texts with ids, and further columns named like those of the results."""
    rows = [(i, text, 0.5, "x", 1) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score double, ids string, shard int")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base = [sentence(rng, rng.randint(40, 120)) for _ in range(30)]
    near = [" ".join(w if i != 20 else "changed" for i, w in enumerate(t.split())) for t in base[:10]]
    shared = sentence(rng, 60)
    joined = [f"{a}\n{shared} {b}" for a, b in zip(base[10:14], base[14:18], strict=True)]
    odd = [None, "", " \t\n ", "one", "one two", "a  b   c ", "É日本🙂 <s> </s>\n\nx", "na " * 3000, "x" * 20_000]
    return [*base, *near, *joined, base[0], base[0], *odd, None, ""]


def test_similar_documents_agree_with_all_pairs(spark, texts):
    grams = [set(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if (w := (t or "").split()) else set() for t in texts]
    linked = {
        i: [j for j, b in enumerate(grams) if i != j and a and b and len(a & b) / len(a | b) >= 0.8]
        for i, a in enumerate(grams)
    }
    group = list(range(len(texts)))
    for _ in texts:
        group = [min([group[i], *(group[j] for j in linked[i])]) for i in range(len(texts))]
    found = {r.doc_id: (r.class_id, r.n_links) for r in similarity_join.similar_documents(frame(spark, texts)).collect()}
    assert found == {i: (group[i], len(linked[i])) for i in range(len(texts))}


def test_large_buckets_are_split_and_tiled_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "SMALL_BUCKET", 5)
    monkeypatch.setattr(similarity_join, "TILE_TEXTS", 8)
    words = sentence(random.Random(4), 100).split()
    copies = [" ".join(words[:i] + ["new"] + words[i + 1 :]) for i in range(3, 43)]
    found = similarity_join.similar_documents(frame(spark, copies), recall=0.999999).collect()
    assert {(r.class_id, r.n_links) for r in found} == {(0, 39)}


def test_repeated_windows_agree_with_counting_them(spark, texts):
    window = 12
    words = [(t or "").split() for t in texts]
    counts = collections.Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    rows = repeated_windows.remove_repeated_windows(frame(spark, texts), window=window).collect()
    assert len(rows) == len(texts)
    for r in rows:
        w = words[r.row.doc_id]
        gone = {
            k for i in range(len(w) - window + 1) if counts[tuple(w[i : i + window])] > 1 for k in range(i, i + window)
        }
        assert {k for x in r.removed for k in range(x.first, x.end)} == gone
        assert (r.kept_text or "").split() == [x for k, x in enumerate(w) if k not in gone]
        assert r.row.text == texts[r.row.doc_id]


def test_pieces_agree_with_the_library_and_decode_to_the_text(spark, texts):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = piece_encoding.encode_and_decode(frame(spark, texts), piece_encoding.Vocabulary.load(path)).collect()
    for r in rows:
        assert r.ids == library.encode(texts[r.doc_id] or "")
        assert r.text == (texts[r.doc_id] or "")


def test_token_files_agree_with_the_tokenizer(spark, texts):
    from tokenizers import Tokenizer

    # Made up for the test: control tokens, letters followed by marks, and a combining accent.
    odd = ["<|ENDOFTEXT|> A", "a<|endoftext|>b C", "don't!!! it's. A'S ab_c x__", "e\u0301!,\r\nZ\tq 12.5%"]
    texts = [*texts, *odd]

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        content = file.read()
    path = scratch_path(spark, "tokens-test")
    token_files.write_token_files(frame(spark, texts), path, content, end_id=1)
    tokenizer, start = Tokenizer.from_str(content), 0
    stored = token_files.read_token_files(spark, path)
    ids = {r.doc_id: r.ids for r in stored.collect()}
    for r in token_files.token_digests(stored).orderBy("doc_id").collect():
        want = [*tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 1]
        assert ids[r.doc_id] == want
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(want), zlib.crc32(np.array(want, "<u4").tobytes()))
        start += len(want)


def test_edited_passages_are_found_and_others_are_not(spark, texts):
    rng = random.Random(8)
    passages = [sentence(rng, 30) for _ in range(4)]
    edited = passages[1][:40] + "XY" + passages[1][43:90] + passages[1][92:]
    docs = [f"{texts[2]} {passages[0].upper()} {texts[3]}", edited, passages[2][:60], *texts]
    benchmark = spark.createDataFrame(
        [*enumerate(passages), (8, None), (9, "short"), (0, passages[0])], "item_id long, text string"
    )
    found = {(r.doc_id, r.item_id) for r in decontamination.find_passages(frame(spark, docs), benchmark).collect()}
    assert found == {(0, 0), (1, 1)}


def test_short_passages_are_found_verbatim_at_word_borders(spark):
    docs = ["So: what is\tAIR? Well", "somewhat is air?", "what is ait?", "请问水的沸点是多少？谢谢", "a cat", "concat", None, ""]
    items = [(0, "What is air?"), (1, "水的沸点是多少"), (2, "cat\n"), (3, " "), (4, ""), (5, None)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_passages(frame(spark, docs), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.edits, r.start, r.end) for r in found} == {(0, 0, 0, 4, 16), (3, 1, 0, 6, 27), (4, 2, 0, 2, 5)}


def test_banded_distance_is_the_edit_distance_to_the_best_stretch():
    rng = random.Random(2)
    for _ in range(60):
        a, b = ("".join(rng.choices("ab", k=rng.randint(1, 12))) for _ in range(2))
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            before, row = row, [i]
            row += [0] * len(b)
            for j, y in enumerate(b, 1):
                row[j] = min(before[j - 1] + (x != y), before[j] + 1, row[j - 1] + 1)
        whole = decontamination.banded_distances(a.encode(), b.encode(), np.array([-len(a)]), len(a) + len(b) + 1, len(a))
        assert whole[0][0] == min(row)


def test_licence_places_labels_and_containment(spark):
    docs = [
        "Licensed under the MIT License, under-the MIT (license)",
        "Apache License, Version 2.0 and CC BY-NC 4.0",
        "This work is licensed under the GNU General Public License, version 3.",
        "Wir fahren mit dem Bus.",
        None,
    ]
    rows = {r.doc_id: r for r in license_scan.scan_licenses(frame(spark, docs)).collect()}
    assert (rows[0].n_base, rows[0].first_word, rows[0].last_word, rows[0].labels) == (2, 1, 5, "mit")
    assert (rows[1].base_labels, rows[1].n_base) == ("apache-2,cc-by-nc", 2)
    assert (rows[2].base_labels, rows[2].labels, rows[2].first_word) == ("", "gpl-3", None)
    assert (rows[3].labels, rows[3].score) == ("", 0.0)
    assert (rows[4].n_words, rows[4].n_base) == (0, 0)


def example(nodes, rng):
    """A random text that a parsed pattern matches."""
    out = ""
    for kind, value in nodes:
        match str(kind):
            case "LITERAL":
                out += chr(value)
            case "ANY":
                out += "x"
            case "IN":
                first, what = rng.choice(value)
                out += {"LITERAL": lambda: chr(what), "RANGE": lambda: chr(rng.randint(*what)), "CATEGORY": lambda: "0"}[str(first)]()
            case "MAX_REPEAT" | "MIN_REPEAT":
                low, high, inner = value
                out += "".join(example(inner, rng) for _ in range(rng.randint(low, min(high, low + 1))))
            case "SUBPATTERN":
                out += example(value[-1], rng)
            case "BRANCH":
                out += example(rng.choice(value[1]), rng)
            case "ASSERT" | "ASSERT_NOT":
                pass
            case _:
                raise ValueError(kind)
    return out


def test_every_text_that_a_licence_rule_matches_is_tried():
    rng = random.Random(9)
    for rule in license_scan.signature_rules():
        parsed = re._parser.parse(rule.pattern.pattern.decode())
        for text in {example(parsed, rng) for _ in range(200)}:
            if rule.pattern.search(f" {text} ".encode()):
                assert not rule.keywords.isdisjoint(text.encode().split()), (rule.label, text)
        assert rule.pattern.search(f" {text} ".encode()), (rule.label, text)


HEADER = (
    "This program is distributed under the terms of the {0} as published by the Free Software Foundation, either "
    "version 3 of the License, or (at your option) any later version. You should have received a copy of the {0}."
)


@pytest.mark.parametrize(
    ("text", "label"),
    [
        ("licensed under the FreeBSD license", "bsd-2-clause"),
        ("licensed under the General Public License version 2", "gpl-2"),
        ("released under the Common Development and Distribution License", "cddl-1"),
        ("the zero clause BSD license", "0bsd"),
        ("subject to the Open Software License 3.0", "osl-3"),
        ("licensed under the Open Font License", "ofl-1.1"),
        ("distributed under GPLv1", "gpl-1"),
        ("distributed under the BSD license", "bsd"),
        ("distributed under the 3-clause BSD license", "bsd-3-clause"),
        ("licensed under the GPL", "gpl"),
        ("licensed under the GPL version 2", "gpl-2"),
        ("licensed under the LGPL", "lgpl"),
        ("released under the terms of the GNU Affero General Public License.", "agpl"),
        (HEADER.format("GNU General Public License"), "gpl-3"),
        (HEADER.format("GNU Lesser General Public License"), "lgpl-3"),
        (HEADER.format("GNU Affero General Public License"), "agpl-3"),
    ],
)
def test_licence_wordings(text, label):
    scanner = license_scan.Scanner(license_scan.signature_rules())
    assert {d.label for d in scanner.scan(license_scan.text_words(text.encode()))} == {label}


def test_quality_of_held_out_documents(spark, sf001):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    rows = [r for r in quality_ranking.quality_scores(spark, sf001).collect() if r.held_out and r.doc_id in labels]
    assert np.mean([r.predicted == labels[r.doc_id] for r in rows]) > 0.97


def test_without_both_classes_nothing_is_rejected_or_toxic(spark, texts):
    docs = frame(spark, texts)
    labels = spark.createDataFrame([(0, 1, 0), (1, 1, 0), (2, None, None)], "doc_id long, quality int, toxic int")
    scored = quality_ranking.score_quality(docs, quality_ranking.fit_quality(docs, labels)).collect()
    assert {r.predicted for r in scored} == {1}
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()
    assert {r.predicted for r in scored} == {0}
    assert len(scored) == len(texts)


def test_swapping_identities_lowers_the_score_of_neutral_mentions(spark):
    rng = random.Random(5)
    # Made up: varied insults that all mention one group, and harmless texts that mention none.
    insults = ["vermin", "scum", "filth", "trash"]
    rows = [(i, f"{sentence(rng, 20)} muslims {insults[i % 4]} {sentence(rng, 9)}", 1) for i in range(60)]
    rows += [(i, sentence(rng, 30), 0) for i in range(60, 180)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    neutral = frame(spark, ["many muslims live here", "such filth"])

    def scores(penalty):
        model = toxicity.fit_toxicity(docs, docs.select("doc_id", "toxic"), swap_penalty=penalty)
        return [r.score for r in toxicity.score_toxicity(neutral, model).orderBy("doc_id").collect()]

    plain, regular = scores(0.0), scores(10.0)
    assert plain[0] > 0.5 > regular[0]
    assert regular[1] > 0.5


def test_empty_tables(spark):
    docs = frame(spark, ["x"]).where("doc_id < 0")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert similarity_join.similar_documents(docs).count() == 0
    assert repeated_windows.remove_repeated_windows(docs).count() == 0
    assert decontamination.find_passages(frame(spark, ["some text"]), benchmark).count() == 0
    assert license_scan.scan_licenses(docs).count() == 0


def test_pipeline_keeps_one_clean_copy(spark, tmp_path):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    rng = random.Random(6)
    passage = sentence(rng, 30)
    good = [sentence(rng, 80) for _ in range(20)]
    junk = [" ".join(w + "***" for w in sentence(rng, 80).split()) for _ in range(10)]
    docs = [*good, *junk, good[0] + " end", f"{sentence(rng, 40)} {passage}"]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(i, t, None, "s", len(t)) for i, t in enumerate(docs)]
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    labels = [(i, int(i < 20), 0) for i in range(30)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in kept) == list(range(20))
    by_id = {r.doc_id: r.decoded_sha256 for r in kept}
    assert by_id[5] == hashlib.sha256(good[5].encode()).hexdigest()


def test_pipeline_keeps_one_row_of_repeated_ones_and_rows_without_id(spark, tmp_path):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    rng = random.Random(7)
    a, b, c, d, passage = (sentence(rng, 80) for _ in range(5))
    # Made up: repeated rows, missing ids, and an id that two different texts share.
    rows = [(1, a), (1, a), (None, b), (None, b), (2, c), (3, c), (3, d), (None, passage), (None, ""), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spark.createDataFrame([(0, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for number, stage in enumerate(
        [corpus_pipeline.keep_one_of_similar, corpus_pipeline.remove_shared_passages, corpus_pipeline.drop_benchmark_leaks]
    ):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
    kept = collections.Counter((r.doc_id, r.text) for r in docs.collect())
    assert kept == {(1, a): 1, (None, b): 1, (2, c): 1, (3, d): 1, (None, ""): 2}


def test_words_that_return_need_no_new_merges(monkeypatch):
    monkeypatch.setattr(piece_encoding.PieceEncoder, "REMEMBERED", 3)
    encoder = piece_encoding.PieceEncoder(piece_encoding.default_vocabulary())
    text = b"several quite ordinary words (with marks)"
    ids = encoder.encode([text])
    for other in (b"one more text of five", b"and yet another one here"):
        encoder.encode([other])
    assert " several".replace(" ", piece_encoding.MARK) not in encoder.memory.recent
    monkeypatch.setattr(encoder, "merge", None)
    assert encoder.encode([text]) == ids
