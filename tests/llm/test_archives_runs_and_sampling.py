"""Web archives by round trip, repeated words and importance sampling by brute force.  All rows are made up."""

import gzip
import hashlib
import math
import os
import random
import zlib

import pytest

from vitalstream.llm import importance_sampling, periodic_runs, warc
from vitalstream.session import scratch_path

PAGES = [
    (3, "http://a.example/\r\nX: y", "<p>same</p>" * 20),
    (1, "http://a.example/1", "<p>same</p>" * 20),
    (2, None, "<p>same</p>" * 20),
    (None, "http://a.example/n", "<p>same</p>" * 20),
    (4, "", None),
    (5, "http://a.example/5", ""),
    (6, "http://a.example/6", "short"),
    (7, "http://a.example/7", "short"),
    (8, "http://a.example/日本", "É\r\n\r\nWARC/1.1\r\n\r\n" + "\x1f🙂" * 70_000),
    (9, "http://a.example/9", "only one row has this id, two have the next one " * 9),
    (10, "http://a.example/10", "again " * 50),
    (10, "http://a.example/10", "again " * 50),
]


@pytest.mark.parametrize("range_bytes", [50, 997, 1 << 20])
def test_archives_give_every_page_back_once(spark, range_bytes):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").selectExpr("*", "1 AS digest", "2 AS size")
    folder = scratch_path(spark, "warc-test")
    warc.write_archives(pages.repartition(3), folder)
    records = warc.read_archives(spark, folder, range_bytes=range_bytes)
    rows = {}
    for r in warc.page_digests(records).collect():
        rows.setdefault(r.page_id, []).append(tuple(r)[1:])
    wanted = {}
    for page_id, _, html in PAGES:
        data = (html or "").encode()
        first = 1 if html == PAGES[0][2] and page_id != 1 else None
        wanted.setdefault(page_id, []).append(
            (len(data), hashlib.sha256(data).hexdigest(), "revisit" if first else "response", first)
        )
    assert rows == wanted
    address = {r.id: r.url for r in records.selectExpr("headers['warc-record-id'] id", "headers['warc-target-uri'] url").collect()}
    assert address["<urn:page:3>"] == "http://a.example/%0D%0AX: y"
    assert address["<urn:page:2>"] is None


def test_an_empty_table_gives_an_empty_archive(spark):
    folder = scratch_path(spark, "warc-test")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert warc.read_archives(spark, folder).count() == 0
    with pytest.raises(FileExistsError):
        warc.write_archives(spark.createDataFrame(PAGES[:1], "page_id long, url string, html string"), folder)


def test_records_between_other_bytes_are_found_and_damaged_ones_raise(spark, tmp_path):
    # Deliberately broken archives, made up for this test.
    record = gzip.compress(b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n")
    other = gzip.compress(b"no record")
    whole, cut = tmp_path / "whole", tmp_path / "cut"
    for folder, data in ((whole, b"\x1f\x8b\x08?" + other + record + b"\x1f\x8b" + record), (cut, record + record[:-12])):
        os.mkdir(folder)
        (folder / "a.warc.gz").write_bytes(data)
    found = warc.read_archives(spark, str(whole), range_bytes=7).collect()
    assert [bytes(r.payload) for r in found] == [b"abc", b"abc"]
    with pytest.raises(Exception, match="cut off|damaged"):
        warc.read_archives(spark, str(cut)).collect()


def all_runs(words, min_words=24, repeats=3):
    """Maximal repetitions of each smallest period, by comparing words at every distance."""
    found = set()
    for q in range(1, len(words) // repeats + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            run = words[start : i + q]
            if len(run) >= max(min_words, repeats * q) and not any(run[d:] == run[:-d] for d in range(1, q)):
                found.add((start, len(run), q))
            i += 1
    return found


def repetitive_texts():
    rng = random.Random(2)
    texts = []
    for n in [0, 1, 23, 24, 25, 60, 60, 100, 200, 400, 400, 700]:
        letters, words = rng.choice(["a", "ab", "abcdefghijklmnop"]), []
        while len(words) < n:
            phrase = rng.choices(letters, k=rng.choice([1, 2, 3, 5, 7, 8, 9, 15, 16, 17, 40]))
            words += (phrase * 9)[: rng.randint(1, 6 * len(phrase) + 20)]
        texts.append(" \n".join(words[:n]))
    return [*texts, "x " * 5000, None, "", "  \t", texts[-1], texts[-1]]


def test_runs_agree_with_all_distances(spark):
    texts = repetitive_texts()
    rows = [(i if i % 5 else None, text, "kept", 1, [2]) for i, text in enumerate(texts)] + [(11, texts[11], "x", 1, [2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept_text string, period int, runs array<int>")
    wanted = []
    for doc_id, text, *_ in rows:
        words = (text or "").split()
        runs = all_runs(words)
        dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in sorted(runs, key=lambda r: (r[0], r[2])))
        kept = " ".join(w for i, w in enumerate(words) if i not in dropped)
        wanted.append((doc_id or -1, len(runs), *(hashlib.sha256(x.encode()).hexdigest() for x in (lines, kept))))
    digests = periodic_runs.run_digests(periodic_runs.collapse_runs(docs)).collect()
    assert sorted((r[0] or -1, r.n_runs, r.runs_sha256, r.collapsed_sha256) for r in digests) == sorted(wanted)
    best = {r.doc_id: tuple(r)[2:6] for r in digests}
    assert best[12] == (0, 5000, 1, 5_000_000)
    assert best[13] == (None,) * 4


def test_runs_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert periodic_runs.collapse_runs(empty).count() == 0
    with pytest.raises(ValueError):
        periodic_runs.find_runs(empty, min_words=10)


@pytest.mark.parametrize("longest", [1, 3])
def test_sample_agrees_with_counts_over_whole_texts(spark, longest):
    rng = random.Random(4)
    vocabulary = "Aa b é9 c-d DD e f 日本 g".split()
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 60))) for _ in range(60)]
    texts = [t.replace(" c", "\nc") for t in texts] + ["the same line\n" * 30, "the same line\n" * 30, None, "", "\n\n", "?!"]
    target = ["a b a b c d", None, "the same line"]
    low = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})

    def buckets(text):
        text = (text or "").translate(low)
        words = "".join(c if c.isdigit() or "a" <= c <= "z" or c >= "\x80" else " " for c in text).split(" ")
        words = [w for w in words if w]
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % 97 for r in runs]

    found = [buckets(t) for t in texts]
    corpus, wanted = [0] * 97, [0] * 97
    for counts, some in ((corpus, found), (wanted, map(buckets, target))):
        for _, features in some:
            for b in features:
                counts[b] += 1
    total, wished = sum(corpus) + 97, sum(wanted) + 97
    gains = [math.floor(1000 * math.log((t + 1) * total / ((s + 1) * wished))) for s, t in zip(corpus, wanted, strict=True)]
    rows = []
    for i, (n_words, features) in enumerate(found):
        weight = sum(gains[b] for b in features) // len(features) if features else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append([i, len(features), weight, score, None, n_words])
    long = sorted((r for r in rows if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(long[: len(long) * 10 // 100], 1):
        row[4] = rank
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], "doc_id long, text string, score int, line string")
    aims = spark.createDataFrame([(t,) for t in target], "text string")
    sample = importance_sampling.importance_sample(docs, aims, longest=longest, buckets=97).orderBy("doc_id").collect()
    assert [tuple(r) for r in sample] == [tuple(r[:5]) for r in rows]


def test_sample_of_repeated_rows_without_ids_and_of_nothing(spark):
    aims = spark.createDataFrame([("word",)], "text string")
    same = spark.createDataFrame([(None, "word " * 20)] * 40, "doc_id long, text string")
    assert sorted(r.rank for r in importance_sampling.importance_sample(same, aims).collect() if r.rank) == [1, 2, 3, 4]
    assert importance_sampling.importance_sample(same.limit(0), aims.limit(0)).count() == 0
