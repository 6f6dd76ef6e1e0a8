"""Benchmark passages against the edit distance of every stretch.  All texts are made up."""

import random

import pytest

from vitalstream.llm import decontamination
from vitalstream.llm.texts import WordMemory


def fewest_edits(passage, text):
    """Edits between the passage and the nearest stretch of the text."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(passage, 1):
        new = [i]
        for j, x in enumerate(text, 1):
            new.append(min(row[j - 1] + (x != c), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


@pytest.mark.parametrize("share", [0, 0.1, 0.2, 0.25])
@pytest.mark.parametrize("letters", [b"abcdefgh ", b"ab ", b"...a "])
def test_index_agrees_with_edit_distances(share, letters):
    rng = random.Random(11)

    def text(n):
        return bytes(rng.choices(letters, k=n))

    passages = [text(rng.randint(32, 120)) for _ in range(5)] + [b"." * 60]
    index = decontamination.PassageIndex(list(range(6)), passages, share)
    for _ in range(6):
        edited = bytearray(rng.choice(passages))
        for _ in range(rng.randint(0, int(share * len(edited)) + 2)):
            at = rng.randrange(len(edited))
            edited[at : at + rng.randint(0, 1)] = b"h"[: rng.randint(0, 1)]
        doc = text(60) + edited + text(60)
        folded = decontamination.fold(doc)[0]
        wanted = {}
        for i, passage in enumerate(passages):
            passage = decontamination.fold(passage)[0]
            if (edits := fewest_edits(passage, folded)) <= int(share * len(passage)):
                wanted[i] = edits
        assert {item: edits for item, edits, _, _ in index.find(doc)} == wanted


def test_a_fifth_of_a_long_passage_may_be_edited(spark):
    rng = random.Random(5)
    passage = "".join(rng.choices("abcdefghijklmnop ", k=200))
    edited = list(passage)
    for at in range(3, 200, 7):  # 29 edits, spread out
        edited[at] = "Z"
    docs = spark.createDataFrame([(1, "x " * 20 + "".join(edited) + " y" * 20)], "doc_id long, text string")
    items = spark.createDataFrame([(7, passage), (7, passage), (8, None)], "item_id long, text string")
    assert [r.item_id for r in decontamination.find_passages(docs, items, max_edits=0.2).collect()] == [7]
    assert decontamination.find_passages(docs, items, max_edits=0.1).count() == 0
    with pytest.raises(ValueError):
        decontamination.find_passages(docs, items, max_edits=0.5)


def test_white_space_between_words_does_not_matter_and_places_are_those_of_the_text():
    passage = b"for name in names: print(name.upper(), end=None)"
    doc = b"before\n\n    " + passage.replace(b": ", b":\n\t\t    ") + b"\n\nafter"
    index = decontamination.PassageIndex([1], [passage], 0.1)
    assert index.find(doc) == [(1, 0, 12, len(doc) - 7)]


def test_ruled_lines_are_counted_without_pairing_all_their_places():
    index = decontamination.PassageIndex([1, 2], [b"-" * 300, b"=" * 100 + b"-" * 250], 0.1)
    assert index.find(b"-" * 50_000) == [(1, 0, 0, 300)]


def test_word_memory_is_bounded_by_characters():
    memory = WordMemory(100)
    for i in range(40):
        for word in memory.missing([[f"{i}" + "字" * 500, "often"]]):
            memory.recent[word] = b"1"
    assert sum(map(len, [*memory.recent, *memory.older])) < 5000
    assert not memory.missing([["often"]])
