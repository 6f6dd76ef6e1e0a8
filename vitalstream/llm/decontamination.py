"""Finding benchmark passages, verbatim or slightly edited, in a corpus.

By the q-gram lemma a stretch of text within k edits of a passage of m
characters shares at least m - q + 1 - k * q of its q-grams, and all of
them lie on diagonals (place in the text minus place in the passage) that
differ by at most k.  Shared q-grams are counted in overlapping bands of
diagonals; only bands that reach that bound are aligned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstream.llm.texts import map_texts
from vitalstream.sources.tables import read_table

# Characters are UTF-8 bytes here; eight of them make one 64-bit number.
Q = 8
# Characters of benchmark text that tasks hold at once; a larger benchmark takes several passes over the corpus.
INDEX_CHARS = 8_000_000
# Shared q-grams that are laid out at once.
HITS = 1_000_000
# The largest share of edits; beyond it q-grams would be too short to tell texts apart.
MOST_EDITS = 0.25

_FILTER_BITS = 22
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Lower-cases A-Z and makes a space of every white-space character.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256))


def fold(text: bytes) -> tuple[bytes, np.ndarray]:
    """The text in lower case with one space for each stretch of white space, and where each character was."""
    folded = np.frombuffer(text.translate(_FOLD), np.uint8)
    again = np.zeros(len(folded), bool)
    again[1:] = (folded[1:] == 32) & (folded[:-1] == 32)
    places = np.flatnonzero(~again)
    return folded[places].tobytes(), places


def qgrams(text: bytes, q: int = Q) -> np.ndarray:
    """All overlapping runs of ``q`` characters, at most eight, as numbers."""
    n = len(text) - q + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    return np.ndarray((n,), "<u8", text + bytes(8 - q), strides=(1,)) & np.uint64((1 << 8 * q) - 1)


def banded_distances(passage: bytes, text: bytes, lows: np.ndarray, width: int, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Fewest edits that turn the passage into a stretch of the text, and where that stretch ends.

    For each of ``lows`` only alignments on the ``width`` diagonals from
    there on are considered.  More edits than ``budget`` are not counted to
    the end.
    """
    step = np.arange(width)
    margin = len(passage) + width
    padded = np.concatenate([np.full(margin, -1, np.int16), np.frombuffer(text, np.uint8), np.full(2 * margin, -1, np.int16)])
    windows = np.lib.stride_tricks.sliding_window_view(padded, margin)[np.clip(lows + margin, 0, margin + len(text) + width)]
    far = margin + 1
    diagonals = lows[:, None] + step
    cost = np.where((diagonals >= 0) & (diagonals <= len(text)), 0, far)
    edits, ends, left = np.full(len(lows), far), np.zeros(len(lows), np.int64), np.arange(len(lows))
    for i, character in enumerate(passage):
        best = cost + (windows[:, i : i + width] != character)
        best[:, :-1] = np.minimum(best[:, :-1], cost[:, 1:] + 1)  # characters that only the passage has
        cost = np.minimum.accumulate(best - step, 1) + step  # characters that only the text has
        if i % 16 == 15:
            hopeful = cost.min(1) <= budget
            if not hopeful.all():
                cost, windows, left = cost[hopeful], windows[hopeful], left[hopeful]
                if not len(left):
                    return edits, ends
    at = cost.argmin(1)
    edits[left] = cost[np.arange(len(left)), at]
    ends[left] = np.clip(lows[left] + at + len(passage), 0, len(text))
    return edits, ends


class PassageIndex:
    """Passages by their q-grams.  Passages that only differ in case or white space are one."""

    def __init__(self, ids: list, passages: list[bytes], max_edits: float):
        same: dict[bytes, set] = {}
        for item, passage in zip(ids, passages, strict=True):
            same.setdefault(fold(passage)[0], set()).add(item)
        self.passages = list(same)
        self.ids = [sorted(items, key=lambda x: (x is None, x)) for items in same.values()]
        lengths = np.array([len(p) for p in self.passages], np.int64)
        self.budgets = (max_edits * lengths).astype(np.int64)
        # Short enough that some q-grams survive all edits, whichever characters they hit.
        self.q = int(np.min(lengths // (self.budgets + 1), initial=Q))
        self.bounds = lengths - self.q + 1 - self.budgets * self.q
        self.counts = np.maximum(0, lengths - self.q + 1)
        grams = np.concatenate([np.empty(0, np.uint64), *(qgrams(p, self.q) for p in self.passages)])
        order = np.argsort(grams, kind="stable")
        self.grams, self.first = np.unique(grams[order], return_index=True)
        self.first = np.append(self.first, len(grams))
        self.item = np.repeat(np.arange(len(lengths)), self.counts)[order]
        self.place = np.concatenate([np.empty(0, np.int64), *map(np.arange, self.counts)])[order]
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[self._slots(self.grams)] = True

    @staticmethod
    def _slots(grams: np.ndarray) -> np.ndarray:
        return (grams * _FACTOR) >> np.uint64(64 - _FILTER_BITS)

    def _bands(self, text: bytes) -> Iterator[tuple[int, int]]:
        """Passages and bands of diagonals that share enough q-grams: (passage, first diagonal)."""
        grams = qgrams(text, self.q)
        at = np.flatnonzero(self.maybe[self._slots(grams)])
        found = np.searchsorted(self.grams, grams[at])
        known = found < len(self.grams)
        known[known] = self.grams[found[known]] == grams[at[known]]
        order = np.argsort(found[known], kind="stable")
        at, found = at[known][order], found[known][order]
        # The places of each known q-gram in the text stand together: where they begin, and how many they are.
        found, begin, times = np.unique(found, return_index=True, return_counts=True)
        held = self.first[found + 1] - self.first[found]
        which = np.arange(held.sum()) - np.repeat(np.cumsum(held) - held - self.first[found], held)
        begin, times = np.repeat(begin, held), np.repeat(times, held)
        # Most q-grams are shared by chance: passages with too few of them in all can't reach their bound.
        keep = (np.bincount(self.item[which], minlength=len(self.bounds)) >= self.bounds)[self.item[which]]
        item, place, begin, times = self.item[which[keep]], self.place[which[keep]], begin[keep], times[keep]
        order = np.argsort(item, kind="stable")
        item, place, begin, times = item[order], place[order], begin[order], times[order]
        starts = np.flatnonzero(np.diff(item, prepend=-1))
        hits = np.add.reduceat(times, starts) if len(starts) else starts
        # Some q-grams, such as those of a ruled line, occur so often that their places can't be paired.
        crowded = hits > 64 * self.counts[item[starts]]
        ends = np.append(starts, len(item))[1:]
        for k in np.flatnonzero(crowded).tolist():
            part = slice(starts[k], ends[k])
            yield from self._crowded_bands(int(item[starts[k]]), place[part], begin[part], times[part], at)
        keep = ~np.repeat(crowded, ends - starts)
        item, place, begin, times = item[keep], place[keep], begin[keep], times[keep]
        group = np.cumsum(np.where(crowded, 0, hits)) // HITS
        group = np.repeat(group[~crowded], (ends - starts)[~crowded])
        for part in np.split(np.arange(len(item)), np.flatnonzero(np.diff(group)) + 1):
            if len(part):
                yield from self._paired_bands(item[part], place[part], begin[part], times[part], at)

    def _paired_bands(
        self, item: np.ndarray, place: np.ndarray, begin: np.ndarray, times: np.ndarray, at: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Bands of some passages, by laying out every shared q-gram."""
        which = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times - begin, times)
        item, place = np.repeat(item, times), np.repeat(place, times)
        # Bands are two steps wide and start one step apart, so that any stretch of budget + 1 diagonals lies in one.
        band = np.floor_divide(at[which] - place, self.budgets[item] + 1)
        item, place, band = np.tile(item, 2), np.tile(place, 2), np.concatenate([band, band - 1])
        order = np.lexsort((place, band, item))
        item, place, band = item[order], place[order], band[order]
        new_band = np.ones(len(item), bool)
        new_band[1:] = (item[1:] != item[:-1]) | (band[1:] != band[:-1])
        new_place = new_band.copy()
        new_place[1:] |= place[1:] != place[:-1]
        starts = np.flatnonzero(new_band)
        shared = np.add.reduceat(new_place.astype(np.int64), starts)
        for s in starts[shared >= self.bounds[item[starts]]].tolist():
            yield int(item[s]), int(band[s]) * (int(self.budgets[item[s]]) + 1)

    def _crowded_bands(
        self, item: int, place: np.ndarray, begin: np.ndarray, times: np.ndarray, at: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Bands of one passage, counted place by place."""
        step = int(self.budgets[item]) + 1
        lowest = -(len(self.passages[item]) // step) - 2
        shared = np.zeros(int(at.max()) // step - lowest + 2, np.int32)
        seen = np.zeros(len(shared), bool)
        for p, first, n in zip(place.tolist(), begin.tolist(), times.tolist(), strict=True):
            band = (at[first : first + n] - p) // step - lowest
            seen[band] = seen[band - 1] = True
            shared += seen
            seen[band] = seen[band - 1] = False
        for band in np.flatnonzero(shared >= self.bounds[item]).tolist():
            yield item, (band + lowest) * step

    def find(self, text: bytes) -> list[tuple]:
        """Passages in the text: (item id, edits, start, end); of each its best place, the first of equal ones."""
        text, places = fold(text)
        bands: dict[int, list[int]] = {}
        for i, low in self._bands(text):
            bands.setdefault(i, []).append(low)
        best: dict[int, tuple[int, int, int]] = {}
        for i, lows in bands.items():
            budget, length = int(self.budgets[i]), len(self.passages[i])
            some = max(1, HITS // (length + 4 * budget))
            for k in range(0, len(lows), some):
                edits, ends = banded_distances(
                    self.passages[i], text, np.array(lows[k : k + some], np.int64), 2 * budget + 2, budget
                )
                at = int(edits.argmin())
                if edits[at] <= (best[i][0] - 1 if i in best else budget):
                    best[i] = int(edits[at]), max(0, int(ends[at]) - length), int(ends[at])
        return [
            (item, edits, int(places[start]), int(places[end - 1]) + 1 if end else 0)
            for i, (edits, start, end) in sorted(best.items())
            for item in self.ids[i]
        ]


def cuts_word(text: bytes, at: int) -> bool:
    """Whether a word goes on across a place; scripts without spaces between words have a border everywhere."""
    before = text[max(0, at - 4) : at].decode(errors="ignore")[-1:]
    after = text[at : at + 4].decode(errors="ignore")[:1]
    return all(c.isalnum() and c < "\u0e00" for c in (before, after))


class ShortPassages:
    """Passages too short for edits, by their first characters."""

    def __init__(self, ids: list, passages: list[bytes]):
        self.ids: dict[bytes, set] = {}
        for item, passage in zip(ids, passages, strict=True):
            if passage := fold(passage)[0].strip():
                self.ids.setdefault(passage, set()).add(item)
        self.lengths: dict[bytes, set[int]] = {}
        for passage in self.ids:
            self.lengths.setdefault(passage[:Q], set()).add(len(passage))
        self.starts = {
            n: np.array([int.from_bytes(x, "little") for x in self.lengths if len(x) == n], np.uint64)
            for n in {len(x) for x in self.lengths}
        }

    def find(self, text: bytes) -> list[tuple]:
        """Passages that stand in the text as they are, at word borders: (item id, 0, start, end) of the first place."""
        if not self.ids:
            return []
        text, places = fold(text)
        grams = qgrams(text + bytes(Q - 1))
        found: dict[bytes, int] = {}
        for n, starts in self.starts.items():
            for at in np.flatnonzero(np.isin(grams & np.uint64((1 << 8 * n) - 1), starts)).tolist():
                for length in self.lengths.get(text[at : at + n], ()):
                    passage = text[at : at + length]
                    if passage in self.ids and passage not in found:
                        if not cuts_word(text, at) and not cuts_word(text, at + len(passage)):
                            found[passage] = at
        return [
            (item, 0, int(places[at]), int(places[at + len(passage) - 1]) + 1)
            for passage, at in found.items()
            for item in sorted(self.ids[passage], key=lambda x: (x is None, x))
        ]


def find_passages(
    docs: DataFrame, benchmark: DataFrame, *, max_edits: float = 0.1, min_chars: int = 32
) -> DataFrame:
    """Benchmark passages in documents: doc_id, item_id, edits, start, end.

    ``benchmark`` has item_id and text.  A passage counts as present if a
    stretch of the document's text turns into it with edits of at most
    ``max_edits`` of its length, a quarter at most.  Case and the kind and
    amount of white space don't matter.  One row per document and passage,
    also if the benchmark repeats it; start and end give the stretch in
    UTF-8 bytes, start as if its length were the passage's.
    Passages under ``min_chars`` characters count only without edits and
    at word borders, white space around them aside.  Null and blank
    passages are in no document; null and empty documents hold none.
    """
    if not 0 <= max_edits <= MOST_EDITS:
        raise ValueError(f"max_edits is at most {MOST_EDITS}")
    is_short = (F.length("text") < max(min_chars, Q)).alias("is_short")
    items = benchmark.where(F.col("text").isNotNull()).select("item_id", F.col("text").cast("binary").alias("text"), is_short)
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = max(1, math.ceil(total / INDEX_CHARS))
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    found = None
    for i in range(passes):
        # A bounded part of the benchmark: it goes to the tasks with their code.
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).orderBy("item_id", "text").collect()
        long, short = (
            ([r.item_id for r in rows if r.is_short == kind], [bytes(r.text) for r in rows if r.is_short == kind])
            for kind in (False, True)
        )
        part = _find_in(docs, long, short, max_edits, id_type)
        found = part if found is None else found.unionByName(part)
    return found


def _find_in(
    docs: DataFrame, long: tuple[list, list[bytes]], short: tuple[list, list[bytes]], max_edits: float, id_type: str
) -> DataFrame:
    """Passages in documents; ``long`` and ``short`` ones each as ids and texts."""
    indexes: list[PassageIndex | ShortPassages] = []

    def columns(texts: list[bytes]) -> list:
        if not indexes:  # built once per task
            indexes.extend([PassageIndex(*long, max_edits), ShortPassages(*short)])
        names = ("item_id", "edits", "start", "end")
        return [[[dict(zip(names, hit, strict=True)) for index in indexes for hit in index.find(text)] for text in texts]]

    hits = map_texts(docs, columns, f"hits array<struct<item_id: {id_type}, edits: int, start: int, end: int>>")
    return hits.where(F.size("hits") > 0).select("doc_id", F.inline("hits"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """All benchmark passages found in the stored documents."""
    return find_passages(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
