"""SentencePiece encoding of a corpus by a Viterbi pass over shared prefixes.

A text is cut into marked words, each with the white space before it;
no piece reaches across words.  The distinct words of many texts are
sorted, so that words with a common prefix follow one another, and walked
like a trie depth-first: the forward pass over a prefix is done once and
reused by every word that starts with it.

The vocabulary decides which segmentation is best.  For a unigram model it
is the one with the highest sum of scores.  For a BPE model it is the one
that the merges lead to: among all paths, the only one in which no two
neighbouring pieces would have been merged differently.  Both agree with
the sentencepiece library, but for unigram paths of equal scores.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstream.llm.texts import WordMemory, id_lists, kept_in_worker, map_texts
from vitalstream.sources.tables import read_table

MARK = "▁"
_WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+$")
# Parts of a word: letters and digits with the marks before them, and what lies between.
_PART = re.compile(rf"{MARK}*\w+|{MARK}*[^\w{MARK}]+|{MARK}+")


@dataclass
class Vocabulary:
    """Pieces with their ids and scores, and the ids that stand for single bytes."""

    pieces: dict[str, int]
    scores: list[float]
    byte_ids: list[int]
    unknown: int
    merges: bool
    texts: list[str] = field(default_factory=list)

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Reads a model file whose normalisation leaves texts as they are."""
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        spec = model.normalizer_spec
        if spec.precompiled_charsmap or spec.remove_extra_whitespaces or not spec.add_dummy_prefix:
            raise ValueError("only models that keep white space and mark the first word are supported")
        kinds = type(model.pieces[0])
        usable = (kinds.NORMAL, kinds.USER_DEFINED)
        return cls(
            pieces={p.piece: i for i, p in enumerate(model.pieces) if p.type in usable},
            scores=[p.score for p in model.pieces],
            byte_ids=[i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE],
            unknown=next(i for i, p in enumerate(model.pieces) if p.type == kinds.UNKNOWN),
            merges=model.trainer_spec.model_type == model.trainer_spec.BPE,
            texts=[p.piece for p in model.pieces],
        )


class PieceEncoder:
    """Encodes words and remembers them."""

    # Spark keeps idle workers with their memories, so an executor may hold several.
    REMEMBERED = 100_000
    # Pairs of neighbouring pieces.  To merge one again costs far more than to look it up.
    REMEMBERED_PAIRS = 300_000

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.unknown_score = min(vocabulary.scores, default=0.0) - 10.0
        # Every ending of a piece, with the piece's id if it is one itself, else -1.
        self.endings = {piece[i:]: -1 for piece in vocabulary.pieces for i in range(len(piece))} | vocabulary.pieces
        self.ids = {piece: which.to_bytes(4, "little") for piece, which in vocabulary.pieces.items()}
        self.memory = WordMemory(self.REMEMBERED)
        self.stable: dict[tuple[str, str], bool] = {}

    def merge(self, text: str) -> list[str]:
        """Joins the neighbours of highest score, the leftmost of equal ones, until none form a piece."""
        pieces, scores = self.vocabulary.pieces, self.vocabulary.scores
        parts = list(text)
        while len(parts) > 1:
            best, at = -np.inf, -1
            for i in range(len(parts) - 1):
                piece = pieces.get(parts[i] + parts[i + 1])
                if piece is not None and scores[piece] > best:
                    best, at = scores[piece], i
            if at < 0:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _may_follow(self, left: str, right: str) -> bool:
        """Whether merging leaves the border between two pieces alone."""
        pair = left, right
        known = self.stable.get(pair)
        if known is None:
            if len(self.stable) > self.REMEMBERED_PAIRS:
                self.stable.clear()
            known = self.stable[pair] = self.merge(left + right) == [left, right]
        return known

    def _merged_piece(self, word: str, end: int, last: list[str]) -> str:
        """The last piece on the way to ``end`` that merges lead to.

        Only one piece can follow its path without the merges joining
        them differently, so the first one found is it.
        """
        endings, stable = self.endings, self.stable
        start = end - 1
        while start > 0:
            piece = word[start:end]
            which = endings.get(piece)
            if which is None and start < end - 1:
                break
            if which != -1 or start == end - 1:
                pair = last[start], piece
                apart = stable.get(pair)
                if self._may_follow(*pair) if apart is None else apart:
                    return piece
            start -= 1
        return word[:end]

    def _likeliest_piece(self, word: str, end: int, scores: list[float]) -> str:
        """The last piece of the path to ``end`` with the highest sum of scores, which is added to ``scores``."""
        options = [(end - 1, self.endings.get(word[end - 1], -1))]  # a character is a piece, if an unknown one
        start = end - 2
        while start >= 0 and (which := self.endings.get(word[start:end])) is not None:
            if which >= 0:
                options.append((start, which))
            start -= 1
        best, chosen = -np.inf, end - 1
        for start, which in reversed(options):
            score = scores[start] + (self.vocabulary.scores[which] if which >= 0 else self.unknown_score)
            if score > best:
                best, chosen = score, start
        scores.append(best)
        return word[chosen:end]

    def _walk(self, words: set[str]) -> None:
        """Encodes words in sorted order, each from where it departs from the one before it."""
        merges, ids = self.vocabulary.merges, self.ids
        before, scores, last = "", [0.0], [""]
        for word in sorted(words):
            shared, most = 0, min(len(before), len(word))
            while shared < most and before[shared] == word[shared]:
                shared += 1
            del scores[shared + 1 :], last[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                last.append(self._merged_piece(word, end, last) if merges else self._likeliest_piece(word, end, scores))
            path, at = [], len(word)
            while at:
                path.append(ids.get(last[at]) or self._id_bytes(last[at]))
                at -= len(last[at])
            path.reverse()
            self.memory.recent[word] = b"".join(path)
            before = word

    def learn(self, words: set[str]) -> None:
        """Encodes new words.

        Merges seldom join letters with other characters.  So for a BPE
        model such parts of a word are encoded on their own, which leaves
        far fewer distinct strings, and put together where the pieces at
        their borders would not have been merged.
        """
        if not self.vocabulary.merges:
            self._walk(words)
            return
        plain = {word for word in words if word[1:].isalpha()}
        parts = {word: _PART.findall(word) for word in words - plain}
        self._walk(plain)
        self._walk({part for some in parts.values() for part in some if part not in self.memory.recent})
        whole = set()
        for word, some in parts.items():
            if all(self._apart(a, b) for a, b in zip(some, some[1:], strict=False)):
                self.memory.recent[word] = b"".join([self.memory.recent[part] for part in some])
            else:
                whole.add(word)
        self._walk(whole)

    def _apart(self, left: str, right: str) -> bool:
        texts, a, b = self.vocabulary.texts, self.memory.recent[left], self.memory.recent[right]
        last, first = texts[int.from_bytes(a[-4:], "little")], texts[int.from_bytes(b[:4], "little")]
        # A piece that the string doesn't show stands for a byte of a character without a piece.
        last, first = last if left.endswith(last) else left[-1], first if right.startswith(first) else right[0]
        return self._may_follow(last, first)

    def _id_bytes(self, character: str) -> bytes:
        """The ids of a character without a piece: those of its bytes, if the vocabulary has them."""
        byte_ids = self.vocabulary.byte_ids
        ids = [byte_ids[b] for b in character.encode()] if byte_ids else [self.vocabulary.unknown]
        return b"".join(i.to_bytes(4, "little") for i in ids)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Per text its ids, as little-endian 32-bit integers."""
        split = [marked_words(text.decode(errors="replace")) for text in texts]
        self.learn(self.memory.missing(split))
        return [b"".join(map(self.memory.recent.__getitem__, words)) for words in split]


def marked_words(text: str) -> list[str]:
    """Words with a mark for each space before them; the text starts with a mark of its own."""
    return _WORD.findall(MARK + text.replace(" ", MARK)) if text else []


class PieceDecoder:
    """Turns ids back into text."""

    def __init__(self, vocabulary: Vocabulary):
        texts = [piece.replace(MARK, " ").encode() for piece in vocabulary.texts]
        for value, which in enumerate(vocabulary.byte_ids):
            texts[which] = bytes([value])
        self.texts = texts

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.texts.__getitem__, ids))[1:]  # without the first word's own mark


def encode_pieces(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Per row of ``docs``: doc_id and ids, the pieces of its whole text; null and empty texts have none."""
    version = xxhash.xxh3_128_hexdigest(repr((vocabulary.texts, vocabulary.scores, vocabulary.merges)))

    def columns(texts: list[bytes]) -> list:
        encoder = kept_in_worker("piece encoder", version, lambda: PieceEncoder(vocabulary))
        return [id_lists(encoder.encode(texts))]

    return map_texts(docs, columns, "ids array<int>")


def decode_pieces(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Per row of ``encoded`` (doc_id, ids): doc_id, ids and text.

    The text is the encoded one, except that the mark character itself
    comes back as the space that it stands for.  Null ids give an empty text.
    """
    decoder = PieceDecoder(vocabulary)

    def run(batches):
        for batch in batches:
            texts = [decoder.decode(ids or []).decode(errors="replace") for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    id_field = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {id_field}, ids array<int>, text string")


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Per row of ``docs``: doc_id, ids and the text that they decode to, made in one pass."""
    version = xxhash.xxh3_128_hexdigest(repr((vocabulary.texts, vocabulary.scores, vocabulary.merges)))
    decoder = PieceDecoder(vocabulary)

    def columns(texts: list[bytes]) -> list:
        encoder = kept_in_worker("piece encoder", version, lambda: PieceEncoder(vocabulary))
        ids = encoder.encode(texts)
        return [id_lists(ids), [decoder.decode(np.frombuffer(x, "<i4").tolist()).decode(errors="replace") for x in ids]]

    return map_texts(docs, columns, "ids array<int>, text string")


def default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """The vocabulary in the given folder, which defaults to the environment's TOKENIZER_DIR."""
    return Vocabulary.load(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def piece_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Encodes every document and decodes it again: doc_id, ids, n_ids, decoded_sha256 (of the decoded text)."""
    decoded = encode_and_decode(read_table(spark, tables, "documents"), default_vocabulary())
    return decoded.select("doc_id", "ids", F.size("ids").alias("n_ids"), F.sha2("text", 256).alias("decoded_sha256"))
