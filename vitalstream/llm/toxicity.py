"""A toxicity classifier that does not react to mentions of groups of people.

Insults are recognised by words and word beginnings.  Labelled texts that
mention an identity group are also read with the group swapped for another
one, and training penalises the squared change of the score between the
two readings.  A word that merely names a group, and that toxic texts
happen to mention more often, so keeps a small weight, and neutral
mentions are not reported.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstream.llm.texts import kept_in_worker, map_texts, sample_by_id
from vitalstream.sources.tables import read_table

# Names of groups that a text may mention without being toxic.  Each inner
# list holds terms that can take one another's place in a sentence.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "lesbian", "bisexual", "straight", "transgender"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("deaf", "blind", "disabled", "autistic"),
    ("old", "young", "elderly"),
)

WORD = re.compile(r"[^\W\d_]+")
# Lengths of the word beginnings that are features beside whole words.
PREFIXES = (3, 4, 5, 6, 7)


def word_features(word: str) -> list[str]:
    """The whole word, marked by an end sign, and its beginnings."""
    return [f"{word}$", *(word[:n] for n in PREFIXES if len(word) >= n)]


def words_of(text: bytes) -> set[str]:
    return set(WORD.findall(text.decode(errors="replace").lower()))


def swap_identities(words: set[str], terms: Sequence[Sequence[str]] = IDENTITY_TERMS) -> set[str]:
    """The words with every identity term replaced by the next one of its list."""
    following = {a: b for group in terms for a, b in zip(group, [*group[1:], group[0]], strict=True)}
    return {following.get(word, word) for word in words}


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the known features; all others count nothing."""

    weights: dict[str, float]
    bias: float

    def scorer(self):
        """A function from texts to scores, which remembers the words it has seen."""
        known: dict[str, tuple[str, ...]] = {}

        def score(text: bytes) -> float:
            found: set[str] = set()
            for word in words_of(text):
                hits = known.get(word)
                if hits is None:
                    if len(known) >= 500_000:
                        known.clear()
                    hits = known[word] = tuple(f for f in word_features(word) if f in self.weights)
                if hits:
                    found.update(hits)
            total = self.bias + sum(self.weights[f] for f in sorted(found))
            return 1 / (1 + float(np.exp(-np.clip(total, -500, 500))))

        return score


def fit_weights(
    present: np.ndarray,
    swapped: np.ndarray,
    toxic: np.ndarray,
    *,
    swap_penalty: float = 10.0,
    penalty: float = 0.05,
) -> np.ndarray:
    """Logistic regression whose score should not change when identities are swapped.

    ``present`` and ``swapped`` hold, per text, which features it has as
    it stands and with identity terms swapped.  Both classes weigh alike.
    The last weight returned is the bias.
    """
    n, width = present.shape
    x = np.hstack([present, np.ones((n, 1))])
    change = np.hstack([present - swapped, np.zeros((n, 1))])
    change = change[np.abs(change).any(1)]
    share = np.where(toxic, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (~toxic).sum())) * n
    ridge = np.diag([penalty] * width + [1e-3]) + 2 * swap_penalty * change.T @ change
    weights = np.zeros(width + 1)
    for _ in range(25):  # Newton's method
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (share * (p - toxic)) + ridge @ weights
        hessian = (x * (share * p * (1 - p))[:, None]).T @ x + ridge
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step
        if np.abs(step).max() < 1e-5:
            break
    return weights


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label_col: str = "toxic",
    sample: int = 3_000,
    features: int = 400,
    swap_penalty: float = 10.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Learns from labelled documents (1 toxic, 0 not).

    Per class at most ``sample`` documents are used, chosen by a hash of
    their id.  Spark counts in how many of them each feature occurs; the
    ``features`` most telling ones are kept, and the driver gets only
    which texts have those.  Without documents of both classes the model
    calls nothing toxic.
    """
    known = (
        labels.where(F.col(label_col).isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
    )
    chosen = sample_by_id(known.where("label = 1"), sample).union(sample_by_id(known.where("label = 0"), sample))
    # At most two times ``sample`` rows of two numbers.
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "label", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")
    )

    def count(batches: Iterable[pa.RecordBatch]):
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        texts = [0, 0]
        for batch in batches:
            for label, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                seen[label].update({f for word in words_of(text) for f in word_features(word)})
                texts[label] += 1
        seen[0][""], seen[1][""] = texts  # the empty feature counts the texts
        names = list(seen[0].keys() | seen[1].keys())
        yield pa.RecordBatch.from_pydict(
            {"feature": names, "clean": [seen[0][f] for f in names], "toxic": [seen[1][f] for f in names]}
        )

    counts = labelled.mapInArrow(count, "feature string, clean long, toxic long")
    counts = counts.groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    total = counts.where("feature = ''").first()
    if total is None or not total.clean or not total.toxic:
        return ToxicityModel({}, -5.0)
    # Standard scores of the difference between the classes' shares of texts with the feature.
    pooled = (F.col("clean") + F.col("toxic")) / F.lit(float(total.clean + total.toxic))
    spread = F.sqrt(pooled * (1 - pooled) * F.lit(1 / total.clean + 1 / total.toxic)) + F.lit(1e-9)
    lift = (F.col("toxic") / F.lit(float(total.toxic)) - F.col("clean") / F.lit(float(total.clean))) / spread
    names = [
        r.feature
        for r in counts.where("feature <> '' AND toxic >= 2")
        .withColumn("lift", lift)
        .where("lift >= 4")
        .orderBy(F.desc("lift"), "feature")
        .limit(features)
        .collect()
    ]
    place = {name: i for i, name in enumerate(names)}

    def rows(batches: Iterable[pa.RecordBatch]):
        def places(words: set[str]) -> list[int]:
            return sorted({place[f] for word in words for f in word_features(word) if f in place})

        for batch in batches:
            words = [words_of(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([places(w) for w in words], pa.list_(pa.int32())),
                    pa.array([places(swap_identities(w, identity_terms)) for w in words], pa.list_(pa.int32())),
                ],
                names=["label", "present", "swapped"],
            )

    found = labelled.mapInArrow(rows, "label int, present array<int>, swapped array<int>").collect()
    found.sort(key=lambda r: (r.label, r.present, r.swapped))
    present, swapped = (np.zeros((len(found), len(names))) for _ in range(2))
    for i, r in enumerate(found):
        present[i, r.present] = 1
        swapped[i, r.swapped] = 1
    weights = fit_weights(present, swapped, np.array([r.label == 1 for r in found]), swap_penalty=swap_penalty)
    return ToxicityModel(dict(zip(names, weights[:-1].tolist(), strict=True)), float(weights[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """Per document: doc_id, score (0 to 1, higher is more toxic), predicted (1 from ``threshold``).

    Every whole text is scored, one row out for each row in.  A null text
    counts as an empty one, which no feature makes toxic.
    """

    def columns(texts: list[bytes]) -> list:
        score = kept_in_worker("toxicity scorer", model, model.scorer)
        scores = np.array(list(map(score, texts)))
        return [scores, (scores >= threshold).astype(np.int32)]

    return map_texts(docs, columns, "score double, predicted int")


def held_out(id_col: str = "doc_id"):
    """Documents whose labels are kept for evaluation: a fifth, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Scores every document; labels of held-out documents are never learnt from."""
    docs = read_table(spark, tables, "documents")
    model = fit_toxicity(docs, read_table(spark, tables, "labels").where(~held_out()))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
