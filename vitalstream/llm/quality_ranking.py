"""Document quality learnt from preferences between pairs of documents.

A Bradley-Terry model gives every document a strength, here a linear
function of its text's features, and says that document a is preferred to
document b with probability sigmoid(strength(a) - strength(b)).  Fitting
it is logistic regression on feature differences of labelled pairs (good,
bad).  A quantile of the labelled documents' strengths then separates the
documents to keep from those to reject.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstream.llm.texts import map_texts, sample_by_id
from vitalstream.sources.tables import read_table

# A document whose strength equals the model's cutoff gets this score.
KEEP_SCORE = 0.7

_OTHER, _LOWER, _UPPER, _DIGIT, _SPACE, _PUNCTUATION, _BEYOND_ASCII = range(7)


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, _OTHER)
    kinds[ord("a") : ord("z") + 1] = _LOWER
    kinds[ord("A") : ord("Z") + 1] = _UPPER
    kinds[ord("0") : ord("9") + 1] = _DIGIT
    kinds[[9, 10, 11, 12, 13, 32]] = _SPACE
    kinds[[ord(c) for c in ".,;:'\"?-()"]] = _PUNCTUATION
    kinds[128:] = _BEYOND_ASCII
    return kinds


BYTE_KINDS = _byte_kinds()


def text_features(text: bytes) -> list[float]:
    """Shape of a text: shares of character kinds, repetition, compressibility, length."""
    shares = np.bincount(BYTE_KINDS[np.frombuffer(text, np.uint8)], minlength=7) / max(1, len(text))
    words = text.split()
    lines = [line for line in text.split(b"\n") if line]
    n_words = max(1, len(words))
    repeated = sum(map(bytes.__eq__, words[1:], words)) / n_words
    return [
        *shares,
        float(shares[_OTHER] > 0.02),
        min(40.0, len(text) / n_words),
        len(set(words)) / n_words,
        repeated,
        float(repeated > 0.05),
        len(set(lines)) / max(1, len(lines)),
        text.count(b"|") / n_words,
        min(1.5, len(zlib.compress(text, 1)) / max(1, len(text))),
        float(np.log1p(len(words))),
    ]


@dataclass(frozen=True)
class StrengthModel:
    """Linear strength over standardised features, and the strength from which documents are kept."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cutoff: float

    def strengths(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.scale, -20, 20) @ self.weights

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Strengths mapped into (0, 1), the cutoff to ``KEEP_SCORE``."""
        above = self.strengths(features) - self.cutoff + np.log(KEEP_SCORE / (1 - KEEP_SCORE))
        # Compared as strengths: rounding in exp() must not move a document across the cutoff.
        scores = 1 / (1 + np.exp(-np.clip(above, -500, 500)))
        kept = self.strengths(features) >= self.cutoff
        return np.where(kept, np.maximum(scores, KEEP_SCORE), np.minimum(scores, np.nextafter(KEEP_SCORE, 0)))


def fit_pairs(
    features: np.ndarray,
    good: np.ndarray,
    *,
    pairs: int = 40_000,
    penalty: float = 1.0,
    reject_share: float | None = None,
    seed: int = 11,
) -> StrengthModel:
    """Fits the model to random (good, bad) pairs of the given documents.

    ``reject_share`` is the quantile of the documents' strengths used as
    the cutoff; by default it is the share of bad documents among them.
    Without documents of both kinds nothing can be learnt: all strengths
    are then equal and every document is kept.
    """
    width = features.shape[1]
    liked, disliked = np.flatnonzero(good), np.flatnonzero(~good)
    if not len(liked) or not len(disliked):
        return StrengthModel(np.zeros(width), np.ones(width), np.zeros(width), 0.0)
    mean, scale = features.mean(0), features.std(0) + 1e-6
    z = np.clip((features - mean) / scale, -20, 20)
    rng = np.random.default_rng(seed)
    difference = z[rng.choice(liked, pairs)] - z[rng.choice(disliked, pairs)]
    weights = np.zeros(width)
    for _ in range(30):  # Newton's method on the logistic loss
        wrong = 1 / (1 + np.exp(np.clip(difference @ weights, -30, 30)))
        gradient = penalty * weights - difference.T @ wrong
        hessian = (difference * (wrong * (1 - wrong))[:, None]).T @ difference + penalty * np.eye(width)
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    share = len(disliked) / len(good) if reject_share is None else reject_share
    cutoff = float(np.quantile(z @ weights, share, method="midpoint"))
    return StrengthModel(mean, scale, weights, cutoff)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label_col: str = "quality",
    sample: int = 20_000,
    **options,
) -> StrengthModel:
    """Learns document quality from labelled documents (1 good, 0 bad).

    At most ``sample`` labelled documents are used, chosen by a hash of
    their id; only their features, a few numbers each, reach the driver.
    Labels that are null or belong to no document are ignored.
    """
    chosen = sample_by_id(
        labels.where(F.col(label_col).isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label_col).alias("label")),
        sample,
    )
    # Bounded by ``sample`` rows of two numbers, so sending it to every executor is safe.
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    measured = map_texts(labelled, lambda texts: [list(map(text_features, texts))], "features array<double>")
    rows = measured.join(F.broadcast(chosen), "doc_id").orderBy("doc_id").select("features", "label").collect()
    width = len(text_features(b""))
    features = np.array([r.features for r in rows]).reshape(-1, width)
    return fit_pairs(features, np.array([r.label == 1 for r in rows], bool), **options)


def score_quality(docs: DataFrame, model: StrengthModel) -> DataFrame:
    """Per document: doc_id, score (0 to 1, higher is better), predicted (1: keep).

    Every whole text is scored, one row out for each row in.  A null text
    counts as an empty one.
    """

    def columns(texts: list[bytes]) -> list:
        scores = model.scores(np.array(list(map(text_features, texts))))
        return [scores, (scores >= KEEP_SCORE).astype(np.int32)]

    return map_texts(docs, columns, "score double, predicted int")


def good_quality(text: Column, model: StrengthModel) -> Column:
    """Whether a text reaches the model's cutoff; a null text counts as an empty one."""

    @F.pandas_udf("boolean")
    def reaches(texts: pd.Series) -> pd.Series:
        features = np.array([text_features(text) for text in texts]).reshape(len(texts), -1)
        return pd.Series(model.scores(features) >= KEEP_SCORE)

    return reaches(F.coalesce(text, F.lit("")).cast("binary"))


def held_out(id_col: str = "doc_id"):
    """Documents whose labels are kept for evaluation: a quarter, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Scores every document; labels of held-out documents are never learnt from."""
    docs = read_table(spark, tables, "documents")
    model = fit_quality(docs, read_table(spark, tables, "labels").where(~held_out()))
    return score_quality(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
