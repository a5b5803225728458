"""Text quality as a pairwise ranking.

A Bradley-Terry model gives each text a strength, linear in features of its
writing, such that the better text of a pair wins with the logistic probability
of the difference in strength.  It is fitted by logistic loss on feature
differences of (good, bad) pairs of labelled texts.  The cut-off is a quantile of
the strengths: the share of labelled texts that are bad.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read, utf8

#: At most so many labelled texts are used for fitting, chosen by a hash of their id.
MAX_LABELLED = 20_000
PAIRS = 200_000
#: So many pairs are held in memory at once.
PAIRS_PER_BLOCK = 10_000
#: The score that texts at the cut-off get.
THRESHOLD = 0.3

_PUNCTUATION = np.frombuffer(string.punctuation.encode(), np.uint8)


def features(text: bytes) -> np.ndarray:
    """How a text is written, not what it says: shares of characters, repetition, word lengths."""
    if not text:
        return np.zeros(len(_PUNCTUATION) + 13)
    count = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / len(text)
    words = text.split()
    n = max(1, len(words))
    often = Counter(words)
    lines = [x for x in text.split(b"\n") if x.strip()]
    shares = [
        count[65:91].sum(), count[97:123].sum(), count[48:58].sum(), count[128:].sum(), count[10], count[32], count[:9].sum(),
        1 - len(set(lines)) / max(1, len(lines)),
        max(often.values(), default=0) / n,
        sum(map(eq, words, words[1:])) / n,
    ]
    rest = [np.log1p(len(text) / n), np.log1p(len(often)) / np.log1p(n), np.log1p(n) / 10]
    return np.concatenate([np.sqrt(count[_PUNCTUATION]), np.sqrt(shares), rest])


@dataclass(frozen=True)
class Ranking:
    """A fitted model: feature scale, weights, and the strength at the cut-off."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def expand(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.scale, -8, 8)
        return np.hstack([z, np.abs(z)])

    def strength(self, x: np.ndarray) -> np.ndarray:
        return self.expand(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        """0 to 1, rising with strength; ``THRESHOLD`` at the cut-off."""
        shift = np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(self.strength(x) - self.cut + shift, -30, 30)))


def fit_ranking(x: np.ndarray, good: np.ndarray, pairs: int = PAIRS, ridge: float = 1e-3, seed: int = 7) -> Ranking:
    """Fit strengths to random (good, bad) pairs; without both kinds every text gets the same score, above the cut-off."""
    mean, scale = (x.mean(axis=0), x.std(axis=0) + 1e-3) if len(x) else (np.zeros(1), np.ones(1))
    flat = Ranking(mean, scale, np.zeros(2 * len(mean)), -1.0)
    if good.all() or not good.any():
        return flat
    z = flat.expand(x)
    rng = np.random.default_rng(seed)
    winners, losers = rng.choice(np.flatnonzero(good), pairs), rng.choice(np.flatnonzero(~good), pairs)
    w = np.zeros(z.shape[1])
    for _ in range(25):  # Newton steps on the mean of log(1 + exp(-difference @ w)) + ridge
        slope, bend = ridge * w, ridge * np.eye(len(w))
        for at in range(0, pairs, PAIRS_PER_BLOCK):
            difference = z[winners[at : at + PAIRS_PER_BLOCK]] - z[losers[at : at + PAIRS_PER_BLOCK]]
            lost = 1 / (1 + np.exp(np.clip(difference @ w, -30, 30)))
            slope -= difference.T @ lost / pairs
            bend += (difference * (lost * (1 - lost))[:, None]).T @ difference / pairs
        step = np.linalg.solve(bend, slope)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return Ranking(mean, scale, w, float(np.quantile(z @ w, 1 - good.mean())))


def learn_ranking(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Ranking:
    """Fit on at most ``max_labelled`` rows of ``labels`` (doc_id, quality 0 or 1) and their texts in ``docs``.

    Labels that are null or belong to no document are not used.
    """
    chosen = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_labelled)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"good": b["quality"] == 1, "x": [features(t) for t in b["text"]]})

    texts = docs.select("doc_id", utf8("text").alias("text")).join(F.broadcast(chosen), "doc_id")
    rows = texts.mapInPandas(describe, "good boolean, x array<double>").toPandas()
    width = len(features(b""))
    x = np.array(rows["x"].tolist(), dtype=float).reshape(-1, width)
    order = np.lexsort((*x.T, rows["good"]))  # the same fit in whatever order the rows arrive
    return fit_ranking(x[order], rows["good"].to_numpy(bool)[order])


def with_quality(df: DataFrame, text: str, model: Ranking, out: str = "score") -> DataFrame:
    """Add the quality score of ``text``; null texts are scored as empty ones. All rows and other columns stay."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series(dtype=float)
        return pd.Series(model.score(np.array([features(t) for t in texts])))

    return df.withColumn(out, score(utf8(text)))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the documents, whose labels are never learnt."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def train(spark: SparkSession, base_dir: str) -> Ranking:
    labels = read(spark, base_dir, "labels").where(~held_out())
    return learn_ranking(read(spark, base_dir, "documents"), labels)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score and decision for every document."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    return with_quality(docs, "text", train(spark, base_dir)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
