"""Exact ranked search of texts as a search for large inner products.

A document is a vector of impacts, one for each term it shares with the searched
items; an item is a vector of term weights.  Within a task, impact vectors are ordered
by length and cut into buckets.  By the Cauchy-Schwarz inequality no document of
a bucket can score above the product of the lengths, so an item skips all
buckets from the first that is too short for its results.  Inside a bucket the
item's heaviest terms alone bound every document's score.  Only documents that
pass are scored, in whole numbers.

Items are broadcast in passes of bounded size; documents are tokenized once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.stages import cut_lineage
from .common import LETTERS, may_contain, membership_filter, read, utf8, word_ids

#: Terms of the items that one pass broadcasts (24 bytes each).
TERMS_PER_PASS = 1 << 20
BUCKET = 1000
#: One document in so many is searched first: its best scores are the least that can be of use.
SAMPLED = 64
#: An item's heaviest terms are read first, up to this share of its squared length.
HEAVY = 0.8
_FOUND = "item int, id long, score long"


def impacts(count: np.ndarray, n: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """What each occurrence count adds per unit of term weight, in documents of ``n`` terms."""
    length = 75 + (25 * n * n_docs) // max(n_terms, 1)
    return (1_000_000_000 * count) // (1000 * count + 12 * length)


@dataclass
class Item:
    """An item's terms (as numbers), heaviest first, with their whole weights."""

    terms: np.ndarray
    weights: np.ndarray

    def __post_init__(self):
        order = np.argsort(-self.weights, kind="stable")
        self.terms, self.weights = self.terms[order], self.weights[order]
        squares = np.cumsum(self.weights.astype(float) ** 2)
        self.length = float(np.sqrt(squares[-1]))
        self.heavy = int(np.searchsorted(squares, HEAVY * squares[-1])) + 1
        self.rest = float(np.sqrt(max(squares[-1] - squares[self.heavy - 1], 0.0)))


class Bucket:
    """Documents of similar length: their impacts by document and by term."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, begin: np.ndarray, terms: np.ndarray, impact: np.ndarray, n_terms: int):
        self.ids, self.lengths, self.begin, self.terms, self.impact = ids, lengths, begin, terms, impact
        order = np.argsort(terms, kind="stable")
        self.doc, self.by_term = np.repeat(np.arange(len(ids)), np.diff(begin))[order], impact[order].astype(float)
        self.first = np.searchsorted(terms[order], np.arange(n_terms + 1))

    def candidates(self, item: Item, useful: float) -> np.ndarray:
        """Documents whose score may reach ``useful``, by the item's heavy terms and the length of what is left."""
        start, end = self.first[item.terms[: item.heavy]], self.first[item.terms[: item.heavy] + 1]
        count = end - start
        at = np.repeat(start - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum())
        value = self.by_term[at]
        known = np.bincount(self.doc[at], value * np.repeat(item.weights[: item.heavy], count), len(self.ids))
        seen = np.bincount(self.doc[at], value**2, len(self.ids))
        bound = known + item.rest * np.sqrt(np.maximum(self.lengths**2 - seen, 0))
        return np.flatnonzero(bound * (1 + 1e-9) + 1 >= useful)

    def scores(self, rows: np.ndarray, weight_of: np.ndarray) -> np.ndarray:
        """Exact scores, given the item's weight of every term."""
        count = self.begin[rows + 1] - self.begin[rows]
        first = np.r_[0, np.cumsum(count)[:-1]]
        at = np.repeat(self.begin[rows] - first, count) + np.arange(count.sum())
        return np.add.reduceat(weight_of[self.terms[at]] * self.impact[at], first)


def buckets(ids: np.ndarray, begin: np.ndarray, terms: np.ndarray, impact: np.ndarray, n_terms: int, size: int = BUCKET) -> Iterator[Bucket]:
    """Cut documents (each with at least one term) into buckets, longest impact vectors first."""
    lengths = np.sqrt(np.add.reduceat(impact.astype(float) ** 2, begin[:-1])) if len(ids) else np.zeros(0)
    order = np.argsort(-lengths, kind="stable")
    for at in range(0, len(ids), size):
        rows = order[at : at + size]
        count = begin[rows + 1] - begin[rows]
        first = np.r_[0, np.cumsum(count)]
        place = np.repeat(begin[rows] - first[:-1], count) + np.arange(first[-1])
        yield Bucket(ids[rows], lengths[rows], first, terms[place], impact[place], n_terms)


def _search(vectors: DataFrame, items: list[Item], useful: list[int], vocabulary: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """The ``k`` best documents (item, id, score, rank) for every item; ``useful`` holds the least score each item still needs."""
    shared = vectors.sparkSession.sparkContext.broadcast((items, useful, vocabulary))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        items, useful, vocabulary = shared.value
        useful = list(useful)
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in items]
        weight_of = np.zeros(len(vocabulary), np.int64)
        for b in batches:
            if not len(b):
                continue
            size = b["terms"].str.len().to_numpy(np.int64)
            term, count = np.concatenate(b["terms"].tolist()), np.concatenate(b["counts"].tolist()).astype(np.int64)
            number = np.minimum(np.searchsorted(vocabulary, term), len(vocabulary) - 1)
            own, doc = vocabulary[number] == term, np.repeat(np.arange(len(b)), size)
            number, count, doc = number[own], count[own], doc[own]
            size = np.bincount(doc, minlength=len(b))
            impact = impacts(count, b["n"].to_numpy(np.int64)[doc], n_docs, n_terms)
            some = size > 0
            begin = np.r_[0, np.cumsum(size[some])]
            ready = list(buckets(b["id"].to_numpy()[some], begin, number, impact, len(vocabulary)))
            for i, item in enumerate(items):
                weight_of[item.terms] = item.weights
                for bucket in ready:
                    if item.length * bucket.lengths[0] * (1 + 1e-9) + 1 < useful[i]:
                        break
                    rows = bucket.candidates(item, useful[i])
                    if not len(rows):
                        continue
                    score = bucket.scores(rows, weight_of)
                    hit = score >= useful[i]
                    if not hit.any():
                        continue
                    ids, score = np.r_[best[i][0], bucket.ids[rows[hit]]], np.r_[best[i][1], score[hit]]
                    order = np.lexsort((ids, -score))[:k]
                    best[i] = ids[order], score[order]
                    if len(order) == k:
                        useful[i] = max(useful[i], int(score[order[-1]]))
                weight_of[item.terms] = 0
        count = [len(ids) for ids, _ in best]
        if sum(count):
            yield pd.DataFrame({
                "item": np.repeat(np.arange(len(items)), count), "id": np.concatenate([ids for ids, _ in best]), "score": np.concatenate([s for _, s in best]),
            })

    by_score = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    return vectors.mapInPandas(search, _FOUND).withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)


def _terms_of(texts: DataFrame, known: np.ndarray | None = None) -> DataFrame:
    """Per text (id, text): n, the number of its terms, and the distinct ones (those that may be in ``known``) with their counts."""
    shared = None if known is None else texts.sparkSession.sparkContext.broadcast(known)

    def read_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for text in b["text"]:
                words = word_ids(text, LETTERS)
                own = words if shared is None else words[may_contain(shared.value, words)]
                term, count = np.unique(own.view(np.int64), return_counts=True)
                rows.append((len(words), term, count))
            yield pd.DataFrame(rows, columns=["n", "terms", "counts"]).assign(id=b["id"].array)

    return texts.mapInPandas(read_terms, "id long, n long, terms array<long>, counts array<int>")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for every item: item, rank (from 1), ``key``, score.

    Terms are runs of ASCII letters and digits and of all other characters beyond ASCII, A-Z in lower case.
    Rare terms weigh more, further occurrences add less and less, and long documents get less for each; a term
    that an item repeats counts each time.  Ties go to the smaller ``key``.  Keys are long.  Null texts have no
    terms.  Documents without a key count in the statistics but are not returned; items without one are left out,
    and items that share one are searched as one text.  Terms are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    searched = _terms_of(items.select(F.col(item).alias("id"), utf8(item_text).alias("text")).where("id IS NOT NULL"))
    wanted = searched.select("id", F.explode(F.arrays_zip("terms", "counts")).alias("t")).groupBy("id", F.col("t.terms").alias("term"))
    wanted = cut_lineage(wanted.agg(F.sum("t.counts").alias("times")), "items")
    vectors = _terms_of(docs.select(F.col(key).alias("id"), utf8(text).alias("text")), membership_filter(wanted, "term"))
    vectors = cut_lineage(vectors.where("n > 0"), "vectors")
    n_docs, n_terms = vectors.agg(F.count("n"), F.sum("n")).first()
    results = spark.createDataFrame([], f"{item} long, rank int, {key} long, score long")
    if not n_docs:
        return results
    holders = vectors.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("term").alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(n_docs) + 2) / (2 * F.col("df") + 1))).cast("long") * F.col("times")
    weighted = cut_lineage(wanted.join(holders, "term").select("id", "term", weight.alias("weight")).where("weight > 0"), "weights")
    vectors = vectors.where("id IS NOT NULL AND size(terms) > 0")
    passes = -(-weighted.count() // TERMS_PER_PASS)
    for turn in range(passes):
        own = weighted.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == turn).toPandas()
        if not len(own):
            continue
        vocabulary, number = np.unique(own["term"].to_numpy(), return_inverse=True)
        grouped = own.assign(term=number).groupby("id")
        ids, parts = zip(*[(one, Item(g["term"].to_numpy(), g["weight"].to_numpy())) for one, g in grouped])
        statistics = vocabulary, n_docs, n_terms, k
        sample = vectors.where(F.pmod(F.xxhash64("id"), F.lit(SAMPLED)) == 0)
        # One number for each item of this pass.
        known = {r["item"]: r["score"] for r in _search(sample, parts, [1] * len(parts), *statistics).where(F.col("rank") == k).collect()}
        best = _search(vectors, parts, [known.get(i, 1) for i in range(len(parts))], *statistics)
        names = spark.createDataFrame(list(enumerate(map(int, ids))), "item int, name long")
        found = best.join(F.broadcast(names), "item").select(F.col("name").alias(item), "rank", F.col("id").alias(key), "score")
        results = results.union(cut_lineage(found, "ranked"))
    return results


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return rank_documents(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))
