"""Hard negatives by a vertical scan of vectors, dimension after dimension.

For an anchor, a negative is hard if it scores high, but clearly below one of the
anchor's positives.  Vectors are held in blocks of columns.  An anchor reads the
columns in descending order of its own magnitudes; after each few columns, the
least and greatest value of the remaining ones bound every row's final score, and
rows that can no longer be among the results leave the set of candidates.  What
remains after the last column has exact scores.

Anchors are broadcast in passes of bounded size and meet every row of the table;
no row is shuffled but those among the best of their task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.stages import cut_lineage
from .common import read

#: Components of the anchors that one pass broadcasts (32 MB).
COMPONENTS_PER_PASS = 1 << 22
#: One row in so many is scanned first: what it shows spares most rows in the full scan.
SAMPLED = 64
#: Columns read before the candidates are bounded for the first time; then twice as many each time.
FIRST_COLUMNS = 8
_LONG = np.iinfo(np.int64)
_FOUND = "anchor long, part int, id long, score long"


def _rows_of(vectors: pd.Series, width: int) -> np.ndarray:
    """Whole numbers, one row a vector; shorter vectors end in zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


class Columns:
    """A block of vectors by columns, in the narrowest number type that holds all products exactly."""

    def __init__(self, rows: np.ndarray):
        self.whole = np.ascontiguousarray(rows.T)
        self.low, self.high = self.whole.min(axis=1), self.whole.max(axis=1)
        self.largest = float(np.abs(self.whole.astype(float)).max(initial=0))
        self._as = {}

    def typed(self, anchor: np.ndarray) -> tuple[np.ndarray, ...]:
        bound = np.abs(anchor.astype(float)).sum() * self.largest
        kind = float if bound < 1 << 52 else np.int64 if bound < 1 << 62 else object
        if kind not in self._as:
            self._as[kind] = self.whole.astype(kind), self.low.astype(kind), self.high.astype(kind)
        return anchor.astype(kind), *self._as[kind]


def best_in_windows(block: Columns, anchor: np.ndarray, at: np.ndarray, windows: list[tuple], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window (low, high, least useful score) a superset of the ``k`` best rows among ``at`` whose score lies in it.

    Returns (row numbers, exact scores) for every window; rows that tie with the k-th best are kept.
    """
    a, data, low, high = block.typed(anchor)
    order = np.argsort(-np.abs(anchor.astype(float)), kind="stable")
    ends = np.stack([a * low, a * high])[:, order]
    # What the columns from here on add at least and at most.
    least, most = (np.r_[np.cumsum(e[::-1])[::-1], ends.dtype.type(0) if ends.dtype != object else 0] for e in (ends.min(axis=0), ends.max(axis=0)))
    score, done, step = np.zeros(len(at), a.dtype), 0, FIRST_COLUMNS
    useful = [max(w[0], w[2]) for w in windows]
    while done < len(order) and len(at):
        columns = order[done : done + step]
        part = data[columns] if len(at) == data.shape[1] else data[columns[:, None], at]
        score = score + a[columns] @ part
        done, step = done + len(columns), 2 * step
        alive = np.zeros(len(at), bool)
        for i, (lowest, highest, _) in enumerate(windows):
            inside = (score + least[done] >= lowest) & (score + most[done] <= highest)
            if inside.sum() >= k:
                sure = score[inside] + least[done]
                useful[i] = max(useful[i], np.partition(sure, len(sure) - k)[len(sure) - k] if sure.dtype != object else sorted(sure)[-k])
            alive |= (score + most[done] >= useful[i]) & (score + least[done] <= highest)
        at, score = at[alive], score[alive]
    found = []
    for (_, highest, _), least_useful in zip(windows, useful):
        hit = (score >= least_useful) & (score <= highest)
        found.append((at[hit], score[hit]))
    return found


def _scan(vectors: DataFrame, anchors: pd.DataFrame, width: int, same_label: bool, k: int) -> DataFrame:
    """The best ``k`` rows for every window of every anchor (anchor, part, id, score, rank).

    ``anchors`` holds id, label, v and windows (lists of low, high, least useful score); a row meets anchors of its own label or of the others.
    """
    matrix = _rows_of(anchors["v"], width)
    shared = vectors.sparkSession.sparkContext.broadcast((anchors["id"].to_numpy(), anchors["label"].to_numpy(), matrix, anchors["windows"].tolist()))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own_id, own_label, own, windows = shared.value
        best = [[(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in w] for w in windows]
        windows = [list(w) for w in windows]
        for b in batches:
            if not len(b):
                continue
            ids, labels, block = b["id"].to_numpy(), b["label"].to_numpy(), Columns(_rows_of(b["v"], width))
            rows = {label: np.flatnonzero((labels == label) == same_label) for label in np.unique(own_label)}
            for n in range(len(own)):
                at = rows[own_label[n]]
                if same_label:
                    at = at[ids[at] != own_id[n]]
                for i, (hit, score) in enumerate(best_in_windows(block, own[n], at, windows[n], k)):
                    if not len(hit):
                        continue
                    # Beyond 64 bits scores count as equal.
                    score = np.clip(score, _LONG.min, _LONG.max).astype(np.int64) if score.dtype == object else score.astype(np.int64)
                    all_ids, all_scores = np.r_[best[n][i][0], ids[hit]], np.r_[best[n][i][1], score]
                    order = np.lexsort((all_ids, ~all_scores))[:k]
                    best[n][i] = all_ids[order], all_scores[order]
                    if len(order) == k:
                        low, high, useful = windows[n][i]
                        windows[n][i] = (low, high, max(useful, int(all_scores[order[-1]])))
        for first in range(0, len(own), 1000):
            parts = [(own_id[n], i, *best[n][i]) for n in range(first, min(first + 1000, len(own))) for i in range(len(best[n]))]
            count = [len(p[2]) for p in parts]
            if sum(count):
                yield pd.DataFrame({
                    "anchor": np.repeat([p[0] for p in parts], count), "part": np.repeat([p[1] for p in parts], count),
                    "id": np.concatenate([p[2] for p in parts]), "score": np.concatenate([p[3] for p in parts]),
                })

    by_score = Window.partitionBy("anchor", "part").orderBy(F.desc("score"), "id")
    found = vectors.mapInPandas(scan, _FOUND)
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)


def _best(vectors: DataFrame, anchors: pd.DataFrame, width: int, same_label: bool, k: int) -> DataFrame:
    """``_scan`` of all rows, after one of a sample: its k-th best scores are the least that can be of use."""
    sample = vectors.where(F.pmod(F.xxhash64("id"), F.lit(SAMPLED)) == 0)
    # At most one number for each window of the anchors of this pass.
    known = {(r.anchor, r.part): r.score for r in _scan(sample, anchors, width, same_label, k).where(F.col("rank") == k).collect()}
    bounded = [
        [(low, high, known.get((one, i), least)) for i, (low, high, least) in enumerate(w)] for one, w in zip(anchors["id"], anchors["windows"])
    ]
    return _scan(vectors, anchors.assign(windows=bounded), width, same_label, k)


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, key: str = "id", vector: str = "v", label: str = "label",
    positives: int = 5, k: int = 10, low: int = 30, high: int = 90,
) -> DataFrame:
    """The ``k`` best negatives for each of an anchor's ``positives`` best rows of its own label.

    A negative has another label and a score (inner product with the anchor) between ``low`` and ``high`` percent of the positive's.
    Both tables hold ``key`` (distinct long), ``label`` (whole number) and ``vector`` (array of whole numbers); a row is
    no positive of itself.  Rows with a null in any of the three take no part; shorter vectors count as padded with
    zeros.  Ties go to the smaller key.  Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score; none for an anchor without positives or without negatives in range.  ``vectors`` is read
    repeatedly: pass a stored table.
    """
    spark = vectors.sparkSession

    def usable(df: DataFrame) -> DataFrame:
        v = F.col(vector).cast("array<long>")
        rows = df.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), v.alias("v")).dropna()
        return rows.where(~F.exists("v", lambda x: x.isNull()))

    vectors, anchors = usable(vectors), usable(anchors)
    width = max(vectors.agg(F.max(F.size("v"))).first()[0] or 1, 1)
    n, widest = anchors.agg(F.count("id"), F.max(F.size("v"))).first()
    width = max(width, widest or 1)
    passes = -(-n * width // COMPONENTS_PER_PASS)
    out = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    results = spark.createDataFrame([], out)
    for turn in range(passes):
        own = anchors.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == turn).toPandas()
        anything = (float("-inf"), float("inf"), float("-inf"))
        best = _best(vectors, own.assign(windows=[[anything]] * len(own)), width, True, positives)
        # At most ``positives`` rows for each anchor of this pass.
        best = best.select("anchor", "rank", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).toPandas()
        best = best.sort_values(["anchor", "rank"])
        best["part"] = best["rank"] - 1
        # Whole numbers between low and high percent of the positive's score.
        windows = {
            one: [(-(-low * int(s) // 100), high * int(s) // 100, float("-inf")) for s in group["positive_score"]]
            for one, group in best.groupby("anchor")
        }
        own = own[own["id"].isin(windows.keys())]
        if not len(own):
            continue
        negatives = _best(vectors, own.assign(windows=own["id"].map(windows)), width, False, k)
        chosen = spark.createDataFrame(best[["anchor", "part", "positive_id", "positive_score"]], "anchor long, part int, positive_id long, positive_score long")
        found = negatives.join(F.broadcast(chosen), ["anchor", "part"]).select(
            F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        )
        results = results.union(cut_lineage(found, "negatives"))
    return results


def embedding_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding among all others, in steps of 1/256.

    Embeddings that are null or hold null or non-finite components take no part, nor do those without a label.  Every
    seventh has its label moved on by one, as if mislabelled, so that near neighbours with other labels exist.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read(spark, base_dir, "embeddings").where(F.col("embedding").isNotNull() & F.forall("embedding", finite))
    vectors = cut_lineage(rows.select(F.col("vec_id").alias("id"), label.alias("label"), whole.alias("v")), "vectors")
    return hard_negatives(vectors, vectors.where("id % 100 = 0"))
