"""Exact top-k inner products as a Voronoi join.

Vectors get one more component that makes all of them equally long, which turns
the largest inner products into the smallest distances.  Queries are grouped by
their nearest pivot.  Summaries of the pivots' cells give every group a distance
within which all its queries have k neighbours; only vectors that can lie so
close to one of its queries are sent to the group, where they are compared in
blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.stages import cut_lineage
from .common import mix, read

QUERIES_PER_GROUP = 1000
ROWS_PER_BLOCK = 8192
MAX_PIVOTS = 256


def _matrix(column: pd.Series, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors end in zeros."""
    out = np.zeros((len(column), width))
    for i, v in enumerate(column):
        out[i, : len(v)] = v
    return out


def top_inner_products(queries: DataFrame, vectors: DataFrame, key: str, vector: str, k: int = 10) -> DataFrame:
    """For each query the ``k`` other rows of ``vectors`` with the largest inner product, ties to the smaller key.

    Both tables hold ``key`` (distinct long) and ``vector`` (array of whole
    numbers); a row never meets the row of its own key.  Rows without a key and
    rows whose vector is null or holds a null take no part; shorter vectors count as padded with zeros.
    Returns query_id, rank (from 1), ``key`` and score; fewer than ``k`` rows for
    a query if there are fewer candidates.  Both inputs are read repeatedly: pass
    stored tables.
    """
    spark = vectors.sparkSession

    def usable(df: DataFrame) -> DataFrame:
        v = F.col(vector).cast("array<long>")
        return df.select(F.col(key).alias("id"), v.alias("v")).where(F.col("id").isNotNull() & F.col("v").isNotNull() & ~F.exists("v", lambda x: x.isNull()))

    queries, vectors = usable(queries), usable(vectors)
    norm = F.aggregate("v", F.lit(0).cast("long"), lambda s, x: s + x * x)
    width, rows, longest = vectors.agg(F.max(F.size("v")), F.count("id"), F.max(norm)).first()
    more_width, n_queries, query_norm = queries.agg(F.max(F.size("v")), F.count("id"), F.max(norm)).first()
    out = f"query_id long, {key} long, score long"
    if not rows or not n_queries:
        return spark.createDataFrame([], out).withColumn("rank", F.lit(1)).select("query_id", "rank", key, "score")
    if longest * query_norm >= 1 << 104:
        raise ValueError("components are too large for exact products")
    width = max(width, more_width)
    pivots = min(MAX_PIVOTS, 1 + n_queries // QUERIES_PER_GROUP)
    # Any choice of pivots gives right results; a hash of the key picks a few vectors.
    chosen = vectors.orderBy(F.xxhash64("id"), "id").limit(pivots).toPandas()["v"]
    centre = np.hstack([_matrix(chosen, width), np.zeros((len(chosen), 1))])
    centre[:, -1] = np.sqrt(np.maximum(longest - (centre**2).sum(axis=1), 0))

    def distances(v: pd.Series, is_query: bool) -> np.ndarray:
        x = _matrix(v, width)
        more = np.zeros(len(x)) if is_query else np.sqrt(np.maximum(longest - (x**2).sum(axis=1), 0))
        x = np.hstack([x, more[:, None]])
        return np.sqrt(np.maximum((x**2).sum(axis=1)[:, None] + (centre**2).sum(axis=1) - 2 * x @ centre.T, 0))

    def cells(df: DataFrame, is_query: bool) -> pd.DataFrame:
        def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for b in batches:
                d = distances(b["v"], is_query)
                yield pd.DataFrame({"cell": d.argmin(axis=1), "far": d.min(axis=1)})

        found = df.mapInPandas(nearest, "cell int, far double")
        return found.groupBy("cell").agg(F.count("far").alias("n"), F.max("far").alias("far")).toPandas()

    held, asked = cells(vectors, False), cells(queries, True)
    between = np.sqrt(((centre[:, None] - centre[None]) ** 2).sum(axis=2))
    slack = 1e-6 * (1 + float(longest + query_norm) ** 0.5)
    reach, parts = np.full(len(centre), -1.0), np.ones(len(centre), np.int64)
    for cell, n, far in asked.itertuples(index=False):
        # All of a cell's vectors lie within this distance of the group's pivot; the nearest cells with k + 1 rows bound the k-th neighbour.
        bound = between[cell, held["cell"]] + held["far"].to_numpy()
        order = np.argsort(bound)
        full = np.searchsorted(held["n"].to_numpy()[order].cumsum(), k + 1)
        reach[cell] = bound[order[full]] + 2 * far + slack if full < len(order) else np.inf
        parts[cell] = -(-n // QUERIES_PER_GROUP)
    blocks = int(-(-rows // ROWS_PER_BLOCK))

    def send_queries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            cell = distances(b["v"], True).argmin(axis=1)
            part = mix(b["id"].to_numpy(np.uint64)).astype(np.int64) % parts[cell]
            sent = pd.DataFrame({"cell": cell, "part": part, "id": b["id"], "v": b["v"]})
            for block in range(blocks):
                yield sent.assign(block=block)

    def send_vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            d, block = distances(b["v"], False), b["id"] % blocks
            for cell in np.flatnonzero(reach >= 0):
                near = d[:, cell] <= reach[cell]
                for part in range(parts[cell]):
                    yield pd.DataFrame({"cell": cell, "part": part, "id": b["id"][near], "v": b["v"][near], "block": block[near]})

    def compare(asked: pd.DataFrame, near: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(near):
            return pd.DataFrame({"query_id": [], key: [], "score": []}).astype("int64")
        near = near.sort_values("id")
        ids, data, found = near["id"].to_numpy(), _matrix(near["v"], width), []
        for at in range(0, len(asked), 256):
            own = asked["id"].to_numpy()[at : at + 256]
            score = _matrix(asked["v"].iloc[at : at + 256], width) @ data.T
            score[own[:, None] == ids] = -np.inf
            best = np.argsort(-score, axis=1, kind="stable")[:, :k]
            found.append(pd.DataFrame({
                "query_id": np.repeat(own, best.shape[1]), key: ids[best].ravel(), "score": np.take_along_axis(score, best, 1).ravel(),
            }))
        found = pd.concat(found)
        return found[found["score"] > -np.inf].astype("int64")

    sent = "cell int, part int, block int, id long, v array<int>" if max(longest, query_norm) < 1 << 60 else "cell int, part int, block int, id long, v array<long>"
    by = ["cell", "part", "block"]
    near = (
        queries.mapInPandas(send_queries, sent).groupBy(*by)
        .cogroup(vectors.mapInPandas(send_vectors, sent).groupBy(*by))
        .applyInPandas(compare, out)
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), key)
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", key, "score")


def nearest_embeddings(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best matches of every hundredth embedding among all others, in steps of 1/1024.

    Embeddings that are null or hold null or non-finite components take no part.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    vectors = read(spark, base_dir, "embeddings").where(F.col("embedding").isNotNull() & F.forall("embedding", finite)).select("vec_id", whole.alias("v"))
    vectors = cut_lineage(vectors, "vectors")
    return top_inner_products(vectors.where("vec_id % 100 = 0"), vectors, "vec_id", "v", k)
