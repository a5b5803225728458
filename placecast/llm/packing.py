"""Batches with little padding: optimal length buckets, then a token budget inside each bucket.

All sequences of a batch are padded to the upper bound of their bucket.  Dynamic
programming over the global histogram of lengths finds the bucket bounds with
the least padding in total.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.stages import cut_lineage
from .common import read
from .token_counts import default_tokenizer, with_token_count

CONTEXT = 2048
BUCKETS = 16
BATCH_TOKENS = 32_768
GROUP_ROWS = 2048


def optimal_bounds(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` buckets that minimise padding; ``lengths`` ascending and distinct."""
    n = len(lengths)
    if not n:
        return []
    rows = np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    # Padded size of a bucket over lengths i..j is lengths[j] * rows in it; real tokens are the same for every choice.
    best = lengths * rows[1:]
    back = np.zeros((min(buckets, n), n), np.int64)
    for b in range(1, len(back)):
        cost = np.full((n, n), np.inf)
        j, i = np.tril_indices(n, -1)  # the last bucket starts after i
        cost[j, i] = best[i] + lengths[j] * (rows[j + 1] - rows[i + 1])
        at = cost.argmin(axis=1)
        least = cost[np.arange(n), at]
        back[b] = np.where(least < best, at, -1)
        best = np.minimum(best, least)
    bounds, j = [], n - 1
    for b in range(len(back) - 1, 0, -1):
        if back[b, j] >= 0:
            bounds.append(int(lengths[j]))
            j = back[b, j]
    return sorted([*bounds, int(lengths[j])])


def pack(
    df: DataFrame, key: str, length: str, context: int = CONTEXT, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS
) -> DataFrame:
    """Assign every row's sequence to a padded batch.

    A sequence longer than ``context`` is cut into pieces of at most that many
    tokens, so nothing is dropped.  Returns one row per piece: ``key``, piece
    (from 0), first_token, n_tokens, bucket (the padded length), batch_id.
    Batches of one bucket hold at most ``batch_tokens`` padded tokens.  Null and
    zero lengths give one empty piece; repeated keys are packed as often as they
    occur.  ``df`` is read more than once: pass a stored table.
    """
    if batch_tokens < context:
        raise ValueError("a batch must hold at least one full context")
    n = F.greatest(F.coalesce(F.col(length), F.lit(0)), F.lit(0)).cast("long")
    last = F.greatest(F.floor((n - 1) / context), F.lit(0)).cast("long")
    pieces = df.select(
        F.col(key).alias("key"), n.alias("n"), F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("piece")
    ).select(
        "key", "piece", (F.col("piece") * context).alias("first_token"),
        F.least(F.col("n") - F.col("piece") * context, F.lit(context)).cast("long").alias("n_tokens"),
    )
    histogram = pieces.groupBy("n_tokens").count().toPandas().sort_values("n_tokens")  # context + 1 rows at most
    lengths, counts = histogram["n_tokens"].to_numpy(), histogram["count"].to_numpy()
    bounds = optimal_bounds(lengths, counts, buckets)
    which = np.searchsorted(bounds, lengths)
    held = np.bincount(which, counts, minlength=len(bounds)) if len(bounds) else np.zeros(0)
    table = df.sparkSession.createDataFrame(
        pd.DataFrame({
            "n_tokens": lengths,
            "bucket": [int(bounds[b]) for b in which],
            "fit": [batch_tokens // max(1, int(bounds[b])) for b in which],
            "groups": [int(np.ceil(held[b] / GROUP_ROWS)) for b in which],
        }),
        "n_tokens long, bucket long, fit long, groups long",
    )
    # A bucket's rows are dealt by hash to groups of about GROUP_ROWS rows, however many rows share a length.
    dealt = pieces.join(F.broadcast(table), "n_tokens").withColumn(
        "part", F.pmod(F.xxhash64(F.col("key"), F.col("piece")), F.col("groups"))
    )
    order = Window.partitionBy("bucket", "part").orderBy("key", "piece")
    number = F.floor((F.row_number().over(order) - 1) / F.col("fit")).cast("string")
    return dealt.withColumn("number", number).select(
        F.col("key").alias(key), "piece", "first_token", "n_tokens", "bucket",
        F.concat_ws("-", F.col("bucket").cast("string"), F.col("part").cast("string"), "number").alias("batch_id"),
    )


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Count the tokens of every document (doc_id, text) once, then pack the documents."""
    counted = with_token_count(docs.select("doc_id", "text"), "text", tokenizer_path or default_tokenizer())
    return pack(cut_lineage(counted.select("doc_id", "n_tokens"), "lengths"), "doc_id", "n_tokens")


def document_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training batches over all documents."""
    return pack_documents(read(spark, base_dir, "documents"))
