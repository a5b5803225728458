"""Near-duplicate documents: MinHash with tensored banding, then exact verification.

Two small collections of minhash bands are computed for every text.  A table key
is a pair of one band from each collection, so ``BANDS`` bands of each give
``BANDS**2`` tables at the cost of ``2 * BANDS`` bands.  Texts that share a key
become candidates; candidates are compared on their full shingle sets.

Texts with equal sets count as one from the start.  Candidates form clusters,
and large clusters are compared block against block, so no task grows with the
largest group of copies.  A comparison returns each text with the smallest one
that links lead to, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.stages import cut_lineage
from .common import may_contain, membership_filter, mix, read, small_batches, utf8, with_row_key, word_ids
from .components import components

#: Two texts with similarity 0.8 share a key with a probability of 1 - 2 * (1 - 0.8**ROWS)**BANDS, over 0.9998.
BANDS, ROWS = 18, 4
_FACTORS = np.random.default_rng(3).integers(0, 1 << 63, 2 * BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
_BLOCK = 100


def shingles(text: bytes, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words; of the whole sequence if it is shorter; none without words."""
    ids = word_ids(text)
    n = len(ids) - words + 1
    if not len(ids):
        return ids
    size = words if n > 0 else len(ids)
    h = np.full(max(n, 1), size, np.uint64)
    for i in range(size):
        h = mix(h ^ ids[i : i + len(h)])
    return np.unique(h)


def bands(grams: np.ndarray) -> np.ndarray:
    """The text's 2 * BANDS bands, each a hash of ROWS minhashes; the first half is the first collection."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max)
    for at in range(0, len(grams), 4096):
        np.minimum(least, (_FACTORS[:, None] * grams[at : at + 4096]).min(axis=1), out=least)
    band = np.arange(2 * BANDS, dtype=np.uint64)
    for row in least.reshape(2 * BANDS, ROWS).T:
        band = mix(band ^ row) + np.uint64(1)
    return band


def linked_texts(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """(first, other) for every text that links (similarity of at least ``percent``) connect with an earlier one.

    ``first`` is the earliest text that links lead to.  A search from it compares
    it with all texts not yet reached, then goes on from those it reached.
    """
    size = np.array([len(s) for s in sets])
    values, gram = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), size)
    by_gram = np.argsort(gram, kind="stable")
    holders, first = owner[by_gram], np.r_[0, np.cumsum(np.bincount(gram, minlength=len(values)))]
    begin = np.r_[0, np.cumsum(size)]
    left, found = np.ones(len(sets), bool), []
    for start in range(len(sets)):
        reached = [start] if left[start] else []
        left[start] = False
        while reached and left.any():
            one = reached.pop()
            own = gram[begin[one] : begin[one + 1]]
            counts = first[own + 1] - first[own]
            places = np.repeat(first[own] - np.r_[0, np.cumsum(counts)[:-1]], counts) + np.arange(counts.sum())
            common = np.bincount(holders[places], minlength=len(sets))
            linked = np.flatnonzero(left & (100 * common >= percent * (size[one] + size - common)))
            left[linked] = False
            reached.extend(linked)
            found.extend((start, other) for other in linked)
    return found


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Connect the same nodes as ``pairs`` (id, first) do, with far fewer links where many nodes share few firsts.

    A node and all its firsts belong together: one link from each of them to the
    smallest first says the same.
    """
    lowest = F.min("first").over(Window.partitionBy("id"))
    starred = cut_lineage(pairs.withColumn("lowest", lowest), "stars")
    return starred.select("id", "lowest").union(starred.select("first", "lowest")).distinct()


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles have a Jaccard similarity of at least ``percent`` / 100.

    ``key`` is a long, distinct for each row; rows without one are left out.
    Words are runs without white space, A-Z in lower case.  Returns for every
    document ``key``, n_shingles, component_id (the smallest key that links lead
    to, its own included) and kept (whether that is its own).  Null texts and
    texts without words have no shingles and are linked with nothing.  ``docs`` is
    read twice: pass a stored table.
    """
    plain = docs.select(F.col(key).alias("id"), utf8(text).alias("text")).where("id IS NOT NULL")

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for one, data in zip(b["id"], b["text"]):
                grams = shingles(data, words)
                total = np.array([grams.sum(dtype=np.uint64), mix(grams + np.uint64(1)).sum(dtype=np.uint64)])
                rows.append((one, len(grams), *total.view(np.int64), bands(grams).view(np.int64) if len(grams) else []))
            yield pd.DataFrame(rows, columns=["id", "n_shingles", "sum_1", "sum_2", "bands"])

    signed = cut_lineage(plain.mapInPandas(sign, "id long, n_shingles long, sum_1 long, sum_2 long, bands array<long>"), "bands")
    same = ["n_shingles", "sum_1", "sum_2"]
    # One text stands for all with the same set.
    texts = signed.where("n_shingles > 0").groupBy(*same).agg(F.min(F.struct("id", "bands")).alias("first"))
    bands_of = cut_lineage(texts.select("first.id", F.posexplode("first.bands").alias("place", "band")), "texts")
    shared = bands_of.groupBy("band").count().where("count > 1").select("band")
    sides = bands_of.join(shared, "band").groupBy("id").agg(
        F.collect_list(F.when(F.col("place") < BANDS, F.col("band"))).alias("left"),
        F.collect_list(F.when(F.col("place") >= BANDS, F.col("band"))).alias("right"),
    )
    keys = sides.select("id", "right", F.explode("left").alias("one")).select(
        "id", F.explode(F.transform("right", lambda other: F.xxhash64("one", other))).alias("key")
    )
    keys = cut_lineage(keys, "keys")
    buckets = keys.groupBy("key").agg(F.min("id").alias("first"), F.count("id").alias("n")).where("n > 1")
    shared_by = keys.join(buckets, "key").select("id", "first").distinct()
    clusters = components(_to_smallest(shared_by), "id", "lowest")

    # A cluster of n texts is dealt to about n / max(_BLOCK, 1.5 * sqrt(n)) blocks; every two blocks meet in one task.
    sizes = clusters.groupBy("component").agg(F.count("node").alias("n"))
    blocks = F.ceil(F.col("n") / F.greatest(F.lit(_BLOCK), 1.5 * F.sqrt("n"))).cast("int")
    members = cut_lineage(
        clusters.join(sizes, "component").select(
            F.col("node").alias("id"), "component", blocks.alias("blocks"),
            F.pmod(F.xxhash64("node"), blocks).cast("int").alias("block"), F.xxhash64("node").alias("hash"),
        ),
        "members",
    )
    wanted = docs.sparkSession.sparkContext.broadcast(membership_filter(members, "hash"))

    def sets_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in small_batches(batches):
            b = b[may_contain(wanted.value, b["hash"].to_numpy(np.int64).view(np.uint64))]
            yield pd.DataFrame({"id": b["id"], "grams": [shingles(t, words).tobytes() for t in b["text"]]})

    sets = plain.withColumn("hash", F.xxhash64("id")).mapInPandas(sets_of, "id long, grams binary")
    partner = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    meetings = sets.join(members, "id").select("id", "grams", "component", "block", partner.alias("other")).select(
        "id", "grams", "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )

    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id")
        ids = group["id"].to_numpy()
        pairs = linked_texts([np.frombuffer(g, np.uint64) for g in group["grams"]], percent)
        return pd.DataFrame([(ids[other], ids[first]) for first, other in pairs], columns=["id", "first"], dtype="int64")

    # In a large group every text is linked once in each of its block's meetings.
    links = meetings.groupBy("component", "low", "high").applyInPandas(link, "id long, first long").distinct()
    joined = components(_to_smallest(links), "id", "lowest")
    groups = texts.select(*same, F.col("first.id").alias("node")).join(joined, "node", "left").select(
        *same, F.coalesce("component", "node").alias("component_id")
    )
    return signed.drop("bands").join(groups, same, "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("component_id", "id") == F.col("id")).alias("kept"),
    )


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by their four-word shingles."""
    return near_duplicate_groups(read(spark, base_dir, "documents"), words=4)


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group: that with the smallest doc_id, or one without if none has any.

    Rows are told apart even if they share a doc_id or are equal.
    """
    rows = with_row_key(docs)
    # Among rows of one doc_id the text decides, so that the choice does not depend on how the rows are stored.
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"), "_row")
    ordered = rows.select("_row", order.alias("order"))
    first = near_duplicate_groups(rows, "_row").join(ordered, "_row").groupBy("component_id").agg(F.min("order").alias("order"))
    return rows.join(first.select("order._row"), "_row", "left_semi").select(docs.columns)
