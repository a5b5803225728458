"""Benchmark passages in a corpus, found by spaced seeds and verified with room for substitutions.

A seed hashes some words of a short span at fixed places and ignores the words
between them, so it survives a change of the ignored words.  Seeds of documents
meet the benchmark's seeds in a hash join; around each hit the two texts are then
compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.stages import cut_lineage
from .common import LETTERS, may_contain, membership_filter, mix, read, utf8, with_row_key, word_ids

#: Compared words: this many in a row, of which MIN_EQUAL must agree.
WINDOW, MIN_EQUAL = 13, 11
#: Word places of each seed. In any WINDOW words with MIN_EQUAL equal ones, at least one seed has only equal words.
SEEDS = ((0, 1, 2, 4, 5, 6), (0, 1, 3, 7, 9, 10))


def seed_hashes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of every seed of a text."""
    hashes, starts = [], []
    for number, places in enumerate(SEEDS):
        n = max(0, len(words) - places[-1])
        h = np.full(n, number + 1, np.uint64)
        for place in places:
            h = (h * np.uint64(0x9E3779B97F4A7C15)) ^ words[place : place + n]
        hashes.append(mix(h))
        starts.append(np.arange(n))
    return np.concatenate(hashes), np.concatenate(starts)


def _passages(hit_at: np.ndarray, n: int) -> Iterator[tuple[int, int]]:
    """Merged surroundings of the hits, wide enough to hold every window that contains a hit's seed."""
    starts, ends = np.maximum(hit_at - WINDOW, 0), np.minimum(hit_at + 2 * WINDOW, n)
    first = np.r_[True, starts[1:] > ends[:-1]]
    return zip(starts[first], ends[np.r_[np.flatnonzero(first)[1:] - 1, len(ends) - 1]])


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", every_item: bool = False
) -> DataFrame:
    """Benchmark items that documents hold, at least in part.

    A document holds an item if WINDOW words in a row agree in at least MIN_EQUAL
    places; words are runs of letters and digits, A-Z in lower case.  Returns one
    row per (``key``, ``item``): first_word (of the first such window in the
    document, from 0) and n_words (from there to the end of the last one).  Items
    shorter than WINDOW words are no evidence and are never found; items with the
    same words are reported under the smallest id or, with ``every_item``, under
    each of their ids.  Null and empty texts hold nothing.  Documents that share a key are reported together.
    """

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            words = [word_ids(t, LETTERS) for t in b["text"]]
            yield pd.DataFrame({"item": b["item"], "words": [w.view(np.int64) for w in words]})[[len(w) >= WINDOW for w in words]]

    def item_seeds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for n, words in zip(b["number"], b["words"]):
                seeds, at = seed_hashes(np.asarray(words, np.int64).view(np.uint64))
                yield pd.DataFrame({"number": n, "seed": seeds.view(np.int64), "item_at": at})

    # The ids that stand for a text; none if all are null.
    ids = F.collect_set("item") if every_item else F.array_compact(F.array(F.min("item")))
    items = (
        benchmark.select(F.col(item).alias("item"), utf8(text).alias("text"))
        .mapInPandas(index, f"item {dict(benchmark.dtypes)[item]}, words array<long>")
        .groupBy("words").agg(ids.alias("items"))
        .withColumn("number", F.xxhash64("words"))
    )
    postings = items.mapInPandas(item_seeds, "number long, seed long, item_at int").distinct()
    known = docs.sparkSession.sparkContext.broadcast(membership_filter(postings, "seed"))

    def hits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = []
            for doc, data in zip(b["key"], b["text"]):
                words = word_ids(data, LETTERS)
                seeds, at = seed_hashes(words)
                hit = np.flatnonzero(may_contain(known.value, seeds))
                if not len(hit):
                    continue
                hit = hit[np.argsort(at[hit], kind="stable")]
                for start, end in _passages(at[hit], len(words)):
                    own = hit[(at[hit] >= start) & (at[hit] < end)]
                    found.append((doc, start, words[start:end].view(np.int64), seeds[own].view(np.int64), at[own] - start))
            yield pd.DataFrame(found, columns=["key", "start", "passage", "seeds", "places"])

    passages = docs.select(F.col(key).alias("key"), utf8(text).alias("text")).mapInPandas(
        hits, f"key {dict(docs.dtypes)[key]}, start int, passage array<long>, seeds array<long>, places array<int>"
    )
    aligned = (
        passages.select("key", "start", "passage", F.explode(F.arrays_zip("seeds", "places")).alias("hit"))
        .join(postings, F.col("hit.seeds") == F.col("seed"))
        .select("key", "start", "passage", "number", (F.col("hit.places") - F.col("item_at")).alias("shift"))
        .distinct()
        .join(items.select("number", "words", "items"), "number")
    )

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = []
            for doc, start, passage, shift, words, names in b[["key", "start", "passage", "shift", "words", "items"]].itertuples(index=False):
                low, high = max(0, shift), min(len(passage), shift + len(words))
                same = np.r_[0, np.cumsum(passage[low:high] == words[low - shift : high - shift])]
                full = np.flatnonzero(same[WINDOW:] - same[:-WINDOW] >= MIN_EQUAL) if high - low >= WINDOW else []
                if len(full):
                    found.append((doc, names, start + low + full[0], start + low + full[-1] + WINDOW))
            yield pd.DataFrame(found, columns=["key", "items", "first", "end"])

    kinds = dict(aligned.dtypes)
    return (
        aligned.mapInPandas(verify, f"key {kinds['key']}, items {kinds['items']}, first long, end long")
        .select("key", F.explode_outer("items").alias("item"), "first", "end")
        .groupBy("key", "item").agg(F.min("first").alias("first_word"), (F.max("end") - F.min("first")).alias("n_words"))
        .withColumnsRenamed({"key": key, "item": item})
    )


def document_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every (document, benchmark item) pair in which the document holds the item."""
    return find_leaks(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"), every_item=True)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item; each row is judged by its own text, whatever its doc_id."""
    rows = with_row_key(docs)
    # Stored first: its size is known then, and the texts aren't shuffled to be joined with a few rows.
    leaks = cut_lineage(find_leaks(rows, benchmark, "_row").select("_row").distinct(), "leaks")
    return rows.join(leaks, "_row", "left_anti").select(docs.columns)
