"""Mixing sources to target weights by thresholds on a hash.

Every document has a place between 0 and 2**60, a hash of its id and text.  What
a source is still owed after whole copies of it are all documents below one
threshold.  A histogram of words by source and leading bits of the place shows in
which bucket the threshold lies; only that bucket is divided further, until one
document is left in it.  Nothing is sorted, and the same documents give the same
mix in every run.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import ordered
from ..sources.stages import cut_lineage
from .common import read

MAX_REPEATS = 3
#: Bits of a document's place, and how many of them one histogram looks at.
PLACE_BITS, LEVEL_BITS = 60, 12
#: Tables with one row per source are broadcast up to this many sources.
BROADCAST_SOURCES = 200_000
_WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: str) -> Column:
    """Runs of anything but ASCII white space; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def cycling_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Give the distinct sources in ascending order, null last, the weights in turn."""
    numbered = ordered.dense_index(sources.withColumn("unnamed", F.col("source").isNull()), ["unnamed", "source"], out="place")
    turn = F.pmod("place", F.lit(len(weights))).cast("int") + 1
    return numbered.select(*sources.columns, F.element_at(F.array(*map(F.lit, weights)), turn).cast("double").alias("weight"))


def with_targets(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Share the words of all sources (source_size, weight) by weight; adds ``target``.

    No target exceeds ``max_repeats`` times its source; the others share the excess
    by weight.  Words per weight rise until no further source is full, so
    two sums a round are all that leaves the executors.  A weight that is null or
    not above 0 gives no words.
    """
    full, weight = F.col("source_size") * float(max_repeats), F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0))
    total, weights = sources.agg(F.sum("source_size"), F.sum(weight)).first()
    rate = total / weights if total and weights else 0.0
    while rate:
        is_full = full <= weight * rate
        given, weights = sources.agg(F.sum(F.when(is_full, full).otherwise(0.0)), F.sum(F.when(is_full, 0.0).otherwise(weight))).first()
        higher = (total - given) / weights if weights else rate
        if higher <= rate:
            break
        rate = higher
    return sources.withColumn("target", F.least(full, weight * rate))


def _find_thresholds(places: DataFrame, sources: DataFrame, small) -> DataFrame:
    """Per source the bucket (edge, of ``bits`` leading bits) that its threshold lies in, its words, and how many of them are owed."""
    goal = F.round("target").cast("long")
    edges = sources.where("source_size > 0").select(
        "source", F.lit(0).cast("long").alias("edge"), (goal % F.col("source_size")).alias("owed")
    )
    by_source = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for bits in range(LEVEL_BITS, PLACE_BITS + 1, LEVEL_BITS):
        e = small(edges.select("source", "edge", "owed")).alias("e")
        inside = F.col("p.source").eqNullSafe(F.col("e.source")) & (F.shiftright("place", PLACE_BITS - bits + LEVEL_BITS) == F.col("edge"))
        histogram = (
            places.alias("p").join(e, inside).groupBy("p.source", "owed", F.shiftright("place", PLACE_BITS - bits).alias("bucket"))
            .agg(F.sum("size").alias("words"), (F.min("place") == F.max("place")).alias("single"))
        )
        upto = histogram.where("words > 0").withColumn("upto", F.sum("words").over(by_source))
        edges = cut_lineage(
            upto.where("upto > owed AND upto - words <= owed").select(
                "source", F.col("bucket").alias("edge"), (F.col("owed") - F.col("upto") + F.col("words")).alias("owed"), "words", "single"
            ),
            "thresholds",
        )
        if edges.where("NOT single").isEmpty():
            break
    return edges.drop("single").withColumn("bits", F.lit(bits))


def mix_sources(docs: DataFrame, weights=cycling_weights, key: str = "doc_id", text: str = "text", max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Decide how many words of every document a mix takes, repeats counted.

    ``weights`` turns a table with one row per source (source, source_size) into one
    with ``weight`` as well.  Adds size (words of the text), source_size and target
    (both of the row's source) and taken to every row; columns of these names are
    replaced.  A source's taken words add up to its target, rounded.  Each
    document is taken whole a number of times; only the one at its source's
    threshold may be cut.  Rows without a source form one of their own.  Equal rows
    share a place and so what is taken there.
    """
    docs = docs.drop("size", "source_size", "target", "taken")
    place = F.shiftrightunsigned(F.xxhash64(key, text), 64 - PLACE_BITS)
    # The rows stay packed, so that none of their names clash with those used here.
    sized = cut_lineage(docs.select(F.struct(*docs.columns).alias("doc"), count_words(text).alias("size"), place.alias("place")), "sizes")
    places = sized.select("doc.source", "size", "place")
    sources = weights(places.groupBy("source").agg(F.sum("size").alias("source_size")))
    sources = cut_lineage(with_targets(cut_lineage(sources, "sources"), max_repeats), "targets")
    small = F.broadcast if sources.count() <= BROADCAST_SOURCES else lambda df: df
    s, e = sources.alias("s"), _find_thresholds(places, sources, small).alias("e")
    plan = s.join(e, F.col("s.source").eqNullSafe(F.col("e.source")), "left").select(
        F.col("s.source").alias("source"), F.struct("source_size", "target", "edge", "owed", "words", "bits").alias("plan")
    )
    size, copies = F.col("size"), F.expr("coalesce(CAST(round(plan.target) AS LONG) div nullif(plan.source_size, 0), 0)")
    bucket = F.call_function("shiftright", F.col("place"), F.lit(PLACE_BITS) - F.col("plan.bits"))
    last = F.when(bucket < F.col("plan.edge"), size).when(
        bucket == F.col("plan.edge"), F.round(size * (F.col("plan.owed") / F.col("plan.words"))).cast("long")
    )
    return sized.join(small(plan), F.col("doc.source").eqNullSafe(F.col("source"))).select(
        "doc.*", "size", "plan.source_size", "plan.target", (size * copies + F.coalesce(last, F.lit(0))).alias("taken")
    )


def repeat_texts(mixed: DataFrame, text: str = "text") -> DataFrame:
    """One row for each time a document is taken; the last text ends after the words that are left."""

    @F.pandas_udf("string")
    def first_words(texts: pd.Series, n: pd.Series) -> pd.Series:
        def cut(one: str, words: int) -> str:
            ends = (m.end() for m in re.finditer(_WORD, one))
            return one[: next(end for i, end in enumerate(ends, 1) if i == words)]

        return pd.Series([cut(t, w) for t, w in zip(texts, n)], dtype=object)

    rows = mixed.where("taken > 0").withColumn("_turn", F.explode(F.expr("sequence(0, (taken - 1) div size)")))
    left = F.col("taken") - F.col("_turn") * F.col("size")
    whole = rows.where(left >= F.col("size"))
    cut = rows.where(left < F.col("size")).withColumn(text, first_words(F.col(text), left))
    return whole.unionByName(cut).drop("_turn")


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """A mix as large as all documents, whose sources weigh 1, 2 and 3 in turn."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")
