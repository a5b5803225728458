"""License statements found through a positional index of rare words.

The index lists, for every license phrase, its two rarest words in this corpus
and their places in the phrase.  A text's rare words are looked up in it; where
both words of a phrase point to the same start, the phrase itself is compared.
Everything is built-in Spark expressions, and no row is shuffled but the word
statistics.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read

#: All that is neither an ASCII letter or digit nor a character of another script.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

BASE_PHRASES = (
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
)

#: Key phrases that tell versions and further licenses apart.
MORE_PHRASES = (
    ("gnu general public license version 2", "gpl-2"),
    ("gnu general public license version 3", "gpl-3"),
    ("gnu lesser general public license", "lgpl"),
    ("gnu affero general public license", "agpl"),
    ("apache license version 2 0", "apache-2.0"),
    ("cc by nc", "cc-by-nc"),
    ("cc by nd", "cc-by-nd"),
    ("cc by sa", "cc-by-sa"),
    ("mozilla public license", "mpl"),
    ("redistribution and use in source and binary forms", "bsd"),
    ("permission is hereby granted free of charge", "mit"),
)


#: The one character besides A-Z whose lower case is ASCII; another non-ASCII letter takes its place.
KELVIN_SIGN, ANGSTROM_SIGN = "\u212a", "\u212b"


def words_of(text: str) -> Column:
    """The lower-cased words of a text; none for null."""
    plain = F.replace(F.coalesce(F.col(text), F.lit("")), F.lit(KELVIN_SIGN), F.lit(ANGSTROM_SIGN))
    return F.array_remove(F.split(F.lower(plain), BETWEEN_WORDS), "")


def word_rarity(df: DataFrame, text: str, vocabulary) -> dict[str, float]:
    """Inverse document frequency of each word of a fixed vocabulary over all rows."""
    vocabulary = sorted(vocabulary)
    found = F.array_intersect(words_of(text), F.array(*map(F.lit, vocabulary)))
    # One row for each vocabulary word, and one (null) for every text without any of them.
    counts = {r["word"]: r["n"] for r in df.select(F.explode_outer(found).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = df.count()
    return {w: math.log((rows + 1) / (counts.get(w, 0) + 0.5)) for w in vocabulary}


def find_licenses(df: DataFrame, text: str, base=BASE_PHRASES, more=MORE_PHRASES) -> DataFrame:
    """Add license labels to every row; all rows and other columns stay.

    n_words: words of the text.  n_base, first_word, last_word: number of places
    of ``base`` phrases, their smallest and largest start (null without any).
    base_labels, labels: distinct, sorted and comma-joined, of ``base`` and of all
    phrases.  score: the share of the text's rare license words, weighted by
    rarity, that stands in a found phrase (0 without any).  Null and empty texts
    have no words.  Columns of these names in ``df`` are replaced.
    """
    phrases = [(phrase.split(" "), label) for phrase, label in (*base, *more)]
    rarity = word_rarity(df, text, {w for words, _ in phrases for w in words})
    index = [sorted(range(len(words)), key=lambda i, w=words: (-rarity[w[i]], i))[:2] for words, _ in phrases]
    rarest = sorted({words[at[0]] for (words, _), at in zip(phrases, index)})
    rare = sorted({words[i] for (words, _), at in zip(phrases, index) for i in at})

    words, hits = F.col("_words"), F.col("_hits")

    def starts(word: str, offset: int) -> Column:
        return F.transform(F.filter(hits, lambda h: h["word"] == word), lambda h: h["at"] - F.lit(offset))

    def places(phrase: list[str], at: list[int]) -> Column:
        agreed = F.array_intersect(starts(phrase[at[0]], at[0]), starts(phrase[at[1]], at[1]))
        return F.filter(
            agreed,
            lambda s: (s >= 0) & (F.slice(words, F.greatest(s, F.lit(0)) + 1, len(phrase)) == F.array(*map(F.lit, phrase))),
        )

    none = F.array().cast("array<struct<at:int,word:string>>")
    located = F.filter(
        F.transform(words, lambda w, i: F.struct(i.alias("at"), w.alias("word"))),
        lambda h: h["word"].isin(rare),
    )
    df = df.drop("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "_words", "_hits", "_places")
    kept = df.columns
    # Only texts that hold some phrase's rarest word are looked at word by word.
    scanned = df.withColumn("_words", words_of(text)).withColumn(
        "_hits", F.when(F.arrays_overlap(words, F.array(*map(F.lit, rarest))), located).otherwise(none)
    )
    found = scanned.select(
        *kept,
        F.size("_words").cast("long").alias("n_words"),
        "_hits",
        F.when(F.size("_hits") > 0, F.array(*[places(p, at) for (p, _), at in zip(phrases, index)])).alias("_places"),
    )

    def labels(first: int) -> Column:
        held = [F.when(F.size(F.col("_places")[i]) > 0, F.lit(phrases[i][1])) for i in range(first)]
        return F.coalesce(F.array_join(F.array_sort(F.array_distinct(F.array_compact(F.array(*held)))), ","), F.lit(""))

    base_places = F.coalesce(F.flatten(F.slice("_places", 1, len(base))), F.array().cast("array<int>"))
    def spans(i: int) -> Column:
        length = len(phrases[i][0])
        return F.transform(F.col("_places")[i], lambda s: F.struct(s.alias("from"), (s + length).alias("to")))

    covered = F.flatten(F.array(*map(spans, range(len(phrases)))))
    weights = F.create_map(*[x for w in rare for x in (F.lit(w), F.lit(max(float(rarity[w]), 1e-6)))])

    def total(hs: Column) -> Column:
        return F.aggregate(hs, F.lit(0.0), lambda s, h: s + weights[h["word"]])

    inside = F.filter(hits, lambda h: F.exists(covered, lambda s: (s["from"] <= h["at"]) & (h["at"] < s["to"])))
    return found.select(
        *kept,
        "n_words",
        F.size(base_places).cast("long").alias("n_base"),
        F.array_min(base_places).cast("long").alias("first_word"),
        F.array_max(base_places).cast("long").alias("last_word"),
        labels(len(base)).alias("base_labels"),
        labels(len(phrases)).alias("labels"),
        F.when(F.size("_hits") > 0, F.least(total(inside) / total(hits), F.lit(1.0))).otherwise(0.0).alias("score"),
    )


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License statements in every document."""
    return find_licenses(read(spark, base_dir, "documents").select("doc_id", "text"), "text").drop("text")
