"""Ranked search against a plain evaluation of the scores over small made-up texts."""

import collections
import math
import random
import re

import numpy as np
import pytest

from placecast.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, k):
    counted = {i: collections.Counter(terms(t)) for i, t in docs}
    counted = {i: c for i, c in counted.items() if c}
    n_docs, n_terms = len(counted), sum(sum(c.values()) for c in counted.values())
    df = collections.Counter(t for c in counted.values() for t in c)
    out = set()
    for item, text in items:
        scores = []
        for i, c in counted.items():
            m = 100 - 25 + (25 * sum(c.values()) * n_docs) // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 12 * m)) for t in terms(text) if t in c
            )
            scores += [(-score, i)] if score > 0 else []
        out |= {(item, n + 1, i, -s) for n, (s, i) in enumerate(sorted(scores)[:k])}
    return out


@pytest.mark.parametrize("size", [7, 1000])
def test_equals_plain_scores(spark, monkeypatch, size):
    monkeypatch.setattr(ranked_search, "TERMS_PER_PASS", 60)
    monkeypatch.setattr(ranked_search, "SAMPLED", 5)
    monkeypatch.setattr(ranked_search.buckets, "__defaults__", (size,))
    rng = random.Random(3)
    words = [f"w{i}" for i in range(200)] + ["É", "漢字", "a_b", "X-1"]
    some = lambda n: " ".join(rng.choices(words, weights=[1 / (i + 1) for i in range(len(words))], k=n))
    docs = [(i, some(rng.choice([1, 5, 40, 300]))) for i in range(400)]
    docs += [(i, docs[3][1]) for i in range(400, 440)] + [(500, None), (501, ""), (502, "-- _"), (503, "the " * 5000 + "W7")]
    items = [(i, some(30)) for i in range(12)] + [(20, docs[2][1].upper()), (21, None), (22, "unknown"), (23, "w9 w9 W9 é")]
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, score string, n int").repartition(4)
    got = [tuple(r) for r in ranked_search.rank_documents(df, spark.createDataFrame(items, "item_id long, text string"), 20).collect()]
    want = plain(docs, items, 20)
    assert len(got) == len(want) and set(got) == want


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string, item_id long")
    one = spark.createDataFrame([(1, "a", 1), (None, "b", None)], none.schema)
    for docs, items in [(none, one), (one, none), (none, none)]:
        assert ranked_search.rank_documents(docs, items).isEmpty()
    assert [tuple(r) for r in ranked_search.rank_documents(one, one).collect()][0][:3] == (1, 1, 1)


def test_short_buckets_and_weak_documents_are_skipped():
    rng = np.random.default_rng(2)
    size = rng.integers(1, 30, 500)
    begin = np.r_[0, np.cumsum(size)]
    terms_of = np.concatenate([rng.choice(100, n, replace=False) for n in size])
    impact = rng.integers(1, 1000, len(terms_of))
    parts = list(ranked_search.buckets(np.arange(500), begin, terms_of, impact, 100, 50))
    assert all(a.lengths.min() >= b.lengths.max() for a, b in zip(parts, parts[1:]))
    item = ranked_search.Item(np.arange(10), np.r_[1000, np.ones(9, np.int64)])
    weight_of = np.zeros(100, np.int64)
    weight_of[item.terms] = item.weights
    for b in parts:
        exact = b.scores(np.arange(len(b.ids)), weight_of)
        passed = b.candidates(item, 500_000)
        assert set(np.flatnonzero(exact >= 500_000)) <= set(passed) and len(passed) < len(b.ids) / 2
