"""Mixing on small made-up documents: targets by plain arithmetic, exact sums, and the repeated texts."""

import collections

import pytest

from placecast.llm import mixing


def plain_targets(sizes, weights, most=3):
    total, full = sum(sizes.values()), set()
    while True:
        rate = (total - sum(most * sizes[s] for s in full)) / max(1e-9, sum(weights[s] for s in sizes if s not in full))
        over = {s for s in sizes if s not in full and weights[s] * rate >= most * sizes[s]}
        if not over:
            return {s: most * sizes[s] if s in full else weights[s] * rate for s in sizes}
        full |= over


ROWS = (
    [(i, "word " * (i % 40 + 1), "big") for i in range(400)]
    + [(1000 + i, " a\tb\x0bc  dé ", "ä") for i in range(9)]
    + [(2000, "x " * 5000, "Z"), (2001, "x", "Z"), (3000, None, "empty"), (3001, "", "empty"), (3002, " \n", "empty")]
    + [(4000 + i, "y " * 30, None) for i in range(20)] + [(4000, "y " * 30, None)] * 3 + [(None, "z z", "𝒵"), (None, None, None)]
)


@pytest.fixture(scope="module")
def mixed(spark):
    docs = spark.createDataFrame([(*r, "x", {"a": 1}) for r in ROWS], "doc_id long, text string, source string, taken string, plan map<string,int>")
    return mixing.mix_sources(docs.repartition(5))


def test_sources_reach_their_targets(mixed):
    rows = mixed.collect()
    assert len(rows) == len(ROWS) and all(0 <= r.taken <= 3 * r.size for r in rows)
    sizes, taken = collections.Counter(), collections.Counter()
    for r in rows:
        sizes[r.source] += len((r.text or "").split())
        taken[r.source] += r.taken
    weights = {s: (1, 2, 3)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    want = plain_targets(sizes, weights)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
    # Equal rows share a threshold; rounding may then cost up to a word each.
    assert all(abs(taken[s] - want[s]) <= 2 for s in sizes)
    assert sum(r.taken % r.size != 0 for r in rows if r.size) <= len(sizes) + 3
    again = {(r.doc_id, r.text): r.taken for r in mixed.repartition(2).collect()}
    assert all(again[r.doc_id, r.text] == r.taken for r in rows)


def test_texts_are_repeated_as_often_as_taken(mixed):
    words = collections.Counter()
    for r in mixing.repeat_texts(mixed).collect():
        words[r.source] += len(r.text.split())
    taken = collections.Counter()
    for r in mixed.collect():
        taken[r.source] += r.taken
    assert +words == +taken


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix_sources(docs).isEmpty()
    nothing = spark.createDataFrame([(1, None, "a"), (2, " ", None)], docs.schema)
    assert [r.taken for r in mixing.mix_sources(nothing).collect()] == [0, 0]
