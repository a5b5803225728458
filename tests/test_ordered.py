"""Skew-safe ordered scans against plain Python, with one group holding most rows."""

import random

from placecast.operators import ordered


def _rows(seed=1):
    rnd = random.Random(seed)
    rows = []
    for i in range(600):
        g = 7 if rnd.random() < 0.6 else rnd.choice([1, 2, 3, None])  # group 7 is hot
        rows.append((i, g, rnd.choice([None, rnd.randint(0, 50)])))
    return rows


def test_dense_index_per_group(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, g long, v long")
    got = {r.id: r.idx for r in ordered.dense_index(df, ["id"], ["g"], num_partitions=7).collect()}
    counters = {}
    for i, g, _ in sorted(rows):
        assert got[i] == counters.get(g, 0)
        counters[g] = counters.get(g, 0) + 1


def test_dense_index_global(spark):
    df = spark.createDataFrame([(n,) for n in ["b", "a", "é", "A", "", "z"]], "name string")
    got = {r.name: r.idx for r in ordered.dense_index(df, ["name"], num_partitions=3).collect()}
    assert [n for n, _ in sorted(got.items(), key=lambda kv: kv[1])] == sorted(got, key=lambda s: s.encode())


def test_max_before(spark):
    rows = _rows(2)
    df = spark.createDataFrame(rows, "id long, g long, v long")
    got = {r.id: r.m for r in ordered.max_before(df, ["g"], ["id"], "v", "m", num_partitions=5).collect()}
    seen = {}
    for i, g, v in sorted(rows):
        prior = [x for x in seen.get(g, []) if x is not None]
        assert got[i] == (max(prior) if prior else None)
        seen.setdefault(g, []).append(v)


def test_previous_in_group(spark):
    rows = _rows(3)
    df = spark.createDataFrame(rows, "id long, g long, v long")
    got = {r.id: r.p for r in ordered.previous_in_group(df, ["g"], ["id"], "v", "p", num_partitions=6).collect()}
    last = {}
    for i, g, v in sorted(rows):
        assert got[i] == last.get(g)
        last[g] = v
