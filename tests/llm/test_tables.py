"""Sharding, URL lists and vector search on small made-up rows."""

import datetime

import numpy as np

from placecast.llm import sharding, url_lists, vector_search


def test_shards_are_even_and_stable():
    names = [f"s{i}" for i in range(10)]
    full = sharding.lookup_table(names, 10_007)
    assert np.ptp(np.bincount(full)) <= 1
    fewer = sharding.lookup_table(names[:-1], 10_007)
    stayed = full != 9
    assert (full[stayed] == fewer[stayed]).mean() > 0.85


def test_every_row_gets_a_shard(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (2, None)], "k long, shard string")
    got = sharding.assign_shards(df, "k", ["x", "y", "z"], 101).collect()
    assert len(got) == 4 and all(r.shard in "xyz" for r in got)
    assert len({r.shard for r in got if r.k == 1}) == 1
    assert sharding.assign_shards(df.where("false"), "k", ["x"], 101).isEmpty()


def test_urls_meet_the_entries_of_their_time(spark):
    day = lambda n: datetime.datetime(2026, 1, n)
    changes = spark.createDataFrame(
        [("bad.example", "spam", "add", day(5)), ("bad.example", "spam", "remove", day(10)), ("bad.example", "spam", "add", day(20)),
         ("Shop.example/Ads", "ads", "add", day(1)), ("a.bad.example", "worse", "add", day(6)),
         (None, "spam", "add", day(1)), ("bad.example", "x", "add", None), ("gone.example", "s", "add", day(3)), ("gone.example", "s", "remove", day(3))],
        "pattern string, category string, action string, changed_at timestamp",
    )
    rows = [
        ("http://bad.example/", day(4), None), ("http://bad.example/", day(5), "spam"), ("https://u@X.BAD.example:80/p?q", day(9), "spam"),
        ("http://bad.example", day(10), None), ("http://bad.example#x", day(25), "spam"), ("http://notbad.example/", day(9), None),
        ("http://a.bad.example/", day(7), "worse"), ("http://shop.example/ads/1", day(2), "ads"), ("http://shop.example/", day(2), None),
        ("http://gone.example/", day(3), None), (None, day(9), None), ("", day(9), None), ("no url", day(9), None), ("http://bad.example/", None, None),
    ]
    captures = spark.createDataFrame([(i, u, t, "z") for i, (u, t, _) in enumerate(rows)], "id int, url string, fetched_at timestamp, category string")
    got = {r.id: r for r in url_lists.screen_urls(captures, changes).collect()}
    assert [got[i].category for i in range(len(rows))] == [c for _, _, c in rows]
    assert all(r.blocked == (r.category is not None) for r in got.values())
    assert not any(r.blocked for r in url_lists.screen_urls(captures, changes.where("false")).collect())


def test_top_products_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERIES_PER_GROUP", 7)
    monkeypatch.setattr(vector_search, "ROWS_PER_BLOCK", 100)
    rng = np.random.default_rng(4)
    data = {i: rng.integers(-9, 9, 5).tolist() for i in range(300)} | {i: [3, 3, 3, 3, 3] for i in range(300, 340)}
    df = spark.createDataFrame([*data.items(), (900, None), (901, [1, None]), (None, [9] * 5)], "id long, v array<int>")
    got = {tuple(r) for r in vector_search.top_inner_products(df.where("id % 10 = 0"), df, "id", "v", 4).collect()}
    want = set()
    for q in range(0, 340, 10):
        best = sorted((-int(np.dot(data[q], v)), i) for i, v in data.items() if i != q)[:4]
        want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    assert got == want
    assert vector_search.top_inner_products(df.where("false"), df, "id", "v").isEmpty()
