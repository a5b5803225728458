"""Names with the most similar visitors, against a comparison of all pairs."""

import random

from placecast.operators import covisits


def _brute(pairs, k):
    seen = {}
    for device, name in pairs:
        if device is not None and name is not None:
            seen.setdefault(name, set()).add(device)
    rows = []
    for a in seen:
        near = [(-len(seen[a] & seen[b]) / len(seen[a] | seen[b]), b.encode(), b) for b in seen if b != a and seen[a] & seen[b]]
        rows += [(a, i, b, len(seen[a] & seen[b]), -s) for i, (s, _, b) in enumerate(sorted(near)[:k], 1)]
    return sorted(rows)


def test_most_similar_names_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(covisits, "BLOCK", 7)
    draw = random.Random(3)
    pairs = [(draw.randrange(12), f"n{draw.randrange(30)}") for _ in range(150)]
    # One device seen everywhere, names that only it visits, an empty name, a name of its own device, and nulls.
    pairs += [(99, f"n{i}") for i in range(30)] + [(99, f"only{i}") for i in range(15)] + [(99, ""), (99, "é"), (5000, "alone")]
    pairs += [(None, "n1"), (3, None), (99, "n1")]
    df = spark.createDataFrame(pairs, "device_id long, name string")
    got = sorted((r.name, r.rank, r.other_name, r.shared_devices, r.similarity) for r in covisits.covisited_names(df, 4).collect())
    assert got == _brute(pairs, 4)
    assert covisits.covisited_names(df.limit(0)).count() == 0


def test_each_pair_of_classes_is_counted_once(spark, monkeypatch):
    monkeypatch.setattr(covisits, "BLOCK", 7)
    seen = spark.createDataFrame([(d, c, 2) for d in (1, 2) for c in range(20)], "device_id long, class long, devices long")
    rows = covisits._shared_devices(seen).collect()
    assert sorted((r["class"], r["other"]) for r in rows) == [(a, b) for a in range(20) for b in range(a, 20)]
    assert {r.shared_devices for r in rows} == {2}


def test_more_pairs_are_counted_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(covisits, "BLOCK", 7)

    def tasks(n):
        seen = spark.createDataFrame([(d, c, 2) for d in (1, 2) for c in range(n)], "device_id long, class long, devices long")
        return covisits._shared_devices(seen).rdd.getNumPartitions()

    # 2 * n * n pairs make 1, 5 and 9 blocks, and each meets itself and the others.
    assert [tasks(n) for n in (4, 20, 40)] == [1, 15, 45]
