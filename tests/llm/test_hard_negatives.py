"""Hard negatives against brute force over small made-up vectors with ties, odd rows and very large components."""

import numpy as np
import pytest

from placecast.llm import hard_negatives as hn

SCHEMA = "id long, label int, v array<long>, rank string"


def brute(rows, anchors, positives, k):
    out = set()
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    for a in anchors:
        label, v = rows[a]
        ranked = sorted((-score(v, w), i) for i, (_, w) in rows.items() if i != a)
        own = [(i, -s) for s, i in ranked if rows[i][0] == label][:positives]
        for p, top in own:
            others = [(i, -s) for s, i in ranked if rows[i][0] != label and 30 * top <= -100 * s <= 90 * top]
            out |= {(a, p, n + 1, i, top, s) for n, (i, s) in enumerate(others[:k])}
    return out


@pytest.mark.parametrize("scale", [1, 1 << 26])
def test_equals_brute_force(spark, monkeypatch, scale):
    monkeypatch.setattr(hn, "SAMPLED", 4)
    monkeypatch.setattr(hn, "COMPONENTS_PER_PASS", 300)
    rng = np.random.default_rng(5)
    rows = {i: (int(rng.integers(0, 3)), (rng.integers(-9, 12, 20) * scale).tolist()) for i in range(300)}
    rows |= {i: (i % 3, [5 * scale] * 20) for i in range(300, 360)} | {360: (7, [scale] * 20), 370: (1, [0] * 20)}
    odd = [(900, None, [1]), (901, 1, None), (902, 1, [1, None]), (None, 1, [9])]
    df = spark.createDataFrame([(i, l, v, "x") for i, (l, v) in rows.items()] + [(*r, "x") for r in odd], SCHEMA).repartition(5)
    got = [tuple(r) for r in hn.hard_negatives(df, df.where("id % 10 = 0")).collect()]
    want = brute(rows, [i for i in rows if i % 10 == 0], 5, 10)
    assert len(got) == len(want) and set(got) == want


def test_scores_beyond_64_bits_and_no_rows(spark):
    df = spark.createDataFrame([(0, 1, [1 << 60] * 3, ""), (1, 1, [1 << 40] * 3, ""), (2, 2, [1] * 3, ""), (3, 2, [1 << 39] * 3, "")], SCHEMA)
    assert {r.anchor_id for r in hn.hard_negatives(df, df).collect()} <= {0, 1, 2, 3}
    assert hn.hard_negatives(df.where("false"), df.where("false")).isEmpty()
    assert hn.hard_negatives(df, df.where("false")).isEmpty()
    assert hn.hard_negatives(df.where("id = 0"), df.where("id = 0")).isEmpty()


def test_most_rows_leave_before_the_last_column():
    """Rows far from the anchor's direction are dropped after its heaviest columns."""
    rng = np.random.default_rng(1)
    rows = rng.integers(-3, 4, (2000, 64))
    rows[:, 0] = np.where(np.arange(2000) < 20, 200, 0)
    read = []

    class Counted(np.ndarray):
        def __getitem__(self, key):
            out = super().__getitem__(key)
            if out.ndim == 2:
                read.append(out.shape[1])
            return out.view(np.ndarray)

    block, anchor = hn.Columns(rows), np.r_[100, np.ones(63, np.int64)]
    a, data, low, high = block.typed(anchor)
    block.typed = lambda _: (a, data.view(Counted), low, high)
    (at, score), = hn.best_in_windows(block, anchor, np.arange(2000), [(-np.inf, np.inf, -np.inf)], 5)
    assert len(at) >= 5 and (score == rows[at] @ anchor).all()
    assert read[0] == 2000 and max(read[1:]) <= 20
