"""Held-out discoveries on hand-worked visits, positions by score against brute force, and popularity against its SQL."""

import numpy as np

from placecast.operators import evaluation, ratings
from placecast.plans import evaluation as plan

from .helpers import duck, same_rows

AT = "2026-01-01 00:00:{:02d}Z"


def test_the_latest_discovery_is_held_out(spark):
    rows = [(1, "A", 1), (1, "B", 2), (1, "A", 9), (2, "B", 5), (2, "A", 5), (2, "C", 1), (3, "A", 1), (None, "A", 1), (4, "A", 1), (4, "B", None)]
    visits = spark.createDataFrame([(d, n, AT.format(s) if s else "null") for d, n, s in rows], "device_id long, name string, timestamp string")
    held = evaluation.last_discoveries(evaluation.with_time(visits))
    assert {tuple(r) for r in held.collect()} == {(1, "B"), (2, "A")}
    items = spark.createDataFrame([(0, "A"), (1, "B"), (2, "C"), (3, "D")], "item_id int, name string")
    got = {r.device_id: (r.held_out, r.popular_hit) for r in plan.evaluate(visits, items, n=1).collect()}
    # Left for training: A four times (by 1 twice, by 3 and 4), B once and C once (by 2).
    assert got == {1: ("B", True), 2: ("A", True)}
    assert plan.evaluate(visits.where("false"), items).isEmpty()


def test_positions_by_score(spark, monkeypatch):
    monkeypatch.setattr(evaluation, "ITEMS_PER_PASS", 20)
    rng = np.random.default_rng(3)
    rated = {(int(u), int(i)): float(rng.integers(1, 9)) for u, i in zip(rng.integers(0, 12, 150), rng.integers(0, 50, 150))}
    frame = spark.createDataFrame([(u, i, r) for (u, i), r in rated.items()], "user_id int, item_id int, rating double")
    model = ratings.als(implicit=True).fit(frame)
    users = {r.id: np.array(r.features, float) for r in model.userFactors.collect()}
    items = {r.id: np.array(r.features, float) for r in model.itemFactors.collect()}
    held = {u: next(i for i in sorted(items) if (u, i) not in rated) for u in users}
    pairs = spark.createDataFrame([*held.items(), (99, 1)], "user_id int, item_id int")
    got = {r.user_id: r.before for r in evaluation.score_positions(model, pairs, frame.select("user_id", "item_id")).collect()}
    assert got == {u: sum(users[u] @ f > users[u] @ items[h] for i, f in items.items() if i != h and (u, i) not in rated) for u, h in held.items()}


def test_popularity_matches_its_sql(spark, data_dir):
    sf = f"{data_dir}/sf0.001"
    result = plan.evaluate_recommender(spark, sf).select("device_id", "held_out", "popular_hit")
    got, want = same_rows(result, plan.POPULARITY_HITS_SQL, duck(sf))
    assert got == want and got
