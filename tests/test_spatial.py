"""The grid range join and the nearest-neighbour search against brute force."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from placecast.functions.geo import vincenty_numpy
from placecast.operators import spatial


def _points(rnd, n, centre=(51.7, 19.4), spread=0.05):
    return [(i, centre[0] + rnd.uniform(-spread, spread), centre[1] + rnd.uniform(-spread, spread)) for i in range(n)]


def _brute_nearest(queries, points):
    out = {}
    for q in queries:
        best = None
        hits = []
        for pid, plat, plon in points:
            dlat, dlon = q[0] - plat, q[1] - plon
            d = math.sqrt(dlat * dlat + dlon * dlon)
            if best is None or d < best:
                best, hits = d, [pid]
            elif d == best:
                hits.append(pid)
        out[q] = (best, sorted(hits))
    return out


def test_nearest_matches_brute_force_with_ties_and_remote_queries(spark):
    rnd = random.Random(3)
    pts = _points(rnd, 300)
    pts += [(1000, pts[0][1], pts[0][2]), (1001, pts[0][1], pts[0][2])]  # co-located places tie
    pts += [(2000, -33.9, 151.2), (2001, 89.9, -179.9)]  # far-away places
    queries = [(p[1] + rnd.uniform(-0.002, 0.002), p[2] + rnd.uniform(-0.002, 0.002)) for p in pts[:100]]
    queries += [(0.0, 0.0), (-89.0, 179.0), (51.7, 19.4), (pts[0][1], pts[0][2]), (45.0, -120.0), (949.0, 19.0)]
    pdf = spark.createDataFrame(pts, "pid long, lat double, lon double")
    qdf = spark.createDataFrame(queries, "qlat double, qlon double")
    index = spatial.index_points(pdf, "pid", "lat", "lon")
    got = {}
    for r in spatial.nearest(qdf, index, "qlat", "qlon").collect():
        d, hits = got.get((r.qlat, r.qlon), (r.planar_dist, []))
        assert d == r.planar_dist
        got[(r.qlat, r.qlon)] = (d, hits + [r._pid])
    want = _brute_nearest(queries, pts)
    assert set(got) == set(want)
    for q, (d, hits) in want.items():
        assert got[q][0] == d
        assert sorted(got[q][1]) == hits


def test_nearest_by_group(spark):
    rnd = random.Random(5)
    pts = [(i, g, 51.7 + rnd.uniform(-0.1, 0.1), 19.4 + rnd.uniform(-0.1, 0.1)) for g in range(3) for i in range(g * 100, g * 100 + 60)]
    queries = [(g, 51.7 + rnd.uniform(-0.1, 0.1), 19.4 + rnd.uniform(-0.1, 0.1)) for g in range(3) for _ in range(30)]
    index = spatial.index_points(spark.createDataFrame(pts, "pid long, g int, lat double, lon double"),
                                 "pid", "lat", "lon", group_cols=["g"])
    got = spatial.nearest(spark.createDataFrame(queries, "g int, qlat double, qlon double"), index, "qlat", "qlon")
    got = {(r.g, r.qlat, r.qlon): r._pid for r in got.collect()}
    for g, qlat, qlon in queries:
        want = _brute_nearest([(qlat, qlon)], [(p[0], p[2], p[3]) for p in pts if p[1] == g])[(qlat, qlon)]
        assert got[(g, qlat, qlon)] in want[1]


def test_approximate_nearest_stays_within_ratio(spark):
    rnd = random.Random(11)
    pts = _points(rnd, 400, spread=0.3)
    queries = [(rnd.uniform(40, 60), rnd.uniform(10, 30)) for _ in range(60)] + [(51.7, 19.4)]
    index = spatial.index_points(spark.createDataFrame(pts, "pid long, lat double, lon double"), "pid", "lat", "lon")
    got = spatial.nearest(spark.createDataFrame(queries, "qlat double, qlon double"), index, "qlat", "qlon",
                          approx_ratio=1.1).collect()
    want = _brute_nearest(queries, pts)
    assert len(got) == len(queries)
    for r in got:
        assert r.planar_dist <= 1.1 * want[(r.qlat, r.qlon)][0] + 1e-9


@pytest.mark.parametrize("radius", [0.0001, 0.001, 0.01, 0.3])
def test_within_matches_brute_force(spark, radius):
    rnd = random.Random(int(radius * 1e5))
    pts = _points(rnd, 300)
    queries = [(i, *q[1:]) for i, q in enumerate(_points(rnd, 80))]
    index = spatial.index_points(spark.createDataFrame(pts, "pid long, lat double, lon double"), "pid", "lat", "lon")
    qdf = spark.createDataFrame(queries, "qid long, qlat double, qlon double")
    got = {(r.qid, r._pid) for r in spatial.within(qdf, index, "qlat", "qlon", radius).collect()}
    want = set()
    for qid, qlat, qlon in queries:
        for pid, plat, plon in pts:
            if math.sqrt((qlat - plat) ** 2 + (qlon - plon) ** 2) <= radius:
                want.add((qid, pid))
    assert got == want


def test_within_with_per_query_radius(spark):
    rnd = random.Random(17)
    pts = _points(rnd, 200)
    queries = [(i, q[1], q[2], rnd.choice([None, 0.0005, 0.004, 0.02])) for i, q in enumerate(_points(rnd, 50))]
    index = spatial.index_points(spark.createDataFrame(pts, "pid long, lat double, lon double"), "pid", "lat", "lon")
    qdf = spark.createDataFrame(queries, "qid long, qlat double, qlon double, r double")
    got = {(r.qid, r._pid) for r in spatial.within(qdf, index, "qlat", "qlon", F.col("r")).collect()}
    want = {(qid, pid) for qid, qlat, qlon, r in queries for pid, plat, plon in pts
            if r is None or math.sqrt((qlat - plat) ** 2 + (qlon - plon) ** 2) <= r}
    assert got == want


def test_nearest_by_ground_matches_brute_force_around_the_world(spark):
    rnd = random.Random(23)
    pts = _points(rnd, 150)
    pts += [(500, 10.0, -179.9999), (501, 10.0, 179.99), (502, 89.99, 10.0), (503, 89.9, -170.0), (504, *pts[0][1:])]
    queries = [q[1:] for q in _points(rnd, 60)] + [
        (10.0, 179.9999), (10.0, -179.995),  # the nearest place lies across 180 degrees
        (89.95, -171.0), (89.999, 190.0), (90.0, 0.0),  # around the pole
        (51.7, 379.4), (51.7, -340.6),  # longitudes beyond a full turn
        (15.0, -20.0), (40.0, 80.0), pts[0][1:],  # thousands of kilometres away; on two places at once
    ]
    index = spatial.index_points(spark.createDataFrame(pts, "pid long, lat double, lon double"), "pid", "lat", "lon")
    got = {}
    for r in spatial.nearest_by_ground(spark.createDataFrame(queries, "qlat double, qlon double"), index, "qlat", "qlon").collect():
        got.setdefault((r.qlat, r.qlon), {})[r._pid] = r.metres
    plat, plon = np.array([p[1] for p in pts]), np.array([p[2] for p in pts])
    for qlat, qlon in queries:
        metres = vincenty_numpy(np.full(len(pts), qlat), np.full(len(pts), qlon), plat, plon)
        near = {pts[i][0] for i in np.flatnonzero(metres < metres.min() + 0.001)}
        assert set(got[(qlat, qlon)]) == near
        assert min(got[(qlat, qlon)].values()) == pytest.approx(metres.min(), abs=0.001)


def test_remote_queries_keep_few_places(spark):
    rnd = random.Random(29)
    pts = _points(rnd, 2000)
    index = spatial.index_points(spark.createDataFrame(pts, "pid long, lat double, lon double"), "pid", "lat", "lon")
    far = spark.createDataFrame([(15.0, -20.0), (-33.0, 151.0)], "qlat double, qlon double")
    for ground in (False, True):
        kept = spatial._near_cells(far, index, "qlat", "qlon", ground=ground).select(F.size("_near")).collect()
        assert len(kept) == 2 and max(r[0] for r in kept) <= 5


def test_few_lines_are_measured_where_a_cell_has_many_places(spark, monkeypatch):
    rng = random.Random(11)
    places = [(i, 51.75 + rng.uniform(0, 0.001), 19.45 + rng.uniform(0, 0.001)) for i in range(300)]
    fixes = [(51.75 + rng.uniform(0, 0.001), 19.45 + rng.uniform(0, 0.001)) for _ in range(100)]
    index = spatial.index_points(spark.createDataFrame(places, "id long, lat double, lon double"), "id", "lat", "lon")
    measure, measured = spatial.with_ground_metres, []

    def counted(pairs, *args):
        measured.append(pairs.count())
        return measure(pairs, *args)

    monkeypatch.setattr(spatial, "with_ground_metres", counted)
    found = spatial.nearest_by_ground(spark.createDataFrame(fixes, "a double, b double"), index, "a", "b").collect()
    metres = lambda a, b, c, d: float(vincenty_numpy(*(np.array([x]) for x in (a, b, c, d)))[0])
    assert {(r.a, r.b): r._pid for r in found} == {f: min(places, key=lambda p: metres(*f, *p[1:]))[0] for f in fixes}
    assert measured[0] < 150


def test_lists_stay_short_where_places_are_dense(spark):
    rng = random.Random(12)
    somewhere = lambda: (51.75 + rng.uniform(-0.001, 0.001), 19.45 + rng.uniform(-0.001, 0.001))
    places = [(i, *somewhere()) for i in range(3000)]
    places += [(3000 + i, *places[i][1:]) for i in range(20)]  # places at one position tie
    fixes = [somewhere() for _ in range(300)] + [p[1:] for p in places[:20]]
    index = spatial.index_points(spark.createDataFrame(places, "id long, lat double, lon double"), "id", "lat", "lon")
    frame = spark.createDataFrame(fixes, "a double, b double")
    near, by, points = spatial._candidates(frame, index, "a", "b")
    sizes = [r[0] for r in frame.select("*", *spatial._query_cell("a", "b")).join(near, by).select(F.size(points)).collect()]
    assert len(sizes) == len(fixes) and max(sizes) < 150
    found = {}
    for r in spatial.nearest(frame, index, "a", "b").collect():
        found.setdefault((r.a, r.b), set()).add(r._pid)
    for a, b in fixes:
        far = {i: math.sqrt((a - x) * (a - x) + (b - y) * (b - y)) for i, x, y in places}
        least = min(far.values())
        assert found[(a, b)] == {i for i in far if far[i] == least}


def test_queries_are_compared_without_the_lists_of_their_whole_cell(spark):
    rnd = random.Random(5)
    index = spatial.index_points(spark.createDataFrame(_points(rnd, 50), "pid long, lat double, lon double"), "pid", "lat", "lon")
    queries = spark.createDataFrame([p[1:] for p in _points(rnd, 20)], "qlat double, qlon double")
    plan = spatial.nearest(queries, index, "qlat", "qlon")._jdf.queryExecution().optimizedPlan().toString()
    compared = [line for line in plan.splitlines() if "lambdafunction" in line]
    assert compared and not any("_near#" in line for line in compared)
