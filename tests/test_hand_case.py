"""End-to-end on a hand-worked map: catalog repeats, degree-then-metre ranking, ties and the gate."""

import pytest

from placecast.plans import catalog, matching, training

from .fixtures import write_inputs


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    return write_inputs(spark, str(tmp_path_factory.mktemp("hand")))


def test_catalog_repeats_nodes_per_place_way_slot(spark, base):
    ids = sorted(r.poi_id for r in catalog.build_poi_catalog(spark, base).collect())
    assert ids == [1, 2, 3, 4, 5, 5, 6]
    assert "Mall" not in {r.name for r in catalog.filter_poi_nodes(spark, base).collect()}


def test_visits(spark, base):
    got = sorted((r.fix_id, r.poi_id) for r in matching.preprocess_visits(spark, base).collect())
    # Fix 1: node 1 is nearest in degrees but 14.46 m away, hiding node 2 at 10.36 m.
    # Fix 2: twins tie at 11.126 m < 12; fix 3: 11.126 > 11; fix 4: repeated catalog row;
    # fix 5: 0 < 0 is false; fix 6: no accuracy.
    assert got == [(2, 3), (2, 4), (4, 5), (4, 5)]


def test_geodesic_variant_sees_the_hidden_place(spark, base):
    got = sorted((r.fix_id, r.poi_id) for r in matching.detect_visits_geodesic(spark, base).collect())
    assert (1, 2) in got and (2, 3) in got and (2, 4) in got


def test_items_and_ratings(spark, base):
    items = {r.name: r.item_id for r in training.item_dictionary(spark, base).collect()}
    assert items == {"Chain": 0, "East": 1, "North": 2, "Twin A": 3, "Twin B": 4}
    ratings = {r.item_id: r.rating for r in training.rating_table(spark, base).collect()}
    assert ratings == {0: 2.0, 1: 0.0, 2: 0.0, 3: 1.0, 4: 1.0}
    top = [(r.rank, r.name, r.visits) for r in training.top_places(spark, base, 3).collect()]
    assert top == [(1, "Chain", 2), (2, "Twin A", 1), (3, "Twin B", 1)]


def test_catalog_with_way_tags_inherits_missing_keys(spark, base):
    rows = {r.poi_id: (r.name, r.tags.get("shop")) for r in catalog.poi_catalog_with_way_tags(spark, base).collect()}
    # Node 7 has no tags and node 8 is a bench; both inherit shop=mall from way 100 (node 7 also its name).
    assert rows[7] == ("Mall", "mall")
    assert rows[8] == ("Seat", "mall")
    assert rows[5] == ("Chain", "no")  # a node's own value wins over the way's
    assert {1, 2, 3, 4, 6}.issubset(rows) and 9 not in rows


def test_visits_by_local_hour(spark):
    from placecast.operators import visits

    fixes = spark.createDataFrame(
        [(1, 5, "2026-01-10 23:59:59.999Z"), (2, None, "2026-07-10 23:10:00Z"), (3, 5, "null"), (4, 5, "2026-01-11 23:00:00Z")],
        "fix_id long, device_id long, timestamp string",
    )
    seen = spark.createDataFrame([(1, "A"), (1, "A"), (2, "A"), (3, "A"), (4, "B")], "fix_id long, name string")
    got = visits.counts_by_local_hour(seen.join(fixes, "fix_id"), "Europe/Warsaw").collect()
    assert sorted(map(tuple, got)) == [("A", 0, 2), ("A", 1, 1), ("B", 0, 1)]


def test_reports_by_device(spark, base):
    cached = set(spark.sparkContext._jsc.getPersistentRDDs().keySet())
    # Device 11 visits the twins once each; device 12 visits the repeated catalog row of Chain.
    got = {(r.device_id, r.name): r.visits for r in matching.visit_counts_per_device(spark, base).collect()}
    assert got == {(11, "Twin A"): 1, (11, "Twin B"): 1, (12, "Chain"): 2}
    stays = {(r.device_id, r.name): r.n_fixes for r in matching.place_stays(spark, base).collect()}
    assert stays == {(11, "Twin A"): 1, (11, "Twin B"): 1, (12, "Chain"): 1}
    devices = {r.name: r.devices_est for r in matching.approx_distinct_devices_per_place(spark, base).collect()}
    assert devices == {"Twin A": 1, "Twin B": 1, "Chain": 1}
    top = {r.name: r.visits_est for r in matching.approx_top_places(spark, base, 1).collect()}
    assert top == {"Chain": 2}
    assert set(spark.sparkContext._jsc.getPersistentRDDs().keySet()) <= cached  # a report leaves nothing cached
