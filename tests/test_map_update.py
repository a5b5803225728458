"""A build brought up to date with a newer map equals a full build over that map."""

import os

from pyspark.sql import functions as F

from placecast.operators import visits
from placecast.plans import map_update
from placecast.plans.inputs import Inputs


def with_nodes(spark, folder, change):
    inp = Inputs(spark, folder)
    inp.nodes = change(inp.nodes)
    return inp


def full_counts(inp):
    counted = {r.name: r.visits for r in visits.counts_by_name(inp.visits).collect()}
    return {r.name: counted.get(r.name, 0) for r in inp.catalog.select("name").distinct().collect()}


def test_update_equals_a_full_build(spark, data_dir, scratch):
    sf = f"{data_dir}/sf0.001"
    # Every third place is missing from one of the maps; some have moved.
    old = with_nodes(spark, sf, lambda n: n.where("id % 6 <> 0"))
    moved = F.when(F.col("id") % 5 == 0, F.col("latitude") + 0.0002).otherwise(F.col("latitude"))
    new = with_nodes(spark, sf, lambda n: n.where("id % 6 <> 3").withColumn("latitude", moved))
    map_update.first_version(old, scratch)
    before, after = full_counts(old), full_counts(new)
    want = {name: (before.get(name), after.get(name)) for name in before.keys() | after.keys()}
    report = lambda inp: {r.name: (r.visits_before, r.visits_after) for r in map_update.update_map(inp, scratch).collect()}
    assert report(new) == want and before != after
    assert report(new) == want and len(map_update.versions(spark, scratch)) == 2

    # A stop before the dictionary was written: the version does not count and is written again.
    os.remove(f"{scratch}/maps/1/model/items/_SUCCESS")
    assert len(map_update.versions(spark, scratch)) == 1
    assert report(new) == want and len(map_update.versions(spark, scratch)) == 2


def test_only_fixes_near_changed_places_are_matched_again(spark):
    rows = [(1, 51.0, 19.0, 10.0), (2, 51.0, 19.01, 10.0), (3, 51.0, 19.01, 900.0), (4, 51.0, 19.0, None), (5, 51.0, 19.0, -5.0),
            (6, 0.0, 179.99999, 10.0), (7, 89.5, 0.0, 1.0), (8, 10.0, 10.0, 1e6)]
    points = spark.createDataFrame(rows, "fix_id long, fix_lat double, fix_lon double, accuracy double")
    changed = spark.createDataFrame([(1, 51.00011, 19.0)], "poi_id long, latitude double, longitude double")
    assert sorted(r.fix_id for r in map_update.affected_fixes(points, changed).collect()) == [1, 3, 6, 7, 8]
