"""Visit detection and visit reports.

A visit is a fix whose nearest place, chosen by planar distance in degrees with
all ties kept, lies closer in metres than the fix's accuracy plus a slack of
3 m (strictly).  Ranking happens before the gate, so a place that is nearer in
metres but not nearest in degrees never counts.  The geodesic variant ranks by
metres instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import least_metres, parse_fix_time, with_ground_metres
from ..sources.stages import cut_lineage
from . import spatial
from . import stays as stay_ops

GATE_SLACK_M = 3.0


def place_index(places: DataFrame) -> spatial.PointIndex:
    """Spatial index over the distinct place nodes of a catalog."""
    return spatial.index_points(places, "poi_id", "latitude", "longitude")


def nearest_places(fixes: DataFrame, places: DataFrame, index: spatial.PointIndex | None = None) -> DataFrame:
    """Every (fix row, catalog row) where the catalog row is at the fix's minimum planar distance.

    ``fixes`` has fix_id, fix_lat, fix_lon (plus any other columns);
    ``places`` is a catalog (poi_id, name, latitude, longitude; repeats allowed).
    Repeated catalog rows and co-located places all tie and all appear.
    """
    index = index or place_index(places)
    matched = spatial.nearest(fixes, index, "fix_lat", "fix_lon").select(
        *fixes.columns, F.col("_pid").alias("poi_id"), "planar_dist"
    )
    catalog_rows = places.select(
        "poi_id", "name", F.col("latitude").alias("poi_lat"), F.col("longitude").alias("poi_lon")
    )
    return matched.join(catalog_rows, "poi_id", "inner")


def with_metres(pairs: DataFrame) -> DataFrame:
    return with_ground_metres(pairs, "fix_lat", "fix_lon", "poi_lat", "poi_lon", "metres")


def _gate(pairs: DataFrame, slack_m: float) -> DataFrame:
    return pairs.where(F.col("metres") < F.col("accuracy") + F.lit(slack_m))


def _can_visit(fixes: DataFrame, slack_m: float) -> DataFrame:
    """Fixes that could pass the gate at all: accuracy known and accuracy + slack above 0."""
    return fixes.where(F.col("accuracy") + F.lit(slack_m) > 0)


def detect(fixes: DataFrame, places: DataFrame, slack_m: float = GATE_SLACK_M,
           index: spatial.PointIndex | None = None) -> DataFrame:
    """Visits: nearest places in degrees (ties kept), then metres < accuracy + slack.

    Fixes that cannot pass the gate are dropped before matching; this never
    changes the result because the gate is applied to the nearest places only.
    """
    pairs = nearest_places(_can_visit(fixes, slack_m), places, index)
    # Most pairs that fail the gate are told by a bound, so few long lines are measured.
    pairs = pairs.where(least_metres("fix_lat", "fix_lon", "poi_lat", "poi_lon") < F.col("accuracy") + F.lit(slack_m))
    # Short and long lines are measured apart; stored pairs are matched only once.
    return _gate(with_metres(cut_lineage(pairs, "near_pairs")), slack_m)


def detect_geodesic(fixes: DataFrame, places: DataFrame, slack_m: float = GATE_SLACK_M,
                    index: spatial.PointIndex | None = None) -> DataFrame:
    """Visits where each fix's nearest places are those at its minimum metres (1 mm ties), then the gate."""
    index = index or place_index(places)
    fixes = _can_visit(fixes, slack_m)
    best = spatial.nearest_by_ground(fixes, index, "fix_lat", "fix_lon").select(
        "fix_lat", "fix_lon", F.col("_pid").alias("poi_id"), "planar_dist", "metres"
    )
    matched = fixes.join(best, ["fix_lat", "fix_lon"], "inner")
    catalog_rows = places.select(
        "poi_id", "name", F.col("latitude").alias("poi_lat"), F.col("longitude").alias("poi_lon")
    )
    return _gate(matched.join(catalog_rows, "poi_id", "inner"), slack_m)


VISIT_COLUMNS = [
    "poi_id", "name", "poi_lat", "poi_lon", "fix_id", "accuracy", "altitude", "fix_lat", "fix_lon",
    "planar_dist", "metres",
]
#: What the reports by device and time need besides, as stored with the fix.
SOURCE_COLUMNS = ["device_id", "timestamp"]


def counts_by_name(visits: DataFrame) -> DataFrame:
    """Visit rows per exact place name (repeated catalog rows, ties and repeated fixes each count)."""
    return visits.groupBy("name").agg(F.count(F.lit(1)).alias("visits"))


def counts_by_node(visits: DataFrame) -> DataFrame:
    return visits.groupBy("poi_id", "name").agg(
        F.count(F.lit(1)).alias("visits"), F.countDistinct("fix_id").alias("distinct_fixes")
    )


def counts_by_local_hour(visits: DataFrame, zone: str) -> DataFrame:
    """Visit rows per place name and hour (0 to 23) on the clocks of ``zone``; fixes without a valid time are left out."""
    # Clock times without a zone: the hour does not depend on the session's time zone.
    since_1970 = F.make_dt_interval(secs=F.unix_seconds(parse_fix_time("timestamp")).cast("decimal(18,6)"))
    at = F.convert_timezone(F.lit("UTC"), F.lit(zone), F.lit("1970-01-01").cast("timestamp_ntz") + since_1970)
    timed = visits.select("name", F.hour(at).alias("hour")).where("hour IS NOT NULL")
    return timed.groupBy("name", "hour").agg(F.count(F.lit(1)).alias("visits"))


def counts_by_device(visits: DataFrame) -> DataFrame:
    v = visits.where(F.col("device_id").isNotNull())
    return v.groupBy("device_id", "name").agg(F.count(F.lit(1)).alias("visits"))


def by_category(visits: DataFrame, place_tags: DataFrame) -> DataFrame:
    """Visits and share of all visit rows per (category, tag value)."""
    tagged = place_tags.select(
        "poi_id",
        "category",
        F.when(F.col("category") == "amenity", F.col("amenity"))
        .when(F.col("category") == "leisure", F.col("leisure"))
        .otherwise(F.col("shop"))
        .alias("value"),
    )
    counted = visits.join(tagged, "poi_id", "inner").groupBy("category", "value").agg(
        F.count(F.lit(1)).alias("visits")
    )
    total = F.sum("visits").over(Window.partitionBy())
    return counted.withColumn("share", F.col("visits") / total)


def timed_visits(visits: DataFrame, fix_key: list[str]) -> DataFrame:
    """Distinct (device_id, name, fix, fix_time) of visits with a device and a valid time."""
    timed = visits.select("device_id", "name", *fix_key, parse_fix_time("timestamp").alias("fix_time"))
    return timed.where("device_id IS NOT NULL AND fix_time IS NOT NULL").distinct()


def stays(visits: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Runs of one device's visits to one place name with gaps of at most ``gap_seconds``."""
    intervals = stay_ops.point_intervals(timed_visits(visits, ["fix_id"]), gap_seconds)
    return stay_ops.join_intervals(intervals, gap_seconds)
