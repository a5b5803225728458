"""The preprocessing job (map and fixes to visits) and visit reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geo import parse_fix_time
from ..operators import approx, areas, companions, covisits, fixes, osm, spatial, spots, stops, visits
from ..sources import ranges
from ..sources.stages import cut_lineage, materialize, new_run_dir
from .catalog import CATALOG_SQL, EXPLODE_WAY_MEMBERS_SQL, POI_NODES_SQL, poi_columns_sql
from .fix_store import number_sql, fix_time_sql
from .inputs import Inputs

# ----------------------------------------------------------------------------- SQL stating each report (DuckDB dialect, used by the tests)
_FIXES_SQL = f"""
SELECT * FROM (
  SELECT id AS fix_id, {number_sql('latitude')} AS fix_lat, {number_sql('longitude')} AS fix_lon,
         {number_sql('accuracy')} AS accuracy, {number_sql('altitude')} AS altitude, device_id, timestamp
  FROM gps_scanpoints)
WHERE fix_lat BETWEEN -90 AND 90 AND fix_lon BETWEEN -180 AND 180
"""

# Ground distance for short lines: meridional and prime-vertical radii at the mid-latitude (WGS84).
_METRES_SQL = """
sqrt(power(6378137.0 * (1 - 0.0066943799901413165) / power(1 - 0.0066943799901413165 * power(sin(radians((fix_lat + poi_lat) / 2)), 2), 1.5)
           * radians(poi_lat - fix_lat), 2)
   + power(6378137.0 / sqrt(1 - 0.0066943799901413165 * power(sin(radians((fix_lat + poi_lat) / 2)), 2))
           * cos(radians((fix_lat + poi_lat) / 2)) * radians(poi_lon - fix_lon), 2))
"""


def _nearest_sql(places_sql: str) -> str:
    return f"""
WITH f AS ({_FIXES_SQL}),
p AS (SELECT poi_id, name, latitude AS poi_lat, longitude AS poi_lon FROM ({places_sql})),
d AS (SELECT DISTINCT poi_id, poi_lat, poi_lon FROM p),
pairs AS (SELECT f.*, d.poi_id, d.poi_lat, d.poi_lon,
                 sqrt((f.fix_lat - d.poi_lat) * (f.fix_lat - d.poi_lat) + (f.fix_lon - d.poi_lon) * (f.fix_lon - d.poi_lon)) AS planar_dist
          FROM f, d),
best AS (SELECT * FROM pairs QUALIFY planar_dist = min(planar_dist) OVER (PARTITION BY fix_id))
SELECT best.*, p.name FROM best JOIN p USING (poi_id)
"""


CANDIDATE_PAIRS_WITHIN_RADIUS_SQL = f"""
WITH f AS ({_FIXES_SQL}), d AS (SELECT poi_id, latitude, longitude FROM ({POI_NODES_SQL}))
SELECT fix_id, poi_id, planar_dist FROM (
  SELECT f.fix_id, d.poi_id,
         sqrt((f.fix_lat - d.latitude) * (f.fix_lat - d.latitude) + (f.fix_lon - d.longitude) * (f.fix_lon - d.longitude)) AS planar_dist
  FROM f, d)
WHERE planar_dist <= 0.001
"""

NEAREST_POI_SQL = f"SELECT fix_id, poi_id, name, planar_dist FROM ({_nearest_sql(CATALOG_SQL)})"

DETECT_VISITS_SQL = f"""
SELECT fix_id, poi_id, name, accuracy, planar_dist, metres FROM (
  SELECT *, {_METRES_SQL} AS metres FROM ({_nearest_sql(POI_NODES_SQL)}))
WHERE metres < accuracy + 3
"""

PREPROCESS_VISITS_SQL = f"""
SELECT poi_id, name, poi_lat, poi_lon, fix_id, accuracy, altitude, fix_lat, fix_lon, planar_dist, metres FROM (
  SELECT *, {_METRES_SQL} AS metres FROM ({_nearest_sql(CATALOG_SQL)}))
WHERE metres < accuracy + 3
"""

DETECT_VISITS_GEODESIC_SQL = f"""
WITH f AS ({_FIXES_SQL}),
d AS (SELECT poi_id, name, latitude AS poi_lat, longitude AS poi_lon FROM ({POI_NODES_SQL})),
pairs AS (SELECT f.fix_id, f.accuracy, d.poi_id, d.name, f.fix_lat, f.fix_lon, d.poi_lat, d.poi_lon,
                 sqrt((f.fix_lat - d.poi_lat) * (f.fix_lat - d.poi_lat) + (f.fix_lon - d.poi_lon) * (f.fix_lon - d.poi_lon)) AS planar_dist
          FROM f, d WHERE f.accuracy IS NOT NULL AND f.accuracy + 3 > 0),
m AS (SELECT *, {_METRES_SQL} AS metres FROM pairs)
SELECT fix_id, poi_id, name, accuracy, planar_dist, metres
FROM m QUALIFY metres < min(metres) OVER (PARTITION BY fix_id) + 0.001 AND metres < accuracy + 3
"""

VISIT_COUNTS_SQL = f"SELECT name, count(*) AS visits FROM ({PREPROCESS_VISITS_SQL}) GROUP BY name"

VISITS_PER_PLACE_NODE_SQL = f"""
SELECT poi_id, name, count(*) AS visits, count(DISTINCT fix_id) AS distinct_fixes
FROM ({PREPROCESS_VISITS_SQL}) GROUP BY poi_id, name
"""

VISIT_COUNTS_PER_DEVICE_SQL = f"""
SELECT g.device_id, v.name, count(*) AS visits
FROM ({PREPROCESS_VISITS_SQL}) v JOIN gps_scanpoints g ON g.id = v.fix_id
WHERE g.device_id IS NOT NULL GROUP BY g.device_id, v.name
"""

VISITS_BY_CATEGORY_SQL = f"""
WITH t AS (
  SELECT n.id AS poi_id,
         CASE WHEN p.amenity IN ('arts_centre','bar','biergarten','cafe','casino','cinema','community_centre','conference_centre','events_venue','fast_food','food_court','gym','ice_cream','internet_cafe','pharmacy','planetarium','pub','restaurant','studio') THEN 'amenity'
              WHEN p.leisure IN ('adult_gaming_centre','amusement_arcade','beach_resort','bowling_alley','disc_golf_course','dog_park','escape_game','fitness_centre','golf_course','hackerspace','ice_rink','miniature_golf','resort','sports_centre','sports_hall','swimming_area','swimming_pool','water_park') THEN 'leisure'
              ELSE 'shop' END AS category, p.amenity, p.leisure, p.shop
  FROM osm_nodes n JOIN ({poi_columns_sql('osm_nodes')}) p ON p.id = n.id
), c AS (
  SELECT t.category, CASE t.category WHEN 'amenity' THEN t.amenity WHEN 'leisure' THEN t.leisure ELSE t.shop END AS value,
         count(*) AS visits
  FROM ({PREPROCESS_VISITS_SQL}) v JOIN t USING (poi_id) GROUP BY 1, 2
)
SELECT category, value, visits, visits / sum(visits) OVER () AS share FROM c
"""

PLACE_STAYS_SQL = f"""
WITH v AS (
  SELECT DISTINCT g.device_id, v.name, v.fix_id, {fix_time_sql('g.timestamp')} AS fix_time
  FROM ({PREPROCESS_VISITS_SQL}) v JOIN gps_scanpoints g ON g.id = v.fix_id
  WHERE g.device_id IS NOT NULL
), t AS (
  SELECT *, lag(fix_time) OVER (PARTITION BY device_id, name ORDER BY fix_time, fix_id) AS prev
  FROM v WHERE fix_time IS NOT NULL
), s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch(fix_time) - epoch(prev) > 300 THEN 1 ELSE 0 END)
            OVER (PARTITION BY device_id, name ORDER BY fix_time, fix_id ROWS UNBOUNDED PRECEDING) AS stay
  FROM t
)
SELECT device_id, name, min(fix_time) AS start, max(fix_time) AS "end", count(DISTINCT fix_id) AS n_fixes
FROM s GROUP BY device_id, name, stay
"""

COVISITED_PLACES_SQL = f"""
WITH v AS (SELECT device_id, name FROM ({VISIT_COUNTS_PER_DEVICE_SQL})),
n AS (SELECT name, count(*) AS devices FROM v GROUP BY name),
s AS (SELECT a.name, b.name AS other_name, count(*) AS shared_devices
      FROM v a JOIN v b ON a.device_id = b.device_id AND a.name <> b.name GROUP BY ALL),
j AS (SELECT s.*, shared_devices / (n.devices + o.devices - shared_devices) AS similarity
      FROM s JOIN n ON n.name = s.name JOIN n o ON o.name = s.other_name),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY name ORDER BY similarity DESC, other_name) AS INTEGER) AS rank FROM j)
SELECT name, rank, other_name, shared_devices, similarity FROM r WHERE rank <= 10
"""

AREA_VISITS_SQL = f"""
WITH c AS (
  SELECT m.way_id, m.idx, m.node_id, n.latitude AS lat, n.longitude AS lon
  FROM ({EXPLODE_WAY_MEMBERS_SQL}) m LEFT JOIN osm_nodes n ON n.id = m.node_id
), a AS (
  SELECT way_id FROM c GROUP BY way_id
  HAVING count(*) >= 4 AND count(lat) = count(*) AND arg_min(node_id, idx) = arg_max(node_id, idx)
), w AS (SELECT p.id AS way_id, p.name FROM ({poi_columns_sql('osm_ways')}) p SEMI JOIN a ON a.way_id = p.id),
e AS (
  SELECT way_id, lat, lon, lead(lat) OVER s AS lat2, lead(lon) OVER s AS lon2
  FROM c SEMI JOIN w USING (way_id) WINDOW s AS (PARTITION BY way_id ORDER BY idx)
), i AS (
  SELECT e.way_id, f.fix_id, any_value(f.device_id) AS device_id
  FROM e JOIN ({_FIXES_SQL}) f ON (e.lat > f.fix_lat) <> (e.lat2 > f.fix_lat)
   AND f.fix_lon < (e.lon2 - e.lon) * (f.fix_lat - e.lat) / (e.lat2 - e.lat) + e.lon
  WHERE f.accuracy > -3 GROUP BY e.way_id, f.fix_id HAVING count(*) % 2 = 1
)
SELECT w.way_id, w.name, count(i.fix_id) AS visits, count(DISTINCT i.device_id) AS n_devices FROM w LEFT JOIN i USING (way_id) GROUP BY ALL
"""

PHONES_TOGETHER_SQL = f"""
WITH f AS (
  SELECT DISTINCT device_id, date_trunc('minute', {fix_time_sql('timestamp')}) AS minute, fix_lat, fix_lon
  FROM ({_FIXES_SQL}) WHERE device_id IS NOT NULL AND {fix_time_sql('timestamp')} IS NOT NULL
), t AS (
  SELECT a.device_id AS device_a, b.device_id AS device_b, a.minute,
         bool_or(sqrt((a.fix_lat - b.fix_lat) * (a.fix_lat - b.fix_lat) + (a.fix_lon - b.fix_lon) * (a.fix_lon - b.fix_lon)) <= 0.0005) AS near
  FROM f a JOIN f b ON a.minute = b.minute AND a.device_id < b.device_id GROUP BY ALL
)
SELECT device_a, device_b, count(*) AS minutes_shared, count(*) FILTER (near) AS minutes_together,
       count(*) FILTER (near) / count(*) AS share
FROM t GROUP BY ALL HAVING count(*) FILTER (near) > 0
"""


# ----------------------------------------------------------------------------- jobs

def preprocess_job(spark: SparkSession, base_dir: str, workdir: str, reuse: bool = True) -> DataFrame:
    """Raw map and stored fixes to the visit table, through resumable stage tables.

    Stages: decoded nodes, way members, catalog, located fixes, visits.  A
    rerun with the same ``workdir`` reuses every completed stage; inputs are
    always read first, so a missing input fails the job instead of silently
    reusing stale stages.
    """
    return preprocess(Inputs(spark, base_dir), workdir, reuse)


def preprocess(inp: Inputs, workdir: str, reuse: bool = True) -> DataFrame:
    """``preprocess_job`` over given inputs."""
    map_nodes, members, raw_fixes = inp.nodes, inp.members, inp.raw_fixes
    nodes = materialize(map_nodes, f"{workdir}/nodes", reuse)
    members = materialize(members, f"{workdir}/way_members", reuse)
    pois = osm.poi_nodes(nodes)
    catalog = materialize(osm.catalog(pois, members), f"{workdir}/catalog", reuse)
    located = materialize(fixes.fix_points(raw_fixes), f"{workdir}/fixes", reuse)
    index = visits.place_index(catalog)
    found = visits.detect(fixes.flat_points(located), catalog, index=index).select(*visits.VISIT_COLUMNS)
    return materialize(found, f"{workdir}/visits", reuse)


# ----------------------------------------------------------------------------- entry points

def candidate_pairs_within_radius(spark: SparkSession, base_dir: str, radius: float = 0.001) -> DataFrame:
    """Every (clean fix, place node) pair within ``radius`` degrees."""
    inp = Inputs(spark, base_dir)
    pairs = spatial.within(inp.flat_points.select("fix_id", "fix_lat", "fix_lon"), inp.place_index,
                           "fix_lat", "fix_lon", float(radius))
    return pairs.select("fix_id", F.col("_pid").alias("poi_id"), "planar_dist")


def _nearest_rows(inp: Inputs) -> DataFrame:
    return visits.nearest_places(inp.flat_points, inp.catalog, index=inp.place_index)


def nearest_poi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each clean fix's nearest catalog rows in degrees, however far, with all ties."""
    return _nearest_rows(Inputs(spark, base_dir)).select("fix_id", "poi_id", "name", "planar_dist")


def nearest_poi_metres(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest catalog rows with the fix accuracy and the ground distance in metres."""
    rows = visits.with_metres(_nearest_rows(Inputs(spark, base_dir)))
    return rows.select("fix_id", "poi_id", "name", "planar_dist", "accuracy", "metres")


def detect_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits against place nodes only: nearest in degrees, then metres < accuracy + 3."""
    return Inputs(spark, base_dir).node_visits.select("fix_id", "poi_id", "name", "accuracy", "planar_dist", "metres")


def detect_visits_geodesic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits with the nearest place chosen by metres (1 mm ties) instead of degrees."""
    inp = Inputs(spark, base_dir)
    found = visits.detect_geodesic(inp.flat_points, inp.pois, index=inp.place_index)
    return found.select("fix_id", "poi_id", "name", "accuracy", "planar_dist", "metres")


def preprocess_visits(spark: SparkSession, base_dir: str, workdir: str | None = None) -> DataFrame:
    """The whole preprocessing job; returns the written visit table."""
    return preprocess_job(spark, base_dir, workdir or new_run_dir(spark, "preprocess"))


def visit_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visit rows per exact place name."""
    return Inputs(spark, base_dir).visit_counts


def visits_per_place_node(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visit rows and distinct fixes per place node."""
    return visits.counts_by_node(Inputs(spark, base_dir).visits)


def visit_counts_per_device(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visit rows per (device, place name)."""
    inp = Inputs(spark, base_dir)
    return visits.counts_by_device(inp.visits)


def visits_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits and their share per place category and tag value."""
    inp = Inputs(spark, base_dir)
    return visits.by_category(inp.visits, osm.extract_tags(inp.pois))


def dwell_by_hour_of_day(spark: SparkSession, base_dir: str, zone: str = "Europe/Warsaw") -> DataFrame:
    """When each place is frequented: visits per place name and local hour of day."""
    inp = Inputs(spark, base_dir)
    return visits.counts_by_local_hour(inp.visits, zone)


def place_stays(spark: SparkSession, base_dir: str, gap_seconds: int = 300) -> DataFrame:
    """Visit sessions per (device, name) separated by gaps over ``gap_seconds``."""
    inp = Inputs(spark, base_dir)
    return visits.stays(inp.visits, gap_seconds)


def approx_distinct_devices_per_place(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct devices per visited place name."""
    inp = Inputs(spark, base_dir)
    return approx.distinct_devices_per_name(inp.visits)


def approx_top_places(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The most visited names with approximate counts."""
    return approx.top_names_approx(Inputs(spark, base_dir).visits, k)


def approx_nearest_poi(spark: SparkSession, base_dir: str, ratio: float = 1.1) -> DataFrame:
    """For each clean fix, one place within ``ratio`` times the nearest planar distance."""
    inp = Inputs(spark, base_dir)
    nn = approx.nearly_nearest(inp.flat_points.select("fix_id", "fix_lat", "fix_lon"), inp.place_index, ratio)
    return nn.select("fix_id", F.col("_pid").alias("poi_id"), "planar_dist")


def area_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits to places that the map holds as outlines, such as malls, which the catalog of nodes lacks."""
    inp = Inputs(spark, base_dir)
    return areas.count_visits(inp.flat_points, cut_lineage(areas.outlines(inp.ways, inp.raw_nodes), "outlines"))


def phones_together(spark: SparkSession, base_dir: str, radius: float = companions.RADIUS) -> DataFrame:
    """Pairs of phones that are close at the same time, such as two phones of one person, whose visits count twice."""
    return companions.travel_together(Inputs(spark, base_dir).flat_points, radius)


def _timed_points(inp: Inputs) -> DataFrame:
    return inp.flat_points.withColumn("fix_time", parse_fix_time("timestamp"))


def phone_stops(spark: SparkSession, base_dir: str, radius: float = stops.RADIUS, gap_seconds: int = stops.GAP_SECONDS,
                stay_seconds: int = stops.STAY_SECONDS) -> DataFrame:
    """Where and when each phone stayed in one spot, whether or not the map has a place there."""
    return stops.find_stops(_timed_points(Inputs(spark, base_dir)), radius, gap_seconds, stay_seconds).drop("n_marked")


def unnamed_places(spark: SparkSession, base_dir: str, radius: float = stops.RADIUS, min_devices: int = 2) -> DataFrame:
    """Spots where several phones stop although most of their fixes are no visit to a known place: candidates for the map."""
    inp = Inputs(spark, base_dir)
    visited = inp.visits.select("fix_id", F.lit(True).alias("visited")).distinct()
    found = stops.find_stops(_timed_points(inp).join(visited, "fix_id", "left"), radius, marked=F.col("visited"))
    return spots.busy_spots(found.where(F.col("n_marked") * 2 < F.col("n_fixes")), radius, min_devices)


def covisited_places(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """For each place name, the names whose visitors overlap most with its own."""
    return covisits.covisited_names(Inputs(spark, base_dir).visits, k)


#: Stage tables of the preprocessing job and the keys they are looked up by.
STAGE_KEYS = {"nodes": "id", "way_members": "node_id", "catalog": "poi_id", "fixes": "id", "visits": "poi_id"}


def range_layout(spark: SparkSession, base_dir: str, n: int = 16, workdir: str | None = None) -> DataFrame:
    """Write the preprocessing job's stage tables in key ranges, so that reads by key skip most files; lists the ranges."""
    workdir = workdir or new_run_dir(spark, "ranges")
    preprocess_job(spark, base_dir, workdir)
    listed = [
        ranges.write_ranges(spark.read.parquet(f"{workdir}/{stage}"), f"{workdir}/by_key/{stage}", key, n)
        .select(F.lit(stage).alias("stage"), "range_no", "min_key", "max_key", "n_rows")
        for stage, key in STAGE_KEYS.items()
    ]
    return reduce(DataFrame.unionByName, listed)
