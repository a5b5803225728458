"""The place catalog job and catalog reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import osm, spelling
from ..sources.stages import materialize, new_run_dir
from .inputs import Inputs

# ----------------------------------------------------------------------------- SQL stating each report (DuckDB dialect, used by the tests)
# POI rule lists, as in placecast.functions.poi.
_AMENITIES = (
    "'arts_centre','bar','biergarten','cafe','casino','cinema','community_centre','conference_centre',"
    "'events_venue','fast_food','food_court','gym','ice_cream','internet_cafe','pharmacy','planetarium',"
    "'pub','restaurant','studio'"
)
_LEISURES = (
    "'adult_gaming_centre','amusement_arcade','beach_resort','bowling_alley','disc_golf_course','dog_park',"
    "'escape_game','fitness_centre','golf_course','hackerspace','ice_rink','miniature_golf','resort',"
    "'sports_centre','sports_hall','swimming_area','swimming_pool','water_park'"
)


def decoded_tags_sql(table: str) -> str:
    """(id, k, v) rows of a table's tags by the tag rule: valid UTF-8 only, last entry wins."""
    return f"""
SELECT id, k, arg_max(v, pos) AS v
FROM (SELECT id, try(decode(u.k)) AS k, try(decode(u.v)) AS v, u.pos
      FROM (SELECT id, unnest(list_transform(tags, lambda x, i: {{'k': x.key, 'v': x.value, 'pos': i}})) AS u
            FROM {table})
      WHERE u.k IS NOT NULL AND u.v IS NOT NULL)
WHERE k IS NOT NULL AND v IS NOT NULL
GROUP BY id, k
"""


def poi_columns_sql(table: str) -> str:
    """Per object of ``table`` that passes the POI rule: id, name, amenity, leisure, shop."""
    return f"""
SELECT * FROM (
  SELECT id, max(CASE WHEN k = 'name' THEN v END) AS name, max(CASE WHEN k = 'amenity' THEN v END) AS amenity,
         max(CASE WHEN k = 'leisure' THEN v END) AS leisure, max(CASE WHEN k = 'shop' THEN v END) AS shop
  FROM ({decoded_tags_sql(table)}) GROUP BY id)
WHERE name IS NOT NULL AND (amenity IN ({_AMENITIES}) OR leisure IN ({_LEISURES}) OR shop IS NOT NULL)
"""


POI_NODES_SQL = f"""
SELECT n.id AS poi_id, p.name, n.latitude, n.longitude, p.amenity, p.leisure, p.shop
FROM osm_nodes n JOIN ({poi_columns_sql('osm_nodes')}) p ON p.id = n.id
"""

EXPLODE_WAY_MEMBERS_SQL = """
SELECT way_id, idx, arg_max(node_id, pos) AS node_id
FROM (SELECT id AS way_id, u.idx AS idx, u.nid AS node_id, u.pos AS pos
      FROM (SELECT id, unnest(list_transform(nodes, lambda x, i: {'idx': x."index", 'nid': x.nodeId, 'pos': i})) AS u
            FROM osm_ways))
WHERE idx IS NOT NULL
GROUP BY way_id, idx
"""

POI_WAY_MEMBERS_SQL = f"""
SELECT m.way_id, m.idx, m.node_id, w.name AS way_name
FROM ({EXPLODE_WAY_MEMBERS_SQL}) m JOIN ({poi_columns_sql('osm_ways')}) w ON w.id = m.way_id
"""

EXTRACT_POI_TAGS_SQL = f"""
SELECT poi_id, amenity, leisure, shop, name,
       CASE WHEN amenity IN ({_AMENITIES}) THEN 'amenity' WHEN leisure IN ({_LEISURES}) THEN 'leisure'
            ELSE 'shop' END AS category
FROM ({POI_NODES_SQL})
"""

DISTINCT_POI_NAMES_SQL = f"SELECT name, count(DISTINCT poi_id) AS n_branches FROM ({POI_NODES_SQL}) GROUP BY name"

CHAIN_FOOTPRINT_SQL = f"""
SELECT name, count(*) AS n_branches, min(latitude) AS min_lat, max(latitude) AS max_lat,
       min(longitude) AS min_lon, max(longitude) AS max_lon
FROM ({POI_NODES_SQL}) GROUP BY name HAVING count(*) >= 2
"""

CATALOG_SQL = f"""
SELECT p.poi_id, p.name, p.latitude, p.longitude
FROM ({POI_NODES_SQL}) p
LEFT JOIN (SELECT node_id, count(*) AS k FROM ({POI_WAY_MEMBERS_SQL}) GROUP BY node_id) s ON s.node_id = p.poi_id,
     range(coalesce(s.k, 1)) r
"""


# ----------------------------------------------------------------------------- jobs

def catalog_job(spark: SparkSession, base_dir: str, workdir: str, reuse: bool = True) -> DataFrame:
    """Decoded node stage, way-member stage and catalog table; completed stages are reused on a rerun."""
    inp = Inputs(spark, base_dir)
    raw_nodes, raw_ways = inp.raw_nodes, inp.raw_ways  # read first: a missing input fails here
    nodes = materialize(osm.normalize_nodes(raw_nodes), f"{workdir}/nodes", reuse)
    members = materialize(osm.poi_way_members(osm.normalize_ways(raw_ways)), f"{workdir}/way_members", reuse)
    return materialize(osm.catalog(osm.poi_nodes(nodes), members), f"{workdir}/catalog", reuse)


# ----------------------------------------------------------------------------- entry points

def normalize_osm_nodes(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Nodes without edit metadata, tags decoded to a text map; written as the decoded node table."""
    path = out_path or f"{new_run_dir(spark, 'nodes')}/nodes"
    return materialize(Inputs(spark, base_dir).nodes, path, reuse=False)


def normalize_osm_ways(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ways without edit metadata, tags decoded, member node ids indexed by slot."""
    return Inputs(spark, base_dir).ways


def explode_way_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per member slot of every way."""
    return osm.explode_members(Inputs(spark, base_dir).ways)


def filter_poi_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Map nodes that are named places of interest."""
    return Inputs(spark, base_dir).pois


def poi_way_members(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Member slots of place ways, written as the way-member stage."""
    path = out_path or f"{new_run_dir(spark, 'way_members')}/way_members"
    return materialize(Inputs(spark, base_dir).members, path, reuse=False)


def build_poi_catalog(spark: SparkSession, base_dir: str, workdir: str | None = None) -> DataFrame:
    """The preprocessing job's catalog, including its repeated rows."""
    return catalog_job(spark, base_dir, workdir or new_run_dir(spark, "catalog"))


def poi_catalog_with_way_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Corrected catalog: member nodes inherit missing tags from their place ways; each node once."""
    inp = Inputs(spark, base_dir)
    return osm.catalog_with_way_tags(inp.nodes, inp.ways)


def extract_poi_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category tags of every place as plain columns."""
    return osm.extract_tags(Inputs(spark, base_dir).pois)


def distinct_poi_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct exact place names with branch counts."""
    return osm.distinct_names(Inputs(spark, base_dir).pois)


def chain_footprint(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names with several branches: branch count and bounding box."""
    return osm.chain_footprint(Inputs(spark, base_dir).pois)


def name_variants(spark: SparkSession, base_dir: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of place names that are probably spellings of one name, which the recommender would treat as separate items."""
    return spelling.name_variants(osm.distinct_names(Inputs(spark, base_dir).pois).select("name"), threshold)
