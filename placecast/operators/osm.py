"""OpenStreetMap operators: decoded nodes and ways, way membership and the place catalog.

The catalog reproduces the preprocessing job exactly: a node enters when its
own tags pass the POI rule, and it appears once per member slot it fills in
ways that are themselves places (at least once).  Way tags never reach nodes
there; ``catalog_with_way_tags`` is the corrected variant that lets member
nodes inherit missing tags from their ways and lists each node once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.poi import category, is_poi
from ..functions.tags import decode_tags, index_members, tag


def normalize_nodes(raw: DataFrame) -> DataFrame:
    """Drop edit metadata and decode the tag list into a text map."""
    return raw.select("id", "latitude", "longitude", decode_tags("tags").alias("tags"))


def normalize_ways(raw: DataFrame) -> DataFrame:
    """Drop edit metadata, decode tags and index member node ids by slot."""
    return raw.select("id", decode_tags("tags").alias("tags"), index_members("nodes").alias("members"))


def explode_members(ways: DataFrame) -> DataFrame:
    """One row per member slot of every way; repeated nodes stay, empty ways vanish."""
    return ways.select(F.col("id").alias("way_id"), F.explode("members").alias("idx", "node_id"))


def poi_nodes(nodes: DataFrame) -> DataFrame:
    """Decoded nodes whose own tags pass the POI rule, with the raw name value."""
    return nodes.where(is_poi("tags")).select(
        F.col("id").alias("poi_id"), tag("tags", "name").alias("name"), "latitude", "longitude", "tags"
    )


def poi_way_members(ways: DataFrame) -> DataFrame:
    """Member slots of ways that are themselves named places (slots are not deduplicated)."""
    places = ways.where(is_poi("tags")).select("id", "members", tag("tags", "name").alias("way_name"))
    return places.select(
        F.col("id").alias("way_id"), F.explode("members").alias("idx", "node_id"), "way_name"
    )


def catalog(pois: DataFrame, members: DataFrame) -> DataFrame:
    """Place catalog with the preprocessing job's repeats.

    A place node filling k slots of place ways appears k times (once when it
    fills none).  Slot counts are pre-aggregated per node before the join, so
    the join input is one row per member node however large a way is.
    """
    slots = members.groupBy("node_id").agg(F.count(F.lit(1)).alias("_k"))
    joined = pois.join(slots, pois["poi_id"] == slots["node_id"], "left")
    k = F.coalesce(F.col("_k"), F.lit(1)).cast("int")
    return joined.select(
        "poi_id", "name", "latitude", "longitude", "tags", F.explode(F.array_repeat(F.lit(1), k)).alias("_r")
    ).drop("_r")


def catalog_with_way_tags(nodes: DataFrame, ways: DataFrame) -> DataFrame:
    """Catalog where member nodes inherit tags they lack from their place ways; each node once.

    For every key a node lacks, the value comes from the containing place way
    with the smallest id that has that key.
    """
    place_ways = ways.where(is_poi("tags"))
    membership = place_ways.select(F.col("id").alias("way_id"), F.explode(F.map_values("members")).alias("node_id"))
    membership = membership.distinct()
    way_tags = place_ways.select(F.col("id").alias("way_id"), F.explode("tags").alias("key", "value"))
    inherited = (
        membership.join(way_tags, "way_id")
        .groupBy("node_id", "key")
        .agg(F.min_by("value", "way_id").alias("value"))
        .groupBy("node_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("way_tags"))
    )
    own = F.coalesce(F.col("tags"), F.create_map().cast("map<string,string>"))
    merged = F.when(F.col("way_tags").isNull(), own).otherwise(
        F.map_zip_with(own, F.col("way_tags"), lambda _k, v1, v2: F.coalesce(v1, v2))
    )
    joined = nodes.join(inherited, nodes["id"] == inherited["node_id"], "left").select(
        "id", "latitude", "longitude", merged.alias("tags")
    )
    return poi_nodes(joined)


def extract_tags(pois: DataFrame) -> DataFrame:
    """Category tags of each place as plain columns, with the POI rule branch it passes."""
    return pois.select(
        "poi_id",
        tag("tags", "amenity").alias("amenity"),
        tag("tags", "leisure").alias("leisure"),
        tag("tags", "shop").alias("shop"),
        "name",
        category("tags").alias("category"),
    )


def distinct_names(pois: DataFrame) -> DataFrame:
    """Distinct exact place names with the number of distinct nodes carrying each."""
    return pois.groupBy("name").agg(F.countDistinct("poi_id").alias("n_branches"))


def chain_footprint(pois: DataFrame) -> DataFrame:
    """Names held by two or more distinct nodes, with branch count and bounding box."""
    branches = pois.select("poi_id", "name", "latitude", "longitude").dropDuplicates(["poi_id"])
    return (
        branches.groupBy("name")
        .agg(
            F.count(F.lit(1)).alias("n_branches"),
            F.min("latitude").alias("min_lat"),
            F.max("latitude").alias("max_lat"),
            F.min("longitude").alias("min_lon"),
            F.max("longitude").alias("max_lon"),
        )
        .where(F.col("n_branches") >= 2)
    )
