"""Small hand-made input tables written as Parquet into a scratch folder.

All rows are made up for the tests: places, positions, phone fixes and upload
bodies are invented.
"""

import datetime

from placecast.sources import tables


def _tags(pairs):
    return [(k.encode(), v.encode()) for k, v in pairs]


NODES = [
    (1, _tags([("amenity", "cafe"), ("name", "North")]), 51.75013, 19.45),
    (2, _tags([("shop", "bakery"), ("name", "East")]), 51.75, 19.45015),
    (3, _tags([("amenity", "pub"), ("name", "Twin A")]), 51.76, 19.46),
    (4, _tags([("leisure", "ice_rink"), ("name", "Twin B")]), 51.76, 19.46),
    (5, _tags([("shop", "no"), ("name", "Chain")]), 51.77, 19.47),
    (6, _tags([("shop", "kiosk"), ("name", "Chain")]), 51.78, 19.48),
    (7, [], 51.7701, 19.47),
    (8, _tags([("amenity", "bench"), ("name", "Seat")]), 51.7701, 19.4701),
    (9, _tags([("amenity", "cafe")]), 51.79, 19.49),
]

WAYS = [(100, _tags([("shop", "mall"), ("name", "Mall")]), [(0, 5), (1, 7), (2, 8), (3, 5)])]

FIXES = [
    (1, "51.75", "19.45", "2026-03-01 10:00:00.000Z", "10", "200", 11),
    (2, "51.7601", "19.46", "2026-03-01 10:00:10.000Z", "9", "200", 11),
    (3, "51.7601", "19.46", "2026-03-01 10:00:20.000Z", "8", "200", 11),
    (4, "51.77", "19.47", "2026-03-01 10:00:30.000Z", "0", "200", 12),
    (5, "51.78", "19.48", "2026-03-01 10:00:40.000Z", "-3", "200", 12),
    (6, "51.78", "19.48", "2026-03-01 10:00:50.000Z", None, "200", None),
]

_T0 = datetime.datetime(2026, 3, 2, 8, 0, 0)
_OK = '{"latitude":"51.77","longitude":"19.47","timestamp":"2026-03-02 07:59:00.000Z","accuracy":"5","altitude":"1"}'
BATCHES = [
    (1, 11, _T0, f"[{_OK}]"),
    (2, 12, _T0 + datetime.timedelta(minutes=1), "[]"),
    (3, 12, _T0 + datetime.timedelta(minutes=2), '{"latitude":"1"}'),
    (4, None, _T0 + datetime.timedelta(minutes=3), f"[{_OK}, {_OK}"),
]

REQUESTS = [
    (1, 0, "POINT (51.781 19.481)", _T0),
    (2, 0, "LINESTRING (0 0, 1 1)", _T0),
    (3, 99, "POINT (51.75 19.45)", _T0),
]


def write_inputs(spark, folder):
    nodes = [(i, t, la, lo, 1, 1, 1, b"u") for i, t, la, lo in NODES]
    ways = [(i, t, m, 1, 1, 1, b"u") for i, t, m in WAYS]
    spark.createDataFrame(nodes, tables.OSM_NODES).write.parquet(tables.table_path(folder, "osm_nodes"))
    spark.createDataFrame(ways, tables.OSM_WAYS).write.parquet(tables.table_path(folder, "osm_ways"))
    spark.createDataFrame(FIXES, tables.SCANPOINTS).write.parquet(tables.table_path(folder, "gps_scanpoints"))
    spark.createDataFrame(BATCHES, tables.UPLOAD_BATCHES).write.parquet(tables.table_path(folder, "upload_batches"))
    spark.createDataFrame(REQUESTS, tables.PLACE_REQUESTS).write.parquet(tables.table_path(folder, "place_requests"))
    return folder
