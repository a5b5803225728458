"""SQL access for analysts: tables as temporary views and SQL point/distance functions.

The functions are SQL-bodied (``CREATE TEMPORARY FUNCTION ... RETURN``), so the
optimizer inlines them and they run inside generated code like any built-in.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from ..functions.geo import WGS84_A, WGS84_E2

FUNCTIONS = [
    """CREATE OR REPLACE TEMPORARY FUNCTION make_point(lat DOUBLE, lon DOUBLE)
       RETURNS STRUCT<lat: DOUBLE, lon: DOUBLE> RETURN named_struct('lat', lat, 'lon', lon)""",
    """CREATE OR REPLACE TEMPORARY FUNCTION planar_dist(lat1 DOUBLE, lon1 DOUBLE, lat2 DOUBLE, lon2 DOUBLE)
       RETURNS DOUBLE RETURN sqrt((lat1 - lat2) * (lat1 - lat2) + (lon1 - lon2) * (lon1 - lon2))""",
    f"""CREATE OR REPLACE TEMPORARY FUNCTION local_metres(lat1 DOUBLE, lon1 DOUBLE, lat2 DOUBLE, lon2 DOUBLE)
       RETURNS DOUBLE
       COMMENT 'WGS84 ground distance in metres for lines under 2.5 km (within 1 mm there)'
       RETURN sqrt(
         power({WGS84_A} * (1 - {WGS84_E2}) / power(1 - {WGS84_E2} * power(sin(radians((lat1 + lat2) / 2)), 2), 1.5)
               * radians(lat2 - lat1), 2)
         + power({WGS84_A} / sqrt(1 - {WGS84_E2} * power(sin(radians((lat1 + lat2) / 2)), 2))
               * cos(radians((lat1 + lat2) / 2)) * radians(lon2 - lon1), 2))""",
]


def register(spark: SparkSession, inp) -> None:
    """Views ``places`` (catalog with repeats), ``located_fixes`` and ``visits``, plus the SQL functions."""
    for statement in FUNCTIONS:
        spark.sql(statement)
    inp.catalog.createOrReplaceTempView("places")
    inp.points.createOrReplaceTempView("located_fixes")
    inp.visits.createOrReplaceTempView("visits")
