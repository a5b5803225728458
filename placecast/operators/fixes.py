"""Operators over the phone-fix store (``gps_scanpoints``-shaped tables).

Raw fixes hold five text fields as the phone sent them.  The analytics side
converts the numbers once (snapshot), separates fixes that cannot be placed on
the map (quarantine) and keeps clean located points for matching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import parse_fix_time, point_text
from ..functions.numbers import parse_number, valid_latitude, valid_longitude
from . import ordered

RAW_FIELDS = ["latitude", "longitude", "timestamp", "accuracy", "altitude"]


def snapshot(raw: DataFrame) -> DataFrame:
    """All stored rows with latitude, longitude, accuracy and altitude converted to doubles."""
    return raw.select(
        "id",
        parse_number("latitude").alias("latitude"),
        parse_number("longitude").alias("longitude"),
        F.col("timestamp"),
        parse_number("accuracy").alias("accuracy"),
        parse_number("altitude").alias("altitude"),
        "device_id",
    )


def _position_problem(lat_ok, lon_ok):
    return (
        F.when(~lat_ok & ~lon_ok, F.lit("both"))
        .when(~lat_ok, F.lit("latitude"))
        .when(~lon_ok, F.lit("longitude"))
    )


def quarantine(raw: DataFrame) -> DataFrame:
    """Stored rows that cannot be placed on the map, with the failing coordinate as reason."""
    lat_ok = valid_latitude(parse_number("latitude"))
    lon_ok = valid_longitude(parse_number("longitude"))
    reason = _position_problem(lat_ok, lon_ok)
    return raw.select("id", reason.alias("reason"), "latitude", "longitude").where(F.col("reason").isNotNull())


def fix_points(raw: DataFrame) -> DataFrame:
    """Clean located fixes: a point struct (lat first), parsed accuracy/altitude, raw timestamp."""
    snap = snapshot(raw)
    clean = snap.where(valid_latitude("latitude") & valid_longitude("longitude"))
    return clean.select(
        "id",
        F.struct(F.col("latitude").alias("lat"), F.col("longitude").alias("lon")).alias("point"),
        "timestamp",
        "accuracy",
        "altitude",
        "device_id",
    )


def flat_points(points: DataFrame) -> DataFrame:
    """fix_points rows with the point unpacked into latitude/longitude columns."""
    return points.select(
        F.col("id").alias("fix_id"),
        F.col("point.lat").alias("fix_lat"),
        F.col("point.lon").alias("fix_lon"),
        "timestamp",
        "accuracy",
        "altitude",
        "device_id",
    )


def duplicates(raw: DataFrame) -> DataFrame:
    """Groups of stored rows with identical raw text in all five fields (null equals null)."""
    return (
        raw.groupBy(*RAW_FIELDS)
        .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") >= 2)
        .select("first_id", "n_copies", *RAW_FIELDS)
    )


def with_repeated_flag(raw: DataFrame) -> DataFrame:
    """Adds ``repeated``: an earlier id carries the same five raw fields.

    The first id per group comes from a partially aggregated group-by joined back
    with null-safe keys; no window puts a large group of copies in one task.
    """
    firsts = raw.groupBy(*RAW_FIELDS).agg(F.min("id").alias("_first_id"))
    l, r = raw.alias("l"), firsts.alias("r")
    cond = None
    for f in RAW_FIELDS:
        c = F.col(f"l.{f}").eqNullSafe(F.col(f"r.{f}"))
        cond = c if cond is None else cond & c
    return l.join(r, cond, "inner").select("l.*", (F.col("l.id") > F.col("r._first_id")).alias("repeated"))


def _count_if(cond):
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def quality_report(raw: DataFrame) -> DataFrame:
    """Per device (null device as one group): row count and counts of each unusable field."""
    flagged = with_repeated_flag(raw)
    lat_ok = valid_latitude(parse_number("latitude"))
    lon_ok = valid_longitude(parse_number("longitude"))
    acc = parse_number("accuracy")
    return flagged.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n_fixes"),
        _count_if(~(lat_ok & lon_ok)).alias("bad_position"),
        _count_if(acc.isNull() | (acc < 0)).alias("bad_accuracy"),
        _count_if(parse_fix_time("timestamp").isNull()).alias("bad_timestamp"),
        _count_if(F.col("repeated")).alias("repeated"),
    )


def list_first(raw: DataFrame, limit: int) -> DataFrame:
    """At most ``min(limit, 100)`` stored rows with the smallest ids (none for a non-positive limit)."""
    n = min(int(limit), 100) if int(limit) > 0 else 0
    return raw.orderBy("id").limit(n)


def lookup(raw: DataFrame, ids: DataFrame, id_col: str = "id") -> DataFrame:
    """Stored rows whose id is in ``ids``; repeats, nulls and unknown ids in the list add nothing."""
    keys = ids.select(F.col(id_col).cast("long").alias("id")).where(F.col("id").isNotNull())
    return raw.join(keys, "id", "left_semi")


def export_wkt(points: DataFrame) -> DataFrame:
    """Each clean fix as ``POINT (lat lon)`` text with the shortest round-tripping decimals."""
    return points.select("id", point_text(F.col("point.lat"), F.col("point.lon")).alias("wkt"))


def density_grid(points: DataFrame, cell: float = 0.01) -> DataFrame:
    """Clean fixes and distinct devices per grid cell of ``cell`` degrees."""
    cells = points.select(
        F.floor(F.col("point.lat") / F.lit(cell)).cast("long").alias("cell_lat"),
        F.floor(F.col("point.lon") / F.lit(cell)).cast("long").alias("cell_lon"),
        "device_id",
    )
    return cells.groupBy("cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("n_fixes"), F.countDistinct("device_id").alias("n_devices")
    )


def fix_times(raw: DataFrame) -> DataFrame:
    """UTC fix time per stored row and whether an earlier id of the same device has a later time.

    The running maximum per device is computed over range-partitioned chunks,
    so a device holding a large share of all rows is spread over many tasks.
    """
    timed = raw.select("id", "device_id", "timestamp", parse_fix_time("timestamp").alias("fix_time"))
    with_dev = timed.where(F.col("device_id").isNotNull())
    scanned = ordered.max_before(with_dev, ["device_id"], ["id"], "fix_time", "_latest_before")
    flagged = scanned.withColumn(
        "out_of_order", F.coalesce(F.col("_latest_before") > F.col("fix_time"), F.lit(False))
    ).drop("_latest_before")
    no_dev = timed.where(F.col("device_id").isNull()).withColumn("out_of_order", F.lit(False))
    return flagged.unionByName(no_dev)
