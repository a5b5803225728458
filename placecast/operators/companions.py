"""Phones that travel together: pairs of devices that are often close to each other at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import parse_fix_time, planar_dist
from ..sources.stages import cut_lineage

RADIUS = 0.0005


def _minutes(fixes: DataFrame) -> DataFrame:
    """Distinct positions of every device and UTC minute (counted from 1970)."""
    minute = F.floor(F.unix_micros(parse_fix_time("timestamp")) / 60_000_000)
    return fixes.select("device_id", minute.alias("minute"), "fix_lat", "fix_lon").dropna().distinct()


def _shared_minutes(pairs: DataFrame, minutes: DataFrame) -> DataFrame:
    """Minutes in which both devices of a pair have a fix.

    The minutes of a device are bits, 64 to a row, so a pair takes a row for about
    every hour of both, not one for every fix.
    """
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("minute", F.lit(64)).cast("int"))
    words = minutes.groupBy("device_id", F.shiftright("minute", 6).alias("hour")).agg(F.bit_or(bit).alias("bits"))
    a = words.select(F.col("device_id").alias("device_a"), "hour", F.col("bits").alias("bits_a"))
    b = words.select(F.col("device_id").alias("device_b"), "hour", F.col("bits").alias("bits_b"))
    both = pairs.select("device_a", "device_b").join(a, "device_a").join(b, ["device_b", "hour"])
    common = F.bit_count(F.col("bits_a").bitwiseAND(F.col("bits_b")))
    return both.groupBy("device_a", "device_b").agg(F.sum(common).cast("long").alias("minutes_shared"))


def travel_together(fixes: DataFrame, radius: float = RADIUS) -> DataFrame:
    """Pairs of devices with a minute in which some of their fixes lie at most ``radius`` degrees apart.

    ``fixes`` has device_id, fix_lat, fix_lon and timestamp; rows without a device or a
    valid time take no part.  Returns device_a (the smaller id), device_b, minutes_shared (both
    have a fix), minutes_together and their share.  Only fixes of one minute and of
    neighbouring grid cells meet; devices that never do give no row.
    """
    minutes = cut_lineage(_minutes(fixes), "minutes")
    # Slightly wider than the radius, so that rounding at cell edges loses no pair.
    cell = lambda c: F.floor(F.col(c) / F.lit(radius * (1 + 1e-6) + 1e-9))
    placed = minutes.withColumn("cx", cell("fix_lat")).withColumn("cy", cell("fix_lon"))
    near = lambda c: F.explode(F.sequence(F.col(c) - 1, F.col(c) + 1))
    around = placed.withColumn("cx", near("cx")).withColumn("cy", near("cy"))
    at = ["minute", "cx", "cy"]
    a = around.select(*at, F.col("device_id").alias("device_a"), F.col("fix_lat").alias("lat_a"), F.col("fix_lon").alias("lon_a"))
    b = placed.select(*at, F.col("device_id").alias("device_b"), "fix_lat", "fix_lon")
    close = a.join(b, at).where((F.col("device_a") < F.col("device_b")) & (planar_dist("lat_a", "lon_a", "fix_lat", "fix_lon") <= radius))
    pairs = close.select("device_a", "device_b", "minute").distinct().groupBy("device_a", "device_b").agg(F.count("minute").alias("minutes_together"))
    pairs = cut_lineage(pairs, "pairs")
    return pairs.join(_shared_minutes(pairs, minutes), ["device_a", "device_b"]).select(
        "device_a", "device_b", "minutes_shared", "minutes_together", (F.col("minutes_together") / F.col("minutes_shared")).alias("share")
    )
