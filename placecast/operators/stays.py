"""Stays: runs of points in time that follow each other within a gap.

Points are first combined into intervals.  All points of one bin as wide as the gap
belong together, so a device that sends a third of all rows from one place becomes one
row per bin before anything is shuffled.  Intervals with at most the gap
between them are then joined.  Joining is independent of order and can be repeated:
stays found so far are intervals too, and a late point may join two of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEYS = ["device_id", "name"]


def point_intervals(points: DataFrame, gap_seconds: int) -> DataFrame:
    """Intervals (device_id, name, start, end, n_fixes) of points (device_id, name, fix_time), each of which counts once."""
    width = max(int(gap_seconds * 1_000_000), 1)
    bins = F.expr(f"unix_micros(fix_time) - pmod(unix_micros(fix_time), {width})")
    return points.groupBy(*KEYS, bins.alias("_bin")).agg(
        F.min("fix_time").alias("start"), F.max("fix_time").alias("end"), F.count(F.lit(1)).alias("n_fixes")
    ).drop("_bin")


def join_intervals(intervals: DataFrame, gap_seconds: int) -> DataFrame:
    """Join intervals of one device and name that lie at most ``gap_seconds`` apart.

    A group has at most one interval per gap of time, however many fixes it holds.
    """
    by_start = Window.partitionBy(*KEYS).orderBy("start", "end")
    end_before = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("start") - F.unix_micros("_end_before") > int(gap_seconds * 1_000_000)
    opened = intervals.withColumn("_end_before", end_before).withColumn("_opens", F.coalesce(apart, F.lit(True)).cast("int"))
    numbered = opened.withColumn("_stay", F.sum("_opens").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*KEYS, "_stay").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n_fixes").alias("n_fixes")
    ).drop("_stay")


def key_bucket(n: int) -> Column:
    """Which of ``n`` buckets the stays of a device and name are stored in."""
    return F.pmod(F.xxhash64(*KEYS), F.lit(n)).cast("int")
