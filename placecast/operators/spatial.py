"""Spatial joins between query positions and points: radius pairs and nearest neighbours.

Both joins index points in a hierarchy of square grid cells in degree space.
Level ``L`` has cells of ``2**(2L - 10)`` degrees (level 0 is about 100 m, each
level is four times coarser per axis, level 10 spans 1024 degrees so at most
2 x 2 cells cover the world).  Integer cell coordinates nest exactly: the
level-L cell of a point is its level-0 cell shifted right by ``2L`` bits.

* ``within`` pairs every query with the points inside a radius (fixed or per
  query).  Each query looks at the 3 x 3 block of cells at the finest level
  whose cell is at least as wide as its radius; that block contains the whole
  disc, so the join is exact.
* ``nearest`` finds, for every query row, all points at its minimum planar
  distance, however far; ``nearest_by_ground`` does so by ground distance.  The
  search runs once per occupied grid cell of queries, not once per query.  It is
  a distributed branch-and-bound: each step joins the surviving cells of points
  with their summaries (bounding box and one representative point) and drops
  those that cannot hold a nearest point of any query in the cell.  What is left
  is a short list of points per cell, from which every query takes its nearest.
  For planar distance, cells with many points are split, so that lists stay short.

A query never meets every point, a position shared by a large share of all rows
is searched once, and query rows are only joined with their cell's list.
Summaries and points are broadcast only after a row count proves them small;
larger ones take shuffle joins, where adaptive execution splits skewed cells.

Planar distance uses ``planar_dist`` so ties are exact, and the bounds are
computed with the same monotone floating-point operations, which keeps the
pruning exact as well.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import EARTH_RADIUS_MAX, EARTH_RADIUS_MIN, any_line_metres, least_metres, planar_dist, with_ground_metres
from ..sources.stages import cut_lineage

FINEST_BITS = 10  # level-0 cells are 2**-10 degrees wide
TOP_LEVEL = 10  # level-10 cells are 2**10 degrees wide
BROADCAST_MAX_ROWS = 2_000_000  # summary or point tables up to this many rows are broadcast
FIRST_CELLS = 16  # a search begins at the finest level where no group has more cells
SPLIT = 4  # a cell of queries with a long list is split into so many parts each way
SPLITS = 2  # as often as this: down to about 7 m
LONG_LIST = 12  # lists of more points are split
COARSE_LEVEL = 5  # from this level on, the whole world has fewer than 90,000 cells
TIE_TOLERANCE_M = 0.001  # ground distances this close to the minimum count as tied
MOST_TO_LEAST = EARTH_RADIUS_MAX / EARTH_RADIUS_MIN * (1 + 1e-8)  # a ground distance is at most this many times its lower bound
ALMOST_ANTIPODAL_M = 1.9e7  # beyond it some ground distances are unknown


def cell_size(level: int) -> float:
    return 2.0 ** (2 * level - FINEST_BITS)


def fine_cell(col, half_range: float) -> Column:
    """Level-0 cell index of a coordinate in ``[-half_range, half_range]``, counted from the low edge.

    Coordinates are clamped into range first, so every cell index is
    non-negative and level ``TOP_LEVEL`` has a single root cell.  Clamping only
    affects which cell a value is filed under; distances always use the real
    coordinates, and clamping never brings two values farther apart.
    """
    c = F.col(col) if isinstance(col, str) else col
    clamped = F.least(F.greatest(c, F.lit(-half_range)), F.lit(half_range)) + F.lit(half_range)
    return F.floor(clamped * F.lit(float(2**FINEST_BITS))).cast("long")


def lat_cell(col) -> Column:
    return fine_cell(col, 90.0)


def lon_cell(col) -> Column:
    return fine_cell(col, 180.0)


def at_level(fine: Column, level) -> Column:
    if isinstance(level, int):
        return F.shiftright(fine, 2 * level)
    return F.call_function("shiftright", fine, level * 2)


@dataclass
class PointIndex:
    """Points prepared for spatial joins: level-0 cells and per-level cell summaries."""

    points: DataFrame  # group..., _pid, _plat, _plon, _cx, _cy, _pcx, _pcy (level 0)
    summaries: DataFrame  # group..., _lvl, _cx, _cy, _pcx, _pcy, box, representative point
    group_cols: list
    small: bool
    start: int  # the level whose few cells every search begins with
    by_level: dict = field(default_factory=dict)  # shared (possibly broadcast) tables, built once

    def level(self, level: int) -> DataFrame:
        """Summaries to join on ``_lvl``; all fine levels share one exchange, and so do all coarse ones."""
        if self.small:
            return self._shared("summaries", self.summaries)
        if level < COARSE_LEVEL:
            return self.summaries
        if "coarse" not in self.by_level:
            coarse = self.summaries.where(F.col("_lvl") >= COARSE_LEVEL)
            self.by_level["coarse"] = F.broadcast(coarse) if coarse.count() <= BROADCAST_MAX_ROWS else coarse
        return self.by_level["coarse"]

    def point_table(self) -> DataFrame:
        """The points, broadcast when small; every use shares the same exchange."""
        return self._shared("points", self.points)

    def _shared(self, name: str, df: DataFrame) -> DataFrame:
        if name not in self.by_level:
            self.by_level[name] = self._maybe_broadcast(df)
        return self.by_level[name]

    def _maybe_broadcast(self, df: DataFrame) -> DataFrame:
        return F.broadcast(df) if self.small else df


def index_points(points: DataFrame, pid: str, lat: str, lon: str, group_cols=()) -> PointIndex:
    """Index points (unique ``pid`` per group) for ``within`` and ``nearest``.

    The index is written once, because the search reads it once per level.
    """
    group_cols = list(group_cols)
    pts = points.select(
        *group_cols,
        F.col(pid).alias("_pid"),
        F.col(lat).cast("double").alias("_plat"),
        F.col(lon).cast("double").alias("_plon"),
    ).dropDuplicates([*group_cols, "_pid"])
    pts = pts.withColumn("_cx", lat_cell("_plat")).withColumn("_cy", lon_cell("_plon"))
    pts = cut_lineage(pts.withColumn("_pcx", F.shiftright("_cx", 2)).withColumn("_pcy", F.shiftright("_cy", 2)), "points")
    n = pts.count()
    levels = pts.select("*", F.explode(F.sequence(F.lit(0), F.lit(TOP_LEVEL - 1))).alias("_lvl"))
    summaries = (
        levels.groupBy(*group_cols, "_lvl", at_level(F.col("_cx"), F.col("_lvl")).alias("_cx"),
                       at_level(F.col("_cy"), F.col("_lvl")).alias("_cy"))
        .agg(
            F.min("_plat").alias("_blat0"),
            F.max("_plat").alias("_blat1"),
            F.min("_plon").alias("_blon0"),
            F.max("_plon").alias("_blon1"),
            F.min_by(F.struct("_pid", "_plat", "_plon"), "_pid").alias("_rep"),
        )
        .select("*", F.col("_rep._pid").alias("_rpid"), F.col("_rep._plat").alias("_rlat"),
                F.col("_rep._plon").alias("_rlon"))
        .drop("_rep")
        .withColumn("_pcx", F.shiftright("_cx", 2))
        .withColumn("_pcy", F.shiftright("_cy", 2))
    )
    summaries = cut_lineage(summaries, "cells")
    small = n * TOP_LEVEL <= BROADCAST_MAX_ROWS
    # One number for each level.
    widest = summaries.groupBy("_lvl", *group_cols).count().groupBy("_lvl").agg(F.max("count").alias("n")).where(F.col("n") <= FIRST_CELLS)
    start = widest.agg(F.min("_lvl")).first()[0]
    start = TOP_LEVEL - 1 if start is None else start
    return PointIndex(pts, summaries, group_cols, small, start if small else max(start, COARSE_LEVEL))


@dataclass
class PointLists:
    """All points of each group in one list, for groups known to be small: every query is compared with its whole group."""

    near: DataFrame  # group..., _near
    group_cols: list


def list_points(points: DataFrame, pid: str, lat: str, lon: str, group_cols) -> PointLists:
    point = F.struct(F.col(pid).alias("_pid"), F.col(lat).cast("double").alias("_plat"), F.col(lon).cast("double").alias("_plon"))
    return PointLists(points.groupBy(*group_cols).agg(F.collect_set(point).alias("_near")), list(group_cols))


def _candidates(queries: DataFrame, index: PointIndex | PointLists, q_lat: str, q_lon: str, ground: bool = False,
                approx_ratio: float = 1.0) -> tuple[DataFrame, list[str], Column]:
    """A table with points for every query, the columns that queries are joined to it by, and the list of a joined query."""
    if isinstance(index, PointLists):
        return index.near, index.group_cols, F.col("_near")
    by = [*index.group_cols, "_kx", "_ky"]
    near = _near_cells(queries, index, q_lat, q_lon, ground, approx_ratio)
    if ground:
        return cut_lineage(near, "near"), by, F.col("_near")
    width = 2.0**-FINEST_BITS
    lists = _split(F.col("_near"), F.col("_kx") * width, F.col("_ky") * width, width)
    return cut_lineage(near.select(*by, lists.alias("_near")), "near"), by, _list_of_part(q_lat, q_lon)


def _split(near: Column, lat: Column, lon: Column, width: float, splits: int = SPLITS) -> Column:
    """The points ``near`` a square of ``width`` degrees around (lat, lon), as lists for its parts.

    A long list becomes SPLIT * SPLIT lists, each with every point that may be
    nearest in degrees to a position in that part; a short one stays alone.  The
    lists are split again ``splits`` times in all, so they are nested as deep.
    """
    if splits == 0:
        return near
    part = width / SPLIT
    middles = [(i + 0.5) * part - width / 2 for i in range(SPLIT)]

    def lists_of(middle: Column) -> Column:
        distance = lambda p: planar_dist(middle["lat"], middle["lon"], p["_plat"], p["_plon"])
        # As in the search: the nearest point of any position in the part is at most its diagonal farther than that of the middle.
        limit = F.array_min(F.transform(near, distance)) * (1 + 1e-12) + (part * math.sqrt(2) + 1e-9)
        # What stands in a list of one is worked out once, however often it is used.  An unknown distance excludes nothing.
        kept = F.transform(F.array(limit), lambda most: F.filter(near, lambda p: F.coalesce(distance(p) <= most, F.lit(True))))
        return F.transform(kept, lambda few: _split(few, middle["lat"], middle["lon"], part, splits - 1))[0]

    parts = F.array(*[F.struct((lat + a).alias("lat"), (lon + o).alias("lon")) for a in middles for o in middles])
    whole = near
    for _ in range(splits):
        whole = F.array(whole)
    return F.when(F.size(near) > LONG_LIST, F.transform(parts, lists_of)).otherwise(whole)


def _list_of_part(q_lat: str, q_lon: str) -> Column:
    """The list in ``_near``, as nested by ``_split``, of the part that holds a query."""
    found, before = F.col("_near"), [F.lit(0), F.lit(0)]
    for split in range(1, SPLITS + 1):
        parts = SPLIT**split
        at = []
        for c, cell, outer in ((q_lat, "_kx", before[0]), (q_lon, "_ky", before[1])):
            within = (F.col(c).cast("double") * float(2**FINEST_BITS) - F.col(cell) + 0.5) * parts
            at.append(F.least(F.greatest(F.floor(within).cast("int"), outer * SPLIT), outer * SPLIT + (SPLIT - 1)))
        place = (at[0] - before[0] * SPLIT) * SPLIT + at[1] - before[1] * SPLIT
        found, before = F.get(found, F.when(F.size(found) == 1, 0).otherwise(place)), at
    return found


def _box_lower_bound(qlat: Column, qlon: Column) -> Column:
    dlat = F.greatest(F.col("_blat0") - qlat, F.lit(0.0), qlat - F.col("_blat1"))
    dlon = F.greatest(F.col("_blon0") - qlon, F.lit(0.0), qlon - F.col("_blon1"))
    return F.sqrt(dlat * dlat + dlon * dlon)


def _block() -> Column:
    """The 3 x 3 cell offsets around a query's own cell."""
    return F.array(*[F.struct(F.lit(i).cast("long").alias("i"), F.lit(j).cast("long").alias("j"))
                     for i in (-1, 0, 1) for j in (-1, 0, 1)])


def _query_cell(lat: str, lon: str) -> list[Column]:
    """Cell of a query as whole doubles, so that coordinates of any size have one."""
    width = F.lit(float(2**FINEST_BITS))
    return [F.rint(F.col(c).cast("double") * width).alias(k) for c, k in ((lat, "_kx"), (lon, "_ky"))]


def _near_cells(queries: DataFrame, index: PointIndex, q_lat: str, q_lon: str, ground: bool = False,
                approx_ratio: float = 1.0) -> DataFrame:
    """For each occupied cell of queries, ``_near``: every point that may be nearest to a query in it.

    The search runs from the middle of the cell's queries; all of them lie within
    ``_h`` of it, so by the triangle inequality a point is nearest to one of them
    only if it is at most ``2 * _h`` farther from the middle than the nearest.  The
    upper bound is a witness: the nearest representative point seen so far.

    With ``approx_ratio`` r > 1 a cell of points is dropped once its lower bound
    times r exceeds the witness distance by ``(1 + r) * _h``; the witness itself
    always stays, so every query keeps a point within r times its minimum.
    """
    g = index.group_cols
    lat, lon = F.col(q_lat).cast("double"), F.col(q_lon).cast("double")
    boxes = queries.where(lat.isNotNull() & lon.isNotNull()).groupBy(*g, *_query_cell(q_lat, q_lon)).agg(
        F.min(lat).alias("_a0"), F.max(lat).alias("_a1"), F.min(lon).alias("_o0"), F.max(lon).alias("_o1")
    )
    half_lat, half_lon = (F.col("_a1") - F.col("_a0")) / 2, (F.col("_o1") - F.col("_o0")) / 2
    if ground:
        half = F.lit(EARTH_RADIUS_MAX) * (F.radians(half_lat) + F.radians(half_lon))
    else:
        half = F.sqrt(half_lat * half_lat + half_lon * half_lon)
    cell = [*g, "_kx", "_ky"]
    key = [*cell, "_qlat", "_qlon", "_h"]
    by_cell = Window.partitionBy(*cell)
    qlat, qlon = F.col("_qlat"), F.col("_qlon")
    rounding = 0.01 if ground else 1e-9  # metres or degrees

    def distance(to_lat: str, to_lon: str) -> Column:
        measure = any_line_metres if ground else planar_dist
        return measure(qlat, qlon, F.col(to_lat), F.col(to_lon))

    cand = boxes.select(*cell, (F.col("_a0") + half_lat).alias("_qlat"), (F.col("_o0") + half_lon).alias("_qlon"), half.alias("_h"))
    cand = cand.select(
        *key,
        F.lit(None).cast("struct<d:double,lat:double,lon:double>").alias("_w"),
    )
    for level in range(index.start, -1, -1):
        parent = [] if level == index.start else ["_pcx", "_pcy"]
        j = cand.withColumn("_lvl", F.lit(level)).join(index.level(level), [*g, "_lvl", *parent], "inner")
        j = j.withColumn("_d", distance("_rlat", "_rlon"))
        rep = F.struct(F.col("_d").alias("d"), F.col("_rlat").alias("lat"), F.col("_rlon").alias("lon"))
        best = F.min_by(rep, F.col("_d")).over(by_cell)
        lower = F.col("_d") - _box_reach_metres() if ground else _box_lower_bound(qlat, qlon)
        j = j.select(*key, "_cx", "_cy", lower.alias("_lb"), "_w", best.alias("_best")).withColumn(
            "_w", F.when(F.col("_w.d").isNull() | (F.col("_best.d") < F.col("_w.d")), F.col("_best")).otherwise(F.col("_w"))
        )
        limit = F.col("_w.d") * (1 + 1e-12) + (1 + approx_ratio) * F.col("_h") + rounding
        holds_witness = (F.col("_cx") == at_level(lat_cell(F.col("_w.lat")), level)) & (
            F.col("_cy") == at_level(lon_cell(F.col("_w.lon")), level)
        )
        # An unknown ground distance (nearly antipodal) excludes nothing.
        may_hold = F.coalesce(F.col("_lb") * F.lit(approx_ratio) <= limit, F.lit(True)) | holds_witness
        # The surviving cells become the parents of the next, finer level, and the last ones those of points.
        cand = j.where(may_hold).select(*key, F.col("_cx").alias("_pcx"), F.col("_cy").alias("_pcy"), "_w")
    cand = cand.withColumnsRenamed({"_pcx": "_cx", "_pcy": "_cy"})
    pairs = cand.join(index.point_table(), [*g, "_cx", "_cy"], "inner").withColumn("_d", distance("_plat", "_plon"))
    pairs = pairs.withColumn("_limit", F.min("_d").over(by_cell) * (1 + 1e-12) + 2 * F.col("_h") + rounding)
    near = pairs.where(F.coalesce(F.col("_d") <= F.col("_limit"), F.lit(True)))
    return near.groupBy(*cell).agg(F.collect_list(F.struct("_pid", "_plat", "_plon")).alias("_near"))


def _box_reach_metres() -> Column:
    """At least the ground distance from a summary's representative point to any point of its box."""
    lat = F.greatest(F.col("_rlat") - F.col("_blat0"), F.col("_blat1") - F.col("_rlat"))
    lon = F.greatest(F.col("_rlon") - F.col("_blon0"), F.col("_blon1") - F.col("_rlon"))
    # Along the representative's parallel first, then along a meridian.
    return F.lit(EARTH_RADIUS_MAX) * (F.radians(lat) + F.cos(F.radians(F.col("_rlat"))) * F.radians(lon))


def nearest(queries: DataFrame, index: PointIndex | PointLists, q_lat: str, q_lon: str, approx_ratio: float = 1.0,
            ties: bool = True) -> DataFrame:
    """Every query row with all points of its group at its minimum planar distance.

    Keeps all query columns and adds ``_pid, _plat, _plon, planar_dist``; rows
    without a position are left out.  Without ``ties`` each row gets one point,
    the one with the smallest ``_pid``.  With ``approx_ratio`` r > 1 each row gets
    one point within r times its minimum.
    """
    near, by, points = _candidates(queries, index, q_lat, q_lon, approx_ratio=approx_ratio)
    lat, lon = F.col(q_lat).cast("double"), F.col(q_lon).cast("double")
    distance = lambda p: planar_dist(lat, lon, p["_plat"], p["_plon"])
    placed = queries.select("*", *_query_cell(q_lat, q_lon)).where(lat.isNotNull() & lon.isNotNull()).join(near, by, "inner")
    # Each query takes its own short list along, not those of the whole cell.
    placed = placed.select(*queries.columns, points.alias("_points")).withColumn("_least", F.array_min(F.transform("_points", distance)))
    tied = F.transform(F.filter("_points", lambda p: distance(p) == F.col("_least")), lambda p: F.struct(
        p["_pid"].alias("_pid"), p["_plat"].alias("_plat"), p["_plon"].alias("_plon"), F.col("_least").alias("planar_dist"),
    ))
    found = F.explode(tied) if ties and approx_ratio == 1.0 else F.array_min(tied)
    return placed.select(*queries.columns, found.alias("_p")).where("_p IS NOT NULL").select(*queries.columns, "_p.*")


def nearest_by_ground(queries: DataFrame, index: PointIndex | PointLists, q_lat: str, q_lon: str) -> DataFrame:
    """All points of the group within 1 mm of the minimum ground distance from each distinct query position.

    Latitudes must lie in [-90, 90]; any longitude is allowed, and distances run
    across 180 degrees and the poles.  Returns ``group..., q_lat, q_lon, _pid,
    _plat, _plon, planar_dist, metres``; join back on group and position.
    """
    key = [*index.group_cols, q_lat, q_lon]
    near, by, points = _candidates(queries, index, q_lat, q_lon, ground=True)
    positions = queries.select(*key).distinct().select("*", *_query_cell(q_lat, q_lon))
    # The bounds leave little more than the nearest points of a position, however many its cell has to offer.
    bounded = F.transform(points, lambda p: F.struct(
        least_metres(q_lat, q_lon, p["_plat"], p["_plon"]).alias("least"), p["_pid"].alias("_pid"), p["_plat"].alias("_plat"), p["_plon"].alias("_plon")
    ))
    most = F.array_min("_bounded")["least"] * F.lit(MOST_TO_LEAST) + F.lit(2 * TIE_TOLERANCE_M)
    may_be_nearest = F.filter("_bounded", lambda p: (p["least"] <= F.col("_most")) | (F.col("_most") > ALMOST_ANTIPODAL_M))
    pairs = positions.join(near, by, "inner").select(*key, bounded.alias("_bounded")).withColumn("_most", most)
    # Short and long lines are measured apart; stored pairs are found only once.
    pairs = cut_lineage(pairs.select(*key, F.inline(may_be_nearest)).drop("least"), "near_pairs")
    pairs = pairs.withColumn("planar_dist", planar_dist(q_lat, q_lon, "_plat", "_plon"))
    pairs = with_ground_metres(pairs, q_lat, q_lon, "_plat", "_plon", "metres")
    least = F.min("metres").over(Window.partitionBy(*key))
    tied = F.coalesce(F.col("metres") < F.col("_least") + TIE_TOLERANCE_M, F.col("_least").isNull())
    return pairs.withColumn("_least", least).where(tied).drop("_least")


def level_for_radius(radius: Column) -> Column:
    """Finest level whose cells are at least ``radius`` degrees wide (top level when unbounded)."""
    lvl = F.ceil((F.log2(radius * F.lit(float(2**FINEST_BITS)))) / 2.0)
    lvl = F.greatest(F.lit(0), F.least(F.lit(TOP_LEVEL), F.coalesce(lvl, F.lit(0)).cast("int")))
    # log2 may round just below a level boundary; step up when the chosen cell is narrower than the radius.
    width = F.pow(F.lit(2.0), lvl * 2 - FINEST_BITS)
    lvl = F.when((width < radius) & (lvl < TOP_LEVEL), lvl + 1).otherwise(lvl)
    return F.when(radius.isNull() | (radius > cell_size(TOP_LEVEL)), F.lit(TOP_LEVEL)).otherwise(lvl).cast("int")


def within(queries: DataFrame, index: PointIndex, q_lat: str, q_lon: str, radius) -> DataFrame:
    """Pairs of (query row, point) with planar distance at most ``radius`` (a float or a column; null = unbounded).

    Keeps all query columns and adds ``_pid, _plat, _plon, planar_dist``.
    Points are indexed at the levels the queries use; each query probes a 3 x 3
    block of cells, which contains its whole disc.
    """
    g = index.group_cols
    r = F.lit(float(radius)) if isinstance(radius, (int, float)) else (F.col(radius) if isinstance(radius, str) else radius)
    # Cells are chosen slightly wider than the radius so rounding at cell edges cannot lose a pair.
    q = queries.withColumn("_r", r.cast("double")).withColumn(
        "_lvl", level_for_radius(F.col("_r") * F.lit(1 + 1e-9) + F.lit(1e-12))
    )
    qcx = at_level(lat_cell(F.col(q_lat).cast("double")), F.col("_lvl"))
    qcy = at_level(lon_cell(F.col(q_lon).cast("double")), F.col("_lvl"))
    q = q.select("*", qcx.alias("_qcx"), qcy.alias("_qcy"), F.explode(_block()).alias("_b")).select(
        *[c for c in queries.columns], "_r", "_lvl",
        (F.col("_qcx") + F.col("_b.i")).alias("_cx"), (F.col("_qcy") + F.col("_b.j")).alias("_cy"),
    )
    if isinstance(radius, (int, float)):
        levels = index.points.select("*", F.lit(_level_for_radius_py(float(radius) * (1 + 1e-9) + 1e-12)).alias("_lvl"))
    else:
        levels = index.points.select("*", F.explode(F.sequence(F.lit(0), F.lit(TOP_LEVEL))).alias("_lvl"))
    levels = levels.select(
        *g, "_pid", "_plat", "_plon", "_lvl",
        at_level(F.col("_cx"), F.col("_lvl")).alias("_cx"), at_level(F.col("_cy"), F.col("_lvl")).alias("_cy"),
    )
    pairs = q.join(index._maybe_broadcast(levels), [*g, "_lvl", "_cx", "_cy"], "inner")
    d = planar_dist(F.col(q_lat).cast("double"), F.col(q_lon).cast("double"), F.col("_plat"), F.col("_plon"))
    pairs = pairs.withColumn("planar_dist", d)
    keep = F.col("_r").isNull() | (F.col("planar_dist") <= F.col("_r"))
    return pairs.where(keep).drop("_r", "_lvl", "_cx", "_cy")


def _level_for_radius_py(radius: float) -> int:
    lvl = 0
    while lvl < TOP_LEVEL and cell_size(lvl) < radius:
        lvl += 1
    return lvl
