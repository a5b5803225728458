"""Stops of phones against a plain walk over made-up tracks."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from placecast.operators import ordered

START = dt.datetime(2026, 3, 1)
SCHEMA = "fix_id long, device_id long, fix_time timestamp, fix_lat double, fix_lon double"


def plain_stops(rows, radius=0.0005, gap=300, stay=300):
    found = []
    for device in {r[1] for r in rows} - {None}:
        track = sorted((r for r in rows if r[1] == device and None not in r), key=lambda r: (r[2], r[0]))
        at = 0
        while at < len(track):
            end = at + 1
            while (end < len(track) and (track[end][2] - track[end - 1][2]).total_seconds() <= gap
                   and math.dist(track[end][3:], track[at][3:]) <= radius):
                end += 1
            run = track[at:end]
            if (run[-1][2] - run[0][2]).total_seconds() >= stay:
                mean = [round(sum(r[i] for r in run) / len(run), 9) for i in (3, 4)]
                found.append((run[0][0], device, run[0][2], run[-1][2], len(run), *mean))
                at = end
            else:
                at += 1
    return sorted(found)


def made_up_fixes(seed):
    rng, rows = random.Random(seed), []
    for device in [1, 2, 3, None]:
        now, lat, lon = START, 51.75, 19.45
        for _ in range(900 if device == 1 else 250):
            now += dt.timedelta(seconds=rng.choice([0, 1, 30, 60, 120, 300, 300, 301] if rng.random() < 0.9 else [5000]))
            if rng.random() < 0.5:
                step = rng.choice([0.0001, 0.0003, 0.0012])
                lat, lon = lat + rng.uniform(-step, step), lon + rng.uniform(-step, step)
            rows += [(len(rows) * 7 % 10007, device, now, lat, lon)] * (1 if rng.random() < 0.97 else 3)
    rows += [(90001, 3, None, 51.0, 19.0), (90002, 3, START, None, 19.0), (90003, 4, START, 1.0, 1.0)]
    # A phone that lies still, apart from a small drift, for longer than a task should hold at once.
    rows += [(100000 + i, 5, START + dt.timedelta(seconds=20 * i), 10 + i * 2e-6, 10.0) for i in range(700)]
    return rows


def test_sections_cross_partitions(spark):
    rows = [(g, i, (i * 7 + g) % 10) for g in range(3) for i in range(50 if g else 400)]
    frame = spark.createDataFrame(rows, "g long, i long, v long")
    cut = ordered.with_sections(
        frame, ["g"], ["i"], {"fall": lambda b: F.col("v") < b["v"], "rare": lambda b: (F.col("v") == 0) & (F.col("i") > 380)}, num_partitions=7
    )
    want, fall, rare = [], None, None
    for before, (g, i, v) in zip([None, *rows], rows):
        first = before is None or before[0] != g
        fall = i if first or v < before[2] else fall
        rare = i if first or (v == 0 and i > 380) else rare
        want.append((g, i, v, fall, rare))
    assert sorted((r.g, r.i, r.v, r.fall.i, r.rare.i) for r in cut.collect()) == sorted(want)
