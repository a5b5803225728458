"""Stays from streamed visits: any order of batches gives the same, late fixes join stays, replays change nothing."""

import datetime
import os
import random

import pytest

from placecast.operators import stays, visits
from placecast.streaming import stays as stream_stays

SCHEMA = "batch_id long, position int, name string, device_id long, timestamp string"
T0 = datetime.datetime(2026, 1, 1)


def visit(batch, position, name, device, second):
    text = (T0 + datetime.timedelta(seconds=second)).strftime("%Y-%m-%d %H:%M:%S.%f") + "Z" if second is not None else "null"
    return (batch, position, name, device, text)


def plain(rows, gap):
    """(device, name, first second, last second, fixes) by sorting each group."""
    out, groups = set(), {}
    for b, p, name, device, text in set(rows):
        if device is not None and text != "null":
            at = datetime.datetime.strptime(text, "%Y-%m-%d %H:%M:%S.%fZ")
            groups.setdefault((device, name), []).append(at)
    for key, times in groups.items():
        run = []
        for t in [*sorted(times), None]:
            if run and (t is None or (t - run[-1]).total_seconds() > gap):
                out.add((*key, run[0], run[-1], len(run)))
                run = []
            run.append(t)
    return out


def test_late_fix_joins_two_stays(spark, scratch):
    write = stream_stays.stay_writer(scratch + "/stays", 300)
    get = lambda: {(r.start, r.end, r.n_fixes) for r in stream_stays.current_stays(spark, scratch + "/stays").collect()}
    second = lambda s: T0 + datetime.timedelta(seconds=s)
    write(spark.createDataFrame([visit(1, 0, "A", 5, 0), visit(1, 1, "A", 5, 600.001)], SCHEMA), 0)
    assert get() == {(second(0), second(0), 1), (second(600.001), second(600.001), 1)}
    write(spark.createDataFrame([visit(2, 0, "A", 5, 300)], SCHEMA), 1)
    assert get() == {(second(0), second(300), 2), (second(600.001), second(600.001), 1)}
    late = spark.createDataFrame([visit(3, 0, "A", 5, 300.001)] * 2, SCHEMA)
    write(late, 2)
    write(late, 2)  # the epoch runs again after a stop
    assert get() == {(second(0), second(600.001), 4)}
    os.remove(f"{scratch}/stays/epoch=2/_SUCCESS")  # a stop while the epoch was written
    assert len(get()) == 2
    write(late, 2)
    write(late.where("false"), 3)
    assert len(get()) == 1


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_of_batches_gives_the_same(spark, scratch, seed):
    rng = random.Random(seed)
    rows = [visit(b, p, rng.choice("AB"), rng.choice([5, 6, None]), rng.choice([None, *range(0, 9000, 50)])) for b in range(6) for p in range(20)]
    rows += rows[:10]
    order = list(range(6))
    rng.shuffle(order)
    write = stream_stays.stay_writer(scratch + "/stays", 120, buckets=2)
    for epoch, batch in enumerate(order):
        write(spark.createDataFrame([r for r in rows if r[0] == batch], SCHEMA), epoch)
    got = {tuple(r) for r in stream_stays.current_stays(spark, scratch + "/stays").collect()}
    assert got == plain(rows, 120)
    at_once = stays.join_intervals(stays.point_intervals(visits.timed_visits(spark.createDataFrame(rows, SCHEMA), ["batch_id", "position"]), 120), 120)
    assert {tuple(r) for r in at_once.select("device_id", "name", "start", "end", "n_fixes").collect()} == got


def test_gap_of_nothing(spark):
    points = visits.timed_visits(spark.createDataFrame([visit(1, i, "A", 5, i // 2) for i in range(4)], SCHEMA), ["batch_id", "position"])
    assert stays.join_intervals(stays.point_intervals(points, 0), 0).count() == 2
